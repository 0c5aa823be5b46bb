"""Entries of a key index: the first one stays, and a lookup reads the files of its own buckets alone."""

import glob
import os

from pyspark.sql import functions as F
from deliverylake.streaming.upsert import of_partitions


def _entries(spark, first, last, value):
    return spark.range(first, last).select(F.col("id").cast("string").alias("k"), F.lit(value).alias("v"))


def test_named_partitions_include_null(spark):
    rows = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "n int, p string")
    assert [r.n for r in of_partitions(rows, "p", ["x", None]).collect()] == [1, 3]
    assert [r.n for r in of_partitions(rows, "p", ["y"]).collect()] == [2]
    assert of_partitions(rows, "p", []).isEmpty()
