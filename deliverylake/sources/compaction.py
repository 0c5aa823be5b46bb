"""Merging of the many small files that a continuous load leaves in a partitioned table.

The rows are first copied beside the table, as they lie, and the copy is read
back and compared with what was read from the table.  Only then do its rows,
merged into few files, replace the table's partitions.  The copy stays, so a run
that stops anywhere can be finished by the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deliverylake.sources.sinks import read_if_exists

FILE_BYTES = 128 << 20


def data_files(spark: SparkSession, path: str, partition: str, name: str) -> DataFrame:
    """Number (as ``name``) and total ``bytes`` of the files in each partition; their contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.groupBy(partition).agg(F.count("*").alias(name), F.sum("length").alias("bytes"))


def _fingerprint(columns: list[str]) -> list[Column]:
    """Aggregates: the number of rows and a checksum that does not depend on their order."""
    return [F.count("*").alias("rows"), F.sum(F.xxhash64(*sorted(columns)).cast("decimal(38,0)")).alias("checksum")]


def _replace(rows: DataFrame, path: str, partition: str) -> None:
    (rows.repartition(partition, "_file").drop("_file").write.mode("overwrite").partitionBy(partition)
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def _finish(spark: SparkSession, path: str, partition: str) -> None:
    """Put checked copies of earlier runs in place that were stopped before they had done so."""
    log = read_if_exists(spark, f"{path}_merged/log")
    if log is None:
        return
    for run in log.groupBy("run").agg(F.count("*").alias("steps")).where("steps = 1").collect():  # at most one
        _replace(spark.read.parquet(f"{path}_merged/{run['run']}"), path, partition)
        _note(spark, path, run["run"])


def _note(spark: SparkSession, path: str, run: str) -> None:
    """Log a step of a run: first that its copy is checked, then that it is in place."""
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{path}_merged/log")


def compact(spark: SparkSession, path: str, partition: str, key: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of every partition that has more than one for each ``file_bytes`` begun; return ``rows``, ``files_before`` and ``files_after`` per partition.

    Partitions within the limit keep their files.  ``key`` names the column by
    which the rows of a large partition are dealt to its files.  Nothing else
    may write to the table meanwhile.
    """
    _finish(spark, path, partition)
    table = spark.read.parquet(path)
    # one row per partition
    before = spark.createDataFrame(data_files(spark, path, partition, "files_before").toArrow())
    most = (1 + F.floor(F.col("bytes") / file_bytes)).cast("int")
    crowded = before.where(F.col("files_before") > most).select(partition, most.alias("_most"))
    if not crowded.isEmpty():
        run = uuid.uuid4().hex
        dealt = table.join(F.broadcast(crowded), partition).withColumn("_file", F.pmod(F.xxhash64(key), F.col("_most"))).drop("_most")
        # taken while the copy is written, in a stage without a shuffle, whose tasks count once even if they are repeated
        old = Observation()
        dealt.observe(old, *_fingerprint(table.columns)).write.parquet(f"{path}_merged/{run}")
        copy = spark.read.parquet(f"{path}_merged/{run}")
        if copy.agg(*_fingerprint(table.columns)).first().asDict() != old.get:
            raise ValueError(f"copied rows differ from those of {path}; the table was left as it is")
        _note(spark, path, run)
        _replace(copy.select(*table.columns, "_file"), path, partition)
        _note(spark, path, run)
    rows = spark.read.parquet(path).groupBy(partition).agg(F.count("*").alias("rows"))
    after = data_files(spark, path, partition, "files_after").drop("bytes")
    return rows.join(before.drop("bytes"), partition).join(after, partition).select(partition, "rows", "files_before", "files_after").orderBy(partition)
