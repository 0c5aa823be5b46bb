"""The whole pipeline on the smallest tables: what every stage keeps, and where the last one puts it."""

from pyspark.sql import functions as F

import corpus_pipeline
from deliverylake.session import materialize


def test_each_stage_works_on_what_the_one_before_kept(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    columns, labels = docs.columns, spark.read.parquet(f"{small_root}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, materialize(stage(spark, docs, small_root))
        assert docs.columns == columns
        assert docs.select("doc_id").exceptAll(before.select("doc_id")).isEmpty()
        if name == "private data":
            assert docs.count() == before.count()
            changed = docs.join(before.withColumnRenamed("text", "old"), "doc_id").where(~F.col("text").eqNullSafe(F.col("old")))
            assert not changed.isEmpty()
        else:
            assert docs.count() < before.count()
    kept = docs.join(labels, "doc_id")
    assert kept.where("quality = 1").count() > 5 * kept.where("quality = 0").count()
    name, stage = corpus_pipeline.STAGES[-1]
    packed = stage(spark, docs, small_root)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()
