"""From raw documents to packed training sequences, in five stages.

Every stage is a function of the session, the documents that the stage before
it kept, and the folder that holds the labels.  Its result is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from deliverylake.llm.packing import pack_documents
from deliverylake.llm.pieces import read_model
from deliverylake.llm.shingle_join import without_copies
from deliverylake.llm.surrogates import with_surrogates
from deliverylake.llm.text_quality import good_documents
from deliverylake.llm.toxic_language import without_toxic
from deliverylake.session import materialize


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return good_documents(docs, _labels(spark, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return without_toxic(docs, _labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return without_copies(docs)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data; a document's length follows its new text."""
    replaced = with_surrogates(docs, key="corpus").withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return replaced.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    ranks, tokenizer = (read_model(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.{kind}") for kind in ("tiktoken", "json"))
    return pack_documents(docs, ranks, tokenizer=tokenizer)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("copies", drop_copies),
    ("private data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
