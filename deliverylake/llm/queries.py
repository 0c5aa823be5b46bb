"""The operators applied to the whole tables stored as ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from deliverylake.llm.hidden_markov import score_texts
from deliverylake.llm.languages import identify_languages
from deliverylake.llm.packing import pack_documents
from deliverylake.llm.pieces import piece_digests, read_model
from deliverylake.llm.repeated_passages import without_repeats
from deliverylake.llm.shingle_join import similar_texts
from deliverylake.llm.surrogates import with_surrogates
from deliverylake.llm.text_quality import score_quality
from deliverylake.llm.toxic_language import score_toxicity
from deliverylake.llm.vector_duplicates import near_duplicate_vectors
from deliverylake.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Vectors that link with others at a cosine of 0.93 or more, and their components."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def shingle_join(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share three quarters of their five-word shingles, as components."""
    return similar_texts(_table(spark, root, "documents"))


def piece_encoding(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every text encoded into pieces and decoded again, as digests."""
    model = read_model(f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return piece_digests(_table(spark, root, "documents"), model)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    ranks, tokenizer = (read_model(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.{kind}") for kind in ("tiktoken", "json"))
    return pack_documents(_table(spark, root, "documents"), ranks, tokenizer=tokenizer)


def _fold(parts: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every text, one fold in five held out."""
    return score_texts(_table(spark, root, "documents"), _fold(5) != 1)


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text, one fold in four held out."""
    documents = _table(spark, root, "documents")
    found = identify_languages(documents, _fold(4) != 2)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every text is, one fold in three held out."""
    found = score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"), _fold(3) != 1)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is, and whether to keep it."""
    return score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def private_texts(spark: SparkSession, root: str, key: str = "surrogates") -> DataFrame:
    """Every text with its personal data replaced."""
    return with_surrogates(_table(spark, root, "documents").select("doc_id", "text"), key)


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every text without the passages that an earlier document holds, as a digest."""
    kept = without_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
