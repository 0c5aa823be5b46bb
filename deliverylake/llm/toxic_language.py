"""Toxicity of texts by two Kneser-Ney models, one of toxic and one of ordinary texts.

The models give a word's probability after the word before it.  What they take
from the seen pairs goes to the word by itself, counted by how many different
words it follows, and from there to the word's beginning.  So a phrase of
ordinary words counts, and so does an inflected form that was never seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from deliverylake.llm.arrow import matrix, slices
from deliverylake.llm.sampling import chance, fit_logistic, labelled_sample
from deliverylake.llm.words import PUNCTUATION, Words, mix, words
from deliverylake.session import materialize

#: Labelled documents of each kind that are learned from, at most, and how many in a thousand of them calibrate the score.
SAMPLE, CALIBRATING = 6000, 300
#: What is taken from every count for unseen words; bytes of a word's beginning; levels of evidence, each for counts twice as high as the one before.
DISCOUNT, HEAD, LEVELS = 0.75, 4, 12
KINDS = ["ordinary", "toxic"]
TOXIC_FROM = 0.7


class Ratios(NamedTuple):
    """How much likelier the toxic model makes a word, as a logarithm: by the pair with the word before, by the word itself, by its beginning, and for all others.

    Pairs and words have their level of evidence.  ``of_priors`` is what a word
    adds to the ratio of any word that was never seen after it.
    """

    pairs: np.ndarray
    of_pairs: np.ndarray
    pair_levels: np.ndarray
    priors: np.ndarray
    of_priors: np.ndarray
    words: np.ndarray
    of_words: np.ndarray
    word_levels: np.ndarray
    heads: np.ndarray
    of_heads: np.ndarray
    other: float


def _prior(found: Words) -> np.ndarray:
    """The word before each word, 0 at the start of a text."""
    prior = np.zeros_like(found.hashes)
    prior[1:] = np.where(found.rows[1:] == found.rows[:-1], found.hashes[:-1], 0)
    return prior


def _pair(prior: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(prior * np.uint64(3) + word)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the pairs of words of a batch occur in each kind of text."""
    for batch in slices(batches, "text"):
        found = words(batch.column("text"), PUNCTUATION, (HEAD, 0))
        prior = _prior(found)
        toxic = batch.column("label").to_numpy()[found.rows] == 1
        pairs, first, at = np.unique(_pair(prior, found.hashes), return_index=True, return_inverse=True)
        columns = [pa.array(c.view(np.int64)) for c in (pairs, prior[first], found.hashes[first], found.shapes[first])]
        yield pa.RecordBatch.from_arrays([*columns, *(pa.array(np.bincount(at[toxic == kind], minlength=len(first))) for kind in (False, True))], ["pair", "prior", "word", "head", *KINDS])


def _sums() -> list[Column]:
    """For both kinds, the sum of the counts and how many are not 0."""
    return [total for k in KINDS for total in (F.sum(k).alias(f"{k}_sum"), F.count_if(F.col(k) > 0).alias(f"{k}_seen"))]


def _left(kind: str) -> Column:
    """What the seen counts of a group leave for the lower model."""
    return F.when(F.col(f"{kind}_sum") > 0, DISCOUNT * F.col(f"{kind}_seen") / F.col(f"{kind}_sum")).otherwise(1.0)


def _share(kind: str, lower: Column) -> Column:
    """The share of a count in its group, mixed with the lower model's."""
    return F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.greatest(f"{kind}_sum", F.lit(1)) + _left(kind) * lower


def _ratio(of_kind: Callable[[str], Column]) -> Column:
    return F.log(of_kind("toxic") / of_kind("ordinary"))


def _level(count: Column) -> Column:
    return F.least(F.ceil(F.log2(count + 1)), F.lit(LEVELS - 1)).cast("byte")


def ratio_tables(sample: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Both models from ``sample(text, label)``: ratios by pair, by the word before, by word and by beginning.

    The beginning that is null stands for all that were never seen.
    """
    schema = "pair long, prior long, word long, head long, ordinary long, toxic long"
    pairs = materialize(sample.mapInArrow(_counts, schema).groupBy("pair", "prior", "word", "head").agg(*[F.sum(k).alias(k) for k in KINDS]))
    known = materialize(pairs.groupBy("word", "head").agg(F.sum(F.col("ordinary") + F.col("toxic")).alias("n"), *[F.count_if(F.col(k) > 0).alias(k) for k in KINDS]))
    heads = known.groupBy("head").agg(F.count("*").alias("words"), *[F.count_if(F.col(k) > 0).alias(k) for k in KINDS])
    # totals are one row
    heads = heads.crossJoin(F.broadcast(heads.agg(F.count("*").alias("heads"), *_sums())))
    heads = heads.select("head", "words", *[_share(k, 1 / (F.col("heads") + 1)).alias(f"{k}_head") for k in KINDS], *[(_left(k) / (F.col("heads") + 1)).alias(f"{k}_spare") for k in KINDS])
    totals = known.agg(*_sums())
    known = known.join(heads, "head").crossJoin(F.broadcast(totals))
    known = known.select("word", "n", *[_share(k, F.col(f"{k}_head") / (F.col("words") + 1)).alias(f"{k}_word") for k in KINDS])
    new = heads.crossJoin(F.broadcast(totals))
    of_heads = new.select("head", _ratio(lambda k: _left(k) * F.col(f"{k}_head")).alias("ratio")).unionByName(
        new.limit(1).select(F.lit(None).cast("long").alias("head"), _ratio(lambda k: _left(k) * F.col(f"{k}_spare")).alias("ratio")))
    priors = pairs.groupBy("prior").agg(*_sums())
    of_pairs = pairs.join(priors, "prior").join(known, "word").select("pair", _ratio(lambda k: _share(k, F.col(f"{k}_word"))).cast("float").alias("ratio"), _level(F.col("ordinary") + F.col("toxic")).alias("level"))
    return of_pairs, priors.select("prior", _ratio(_left).alias("ratio")), known.select("word", _ratio(lambda k: F.col(f"{k}_word")).alias("ratio"), _level(F.col("n")).alias("level")), of_heads


def learn_ratios(sample: DataFrame) -> Ratios:
    """The finished ratios of ``sample(text, label)``, which is bounded, sorted by their keys."""
    columns, other = [], 0.0
    for table in ratio_tables(sample):
        found = table.toArrow()
        key, *values = (found.column(c) for c in found.column_names)
        if key.null_count:
            other = values[0].filter(key.is_null())[0].as_py()
            key, values = key.drop_null(), [v.filter(key.is_valid()) for v in values]
        key = key.to_numpy().view(np.uint64)
        order = np.argsort(key)
        columns += [key[order], *(v.to_numpy()[order] for v in values)]
    return Ratios(*columns, other)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` are in the sorted ``keys``, and where."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    hit = np.flatnonzero(keys[at] == wanted)
    return hit, at[hit]


def likelihood_ratios(ratios: Ratios, texts: pa.Array) -> np.ndarray:
    """Per text, how much likelier its words are on average to the toxic model, as a logarithm, in parts that add up to it.

    The first parts are what the words say by themselves, one for each level of
    evidence, the others what the words before them add.  All are 0 without words.
    """
    found = words(texts, PUNCTUATION, (HEAD, 0))
    prior = _prior(found)
    alone, level = np.full(len(found.rows), ratios.other), np.zeros((2, len(found.rows)), np.int64)
    hit, at = _find(ratios.heads, found.shapes)
    alone[hit] = ratios.of_heads[at]
    hit, at = _find(ratios.words, found.hashes)
    alone[hit], level[0, hit] = ratios.of_words[at], ratios.word_levels[at]
    after = alone.copy()
    hit, at = _find(ratios.priors, prior)
    after[hit] += ratios.of_priors[at]
    hit, at = _find(ratios.pairs, _pair(prior, found.hashes))
    after[hit], level[1, hit] = ratios.of_pairs[at], ratios.pair_levels[at]
    parts = [np.bincount(found.rows * LEVELS + k, value, len(texts) * LEVELS).reshape(-1, LEVELS) for k, value in zip(level, (alone, after - alone))]
    return np.hstack(parts) / np.maximum(np.bincount(found.rows, minlength=len(texts)), 1)[:, None]


def toxicity_scorer(documents: DataFrame, labels: DataFrame, learned: Column | None = None) -> Callable[[pa.RecordBatch], np.ndarray]:
    """A function that scores the texts of a batch, for use in tasks, learned from ``labels(doc_id, toxic)``.

    Documents that the models have not seen show how far ratios can be trusted
    at each level of evidence.  So rare expressions count as much as they hold
    good in other texts, and no count is too low to be used.
    """
    docs = documents.select("doc_id", "text")
    sample = labelled_sample(docs if learned is None else docs.where(learned), labels, "toxic", SAMPLE)
    ratios = learn_ratios(sample.where(F.col("draw") >= CALIBRATING).select("text", "label"))
    shared = documents.sparkSession.sparkContext.broadcast(ratios)  # its size follows SAMPLE

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(likelihood_ratios(shared.value, batch.column("text"))))], ["label", "ratios"])

    held = sample.where(F.col("draw") < CALIBRATING).select(F.col("label").cast("long"), "text").mapInArrow(measure, "label long, ratios array<double>").toArrow()
    label = held.column("label").to_numpy()
    weights = fit_logistic(matrix(held.column("ratios")) * 100, label) if len(np.unique(label)) == 2 else np.append(np.zeros(2 * LEVELS), -40.0)
    return lambda batch: chance(100 * likelihood_ratios(shared.value, batch.column("text")) @ weights[:-1] + weights[-1])


def score_toxicity(documents: DataFrame, labels: DataFrame, learned: Column | None = None) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents(doc_id, text)``.

    ``labels(doc_id, toxic)`` marks some documents, of which those where
    ``learned`` holds teach the models.  A score is between 0 and 1 and rests
    on the text alone; from 0.7 on the text is predicted to be toxic.  A null
    text counts as empty, and a text without words gets the score of one that
    is as likely to both models.  Without labels of both kinds nothing is
    predicted to be toxic.
    """
    score = toxicity_scorer(documents, labels, learned)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = score(batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found), pa.array((found >= TOXIC_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text is not predicted to be toxic."""
    score = toxicity_scorer(documents, labels)
    return documents.mapInArrow(lambda batches: (b.filter(pa.array(score(b) < TOXIC_FROM)) for b in slices(batches, "text")), documents.schema)
