"""Quality of documents by co-training: one classifier sees the text, the other what is known about the page."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deliverylake.llm.arrow import matrix, slices
from deliverylake.llm.sampling import chance, fit_logistic, labelled_sample
from deliverylake.llm.words import text_bytes, words

#: Labelled documents of each kind and unlabelled ones that the classifiers are fitted on, at most.
LABELLED, UNLABELLED = 3000, 6000
#: Rounds of exchange, and how sure a classifier must be of a label that it hands over.
ROUNDS, SURE = 5, 0.95
#: Columns that languages and sources are hashed into, and those for the words of a text.
NAMES, WORDS = 32, 64
KEPT_FROM = 0.5
#: What the two classifiers look at.
VIEWED = ["text", "lang", "source", "n_chars"]

_LINES = np.arange(256) == 0x0A
_KINDS = [np.array([test(b) for b in range(256)]) for test in (
    lambda b: 65 <= b <= 90, lambda b: 97 <= b <= 122 or b >= 128, lambda b: 48 <= b <= 57, lambda b: b in (9, 10, 13, 32),
    lambda b: b in b".,;:?'\"()-", lambda b: b in b"!", lambda b: b in b"#$%&*+/<=>@[\\]^_`{|}~")]


class Classifiers(NamedTuple):
    """Weights of both views and of their combination; ``centre`` and ``spread`` bring the text's measures to one scale."""

    centre: np.ndarray
    spread: np.ndarray
    text: np.ndarray
    page: np.ndarray
    both: np.ndarray


def text_measures(texts: pa.Array) -> np.ndarray:
    """Shares of kinds of characters and of hashed words, length of words, and repetition of words and lines in each text."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    columns = []
    for kind in _KINDS:
        sums = np.concatenate(([0], np.cumsum(kind[data])))
        columns.append(np.diff(sums[offsets]) / size)
    for separators in (None, _LINES):
        found = words(texts) if separators is None else words(texts, separators)
        n = np.bincount(found.rows, minlength=len(texts))
        order = np.lexsort((found.hashes, found.rows))
        hashes, rows = found.hashes[order], found.rows[order]
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
        repeated = np.bincount(rows[again], minlength=len(texts)) / np.maximum(n, 1)
        columns += [repeated, np.log1p(n), np.log1p(size / np.maximum(n, 1))]
        if separators is None:
            place = found.rows * WORDS + (found.hashes % np.uint64(WORDS)).astype(np.int64)
            shares = np.bincount(place, minlength=len(texts) * WORDS).reshape(-1, WORDS) / np.maximum(n, 1)[:, None]
    columns.append((n == 0).astype(float))
    return np.column_stack((*columns, np.sqrt(shares)))


def page_measures(lang: list, source: list, size: np.ndarray) -> np.ndarray:
    """Language and source as hashed columns, and the length that the page reports."""
    out = np.zeros((len(size), 2 * NAMES + 2))
    for column, values in enumerate((lang, source)):
        place = {v: zlib.crc32(str(v).encode()) % NAMES for v in set(values)}
        out[np.arange(len(size)), [column * NAMES + place[v] for v in values]] = 1
    out[:, -2] = np.log1p(np.nan_to_num(size).clip(min=0)) / 10
    out[:, -1] = np.isnan(size)
    return out


def _measures(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    size = batch.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False)
    return text_measures(batch.column("text")), page_measures(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), size)


def _both(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -15, 15)


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray) -> Classifiers:
    """Fit both views on labelled rows; rows labelled -1 get labels from the view that is sure of them, for the other view.

    A third of the labelled rows is left out of the exchange and calibrates
    how the two views are combined.
    """
    centre, spread = text.mean(0), text.std(0) + 1e-6
    views = [((text - centre) / spread).clip(-8, 8), page]
    known = np.flatnonzero(label >= 0)
    held, known = known[::3], np.setdiff1d(known, known[::3])
    free = np.flatnonzero(label < 0)
    given = [np.full(len(label), -1.0), np.full(len(label), -1.0)]
    weights = []
    for step in range(ROUNDS + 1):
        weights = []
        for view, labels in zip(views, given):
            rows = np.concatenate((known, free[labels[free] >= 0]))
            y = np.where(label[rows] >= 0, label[rows], labels[rows])
            weights.append(fit_logistic(view[rows], y, np.where(label[rows] >= 0, 1.0, 0.3)))
        for k in (0, 1):
            sure = chance(_both(views[k][free], weights[k]))
            most = (step + 1) * len(free) // (ROUNDS + 1)
            order = np.argsort(-np.abs(sure - 0.5))[:most]
            order = order[np.maximum(sure, 1 - sure)[order] >= SURE]
            given[1 - k][free] = -1
            given[1 - k][free[order]] = sure[order] > 0.5
    both = fit_logistic(np.column_stack([_both(v[held], w) for v, w in zip(views, weights)]), label[held], ridge=0.1)
    return Classifiers(centre, spread, *weights, both)


def quality_scorer(documents: DataFrame, labels: DataFrame) -> Callable[[pa.RecordBatch], np.ndarray]:
    """A function that scores the documents of a batch, for use in tasks, learned from ``labels(doc_id, quality)``."""
    docs = documents.select("doc_id", *VIEWED)
    known = labelled_sample(docs, labels, "quality", LABELLED).drop("draw")
    # only ids take part in the anti join; the few that are left go to the texts
    unlabelled = docs.select("doc_id").where("doc_id is not null").distinct().join(labels.where("quality is not null").select("doc_id"), "doc_id", "left_anti")
    drawn = unlabelled.orderBy(F.xxhash64("doc_id", F.lit("free")), "doc_id").limit(UNLABELLED)
    free = docs.join(F.broadcast(drawn), "doc_id").withColumn("label", F.lit(-1))
    sample = known.unionByName(free).mapInArrow(_measurer, "doc_id long, label int, text array<double>, page array<double>").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    label = sample.column("label").to_numpy()
    if not {0, 1} <= set(label):
        return lambda batch: np.ones(batch.num_rows)
    fitted = co_train(matrix(sample.column("text")), matrix(sample.column("page")), label)

    def score(batch: pa.RecordBatch) -> np.ndarray:
        text, page = _measures(batch)
        text = ((text - fitted.centre) / fitted.spread).clip(-8, 8)
        return chance(_both(np.column_stack((_both(text, fitted.text), _both(page, fitted.page))), fitted.both))

    return score


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score, kept)`` for every row of ``documents(doc_id, text, lang, source, n_chars)``.

    ``labels(doc_id, quality)`` marks some documents as good (1) or bad (0).
    ``score`` is the combined classifiers' chance that a document is good, and
    ``kept`` is whether it is at least one half.  A null text counts as empty;
    null languages, sources and lengths are values of their own.  Without
    labels of both kinds every document scores 1.
    """
    score = quality_scorer(documents, labels)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = score(batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found), pa.array(found >= KEPT_FROM)], ["doc_id", "score", "kept"])

    return documents.select("doc_id", *VIEWED).mapInArrow(run, "doc_id long, score double, kept boolean")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, that are more likely good than bad."""
    score = quality_scorer(documents, labels)
    return documents.mapInArrow(lambda batches: (b.filter(pa.array(score(b) >= KEPT_FROM)) for b in slices(batches, "text")), documents.schema)


def _measurer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text, page = _measures(batch)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("label").cast(pa.int32()), pa.array(list(text)), pa.array(list(page))],
                                         ["doc_id", "label", "text", "page"])
