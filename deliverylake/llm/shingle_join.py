"""Similarity join of texts on their five-word shingles, with a count-vector R-tree.

Every document is the set of its distinct shingles.  Hashing the shingles into
groups and counting each group turns a set into a point; the sum of the
smaller counts of two points bounds from above how many shingles their sets
share.  An R-tree over the points applies the bound to whole nodes, and the
pairs that survive are verified on the sets themselves.

A single tree over a large collection would prune little, since the counts of
unrelated long texts resemble each other.  So documents are first brought
together by bands of minimum hashes: documents that could be similar end up
in one neighbourhood, and each neighbourhood has a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deliverylake.llm.arrow import runs, slices
from deliverylake.llm.components import components
from deliverylake.llm.words import mix, words
from deliverylake.session import materialize

WIDTH = 5
#: Bands and minimum hashes in each: a pair at a similarity of 0.75 shares no band once in 190,000 times.
BANDS, ROWS = 32, 4
#: Shingles of one neighbourhood that one task compares; larger neighbourhoods are split.
PART = 2_000_000
#: Groups that shingles are counted in, and points in a node of the tree.
GROUPS, FANOUT = 256, 16

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_PLACES = _random.integers(1, 1 << 63, WIDTH + 1, dtype=np.uint64) | np.uint64(1)


def similar_texts(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    Two documents link if they share at least ``percent`` of the shingles that
    either has.  ``component_id`` is the smallest id that a document reaches by
    links, its own included.  A text of fewer than five words is one shingle;
    a null text or one without words has none and links with nothing.  Rows
    that repeat an id count as one document for the links; a row without an id
    is compared with nothing and gets no component.
    """
    docs = documents.select("doc_id", "text")
    sketches = materialize(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, first long, second long, bands array<long>"))
    sets = (sketches.where("doc_id is not null and n_shingles > 0").groupBy("first", "second")
            .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")))
    sets = materialize(sets)

    banded = sets.select(F.col("rep").alias("a"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = components(banded.join(shared, "band").where("a <> b").select("a", "b"))
    placed = near.join(sets.groupBy(F.col("rep").alias("id")).agg(F.max("size").alias("size")), "id")
    full = (placed.groupBy("component_id").agg(F.sum("size").alias("size")).where(F.col("size") > PART)
            .select("component_id", F.ceil(F.col("size") / PART).cast("int").alias("parts")))
    placed = materialize(placed.join(full, "component_id", "left").fillna(1, ["parts"])
                         .select(F.col("id").alias("doc_id"), F.col("component_id").alias("place"), "parts"))

    key = ["place", "low", "high"]
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    gathered = (docs.join(placed, "doc_id").withColumn("part", part)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .select("place", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc_id", "text"))
    links = components(gathered.repartition(*key).sortWithinPartitions(*key).mapInArrow(_joiner(key, percent), "a long, b long"))

    classes = sets.join(links, F.col("rep") == F.col("id"), "left").select("first", "second", F.coalesce("component_id", "rep").alias("component_id"))
    return (sketches.join(classes, ["first", "second"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("found"))
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("found")).alias("component_id")))


def without_copies(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``documents``, with all their columns, less all but the smallest id of each group of similar texts.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    copies = similar_texts(documents, percent).where("doc_id <> component_id").select("doc_id").distinct()
    named = documents.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.unionByName(documents.where("doc_id is null"))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    found = words(texts)
    count = np.bincount(found.rows, minlength=len(texts))
    first = np.concatenate(([0], np.cumsum(count)))
    n = len(found.hashes) - WIDTH + 1
    spans = np.zeros(max(n, 0), np.uint64)
    for k in range(WIDTH if n > 0 else 0):
        spans += mix(found.hashes[k:k + n] * _PLACES[k])
    spans = mix(spans)
    out = []
    for start, size in zip(first.tolist(), count.tolist()):
        if size >= WIDTH:
            out.append(np.unique(spans[start:start + size - WIDTH + 1]))
        elif size:
            whole = mix(found.hashes[start:start + size] * _PLACES[:size]).sum(keepdims=True)
            out.append(mix(whole + _PLACES[WIDTH:] * np.uint64(size)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        least = np.zeros((len(sets), BANDS * ROWS), np.uint64)
        whole = np.zeros((len(sets), 2), np.uint64)
        for k, s in enumerate(sets):
            if len(s):
                half = s.astype(np.uint32)
                least[k] = np.min([(half[i:i + 4096, None] * _FACTORS + _SHIFTS).min(0) for i in range(0, len(half), 4096)], 0)
                whole[k] = mix(s).sum(), mix(s ^ _PLACES[0]).sum()
        bands = np.zeros((len(sets), BANDS), np.uint64)
        for r in range(ROWS):
            bands = mix(bands + least[:, r::ROWS] + np.uint64(1))
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").cast(pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "first": pa.array(whole[:, 0].view(np.int64)) if len(sets) else pa.array([], pa.int64()),
            "second": pa.array(np.ascontiguousarray(whole[:, 1]).view(np.int64)),
            "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))})


def _joiner(key: list[str], percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, key):
            ids, sets = [], []
            for piece in slices(group.to_batches(), "text"):
                ids.append(piece.column("doc_id").to_numpy(zero_copy_only=False))
                sets += shingle_sets(piece.column("text"))
            ids = np.concatenate(ids)
            root = CountTree(sets).join(percent, ids)
            moved = root != ids
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(root[moved])], ["a", "b"])

    return run


class CountTree:
    """An R-tree of the counts of sets of hashes, packed by size."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.points = np.stack([np.bincount((s >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS) for s in sets]).astype(np.int32)
        self.order = np.argsort(self.sizes, kind="stable")
        starts = np.arange(0, len(sets), FANOUT)
        self.upper = np.maximum.reduceat(self.points[self.order], starts, axis=0)
        self.least, self.most = self.sizes[self.order[starts]], np.maximum.reduceat(self.sizes[self.order], starts)

    def candidates(self, k: int, percent: int) -> np.ndarray:
        """The sets that may be similar to set ``k``, by the summed minima of their counts."""
        size, point = self.sizes[k], self.points[k]
        nodes = np.flatnonzero((100 * self.most >= percent * size) & (100 * size >= percent * self.least))
        if len(nodes) > 1:
            shared = np.minimum(self.upper[nodes], point).sum(1)
            nodes = nodes[(100 + percent) * shared >= percent * (size + self.least[nodes])]
        found = self.order[(nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel().clip(max=len(self.sets) - 1)]
        shared = np.minimum(self.points[found], point).sum(1)
        return np.unique(found[(100 + percent) * shared >= percent * (size + self.sizes[found])])

    def join(self, percent: int, ids: np.ndarray) -> np.ndarray:
        """The smallest id that each set reaches by links within the tree.

        Pairs that earlier links connect already are not verified again.
        """
        root = ids.copy()
        for k in np.argsort(ids, kind="stable"):
            if (root == root[0]).all():
                break
            others = self.candidates(k, percent)
            others = others[root[others] != root[k]]
            for start in range(0, len(others), 512):
                some = others[start:start + 512]
                some = some[root[some] != root[k]]
                if not len(some):
                    continue
                flat = np.concatenate([self.sets[o] for o in some])
                own = self.sets[k]
                hit = own[np.searchsorted(own, flat).clip(max=len(own) - 1)] == flat
                shared = np.add.reduceat(hit, np.concatenate(([0], np.cumsum(self.sizes[some])[:-1])), dtype=np.int64)
                linked = some[(100 + percent) * shared >= percent * (len(own) + self.sizes[some])]
                joined = np.unique(root[np.append(linked, k)])
                root[np.isin(root, joined)] = joined[0]
        return root
