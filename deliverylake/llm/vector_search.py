"""Approximate nearest neighbours: multi-index hashing of learned binary codes, reranked on the vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deliverylake.llm.arrow import matrix, runs
from deliverylake.llm.vector_duplicates import usable
from deliverylake.session import materialize

#: Vectors that the rotation and the radius are learned on, at most.
SAMPLE = 4096
#: Bits of a substring of a code.
PIECE = 8
#: Indexed vectors of one bucket that one group holds; fuller buckets are split.
PART = 4096


class Coder(NamedTuple):
    """Turns a vector into a binary code: the signs after centring and rotating it."""

    centre: np.ndarray
    rotation: np.ndarray

    def codes(self, x: np.ndarray) -> np.ndarray:
        """A row of bytes for each vector, one byte for each substring of its code."""
        return np.packbits((x - self.centre) @ self.rotation > 0, axis=1)


def learn_coder(x: np.ndarray, rounds: int = 30, seed: int = 3) -> Coder:
    """Rotate the sample so that its signs lose as little as possible, by alternating signs and rotation."""
    centre = x.mean(0)
    centred = x - centre
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((x.shape[1], x.shape[1])))[0]
    for _ in range(rounds):
        turned = centred @ rotation
        u, _, vt = np.linalg.svd(np.where(turned > 0, 1.0, -1.0).T @ centred)
        rotation = (u @ vt).T
    return Coder(centre, rotation)


def learn_radius(x: np.ndarray, coder: Coder, k: int, share: float) -> int:
    """The Hamming radius that holds ``share`` of the ``k`` nearest vectors within the sample."""
    some = x[:512]
    distance = ((some ** 2).sum(1)[:, None] + (x ** 2).sum(1) - 2 * some @ x.T)
    np.fill_diagonal(distance, np.inf)
    k = min(k, len(x) - 1)
    if k < 1:
        return 8 * coder.codes(x).shape[1]
    near = np.argpartition(distance, k - 1, axis=1)[:, :k]
    codes = coder.codes(x)
    apart = np.bitwise_count(codes[:len(some), None] ^ codes[near]).sum(2)
    return int(np.quantile(apart, share, method="higher"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.97) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of ``vectors`` found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean distance
    in double precision; ties go to the smaller id, and a query never finds
    its own id.  A code splits into bytes, each of which is indexed.  If two
    codes differ in at most ``r`` bits, one of their bytes differs in at most
    ``r`` divided by the number of bytes, so looking up all bytes that near
    finds every code within the radius; the vectors of those codes are then
    compared exactly.  The radius is learned so that it holds ``share`` of true
    neighbours within a sample; queries that find fewer than ``k`` vectors
    search again with a wider one.

    Vectors that are null, empty, zero or hold null or non-finite numbers, and
    rows without an id, take no part.  Vectors are compared only with those of
    their length: each length has its own code and index.
    """
    ready = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    asked = queries.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    lengths = ready.groupBy(F.size("embedding").alias("n")).count().join(asked.select(F.size("embedding").alias("n")).distinct(), "n").orderBy("n").collect()
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for length in lengths:
        alike = F.size("embedding") == length.n
        found = found.unionByName(_nearest_alike(ready.where(alike), asked.where(alike), length["count"] - 1, k, share))
    return found


def _nearest_alike(ready: DataFrame, asked: DataFrame, others: int, k: int, share: float) -> DataFrame:
    """The search among vectors of one length; each has ``others`` to be compared with."""
    sample = np.array([r.embedding for r in ready.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()], np.float64)
    coder = learn_coder(sample)
    bits = 8 * coder.codes(sample[:1]).shape[1]
    radius = learn_radius(sample, coder, k, share)

    indexed = materialize(ready.mapInArrow(_indexer(coder), "piece int, value int, vec_id long, embedding array<float>"))
    parts = indexed.groupBy("piece", "value").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    found = []
    while True:
        hits = materialize(_search(indexed, parts, asked, coder, radius, k))
        found.append(hits)
        enough = hits.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= min(k, others))
        if radius >= bits:
            break
        asked = materialize(asked.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"))
        if asked.isEmpty():
            break
        radius = min(bits, radius + PIECE)
    every = found[0]
    for hits in found[1:]:
        every = every.unionByName(hits)
    best = every.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return (best.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("near"))
            .select("query_id", F.posexplode("near").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def _indexer(coder: Coder):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for piece, value in enumerate(coder.codes(matrix(batch.column("embedding"))).T):
                    yield pa.RecordBatch.from_pydict({"piece": pa.array(np.full(len(value), piece, np.int32)), "value": pa.array(value.astype(np.int32)),
                                                      "vec_id": batch.column("vec_id").cast(pa.int64()), "embedding": batch.column("embedding")})

    return run


def _probes(coder: Coder, radius: int):
    """For each query and byte of its code, the values near enough for the pigeonhole argument."""
    apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = coder.codes(matrix(batch.column("embedding")))
            base, rest = divmod(radius, codes.shape[1])
            for piece, value in enumerate(codes.T):
                row, near = np.nonzero(apart[value] <= (base if piece <= rest else base - 1))
                own = batch.take(pa.array(row))
                yield pa.RecordBatch.from_pydict({"piece": pa.array(np.full(len(row), piece, np.int32)), "value": pa.array(near.astype(np.int32)),
                                                  "vec_id": own.column("vec_id").cast(pa.int64()), "embedding": own.column("embedding")})

    return run


def _search(indexed: DataFrame, parts: DataFrame, asked: DataFrame, coder: Coder, radius: int, k: int) -> DataFrame:
    key = ["piece", "value", "part"]
    columns = [*key, "asks", "vec_id", "embedding"]
    probes = asked.mapInArrow(_probes(coder, radius), indexed.schema).join(parts, ["piece", "value"])
    probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("asks", F.lit(1))
    rows = indexed.join(parts, ["piece", "value"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).withColumn("asks", F.lit(0))
    return (rows.select(columns).unionByName(probes.select(columns)).repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_ranker(key, coder, radius, k), "query_id long, vec_id long, score double"))


def _ranker(key: list[str], coder: Coder, radius: int, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in runs(batches, key):
            asks = group.column("asks").to_numpy() == 1
            if asks.all() or not asks.any():
                continue
            ids, x = group.column("vec_id").to_numpy(), matrix(group.column("embedding"))
            for start in range(0, int(asks.sum()), 1024):
                some = np.flatnonzero(asks)[start:start + 1024]
                held.append(_nearest(ids[some], x[some], ids[~asks], x[~asks], coder, radius, k))
                size += len(held[-1][0])
            if size > 500_000:
                held = [_best(held, k)]
                if len(held[0][0]) > 250_000:
                    yield _hits(held.pop())
                size = sum(len(h[0]) for h in held)
        if held:
            yield _hits(_best(held, k))

    return run


def _hits(found) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])


def _nearest(query_ids, queries, ids, x, coder: Coder, radius: int, k: int):
    """The ``k`` nearest vectors within the Hamming radius of each query, with all that tie for the last place."""
    within = np.bitwise_count(coder.codes(queries).view(np.uint8)[:, None] ^ coder.codes(x)[None]).sum(2) <= radius
    within &= query_ids[:, None] != ids
    squares = np.where(within, (queries ** 2).sum(1)[:, None] + (x ** 2).sum(1) - 2 * queries @ x.T, np.inf)
    last = np.partition(squares, k - 1, axis=1)[:, k - 1:k] if squares.shape[1] > k else np.full((len(squares), 1), np.inf)
    q, v = np.nonzero(within & (squares <= last + 1e-9 * (1 + np.abs(last))))
    return query_ids[q], ids[v], np.sqrt(((queries[q] - x[v]) ** 2).sum(1))


def _best(found, k: int):
    """The ``k`` best distinct hits of each query."""
    query, vec, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((score, vec, query))
    new = np.ones(len(order), bool)
    new[1:] = (query[order][1:] != query[order][:-1]) | (vec[order][1:] != vec[order][:-1])
    order = order[new]
    order = order[np.lexsort((vec[order], score[order], query[order]))]
    start = np.searchsorted(query[order], query[order])
    order = order[np.arange(len(order)) - start < k]
    return query[order], vec[order], score[order]
