"""Near-duplicate vectors: random-hyperplane hashing, exact cosine check, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from deliverylake.llm.arrow import matrix, runs
from deliverylake.llm.components import components
from deliverylake.session import materialize

#: Vectors of one label that share a bucket, on average.
BUCKET = 64
#: Vectors of one bucket that one group compares; fuller buckets are split.
PART = 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite, without null parts and not zero."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, miss: float = 1e-3, seed: int = 7) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Two rows link if their labels are equal and not null and the cosine of
    their vectors, in double precision, is at least ``threshold``.  Equal
    vectors are compared once and counted by their number.  Signs against
    random hyperplanes put vectors into buckets, in as many tables as it takes
    for a pair at the threshold to be missed with probability ``miss`` at most.
    A pair is counted in the first table where it meets.  The number of
    hyperplanes follows the number of vectors, so buckets stay small; those
    with many near copies are split into parts compared two by two.

    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, nor do rows without a label or an id; such a row is a
    component of its own.  Vectors of different length never link.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    fit = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    distinct = materialize(fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = min(60, max(4, math.ceil(math.log2(largest / BUCKET + 1))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    tables = max(1, math.ceil(math.log(miss) / math.log(1 - same)))

    bucket = ["label", "dims", "table", "code"]
    hashed = distinct.withColumn("dims", F.size("embedding")).mapInArrow(
        _hasher(bits, tables, seed), "label long, dims int, table int, code long, rep long, copies long, embedding array<float>")
    full = hashed.groupBy(bucket).count().where(F.col("count") > PART).select(*bucket, F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    parted = (hashed.join(full, bucket, "left").fillna(1, ["parts"])
              .withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(*bucket, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "rep", "copies", "embedding"))
    key = [*bucket, "low", "high"]
    found = materialize(parted.repartition(*key).sortWithinPartitions(*key)
                        .mapInArrow(_comparer(key, bits, tables, seed, threshold), "rep long, root long, links long"))

    linked = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(linked, "rep", "left").join(groups, F.col("rep") == F.col("id"), "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "rep").alias("component_id")))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _codes(x: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    planes = np.random.default_rng(seed).standard_normal((tables, bits, x.shape[1]))
    weights = 1 << np.arange(bits, dtype=np.int64)
    return np.stack([((x @ p.T > 0) * weights).sum(1) for p in planes])


def _hasher(bits: int, tables: int, seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy(zero_copy_only=False)
            for size in np.unique(dims):
                rows = batch.take(pa.array(np.flatnonzero(dims == size)))
                for table, code in enumerate(_codes(matrix(rows.column("embedding")), bits, tables, seed)):
                    yield pa.RecordBatch.from_pydict({
                        "label": rows.column("label").cast(pa.int64()), "dims": rows.column("dims"), "table": pa.array(np.full(len(code), table, np.int32)),
                        "code": pa.array(code), "rep": rows.column("rep"), "copies": rows.column("copies"), "embedding": rows.column("embedding")})

    return run


def _comparer(key: list[str], bits: int, tables: int, seed: int, threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for group in runs(batches, key):
            if group.num_rows > 1 and (found := _links(group, bits, tables, seed, threshold)):
                out.append(found)
            if sum(len(x[0]) for x in out) > 10_000:
                yield _linked(out)
                out = []
        if out:
            yield _linked(out)

    return run


def _linked(out) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["rep", "root", "links"])


def _links(group: pa.Table, bits: int, tables: int, seed: int, threshold: float):
    """Each linked vector of a group, the smallest one it reaches there, and the rows it links with."""
    low, high, table = (group.column(c)[0].as_py() for c in ("low", "high", "table"))
    x = matrix(group.column("embedding"))
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    if low != high:
        part = group.column("part").to_numpy()
        near &= part[:, None] != part
    if not near.any():
        return None
    if table:
        some = np.flatnonzero(near.any(1))
        near, group = near[np.ix_(some, some)], group.take(pa.array(some))
        for code in _codes(matrix(group.column("embedding")), bits, tables, seed)[:table]:
            near &= code[:, None] != code
    ids, copies = group.column("rep").to_numpy(), group.column("copies").to_numpy()
    links, root = near @ copies, ids.copy()
    left = links > 0
    for at in np.argsort(ids):
        if left[at]:
            reached, edge = np.zeros(len(ids), bool), np.arange(len(ids)) == at
            while edge.any():
                reached |= edge
                edge = near[edge].any(0) & ~reached
            root[reached], left[reached] = ids[at], False
    some = links > 0
    return ids[some], root[some], links[some]
