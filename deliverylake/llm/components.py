"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from deliverylake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours the smallest id it knows, then its smaller ones.  The number of
    links never grows, each round is a pair of grouped minima and joins, and
    the rounds needed grow with the logarithm of the graph's size.  Links with
    a null end are ignored.
    """
    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a is not null and b is not null and a <> b").distinct())
    state = _state(now)
    while state[0]:
        now = materialize(_to_smaller(_to_larger(now)))
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
