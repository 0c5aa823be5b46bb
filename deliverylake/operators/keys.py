"""Dense surrogate keys (1..N in a given order) without a single-task sort.

A global ``row_number()`` would move every row into one task.  Instead the
rows are range-partitioned on the ordering columns and sorted within each
partition; ``monotonically_increasing_id`` then counts rows inside each
partition.  The table is checkpointed at that point, because range bounds
come from sampling and a re-evaluation could draw different bounds.  One
count per partition gives each partition's offset (a table with one row per
partition, so broadcasting it is bounded by the partition count), and the
key is offset + position within the partition + 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylake.session import materialize

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def with_dense_key(df: DataFrame, order_cols: list[str], key: str, partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering the rows 1..N in ascending order of ``order_cols``.

    ``order_cols`` should be unique per row; ties get distinct keys in an
    arbitrary order.  Without ``order_cols`` the rows are numbered as they lie.
    The result is materialised in the shared folder.
    """
    # Without an explicit count adaptive execution sizes the ranges from the
    # real data (a small dimension gets a few tasks); coalesced ranges stay
    # contiguous, so partition order is still key order.
    ranged = df
    if order_cols:
        ranged = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
        ranged = ranged.sortWithinPartitions(*order_cols)
    ranged = ranged.withColumn("_mono", F.monotonically_increasing_id())
    ranged = materialize(ranged.withColumn("_part", F.shiftright(F.col("_mono"), _POSITION_BITS)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # one row per partition: a bounded, small running sum
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    keyed = ranged.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(key, (F.col("_offset") + position + 1).cast("bigint")).drop("_mono", "_part", "_offset")


def with_group_rank(df: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Add ``_r`` (0-based position in ``order_cols`` order within the group) and ``_n`` (group size).

    Uses the distributed numbering above plus one aggregate with a row per
    group, so no group is ever sorted in a single task.  The per-group table
    is broadcast; callers use it where groups are few (zones, dates, buckets).
    """
    numbered = with_dense_key(df, [*group_cols, *order_cols], "_idx")
    bounds = numbered.groupBy(*group_cols).agg(F.min("_idx").alias("_start"), F.count(F.lit(1)).alias("_n"))
    return (numbered.join(F.broadcast(bounds), group_cols)
            .withColumn("_r", F.col("_idx") - F.col("_start")).drop("_idx", "_start"))


def running_sum(df: DataFrame, order_col: str, value: str, out: str) -> DataFrame:
    """Running total of ``value`` in ``order_col`` order without a single-task window.

    Rows are numbered in order (range-partitioned), each range partition
    gets its local running sum and the total of the ranges before it.
    """
    ranged = materialize(df.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumn("_local", F.sum(value).over(local))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition
    offsets = totals.select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return (with_local.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_off") + F.col("_local")).drop("_part", "_local", "_off"))
