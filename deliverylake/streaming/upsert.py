"""Keyed latest-wins upserts into partitioned Parquet tables, and the stream runner.

Parquet has no ``MERGE``.  An upsert reads the existing rows of the
partitions a micro-batch touches (named one by one in the filter, so the scan
opens no others), merges them with the new
rows by the same latest-wins rule as the batch load and publishes the
result with dynamic partition overwrite.  Only the touched
partitions are rewritten, and because the rule is latest-wins a replayed
micro-batch produces the same table.  Publishing is not atomic across
partitions: a reader may briefly see some partitions of a batch before
others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deliverylake.session import materialize
from deliverylake.sources.ingest import latest_by
from deliverylake.sources.sinks import clustered_for_write, read_if_exists
from deliverylake.streaming.key_index import KeyIndex


def partition_values(rows: DataFrame, partition_col: str) -> list:
    """The distinct values of a partition column: one for each calendar day or block of batches."""
    return [r[0] for r in rows.select(partition_col).distinct().collect()]


def of_partitions(table: DataFrame, partition_col: str, values: list | DataFrame) -> DataFrame:
    """The rows of ``table`` in the partitions ``values`` (a list or rows with them), null included; no other partition is read."""
    if isinstance(values, DataFrame):
        values = partition_values(values, partition_col)
    wanted = F.col(partition_col).isin([v for v in values if v is not None])
    return table.where(wanted | F.col(partition_col).isNull() if None in values else wanted)


def upsert_partitions(rows: DataFrame, path: str, keys: list[str], order: list[Column | str],
                      partition_col: str, places: KeyIndex | None = None,
                      before_merge: Callable[[DataFrame], None] | None = None) -> list:
    """Merge ``rows`` into the table at ``path``; return the values of the partitions touched.

    With ``places``, which holds the partition value of every stored key, a
    key keeps the value it was first stored under, even if a later version
    would compute another one (an order whose order time changes), so a key
    never has copies in two partitions.  New keys enter ``places`` before
    their rows are stored, so no stored row is ever missing there.
    ``before_merge`` gets the latest new row of each key before anything is stored.
    """
    payload = [c for c in rows.columns if c not in keys]
    if places is not None:
        rows = rows.withColumn(partition_col, F.min(partition_col).over(Window.partitionBy(*keys)))
    # One row per key from here on, so later steps move and write no version twice.
    rows = materialize(latest_by(rows, keys, order, payload))
    if before_merge is not None:
        before_merge(rows)
    if places is not None:
        # New keys already carry their value; only earlier ones are looked up.
        earlier = places.add(rows.select(*keys, partition_col)).withColumnRenamed(partition_col, "_placed")
        rows = (rows.join(earlier, keys, "left").withColumn(partition_col, F.coalesce("_placed", partition_col))
                .select(*keys, *payload))
    touched = partition_values(rows, partition_col)
    merged = rows
    existing = read_if_exists(rows.sparkSession, path)
    if existing is not None:
        held = of_partitions(existing, partition_col, touched).select(*keys, *payload)
        merged = latest_by(rows.unionByName(held), keys, order, payload)
    # Range clustering on (partition, key) before the write gives each task a
    # contiguous run of partition values: a few files per task instead of one
    # per partition value.  Dynamic overwrite stages the new files and
    # replaces a partition only at job commit, after every task has read the
    # old files it merges.
    clustered = clustered_for_write(merged, [partition_col], [k for k in keys if k != partition_col])
    (clustered.write.mode("overwrite").partitionBy(partition_col)
     .option("partitionOverwriteMode", "dynamic").option("compression", "zstd").parquet(path))
    return touched


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, resuming from ``checkpoint``, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
