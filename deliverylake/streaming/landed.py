"""Live load of landed files: new order and report files bring silver, order facts and the cuisine mart up to date.

The streams remember in their checkpoints which files they have read.  Every
table keeps the latest version of its rows, so arrival order, repeated records
and replayed micro-batches do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliverylake.operators import marts, warehouse as wh
from deliverylake.sources.exports import read_export
from deliverylake.sources.sinks import clustered_for_write, read_if_exists
from deliverylake.streaming.orders import VERSION_COLUMNS, order_versions, upsert_order_versions
from deliverylake.streaming.reports import stream_late_reports
from deliverylake.streaming.upsert import of_partitions, run_to_completion


def update_facts(batch: DataFrame, menu: DataFrame, state: str) -> None:
    """Upsert a micro-batch of order versions into silver and rebuild the facts of the dates it touched."""
    touched = upsert_order_versions(batch, f"{state}/silver_orders")
    orders = of_partitions(batch.sparkSession.read.parquet(f"{state}/silver_orders"), "order_date", touched)
    facts = wh.priced_orders(orders.drop(*VERSION_COLUMNS), menu)  # which file an order came from stays in silver
    (clustered_for_write(facts, ["order_date"], ["order_id"]).write.mode("overwrite").partitionBy("order_date")
     .option("partitionOverwriteMode", "dynamic").option("compression", "zstd").parquet(f"{state}/order_facts"))


def load_landed_files(spark: SparkSession, folder: str, menu: DataFrame, state: str) -> DataFrame:
    """Read the files that landed in ``folder`` since the last call and return the republished cuisine mart.

    ``folder`` holds one folder of order files and one of report files.  ``state`` keeps the tables and checkpoints between
    calls.  The mart is computed from all facts, because a restaurant's first
    report admits its earlier orders too.
    """
    reports = read_export(spark, folder, "restaurant_reports", stream=True)
    stream_late_reports(reports, f"{state}/silver_reports", f"{state}/_reports_checkpoint")
    versions = read_export(spark, folder, "order_feed", stream=True)
    run_to_completion(versions.writeStream.foreachBatch(lambda batch, _id: update_facts(batch, menu, state)), f"{state}/_orders_checkpoint")
    # a table that no record has reached yet is as empty as its input
    known = read_if_exists(spark, f"{state}/silver_reports")
    known = known if known is not None else read_export(spark, folder, "restaurant_reports")
    facts = read_if_exists(spark, f"{state}/order_facts")
    facts = facts if facts is not None else wh.priced_orders(order_versions(read_export(spark, folder, "order_feed")), menu)
    mart = marts.kpi_cuisine_performance(facts, wh.reporting_cuisines(known, menu), "restaurant_id")
    mart.write.mode("overwrite").parquet(f"{state}/kpi_cuisine_performance")
    return spark.read.parquet(f"{state}/kpi_cuisine_performance")
