"""Late restaurant reports: a stream upsert on (report date, restaurant), last arrival wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylake.streaming.upsert import run_to_completion, upsert_partitions

REPORT_COLUMNS = ("report_date", "restaurant_id", "avg_prep_time", "avg_rating", "orders_count", "cancel_rate",
                  "avg_tip", "ingest_timestamp")


def report_versions(reports: DataFrame) -> DataFrame:
    """Report rows in the stored layout; ``file_name`` is kept to break arrival-time ties."""
    return reports.select(*[c for c in REPORT_COLUMNS if c != "ingest_timestamp"],
                          F.col("arrived_at").alias("ingest_timestamp"), "file_name")


def upsert_reports(batch: DataFrame, table_path: str) -> list:
    """Merge one micro-batch into the stored reports, none dropped for lateness; return the report dates touched."""
    return upsert_partitions(report_versions(batch), table_path, ["report_date", "restaurant_id"],
                             ["ingest_timestamp", "file_name"], "report_date")


def stream_late_reports(reports_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    writer = reports_stream.writeStream.foreachBatch(lambda df, _id: upsert_reports(df, table_path))
    run_to_completion(writer, checkpoint)


def read_stored_reports(spark, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*REPORT_COLUMNS)
