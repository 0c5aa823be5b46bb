"""Raw-to-silver load jobs: validate, keep the current version of each record, stamp.

Every "latest version wins" rule is one ``row_number() == 1`` window per
key, ordered by the version ordering and then by the payload, so the choice
is deterministic whatever the partitioning or file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylake.functions.columns import trim_text, zone_from_filename

# Order fields a version must carry; ``driver_id`` and ``delivery_time`` may be null.
REQUIRED_ORDER_FIELDS = ("order_id", "customer_id", "restaurant_id", "items", "order_time", "status")

ORDER_PAYLOAD = ("customer_id", "restaurant_id", "driver_id", "items", "order_time", "status",
                 "delivery_time")


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str], payload: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the payload of the row with the greatest ``order`` tuple.

    A ``row_number() == 1`` window per key: one shuffle on the key and one
    sort after it.  Without the explicit shuffle Spark would also sort every
    input split before it, though few rows of a key share a split.
    The payload itself ends the ordering (non-null before null), so rows
    tied on the whole ordering resolve the same way on every run.
    """
    def col(c):
        return F.col(c) if isinstance(c, str) else c

    ranking = [col(o).desc_nulls_last() for o in order] + [col(p).desc_nulls_last() for p in payload]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*ranking))
    out = [col(p) for p in payload]
    return df.repartition(*keys).withColumn("_rank", first).where(F.col("_rank") == 1).select(*keys, *out)


def validate_orders(feed: DataFrame) -> DataFrame:
    """Fail the job on any order version that lacks a required field.

    The check is folded into ``order_id`` itself, which every later step
    reads, so the optimizer cannot prune it away.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_ORDER_FIELDS]))
    message = F.concat(F.lit("order version without required field(s) "), F.array_join(missing, ", "),
                       F.lit(" in "), F.coalesce(F.col("file_path"), F.lit("<unknown file>")))
    return feed.withColumn("order_id", F.when(F.size(missing) == 0, F.col("order_id"))
                           .otherwise(F.raise_error(message)))


def order_version_rank() -> list[Column]:
    """Ordering of order versions: DELIVERED over PLACED, then newest file, path and root."""
    return [F.when(F.col("status") == "DELIVERED", 1).otherwise(0).alias("_delivered"),
            F.col("file_modified"), F.col("file_path"), F.col("source_root")]


def ingest_orders(feed: DataFrame) -> DataFrame:
    """Silver orders: one current version per ``order_id``; ``total_amount`` is dropped."""
    versions = validate_orders(feed).withColumn("ingest_timestamp", F.col("file_modified"))
    return latest_by(versions, ["order_id"], order_version_rank(),
                     list(ORDER_PAYLOAD) + ["ingest_timestamp"])


def ingest_menu_items(dump: DataFrame) -> DataFrame:
    """Silver menu items: per ``item_id`` the row of the newest dump (then greatest file name)."""
    rows = dump.withColumn("ingest_timestamp", F.col("dumped_at"))
    return latest_by(rows, ["item_id"], ["dumped_at", "file_name"],
                     ["restaurant_id", "item_name", "category", "base_price", "ingest_timestamp"])


def ingest_drivers(roster: DataFrame) -> DataFrame:
    """Silver drivers: per ``driver_id`` the row of the latest roster that lists the driver."""
    return latest_by(roster, ["driver_id"], ["roster_date", "file_name"],
                     ["name", "rating", "zone", "roster_date"])


def ingest_restaurant_reports(reports: DataFrame) -> DataFrame:
    """Silver reports: per (date, restaurant) the last arrival, regular and late files alike."""
    rows = reports.withColumn("ingest_timestamp", F.col("arrived_at"))
    return latest_by(rows, ["report_date", "restaurant_id"], ["arrived_at", "file_name"],
                     ["avg_prep_time", "avg_rating", "orders_count", "cancel_rate", "avg_tip",
                      "ingest_timestamp"])


def ingest_weather(readings: DataFrame) -> DataFrame:
    """Silver weather: zone from the file name, one row per (zone, hour), newest response wins."""
    rows = (readings.withColumn("zone", zone_from_filename("file_name"))
            .withColumn("ingest_timestamp", F.col("fetched_at")))
    return latest_by(rows, ["zone", "weather_time"], ["fetched_at", "file_name"],
                     ["temperature", "condition", "ingest_timestamp"])


DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?$"


def clean_kpi_rows(lines: DataFrame) -> DataFrame:
    """Tolerant typing of KPI CSV lines; every line is kept.

    Text is trimmed of spaces, tabs and carriage returns; a missing text
    becomes ''; a date that does not parse as yyyy-MM-dd becomes null; an
    empty or unparseable number becomes 0 (so do NaN, Infinity and numbers
    with a type suffix).
    """
    def text(c):
        return F.coalesce(trim_text(F.col(c)), F.lit(""))

    def number(c, dtype):
        written = trim_text(F.col(c))
        parsed = F.when(written.rlike(DECIMAL_NUMBER), written.try_cast(dtype))
        return F.coalesce(parsed, F.lit(0).cast(dtype))

    return lines.select(
        "batch_no", "line_no",
        F.try_to_date(trim_text(F.col("order_date")), "yyyy-MM-dd").alias("order_date"),
        text("time_period").alias("time_period"),
        text("zone").alias("zone"),
        text("weather_condition").alias("weather_condition"),
        number("orders", "bigint").alias("orders"),
        number("avg_delivery_min", "double").alias("avg_delivery_min"),
        number("sla_breach_pct", "double").alias("sla_breach_pct"),
    )


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast the columns of ``schema`` in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
