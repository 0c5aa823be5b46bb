"""Declared schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType,
                               LongType, StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(18, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs, as the load jobs receive them.
ORDER_FEED = _schema(
    ("order_id", StringType()), ("customer_id", StringType()), ("restaurant_id", StringType()),
    ("driver_id", StringType()), ("items", ArrayType(StringType())), ("order_time", TimestampType()),
    ("status", StringType()), ("delivery_time", TimestampType()), ("total_amount", MONEY),
    ("source_root", StringType()), ("file_path", StringType()), ("file_modified", TimestampType()),
)
DELIVERY_DISTANCES = _schema(("order_id", StringType()), ("distance_km", DoubleType()))
MENU_DUMP = _schema(
    ("item_id", StringType()), ("restaurant_id", StringType()), ("item_name", StringType()),
    ("category", StringType()), ("base_price", MONEY), ("file_name", StringType()),
    ("dumped_at", TimestampType()),
)
DRIVER_ROSTER = _schema(
    ("driver_id", StringType()), ("name", StringType()), ("rating", DoubleType()),
    ("zone", StringType()), ("roster_date", DateType()), ("file_name", StringType()),
)
RESTAURANT_REPORTS = _schema(
    ("report_date", DateType()), ("restaurant_id", StringType()), ("avg_prep_time", DoubleType()),
    ("avg_rating", DoubleType()), ("orders_count", LongType()), ("cancel_rate", DoubleType()),
    ("avg_tip", DoubleType()), ("file_name", StringType()), ("arrived_at", TimestampType()),
)
WEATHER_READINGS = _schema(
    ("file_name", StringType()), ("weather_time", TimestampType()), ("temperature", DoubleType()),
    ("condition", StringType()), ("fetched_at", TimestampType()),
)
KPI_BATCHES = _schema(
    ("batch_no", LongType()), ("line_no", LongType()), ("order_date", StringType()),
    ("time_period", StringType()), ("zone", StringType()), ("weather_condition", StringType()),
    ("orders", StringType()), ("avg_delivery_min", StringType()), ("sla_breach_pct", StringType()),
)

RAW = {
    "order_feed": ORDER_FEED,
    "delivery_distances": DELIVERY_DISTANCES,
    "menu_dump": MENU_DUMP,
    "driver_roster": DRIVER_ROSTER,
    "restaurant_reports": RESTAURANT_REPORTS,
    "weather_readings": WEATHER_READINGS,
    "kpi_batches": KPI_BATCHES,
}

# Silver tables.
SILVER_ORDERS = _schema(
    ("order_id", StringType()), ("customer_id", StringType()), ("restaurant_id", StringType()),
    ("driver_id", StringType()), ("items", ArrayType(StringType())), ("order_time", TimestampType()),
    ("status", StringType()), ("delivery_time", TimestampType()), ("ingest_timestamp", TimestampType()),
)
SILVER_MENU_ITEMS = _schema(
    ("item_id", StringType()), ("restaurant_id", StringType()), ("item_name", StringType()),
    ("category", StringType()), ("base_price", MONEY), ("ingest_timestamp", TimestampType()),
)
SILVER_DRIVERS = _schema(
    ("driver_id", StringType()), ("name", StringType()), ("rating", DoubleType()),
    ("zone", StringType()), ("roster_date", DateType()),
)
SILVER_RESTAURANT_REPORTS = _schema(
    ("report_date", DateType()), ("restaurant_id", StringType()), ("avg_prep_time", DoubleType()),
    ("avg_rating", DoubleType()), ("orders_count", LongType()), ("cancel_rate", DoubleType()),
    ("avg_tip", DoubleType()), ("ingest_timestamp", TimestampType()),
)
SILVER_WEATHER = _schema(
    ("zone", StringType()), ("weather_time", TimestampType()), ("temperature", DoubleType()),
    ("condition", StringType()), ("ingest_timestamp", TimestampType()),
)
KPI_ROWS = _schema(
    ("batch_no", LongType()), ("line_no", LongType()), ("order_date", DateType()),
    ("time_period", StringType()), ("zone", StringType()), ("weather_condition", StringType()),
    ("orders", LongType()), ("avg_delivery_min", DoubleType()), ("sla_breach_pct", DoubleType()),
)

# Gold tables.
DIM_DRIVERS = _schema(
    ("driver_key", LongType()), ("driver_id", StringType()), ("name", StringType()),
    ("rating", DoubleType()), ("zone", StringType()), ("ingest_timestamp", TimestampType()),
    ("record_start_date", DateType()), ("record_end_date", DateType()), ("is_current", BooleanType()),
)
DIM_RESTAURANTS = _schema(
    ("restaurant_key", LongType()), ("restaurant_id", StringType()), ("cuisine_type", StringType()),
    ("avg_prep_time", DoubleType()), ("active_flag", BooleanType()), ("record_start_date", DateType()),
    ("record_end_date", DateType()), ("is_current", BooleanType()),
)
DIM_MENU_ITEMS = _schema(
    ("menu_item_key", LongType()), ("item_id", StringType()), ("item_name", StringType()),
    ("category", StringType()), ("base_price", MONEY), ("restaurant_id", StringType()),
    ("restaurant_key", LongType()), ("ingest_timestamp", TimestampType()),
)
FACT_ORDERS = _schema(
    ("order_key", LongType()), ("order_id", StringType()), ("driver_key", LongType()),
    ("restaurant_key", LongType()), ("order_time", TimestampType()), ("delivery_time", TimestampType()),
    ("status", StringType()), ("total_amount", MONEY), ("delivery_minutes", DoubleType()),
    ("sla_breached", BooleanType()), ("inserted_at", TimestampType()),
)
FACT_ORDER_ITEMS = _schema(
    ("order_item_key", LongType()), ("order_key", LongType()), ("menu_item_key", LongType()),
    ("quantity", LongType()), ("extended_price", MONEY),
)
