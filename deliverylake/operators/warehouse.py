"""Star schema: three dimensions with dense surrogate keys and two order facts.

Dimension lookups are left joins, so a fact row is never lost or repeated
for a missing dimension row.  No join carries a hint: adaptive execution
broadcasts a side whose real size allows it and splits skewed keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylake import schemas
from deliverylake.functions.columns import delivery_minutes, order_hour, sla_breached
from deliverylake.operators.keys import with_dense_key
from deliverylake.sources.ingest import conform

# Initial SCD-2 stamp: every dimension row is the current version from the
# first load date until the open-ended sentinel.
RECORD_START_DATE = dt.date(2024, 4, 1)
RECORD_END_DATE = dt.date(9999, 12, 31)

def stamp_current_version(df: DataFrame, start: dt.date = RECORD_START_DATE) -> DataFrame:
    return df.withColumns({
        "record_start_date": F.lit(start),
        "record_end_date": F.lit(RECORD_END_DATE),
        "is_current": F.lit(True),
    })


def _run_time(run_ts) -> Column:
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()


def dim_drivers(drivers: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per silver driver, keyed 1..N in text order of ``driver_id``."""
    keyed = with_dense_key(drivers.select("driver_id", "name", "rating", "zone"), ["driver_id"], "driver_key")
    return conform(stamp_current_version(keyed.withColumn("ingest_timestamp", _run_time(run_ts))),
                   schemas.DIM_DRIVERS)


def last_prep_time(reports: DataFrame) -> DataFrame:
    """Per restaurant, the prep time of the latest report date that has one."""
    return (reports.where(F.col("avg_prep_time").isNotNull()).groupBy("restaurant_id")
            .agg(F.max_by("avg_prep_time", "report_date").alias("avg_prep_time")))


def restaurant_cuisine(menu: DataFrame) -> DataFrame:
    """Per restaurant, the category most of its menu items carry; ties to the first name."""
    counts = menu.groupBy("restaurant_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col("category").isNotNull(),
                        F.struct((-F.col("_n")).alias("_k"), F.col("category").alias("category"))))
    return counts.groupBy("restaurant_id").agg(best.alias("_b")).select(
        "restaurant_id", F.col("_b.category").alias("cuisine_type"))


def dim_restaurants(reports: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per restaurant that reports: key, last known prep time, cuisine, version stamp."""
    ids = reports.select("restaurant_id").distinct()
    keyed = with_dense_key(ids, ["restaurant_id"], "restaurant_key")
    out = (keyed.join(last_prep_time(reports), "restaurant_id", "left")
           .join(restaurant_cuisine(menu), "restaurant_id", "left")
           .withColumn("active_flag", F.lit(True)))
    return conform(stamp_current_version(out), schemas.DIM_RESTAURANTS)


def dim_menu_items(menu: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Every silver menu item with its key and its restaurant's key (null if the restaurant has none)."""
    keyed = with_dense_key(menu, ["item_id"], "menu_item_key")
    rkeys = restaurants.select("restaurant_id", "restaurant_key")
    return conform(keyed.join(rkeys, "restaurant_id", "left"), schemas.DIM_MENU_ITEMS)


def keyed_orders(orders: DataFrame) -> DataFrame:
    """Silver orders numbered 1..N in text order of ``order_id`` (materialised)."""
    cols = ["order_id", "driver_id", "restaurant_id", "items", "order_time", "delivery_time", "status"]
    return with_dense_key(orders.select(*cols), ["order_id"], "order_key")


def item_rows(orders_keyed: DataFrame, menu_dim: DataFrame) -> DataFrame:
    """Numbered, priced item rows that still carry their order's ``order_time`` (materialised).

    Marts that need the order time of an item read it here instead of
    joining the item facts back to the order facts.
    """
    exploded = orders_keyed.select("order_key", "order_time", F.posexplode_outer("items").alias("_pos", "item_id"))
    prices = menu_dim.select("item_id", "menu_item_key", "base_price")
    priced = (exploded.join(prices, "item_id", "left")
              .withColumn("_pos", F.coalesce(F.col("_pos"), F.lit(0))))
    numbered = with_dense_key(priced, ["order_key", "_pos"], "order_item_key")
    return numbered.withColumns({"quantity": F.lit(1).cast("bigint"), "extended_price": F.col("base_price")})


def fact_order_items(orders_keyed: DataFrame, menu_dim: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """One row per list element (repeats kept; an empty list gives one row with a null item).

    ``order_item_key`` numbers the rows by order key, then list position.
    """
    rows = rows if rows is not None else item_rows(orders_keyed, menu_dim)
    return conform(rows, schemas.FACT_ORDER_ITEMS)


def order_totals(items: DataFrame) -> DataFrame:
    """Sum of the known item prices of each order; 0 when none is known."""
    return items.groupBy("order_key").agg(
        F.coalesce(F.sum("extended_price"), F.lit(0)).cast(schemas.MONEY).alias("total_amount"))


def fact_orders(orders_keyed: DataFrame, items: DataFrame, drivers_dim: DataFrame,
                restaurants_dim: DataFrame, run_ts: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per order, undelivered included: keys, menu-priced total, minutes and breach flag.

    The columns ``keep`` of ``orders_keyed`` follow those of the fact table.
    """
    minutes = delivery_minutes("order_time", "delivery_time")
    out = (orders_keyed
           .join(order_totals(items), "order_key", "left")
           .join(drivers_dim.select("driver_id", "driver_key"), "driver_id", "left")
           .join(restaurants_dim.select("restaurant_id", "restaurant_key"), "restaurant_id", "left")
           .withColumns({"total_amount": F.coalesce(F.col("total_amount"), F.lit(0).cast(schemas.MONEY)),
                         "delivery_minutes": minutes,
                         "sla_breached": sla_breached(minutes),
                         "inserted_at": _run_time(run_ts)}))
    facts = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FACT_ORDERS.fields]
    return out.select(*facts, *keep)


def priced_orders(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """``orders`` with their menu-priced total in place of their items; items without a known price count 0."""
    totals = (orders.select("order_id", F.explode("items").alias("item_id")).join(menu.select("item_id", "base_price"), "item_id")
              .groupBy("order_id").agg(F.sum("base_price").alias("total_amount")))
    return (orders.drop("items", "total_amount").join(totals, "order_id", "left")
            .withColumn("total_amount", F.coalesce("total_amount", F.lit(0)).cast(schemas.MONEY)))


def reporting_cuisines(reports: DataFrame, menu: DataFrame) -> DataFrame:
    """``(restaurant_id, cuisine_type)`` of the restaurants that report and have a menu."""
    return restaurant_cuisine(menu).join(reports.select("restaurant_id").distinct(), "restaurant_id")


def orders_with_weather(orders: DataFrame, drivers: DataFrame, weather: DataFrame) -> DataFrame:
    """Every order with the weather of its driver's zone in the hour it was placed (null if unknown)."""
    zones = drivers.select("driver_id", "zone")
    placed = (orders.select("order_id", "driver_id", "order_time")
              .join(zones, "driver_id", "left")
              .withColumn("order_hour", order_hour("order_time")))
    readings = weather.select("zone", F.col("weather_time").alias("order_hour"),
                             F.col("condition").alias("weather_condition"), "temperature")
    return (placed.join(readings, ["zone", "order_hour"], "left")
            .select("order_id", "zone", "order_hour", "weather_condition", "temperature"))


def hourly_weather_fallback(orders: DataFrame, weather: DataFrame) -> DataFrame:
    """Every order with the weather of the greatest zone that has a reading in its hour."""
    per_hour = (weather.groupBy(F.col("weather_time").alias("order_hour"))
                .agg(F.max(F.struct("zone", "condition", "temperature")).alias("_w")))
    placed = orders.select("order_id", order_hour("order_time").alias("order_hour"))
    return (placed.join(per_hour, "order_hour", "left")
            .select("order_id", "order_hour", F.col("_w.zone").alias("weather_zone"),
                    F.col("_w.condition").alias("weather_condition"),
                    F.col("_w.temperature").alias("temperature")))
