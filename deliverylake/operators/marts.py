"""Daily KPI marts computed from the order facts.

Each mart is one grouped aggregate by order date, KPI period and one
dimension.  Means of delivery time are taken over exact integer
microseconds, so the rounded result does not depend on how rows are split
across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylake import schemas
from deliverylake.functions.columns import delivery_minutes, order_hour, time_period, utc_date

MART_KEYS = ("order_date", "time_period")


def _elapsed_micros() -> Column:
    return F.unix_micros(F.col("delivery_time")) - F.unix_micros(F.col("order_time"))


def _half_up_ratio(num: str, den: str, scale: int) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``scale`` places, in integer arithmetic."""
    q = f"((abs({num}) * {2 * 10 ** scale} + {den}) div ({den} * 2))"
    return f"CAST(CASE WHEN {num} < 0 THEN -{q} ELSE {q} END AS DECIMAL(38,0)) / {10 ** scale}"


def mean_minutes_2dp() -> Column:
    """Mean delivery minutes, rounded half up to 2 places, exactly.

    Elapsed microseconds are summed as integers and the quotient is rounded
    in integer arithmetic, so the result does not depend on how rows are
    split across tasks and never suffers a second rounding.
    """
    total = "sum(CAST(unix_micros(delivery_time) - unix_micros(order_time) AS DECIMAL(20,0)))"
    den = "(CAST(count(delivery_time) AS DECIMAL(20,0)) * 60000000)"
    return F.expr(f"CASE WHEN count(delivery_time) > 0 THEN CAST({_half_up_ratio(total, den, 2)} "
                  f"AS DECIMAL(18,2)) END")


def breach_fraction_4dp() -> Column:
    """Breached orders / orders, rounded half up to 4 places, exactly."""
    return F.expr(f"CAST({_half_up_ratio('count_if(sla_breached)', 'count(1)', 4)} AS DECIMAL(5,4))")


def with_mart_keys(facts: DataFrame) -> DataFrame:
    return facts.withColumns({"order_date": utc_date("order_time"), "time_period": time_period("order_time")})


def delivered_with_zone(facts: DataFrame, drivers_dim: DataFrame) -> DataFrame:
    """Delivered orders whose driver has a zone, with mart keys and that zone."""
    zones = drivers_dim.where(F.col("zone").isNotNull()).select("driver_key", "zone")
    delivered = facts.where(F.col("status") == "DELIVERED")
    return with_mart_keys(delivered.join(zones, "driver_key", "inner"))


def _delivery_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("orders"), mean_minutes_2dp().alias("avg_delivery_min"),
            breach_fraction_4dp().alias("sla_breach_pct")]


def kpi_delivery_daily(facts: DataFrame, drivers_dim: DataFrame) -> DataFrame:
    """Delivered orders per date, period and zone: count, mean minutes, breach fraction."""
    return (delivered_with_zone(facts, drivers_dim).groupBy(*MART_KEYS, "zone")
            .agg(*_delivery_measures()))


def kpi_driver_performance_daily(delivery_daily: DataFrame) -> DataFrame:
    """The delivery mart under driver-performance names; the grain stays date, period and zone."""
    return delivery_daily.withColumnsRenamed({"orders": "total_deliveries",
                                              "avg_delivery_min": "avg_delivery_minutes"})


def kpi_weather_daily(facts: DataFrame, drivers_dim: DataFrame, weather: DataFrame) -> DataFrame:
    """The delivery mart further split by the weather of the order's zone and hour."""
    readings = weather.select("zone", F.col("weather_time").alias("_hour"),
                             F.col("condition").alias("weather_condition"))
    rows = (delivered_with_zone(facts, drivers_dim).withColumn("_hour", order_hour("order_time"))
            .join(readings, ["zone", "_hour"], "left"))
    return rows.groupBy(*MART_KEYS, "zone", "weather_condition").agg(*_delivery_measures())


def kpi_menu_item_sales(items: DataFrame, facts: DataFrame | None, menu_dim: DataFrame) -> DataFrame:
    """Items sold and sales per date, period and menu category, over orders of every status.

    ``items`` may already carry ``order_time``; otherwise it is looked up in
    ``facts`` by order key.
    """
    known = items.where(F.col("menu_item_key").isNotNull())
    if "order_time" not in known.columns:
        known = known.join(facts.select("order_key", "order_time"), "order_key")
    categories = menu_dim.select("menu_item_key", "category")
    rows = with_mart_keys(known.join(categories, "menu_item_key", "left"))
    return rows.groupBy(*MART_KEYS, "category").agg(
        F.sum("quantity").alias("total_items_sold"),
        F.coalesce(F.sum("extended_price"), F.lit(0)).cast(schemas.MONEY).alias("total_sales"))


def kpi_cuisine_performance(facts: DataFrame, restaurants_dim: DataFrame, key: str = "restaurant_key") -> DataFrame:
    """Delivered orders per date, period and restaurant cuisine: count, mean minutes, revenue; ``key`` names the restaurant."""
    cuisines = restaurants_dim.where(F.col("cuisine_type").isNotNull()).select(key, "cuisine_type")
    rows = with_mart_keys(facts.where(F.col("status") == "DELIVERED").join(cuisines, key))
    return rows.groupBy(*MART_KEYS, "cuisine_type").agg(
        F.count(F.lit(1)).alias("orders"), mean_minutes_2dp().alias("avg_delivery_min"),
        F.sum("total_amount").cast(schemas.MONEY).alias("revenue"))


# Accuracy of the stored summaries: a quantile's rank is off by well under a hundredth.
SKETCH_K = 1000


def delivery_time_summaries(orders: DataFrame) -> DataFrame:
    """Per order date and period: delivered orders and a mergeable summary of their delivery minutes."""
    delivered = orders.where((F.col("status") == "DELIVERED") & F.col("delivery_time").isNotNull())
    minutes = delivery_minutes("order_time", "delivery_time")
    return with_mart_keys(delivered).groupBy(*MART_KEYS).agg(
        F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double(minutes, SKETCH_K).alias("summary"))


def merged_quartiles(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Orders and quartiles of delivery minutes per ``keys``, from any rows of ``summaries``."""
    merged = summaries.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("summary", SKETCH_K).alias("summary"))
    return merged.select(*keys, "orders", *[F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(name)
                                            for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])


def trailing_quartiles(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Quartiles of each stored date and period over the ``days`` dates that end there."""
    ends = F.explode(F.sequence("order_date", F.date_add("order_date", days - 1)))
    spread = summaries.withColumn("order_date", ends)
    return merged_quartiles(spread.join(summaries.select(*MART_KEYS), list(MART_KEYS), "left_semi"), list(MART_KEYS)).orderBy(*MART_KEYS)
