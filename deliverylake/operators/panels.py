"""Dashboard panels over clean KPI rows.

Three different breach rates appear here and are kept apart:

* mean of rates   -- the unweighted mean of the rows' ``sla_breach_pct`` x 100
  (``sla_by_zone``, ``daily_sla_trend``);
* whole row       -- all of a row's orders count as breached when the row's
  average is above the promise; breached orders / orders x 100
  (``sla_by_weather``, ``sla_by_time_period``, ``driver_zone_performance``);
* per order       -- computed from order facts in the marts.

"Weighted time" is ``sum(avg_delivery_min x orders) / sum(orders)``, 0 without
orders.  All panels are grouped aggregates with partial (map-side)
aggregation; their outputs hold one row per zone, condition, period or
date, so the few global orderings below run over bounded inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylake.functions.columns import (KPI_PERIODS, SLA_LIMIT_MINUTES, delay_minutes,
                                            performance_band, ratio_or_zero,
                                            round_half_ceiling, DELAY_BAND_LIMITS, TIME_BAND_LIMITS)
from deliverylake.operators.quantiles import discrete_quantiles


def _whole_row_sums():
    """Exact per-group sums from which whole-row breach and weighted time follow."""
    return [
        F.sum("orders").alias("orders"),
        F.sum(F.when(F.col("avg_delivery_min") > SLA_LIMIT_MINUTES, F.col("orders")).otherwise(F.lit(0)))
        .alias("breached_orders"),
        F.sum(F.col("avg_delivery_min") * F.col("orders")).alias("minute_orders"),
    ]


def _whole_row_rates(rounded: bool = True):
    breach = ratio_or_zero(F.col("breached_orders"), F.col("orders")) * 100
    minutes = ratio_or_zero(F.col("minute_orders"), F.col("orders"))
    if rounded:
        breach, minutes = round_half_ceiling(breach, 1), round_half_ceiling(minutes, 1)
    return breach.alias("breach_pct"), minutes.alias("avg_delivery_min")


def _disc_quantile(col: str, p: float):
    """``x[floor(p*n)]`` of the ascending order, as ``percentile_disc(1 - p)`` over descending x."""
    return F.expr(f"percentile_disc({1.0 - p!r}) WITHIN GROUP (ORDER BY {col} DESC)")


def latest_kpi_date_rows(kpi: DataFrame) -> DataFrame:
    """Every clean KPI row dated on the greatest order date (a scalar subquery, run once)."""
    latest = kpi.agg(F.max("order_date")).scalar()
    return kpi.filter(F.col("order_date") == latest)


def split_kpi_history(kpi: DataFrame) -> DataFrame:
    """Label rows 'history' up to the middle distinct date d[floor(n/2)], 'live' after it.

    The cut is a discrete percentile over the distinct dates, computed by a
    partial aggregate rather than by sorting the dates in one task.
    """
    dated = kpi.filter(F.col("order_date").isNotNull())
    days = dated.select(F.unix_date("order_date").alias("d")).distinct()
    cut = days.agg(F.date_from_unix_date(_disc_quantile("d", 0.5).cast("int"))).scalar()
    return dated.select("batch_no", "line_no", "order_date",
                        F.when(F.col("order_date") <= cut, "history").otherwise("live").alias("segment"))


def sla_by_zone(kpi: DataFrame) -> DataFrame:
    """Per zone: mean of row breach rates x 100, unweighted mean minutes, total orders."""
    return (kpi.filter(F.col("zone") != "").groupBy("zone")
            .agg((F.avg("sla_breach_pct") * 100).alias("breach_pct"),
                 F.avg("avg_delivery_min").alias("avg_delivery_min"),
                 F.sum("orders").alias("total_orders")))


def zone_daily_series(kpi: DataFrame) -> DataFrame:
    """Per date and zone: orders and weighted delivery time."""
    return (kpi.filter(F.col("order_date").isNotNull() & (F.col("zone") != ""))
            .groupBy("order_date", "zone").agg(*_whole_row_sums())
            .select("order_date", "zone", "orders",
                    ratio_or_zero(F.col("minute_orders"), F.col("orders")).alias("avg_delivery_min")))


def sla_by_weather(kpi: DataFrame) -> DataFrame:
    """Per condition: whole-row breach %, weighted minutes (both 1 place), orders; worst first."""
    out = (kpi.filter(F.col("weather_condition") != "").groupBy("weather_condition")
           .agg(*_whole_row_sums())
           .select("weather_condition", *_whole_row_rates(), "orders"))
    return out.orderBy(F.desc("breach_pct"), "weather_condition")


def periods_frame(spark) -> DataFrame:
    return spark.createDataFrame([(p, i) for i, p in enumerate(KPI_PERIODS)], "time_period string, _pos int")


def sla_by_time_period(kpi: DataFrame) -> DataFrame:
    """Always four rows, Morning to Night: whole-row breach %, weighted minutes, orders."""
    sums = (kpi.filter(F.col("time_period").isin(*KPI_PERIODS)).groupBy("time_period")
            .agg(*_whole_row_sums()))
    full = periods_frame(kpi.sparkSession).join(F.broadcast(sums), "time_period", "left")
    full = full.select("time_period", "_pos", F.coalesce("orders", F.lit(0)).alias("orders"),
                       F.coalesce("breached_orders", F.lit(0)).alias("breached_orders"),
                       F.coalesce("minute_orders", F.lit(0.0)).alias("minute_orders"))
    return full.orderBy("_pos").select("time_period", *_whole_row_rates(), "orders")


def period_quartiles(kpi: DataFrame) -> DataFrame:
    """Per period: min, q1, median, q3, max of the rows' mean minutes, x[floor(p*n)] (no interpolation).

    The quartiles come from distributed ranks, so a period's values are
    never gathered in one task however large the feed grows.
    """
    rows = kpi.filter(F.col("time_period").isin(*KPI_PERIODS)).select("time_period", "avg_delivery_min")
    x = F.col("avg_delivery_min")
    ends = rows.groupBy("time_period").agg(F.min(x).alias("min_min"), F.max(x).alias("max_min"))
    quarts = discrete_quantiles(rows, "time_period", "avg_delivery_min", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    stats = ends.join(quarts, "time_period")
    full = periods_frame(kpi.sparkSession).join(F.broadcast(stats), "time_period", "left")
    cols = ["min_min", "q1", "median", "q3", "max_min"]
    return full.orderBy("_pos").select("time_period", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])


def driver_zone_performance(kpi: DataFrame) -> DataFrame:
    """Per zone: orders, weighted minutes, mean delay beyond the promise, whole-row breach %."""
    out = (kpi.filter(F.col("zone") != "").groupBy("zone")
           .agg(*_whole_row_sums(), F.avg(delay_minutes("avg_delivery_min")).alias("_delay"))
           .select("zone", "orders",
                   round_half_ceiling(ratio_or_zero(F.col("minute_orders"), F.col("orders")), 1)
                   .alias("avg_delivery_min"),
                   round_half_ceiling(F.col("_delay"), 1).alias("avg_delay_min"),
                   round_half_ceiling(ratio_or_zero(F.col("breached_orders"), F.col("orders")) * 100, 1)
                   .alias("breach_pct")))
    return out.orderBy(F.desc("orders"), "zone")


def weighted_time_by_zone(kpi: DataFrame) -> DataFrame:
    """Per zone: unrounded weighted minutes and orders, ranked slowest first."""
    sums = kpi.filter(F.col("zone") != "").groupBy("zone").agg(*_whole_row_sums())
    out = sums.select("zone", ratio_or_zero(F.col("minute_orders"), F.col("orders")).alias("avg_delivery_min"),
                      "orders")
    # one row per zone: the ranking window sorts a bounded set
    w = Window.orderBy(F.desc("avg_delivery_min"), "zone")
    return out.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def daily_sla_trend(kpi: DataFrame) -> DataFrame:
    """Per date: mean of row breach rates x 100 and total orders, oldest first; gaps stay gaps."""
    return (kpi.filter(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg((F.avg("sla_breach_pct") * 100).alias("breach_pct"), F.sum("orders").alias("orders"))
            .orderBy("order_date"))


def zone_performance_bands(zone_perf: DataFrame) -> DataFrame:
    """Label each zone's (rounded) time and delay as good, warning or poor."""
    return zone_perf.select(
        "zone", "avg_delivery_min",
        performance_band("avg_delivery_min", *TIME_BAND_LIMITS).alias("time_band"),
        "avg_delay_min",
        performance_band("avg_delay_min", *DELAY_BAND_LIMITS).alias("delay_band"),
    ).orderBy("zone")
