"""One-row insights computed from the dashboard panels.

Each function reads a panel's rows (one per zone, condition, period or
date) and returns a single typed row.  "Highest value, ties to the first
key" is a ``min`` over a struct of (negated value, tie key), which is an
ordinary partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylake.functions.columns import period_rank, round_half_ceiling

# Breach-target rule: the target is the larger of this floor and this share
# of the mean daily breach rate.
TARGET_FLOOR_PCT = 25.0
TARGET_SHARE = 0.8

# Trend verdict thresholds (percent): a normalised slope below this is
# stable; an edge change beyond +/- this is improved / worsened.
STABLE_SLOPE_PCT = 3.0
EDGE_CHANGE_PCT = 5.0
EDGE_DAYS = 3
MIN_TREND_DAYS = 3
MIN_CORRELATION_DAYS = 5


def _top(value: str, *tie: Column) -> Column:
    """Struct of the row with the highest ``value``; ties go to the smallest ``tie`` tuple."""
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct((-v).alias("_k"), *tie, v.alias("v"))))


def zone_insights(zones: DataFrame) -> DataFrame:
    """Worst-breach, slowest and busiest zone, mean zone breach rate, total orders."""
    z = F.col("zone").alias("key")
    agg = zones.agg(
        _top("breach_pct", z).alias("w"), _top("avg_delivery_min", z).alias("s"),
        _top("total_orders", z).alias("b"),
        F.avg("breach_pct").alias("mean_breach_pct"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"))
    return agg.select(
        F.col("w.key").alias("worst_breach_zone"), F.col("w.v").alias("worst_breach_pct"),
        F.col("s.key").alias("slowest_zone"), F.col("s.v").alias("slowest_min"),
        F.col("b.key").alias("busiest_zone"), F.col("b.v").alias("busiest_orders"),
        "mean_breach_pct", "total_orders")


def workload_insights(zone_perf: DataFrame) -> DataFrame:
    """Busiest zone, zone with the longest delay, workload spread and bottleneck flag."""
    z = F.col("zone").alias("key")
    agg = zone_perf.agg(_top("orders", z).alias("b"), _top("avg_delay_min", z).alias("d"),
                        F.avg("orders").alias("_mean"), F.sum("orders").alias("total_orders"))
    return agg.select(
        F.col("b.key").alias("busiest_zone"), F.col("b.v").alias("busiest_orders"),
        F.col("d.key").alias("longest_delay_zone"), F.col("d.v").alias("longest_delay_min"),
        F.when(F.col("_mean") != 0, F.col("b.v") / F.col("_mean")).alias("spread"),
        F.coalesce(F.col("b.key") == F.col("d.key"), F.lit(False)).alias("bottleneck"),
        F.col("total_orders").cast("bigint").alias("total_orders"))


def period_insights(periods: DataFrame) -> DataFrame:
    """Worst-breach and slowest period (ties to the earlier period) and the Evening-Morning gap."""
    tie = (period_rank("time_period").alias("_pos"), F.col("time_period").alias("key"))

    def minutes_of(name):
        return F.max(F.when(F.col("time_period") == name, F.col("avg_delivery_min")))

    agg = periods.agg(_top("breach_pct", *tie).alias("w"), _top("avg_delivery_min", *tie).alias("s"),
                      (minutes_of("Evening") - minutes_of("Morning")).alias("_gap"),
                      F.sum("orders").alias("total_orders"))
    return agg.select(
        F.col("w.key").alias("worst_period"), F.col("w.v").alias("worst_breach_pct"),
        F.col("s.key").alias("slowest_period"), F.col("s.v").alias("slowest_min"),
        F.abs("_gap").alias("evening_gap_min"),
        F.when(F.col("_gap") > 0, "slower").otherwise("faster").alias("evening_direction"),
        F.col("total_orders").cast("bigint").alias("total_orders"))


def weather_impact(weather: DataFrame, baseline: str = "Sunny") -> DataFrame:
    """Worst condition and how far it, Rain and Snow lag behind the baseline condition."""
    def of(name, col):
        return F.max(F.when(F.col("weather_condition") == name, F.col(col)))

    agg = weather.agg(
        _top("breach_pct", F.col("weather_condition").alias("key"), F.col("avg_delivery_min").alias("m"))
        .alias("w"),
        of(baseline, "avg_delivery_min").alias("_base_min"), of(baseline, "breach_pct").alias("_base_breach"),
        of("Rain", "avg_delivery_min").alias("_rain_min"), of("Snow", "breach_pct").alias("_snow_breach"),
        F.sum("orders").alias("total_orders"))
    return agg.select(
        F.col("w.key").alias("worst_condition"), F.col("w.v").alias("worst_breach_pct"),
        F.col("w.m").alias("worst_min"),
        F.when(F.col("w.key") != baseline, F.col("w.m") - F.col("_base_min")).alias("extra_min_vs_sunny"),
        (F.col("_rain_min") - F.col("_base_min")).alias("rain_minus_sunny_min"),
        (F.col("_snow_breach") - F.col("_base_breach")).alias("snow_minus_sunny_breach"),
        F.col("total_orders").cast("bigint").alias("total_orders"))


def trend_summary(trend: DataFrame) -> DataFrame:
    """Peak breach day, peak volume day (ties to the earliest), totals and daily means."""
    d = F.col("order_date").alias("key")
    agg = trend.agg(_top("breach_pct", d).alias("pb"), _top("orders", d).alias("pv"),
                    F.sum("orders").alias("total_orders"), F.count(F.lit(1)).alias("days"),
                    F.avg("breach_pct").alias("mean_breach_pct"))
    return agg.select(
        F.col("pb.key").alias("peak_breach_date"), F.col("pb.v").alias("peak_breach_pct"),
        F.col("pv.key").alias("peak_volume_date"), F.col("pv.v").alias("peak_orders"),
        F.col("total_orders").cast("bigint").alias("total_orders"), "days",
        round_half_ceiling(F.try_divide(F.col("total_orders"), F.col("days")), 0).alias("mean_daily_orders"),
        "mean_breach_pct")


def sla_target(trend: DataFrame) -> DataFrame:
    """Target = max(25, 0.8 x mean daily breach); days strictly above it."""
    target = trend.agg(F.greatest(F.lit(TARGET_FLOOR_PCT),
                                  F.lit(TARGET_SHARE) * F.avg("breach_pct"))).scalar()
    return (trend.agg(F.count_if(F.col("breach_pct") > target).alias("days_above"))
            .select(target.alias("target_pct"), "days_above"))


def _indexed_days(trend: DataFrame) -> DataFrame:
    """Days numbered 0..n-1 by date, with n on every row.

    The trend holds one row per calendar day, so this window sorts a small,
    bounded input.
    """
    ordered = Window.orderBy("order_date")
    every = Window.partitionBy()
    return (trend.withColumn("_i", (F.row_number().over(ordered) - 1).cast("double"))
            .withColumn("_n", F.count(F.lit(1)).over(every)))


def _edge_means(indexed: DataFrame) -> list[Column]:
    n = F.col("_n")
    first_k = F.least(F.lit(EDGE_DAYS), F.floor(n / 2))
    last_k = F.least(F.lit(EDGE_DAYS), F.ceil(n / 2))
    return [F.avg(F.when(F.col("_i") < first_k, F.col("breach_pct"))).alias("first_mean"),
            F.avg(F.when(F.col("_i") >= n - last_k, F.col("breach_pct"))).alias("last_mean")]


def _change_pct() -> Column:
    first, last = F.col("first_mean"), F.col("last_mean")
    return F.when(first != 0, (last - first) / first * 100)


def trend_edge_change(trend: DataFrame) -> DataFrame:
    """Mean breach of the first and last min(3, n/2) days and the percent change between them."""
    idx = _indexed_days(trend)
    agg = idx.agg(F.count(F.lit(1)).alias("days"), *_edge_means(idx))
    return agg.select("days", "first_mean", "last_mean", _change_pct().alias("change_pct"))


def trend_verdict(trend: DataFrame) -> DataFrame:
    """Least-squares slope of daily breach and the verdict it and the edge change give."""
    idx = _indexed_days(trend)
    agg = idx.agg(F.count(F.lit(1)).alias("days"), F.regr_slope("breach_pct", "_i").alias("slope"),
                  F.avg("breach_pct").alias("_mean"), *_edge_means(idx))
    normalised = F.when(F.col("_mean") != 0, F.col("slope") * F.col("days") / F.col("_mean") * 100)
    change = _change_pct()
    worsened = (change > EDGE_CHANGE_PCT) | (change.isNull() & (F.col("first_mean") == 0)
                                             & (F.col("last_mean") > 0))
    verdict = (F.when(F.col("days") < MIN_TREND_DAYS, "insufficient")
               .when(F.abs(normalised) < STABLE_SLOPE_PCT, "stable")
               .when(change < -EDGE_CHANGE_PCT, "improved")
               .when(worsened, "worsened")
               .otherwise("relatively stable"))
    return agg.select("days", "slope", normalised.alias("normalised"), verdict.alias("verdict"))


def volume_breach_correlation(trend: DataFrame) -> DataFrame:
    """Population Pearson r of daily orders and breach, with a verbal strength; never an error."""
    o, b = F.col("orders").cast("double"), F.col("breach_pct")
    agg = trend.agg(F.count(F.lit(1)).alias("days"), F.covar_pop(o, b).alias("_cov"),
                    F.stddev_pop(o).alias("_so"), F.stddev_pop(b).alias("_sb"))
    enough = F.col("days") >= MIN_CORRELATION_DAYS
    varied = (F.col("_so") > 0) & (F.col("_sb") > 0)
    r = F.when(enough & varied, F.col("_cov") / (F.col("_so") * F.col("_sb")))
    strength = (F.when(~enough, "insufficient").when(~varied, "unclear")
                .when(r > 0.5, "strong positive").when(r > 0.3, "moderate positive")
                .when(r > -0.3, "none").when(r > -0.5, "moderate negative")
                .otherwise("strong negative"))
    return agg.select("days", r.alias("r"), strength.alias("strength"))
