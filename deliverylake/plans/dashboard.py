"""Dashboard queries over the KPI feed: each is ``f(spark, root)`` over raw table ``kpi_batches``.

The KPI feed arrives as CSV lines (all text).  Every query first types them
tolerantly (``clean_kpi_rows``) and then computes one panel or insight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliverylake.operators import insights, panels
from deliverylake.sources.ingest import clean_kpi_rows
from deliverylake.sources.raw import read_raw


def clean_kpi(spark: SparkSession, root: str) -> DataFrame:
    return clean_kpi_rows(read_raw(spark, root, "kpi_batches"))


def ingest_kpi_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed KPI rows, one per feed line."""
    return clean_kpi(spark, root)


def latest_kpi_date_rows(spark: SparkSession, root: str) -> DataFrame:
    return panels.latest_kpi_date_rows(clean_kpi(spark, root))


def split_kpi_history(spark: SparkSession, root: str) -> DataFrame:
    return panels.split_kpi_history(clean_kpi(spark, root))


def sla_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return panels.sla_by_zone(clean_kpi(spark, root)).orderBy("zone")


def zone_daily_series(spark: SparkSession, root: str) -> DataFrame:
    return panels.zone_daily_series(clean_kpi(spark, root)).orderBy("order_date", "zone")


def sla_by_weather(spark: SparkSession, root: str) -> DataFrame:
    return panels.sla_by_weather(clean_kpi(spark, root))


def sla_by_time_period(spark: SparkSession, root: str) -> DataFrame:
    return panels.sla_by_time_period(clean_kpi(spark, root))


def period_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return panels.period_quartiles(clean_kpi(spark, root))


def driver_zone_performance(spark: SparkSession, root: str) -> DataFrame:
    return panels.driver_zone_performance(clean_kpi(spark, root))


def weighted_time_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return panels.weighted_time_by_zone(clean_kpi(spark, root))


def daily_sla_trend(spark: SparkSession, root: str) -> DataFrame:
    return panels.daily_sla_trend(clean_kpi(spark, root))


def zone_performance_bands(spark: SparkSession, root: str) -> DataFrame:
    return panels.zone_performance_bands(panels.driver_zone_performance(clean_kpi(spark, root)))


def zone_insights(spark: SparkSession, root: str) -> DataFrame:
    return insights.zone_insights(panels.sla_by_zone(clean_kpi(spark, root)))


def workload_insights(spark: SparkSession, root: str) -> DataFrame:
    return insights.workload_insights(panels.driver_zone_performance(clean_kpi(spark, root)))


def period_insights(spark: SparkSession, root: str) -> DataFrame:
    return insights.period_insights(panels.sla_by_time_period(clean_kpi(spark, root)))


def weather_impact(spark: SparkSession, root: str) -> DataFrame:
    return insights.weather_impact(panels.sla_by_weather(clean_kpi(spark, root)))


def trend_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.trend_summary(panels.daily_sla_trend(clean_kpi(spark, root)))


def sla_target(spark: SparkSession, root: str) -> DataFrame:
    return insights.sla_target(panels.daily_sla_trend(clean_kpi(spark, root)))


def trend_edge_change(spark: SparkSession, root: str) -> DataFrame:
    return insights.trend_edge_change(panels.daily_sla_trend(clean_kpi(spark, root)))


def trend_verdict(spark: SparkSession, root: str) -> DataFrame:
    return insights.trend_verdict(panels.daily_sla_trend(clean_kpi(spark, root)))


def volume_breach_correlation(spark: SparkSession, root: str) -> DataFrame:
    return insights.volume_breach_correlation(panels.daily_sla_trend(clean_kpi(spark, root)))
