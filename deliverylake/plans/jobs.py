"""Whole jobs: raw -> silver, silver -> star schema, star -> marts, dashboard publish, nightly refresh.

Each job writes its tables through one ``TableStore`` (one registry of
table paths), replacing earlier versions, and returns one row per table
written with the row count Spark reads back from the written files.  The
query functions ``f(spark, root)`` publish what a job wrote for the input
root, where later jobs and sessions find it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylake import schemas
from deliverylake.functions.columns import utc_date
from deliverylake.operators import eta, insights, marts, panels
from deliverylake.plans.eta import FEATURES, EtaRun
from deliverylake.plans.warehouse import SILVER_TABLES, Warehouse, write_silver
from deliverylake.sources.ingest import clean_kpi_rows
from deliverylake.sources.published import Publications
from deliverylake.sources.raw import read_raw
from deliverylake.sources.sinks import TableStore

STAR_TABLES = ("dim_drivers", "dim_restaurants", "dim_menu_items", "fact_orders", "fact_order_items")
MART_TABLES = ("kpi_delivery_daily", "kpi_driver_performance_daily", "kpi_menu_item_sales",
               "kpi_cuisine_performance", "kpi_weather_daily")
DASHBOARD_OUTPUTS = ("sla_by_zone", "sla_by_weather", "sla_by_time_period", "period_quartiles",
                     "driver_zone_performance", "weighted_time_by_zone", "daily_sla_trend",
                     "zone_performance_bands", "zone_insights", "workload_insights", "period_insights",
                     "weather_impact", "trend_summary", "sla_target", "trend_edge_change", "trend_verdict",
                     "volume_breach_correlation")


class SilverWarehouse(Warehouse):
    """A ``Warehouse`` whose silver tables are read from a store instead of derived from raw data."""

    def __init__(self, spark: SparkSession, raw_root: str, store: TableStore, run_ts: dt.datetime | None = None):
        super().__init__(spark, raw_root, run_ts)
        self.store = store

    @cached_property
    def orders(self) -> DataFrame:
        return self.store.read(self.spark, "silver_orders", None).select(*schemas.SILVER_ORDERS.fieldNames())

    @cached_property
    def menu(self) -> DataFrame:
        return self.store.read(self.spark, "silver_menu_items", schemas.SILVER_MENU_ITEMS)

    @cached_property
    def drivers(self) -> DataFrame:
        return self.store.read(self.spark, "silver_drivers", schemas.SILVER_DRIVERS)

    @cached_property
    def reports(self) -> DataFrame:
        return self.store.read(self.spark, "silver_restaurant_reports", schemas.SILVER_RESTAURANT_REPORTS)

    @cached_property
    def weather(self) -> DataFrame:
        return self.store.read(self.spark, "silver_weather", schemas.SILVER_WEATHER)


def bronze_to_silver_job(spark: SparkSession, raw_root: str, store: TableStore,
                         run_ts: dt.datetime | None = None) -> list[str]:
    """Load all five raw sources into silver tables (orders partitioned by order date)."""
    w = Warehouse(spark, raw_root, run_ts)
    for name in SILVER_TABLES:
        write_silver(w, name, store)
    return list(SILVER_TABLES)


def check_order_totals(facts: DataFrame, items: DataFrame) -> None:
    """Raise unless every order's total equals the sum of its known item prices."""
    sums = items.groupBy("order_key").agg(F.coalesce(F.sum("extended_price"), F.lit(0)).alias("_items"))
    bad = (facts.join(sums, "order_key", "left")
           .where(~F.coalesce(F.col("_items"), F.lit(0)).eqNullSafe(F.col("total_amount"))).count())
    if bad:
        raise ValueError(f"{bad} orders whose total differs from the sum of their item prices")


def refresh_warehouse_job(w: Warehouse, store: TableStore) -> list[str]:
    """Build and write the three dimensions and two facts (orders partitioned by order date)."""
    store.write(w.dim_drivers, "dim_drivers")
    store.write(w.dim_restaurants, "dim_restaurants")
    store.write(w.dim_menu_items, "dim_menu_items")
    store.write(w.fact_orders.withColumn("order_date", utc_date("order_time")), "fact_orders", ["order_date"],
                ["order_key"])
    store.write(w.fact_order_items, "fact_order_items")
    check_order_totals(store.read(w.spark, "fact_orders"), store.read(w.spark, "fact_order_items"))
    return list(STAR_TABLES)


class StoredStar(SilverWarehouse):
    """Star-schema tables read back from a store, so marts read the published tables."""

    @cached_property
    def mart_orders(self) -> DataFrame:
        return self.fact_orders

    @cached_property
    def mart_drivers(self) -> DataFrame:
        return self.dim_drivers

    @cached_property
    def labelled_orders(self) -> DataFrame:
        return self.fact_orders

    @cached_property
    def mart_menu(self) -> DataFrame:
        return self.dim_menu_items

    @cached_property
    def mart_items(self) -> DataFrame:
        return self.fact_order_items.join(self.fact_orders.select("order_key", "order_time"), "order_key")

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return self.store.read(self.spark, "dim_drivers", schemas.DIM_DRIVERS)

    @cached_property
    def dim_restaurants(self) -> DataFrame:
        return self.store.read(self.spark, "dim_restaurants", schemas.DIM_RESTAURANTS)

    @cached_property
    def dim_menu_items(self) -> DataFrame:
        return self.store.read(self.spark, "dim_menu_items", schemas.DIM_MENU_ITEMS)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.store.read(self.spark, "fact_orders", None).select(*schemas.FACT_ORDERS.fieldNames())

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.store.read(self.spark, "fact_order_items", schemas.FACT_ORDER_ITEMS)


def publish_kpi_marts_job(w: Warehouse, store: TableStore) -> list[str]:
    """Compute the five marts, write each as a table and as a headed CSV export."""
    for name in MART_TABLES:
        if name == "kpi_driver_performance_daily":  # the delivery mart under other names, which is written by now
            df = marts.kpi_driver_performance_daily(store.read(w.spark, "kpi_delivery_daily"))
        else:
            df = getattr(w, name)
        store.write(df, name)
        store.export_csv(store.read(w.spark, name), name)
    return list(MART_TABLES)


def dashboard_outputs(kpi: DataFrame) -> dict[str, DataFrame]:
    """Every panel and insight of the dashboard from one table of clean KPI rows."""
    zones = panels.sla_by_zone(kpi)
    weather = panels.sla_by_weather(kpi)
    periods = panels.sla_by_time_period(kpi)
    perf = panels.driver_zone_performance(kpi)
    trend = panels.daily_sla_trend(kpi)
    return {
        "sla_by_zone": zones, "sla_by_weather": weather, "sla_by_time_period": periods,
        "period_quartiles": panels.period_quartiles(kpi), "driver_zone_performance": perf,
        "weighted_time_by_zone": panels.weighted_time_by_zone(kpi), "daily_sla_trend": trend,
        "zone_performance_bands": panels.zone_performance_bands(perf),
        "zone_insights": insights.zone_insights(zones), "workload_insights": insights.workload_insights(perf),
        "period_insights": insights.period_insights(periods), "weather_impact": insights.weather_impact(weather),
        "trend_summary": insights.trend_summary(trend), "sla_target": insights.sla_target(trend),
        "trend_edge_change": insights.trend_edge_change(trend), "trend_verdict": insights.trend_verdict(trend),
        "volume_breach_correlation": insights.volume_breach_correlation(trend),
    }


def dashboard_snapshot_job(spark: SparkSession, raw_root: str, store: TableStore) -> list[str]:
    """Clean the KPI feed once, then publish every panel and insight as its own table."""
    store.write(clean_kpi_rows(read_raw(spark, raw_root, "kpi_batches")), "kpi_clean")
    kpi = store.read(spark, "kpi_clean", schemas.KPI_ROWS)
    for name, df in dashboard_outputs(kpi).items():
        store.write(df, name)
    return list(DASHBOARD_OUTPUTS)


def nightly_refresh_job(spark: SparkSession, raw_root: str, store: TableStore,
                        run_ts: dt.datetime | None = None) -> list[str]:
    """Raw -> silver -> star -> marts -> features -> retrained, saved model, in one run."""
    written = bronze_to_silver_job(spark, raw_root, store, run_ts)
    written += refresh_warehouse_job(SilverWarehouse(spark, raw_root, store, run_ts), store)
    star = StoredStar(spark, raw_root, store, run_ts)
    written += publish_kpi_marts_job(star, store)
    run = EtaRun(spark, raw_root, star, store)
    run.features, run.model_path
    written.append(FEATURES)
    store.write(eta.training_report(run.model, run.split), "eta_training_report")
    return written


def _publish(spark: SparkSession, root: str, job: Callable[[TableStore], list[str]],
             label: str = "table_name") -> DataFrame:
    """Run ``job`` into a new store, publish the tables it names once all are written, and count their rows."""
    publications = Publications(spark, root)
    store = publications.new_store()
    written = job(store)
    publications.publish(store, written)
    return store.row_counts(spark, written, label)


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, lambda store: bronze_to_silver_job(spark, root, store))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    def job(store: TableStore) -> list[str]:
        bronze_to_silver_job(spark, root, store)
        return refresh_warehouse_job(SilverWarehouse(spark, root, store), store)
    return _publish(spark, root, job)


def publish_kpi_marts(spark: SparkSession, root: str) -> DataFrame:
    def job(store: TableStore) -> list[str]:
        bronze_to_silver_job(spark, root, store)
        refresh_warehouse_job(SilverWarehouse(spark, root, store), store)
        return publish_kpi_marts_job(StoredStar(spark, root, store), store)
    return _publish(spark, root, job)


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, lambda store: dashboard_snapshot_job(spark, root, store), "output_name")


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, lambda store: nightly_refresh_job(spark, root, store))
