"""Silver, star-schema, mart and report queries: each is ``f(spark, root)`` over the raw tables.

``Warehouse`` wires the raw tables under ``root`` through the silver load,
the dimensions and the facts.  Each stage is built once per instance; the
numbered tables (dimensions and facts) are materialised by the key
assignment, so later stages read them instead of recomputing lineage.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylake.functions.columns import delivery_minutes, sla_breached, utc_date
from deliverylake.operators import customers, history, marts, reports, warehouse as wh
from deliverylake.plans.dashboard import clean_kpi
from deliverylake.session import fit_shuffles
from deliverylake.sources import ingest
from deliverylake.sources.published import Publications
from deliverylake.sources.raw import RAW_TABLES, read_raw
from deliverylake.sources.sinks import TableStore


# Silver tables, and the property of ``Warehouse`` that holds the rows of each.
SILVER_TABLES = {"silver_orders": "orders", "silver_menu_items": "menu", "silver_drivers": "drivers",
                 "silver_restaurant_reports": "reports", "silver_weather": "weather"}


class Warehouse:
    """Lazily built silver tables, dimensions, facts and marts for one raw root."""

    def __init__(self, spark: SparkSession, root: str, run_ts: dt.datetime | None = None):
        self.spark, self.root, self.run_ts = spark, root, run_ts

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    # silver
    @cached_property
    def orders(self) -> DataFrame:
        feed = self.raw("order_feed")
        fit_shuffles(feed)
        return ingest.ingest_orders(feed)

    @cached_property
    def menu(self) -> DataFrame:
        return ingest.ingest_menu_items(self.raw("menu_dump"))

    @cached_property
    def drivers(self) -> DataFrame:
        return ingest.ingest_drivers(self.raw("driver_roster"))

    @cached_property
    def reports(self) -> DataFrame:
        return ingest.ingest_restaurant_reports(self.raw("restaurant_reports"))

    @cached_property
    def weather(self) -> DataFrame:
        return ingest.ingest_weather(self.raw("weather_readings"))

    # star schema
    @cached_property
    def dim_drivers(self) -> DataFrame:
        return wh.dim_drivers(self.drivers, self.run_ts)

    @cached_property
    def dim_restaurants(self) -> DataFrame:
        return wh.dim_restaurants(self.reports, self.menu)

    @cached_property
    def dim_menu_items(self) -> DataFrame:
        return wh.dim_menu_items(self.menu, self.dim_restaurants)

    @cached_property
    def keyed_orders(self) -> DataFrame:
        return wh.keyed_orders(self.orders)

    @cached_property
    def item_rows(self) -> DataFrame:
        return wh.item_rows(self.keyed_orders, self.dim_menu_items)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return wh.fact_order_items(self.keyed_orders, self.dim_menu_items, self.item_rows)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return wh.fact_orders(self.keyed_orders, self.fact_order_items, self.dim_drivers,
                              self.dim_restaurants, self.run_ts)

    # What marts and reports aggregate: current orders and their items under
    # their natural ids.  Numbering, writing and joining the star schema would
    # add nothing to a count or a mean.
    @cached_property
    def mart_orders(self) -> DataFrame:
        minutes = delivery_minutes("order_time", "delivery_time")
        return self.orders.select(F.col("driver_id").alias("driver_key"), "order_time", "delivery_time", "status",
                                  minutes.alias("delivery_minutes"), sla_breached(minutes).alias("sla_breached"))

    @cached_property
    def mart_drivers(self) -> DataFrame:
        return self.drivers.select(F.col("driver_id").alias("driver_key"), "zone", "rating")

    @cached_property
    def labelled_orders(self) -> DataFrame:
        """Numbered orders with their delivery time, as the delivery-time model reads them."""
        return self.keyed_orders.select("order_key", "order_id", F.col("driver_id").alias("driver_key"), "order_time",
                                        delivery_minutes("order_time", "delivery_time").alias("delivery_minutes"))

    @cached_property
    def mart_menu(self) -> DataFrame:
        return self.menu.select(F.col("item_id").alias("menu_item_key"), "item_name", "category")

    @cached_property
    def mart_items(self) -> DataFrame:
        """One row per ordered item; the key and the price are null for items on no menu."""
        prices = self.menu.select("item_id", F.col("item_id").alias("menu_item_key"), F.col("base_price").alias("extended_price"))
        return (self.orders.select("order_time", F.explode("items").alias("item_id")).join(prices, "item_id", "left")
                .select("order_time", "menu_item_key", F.lit(1).cast("bigint").alias("quantity"), "extended_price"))

    # marts
    @cached_property
    def kpi_delivery_daily(self) -> DataFrame:
        return marts.kpi_delivery_daily(self.mart_orders, self.mart_drivers)

    @cached_property
    def kpi_driver_performance_daily(self) -> DataFrame:
        return marts.kpi_driver_performance_daily(self.kpi_delivery_daily)

    @cached_property
    def kpi_menu_item_sales(self) -> DataFrame:
        return marts.kpi_menu_item_sales(self.mart_items, None, self.mart_menu)

    @cached_property
    def kpi_cuisine_performance(self) -> DataFrame:
        delivered = self.orders.where(F.col("status") == "DELIVERED")
        return marts.kpi_cuisine_performance(wh.priced_orders(delivered, self.menu),
                                             wh.reporting_cuisines(self.reports, self.menu), "restaurant_id")

    @cached_property
    def kpi_weather_daily(self) -> DataFrame:
        return marts.kpi_weather_daily(self.mart_orders, self.mart_drivers, self.weather)

    @cached_property
    def orders_with_weather(self) -> DataFrame:
        return wh.orders_with_weather(self.orders, self.drivers, self.weather)


def _published(spark: SparkSession, root: str, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name``, publish it for this input root and return the written table."""
    publications = Publications(spark, root)
    store = publications.new_store()
    store.write(df, name)
    publications.publish(store, [name])
    return store.read(spark, name)


def write_silver(w: Warehouse, name: str, store: TableStore) -> None:
    """Write one silver table: orders partitioned by order date, drivers with their load time."""
    df = getattr(w, SILVER_TABLES[name])
    if name == "silver_orders":
        store.write(df.withColumn("order_date", utc_date("order_time")), name, ["order_date"], ["order_id"])
    elif name == "silver_drivers":
        store.write(df.withColumn("ingest_timestamp", F.lit(w.run_ts).cast("timestamp") if w.run_ts else F.current_timestamp()), name)
    else:
        store.write(df, name)


def _published_silver(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Write and publish one silver table; return its rows with the columns of the load."""
    publications, w = Publications(spark, root), Warehouse(spark, root)
    store = publications.new_store()
    write_silver(w, name, store)
    publications.publish(store, [name])
    return store.read(spark, name).select(*getattr(w, SILVER_TABLES[name]).columns)


# silver loads
def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    return _published_silver(spark, root, "silver_orders")


def ingest_menu_items(spark: SparkSession, root: str) -> DataFrame:
    return _published_silver(spark, root, "silver_menu_items")


def ingest_drivers(spark: SparkSession, root: str) -> DataFrame:
    return _published_silver(spark, root, "silver_drivers")


def ingest_restaurant_reports(spark: SparkSession, root: str) -> DataFrame:
    return _published_silver(spark, root, "silver_restaurant_reports")


def ingest_weather(spark: SparkSession, root: str) -> DataFrame:
    return _published_silver(spark, root, "silver_weather")


# star schema
def dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_drivers


def dim_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_restaurants


def dim_menu_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_menu_items


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_orders


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_order_items


def orders_with_weather(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).orders_with_weather


def hourly_weather_fallback(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return wh.hourly_weather_fallback(w.orders, w.weather)


# marts
def kpi_delivery_daily(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).kpi_delivery_daily


def kpi_driver_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).kpi_driver_performance_daily


def kpi_menu_item_sales(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).kpi_menu_item_sales


def kpi_cuisine_performance(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).kpi_cuisine_performance


def kpi_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).kpi_weather_daily


# reports
def zone_sla_from_orders(spark: SparkSession, root: str) -> DataFrame:
    """Which zones miss the 45-minute promise most, from raw orders through the delivery mart."""
    return reports.zone_sla_from_orders(Warehouse(spark, root).kpi_delivery_daily)


def weekday_sla(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_sla(Warehouse(spark, root).mart_orders)


def cuisine_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.cuisine_summary(Warehouse(spark, root).kpi_cuisine_performance)


def menu_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.menu_category_summary(Warehouse(spark, root).kpi_menu_item_sales)


def category_popularity(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return reports.category_popularity(w.mart_items, w.mart_menu)


def top_dishes(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return reports.top_dishes(w.mart_items, w.mart_menu)


def latest_restaurant_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_restaurant_report(Warehouse(spark, root).reports)


def top_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_restaurants(reports.latest_restaurant_report(Warehouse(spark, root).reports))


def restaurant_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.restaurant_matrix(reports.latest_restaurant_report(Warehouse(spark, root).reports))


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return reports.recent_activity(w.orders, w.reports)


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    sales = Warehouse(spark, root).mart_items.withColumnRenamed("extended_price", "total_amount")
    return reports.headline_kpis(clean_kpi(spark, root), sales)


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count and column names of each raw input table."""
    return reports.profile_tables({name: read_raw(spark, root, name) for name in RAW_TABLES})


def restaurant_sla(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant: delivered orders, mean delivery minutes and breach rate of current orders."""
    return reports.restaurant_sla(Warehouse(spark, root).orders)


def driver_sla(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: delivered orders, mean minutes and breach rate, with the driver's zone and rating."""
    w = Warehouse(spark, root)
    return reports.driver_sla(w.orders, w.drivers)


# orders and drivers over time
def orders_as_placed(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the menu prices and the driver's zone and rating of its time, beside today's amount."""
    w = Warehouse(spark, root)
    return history.orders_as_placed(w.orders, w.raw("menu_dump"), w.raw("driver_roster"))


def order_defects(spark: SparkSession, root: str) -> DataFrame:
    """Orders that the marts leave out, undervalue or distort, and why."""
    w = Warehouse(spark, root)
    return history.order_defects(w.orders, w.menu, w.drivers, w.reports)


def zone_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """The most orders each zone had open at once on each day, and when."""
    w = Warehouse(spark, root)
    return history.zone_peak_load(w.orders, w.drivers)


def dim_drivers_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each driver's name, rating and zone, published as a dimension."""
    w = Warehouse(spark, root)
    versions = history.dim_drivers_history(w.raw("driver_roster"), w.dim_drivers)
    return _published(spark, root, versions, "dim_drivers_history")


def kpi_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How far late arrivals moved each day's delivered orders and breach share per zone."""
    w = Warehouse(spark, root)
    return history.kpi_restatements(w.raw("order_feed"), w.drivers)


# customers
def items_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Menu items that are ordered together, and how much more often than chance."""
    return customers.items_ordered_together(Warehouse(spark, root).orders)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first ordered in a week, how many order again in each later week."""
    return customers.customer_retention(Warehouse(spark, root).orders)


def weekly_time_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of delivery time over every trailing week, from published daily summaries."""
    summaries = _published(spark, root, marts.delivery_time_summaries(Warehouse(spark, root).orders), "delivery_time_summaries")
    return marts.trailing_quartiles(summaries)
