"""Incremental refresh of the five KPI marts: new orders and reports rewrite only the dates whose figures change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylake.functions.columns import utc_date
from deliverylake.plans.jobs import MART_TABLES
from deliverylake.plans.warehouse import Warehouse
from deliverylake.session import materialize
from deliverylake.sources.dated import DatedTables, days_of
from deliverylake.sources.published import Publications
from deliverylake.streaming.orders import order_version_order, order_versions
from deliverylake.streaming.reports import report_versions

MART_KEYS = {"kpi_delivery_daily": "zone", "kpi_driver_performance_daily": "zone", "kpi_menu_item_sales": "category",
             "kpi_cuisine_performance": "cuisine_type", "kpi_weather_daily": "zone weather_condition"}
DAY_COLUMNS = {"silver_orders": "order_date", "silver_reports": "report_date"} | dict.fromkeys(MART_TABLES, "order_date")
CHANGES_SCHEMA = "table_name string, order_date date, rows_added long, rows_removed long, rows_updated long"


class StoredRows(Warehouse):
    """A ``Warehouse`` over given orders and reports, with the menu, drivers and weather of another one."""

    def __init__(self, base: Warehouse, orders: DataFrame, reports: DataFrame):
        super().__init__(base.spark, base.root, base.run_ts)
        self.orders, self.reports = orders, reports
        self.menu, self.drivers, self.weather = base.menu, base.drivers, base.weather


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows added, removed and updated per order date between two states of a mart; null keys equal each other."""
    row = F.struct(*[c for c in after.columns if c not in keys])
    both = before.select(*keys, row.alias("old")).unionByName(after.select(*keys, row.alias("new")), allowMissingColumns=True)
    pairs = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    return pairs.groupBy("order_date").agg(
        F.count_if(F.col("old").isNull()).alias("rows_added"), F.count_if(F.col("new").isNull()).alias("rows_removed"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("rows_updated"))


class StoredMarts:
    """The five marts, and the silver orders and reports behind them, in one folder."""

    def __init__(self, base: Warehouse, folder: str):
        self.base, self.folder = base, folder

    def tables(self) -> DatedTables:
        return DatedTables(self.base.spark, self.folder, DAY_COLUMNS)

    def read(self, name: str) -> DataFrame:
        """The current rows of one mart."""
        return self.tables().read(name, getattr(self.base, name))

    def update(self, feed: DataFrame, reports: DataFrame) -> DataFrame:
        """Work in new order versions and reports; return the changed rows per mart and order date.

        All marts change at once, at the end.  The same rows again change nothing.
        """
        tables, versions, arrived = self.tables(), order_versions(feed), report_versions(reports)
        reporting = tables.read("silver_reports", arrived).select("restaurant_id")
        first_reports = materialize(arrived.select("restaurant_id").distinct().join(reporting, "restaurant_id", "left_anti"))
        tables.merge("silver_reports", arrived, ["report_date", "restaurant_id"], ["ingest_timestamp", "file_name"])
        days = tables.merge("silver_orders", versions, ["order_id"], order_version_order())
        # a restaurant's first report admits its earlier orders to the cuisine mart
        admitted = set() if first_reports.isEmpty() else days_of(
            tables.read("silver_orders", versions).join(first_reports, "restaurant_id", "left_semi"), "order_date")
        changes = []
        for name in MART_TABLES:
            changes += self._refresh(tables, name, days | admitted if name == "kpi_cuisine_performance" else days, versions, arrived)
        tables.commit()
        return self.base.spark.createDataFrame(changes, CHANGES_SCHEMA).orderBy("table_name", "order_date")

    def _refresh(self, tables: DatedTables, name: str, days: set[dt.date], versions: DataFrame, arrived: DataFrame) -> list[tuple]:
        """Compute ``days`` of one mart again and store those that came out different."""
        if not days:
            return []
        rows = StoredRows(self.base, tables.read("silver_orders", versions, days), tables.read("silver_reports", arrived))
        fresh = materialize(getattr(rows, name))
        stored = tables.read(name, fresh, days)
        # at most one row for each calendar day
        changes = changed_rows(stored, fresh, ["order_date", "time_period", *MART_KEYS[name].split()]).collect()
        changed = {r.order_date for r in changes}
        tables.write(name, fresh.where(F.col("order_date").isin(changed)), changed)
        return [(name, *r) for r in changes]


def middle_arrival(feed: DataFrame) -> dt.date | None:
    """The middle one of the dates on which order versions arrived; of two, the later."""
    arrivals = sorted(days_of(feed.select(utc_date("file_modified").alias("day")), "day"))
    return arrivals[len(arrivals) // 2] if arrivals else None


def update_kpi_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts as of the middle arrival date, then bring them up to date with all later arrivals.

    Returns how many rows of each mart and order date the later arrivals
    added, removed or updated.
    """
    base = Warehouse(spark, root)
    base.menu, base.drivers, base.weather = (materialize(t) for t in (base.menu, base.drivers, base.weather))
    feed, reports = base.raw("order_feed"), base.raw("restaurant_reports")
    cut = F.lit(middle_arrival(feed)).cast("date")
    marts = StoredMarts(base, Publications(spark, root).new_store().path("kpi_marts"))
    marts.update(feed.where(utc_date("file_modified") <= cut), reports.where(utc_date("arrived_at") <= cut))
    return marts.update(feed.where(utc_date("file_modified") > cut), reports.where(utc_date("arrived_at") > cut))
