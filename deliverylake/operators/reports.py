"""Restaurant, sales and activity reports over silver tables, facts and marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylake import schemas
from deliverylake.functions.columns import calendar_columns, delivery_minutes, round_half_ceiling, sla_breached, utc_clock, utc_date

REPORT_MEASURES = ("avg_prep_time", "avg_rating", "orders_count", "cancel_rate", "avg_tip")


def latest_restaurant_report(reports: DataFrame) -> DataFrame:
    """Per restaurant, the whole report of its greatest report date, nulls kept."""
    best = F.max(F.struct("report_date", *REPORT_MEASURES)).alias("_r")
    return reports.groupBy("restaurant_id").agg(best).select("restaurant_id", "_r.*")


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_restaurants(latest: DataFrame, k: int = 10) -> DataFrame:
    """Best-rated restaurants by their latest report; null ratings last, ties by id."""
    ranked = _ranked(latest, [F.desc_nulls_last("avg_rating"), F.asc("restaurant_id")], k)
    return ranked.select("rank", "restaurant_id", "avg_rating", "avg_prep_time").orderBy("rank")


def restaurant_matrix(latest: DataFrame) -> DataFrame:
    """Prep time, rating, order count and cancel rate of every restaurant's latest report."""
    return latest.select("restaurant_id", "avg_prep_time", "avg_rating", "orders_count", "cancel_rate")


def top_dishes(items: DataFrame, menu_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most ordered dish names over all restaurants and statuses."""
    names = menu_dim.select("menu_item_key", "item_name")
    per_name = (items.join(names, "menu_item_key")
                .groupBy("item_name").agg(F.sum("quantity").alias("quantity")))
    ranked = _ranked(per_name, [F.desc("quantity"), F.asc("item_name")], k)
    return ranked.select("rank", "item_name", "quantity").orderBy("rank")


def category_popularity(items: DataFrame, menu_dim: DataFrame) -> DataFrame:
    """Quantity per menu category and its share of all quantity."""
    cats = menu_dim.select("menu_item_key", "category")
    per_cat = (items.join(cats, "menu_item_key").groupBy("category")
               .agg(F.sum("quantity").alias("quantity")))
    # one row per category: the total is a window over a bounded result
    total = F.sum("quantity").over(Window.partitionBy())
    return per_cat.withColumn("share", F.col("quantity") / total).orderBy(F.desc("quantity"), "category")


def weekday_sla(facts: DataFrame) -> DataFrame:
    """Delivered orders by weekday (Monday 0): distinct days, orders, mean minutes, breach %."""
    rows = facts.where(F.col("status") == "DELIVERED").withColumn("_date", utc_date("order_time"))
    day = calendar_columns("_date")
    return (rows.groupBy(day["weekday"].cast("int").alias("weekday"), day["is_weekend"].alias("is_weekend"))
            .agg(F.count_distinct("_date").alias("days"), F.count(F.lit(1)).alias("orders"),
                 F.avg("delivery_minutes").alias("avg_delivery_min"),
                 (F.count_if("sla_breached") * 100.0 / F.count(F.lit(1))).alias("breach_pct"))
            .select("weekday", "is_weekend", "days", "orders",
                    "avg_delivery_min", "breach_pct")
            .orderBy("weekday"))


def zone_sla_from_orders(delivery_daily: DataFrame) -> DataFrame:
    """Per zone over the delivery mart: mean row breach x 100, mean row minutes, total orders."""
    return (delivery_daily.groupBy("zone")
            .agg((F.avg(F.col("sla_breach_pct").cast("double")) * 100).alias("breach_pct"),
                 F.avg(F.col("avg_delivery_min").cast("double")).alias("avg_delivery_min"),
                 F.sum("orders").alias("total_orders"))
            .orderBy("zone"))


def cuisine_summary(cuisine_daily: DataFrame) -> DataFrame:
    """Per cuisine: orders, revenue (0 places) and mean of row minutes (1 place); busiest first."""
    return (cuisine_daily.groupBy("cuisine_type")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("_rev"),
                 F.avg("avg_delivery_min").alias("_min"))
            .select("cuisine_type", "orders",
                    F.floor(F.col("_rev") + F.lit(0.5)).cast("double").alias("revenue"),
                    round_half_ceiling(F.col("_min"), 1).alias("avg_delivery_min"))
            .orderBy(F.desc("orders"), "cuisine_type"))


def menu_category_summary(menu_sales: DataFrame) -> DataFrame:
    """Per category: items, sales (0 places) and price per item (2 places, null without items)."""
    return (menu_sales.groupBy("category")
            .agg(F.sum("total_items_sold").alias("items"), F.sum("total_sales").alias("_sales"))
            .select("category", "items",
                    F.floor(F.col("_sales") + F.lit(0.5)).cast("double").alias("sales"),
                    F.when(F.col("items") != 0,
                           round_half_ceiling(F.col("_sales").cast("double") / F.col("items"), 2))
                    .alias("price_per_item"))
            .orderBy(F.desc("items"), "category"))


def headline_kpis(kpi: DataFrame, facts: DataFrame) -> DataFrame:
    """Cards for the latest KPI date: orders, mean minutes, mean breach fraction, that day's revenue."""
    latest = kpi.agg(F.max("order_date")).scalar()
    revenue = (facts.where(utc_date("order_time") == latest)
               .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(schemas.MONEY))).scalar()
    day = kpi.where(F.col("order_date") == latest)
    return day.agg(F.sum("orders").alias("total_orders"), F.avg("avg_delivery_min").alias("avg_delivery_min"),
                   F.avg("sla_breach_pct").alias("sla_breach_pct")).select(
        latest.alias("kpi_date"), F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        "avg_delivery_min", "sla_breach_pct", revenue.alias("revenue"))


def recent_activity(orders: DataFrame, reports: DataFrame, n_orders: int = 10, n_reports: int = 5) -> DataFrame:
    """Activity log: the newest orders, then the newest restaurant reports, numbered by ``seq``."""
    o_order = [F.desc("order_time"), F.desc("order_id")]
    newest_orders = (orders.orderBy(*o_order).limit(n_orders)
                     .select(F.col("order_time").alias("activity_time"), F.lit("order").alias("kind"),
                             F.col("order_id").alias("ref_id"),
                             F.concat_ws(" ", F.lit("order"), "order_id", F.lit("status"), "status",
                                         F.lit("restaurant"), "restaurant_id").alias("details"),
                             F.lit(0).alias("_part"), F.col("order_id").alias("_t1"),
                             F.lit(None).cast("date").alias("_t2")))
    r_order = [F.desc("ingest_timestamp"), F.desc("restaurant_id"), F.desc("report_date")]
    newest_reports = (reports.orderBy(*r_order).limit(n_reports)
                      .select(F.col("ingest_timestamp").alias("activity_time"), F.lit("report").alias("kind"),
                              F.col("restaurant_id").alias("ref_id"),
                              F.format_string("report for %s: rating %s, prep %s min",
                                              F.col("report_date").cast("string"),
                                              F.coalesce(F.col("avg_rating").cast("string"), F.lit("n/a")),
                                              F.coalesce(F.col("avg_prep_time").cast("string"), F.lit("n/a")))
                              .alias("details"),
                              F.lit(1).alias("_part"), F.col("restaurant_id").alias("_t1"),
                              F.col("report_date").alias("_t2")))
    both = newest_orders.unionByName(newest_reports)
    # at most n_orders + n_reports rows: numbering them is a bounded sort
    seq = F.row_number().over(Window.orderBy("_part", F.desc("activity_time"), F.desc("_t1"), F.desc("_t2")))
    return both.select(seq.cast("int").alias("seq"), "activity_time",
                       utc_clock("activity_time").alias("clock"), "kind", "ref_id",
                       "details").orderBy("seq")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and column names of each table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.array(*[F.lit(c) for c in df.columns]).alias("columns"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _delivery_stats(orders: DataFrame, key: str) -> DataFrame:
    delivered = (orders.where(F.col("status") == "DELIVERED")
                 .withColumn("_m", delivery_minutes("order_time", "delivery_time")))
    return delivered.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("_m").alias("avg_delivery_min"),
        (F.count_if(sla_breached(F.col("_m"))) * 100.0 / F.count(F.lit(1))).alias("breach_pct"))


def restaurant_sla(orders: DataFrame) -> DataFrame:
    """Per restaurant over current delivered orders: orders, mean minutes, breach %.

    One restaurant may hold a large share of all orders; the grouped
    aggregate is partial, so each task reduces its share of that restaurant
    to one row before the shuffle.
    """
    return _delivery_stats(orders, "restaurant_id").orderBy(F.desc("orders"), "restaurant_id")


def driver_sla(orders: DataFrame, drivers_dim: DataFrame) -> DataFrame:
    """Per driver over current delivered orders: orders, mean minutes, breach %, with zone and rating."""
    stats = _delivery_stats(orders.where(F.col("driver_id").isNotNull()), "driver_id")
    drivers = drivers_dim.select("driver_id", "zone", "rating")
    return (stats.join(drivers, "driver_id", "left")
            .select("driver_id", "zone", "rating", "orders", "avg_delivery_min", "breach_pct")
            .orderBy("driver_id"))
