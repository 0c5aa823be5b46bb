"""What customers order together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylake.functions.columns import utc_date


def items_ordered_together(orders: DataFrame) -> DataFrame:
    """Pairs of different items in one order, and how much more often than chance they meet (``lift``).

    An item counts once per order.  Pairs are formed inside each order's own
    list, so no join grows with an item's popularity.
    """
    orders = orders.select(F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"))
    singles = orders.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    later = F.transform("items", lambda a, k: F.transform(F.slice("items", k + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    pairs = orders.select(F.inline(F.flatten(later))).groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))
    return (pairs.join(singles.select(F.col("item").alias("item_a"), F.col("n").alias("orders_a")), "item_a")
            .join(singles.select(F.col("item").alias("item_b"), F.col("n").alias("orders_b")), "item_b")
            .crossJoin(F.broadcast(orders.agg(F.count("*").alias("_all"))))  # one row
            .select("item_a", "item_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per week of first order and later week: how many of its customers ordered, and their share."""
    week = F.date_sub(utc_date("order_time"), F.weekday(utc_date("order_time")))
    active = orders.select("customer_id", week.alias("week")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    weeks = (active.join(cohorts, "customer_id").groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
             .agg(F.count("*").alias("customers")))
    sizes = weeks.where("week_no = 0").select("cohort_week", F.col("customers").alias("cohort_size"))
    return (weeks.join(sizes, "cohort_week")
            .select("cohort_week", "week_no", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))
            .orderBy("cohort_week", "week_no"))
