"""Orders against the state of their time: prices and rosters then, open orders, driver versions, defects.

A dated source (menu dumps, rosters) becomes versions that each hold from
their date until the next one.  An as-of lookup takes the last version by the
id alone, and earlier ones by id and week, so an order meets the versions of
one week at most, however often a source is dumped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylake import schemas
from deliverylake.functions.columns import MICROS_PER_MINUTE, delivery_minutes, sla_breached, utc_date
from deliverylake.operators.warehouse import RECORD_END_DATE
from deliverylake.sources.ingest import ORDER_PAYLOAD, ingest_orders, latest_by, order_version_rank


def _until_next(versions: DataFrame, key: str, start: str) -> DataFrame:
    """Add ``_until``: when the key's next version starts; null for its last one."""
    return versions.withColumn("_until", F.lead(start).over(Window.partitionBy(key).orderBy(start)))


def _roster_lines(roster: DataFrame) -> DataFrame:
    """One line per driver and roster date, chosen as the silver load chooses."""
    return latest_by(roster, ["driver_id", "roster_date"], ["file_name"], ["name", "rating", "zone"])


def _week(date: Column) -> Column:
    return F.floor(F.unix_date(date) / 7)


def as_of(rows: DataFrame, versions: DataFrame, key: str, at: Column, start: str, date: Callable[[Column], Column], values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` of the version of ``key`` that held at time ``at``, named ``<value>_then``, and of its last one, ``<value>_now``.

    ``date`` turns a time into its date.  Nothing held before a key's first version.
    """
    versions = _until_next(versions.select(key, start, *values), key, start)
    last = versions.where(F.col("_until").isNull()).select(F.col(key).alias("_key"), F.col(start).alias("_last"), *[F.col(v).alias(f"{v}_now") for v in values])
    weeks = F.explode(F.sequence(_week(date(F.col(start))), _week(date(F.col("_until")))))
    earlier = versions.where(F.col("_until").isNotNull()).select(
        F.col(key).alias("_earlier_key"), F.col(start).alias("_start"), "_until", *[F.col(v).alias(f"_{v}") for v in values], weeks.alias("_in_week"))
    held = (at >= F.col("_start")) & (at < F.col("_until"))
    met = (rows.join(last, F.col(key) == F.col("_key"), "left")
           .join(earlier, (F.col(key) == F.col("_earlier_key")) & (_week(date(at)) == F.col("_in_week")) & held, "left"))
    then = [F.when(at >= F.col("_last"), F.col(f"{v}_now")).otherwise(F.col(f"_{v}")).alias(f"{v}_then") for v in values]
    return met.select(*rows.columns, *then, *[f"{v}_now" for v in values])


def orders_as_placed(orders: DataFrame, menu_dump: DataFrame, roster: DataFrame) -> DataFrame:
    """Each order with its driver's zone and rating and its menu amount when it was placed, and today's amount.

    An item on no menu yet, or without a price there, adds nothing; an order
    without any priced item has the amount 0.
    """
    prices = latest_by(menu_dump, ["item_id", "dumped_at"], ["file_name"],
                       ["restaurant_id", "item_name", "category", "base_price"])
    items = orders.select("order_id", "order_time", "driver_id", F.explode_outer("items").alias("item_id"))
    priced = as_of(items, prices, "item_id", F.col("order_time"), "dumped_at", utc_date, ["base_price"])
    amounts = priced.groupBy("order_id", "order_time", "driver_id").agg(
        *[F.coalesce(F.sum(f"base_price_{when}"), F.lit(0)).cast(schemas.MONEY).alias(f"amount_{when}") for when in ("then", "now")])
    placed = as_of(amounts, _roster_lines(roster), "driver_id", utc_date("order_time"), "roster_date", lambda date: date, ["zone", "rating"])
    return placed.select("order_id", "order_time", "zone_then", "rating_then", "amount_then", "amount_now")


def order_defects(orders: DataFrame, menu: DataFrame, drivers: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per order and defect that makes a mart leave the order out, undervalue or distort it.

    ``affected`` counts the list elements with the defect, repeats included;
    it is 1 for defects of the order itself.
    """
    known = menu.select(F.col("item_id").alias("_known"), F.col("base_price").isNull().alias("_unpriced"))
    fields = ["order_id", "status", "driver_id", "restaurant_id", "order_time", "delivery_time"]
    elements = orders.select(*fields, F.posexplode_outer("items").alias("_pos", "_item"))
    checked = (elements.join(known, F.col("_item") == F.col("_known"), "left").groupBy(*fields)
               .agg(F.count("_pos").alias("_elements"),
                    F.count_if(F.col("_pos").isNotNull() & F.col("_known").isNull()).alias("_unknown"),
                    F.count_if("_unpriced").alias("_no_price")))
    roster = drivers.select("driver_id", F.lit(True).alias("_listed"), "zone")
    reporting = reports.select("restaurant_id").distinct().withColumn("_reports", F.lit(True))
    rows = checked.join(roster, "driver_id", "left").join(reporting, "restaurant_id", "left")
    delivered, has_driver = F.col("status") == "DELIVERED", F.col("driver_id").isNotNull()
    affected = {
        "no_items": F.col("_elements") == 0,
        "unknown_item": F.col("_unknown"),
        "no_price": F.col("_no_price"),
        "no_driver": delivered & ~has_driver,
        "unknown_driver": has_driver & F.col("_listed").isNull(),
        "no_zone": F.col("_listed").isNotNull() & F.col("zone").isNull(),
        "unknown_restaurant": F.col("_reports").isNull(),
        "no_delivery_time": delivered & F.col("delivery_time").isNull(),
        "negative_time": F.col("delivery_time") < F.col("order_time"),
    }
    found = F.array(*[F.struct(F.lit(name).alias("defect"), n.cast("bigint").alias("affected"))
                      for name, n in affected.items()])
    return rows.select("order_id", F.inline(F.filter(found, lambda d: d["affected"] > 0)))


def zone_peak_load(orders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per order date and zone, the most orders open at once when one was placed, and the first such moment.

    Changes are added up per moment, then per minute.  A running sum over the
    minutes of a zone tells how many orders were open before each minute, so
    the running sum over single moments never spans more than one minute,
    however many orders a zone has.
    """
    zones = drivers.where(F.col("zone").isNotNull()).select("driver_id", "zone")
    served = (orders.where((F.col("status") == "DELIVERED") & (F.col("delivery_time") > F.col("order_time")))
              .join(zones, "driver_id"))
    changes = served.select("zone", F.inline(F.array(
        F.struct(F.col("order_time").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("delivery_time").alias("moment"), F.lit(-1).alias("change")))))
    minute = F.floor(F.unix_micros("moment") / F.lit(MICROS_PER_MINUTE))
    moments = (changes.groupBy("zone", "moment")
               .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("placed"))
               .withColumn("minute", minute))
    earlier = Window.partitionBy("zone").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = (moments.groupBy("zone", "minute").agg(F.sum("change").alias("_net"))
              .select("zone", "minute", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy("zone", "minute").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    load = (moments.withColumn("_so_far", F.sum("change").over(within)).where(F.col("placed") > 0)
            .join(before, ["zone", "minute"])
            .select("zone", "moment", (F.col("_before") + F.col("_so_far")).alias("open")))
    peak = F.max(F.struct("open", (-F.unix_micros("moment")).alias("_first")))
    return (load.groupBy(utc_date("moment").alias("order_date"), "zone").agg(peak.alias("_peak"))
            .select("order_date", "zone", F.col("_peak.open").alias("peak_open"),
                    F.timestamp_micros(-F.col("_peak._first")).alias("peak_time")))


def dim_drivers_history(roster: DataFrame, drivers_dim: DataFrame,
                        end: dt.date = RECORD_END_DATE) -> DataFrame:
    """Every version of a driver's name, rating and zone with the dates it held.

    A version starts with a driver's first roster and with each roster that
    changes a value (null counts as a value); it holds until the day before
    the next version, also over rosters that leave the driver out.
    """
    by_date = Window.partitionBy("driver_id").orderBy("roster_date")
    state = F.struct("name", "rating", "zone")
    starts = (_roster_lines(roster).withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(by_date)))
              .where("_changed"))
    following = F.lead("roster_date").over(by_date)
    versions = starts.select(
        "driver_id", F.row_number().over(by_date).alias("version_no"), "name", "rating", "zone",
        F.col("roster_date").alias("record_start_date"),
        F.coalesce(F.date_sub(following, 1), F.lit(end)).alias("record_end_date"),
        following.isNull().alias("is_current"))
    return (versions.join(drivers_dim.select("driver_id", "driver_key"), "driver_id")
            .select("driver_key", *versions.columns))


def kpi_restatements(feed: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per order date and zone: delivered orders and breach share as first published after the day, and today.

    The first figures of a date rest on the order versions written before that day was over.
    """
    zones = drivers.where(F.col("zone").isNotNull()).select("driver_id", "zone")
    dates = feed.select("order_id", utc_date("order_time").alias("order_date")).distinct()
    in_time = feed.join(dates, "order_id").where(utc_date("file_modified") <= F.col("order_date"))
    first = latest_by(in_time, ["order_id", "order_date"], order_version_rank(), list(ORDER_PAYLOAD)).where(utc_date("order_time") == F.col("order_date"))

    def figures(orders: DataFrame, name: str) -> DataFrame:
        delivered = orders.where(F.col("status") == "DELIVERED").join(zones, "driver_id")
        breached = F.count_if(sla_breached(delivery_minutes("order_time", "delivery_time")))
        return delivered.groupBy(utc_date("order_time").alias("order_date"), "zone").agg(
            F.count("*").alias(f"orders_{name}"), (breached / F.count("*")).alias(f"breach_{name}"))

    both = figures(first, "first").join(figures(ingest_orders(feed), "final"), ["order_date", "zone"], "full")
    return both.select("order_date", "zone", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders_first", "orders_final")],
                       "breach_first", "breach_final").orderBy("order_date", "zone")
