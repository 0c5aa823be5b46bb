"""Published silver tables have their declared layout, and stored summaries answer any range of dates."""

import pytest
from pyspark.sql import functions as F

from deliverylake.functions.columns import delivery_minutes, time_period, utc_date
from deliverylake.operators import marts
from deliverylake.operators.history import as_of
from deliverylake.plans import jobs, warehouse
from deliverylake.sources.published import Publications
from deliverylake.sources.sinks import TableStore


def test_single_loads_write_dated_orders_and_stamped_drivers(spark, small_root):
    orders, drivers = warehouse.ingest_orders(spark, small_root), warehouse.ingest_drivers(spark, small_root)
    assert "order_date" not in orders.columns and "ingest_timestamp" not in drivers.columns
    published = Publications(spark, small_root)
    stored = published.read("silver_orders")
    assert all("/order_date=" in name for name in stored.inputFiles())
    assert stored.where(F.col("order_date") != utc_date("order_time")).isEmpty() and stored.count() == orders.count()
    stamped = published.read("silver_drivers")
    assert stamped.where("ingest_timestamp is null").isEmpty() and stamped.count() == drivers.count()


def _rank_errors(rows, values):
    """How far the share of smaller and of not greater values is from each quartile's."""
    for row in rows:
        held = values[tuple(row)[:-4]]
        assert row.orders == len(held)
        for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert q in held
            yield max(sum(v < q for v in held) / len(held) - p, p - sum(v <= q for v in held) / len(held))


def test_weekly_quartiles_come_from_daily_summaries(spark, mid_root):
    delivered = warehouse.Warehouse(spark, mid_root).orders.where("status = 'DELIVERED' and delivery_time is not null")
    minutes = delivered.select(utc_date("order_time").alias("d"), time_period("order_time").alias("p"), delivery_minutes("order_time", "delivery_time").alias("m")).collect()
    rows = warehouse.weekly_time_quartiles(spark, mid_root).collect()
    assert {(r.order_date, r.time_period) for r in rows} == {(r.d, r.p) for r in minutes}
    weeks = {(r.order_date, r.time_period): [m.m for m in minutes if m.p == r.time_period and 0 <= (r.order_date - m.d).days < 7] for r in rows}
    assert max(_rank_errors(rows, weeks)) <= 0.01
    every = marts.merged_quartiles(Publications(spark, mid_root).read("delivery_time_summaries"), ["time_period"]).collect()
    assert max(_rank_errors(every, {(p,): [m.m for m in minutes if m.p == p] for p in {m.p for m in minutes}})) <= 0.01


def test_an_order_meets_the_versions_of_one_week(spark):
    """Made-up prices that change every day for a year."""
    prices = spark.range(365).selectExpr("'I1' as item_id", "timestamp'2024-01-01 08:00:00' + make_interval(0, 0, 0, int(id)) as dumped_at", "id as price")
    orders = spark.range(366).selectExpr("id", "'I1' as item_id", "timestamp'2023-12-31 09:00:00' + make_interval(0, 0, 0, int(id)) as placed")
    found = as_of(orders, prices, "item_id", F.col("placed"), "dumped_at", utc_date, ["price"])
    assert sorted((r.id, r.price_then, r.price_now) for r in found.collect()) == [(k, k - 1 if k else None, 364) for k in range(366)]


def test_a_partitioned_write_computes_its_rows_once(spark, tmp_path):
    """Rows are counted as they are made: a sample for range bounds would make them twice."""
    made = spark.sparkContext.accumulator(0)
    rows = spark.range(300).rdd.map(lambda r: (made.add(1), r.id)[1:]).toDF("id bigint")
    days = rows.selectExpr("id", "if(id % 3 = 0, null, date_add(date'2024-04-01', int(id % 3))) as order_date")
    store = TableStore(str(tmp_path))
    store.write(days, "days", ["order_date"], ["id"])
    assert made.value == 300
    assert {(r.id, r.order_date and r.order_date.day) for r in store.read(spark, "days").collect()} == {(k, k % 3 + 1 if k % 3 else None) for k in range(300)}


def test_the_driver_mart_is_taken_from_the_written_delivery_mart(spark, small_root, tmp_path):
    class Once(warehouse.Warehouse):
        kpi_driver_performance_daily = property(lambda self: pytest.fail("computed from the orders again"))

    store = TableStore(str(tmp_path))
    jobs.publish_kpi_marts_job(Once(spark, small_root), store)
    delivery, drivers = store.read(spark, "kpi_delivery_daily"), store.read(spark, "kpi_driver_performance_daily")
    assert drivers.columns == ["order_date", "time_period", "zone", "total_deliveries", "avg_delivery_minutes", "sla_breach_pct"]
    assert sorted(map(tuple, drivers.collect()), key=str) == sorted(map(tuple, delivery.collect()), key=str)
