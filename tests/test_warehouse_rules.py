"""Silver loads, star schema and marts on small hand-built raw rows, odd cases included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from deliverylake import schemas
from deliverylake.operators import marts, reports, warehouse as wh
from deliverylake.sources import ingest

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def feed_row(order_id, status, modified, driver=None, items=("M1",), delivered=None, path=None,
             root="bronze", restaurant="R1", order_time=T0):
    return (order_id, "C1", restaurant, driver, list(items), order_time, status, delivered, None, root,
            path or f"orders_stream/2024-05-01/{order_id}.json", modified)


@pytest.fixture
def menu(spark):
    rows = [("M1", "R1", "Pizza", "Italian", Decimal("10.00"), "menu_R1.json", T0),
            ("M2", "R1", "Pasta", "Italian", Decimal("7.50"), "menu_R1.json", T0),
            ("M2", "R1", "Pasta", "Italian", Decimal("8.50"), "menu_R1_20240501.json", T0 + dt.timedelta(days=1)),
            ("M3", "R2", "Taco", "Mexican", None, "menu_R2.json", T0)]
    return ingest.ingest_menu_items(spark.createDataFrame(rows, schemas.MENU_DUMP))


@pytest.fixture
def reports_silver(spark):
    d = dt.date
    rows = [(d(2024, 5, 1), "R1", 20.0, 4.5, 10, 0.1, 1.0, "restaurant_perf.csv", T0),
            (d(2024, 5, 2), "R1", None, 4.0, 12, 0.1, 1.0, "restaurant_perf.csv", T0 + dt.timedelta(days=1)),
            (d(2024, 4, 30), "R1", 99.0, 1.0, 1, 0.1, 1.0, "late_perf.csv", T0 + dt.timedelta(days=2))]
    return ingest.ingest_restaurant_reports(spark.createDataFrame(rows, schemas.RESTAURANT_REPORTS))


def test_missing_required_field_fails_the_load(spark):
    bad = [feed_row("O-1", "PLACED", T0), ("O-2", None, "R1", None, ["M1"], T0, "PLACED", None, None, "bronze",
                                           "orders_stream/2024-05-01/O-2.json", T0)]
    with pytest.raises(PySparkException):
        ingest.ingest_orders(spark.createDataFrame(bad, schemas.ORDER_FEED)).collect()


def test_delivered_beats_a_later_placed_version_and_repeats_count_once(spark):
    later = T0 + dt.timedelta(hours=2)
    rows = [feed_row("O-1", "DELIVERED", T0 + dt.timedelta(hours=1), "D1", delivered=T0 + dt.timedelta(minutes=40)),
            feed_row("O-1", "PLACED", later),
            feed_row("O-1", "DELIVERED", T0 + dt.timedelta(hours=1), "D1", delivered=T0 + dt.timedelta(minutes=40))]
    out = ingest.ingest_orders(spark.createDataFrame(rows, schemas.ORDER_FEED)).collect()
    assert len(out) == 1 and out[0].status == "DELIVERED" and out[0].driver_id == "D1"


def test_menu_keeps_the_newest_dump(menu):
    m = {r.item_id: r for r in menu.collect()}
    assert m["M2"].base_price == Decimal("8.50") and m["M3"].base_price is None and len(m) == 3


def test_prep_time_skips_a_null_latest_report_and_late_rows_never_displace_newer(reports_silver, menu):
    dim = wh.dim_restaurants(reports_silver, menu).collect()
    assert len(dim) == 1 and dim[0].avg_prep_time == 20.0 and dim[0].cuisine_type == "Italian"
    latest = reports.latest_restaurant_report(reports_silver).collect()[0]
    assert latest.report_date == dt.date(2024, 5, 2) and latest.avg_prep_time is None


def test_item_facts_keep_repeats_unknown_items_and_empty_lists(spark, menu, reports_silver):
    rows = [feed_row("O-1", "PLACED", T0, items=("M2", "M2")), feed_row("O-2", "PLACED", T0, items=("M9",)),
            feed_row("O-3", "PLACED", T0, items=(), restaurant="R7")]
    orders = ingest.ingest_orders(spark.createDataFrame(rows, schemas.ORDER_FEED))
    rdim = wh.dim_restaurants(reports_silver, menu)
    mdim = wh.dim_menu_items(menu, rdim)
    keyed = wh.keyed_orders(orders)
    items = wh.fact_order_items(keyed, mdim)
    got = sorted((r.order_key, r.menu_item_key, r.extended_price) for r in items.collect())
    assert got == [(1, 2, Decimal("8.50")), (1, 2, Decimal("8.50")), (2, None, None), (3, None, None)]
    assert sorted(r.order_item_key for r in items.collect()) == [1, 2, 3, 4]
    ddim = wh.dim_drivers(ingest.ingest_drivers(spark.createDataFrame([], schemas.DRIVER_ROSTER)))
    facts = {r.order_id: r for r in wh.fact_orders(keyed, items, ddim, rdim).collect()}
    assert facts["O-1"].total_amount == Decimal("17.00") and facts["O-2"].total_amount == Decimal("0.00")
    assert facts["O-3"].restaurant_key is None and facts["O-1"].restaurant_key == 1


def test_dense_keys_follow_text_order(spark):
    ids = [f"O-{i}" for i in (1001, 10000, 999, 1000, 5)]
    df = spark.createDataFrame([(i,) for i in ids], "order_id string")
    from deliverylake.operators.keys import with_dense_key
    got = {r.order_id: r.k for r in with_dense_key(df, ["order_id"], "k", partitions=3).collect()}
    assert [got[i] for i in sorted(ids)] == [1, 2, 3, 4, 5]


def test_weather_by_zone_and_hour(spark):
    roster = [("D1", "A", 4.5, "Z1", dt.date(2024, 4, 1), "drivers_2024-04-01.csv"),
              ("D2", "B", 4.5, "Z2", dt.date(2024, 4, 1), "drivers_2024-04-01.csv")]
    readings = [("weather_Z1_20240501_12.json", dt.datetime(2024, 5, 1, 12), 20.0, "Sunny", T0),
                ("weather_Z2_20240501_12.json", dt.datetime(2024, 5, 1, 12), 10.0, "Rain", T0),
                ("weather_Z2_20240501_12.json", dt.datetime(2024, 5, 1, 12), 11.0, "Snow", T0 + dt.timedelta(minutes=5))]
    rows = [feed_row("O-1", "PLACED", T0, "D1", order_time=T0 + dt.timedelta(minutes=10)),
            feed_row("O-2", "PLACED", T0, "D2", order_time=T0 + dt.timedelta(minutes=59)),
            feed_row("O-3", "PLACED", T0, "D1", order_time=T0 + dt.timedelta(hours=1)),
            feed_row("O-4", "PLACED", T0, None)]
    orders = ingest.ingest_orders(spark.createDataFrame(rows, schemas.ORDER_FEED))
    drivers = ingest.ingest_drivers(spark.createDataFrame(roster, schemas.DRIVER_ROSTER))
    weather = ingest.ingest_weather(spark.createDataFrame(readings, schemas.WEATHER_READINGS))
    got = {r.order_id: r.weather_condition for r in wh.orders_with_weather(orders, drivers, weather).collect()}
    assert got == {"O-1": "Sunny", "O-2": "Snow", "O-3": None, "O-4": None}
    fallback = {r.order_id: (r.weather_zone, r.weather_condition)
                for r in wh.hourly_weather_fallback(orders, weather).collect()}
    assert fallback["O-4"] == ("Z2", "Snow") and fallback["O-3"] == (None, None)


def test_delivery_mart_rounds_half_up_exactly(spark):
    # three orders of 37 minutes 0.9 seconds each: the mean is exactly 37.015 minutes
    facts = spark.createDataFrame([
        (1, "O-1", 1, None, T0, T0 + dt.timedelta(minutes=37, seconds=0.9), "DELIVERED", Decimal("1"), 37.015, False, T0),
        (2, "O-2", 1, None, T0, T0 + dt.timedelta(minutes=37, seconds=0.9), "DELIVERED", Decimal("1"), 37.015, False, T0),
        (3, "O-3", 1, None, T0, T0 + dt.timedelta(minutes=37, seconds=0.9), "DELIVERED", Decimal("1"), 37.015, False, T0),
    ], schemas.FACT_ORDERS)
    drivers = spark.createDataFrame([(1, "D1", "A", 4.5, "Z1", T0, dt.date(2024, 4, 1), dt.date(9999, 12, 31), True)],
                                    schemas.DIM_DRIVERS)
    row = marts.kpi_delivery_daily(facts, drivers).collect()[0]
    assert row.avg_delivery_min == Decimal("37.02") and row.sla_breach_pct == Decimal("0.0000")


def test_loading_twice_gives_the_same_silver_and_star_tables(spark, small_root, tmp_path):
    from deliverylake.plans import jobs
    from deliverylake.sources.sinks import TableStore
    stores = [TableStore(str(tmp_path / f"run{i}")) for i in (1, 2)]
    for store in stores:
        jobs.bronze_to_silver_job(spark, small_root, store)
        jobs.refresh_warehouse_job(jobs.SilverWarehouse(spark, small_root, store), store)
    stamps = {"silver_drivers": ["ingest_timestamp"], "dim_drivers": ["ingest_timestamp"],
              "fact_orders": ["inserted_at"]}
    for name in (*jobs.SILVER_TABLES, *jobs.STAR_TABLES):
        a, b = (s.read(spark, name).drop(*stamps.get(name, [])) for s in stores)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0, name


def test_surrogate_keys_are_dense_in_every_star_table(spark, mid_root):
    from deliverylake.plans.warehouse import Warehouse
    w = Warehouse(spark, mid_root)
    for df, key in ((w.dim_drivers, "driver_key"), (w.dim_restaurants, "restaurant_key"),
                    (w.dim_menu_items, "menu_item_key"), (w.fact_orders, "order_key"),
                    (w.fact_order_items, "order_item_key")):
        n, lo, hi, distinct = df.selectExpr("count(*)", f"min({key})", f"max({key})",
                                            f"count(DISTINCT {key})").first()
        assert (lo, hi, distinct) == (1, n, n), key


def test_weather_split_sums_back_to_the_delivery_mart(spark, mid_root):
    from pyspark.sql import functions as F

    from deliverylake.plans.warehouse import Warehouse
    w = Warehouse(spark, mid_root)
    keys = ["order_date", "time_period", "zone"]
    daily = w.kpi_delivery_daily.select(*keys, "orders")
    summed = w.kpi_weather_daily.groupBy(*keys).agg(F.sum("orders").alias("orders"))
    assert daily.exceptAll(summed).count() == 0 and summed.exceptAll(daily).count() == 0
    assert w.kpi_driver_performance_daily.count() == w.kpi_delivery_daily.count()
