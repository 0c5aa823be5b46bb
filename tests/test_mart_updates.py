"""Marts that follow new orders and reports end equal to a full build, and only changed dates are written again."""

import datetime as dt
import glob

import duckdb
import pytest
from pyspark.sql import functions as F

from deliverylake.plans import warehouse_sql as sql
from deliverylake.plans.jobs import MART_TABLES
from deliverylake.plans.mart_updates import StoredMarts, changed_rows, middle_arrival, update_kpi_marts
from deliverylake.plans.warehouse import Warehouse
from deliverylake.sources.raw import RAW_TABLES
from tests.compare import assert_same_rows


@pytest.mark.parametrize("tables", ["small_root", "odd_root"])
def test_marts_after_two_updates_equal_a_full_build(spark, request, tables, tmp_path):
    root = request.getfixturevalue(tables)
    base, folder = Warehouse(spark, root), str(tmp_path / "marts")
    marts = StoredMarts(base, folder)
    feed, reports = base.raw("order_feed"), base.raw("restaurant_reports")
    early = F.pmod(F.xxhash64("order_id", "status"), F.lit(3)) > 0
    marts.update(feed.where(early), reports.where("restaurant_id < 'R330'"))
    marts.update(feed.where(~early), reports)
    for name in MART_TABLES:
        assert_same_rows(marts.read(name), getattr(sql, name.upper()), root)
    files = set(glob.glob(f"{folder}/**/*.parquet", recursive=True))
    assert marts.update(feed, reports).count() == 0
    assert set(glob.glob(f"{folder}/**/*.parquet", recursive=True)) == files


def test_one_late_order_rewrites_one_date_and_a_moved_one_empties_its_date(spark, small_root, tmp_path):
    base, folder = Warehouse(spark, small_root), str(tmp_path / "marts")
    marts = StoredMarts(base, folder)
    feed, reports = base.raw("order_feed"), base.raw("restaurant_reports")
    marts.update(feed, reports)
    late = feed.where("status = 'DELIVERED'").join(base.drivers.where("zone is not null"), "driver_id", "left_semi").orderBy("order_id").limit(1).select(*feed.columns)
    moved = late.withColumns({"order_id": F.lit("made-up"), "order_time": F.lit(dt.datetime(2031, 5, 5, 12)), "delivery_time": F.lit(dt.datetime(2031, 5, 5, 13))})
    changes = marts.update(moved, reports.limit(0)).collect()
    assert {(r.order_date, r.rows_removed) for r in changes} == {(dt.date(2031, 5, 5), 0)}
    assert "kpi_delivery_daily" in {r.table_name for r in changes} and all(r.rows_added for r in changes)
    again = moved.withColumns({"order_time": F.lit(dt.datetime(2031, 5, 6, 12)), "file_modified": F.lit(dt.datetime(2032, 1, 1))})
    changes = marts.update(again, reports.limit(0)).where("table_name = 'kpi_delivery_daily'").collect()
    assert [(r.order_date.day, r.rows_added, r.rows_removed) for r in changes] == [(5, 0, 1), (6, 1, 0)]
    assert marts.read("kpi_delivery_daily").where("order_date = '2031-05-05'").isEmpty()


def test_changed_rows_takes_null_keys_as_equal(spark):
    schema = "order_date date, zone string, orders long"
    day = dt.date(2024, 4, 1)
    before = spark.createDataFrame([(day, None, 1), (day, "Z1", 2), (day, "Z2", None)], schema)
    after = spark.createDataFrame([(day, None, 2), (day, "Z2", None), (day, "Z3", 4)], schema)
    assert [tuple(r) for r in changed_rows(before, after, ["order_date", "zone"]).collect()] == [(day, 1, 1, 1)]


def test_later_arrivals_change_marts(spark, small_root):
    feed = Warehouse(spark, small_root).raw("order_feed")
    rows = update_kpi_marts(spark, small_root).collect()
    assert {r.table_name for r in rows} == set(MART_TABLES)
    assert max(r.order_date for r in rows) > middle_arrival(feed)
    cut, con, states = middle_arrival(feed), duckdb.connect(), []
    con.execute("SET TimeZone = 'UTC'")
    arrived = {"order_feed": f"CAST(file_modified AS DATE) <= '{cut}'", "restaurant_reports": f"CAST(arrived_at AS DATE) <= '{cut}'"}
    for condition in (arrived, {}):
        for name in RAW_TABLES:
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{small_root}/{name}.parquet') WHERE {condition.get(name, 'true')}")
        states.append({name: {r[:3]: r[3:] for r in con.execute(getattr(sql, name.upper())).fetchall()} for name in ("kpi_delivery_daily", "kpi_cuisine_performance")})
    for name, new in states[1].items():
        old, expected = states[0][name], {}
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                expected.setdefault(key[0], [0, 0, 0])[0 if key not in old else 1 if key not in new else 2] += 1
        assert {r.order_date: [r.rows_added, r.rows_removed, r.rows_updated] for r in rows if r.table_name == name} == expected
    assert middle_arrival(feed.limit(0)) is None
