"""Rewritten tables, replayed keys, and values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from deliverylake.operators import reports
from deliverylake.sources.ingest import clean_kpi_rows
from deliverylake.sources.sinks import TableStore

DAY, NEXT = dt.date(2024, 4, 1), dt.date(2024, 4, 2)


def test_a_full_load_replaces_dates_that_became_empty(spark, tmp_path):
    store = TableStore(str(tmp_path))
    schema = "order_id string, order_date date"
    store.write(spark.createDataFrame([("O1", DAY), ("O2", NEXT)], schema), "silver_orders", ["order_date"], ["order_id"])
    store.write(spark.createDataFrame([("O1", NEXT), ("O2", NEXT)], schema), "silver_orders", ["order_date"], ["order_id"])
    assert sorted((r.order_id, r.order_date) for r in store.read(spark, "silver_orders").collect()) == [("O1", NEXT), ("O2", NEXT)]


def test_zone_means_are_not_rounded(spark):
    mart = spark.createDataFrame([("Z1", 1, Decimal("20.01"), Decimal("0.1000")), ("Z1", 2, Decimal("20.02"), Decimal("0.2000")),
                                  ("Z1", 3, Decimal("20.02"), Decimal("0.2000"))],
                                 "zone string, orders bigint, avg_delivery_min decimal(18,2), sla_breach_pct decimal(5,4)")
    row = reports.zone_sla_from_orders(mart).first()
    assert row.avg_delivery_min == pytest.approx(60.05 / 3, abs=1e-12)
    assert row.breach_pct == pytest.approx(50 / 3, abs=1e-12)


@pytest.mark.parametrize("text, value", [("12.5", 12.5), (" 7 ", 7.0), ("1e1", 10.0), ("Infinity", 0.0), ("NaN", 0.0), ("12d", 0.0), ("0x1p3", 0.0), ("n/a", 0.0), ("", 0.0)])
def test_only_decimal_numbers_count_as_numbers(spark, text, value):
    line = spark.createDataFrame([(0, 0, "2024-04-01", "Night", "Z1", "Rain", "3", text, "0.5")],
                                 "batch_no bigint, line_no bigint, order_date string, time_period string, zone string, "
                                 "weather_condition string, orders string, avg_delivery_min string, sla_breach_pct string")
    assert clean_kpi_rows(line).first().avg_delivery_min == value
