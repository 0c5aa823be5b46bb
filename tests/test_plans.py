"""Physical plans keep the shape the jobs rely on at scale."""

import contextlib
import io

import pytest

from deliverylake.plans import dashboard, warehouse


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("module,name", [
    (warehouse, "ingest_orders"), (warehouse, "fact_orders"), (warehouse, "kpi_delivery_daily"),
    (warehouse, "kpi_weather_daily"), (warehouse, "orders_with_weather"), (dashboard, "sla_by_weather"),
    (dashboard, "period_quartiles"), (warehouse, "top_dishes"),
])
def test_no_python_evaluation_in_plans(spark, small_root, module, name):
    text = plan_text(getattr(module, name)(spark, small_root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_marts_aggregate_partially_and_prune_columns(spark, small_root):
    text = plan_text(warehouse.kpi_delivery_daily(spark, small_root))
    assert "partial_count" in text or "partial_sum" in text
    assert "BroadcastHashJoin" in text
    # the mart needs the orders and the drivers' zones, and no other table
    locations = [ln for ln in text.splitlines() if ln.startswith("Location")]
    assert len(locations) == 2
    assert any("order_feed" in ln for ln in locations) and any("driver_roster" in ln for ln in locations)


def test_kpi_panels_push_column_pruning_into_the_scan(spark, small_root):
    text = plan_text(dashboard.sla_by_zone(spark, small_root))
    read = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")][0]
    assert "weather_condition" not in read and "order_date" not in read
