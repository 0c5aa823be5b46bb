"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from deliverylake.plans import dashboard, dashboard_sql, eta, warehouse, warehouse_sql

CASES = [
    (dashboard, dashboard_sql, name) for name in (
        "ingest_kpi_csv", "latest_kpi_date_rows", "split_kpi_history", "sla_by_zone", "zone_daily_series",
        "sla_by_weather", "sla_by_time_period", "period_quartiles", "driver_zone_performance",
        "weighted_time_by_zone", "daily_sla_trend", "zone_performance_bands", "zone_insights",
        "workload_insights", "period_insights", "weather_impact", "trend_summary", "sla_target",
        "trend_edge_change", "trend_verdict", "volume_breach_correlation")
] + [
    (warehouse, warehouse_sql, name) for name in (
        "ingest_orders", "ingest_menu_items", "ingest_drivers", "ingest_restaurant_reports", "ingest_weather",
        "dim_restaurants", "dim_menu_items", "fact_order_items", "orders_with_weather",
        "hourly_weather_fallback", "kpi_delivery_daily", "kpi_driver_performance_daily", "kpi_menu_item_sales",
        "kpi_cuisine_performance", "kpi_weather_daily", "zone_sla_from_orders", "weekday_sla",
        "cuisine_summary", "menu_category_summary", "category_popularity", "top_dishes",
        "latest_restaurant_report", "top_restaurants", "restaurant_matrix", "headline_kpis", "profile_tables",
        "restaurant_sla", "driver_sla", "orders_as_placed", "order_defects", "zone_peak_load", "dim_drivers_history",
        "items_ordered_together", "customer_retention", "kpi_restatements")
] + [(eta, warehouse_sql, "delivery_features")]


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, mid_root, module, sql_module, name):
    from tests.compare import assert_same_rows
    assert_same_rows(getattr(module, name)(spark, mid_root), getattr(sql_module, name.upper()), mid_root)


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, module, sql_module, name):
    from tests.compare import assert_same_rows
    assert_same_rows(getattr(module, name)(spark, odd_root), getattr(sql_module, name.upper()), odd_root)


JOB_CASES = ("bronze_to_silver", "refresh_warehouse", "publish_kpi_marts", "dashboard_snapshot")


@pytest.mark.parametrize("name", JOB_CASES)
def test_job_counts_match_reference_sql(spark, small_root, name):
    from deliverylake.plans import jobs, jobs_sql
    from tests.compare import assert_same_rows
    assert_same_rows(getattr(jobs, name)(spark, small_root), getattr(jobs_sql, name.upper()), small_root)


def test_recent_activity_matches_reference_sql_apart_from_details(spark, mid_root):
    from tests.compare import assert_same_rows
    assert_same_rows(warehouse.recent_activity(spark, mid_root), warehouse_sql.RECENT_ACTIVITY, mid_root,
                     ignore=("details",))


@pytest.mark.parametrize("name,stamp", [("fact_orders", "inserted_at"), ("dim_drivers", "ingest_timestamp")])
def test_stamped_tables_match_reference_sql_apart_from_the_load_time(spark, mid_root, odd_root, name, stamp):
    from tests.compare import assert_same_rows
    for root in (mid_root, odd_root):
        assert_same_rows(getattr(warehouse, name)(spark, root), getattr(warehouse_sql, name.upper()), root,
                         ignore=(stamp,))
