"""Dashboard panels and insights on small worked examples."""

import datetime as dt

import pytest

from deliverylake import schemas
from deliverylake.operators import insights, panels

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)

# Four KPI rows: (date, period, zone, weather, orders, minutes, breach fraction).
EXAMPLE = [
    (D1, "Morning", "Z1", "Sunny", 10, 40.0, 0.2),
    (D1, "Evening", "Z1", "Rain", 30, 50.0, 0.6),
    (D2, "Morning", "Z2", "Sunny", 20, 45.0, 0.4),
    (D2, "Evening", "Z2", "Rain", 40, 48.0, 0.5),
]


def kpi_frame(spark, rows):
    full = [(0, i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.KPI_ROWS)


def trend_frame(spark, breach, orders):
    rows = [(dt.date(2024, 5, 1) + dt.timedelta(days=i), float(b), int(o)) for i, (b, o) in enumerate(zip(breach, orders))]
    return spark.createDataFrame(rows, "order_date date, breach_pct double, orders bigint")


@pytest.fixture
def kpi(spark):
    return kpi_frame(spark, EXAMPLE)


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_sla_by_zone(kpi):
    z = as_dict(panels.sla_by_zone(kpi), "zone")
    assert z["Z1"]["breach_pct"] == pytest.approx(40.0) and z["Z1"]["avg_delivery_min"] == 45.0
    assert z["Z1"]["total_orders"] == 40
    assert z["Z2"]["breach_pct"] == pytest.approx(45.0) and z["Z2"]["avg_delivery_min"] == 46.5
    assert z["Z2"]["total_orders"] == 60


def test_sla_by_weather_is_whole_row(kpi):
    rows = panels.sla_by_weather(kpi).collect()
    assert [r.weather_condition for r in rows] == ["Rain", "Sunny"]
    assert (rows[0].breach_pct, rows[0].avg_delivery_min, rows[0].orders) == (100.0, 48.9, 70)
    assert (rows[1].breach_pct, rows[1].avg_delivery_min, rows[1].orders) == (0.0, 43.3, 30)


def test_sla_by_time_period_has_four_rows(kpi):
    rows = panels.sla_by_time_period(kpi).collect()
    assert [r.time_period for r in rows] == ["Morning", "Afternoon", "Evening", "Night"]
    assert (rows[0].breach_pct, rows[0].avg_delivery_min, rows[0].orders) == (0.0, 43.3, 30)
    assert (rows[2].breach_pct, rows[2].avg_delivery_min, rows[2].orders) == (100.0, 48.9, 70)
    assert (rows[1].orders, rows[3].orders, rows[1].breach_pct) == (0, 0, 0.0)


def test_period_quartiles_pick_without_interpolation(spark, kpi):
    q = as_dict(panels.period_quartiles(kpi), "time_period")
    assert [q["Morning"][k] for k in ("min_min", "q1", "median", "q3", "max_min")] == [40, 40, 45, 45, 45]
    assert [q["Evening"][k] for k in ("min_min", "q1", "median", "q3", "max_min")] == [48, 48, 50, 50, 50]
    assert q["Night"]["median"] == 0.0
    four = kpi_frame(spark, [(D1, "Night", "Z1", "Sunny", 1, float(x), 0.1) for x in (10, 20, 30, 40)])
    assert panels.period_quartiles(four).collect()[3].median == 30.0


def test_driver_zone_performance(kpi):
    rows = panels.driver_zone_performance(kpi).collect()
    assert [r.zone for r in rows] == ["Z2", "Z1"]
    assert (rows[0].orders, rows[0].avg_delivery_min, rows[0].avg_delay_min, rows[0].breach_pct) == (60, 47.0, 1.5, 66.7)
    assert (rows[1].orders, rows[1].avg_delivery_min, rows[1].avg_delay_min, rows[1].breach_pct) == (40, 47.5, 2.5, 75.0)


def test_weighted_time_by_zone(kpi):
    rows = panels.weighted_time_by_zone(kpi).collect()
    assert [(r.zone, r.avg_delivery_min, r.orders, r.rank) for r in rows] == [("Z1", 47.5, 40, 1), ("Z2", 47.0, 60, 2)]


def test_daily_trend_and_target(kpi):
    trend = panels.daily_sla_trend(kpi)
    rows = trend.collect()
    assert [(r.breach_pct, r.orders) for r in rows] == [(pytest.approx(40.0), 40), (pytest.approx(45.0), 60)]
    t = insights.sla_target(trend).collect()[0]
    assert t.target_pct == pytest.approx(34.0) and t.days_above == 2
    assert insights.trend_verdict(trend).collect()[0].verdict == "insufficient"
    assert insights.volume_breach_correlation(trend).collect()[0].strength == "insufficient"


def test_workload_and_weather_insights(kpi):
    w = insights.workload_insights(panels.driver_zone_performance(kpi)).collect()[0]
    assert (w.busiest_zone, w.longest_delay_zone, w.bottleneck) == ("Z2", "Z1", False)
    assert w.spread == pytest.approx(1.2)
    i = insights.weather_impact(panels.sla_by_weather(kpi)).collect()[0]
    assert i.worst_condition == "Rain" and i.extra_min_vs_sunny == pytest.approx(5.6)
    assert i.snow_minus_sunny_breach is None and i.total_orders == 100


def test_rising_trend(spark):
    trend = trend_frame(spark, [30, 32, 34, 36, 38], [100, 110, 120, 130, 140])
    e = insights.trend_edge_change(trend).collect()[0]
    assert (e.days, e.first_mean, e.last_mean) == (5, 31.0, 36.0)
    assert e.change_pct == pytest.approx(16.129, abs=1e-3)
    v = insights.trend_verdict(trend).collect()[0]
    assert v.slope == pytest.approx(2.0) and v.normalised == pytest.approx(29.41, abs=1e-2)
    assert v.verdict == "worsened"
    c = insights.volume_breach_correlation(trend).collect()[0]
    assert c.r == pytest.approx(1.0) and c.strength == "strong positive"


def test_flat_volume_is_unclear_not_an_error(spark):
    trend = trend_frame(spark, [30, 35, 31, 40, 33], [100] * 5)
    assert insights.volume_breach_correlation(trend).collect()[0].strength == "unclear"


def test_zero_start_counts_as_worsened(spark):
    trend = trend_frame(spark, [0, 0, 0, 10, 20, 30], [1] * 6)
    v = insights.trend_verdict(trend).collect()[0]
    assert v.verdict == "worsened"


def test_all_zero_trend_is_relatively_stable(spark):
    trend = trend_frame(spark, [0, 0, 0, 0], [1] * 4)
    v = insights.trend_verdict(trend).collect()[0]
    assert v.normalised is None and v.verdict == "relatively stable"


def test_zone_insights_ties_go_to_first_zone(spark):
    rows = [(D1, "Morning", z, "Sunny", 10, 40.0, 0.5) for z in ("Z2", "Z1")]
    ins = insights.zone_insights(panels.sla_by_zone(kpi_frame(spark, rows))).collect()[0]
    assert (ins.worst_breach_zone, ins.slowest_zone, ins.busiest_zone) == ("Z1", "Z1", "Z1")
    empty = insights.zone_insights(panels.sla_by_zone(kpi_frame(spark, []))).collect()[0]
    assert empty.worst_breach_zone is None and empty.total_orders == 0


def test_period_insights(kpi):
    p = insights.period_insights(panels.sla_by_time_period(kpi)).collect()[0]
    assert (p.worst_period, p.slowest_period, p.evening_direction) == ("Evening", "Evening", "slower")
    assert p.evening_gap_min == pytest.approx(5.6) and p.total_orders == 100


def test_split_at_middle_date(spark):
    rows = [(dt.date(2024, 5, d), "Morning", "Z1", "Sunny", 1, 40.0, 0.1) for d in (1, 2, 3, 4)]
    out = panels.split_kpi_history(kpi_frame(spark, rows)).orderBy("order_date").collect()
    assert [r.segment for r in out] == ["history", "history", "history", "live"]


def test_latest_date_rows(kpi):
    rows = panels.latest_kpi_date_rows(kpi).collect()
    assert {r.order_date for r in rows} == {D2} and len(rows) == 2


def test_zero_order_groups_give_zero_rates_and_no_price(spark):
    from decimal import Decimal
    from deliverylake.operators import reports
    rows = [(D1, "Morning", "Z9", "Fog", 0, 0.0, 0.0)]
    k = kpi_frame(spark, rows)
    w = panels.sla_by_weather(k).collect()[0]
    assert (w.breach_pct, w.avg_delivery_min, w.orders) == (0.0, 0.0, 0)
    z = panels.driver_zone_performance(k).collect()[0]
    assert (z.avg_delivery_min, z.breach_pct) == (0.0, 0.0)
    sales = spark.createDataFrame([(D1, "Morning", "Thai", 0, Decimal("0.00"))],
                                  "order_date date, time_period string, category string, "
                                  "total_items_sold bigint, total_sales decimal(18,2)")
    m = reports.menu_category_summary(sales).collect()[0]
    assert m.items == 0 and m.price_per_item is None and m.sales == 0.0


def test_headline_revenue_is_zero_on_a_day_without_orders(spark):
    from decimal import Decimal
    from deliverylake.operators import reports
    k = kpi_frame(spark, [(dt.date(2030, 1, 1), "Morning", "Z1", "Sunny", 5, 40.0, 0.2),
                          (dt.date(2030, 1, 1), "Evening", "Z2", "Rain", 7, 50.0, 0.4)])
    facts = spark.createDataFrame([(1, "O-1", None, None, dt.datetime(2024, 5, 1, 12), None, "PLACED",
                                    Decimal("9.99"), None, False, dt.datetime(2024, 5, 1, 12))], schemas.FACT_ORDERS)
    h = reports.headline_kpis(k, facts).collect()[0]
    assert (h.kpi_date, h.total_orders, h.revenue) == (dt.date(2030, 1, 1), 12, Decimal("0.00"))
    assert h.avg_delivery_min == pytest.approx(45.0) and h.sla_breach_pct == pytest.approx(0.3)


def test_edge_change_with_one_day_and_with_none(spark):
    one = insights.trend_edge_change(trend_frame(spark, [40], [10])).collect()[0]
    assert (one.days, one.first_mean, one.last_mean, one.change_pct) == (1, None, 40.0, None)
    none = insights.trend_edge_change(trend_frame(spark, [], [])).collect()[0]
    assert (none.days, none.first_mean, none.last_mean, none.change_pct) == (0, None, None, None)
    verdict = insights.trend_verdict(trend_frame(spark, [], [])).collect()[0]
    assert verdict.verdict == "insufficient" and verdict.slope is None


def test_sunny_as_worst_condition_has_no_extra_minutes(spark):
    rows = [(D1, "Morning", "Z1", "Sunny", 10, 50.0, 0.9), (D1, "Evening", "Z1", "Rain", 10, 40.0, 0.1)]
    i = insights.weather_impact(panels.sla_by_weather(kpi_frame(spark, rows))).collect()[0]
    assert i.worst_condition == "Sunny" and i.extra_min_vs_sunny is None
    assert i.rain_minus_sunny_min == pytest.approx(-10.0)


def test_period_ties_go_to_the_earlier_period(spark):
    rows = [(D1, "Evening", "Z1", "Sunny", 10, 50.0, 0.5), (D1, "Morning", "Z1", "Sunny", 10, 50.0, 0.5)]
    p = insights.period_insights(panels.sla_by_time_period(kpi_frame(spark, rows))).collect()[0]
    assert (p.worst_period, p.slowest_period, p.evening_gap_min, p.evening_direction) == \
        ("Morning", "Morning", 0.0, "faster")


def test_busiest_zone_with_the_longest_delay_is_a_bottleneck(spark):
    rows = [(D1, "Morning", "Z1", "Sunny", 50, 60.0, 0.9), (D1, "Morning", "Z2", "Sunny", 10, 40.0, 0.1)]
    w = insights.workload_insights(panels.driver_zone_performance(kpi_frame(spark, rows))).collect()[0]
    assert (w.busiest_zone, w.longest_delay_zone, w.bottleneck, w.total_orders) == ("Z1", "Z1", True, 60)
    assert w.longest_delay_min == 15.0 and w.spread == pytest.approx(50 / 30)


def test_trend_summary_ties_to_the_earliest_day_and_rounds_half_up(spark):
    s = insights.trend_summary(trend_frame(spark, [40, 40], [2, 3])).collect()[0]
    assert (s.peak_breach_date, s.peak_volume_date, s.peak_orders) == (dt.date(2024, 5, 1), dt.date(2024, 5, 2), 3)
    assert (s.total_orders, s.days, s.mean_daily_orders, s.mean_breach_pct) == (5, 2, 3.0, 40.0)


def test_zone_series_skips_undated_and_unzoned_rows(spark):
    rows = [(D1, "Morning", "Z1", "Sunny", 10, 40.0, 0.2), (None, "Morning", "Z1", "Sunny", 99, 99.0, 0.9),
            (D1, "Morning", "", "Sunny", 99, 99.0, 0.9), (D1, "Night", "Z1", "Rain", 30, 50.0, 0.6)]
    got = panels.zone_daily_series(kpi_frame(spark, rows)).collect()
    assert [(r.order_date, r.zone, r.orders, r.avg_delivery_min) for r in got] == [(D1, "Z1", 40, 47.5)]


def test_zone_means_count_rows_with_zero_orders(spark):
    rows = [(D1, "Morning", "Z1", "Sunny", 10, 40.0, 0.5), (D1, "Evening", "Z1", "Sunny", 0, 0.0, 0.0)]
    z = panels.sla_by_zone(kpi_frame(spark, rows)).collect()[0]
    assert (z.breach_pct, z.avg_delivery_min, z.total_orders) == (pytest.approx(25.0), 20.0, 10)
