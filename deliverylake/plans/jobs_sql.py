"""DuckDB reference SQL for the whole jobs: the row count of every table each job writes."""

from deliverylake.plans.dashboard_sql import (CLEAN_KPI_CTE, DAILY_SLA_TREND_CTE, DRIVER_ZONE_PERFORMANCE_CTE,
                                              SLA_BY_TIME_PERIOD_CTE, SLA_BY_WEATHER_CTE, SLA_BY_ZONE_CTE)
from deliverylake.plans.warehouse_sql import MART_CTES, SILVER_CTES, STAR_CTES

_SILVER_COUNTS = """
SELECT 'silver_orders' AS table_name, (SELECT count(*) FROM silver_orders) AS rows
UNION ALL SELECT 'silver_menu_items', (SELECT count(*) FROM silver_menu)
UNION ALL SELECT 'silver_drivers', (SELECT count(*) FROM silver_drivers)
UNION ALL SELECT 'silver_restaurant_reports', (SELECT count(*) FROM silver_reports)
UNION ALL SELECT 'silver_weather', (SELECT count(*) FROM silver_weather)"""

_STAR_COUNTS = """
SELECT 'dim_drivers' AS table_name, (SELECT count(*) FROM dim_drivers) AS rows
UNION ALL SELECT 'dim_restaurants', (SELECT count(*) FROM dim_restaurants)
UNION ALL SELECT 'dim_menu_items', (SELECT count(*) FROM dim_menu_items)
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact_orders)
UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM fact_order_items)"""

_MART_COUNTS = """
SELECT 'kpi_delivery_daily' AS table_name, (SELECT count(*) FROM kpi_delivery_daily) AS rows
UNION ALL SELECT 'kpi_driver_performance_daily', (SELECT count(*) FROM kpi_delivery_daily)
UNION ALL SELECT 'kpi_menu_item_sales', (SELECT count(*) FROM kpi_menu_item_sales)
UNION ALL SELECT 'kpi_cuisine_performance', (SELECT count(*) FROM kpi_cuisine_performance)
UNION ALL SELECT 'kpi_weather_daily', (SELECT count(*) FROM (
    SELECT DISTINCT dz.order_date, dz.time_period, dz.zone, w.condition
    FROM delivered_zoned dz LEFT JOIN weather_of_hour w
      ON w.zone = dz.zone AND w.weather_time = date_trunc('hour', dz.order_time)))"""

BRONZE_TO_SILVER = f"WITH {SILVER_CTES} {_SILVER_COUNTS}"

REFRESH_WAREHOUSE = f"WITH {STAR_CTES} {_STAR_COUNTS}"

PUBLISH_KPI_MARTS = f"WITH {MART_CTES} {_MART_COUNTS}"

NIGHTLY_REFRESH = f"""WITH {MART_CTES}
{_SILVER_COUNTS}
UNION ALL {_STAR_COUNTS}
UNION ALL {_MART_COUNTS}
UNION ALL SELECT 'ml_delivery_features', (SELECT count(*) FROM fact_orders)"""

DASHBOARD_SNAPSHOT = f"""WITH {CLEAN_KPI_CTE}, {SLA_BY_ZONE_CTE}, {SLA_BY_WEATHER_CTE}, {SLA_BY_TIME_PERIOD_CTE},
{DRIVER_ZONE_PERFORMANCE_CTE}, {DAILY_SLA_TREND_CTE}
SELECT 'sla_by_zone' AS output_name, (SELECT count(*) FROM sla_by_zone) AS rows
UNION ALL SELECT 'sla_by_weather', (SELECT count(*) FROM sla_by_weather)
UNION ALL SELECT 'sla_by_time_period', 4
UNION ALL SELECT 'period_quartiles', 4
UNION ALL SELECT 'driver_zone_performance', (SELECT count(*) FROM driver_zone_performance)
UNION ALL SELECT 'weighted_time_by_zone', (SELECT count(*) FROM sla_by_zone)
UNION ALL SELECT 'daily_sla_trend', (SELECT count(*) FROM daily_sla_trend)
UNION ALL SELECT 'zone_performance_bands', (SELECT count(*) FROM driver_zone_performance)
UNION ALL SELECT 'zone_insights', 1
UNION ALL SELECT 'workload_insights', 1
UNION ALL SELECT 'period_insights', 1
UNION ALL SELECT 'weather_impact', 1
UNION ALL SELECT 'trend_summary', 1
UNION ALL SELECT 'sla_target', 1
UNION ALL SELECT 'trend_edge_change', 1
UNION ALL SELECT 'trend_verdict', 1
UNION ALL SELECT 'volume_breach_correlation', 1"""
