"""DuckDB reference SQL for the streaming queries: what each stream's final result equals.

A stream's result after consuming the whole table is stated here as a
batch query over the same raw tables, registered as views.
"""

from deliverylake.plans.dashboard_sql import CLEAN_KPI_CTE, SLA_BY_WEATHER
from deliverylake.plans.warehouse_sql import (HEADLINE_KPIS_CTE, INGEST_ORDERS, INGEST_RESTAURANT_REPORTS,
                                              SILVER_CTES, STAR_CTES)

STREAM_ORDER_UPSERTS = INGEST_ORDERS

STREAM_LATE_REPORTS = INGEST_RESTAURANT_REPORTS

STREAM_SLA_BY_WEATHER = SLA_BY_WEATHER

_MINUTES = "(epoch_us(o.delivery_time) - epoch_us(o.order_time)) / 60000000.0"

STREAM_ORDER_STATS = f"""WITH {SILVER_CTES}
SELECT d.zone, count(*) AS orders, avg({_MINUTES}) AS avg_delivery_min,
       count_if({_MINUTES} > 45) AS breaches, count_if({_MINUTES} > 45) * 100.0 / count(*) AS breach_pct
FROM silver_orders o LEFT JOIN silver_drivers d USING (driver_id)
WHERE o.status = 'DELIVERED' GROUP BY d.zone ORDER BY d.zone NULLS LAST"""

STREAM_METRIC_HISTORY = f"""WITH {SILVER_CTES},
w AS (
  SELECT to_timestamp(epoch_us(o.delivery_time) // 5000000 * 5) AS window_start,
         count(*) AS orders, avg({_MINUTES}) AS avg_delivery_min
  FROM silver_orders o WHERE o.status = 'DELIVERED' AND o.delivery_time IS NOT NULL GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, orders, avg_delivery_min
FROM (SELECT * FROM w ORDER BY window_start DESC LIMIT 30) ORDER BY window_start"""

STREAM_ORDERS_TO_GOLD = f"""WITH {STAR_CTES}
SELECT f.order_id, o.driver_id, o.restaurant_id, f.order_time, f.delivery_time, f.status, f.total_amount,
       f.delivery_minutes, f.sla_breached
FROM fact_orders f JOIN silver_orders o USING (order_id) ORDER BY f.order_id"""

STREAM_HEADLINE = f"""WITH {CLEAN_KPI_CTE}, {STAR_CTES}, {HEADLINE_KPIS_CTE},
live AS (
  SELECT count(*) AS n, CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(18,2)) AS rev
  FROM (SELECT DISTINCT order_id FROM order_feed WHERE source_root = 'bronze_live') l
  LEFT JOIN fact_orders f USING (order_id)
)
SELECT h.*, live.n AS live_orders, live.rev AS live_revenue, h.total_orders + live.n AS orders_with_live,
       CAST(h.revenue + live.rev AS DECIMAL(18,2)) AS revenue_with_live,
       CASE WHEN live.n > 0 THEN live.n END AS orders_delta,
       CASE WHEN live.rev > 0 THEN live.rev END AS revenue_delta
FROM headline h, live"""

STREAM_BATCH_VOLUME = f"""WITH {CLEAN_KPI_CTE},
b AS (SELECT batch_no, CAST(sum(orders) AS BIGINT) AS batch_orders FROM clean_kpi GROUP BY batch_no)
SELECT batch_no, batch_orders,
       CAST(sum(batch_orders) OVER (ORDER BY batch_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_orders
FROM b ORDER BY batch_no"""


def _ewma(key: str, alpha: float, where: str) -> str:
    return f"""per_batch AS (
  SELECT batch_no, {key}, avg(sla_breach_pct) * 100 AS x, sum(orders) AS orders
  FROM clean_kpi WHERE {where} GROUP BY batch_no, {key}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY batch_no) - 1 AS r,
         count(*) OVER (PARTITION BY {key}) AS n FROM per_batch
),
smoothed AS (
  SELECT {key},
         sum(CASE WHEN r = 0 THEN pow({1 - alpha}, n - 1) ELSE {alpha} * pow({1 - alpha}, n - 1 - r) END * x)
           AS value,
         count(*) AS batches, CAST(sum(orders) AS BIGINT) AS orders
  FROM ranked GROUP BY {key}
)"""


STREAM_ZONE_EWMA = f"""WITH {CLEAN_KPI_CTE}, {_ewma("zone", 0.2, "zone <> ''")}
SELECT zone, value AS breach_pct_ewma, batches FROM smoothed ORDER BY zone"""

STREAM_DAILY_EWMA = f"""WITH {CLEAN_KPI_CTE}, {_ewma("order_date", 0.3, "order_date IS NOT NULL")}
SELECT order_date, value AS breach_pct_ewma, orders FROM smoothed ORDER BY order_date"""

STREAM_WEIGHTED_TIME = f"""WITH {CLEAN_KPI_CTE}
SELECT zone, CASE WHEN sum(orders) > 0 THEN sum(avg_delivery_min * orders) / sum(orders) ELSE 0.0 END
         AS avg_delivery_min, CAST(sum(orders) AS BIGINT) AS orders
FROM clean_kpi WHERE zone <> '' GROUP BY zone ORDER BY zone"""


def _rhc(x: str, places: int) -> str:
    scale = 10 ** places
    return f"(floor(({x}) * {scale} + 0.5) / {scale})"


STREAM_SLA_BY_PERIOD = f"""WITH {CLEAN_KPI_CTE},
periods AS (SELECT * FROM (VALUES ('Morning', 0), ('Afternoon', 1), ('Evening', 2), ('Night', 3)) AS p(time_period, pos)),
per_batch AS (
  SELECT batch_no, time_period, sum(orders) AS orders,
         sum(CASE WHEN avg_delivery_min > 45 THEN orders ELSE 0 END) AS breached_orders,
         sum(avg_delivery_min * orders) AS minute_orders,
         list_sort(list(avg_delivery_min)) AS xs, count(*) AS n
  FROM clean_kpi WHERE time_period IN ('Morning', 'Afternoon', 'Evening', 'Night') GROUP BY batch_no, time_period
),
quart AS (
  SELECT *, xs[1] AS mn, xs[n] AS mx, xs[CAST(floor(0.25 * n) AS BIGINT) + 1] AS q1,
         xs[CAST(floor(0.5 * n) AS BIGINT) + 1] AS q2, xs[CAST(floor(0.75 * n) AS BIGINT) + 1] AS q3
  FROM per_batch
),
merged AS (
  SELECT time_period, sum(orders) AS orders, sum(breached_orders) AS breached_orders,
         sum(minute_orders) AS minute_orders, min(mn) AS min_min, max(mx) AS max_min,
         CASE WHEN sum(orders) <> 0 THEN sum(q1 * orders) / sum(orders) ELSE avg(q1) END AS q1,
         CASE WHEN sum(orders) <> 0 THEN sum(q2 * orders) / sum(orders) ELSE avg(q2) END AS median,
         CASE WHEN sum(orders) <> 0 THEN sum(q3 * orders) / sum(orders) ELSE avg(q3) END AS q3
  FROM quart GROUP BY time_period
)
SELECT p.time_period, CAST(coalesce(m.orders, 0) AS BIGINT) AS orders,
       {_rhc("CASE WHEN coalesce(m.orders, 0) > 0 THEN m.breached_orders * 100.0 / m.orders ELSE 0.0 END", 1)}
         AS breach_pct,
       {_rhc("CASE WHEN coalesce(m.orders, 0) > 0 THEN m.minute_orders / m.orders ELSE 0.0 END", 1)}
         AS avg_delivery_min,
       coalesce(m.min_min, 0.0) AS min_min, coalesce(m.q1, 0.0) AS q1, coalesce(m.median, 0.0) AS median,
       coalesce(m.q3, 0.0) AS q3, coalesce(m.max_min, 0.0) AS max_min
FROM periods p LEFT JOIN merged m USING (time_period) ORDER BY p.pos"""

STREAM_ZONE_PERFORMANCE = f"""WITH {CLEAN_KPI_CTE},
per_batch AS (
  SELECT batch_no, zone, sum(orders) AS orders,
         sum(CASE WHEN avg_delivery_min > 45 THEN orders ELSE 0 END) AS breached_orders,
         sum(avg_delivery_min * orders) AS minute_orders, avg(greatest(0.0, avg_delivery_min - 45)) AS delay
  FROM clean_kpi WHERE zone <> '' GROUP BY batch_no, zone
),
merged AS (
  SELECT zone, sum(orders) AS orders, sum(breached_orders) AS breached_orders, sum(minute_orders) AS minute_orders,
         CASE WHEN sum(orders) <> 0 THEN sum(delay * orders) / sum(orders) ELSE avg(delay) END AS delay
  FROM per_batch GROUP BY zone
)
SELECT zone, CAST(orders AS BIGINT) AS orders,
       {_rhc("CASE WHEN orders > 0 THEN minute_orders / orders ELSE 0.0 END", 1)} AS avg_delivery_min,
       {_rhc("delay", 1)} AS avg_delay_min,
       {_rhc("CASE WHEN orders > 0 THEN breached_orders * 100.0 / orders ELSE 0.0 END", 1)} AS breach_pct
FROM merged ORDER BY orders DESC, zone"""

STREAM_ZONE_SNAPSHOT = f"""WITH {CLEAN_KPI_CTE},
newest AS (SELECT max(batch_no) AS b FROM clean_kpi WHERE zone <> '')
SELECT (SELECT b FROM newest) AS batch_no, zone, avg(sla_breach_pct) * 100 AS breach_pct,
       avg(avg_delivery_min) AS avg_delivery_min, CAST(sum(orders) AS BIGINT) AS total_orders
FROM clean_kpi WHERE zone <> '' AND batch_no = (SELECT b FROM newest) GROUP BY zone ORDER BY zone"""

