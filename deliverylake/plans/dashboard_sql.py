"""DuckDB reference SQL for the KPI-feed queries, over the raw tables registered as views.

Each constant states in plain SQL what the query of the same name returns;
the test suite runs both and compares them.
"""

# Whitespace trimmed from KPI text fields: space, tab, carriage return, newline.
_WS = "chr(32) || chr(9) || chr(13) || chr(10)"

CLEAN_KPI_CTE = f"""
clean_kpi AS (
  SELECT batch_no, line_no,
         CAST(try_strptime(trim(order_date, {_WS}), '%Y-%m-%d') AS DATE) AS order_date,
         coalesce(trim(time_period, {_WS}), '') AS time_period,
         coalesce(trim(zone, {_WS}), '') AS zone,
         coalesce(trim(weather_condition, {_WS}), '') AS weather_condition,
         coalesce(TRY_CAST(trim(orders, {_WS}) AS BIGINT), 0) AS orders,
         coalesce(CASE WHEN isnan(TRY_CAST(trim(avg_delivery_min, {_WS}) AS DOUBLE)) THEN NULL
                       ELSE TRY_CAST(trim(avg_delivery_min, {_WS}) AS DOUBLE) END, 0.0) AS avg_delivery_min,
         coalesce(CASE WHEN isnan(TRY_CAST(trim(sla_breach_pct, {_WS}) AS DOUBLE)) THEN NULL
                       ELSE TRY_CAST(trim(sla_breach_pct, {_WS}) AS DOUBLE) END, 0.0) AS sla_breach_pct
  FROM kpi_batches
)"""


def _rhc(x: str, places: int) -> str:
    """Round half toward positive infinity, as SQL."""
    scale = 10 ** places
    return f"(floor(({x}) * {scale} + 0.5) / {scale})"


# Whole-row sums shared by the weather, period and zone panels.
_WHOLE_ROW_SUMS = """sum(orders) AS orders,
         sum(CASE WHEN avg_delivery_min > 45 THEN orders ELSE 0 END) AS breached_orders,
         sum(avg_delivery_min * orders) AS minute_orders"""

_PERIODS_CTE = """periods AS (
  SELECT * FROM (VALUES ('Morning', 0), ('Afternoon', 1), ('Evening', 2), ('Night', 3)) AS p(time_period, pos)
)"""

INGEST_KPI_CSV = f"""WITH {CLEAN_KPI_CTE}
SELECT batch_no, line_no, order_date, time_period, zone, weather_condition, orders, avg_delivery_min, sla_breach_pct
FROM clean_kpi ORDER BY batch_no, line_no"""

LATEST_KPI_DATE_ROWS = f"""WITH {CLEAN_KPI_CTE}
SELECT * FROM clean_kpi WHERE order_date = (SELECT max(order_date) FROM clean_kpi)
ORDER BY batch_no, line_no"""

SPLIT_KPI_HISTORY = f"""WITH {CLEAN_KPI_CTE},
days AS (SELECT DISTINCT order_date FROM clean_kpi WHERE order_date IS NOT NULL),
cut AS (SELECT order_date AS cut FROM (
          SELECT order_date, row_number() OVER (ORDER BY order_date) - 1 AS i, count(*) OVER () AS n FROM days)
        WHERE i = n // 2)
SELECT batch_no, line_no, order_date,
       CASE WHEN order_date <= (SELECT cut FROM cut) THEN 'history' ELSE 'live' END AS segment
FROM clean_kpi WHERE order_date IS NOT NULL ORDER BY batch_no, line_no"""

SLA_BY_ZONE_CTE = """sla_by_zone AS (
  SELECT zone, avg(sla_breach_pct) * 100 AS breach_pct, avg(avg_delivery_min) AS avg_delivery_min,
         CAST(sum(orders) AS BIGINT) AS total_orders
  FROM clean_kpi WHERE zone <> '' GROUP BY zone
)"""

SLA_BY_ZONE = f"""WITH {CLEAN_KPI_CTE}, {SLA_BY_ZONE_CTE}
SELECT * FROM sla_by_zone ORDER BY zone"""

ZONE_DAILY_SERIES = f"""WITH {CLEAN_KPI_CTE}
SELECT order_date, zone, CAST(sum(orders) AS BIGINT) AS orders,
       CASE WHEN sum(orders) > 0 THEN sum(avg_delivery_min * orders) / sum(orders) ELSE 0.0 END AS avg_delivery_min
FROM clean_kpi WHERE order_date IS NOT NULL AND zone <> ''
GROUP BY order_date, zone ORDER BY order_date, zone"""

SLA_BY_WEATHER_CTE = f"""sla_by_weather AS (
  SELECT weather_condition,
         {_rhc("CASE WHEN orders > 0 THEN breached_orders * 100.0 / orders ELSE 0.0 END", 1)} AS breach_pct,
         {_rhc("CASE WHEN orders > 0 THEN minute_orders / orders ELSE 0.0 END", 1)} AS avg_delivery_min,
         CAST(orders AS BIGINT) AS orders
  FROM (SELECT weather_condition, {_WHOLE_ROW_SUMS} FROM clean_kpi WHERE weather_condition <> ''
        GROUP BY weather_condition)
)"""

SLA_BY_WEATHER = f"""WITH {CLEAN_KPI_CTE}, {SLA_BY_WEATHER_CTE}
SELECT * FROM sla_by_weather ORDER BY breach_pct DESC, weather_condition"""

SLA_BY_TIME_PERIOD_CTE = f"""{_PERIODS_CTE},
period_sums AS (
  SELECT time_period, {_WHOLE_ROW_SUMS} FROM clean_kpi
  WHERE time_period IN ('Morning', 'Afternoon', 'Evening', 'Night') GROUP BY time_period
),
sla_by_time_period AS (
  SELECT p.time_period, p.pos,
         {_rhc("CASE WHEN coalesce(s.orders, 0) > 0 THEN s.breached_orders * 100.0 / s.orders ELSE 0.0 END", 1)}
           AS breach_pct,
         {_rhc("CASE WHEN coalesce(s.orders, 0) > 0 THEN s.minute_orders / s.orders ELSE 0.0 END", 1)}
           AS avg_delivery_min,
         CAST(coalesce(s.orders, 0) AS BIGINT) AS orders
  FROM periods p LEFT JOIN period_sums s USING (time_period)
)"""

SLA_BY_TIME_PERIOD = f"""WITH {CLEAN_KPI_CTE}, {SLA_BY_TIME_PERIOD_CTE}
SELECT time_period, breach_pct, avg_delivery_min, orders FROM sla_by_time_period ORDER BY pos"""

PERIOD_QUARTILES = f"""WITH {CLEAN_KPI_CTE}, {_PERIODS_CTE},
vals AS (
  SELECT time_period, list_sort(list(avg_delivery_min)) AS xs, count(*) AS n FROM clean_kpi
  WHERE time_period IN ('Morning', 'Afternoon', 'Evening', 'Night') GROUP BY time_period
)
SELECT p.time_period,
       coalesce(v.xs[1], 0.0) AS min_min,
       coalesce(v.xs[CAST(floor(0.25 * v.n) AS BIGINT) + 1], 0.0) AS q1,
       coalesce(v.xs[CAST(floor(0.5 * v.n) AS BIGINT) + 1], 0.0) AS median,
       coalesce(v.xs[CAST(floor(0.75 * v.n) AS BIGINT) + 1], 0.0) AS q3,
       coalesce(v.xs[v.n], 0.0) AS max_min
FROM periods p LEFT JOIN vals v USING (time_period) ORDER BY p.pos"""

DRIVER_ZONE_PERFORMANCE_CTE = f"""driver_zone_performance AS (
  SELECT zone, CAST(orders AS BIGINT) AS orders,
         {_rhc("CASE WHEN orders > 0 THEN minute_orders / orders ELSE 0.0 END", 1)} AS avg_delivery_min,
         {_rhc("delay", 1)} AS avg_delay_min,
         {_rhc("CASE WHEN orders > 0 THEN breached_orders * 100.0 / orders ELSE 0.0 END", 1)} AS breach_pct
  FROM (SELECT zone, {_WHOLE_ROW_SUMS}, avg(greatest(0.0, avg_delivery_min - 45)) AS delay
        FROM clean_kpi WHERE zone <> '' GROUP BY zone)
)"""

DRIVER_ZONE_PERFORMANCE = f"""WITH {CLEAN_KPI_CTE}, {DRIVER_ZONE_PERFORMANCE_CTE}
SELECT * FROM driver_zone_performance ORDER BY orders DESC, zone"""

WEIGHTED_TIME_BY_ZONE = f"""WITH {CLEAN_KPI_CTE},
w AS (
  SELECT zone, CASE WHEN sum(orders) > 0 THEN sum(avg_delivery_min * orders) / sum(orders) ELSE 0.0 END
           AS avg_delivery_min, CAST(sum(orders) AS BIGINT) AS orders
  FROM clean_kpi WHERE zone <> '' GROUP BY zone
)
SELECT zone, avg_delivery_min, orders,
       CAST(row_number() OVER (ORDER BY avg_delivery_min DESC, zone) AS INTEGER) AS rank
FROM w ORDER BY rank"""

DAILY_SLA_TREND_CTE = """daily_sla_trend AS (
  SELECT order_date, avg(sla_breach_pct) * 100 AS breach_pct, CAST(sum(orders) AS BIGINT) AS orders
  FROM clean_kpi WHERE order_date IS NOT NULL GROUP BY order_date
)"""

DAILY_SLA_TREND = f"""WITH {CLEAN_KPI_CTE}, {DAILY_SLA_TREND_CTE}
SELECT * FROM daily_sla_trend ORDER BY order_date"""

ZONE_PERFORMANCE_BANDS = f"""WITH {CLEAN_KPI_CTE}, {DRIVER_ZONE_PERFORMANCE_CTE}
SELECT zone, avg_delivery_min,
       CASE WHEN avg_delivery_min <= 35 THEN 'good' WHEN avg_delivery_min <= 45 THEN 'warning' ELSE 'poor' END
         AS time_band,
       avg_delay_min,
       CASE WHEN avg_delay_min <= 1 THEN 'good' WHEN avg_delay_min <= 3 THEN 'warning' ELSE 'poor' END AS delay_band
FROM driver_zone_performance ORDER BY zone"""

ZONE_INSIGHTS = f"""WITH {CLEAN_KPI_CTE}, {SLA_BY_ZONE_CTE}
SELECT (SELECT zone FROM sla_by_zone ORDER BY breach_pct DESC, zone LIMIT 1) AS worst_breach_zone,
       (SELECT max(breach_pct) FROM sla_by_zone) AS worst_breach_pct,
       (SELECT zone FROM sla_by_zone ORDER BY avg_delivery_min DESC, zone LIMIT 1) AS slowest_zone,
       (SELECT max(avg_delivery_min) FROM sla_by_zone) AS slowest_min,
       (SELECT zone FROM sla_by_zone ORDER BY total_orders DESC, zone LIMIT 1) AS busiest_zone,
       (SELECT max(total_orders) FROM sla_by_zone) AS busiest_orders,
       (SELECT avg(breach_pct) FROM sla_by_zone) AS mean_breach_pct,
       CAST(coalesce((SELECT sum(total_orders) FROM sla_by_zone), 0) AS BIGINT) AS total_orders"""

WORKLOAD_INSIGHTS = f"""WITH {CLEAN_KPI_CTE}, {DRIVER_ZONE_PERFORMANCE_CTE},
b AS (SELECT zone, orders FROM driver_zone_performance ORDER BY orders DESC, zone LIMIT 1),
d AS (SELECT zone, avg_delay_min FROM driver_zone_performance ORDER BY avg_delay_min DESC, zone LIMIT 1),
m AS (SELECT avg(orders) AS mean_orders, CAST(sum(orders) AS BIGINT) AS total FROM driver_zone_performance)
SELECT b.zone AS busiest_zone, b.orders AS busiest_orders, d.zone AS longest_delay_zone,
       d.avg_delay_min AS longest_delay_min,
       CASE WHEN m.mean_orders <> 0 THEN b.orders / m.mean_orders END AS spread,
       coalesce(b.zone = d.zone, false) AS bottleneck, m.total AS total_orders
FROM m LEFT JOIN b ON true LEFT JOIN d ON true"""

PERIOD_INSIGHTS = f"""WITH {CLEAN_KPI_CTE}, {SLA_BY_TIME_PERIOD_CTE},
w AS (SELECT time_period, breach_pct FROM sla_by_time_period ORDER BY breach_pct DESC, pos LIMIT 1),
s AS (SELECT time_period, avg_delivery_min FROM sla_by_time_period ORDER BY avg_delivery_min DESC, pos LIMIT 1),
g AS (SELECT max(CASE WHEN time_period = 'Evening' THEN avg_delivery_min END)
             - max(CASE WHEN time_period = 'Morning' THEN avg_delivery_min END) AS gap,
             CAST(sum(orders) AS BIGINT) AS total FROM sla_by_time_period)
SELECT w.time_period AS worst_period, w.breach_pct AS worst_breach_pct, s.time_period AS slowest_period,
       s.avg_delivery_min AS slowest_min, abs(g.gap) AS evening_gap_min,
       CASE WHEN g.gap > 0 THEN 'slower' ELSE 'faster' END AS evening_direction, g.total AS total_orders
FROM g LEFT JOIN w ON true LEFT JOIN s ON true"""

WEATHER_IMPACT = f"""WITH {CLEAN_KPI_CTE}, {SLA_BY_WEATHER_CTE},
w AS (SELECT weather_condition, breach_pct, avg_delivery_min FROM sla_by_weather
      ORDER BY breach_pct DESC, weather_condition LIMIT 1),
c AS (SELECT max(CASE WHEN weather_condition = 'Sunny' THEN avg_delivery_min END) AS sunny_min,
             max(CASE WHEN weather_condition = 'Sunny' THEN breach_pct END) AS sunny_breach,
             max(CASE WHEN weather_condition = 'Rain' THEN avg_delivery_min END) AS rain_min,
             max(CASE WHEN weather_condition = 'Snow' THEN breach_pct END) AS snow_breach,
             CAST(sum(orders) AS BIGINT) AS total FROM sla_by_weather)
SELECT w.weather_condition AS worst_condition, w.breach_pct AS worst_breach_pct, w.avg_delivery_min AS worst_min,
       CASE WHEN w.weather_condition <> 'Sunny' THEN w.avg_delivery_min - c.sunny_min END AS extra_min_vs_sunny,
       c.rain_min - c.sunny_min AS rain_minus_sunny_min, c.snow_breach - c.sunny_breach AS snow_minus_sunny_breach,
       c.total AS total_orders
FROM c LEFT JOIN w ON true"""

TREND_SUMMARY = f"""WITH {CLEAN_KPI_CTE}, {DAILY_SLA_TREND_CTE},
pb AS (SELECT order_date, breach_pct FROM daily_sla_trend ORDER BY breach_pct DESC, order_date LIMIT 1),
pv AS (SELECT order_date, orders FROM daily_sla_trend ORDER BY orders DESC, order_date LIMIT 1),
t AS (SELECT CAST(sum(orders) AS BIGINT) AS total, count(*) AS days, avg(breach_pct) AS mean_breach
      FROM daily_sla_trend)
SELECT pb.order_date AS peak_breach_date, pb.breach_pct AS peak_breach_pct, pv.order_date AS peak_volume_date,
       pv.orders AS peak_orders, t.total AS total_orders, t.days AS days,
       CASE WHEN t.days > 0 THEN {_rhc("t.total / t.days", 0)} END AS mean_daily_orders,
       t.mean_breach AS mean_breach_pct
FROM t LEFT JOIN pb ON true LEFT JOIN pv ON true"""

SLA_TARGET = f"""WITH {CLEAN_KPI_CTE}, {DAILY_SLA_TREND_CTE},
t AS (SELECT greatest(25.0, coalesce(0.8 * avg(breach_pct), 25.0)) AS target FROM daily_sla_trend)
SELECT t.target AS target_pct, (SELECT count(*) FROM daily_sla_trend WHERE breach_pct > t.target) AS days_above
FROM t"""

_INDEXED_DAYS = """indexed AS (
  SELECT breach_pct, orders, CAST(row_number() OVER (ORDER BY order_date) - 1 AS DOUBLE) AS i,
         count(*) OVER () AS n FROM daily_sla_trend
),
edges AS (
  SELECT count(*) AS days,
         avg(CASE WHEN i < least(3, floor(n / 2)) THEN breach_pct END) AS first_mean,
         avg(CASE WHEN i >= n - least(3, ceil(n / 2)) THEN breach_pct END) AS last_mean,
         regr_slope(breach_pct, i) AS slope, avg(breach_pct) AS mean_breach
  FROM indexed
)"""

TREND_EDGE_CHANGE = f"""WITH {CLEAN_KPI_CTE}, {DAILY_SLA_TREND_CTE}, {_INDEXED_DAYS}
SELECT days, first_mean, last_mean,
       CASE WHEN first_mean <> 0 THEN (last_mean - first_mean) / first_mean * 100 END AS change_pct
FROM edges"""

TREND_VERDICT = f"""WITH {CLEAN_KPI_CTE}, {DAILY_SLA_TREND_CTE}, {_INDEXED_DAYS},
v AS (
  SELECT days, slope, CASE WHEN mean_breach <> 0 THEN slope * days / mean_breach * 100 END AS normalised,
         CASE WHEN first_mean <> 0 THEN (last_mean - first_mean) / first_mean * 100 END AS change_pct,
         first_mean, last_mean
  FROM edges
)
SELECT days, slope, normalised,
       CASE WHEN days < 3 THEN 'insufficient'
            WHEN abs(normalised) < 3 THEN 'stable'
            WHEN change_pct < -5 THEN 'improved'
            WHEN change_pct > 5 OR (change_pct IS NULL AND first_mean = 0 AND last_mean > 0) THEN 'worsened'
            ELSE 'relatively stable' END AS verdict
FROM v"""

VOLUME_BREACH_CORRELATION = f"""WITH {CLEAN_KPI_CTE}, {DAILY_SLA_TREND_CTE},
s AS (SELECT count(*) AS days, covar_pop(CAST(orders AS DOUBLE), breach_pct) AS cov,
             stddev_pop(CAST(orders AS DOUBLE)) AS so, stddev_pop(breach_pct) AS sb FROM daily_sla_trend),
r AS (SELECT days, CASE WHEN days >= 5 AND so > 0 AND sb > 0 THEN cov / (so * sb) END AS r,
             days >= 5 AS enough, coalesce(so > 0 AND sb > 0, false) AS varied FROM s)
SELECT days, r,
       CASE WHEN NOT enough THEN 'insufficient' WHEN NOT varied THEN 'unclear'
            WHEN r > 0.5 THEN 'strong positive' WHEN r > 0.3 THEN 'moderate positive'
            WHEN r > -0.3 THEN 'none' WHEN r > -0.5 THEN 'moderate negative'
            ELSE 'strong negative' END AS strength
FROM r"""
