"""DuckDB reference SQL for the silver, star-schema, mart and report queries.

The raw tables are registered as views under their own names.  Queries
whose output carries the run time (``dim_drivers``, ``fact_orders``) or
free text have no constant here.
"""

from deliverylake.plans.dashboard_sql import CLEAN_KPI_CTE

SILVER_CTES = """
silver_orders AS (
  SELECT order_id, customer_id, restaurant_id, driver_id, items, order_time, status, delivery_time,
         file_modified AS ingest_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY (status = 'DELIVERED') DESC,
                                     file_modified DESC, file_path DESC, source_root DESC,
                                     customer_id DESC, restaurant_id DESC, driver_id DESC, items DESC,
                                     order_time DESC, delivery_time DESC) AS rn
        FROM order_feed) WHERE rn = 1
),
silver_menu AS (
  SELECT item_id, restaurant_id, item_name, category, base_price, dumped_at AS ingest_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY dumped_at DESC, file_name DESC,
                                     restaurant_id DESC, item_name DESC, category DESC, base_price DESC) AS rn
        FROM menu_dump) WHERE rn = 1
),
silver_drivers AS (
  SELECT driver_id, name, rating, zone, roster_date
  FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY roster_date DESC, file_name DESC,
                                     name DESC, rating DESC, zone DESC) AS rn
        FROM driver_roster) WHERE rn = 1
),
silver_reports AS (
  SELECT report_date, restaurant_id, avg_prep_time, avg_rating, orders_count, cancel_rate, avg_tip,
         arrived_at AS ingest_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY report_date, restaurant_id
                                     ORDER BY arrived_at DESC, file_name DESC, avg_prep_time DESC,
                                              avg_rating DESC, orders_count DESC, cancel_rate DESC,
                                              avg_tip DESC) AS rn
        FROM restaurant_reports) WHERE rn = 1
),
silver_weather AS (
  SELECT zone, weather_time, temperature, condition, fetched_at AS ingest_timestamp
  FROM (SELECT *, split_part(file_name, '_', 2) AS zone,
               row_number() OVER (PARTITION BY split_part(file_name, '_', 2), weather_time
                                  ORDER BY fetched_at DESC, file_name DESC, temperature DESC,
                                           condition DESC) AS rn
        FROM weather_readings) WHERE rn = 1
)"""

STAR_CTES = SILVER_CTES + """,
dim_restaurants AS (
  SELECT CAST(row_number() OVER (ORDER BY r.restaurant_id) AS BIGINT) AS restaurant_key, r.restaurant_id,
         c.cuisine_type, p.avg_prep_time, true AS active_flag, DATE '2024-04-01' AS record_start_date,
         DATE '9999-12-31' AS record_end_date, true AS is_current
  FROM (SELECT DISTINCT restaurant_id FROM silver_reports) r
  LEFT JOIN (SELECT restaurant_id, arg_max(avg_prep_time, report_date) AS avg_prep_time FROM silver_reports
             WHERE avg_prep_time IS NOT NULL GROUP BY restaurant_id) p USING (restaurant_id)
  LEFT JOIN (SELECT restaurant_id, category AS cuisine_type FROM (
               SELECT restaurant_id, category,
                      row_number() OVER (PARTITION BY restaurant_id ORDER BY count(*) DESC, category) AS rn
               FROM silver_menu WHERE category IS NOT NULL GROUP BY restaurant_id, category) WHERE rn = 1) c
    USING (restaurant_id)
),
dim_drivers AS (
  SELECT CAST(row_number() OVER (ORDER BY driver_id) AS BIGINT) AS driver_key, driver_id, name, rating, zone
  FROM silver_drivers
),
dim_menu_items AS (
  SELECT CAST(row_number() OVER (ORDER BY m.item_id) AS BIGINT) AS menu_item_key, m.item_id, m.item_name,
         m.category, m.base_price, m.restaurant_id, r.restaurant_key, m.ingest_timestamp
  FROM silver_menu m LEFT JOIN dim_restaurants r USING (restaurant_id)
),
keyed_orders AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS order_key, * FROM silver_orders
),
exploded AS (
  SELECT order_key,
         unnest(CASE WHEN len(items) = 0 THEN [CAST(NULL AS VARCHAR)] ELSE items END) AS item_id,
         unnest(CASE WHEN len(items) = 0 THEN [CAST(0 AS BIGINT)] ELSE range(len(items)) END) AS pos
  FROM keyed_orders
),
fact_order_items AS (
  SELECT CAST(row_number() OVER (ORDER BY e.order_key, e.pos) AS BIGINT) AS order_item_key, e.order_key,
         m.menu_item_key, CAST(1 AS BIGINT) AS quantity, m.base_price AS extended_price
  FROM exploded e LEFT JOIN dim_menu_items m USING (item_id)
),
fact_orders AS (
  SELECT o.order_key, o.order_id, d.driver_key, r.restaurant_key, o.order_time, o.delivery_time, o.status,
         CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total_amount,
         (epoch_us(o.delivery_time) - epoch_us(o.order_time)) / 60000000.0 AS delivery_minutes,
         coalesce((epoch_us(o.delivery_time) - epoch_us(o.order_time)) / 60000000.0 > 45, false) AS sla_breached
  FROM keyed_orders o
  LEFT JOIN (SELECT order_key, sum(extended_price) AS total FROM fact_order_items GROUP BY order_key) t
    USING (order_key)
  LEFT JOIN dim_drivers d USING (driver_id)
  LEFT JOIN dim_restaurants r USING (restaurant_id)
)"""

# Mart keys and exact-mean rounding shared by the marts.
_PERIOD = """CASE WHEN hour(order_time) < 6 THEN 'Night' WHEN hour(order_time) < 12 THEN 'Morning'
                  WHEN hour(order_time) < 18 THEN 'Afternoon' ELSE 'Evening' END"""
# Exact half-up rounding in integer arithmetic: mean minutes to 2 places from
# summed microseconds, breach fraction to 4 places from counts.
_US = "CAST(sum(epoch_us(delivery_time) - epoch_us(order_time)) AS HUGEINT)"
_DEN = "(count(delivery_time) * 60000000)"
_MEAN_2DP = (f"CAST(sign({_US}) * ((abs({_US}) * 100 + {_DEN} // 2) // {_DEN}) / 100.0 AS DECIMAL(18,2))")
_BREACH_4DP = ("CAST(((CAST(count_if(sla_breached) AS HUGEINT) * 10000 + count(*) // 2) // count(*)) / 10000.0 "
               "AS DECIMAL(5,4))")

MART_CTES = STAR_CTES + f""",
delivered_zoned AS (
  SELECT f.*, d.zone, CAST(f.order_time AS DATE) AS order_date, {_PERIOD} AS time_period
  FROM fact_orders f JOIN dim_drivers d USING (driver_key)
  WHERE f.status = 'DELIVERED' AND d.zone IS NOT NULL
),
kpi_delivery_daily AS (
  SELECT order_date, time_period, zone, count(*) AS orders, {_MEAN_2DP} AS avg_delivery_min,
         {_BREACH_4DP} AS sla_breach_pct
  FROM delivered_zoned GROUP BY order_date, time_period, zone
),
kpi_menu_item_sales AS (
  SELECT CAST(f.order_time AS DATE) AS order_date,
         CASE WHEN hour(f.order_time) < 6 THEN 'Night' WHEN hour(f.order_time) < 12 THEN 'Morning'
              WHEN hour(f.order_time) < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_period,
         m.category, CAST(sum(i.quantity) AS BIGINT) AS total_items_sold,
         CAST(coalesce(sum(i.extended_price), 0) AS DECIMAL(18,2)) AS total_sales
  FROM fact_order_items i JOIN fact_orders f USING (order_key) LEFT JOIN dim_menu_items m USING (menu_item_key)
  WHERE i.menu_item_key IS NOT NULL GROUP BY ALL
),
kpi_cuisine_performance AS (
  SELECT CAST(order_time AS DATE) AS order_date, {_PERIOD} AS time_period, r.cuisine_type,
         count(*) AS orders, {_MEAN_2DP} AS avg_delivery_min,
         CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
  FROM fact_orders f JOIN dim_restaurants r USING (restaurant_key)
  WHERE f.status = 'DELIVERED' AND r.cuisine_type IS NOT NULL GROUP BY ALL
),
weather_of_hour AS (
  SELECT zone, weather_time, condition FROM silver_weather
)"""

INGEST_ORDERS = f"WITH {SILVER_CTES} SELECT * FROM silver_orders ORDER BY order_id"
INGEST_MENU_ITEMS = f"WITH {SILVER_CTES} SELECT * FROM silver_menu ORDER BY item_id"
INGEST_DRIVERS = f"WITH {SILVER_CTES} SELECT * FROM silver_drivers ORDER BY driver_id"
INGEST_RESTAURANT_REPORTS = f"WITH {SILVER_CTES} SELECT * FROM silver_reports ORDER BY report_date, restaurant_id"
INGEST_WEATHER = f"WITH {SILVER_CTES} SELECT * FROM silver_weather ORDER BY zone, weather_time"

DIM_RESTAURANTS = f"WITH {STAR_CTES} SELECT * FROM dim_restaurants ORDER BY restaurant_key"
DIM_MENU_ITEMS = f"WITH {STAR_CTES} SELECT * FROM dim_menu_items ORDER BY menu_item_key"
FACT_ORDER_ITEMS = f"WITH {STAR_CTES} SELECT * FROM fact_order_items ORDER BY order_item_key"

ORDERS_WITH_WEATHER = f"""WITH {SILVER_CTES}
SELECT o.order_id, d.zone, date_trunc('hour', o.order_time) AS order_hour, w.condition AS weather_condition,
       w.temperature
FROM silver_orders o LEFT JOIN silver_drivers d USING (driver_id)
LEFT JOIN silver_weather w ON w.zone = d.zone AND w.weather_time = date_trunc('hour', o.order_time)
ORDER BY o.order_id"""

HOURLY_WEATHER_FALLBACK = f"""WITH {SILVER_CTES},
per_hour AS (SELECT weather_time, arg_max(zone, zone) AS zone FROM silver_weather GROUP BY weather_time)
SELECT o.order_id, date_trunc('hour', o.order_time) AS order_hour, w.zone AS weather_zone,
       w.condition AS weather_condition, w.temperature
FROM silver_orders o
LEFT JOIN per_hour h ON h.weather_time = date_trunc('hour', o.order_time)
LEFT JOIN silver_weather w ON w.weather_time = h.weather_time AND w.zone = h.zone
ORDER BY o.order_id"""

KPI_DELIVERY_DAILY = f"WITH {MART_CTES} SELECT * FROM kpi_delivery_daily ORDER BY ALL"

KPI_DRIVER_PERFORMANCE_DAILY = f"""WITH {MART_CTES}
SELECT order_date, time_period, zone, orders AS total_deliveries, avg_delivery_min AS avg_delivery_minutes,
       sla_breach_pct FROM kpi_delivery_daily ORDER BY ALL"""

KPI_MENU_ITEM_SALES = f"WITH {MART_CTES} SELECT * FROM kpi_menu_item_sales ORDER BY ALL"

KPI_CUISINE_PERFORMANCE = f"WITH {MART_CTES} SELECT * FROM kpi_cuisine_performance ORDER BY ALL"

KPI_WEATHER_DAILY = f"""WITH {MART_CTES}
SELECT order_date, time_period, dz.zone, w.condition AS weather_condition, count(*) AS orders,
       {_MEAN_2DP} AS avg_delivery_min, {_BREACH_4DP} AS sla_breach_pct
FROM delivered_zoned dz
LEFT JOIN weather_of_hour w ON w.zone = dz.zone AND w.weather_time = date_trunc('hour', dz.order_time)
GROUP BY ALL ORDER BY ALL"""

ZONE_SLA_FROM_ORDERS = f"""WITH {MART_CTES}
SELECT zone, CAST(avg(sla_breach_pct) AS DOUBLE) * 100 AS breach_pct,
       CAST(avg(avg_delivery_min) AS DOUBLE) AS avg_delivery_min, CAST(sum(orders) AS BIGINT) AS total_orders
FROM kpi_delivery_daily GROUP BY zone ORDER BY zone"""

WEEKDAY_SLA = f"""WITH {STAR_CTES}
SELECT CAST(isodow(CAST(order_time AS DATE)) - 1 AS INTEGER) AS weekday,
       isodow(CAST(order_time AS DATE)) - 1 >= 5 AS is_weekend,
       count(DISTINCT CAST(order_time AS DATE)) AS days, count(*) AS orders,
       avg(delivery_minutes) AS avg_delivery_min, count_if(sla_breached) * 100.0 / count(*) AS breach_pct
FROM fact_orders WHERE status = 'DELIVERED' GROUP BY ALL ORDER BY weekday"""

CUISINE_SUMMARY = f"""WITH {MART_CTES}
SELECT cuisine_type, CAST(sum(orders) AS BIGINT) AS orders, CAST(floor(sum(revenue) + 0.5) AS DOUBLE) AS revenue,
       floor(CAST(avg(avg_delivery_min) AS DOUBLE) * 10 + 0.5) / 10 AS avg_delivery_min
FROM kpi_cuisine_performance GROUP BY cuisine_type ORDER BY orders DESC, cuisine_type"""

MENU_CATEGORY_SUMMARY = f"""WITH {MART_CTES}
SELECT category, CAST(sum(total_items_sold) AS BIGINT) AS items,
       CAST(floor(sum(total_sales) + 0.5) AS DOUBLE) AS sales,
       CASE WHEN sum(total_items_sold) <> 0
            THEN floor(CAST(sum(total_sales) AS DOUBLE) / sum(total_items_sold) * 100 + 0.5) / 100 END
         AS price_per_item
FROM kpi_menu_item_sales GROUP BY category ORDER BY items DESC, category"""

CATEGORY_POPULARITY = f"""WITH {STAR_CTES},
q AS (SELECT m.category, CAST(sum(i.quantity) AS BIGINT) AS quantity
      FROM fact_order_items i JOIN dim_menu_items m USING (menu_item_key) GROUP BY m.category)
SELECT category, quantity, quantity / sum(quantity) OVER () AS share FROM q ORDER BY quantity DESC, category"""

TOP_DISHES = f"""WITH {STAR_CTES},
q AS (SELECT m.item_name, CAST(sum(i.quantity) AS BIGINT) AS quantity
      FROM fact_order_items i JOIN dim_menu_items m USING (menu_item_key) GROUP BY m.item_name)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, item_name) AS INTEGER) AS rank, item_name, quantity
FROM q ORDER BY quantity DESC, item_name LIMIT 10"""

LATEST_RESTAURANT_REPORT_CTE = """latest_report AS (
  SELECT restaurant_id, report_date, avg_prep_time, avg_rating, orders_count, cancel_rate, avg_tip
  FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY report_date DESC) AS rn
        FROM silver_reports) WHERE rn = 1
)"""

LATEST_RESTAURANT_REPORT = f"""WITH {SILVER_CTES}, {LATEST_RESTAURANT_REPORT_CTE}
SELECT * FROM latest_report ORDER BY restaurant_id"""

TOP_RESTAURANTS = f"""WITH {SILVER_CTES}, {LATEST_RESTAURANT_REPORT_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, restaurant_id) AS INTEGER) AS rank,
       restaurant_id, avg_rating, avg_prep_time
FROM latest_report ORDER BY avg_rating DESC NULLS LAST, restaurant_id LIMIT 10"""

RESTAURANT_MATRIX = f"""WITH {SILVER_CTES}, {LATEST_RESTAURANT_REPORT_CTE}
SELECT restaurant_id, avg_prep_time, avg_rating, orders_count, cancel_rate FROM latest_report
ORDER BY restaurant_id"""

HEADLINE_KPIS_CTE = """headline AS (
  SELECT (SELECT max(order_date) FROM clean_kpi) AS kpi_date,
         CAST(coalesce((SELECT sum(orders) FROM clean_kpi WHERE order_date = (SELECT max(order_date) FROM clean_kpi)),
                       0) AS BIGINT) AS total_orders,
         (SELECT avg(avg_delivery_min) FROM clean_kpi WHERE order_date = (SELECT max(order_date) FROM clean_kpi))
           AS avg_delivery_min,
         (SELECT avg(sla_breach_pct) FROM clean_kpi WHERE order_date = (SELECT max(order_date) FROM clean_kpi))
           AS sla_breach_pct,
         CAST(coalesce((SELECT sum(total_amount) FROM fact_orders
                        WHERE CAST(order_time AS DATE) = (SELECT max(order_date) FROM clean_kpi)), 0)
              AS DECIMAL(18,2)) AS revenue
)"""

HEADLINE_KPIS = f"""WITH {CLEAN_KPI_CTE}, {STAR_CTES}, {HEADLINE_KPIS_CTE}
SELECT * FROM headline"""

PROFILE_TABLES = """
SELECT 'order_feed' AS table_name, (SELECT count(*) FROM order_feed) AS row_count,
       ['order_id', 'customer_id', 'restaurant_id', 'driver_id', 'items', 'order_time', 'status', 'delivery_time',
        'total_amount', 'source_root', 'file_path', 'file_modified'] AS columns
UNION ALL SELECT 'delivery_distances', (SELECT count(*) FROM delivery_distances), ['order_id', 'distance_km']
UNION ALL SELECT 'menu_dump', (SELECT count(*) FROM menu_dump),
       ['item_id', 'restaurant_id', 'item_name', 'category', 'base_price', 'file_name', 'dumped_at']
UNION ALL SELECT 'driver_roster', (SELECT count(*) FROM driver_roster),
       ['driver_id', 'name', 'rating', 'zone', 'roster_date', 'file_name']
UNION ALL SELECT 'restaurant_reports', (SELECT count(*) FROM restaurant_reports),
       ['report_date', 'restaurant_id', 'avg_prep_time', 'avg_rating', 'orders_count', 'cancel_rate', 'avg_tip',
        'file_name', 'arrived_at']
UNION ALL SELECT 'weather_readings', (SELECT count(*) FROM weather_readings),
       ['file_name', 'weather_time', 'temperature', 'condition', 'fetched_at']
UNION ALL SELECT 'kpi_batches', (SELECT count(*) FROM kpi_batches),
       ['batch_no', 'line_no', 'order_date', 'time_period', 'zone', 'weather_condition', 'orders',
        'avg_delivery_min', 'sla_breach_pct']
ORDER BY table_name"""

DELIVERY_FEATURES = f"""WITH {STAR_CTES}
SELECT f.order_key, f.order_id, f.delivery_minutes, dd.distance_km, d.rating AS driver_rating,
       w.condition AS weather_condition,
       CASE WHEN hour(f.order_time) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN hour(f.order_time) BETWEEN 12 AND 17 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day
FROM fact_orders f LEFT JOIN dim_drivers d USING (driver_key)
LEFT JOIN silver_weather w ON w.zone = d.zone AND w.weather_time = date_trunc('hour', f.order_time)
LEFT JOIN delivery_distances dd ON dd.order_id = f.order_id
ORDER BY f.order_id"""

_DELIVERED_STATS = """count(*) AS orders,
       avg((epoch_us(delivery_time) - epoch_us(order_time)) / 60000000.0) AS avg_delivery_min,
       count_if((epoch_us(delivery_time) - epoch_us(order_time)) / 60000000.0 > 45) * 100.0 / count(*) AS breach_pct"""

RESTAURANT_SLA = f"""WITH {SILVER_CTES}
SELECT restaurant_id, {_DELIVERED_STATS}
FROM silver_orders WHERE status = 'DELIVERED' GROUP BY restaurant_id ORDER BY orders DESC, restaurant_id"""

DRIVER_SLA = f"""WITH {SILVER_CTES},
s AS (SELECT driver_id, {_DELIVERED_STATS}
      FROM silver_orders WHERE status = 'DELIVERED' AND driver_id IS NOT NULL GROUP BY driver_id)
SELECT s.driver_id, d.zone, d.rating, s.orders, s.avg_delivery_min, s.breach_pct
FROM s LEFT JOIN silver_drivers d USING (driver_id) ORDER BY s.driver_id"""

RECENT_ACTIVITY = f"""WITH {SILVER_CTES},
o AS (SELECT order_time AS activity_time, 'order' AS kind, order_id AS ref_id FROM silver_orders
      ORDER BY order_time DESC, order_id DESC LIMIT 10),
r AS (SELECT ingest_timestamp AS activity_time, 'report' AS kind, restaurant_id AS ref_id FROM silver_reports
      ORDER BY ingest_timestamp DESC, restaurant_id DESC, report_date DESC LIMIT 5),
u AS (SELECT *, row_number() OVER (ORDER BY activity_time DESC, ref_id DESC) AS i, 0 AS part FROM o
      UNION ALL
      SELECT *, row_number() OVER (ORDER BY activity_time DESC, ref_id DESC) + 10 AS i, 1 AS part FROM r)
SELECT CAST(i AS INTEGER) AS seq, activity_time, strftime(activity_time, '%H:%M:%S') AS clock, kind, ref_id,
       '' AS details
FROM u ORDER BY seq"""

# The two tables below carry the load time, which SQL cannot state; the
# column is NULL here and left out of comparisons.
FACT_ORDERS = f"""WITH {STAR_CTES}
SELECT *, CAST(NULL AS TIMESTAMP WITH TIME ZONE) AS inserted_at FROM fact_orders ORDER BY order_key"""

DIM_DRIVERS = f"""WITH {STAR_CTES}
SELECT driver_key, driver_id, name, rating, zone, CAST(NULL AS TIMESTAMP WITH TIME ZONE) AS ingest_timestamp,
       DATE '2024-04-01' AS record_start_date, DATE '9999-12-31' AS record_end_date, true AS is_current
FROM dim_drivers ORDER BY driver_key"""

ORDERS_AS_PLACED = f"""WITH {STAR_CTES},
menus AS (SELECT DISTINCT item_id, dumped_at, file_name, base_price FROM menu_dump),
elements AS (SELECT order_id, order_time, unnest(items) AS item_id FROM silver_orders),
places AS (SELECT order_id, order_time, item_id, row_number() OVER () AS place FROM elements),
amounts AS (
  SELECT order_id, sum(price) AS amount FROM (
    SELECT e.order_id, e.place, arg_max(struct_pack(p := m.base_price), (m.dumped_at, m.file_name)).p AS price
    FROM places e JOIN menus m ON m.item_id = e.item_id AND m.dumped_at <= e.order_time
    GROUP BY e.order_id, e.place) GROUP BY order_id),
rosters AS (
  SELECT o.order_id, arg_max(struct_pack(z := r.zone, g := r.rating), r.roster_date) AS r
  FROM silver_orders o JOIN driver_roster r
    ON r.driver_id = o.driver_id AND r.roster_date <= CAST(o.order_time AS DATE) GROUP BY o.order_id)
SELECT f.order_id, f.order_time, r.r.z AS zone_then, r.r.g AS rating_then,
       CAST(coalesce(a.amount, 0) AS DECIMAL(18,2)) AS amount_then, f.total_amount AS amount_now
FROM fact_orders f LEFT JOIN amounts a USING (order_id) LEFT JOIN rosters r USING (order_id)"""

ORDER_DEFECTS = f"""WITH {STAR_CTES},
elements AS (SELECT order_id, unnest(items) AS item_id FROM silver_orders)
SELECT order_id, 'no_items' AS defect, CAST(1 AS BIGINT) AS affected FROM silver_orders WHERE len(items) = 0
UNION ALL SELECT order_id, 'unknown_item', count(*) FROM elements e
  WHERE NOT EXISTS (SELECT 1 FROM dim_menu_items m WHERE m.item_id = e.item_id) GROUP BY order_id
UNION ALL SELECT order_id, 'no_price', count(*) FROM elements JOIN dim_menu_items m USING (item_id)
  WHERE m.base_price IS NULL GROUP BY order_id
UNION ALL SELECT order_id, 'no_driver', 1 FROM silver_orders WHERE status = 'DELIVERED' AND driver_id IS NULL
UNION ALL SELECT order_id, 'unknown_driver', 1 FROM silver_orders o
  WHERE driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_drivers d WHERE d.driver_id = o.driver_id)
UNION ALL SELECT order_id, 'no_zone', 1 FROM silver_orders JOIN dim_drivers d USING (driver_id) WHERE d.zone IS NULL
UNION ALL SELECT order_id, 'unknown_restaurant', 1 FROM silver_orders o
  WHERE NOT EXISTS (SELECT 1 FROM dim_restaurants r WHERE r.restaurant_id = o.restaurant_id)
UNION ALL SELECT order_id, 'no_delivery_time', 1 FROM silver_orders WHERE status = 'DELIVERED' AND delivery_time IS NULL
UNION ALL SELECT order_id, 'negative_time', 1 FROM silver_orders WHERE delivery_time < order_time"""

ZONE_PEAK_LOAD = f"""WITH {SILVER_CTES},
served AS (
  SELECT d.zone, o.order_time, o.delivery_time FROM silver_orders o JOIN silver_drivers d USING (driver_id)
  WHERE o.status = 'DELIVERED' AND o.delivery_time > o.order_time AND d.zone IS NOT NULL),
placed AS (SELECT DISTINCT zone, order_time AS t FROM served),
load AS (
  SELECT p.zone, p.t, count(*) AS open FROM placed p
  JOIN served s ON s.zone = p.zone AND s.order_time <= p.t AND p.t < s.delivery_time GROUP BY p.zone, p.t)
SELECT order_date, zone, open AS peak_open, t AS peak_time
FROM (SELECT *, CAST(t AS DATE) AS order_date,
             row_number() OVER (PARTITION BY zone, CAST(t AS DATE) ORDER BY open DESC, t) AS rn FROM load)
WHERE rn = 1"""

DIM_DRIVERS_HISTORY = f"""WITH {STAR_CTES},
lines AS (SELECT DISTINCT driver_id, name, rating, zone, roster_date FROM driver_roster),
compared AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
            OR rating IS DISTINCT FROM lag(rating) OVER w OR zone IS DISTINCT FROM lag(zone) OVER w AS changed
  FROM lines WINDOW w AS (PARTITION BY driver_id ORDER BY roster_date)),
versions AS (
  SELECT *, row_number() OVER w AS n, lead(roster_date) OVER w AS following
  FROM compared WHERE changed WINDOW w AS (PARTITION BY driver_id ORDER BY roster_date))
SELECT d.driver_key, v.driver_id, CAST(v.n AS INTEGER) AS version_no, v.name, v.rating, v.zone,
       v.roster_date AS record_start_date,
       CAST(coalesce(v.following - 1, DATE '9999-12-31') AS DATE) AS record_end_date,
       v.following IS NULL AS is_current
FROM versions v JOIN dim_drivers d USING (driver_id)"""

ITEMS_ORDERED_TOGETHER = f"""WITH {SILVER_CTES},
held AS (SELECT DISTINCT order_id, unnest(items) AS item FROM silver_orders),
counted AS (SELECT item, count(*) AS n FROM held WHERE item IS NOT NULL GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(*) FROM silver_orders) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.item < b.item
JOIN counted x ON x.item = a.item JOIN counted y ON y.item = b.item
GROUP BY a.item, b.item"""

CUSTOMER_RETENTION = f"""WITH {SILVER_CTES},
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_time) AS DATE) AS week FROM silver_orders),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS week_no, count(*) AS customers, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week ORDER BY 1, 2"""

KPI_RESTATEMENTS = f"""WITH {SILVER_CTES},
dates AS (SELECT DISTINCT order_id, CAST(order_time AS DATE) AS order_date FROM order_feed),
first_orders AS (
  SELECT order_id, driver_id, status, order_time, delivery_time
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_date
                                     ORDER BY (status = 'DELIVERED') DESC, file_modified DESC, file_path DESC, source_root DESC,
                                              customer_id DESC, restaurant_id DESC, driver_id DESC, items DESC,
                                              order_time DESC, delivery_time DESC) AS rn
        FROM order_feed JOIN dates USING (order_id) WHERE file_modified < order_date + INTERVAL 1 DAY)
  WHERE rn = 1 AND CAST(order_time AS DATE) = order_date
),
states AS (SELECT *, true AS first FROM first_orders
           UNION ALL SELECT order_id, driver_id, status, order_time, delivery_time, false FROM silver_orders),
counted AS (SELECT CAST(order_time AS DATE) AS order_date, zone, first,
                   coalesce(epoch_us(delivery_time) - epoch_us(order_time) > 2700000000, false) AS breached
            FROM states JOIN silver_drivers USING (driver_id) WHERE status = 'DELIVERED' AND zone IS NOT NULL)
SELECT order_date, zone, count(*) FILTER (first) AS orders_first, count(*) FILTER (NOT first) AS orders_final,
       avg(CAST(breached AS INTEGER)) FILTER (first) AS breach_first, avg(CAST(breached AS INTEGER)) FILTER (NOT first) AS breach_final
FROM counted GROUP BY order_date, zone ORDER BY order_date, zone"""
