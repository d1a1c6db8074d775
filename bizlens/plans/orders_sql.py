"""Reference SQL (DuckDB dialect) stating what the customer, order and delivery reports return.

Each constant is a self-contained query over a view named ``order_lines``.
"""

from bizlens.plans.sales_sql import CLEAN_LINES_SQL, REGION_WEEKLY_ANOMALIES_SQL

ANOMALY_DRIVERS_SQL = f"""
WITH flagged AS (SELECT region, week FROM ({REGION_WEEKLY_ANOMALIES_SQL}) WHERE is_anomaly),
weekly AS (
  SELECT region, sub_category, CAST(date_trunc('week', order_date) + INTERVAL 6 DAY AS DATE) AS line_week,
         COALESCE(SUM(sales_dec), 0) AS total
  FROM ({CLEAN_LINES_SQL} SELECT * FROM lines) GROUP BY ALL
),
parts AS (
  SELECT f.region, f.week, w.sub_category,
         SUM(CASE WHEN line_week = week THEN total ELSE 0 END) AS now,
         SUM(CASE WHEN line_week < week THEN total ELSE 0 END) AS before
  FROM flagged f JOIN weekly w ON w.region = f.region AND w.line_week BETWEEN f.week - 49 AND f.week
  GROUP BY ALL
)
SELECT region, week, sub_category, CAST(now AS DOUBLE) AS sales, CAST(before AS DOUBLE) / 7 AS usual,
  CAST(7 * now - before AS DOUBLE) / 7 AS change,
  100 * CAST(7 * now - before AS DOUBLE) / CAST(SUM(7 * now - before) OVER (PARTITION BY region, week) AS DOUBLE) AS share_pct,
  CAST(row_number() OVER (PARTITION BY region, week ORDER BY abs(7 * now - before) DESC, sub_category) AS INTEGER) AS driver_rank
FROM parts
"""

CUSTOMER_COHORTS_SQL = CLEAN_LINES_SQL + """
, firsts AS (SELECT customer_id, date_trunc('month', MIN(order_date)) AS cohort_month FROM lines GROUP BY ALL),
sizes AS (SELECT cohort_month, COUNT(*) AS customers FROM firsts GROUP BY ALL),
months AS (SELECT unnest(generate_series((SELECT MIN(cohort_month) FROM sizes), (SELECT MAX(order_date) FROM lines), INTERVAL 1 MONTH)) AS month),
bought AS (
  SELECT cohort_month, date_trunc('month', order_date) AS month, COUNT(DISTINCT customer_id) AS active, SUM(sales_dec) AS sales
  FROM lines JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, customers,
  COALESCE(active, 0) AS active, 100.0 * COALESCE(active, 0) / customers AS retention_pct, CAST(COALESCE(sales, 0) AS DOUBLE) AS sales
FROM sizes JOIN months ON month >= cohort_month LEFT JOIN bought USING (cohort_month, month)
"""

PRODUCT_AFFINITY_SQL = CLEAN_LINES_SQL + """
, baskets AS (SELECT DISTINCT order_id, product_id FROM lines),
popular AS (SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY ALL),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN popular a ON a.product_id = product_a JOIN popular b ON b.product_id = product_b
"""

SALES_COMPLETENESS_SQL = CLEAN_LINES_SQL + """
, dated AS (
  SELECT date_trunc('month', order_date) AS m, date_trunc('month', ingested_at) AS arrived, sales_dec FROM lines
),
months AS (
  SELECT m, COALESCE(SUM(sales_dec), 0) AS final_sales,
         unnest(generate_series(0, greatest(date_diff('month', m, (SELECT MAX(arrived) FROM dated)), 0))) AS months_after
  FROM dated GROUP BY m
)
SELECT CAST(m AS DATE) AS month_start, CAST(months_after AS INTEGER) AS months_after, COUNT(arrived) AS known_lines,
  CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS known_sales, CAST(final_sales AS DOUBLE) AS final_sales,
  100 * CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) / NULLIF(CAST(final_sales AS DOUBLE), 0) AS complete_pct
FROM months LEFT JOIN (SELECT m AS ordered, arrived, sales_dec FROM dated) ON ordered = m AND date_diff('month', m, arrived) <= months_after
GROUP BY m, months_after, final_sales
"""

ORDER_DATE_REPAIR_SQL = CLEAN_LINES_SQL + """
, dates AS (SELECT order_id, COUNT(DISTINCT order_date) AS n, MIN(order_date) AS date FROM lines GROUP BY ALL)
SELECT row_id, order_id, r.order_date AS raw_order_date, CASE WHEN n = 1 THEN date END AS order_date,
  CASE WHEN n = 1 THEN 'repaired' WHEN n > 1 THEN 'conflicting' ELSE 'no dated line' END AS status,
  CASE WHEN isnan(r.sales) THEN NULL ELSE r.sales END AS sales
FROM raw r LEFT JOIN dates USING (order_id)
WHERE row_id NOT IN (SELECT row_id FROM lines)
"""
