"""Reference SQL (DuckDB dialect) for feed previews, amount repairs and stock levels."""

from bizlens.plans.sales_sql import CLEAN_LINES_SQL

FEED_PREVIEW_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY ingested_at, row_id) AS place, COUNT(*) OVER () AS n FROM lines),
parts AS (
  SELECT 'first' AS part, place AS position, * EXCLUDE (place, n) FROM ranked WHERE place <= 5
  UNION ALL SELECT 'last', place - greatest(n - 5, 0), * EXCLUDE (place, n) FROM ranked WHERE place > n - 5)
SELECT * REPLACE (CAST(position AS INTEGER) AS position) FROM parts
"""

SALES_AMOUNT_REPAIR_SQL = CLEAN_LINES_SQL + """
, priced AS (
  SELECT row_id, product_id, sales, quantity * (1 - CASE WHEN isnan(discount) THEN NULL ELSE discount END) AS units FROM lines),
with_unit AS (SELECT *, CASE WHEN units > 0 THEN sales / units END AS unit_price FROM priced),
usual AS (SELECT product_id, median(unit_price) AS usual_price FROM with_unit GROUP BY product_id),
judged AS (
  SELECT row_id, product_id, sales, units, usual_price,
    CASE WHEN sales IS NULL THEN 'missing'
         WHEN usual_price > 0 AND (unit_price >= 10 * usual_price OR unit_price <= usual_price / 10) THEN 'implausible'
         ELSE 'kept' END AS status
  FROM with_unit JOIN usual USING (product_id))
SELECT row_id, product_id, sales, usual_price, status,
  CASE WHEN status = 'kept' THEN sales ELSE usual_price * units END AS repaired_sales
FROM judged
"""

STOCK_LEVELS_SQL = CLEAN_LINES_SQL + """
, latest AS (SELECT MAX(order_date) AS last FROM lines),
days AS (
  SELECT product_id, region, date_diff('day', last - 364, order_date) AS day, SUM(quantity) AS demand
  FROM lines, latest WHERE order_date >= last - 364 GROUP BY ALL),
runs AS (
  SELECT p.product_id, p.region, r.run, CAST(COALESCE(SUM(d.demand), 0) AS BIGINT) AS demand
  FROM (SELECT DISTINCT product_id, region FROM days) p CROSS JOIN range(338) r(run)
  LEFT JOIN days d ON d.product_id = p.product_id AND d.region = p.region AND d.day BETWEEN r.run AND r.run + 27
  GROUP BY ALL),
levels AS (
  SELECT product_id, region, AVG(demand) AS mean_demand, MAX(demand) AS peak_demand, list_sort(list(demand))[322] AS reorder_level
  FROM runs GROUP BY ALL)
SELECT *, reorder_level - mean_demand AS safety_stock FROM levels
"""
