"""Reference SQL (DuckDB dialect) stating what the sales jobs return.

Each constant is a self-contained query over a view named ``order_lines`` and
is used by the tests to check the Spark jobs on independent code.
"""

# Cleaned lines: exact repeats once, strict day-first dates, NaN sales as null.
CLEAN_LINES_SQL = r"""
WITH raw AS (SELECT DISTINCT * FROM order_lines),
clean AS (
  SELECT row_id, order_id,
    CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) AS order_date,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(ship_date, '%d/%m/%Y') AS DATE) END AS ship_date,
    ship_mode, customer_id, customer_name, segment, country, city, state, postal_code,
    region, product_id, category, sub_category, product_name,
    CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
    quantity, discount, profit, ingested_at
  FROM raw
  WHERE regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL
),
lines AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         CAST(quarter(order_date) AS INTEGER) AS quarter,
         CAST(CAST(sales AS DECIMAL(20,4)) AS DECIMAL(20,4)) AS sales_dec
  FROM clean
)
"""

SALES_CLEAN_SQL = CLEAN_LINES_SQL + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
  country, city, state, postal_code, region, product_id, category, sub_category, product_name,
  sales, quantity, discount, profit, ingested_at, year, month, quarter
FROM lines
"""

REVENUE_BY_CATEGORY_SQL = CLEAN_LINES_SQL + """
SELECT category, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total_sales, COUNT(*) AS lines
FROM lines GROUP BY category
"""

REVENUE_BY_YEAR_SQL = CLEAN_LINES_SQL + """
SELECT year, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total_sales, COUNT(DISTINCT order_id) AS orders
FROM lines GROUP BY year
"""

REGION_YEAR_REVENUE_SQL = CLEAN_LINES_SQL + """
SELECT region, year, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total_sales
FROM lines GROUP BY region, year
"""

SUBCATEGORY_YEAR_REVENUE_SQL = CLEAN_LINES_SQL + """
SELECT sub_category, year, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total_sales
FROM lines GROUP BY sub_category, year
"""

MEAN_LINE_VALUE_SQL = CLEAN_LINES_SQL + """
SELECT sub_category, CAST(SUM(sales_dec) AS DOUBLE) / NULLIF(COUNT(sales), 0) AS avg_line_value
FROM lines GROUP BY sub_category
"""

SHIPPING_TIME_SQL = CLEAN_LINES_SQL + """
SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS region,
       AVG(ship_date - order_date) AS mean_days, COUNT(*) AS lines
FROM lines WHERE ship_date IS NOT NULL
UNION ALL
SELECT 'region', region, AVG(ship_date - order_date), COUNT(*)
FROM lines WHERE ship_date IS NOT NULL GROUP BY region
"""

SALES_BY_SEASON_SQL = CLEAN_LINES_SQL + """
SELECT CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
            WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total_sales, COUNT(*) AS lines
FROM lines GROUP BY 1
"""

SALES_KPIS_SQL = CLEAN_LINES_SQL + """
SELECT CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total_sales,
       COUNT(DISTINCT order_id) AS orders,
       COALESCE(CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0), 0) AS sales_per_order,
       CAST(COALESCE(SUM(CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(20,4))), 0) AS DOUBLE) AS total_profit
FROM lines
"""

REGION_CATEGORY_BREAKDOWN_SQL = CLEAN_LINES_SQL + """
SELECT region, category, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total_sales
FROM lines WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY region, category
"""

TOP_PRODUCTS_SQL = CLEAN_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC, product_id) AS INTEGER) AS rank, product_id, total_sales
FROM (SELECT product_id, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total_sales FROM lines GROUP BY product_id)
QUALIFY rank <= 10
"""

DATE_COVERAGE_SQL = CLEAN_LINES_SQL + """
SELECT MIN(order_date) AS first_date, MAX(order_date) AS last_date, COUNT(*) AS lines FROM lines
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'category' AS dimension, category AS value FROM order_lines WHERE category IS NOT NULL
UNION SELECT DISTINCT 'sub_category', sub_category FROM order_lines WHERE sub_category IS NOT NULL
UNION SELECT DISTINCT 'region', region FROM order_lines WHERE region IS NOT NULL
UNION SELECT DISTINCT 'segment', segment FROM order_lines WHERE segment IS NOT NULL
UNION SELECT DISTINCT 'ship_mode', ship_mode FROM order_lines WHERE ship_mode IS NOT NULL
"""

ORDER_CALENDAR_FEATURES_SQL = CLEAN_LINES_SQL + """
SELECT row_id, order_date, year, month, strftime(order_date, '%B') AS month_name,
  CAST(weekofyear(order_date) AS INTEGER) AS iso_week, strftime(order_date, '%A') AS weekday_name, quarter,
  CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
       WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
FROM lines
"""

DEMAND_VOLATILITY_SQL = CLEAN_LINES_SQL + """
SELECT sub_category, COUNT(*) AS months, STDDEV_SAMP(total) AS volatility
FROM (SELECT sub_category, date_trunc('month', order_date) AS m,
             CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total
      FROM lines GROUP BY 1, 2)
GROUP BY sub_category
"""

REGION_GROWTH_CONSISTENCY_SQL = CLEAN_LINES_SQL + """
SELECT region, COUNT(*) AS years, STDDEV_SAMP(total) AS yearly_total_std
FROM (SELECT region, year, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total FROM lines GROUP BY 1, 2)
GROUP BY region
"""

SUBCATEGORY_GROWTH_RATE_SQL = CLEAN_LINES_SQL + """
, yearly AS (SELECT sub_category, year, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total FROM lines GROUP BY 1, 2),
ends AS (SELECT sub_category, MIN(year) AS first_year, MAX(year) AS last_year,
                arg_min(total, year) AS first_total, arg_max(total, year) AS last_total
         FROM yearly GROUP BY sub_category)
SELECT *, CASE WHEN last_year > first_year AND first_total <> 0
               THEN 100.0 * (last_total - first_total) / first_total END AS growth_rate
FROM ends
"""

SEASONALITY_PIVOT_SQL = CLEAN_LINES_SQL + """
, cells AS (SELECT month, year, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS total FROM lines GROUP BY 1, 2)
SELECT month,
  MAX(total) FILTER (WHERE year = 2015) AS "2015", MAX(total) FILTER (WHERE year = 2016) AS "2016",
  MAX(total) FILTER (WHERE year = 2017) AS "2017", MAX(total) FILTER (WHERE year = 2018) AS "2018"
FROM cells GROUP BY month
"""


def _demand_features_sql(key: str) -> str:
    return CLEAN_LINES_SQL + f"""
, monthly AS (SELECT {key} AS k, date_trunc('month', order_date) AS m, SUM(sales_dec) AS total,
                     COUNT(sales) AS with_sales FROM lines GROUP BY 1, 2),
per_key AS (SELECT k, CAST(COALESCE(SUM(total), 0) AS DOUBLE) AS total_sales,
                   STDDEV_SAMP(CAST(COALESCE(total, 0) AS DOUBLE)) AS volatility,
                   CAST(SUM(total) AS DOUBLE) / NULLIF(SUM(with_sales), 0) AS avg_line_value
            FROM monthly GROUP BY k),
yearly AS (SELECT k, year(m) AS y, CAST(COALESCE(SUM(total), 0) AS DOUBLE) AS t FROM monthly GROUP BY 1, 2),
growth AS (SELECT k, CASE WHEN MAX(y) > MIN(y) AND arg_min(t, y) <> 0
                          THEN 100.0 * (arg_max(t, y) - arg_min(t, y)) / arg_min(t, y) END AS growth_rate
           FROM yearly GROUP BY k)
SELECT p.k AS {key}, p.total_sales, COALESCE(g.growth_rate, 0) AS growth_rate,
       COALESCE(p.volatility, 0) AS volatility, COALESCE(p.avg_line_value, 0) AS avg_line_value
FROM per_key p JOIN growth g ON p.k IS NOT DISTINCT FROM g.k
"""


DEMAND_FEATURES_SQL = _demand_features_sql("sub_category")
PRODUCT_DEMAND_FEATURES_SQL = _demand_features_sql("product_id")
CUSTOMER_DEMAND_FEATURES_SQL = _demand_features_sql("customer_id")


def _dense_series_sql(keys: str, step: str, trunc: str, label_end: bool) -> str:
    """Dense totals per series; ``keys`` is a comma list of key expressions."""
    label = "last_day(p)" if label_end else "p"
    key_list = ", ".join(k.strip() for k in keys.split(",")) if keys else ""
    sel = f"{key_list}, " if keys else ""
    grp = f"GROUP BY {key_list}" if keys else ""
    on = " AND ".join(f"s.{k.strip()} IS NOT DISTINCT FROM t.{k.strip()}" for k in keys.split(",")) if keys else "TRUE"
    s_keys = ", ".join(f"s.{k.strip()}" for k in keys.split(",")) + ", " if keys else ""
    return f"""
, totals AS (SELECT {sel}CAST({trunc} AS DATE) AS p, CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS sales
             FROM lines GROUP BY ALL),
bounds AS (SELECT {sel}MIN(p) AS lo, MAX(p) AS hi FROM totals {grp}),
spine AS (SELECT {sel}CAST(unnest(generate_series(lo, hi, INTERVAL {step})) AS DATE) AS p FROM bounds),
dense AS (SELECT {s_keys}CAST({label.replace('p', 's.p')} AS DATE) AS period, COALESCE(t.sales, 0.0) AS sales
          FROM spine s LEFT JOIN totals t ON {on} AND s.p = t.p)
"""


WEEKLY_SALES_SQL = CLEAN_LINES_SQL + _dense_series_sql("", "7 DAY", "date_trunc('week', order_date) + INTERVAL 6 DAY", False) + """
SELECT period AS week, sales FROM dense
"""

_TAGGED_LINES_SQL = """
, tagged AS (
  SELECT 'all' AS dimension, 'all' AS member, order_date, sales_dec FROM lines
  UNION ALL SELECT 'category', category, order_date, sales_dec FROM lines
  UNION ALL SELECT 'region', region, order_date, sales_dec FROM lines
)
"""

MONTHLY_SALES_SQL = CLEAN_LINES_SQL + _TAGGED_LINES_SQL.replace("FROM lines", "FROM lines") + _dense_series_sql(
    "dimension, member", "1 MONTH", "date_trunc('month', order_date)", True
).replace("FROM lines GROUP BY ALL", "FROM tagged GROUP BY ALL") + """
SELECT dimension, member, period AS month_end, sales FROM dense
"""

_SUBCATEGORY_MONTHLY_SQL = CLEAN_LINES_SQL + _dense_series_sql(
    "sub_category", "1 MONTH", "date_trunc('month', order_date)", True
)

MONTHLY_LAGS_SQL = _SUBCATEGORY_MONTHLY_SQL + """
SELECT sub_category, period AS month_end, sales,
  LAG(sales, 1) OVER w AS lag_1, LAG(sales, 2) OVER w AS lag_2, LAG(sales, 3) OVER w AS lag_3
FROM dense WINDOW w AS (PARTITION BY sub_category ORDER BY period)
"""

MONTHLY_DIFFERENCE_SQL = CLEAN_LINES_SQL + _dense_series_sql(
    "", "1 MONTH", "date_trunc('month', order_date)", True
) + """
SELECT month_end, sales, diff FROM (
  SELECT period AS month_end, sales, sales - LAG(sales) OVER (ORDER BY period) AS diff FROM dense)
WHERE diff IS NOT NULL
"""

MONTHLY_ROLLING_MEANS_SQL = _SUBCATEGORY_MONTHLY_SQL + """
SELECT sub_category, period AS month_end, sales,
  CASE WHEN COUNT(sales) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
       THEN AVG(sales) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS mean_3,
  CASE WHEN COUNT(sales) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
       THEN AVG(sales) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS prev_mean_3
FROM dense WINDOW w AS (PARTITION BY sub_category ORDER BY period)
"""

HOLDOUT_SPLIT_SQL = _SUBCATEGORY_MONTHLY_SQL + """
SELECT sub_category, period AS month_end, sales,
  CASE WHEN ROW_NUMBER() OVER (PARTITION BY sub_category ORDER BY period DESC) <= 3 THEN 'test' ELSE 'train' END AS split
FROM dense
"""

LAG_FEATURE_FRAME_SQL = CLEAN_LINES_SQL + _dense_series_sql(
    "category", "1 MONTH", "date_trunc('month', order_date)", False
) + """
SELECT * FROM (
  SELECT category, period AS month_start, sales,
    LAG(sales, 1) OVER w AS lag_1, LAG(sales, 2) OVER w AS lag_2, LAG(sales, 3) OVER w AS lag_3,
    CASE WHEN COUNT(sales) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
         THEN AVG(sales) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS prev_mean_3,
    CAST(month(period) AS INTEGER) AS month, CAST(quarter(period) AS INTEGER) AS quarter
  FROM dense WINDOW w AS (PARTITION BY category ORDER BY period))
WHERE lag_3 IS NOT NULL AND prev_mean_3 IS NOT NULL
"""

SEASONAL_NAIVE_BACKTEST_SQL = _SUBCATEGORY_MONTHLY_SQL + """
, scored AS (
  SELECT sub_category, sales, LAG(sales, 12) OVER w AS pred,
         COUNT(*) OVER (PARTITION BY sub_category) AS n,
         ROW_NUMBER() OVER (PARTITION BY sub_category ORDER BY period DESC) AS rn
  FROM dense WINDOW w AS (PARTITION BY sub_category ORDER BY period))
SELECT sub_category, AVG(ABS(sales - pred)) AS mae, SQRT(AVG((sales - pred) * (sales - pred))) AS rmse,
  CASE WHEN COUNT(*) FILTER (WHERE sales = 0) = 0 THEN 100.0 * AVG(ABS(sales - pred) / sales) END AS mape
FROM scored WHERE n >= 15 AND rn <= 3 GROUP BY sub_category
"""

SALES_DECOMPOSITION_SQL = CLEAN_LINES_SQL + _TAGGED_LINES_SQL + _dense_series_sql(
    "dimension, member", "1 MONTH", "date_trunc('month', order_date)", True
).replace("FROM lines GROUP BY ALL", "FROM tagged GROUP BY ALL") + """
, base AS (
  SELECT dimension, member, period AS month_end, sales,
    (ROW_NUMBER() OVER w - 1) % 12 AS pos,
    COUNT(*) OVER (PARTITION BY dimension, member) AS n,
    CASE WHEN COUNT(sales) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13
         THEN (SUM(sales) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
               + 0.5 * (LAG(sales, 6) OVER w + LEAD(sales, 6) OVER w)) / 12 END AS trend
  FROM dense WINDOW w AS (PARTITION BY dimension, member ORDER BY period)),
pos_means AS (SELECT dimension, member, pos, AVG(sales - trend) AS a FROM base WHERE n >= 24 GROUP BY ALL),
seas AS (SELECT dimension, member, pos, a - AVG(a) OVER (PARTITION BY dimension, member) AS seasonal FROM pos_means)
SELECT b.dimension, b.member, b.month_end, b.sales, b.trend, s.seasonal, b.sales - b.trend - s.seasonal AS residual
FROM base b JOIN seas s USING (dimension, member, pos) WHERE b.n >= 24
"""

_ZSCORE_SELECT = """
SELECT {key}, period AS week, sales,
  CASE WHEN COUNT(sales) OVER w8 = 8 AND STDDEV_SAMP(sales) OVER w8 <> 0
       THEN (sales - AVG(sales) OVER w8) / STDDEV_SAMP(sales) OVER w8 END AS zscore,
  COALESCE(ABS(CASE WHEN COUNT(sales) OVER w8 = 8 AND STDDEV_SAMP(sales) OVER w8 <> 0
       THEN (sales - AVG(sales) OVER w8) / STDDEV_SAMP(sales) OVER w8 END) > 2, FALSE) AS is_anomaly
FROM dense WINDOW w8 AS (PARTITION BY {key} ORDER BY period ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
"""

REGION_WEEKLY_ANOMALIES_SQL = CLEAN_LINES_SQL + _dense_series_sql(
    "region", "7 DAY", "date_trunc('week', order_date) + INTERVAL 6 DAY", False
) + _ZSCORE_SELECT.format(key="region")

PRODUCT_WEEKLY_ZSCORE_SQL = CLEAN_LINES_SQL + _dense_series_sql(
    "product_id", "7 DAY", "date_trunc('week', order_date) + INTERVAL 6 DAY", False
) + _ZSCORE_SELECT.format(key="product_id")

ANOMALY_SUMMARY_SQL = CLEAN_LINES_SQL + _dense_series_sql(
    "region", "7 DAY", "date_trunc('week', order_date) + INTERVAL 6 DAY", False
) + ", flags AS (" + _ZSCORE_SELECT.format(key="region") + """)
SELECT region, COUNT(*) AS weeks, COUNT(*) FILTER (WHERE is_anomaly) AS anomalies,
  100.0 * COUNT(*) FILTER (WHERE is_anomaly) / COUNT(*) AS anomaly_pct,
  arg_max(week, (ABS(zscore), -epoch(week))) FILTER (WHERE is_anomaly) AS top_week,
  arg_max(zscore, (ABS(zscore), -epoch(week))) FILTER (WHERE is_anomaly) AS top_zscore
FROM flags GROUP BY region
"""

WEEKLY_SALES_STREAM_SQL = CLEAN_LINES_SQL + """
SELECT region, CAST(date_trunc('week', order_date) + INTERVAL 6 DAY AS DATE) AS week,
       CAST(COALESCE(SUM(sales_dec), 0) AS DOUBLE) AS sales, COUNT(*) AS lines
FROM lines GROUP BY 1, 2
"""
