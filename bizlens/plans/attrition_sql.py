"""Reference SQL (DuckDB dialect) stating what the attrition jobs return, over a
view named ``employees``."""

from bizlens.operators.features import level_name
from bizlens.plans.attrition import LEVELS, NUMERIC

LABELLED_SQL = """
WITH labelled AS (
  SELECT * REPLACE (
    CASE lower(trim(department)) WHEN 'sales' THEN 'Sales'
      WHEN 'research & development' THEN 'Research & Development'
      WHEN 'human resources' THEN 'Human Resources' END AS department)
  FROM employees WHERE attrition IN ('Yes', 'No')
)
"""

ATTRITION_CROSSTAB_SQL = LABELLED_SQL + """
SELECT department, COUNT(*) FILTER (WHERE attrition = 'No') AS no_count,
       COUNT(*) FILTER (WHERE attrition = 'Yes') AS yes_count
FROM labelled GROUP BY department
"""

ATTRITION_RATE_REPORT_SQL = LABELLED_SQL + """
, tagged AS (
  SELECT 'overall' AS dimension, 'all' AS member, attrition FROM labelled
  UNION ALL SELECT 'department', department, attrition FROM labelled
  UNION ALL SELECT 'job_role', job_role, attrition FROM labelled
  UNION ALL SELECT 'work_life_balance', CAST(work_life_balance AS VARCHAR), attrition FROM labelled
)
SELECT dimension, member, COUNT(*) AS employees, COUNT(*) FILTER (WHERE attrition = 'Yes') AS leavers,
       100.0 * COUNT(*) FILTER (WHERE attrition = 'Yes') / COUNT(*) AS attrition_pct
FROM tagged WHERE member IS NOT NULL GROUP BY dimension, member
"""

INCOME_BOX_STATS_SQL = LABELLED_SQL + """
, q AS (
  SELECT attrition, COUNT(monthly_income) AS employees,
    quantile_cont(monthly_income, 0.25) AS q1, quantile_cont(monthly_income, 0.5) AS median,
    quantile_cont(monthly_income, 0.75) AS q3
  FROM labelled WHERE monthly_income IS NOT NULL GROUP BY attrition),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.attrition, f.employees, f.q1, f.median, f.q3,
  CAST(MIN(l.monthly_income) FILTER (WHERE l.monthly_income >= f.lo) AS DOUBLE) AS lower_whisker,
  CAST(MAX(l.monthly_income) FILTER (WHERE l.monthly_income <= f.hi) AS DOUBLE) AS upper_whisker,
  COUNT(*) FILTER (WHERE l.monthly_income < f.lo OR l.monthly_income > f.hi) AS outliers
FROM f JOIN labelled l ON l.attrition = f.attrition AND l.monthly_income IS NOT NULL
GROUP BY f.attrition, f.employees, f.q1, f.median, f.q3
"""

INCOME_TENURE_BY_OUTCOME_SQL = LABELLED_SQL + """
, long AS (
  SELECT attrition, 'monthly_income' AS column_name, CAST(monthly_income AS DOUBLE) AS v FROM labelled
  UNION ALL SELECT attrition, 'years_at_company', CAST(years_at_company AS DOUBLE) FROM labelled)
SELECT attrition, column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, MAX(v) AS max
FROM long GROUP BY attrition, column_name
"""

BALANCED_WEIGHTS_SQL = LABELLED_SQL + """
SELECT employee_number, attrition,
  COUNT(*) OVER () / (2.0 * COUNT(*) OVER (PARTITION BY attrition)) AS weight
FROM labelled
"""

_RULE_SQL = LABELLED_SQL + """
, scored AS (
  SELECT CASE WHEN attrition = 'Yes' THEN 1 ELSE 0 END AS actual,
    CASE WHEN over_time = 'Yes' THEN 1 ELSE 0 END AS predicted,
    CAST(COALESCE(over_time = 'Yes', FALSE) AS INT) + CAST(COALESCE(business_travel = 'Travel_Frequently', FALSE) AS INT)
    + CAST(COALESCE(marital_status = 'Single', FALSE) AS INT) + CAST(COALESCE(job_level = 1, FALSE) AS INT)
    + CAST(COALESCE(work_life_balance = 1, FALSE) AS INT) AS score
  FROM labelled)
"""

RULE_CONFUSION_MATRIX_SQL = _RULE_SQL + """
SELECT a.actual, p.predicted, COUNT(s.actual) AS count
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN scored s ON s.actual = a.actual AND s.predicted = p.predicted
GROUP BY a.actual, p.predicted
"""

RULE_CLASSIFICATION_REPORT_SQL = _RULE_SQL + """
, c AS (SELECT COUNT(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
               COUNT(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
               COUNT(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
               COUNT(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn FROM scored),
m AS (SELECT *, tp + fp + fn + tn AS n,
        COALESCE(tp / NULLIF(tp + fp, 0), 0) AS p1, COALESCE(tp / NULLIF(tp + fn, 0), 0) AS r1,
        COALESCE(tn / NULLIF(tn + fn, 0), 0) AS p0, COALESCE(tn / NULLIF(tn + fp, 0), 0) AS r0 FROM c),
f AS (SELECT *, COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1, COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n, (r0 * (tn + fp) + r1 * (tp + fn)) / n,
  (f0 * (tn + fp) + f1 * (tp + fn)) / n, n FROM f
"""

RULE_ROC_CURVE_SQL = _RULE_SQL + """
, per AS (SELECT CAST(score AS DOUBLE) AS threshold, COUNT(*) FILTER (WHERE actual = 1) AS pos,
                 COUNT(*) FILTER (WHERE actual = 0) AS neg FROM scored GROUP BY score),
cum AS (SELECT threshold, SUM(pos) OVER (ORDER BY threshold DESC) AS cp, SUM(neg) OVER (ORDER BY threshold DESC) AS cn,
               SUM(pos) OVER () AS tp, SUM(neg) OVER () AS tn,
               ROW_NUMBER() OVER (ORDER BY threshold DESC) AS point FROM per)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT CAST(point AS INTEGER), threshold, COALESCE(cn / NULLIF(tn, 0), 0), COALESCE(cp / NULLIF(tp, 0), 0) FROM cum
"""

RULE_ROC_AUC_SQL = _RULE_SQL + """
, pos AS (SELECT score FROM scored WHERE actual = 1), neg AS (SELECT score FROM scored WHERE actual = 0),
per_pos AS (SELECT p.score, (SELECT COUNT(*) FILTER (WHERE n.score < p.score) + 0.5 * COUNT(*) FILTER (WHERE n.score = p.score) FROM neg n) AS wins FROM pos p)
SELECT SUM(wins) / ((SELECT COUNT(*) FROM pos) * (SELECT COUNT(*) FROM neg)) AS auc,
       (SELECT COUNT(*) FROM pos) AS positives, (SELECT COUNT(*) FROM neg) AS negatives
FROM per_pos
"""


def _attrition_features_sql() -> str:
    means = ", ".join(f"AVG({c}) AS m_{c}" for c in NUMERIC)
    numeric = ", ".join(f"COALESCE(CAST(l.{c} AS DOUBLE), m.m_{c}) AS {c}" for c in NUMERIC)
    dummies = []
    for col, levels in LEVELS.items():
        for lv in sorted(levels)[1:]:
            dummies.append(f"CAST(COALESCE(l.{col} = '{lv}', FALSE) AS INTEGER) AS {col}_{level_name(lv)}")
    return LABELLED_SQL + f"""
, m AS (SELECT {means} FROM labelled)
SELECT l.employee_number, CASE WHEN l.attrition = 'Yes' THEN 1 ELSE 0 END AS label, {numeric}, {", ".join(dummies)}
FROM labelled l CROSS JOIN m
"""


ATTRITION_FEATURES_SQL = _attrition_features_sql()

TENURE_SURVIVAL_SQL = LABELLED_SQL + """
, tagged AS (
  SELECT 'overall' AS dimension, 'all' AS member, years_at_company AS year, attrition FROM labelled
  UNION ALL SELECT 'department', department, years_at_company, attrition FROM labelled
  UNION ALL SELECT 'job_role', job_role, years_at_company, attrition FROM labelled),
years AS (SELECT DISTINCT dimension, member, year FROM tagged WHERE member IS NOT NULL),
counted AS (
  SELECT y.dimension, y.member, y.year, COUNT(*) AS at_risk,
    COUNT(*) FILTER (WHERE t.year = y.year AND attrition = 'Yes') AS leavers
  FROM years y JOIN tagged t ON t.dimension = y.dimension AND t.member = y.member AND t.year >= y.year GROUP BY ALL)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY dimension, member ORDER BY year) AS survival FROM counted
"""
