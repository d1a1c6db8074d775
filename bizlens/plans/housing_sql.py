"""Reference SQL (DuckDB dialect) stating what the housing jobs return, over a
view named ``homes``."""

from bizlens.operators.features import level_name
from bizlens.plans.housing import FEATURES, LEVELS, NUMERIC, TARGET

_TEXT = list(LEVELS)


def _housing_features_sql() -> str:
    norm = ", ".join(
        f"CASE WHEN lower(trim({c})) IN ({', '.join(repr(v) for v in LEVELS[c])}) THEN lower(trim({c})) END AS {c}"
        for c in _TEXT
    )
    modes = ", ".join(
        f"(SELECT {c} FROM norm WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS mode_{c}"
        for c in _TEXT
    )
    means = ", ".join(f"(SELECT AVG({c}) FROM norm) AS mean_{c}" for c in NUMERIC)
    numeric = ", ".join(f"COALESCE(CAST(n.{c} AS DOUBLE), s.mean_{c}) AS {c}" for c in NUMERIC)
    dummies = ", ".join(
        f"CAST(COALESCE(n.{c}, s.mode_{c}) = '{lv}' AS INTEGER) AS {c}_{level_name(lv)}"
        for c in _TEXT
        for lv in sorted(LEVELS[c])[1:]
    )
    return f"""
WITH dedup AS (SELECT DISTINCT * FROM homes),
norm AS (SELECT home_id, {', '.join(NUMERIC)}, {norm} FROM dedup),
stats AS (SELECT {modes}, {means})
SELECT n.home_id, {numeric}, {dummies}
FROM norm n CROSS JOIN stats s
"""


HOUSING_FEATURES_SQL = _housing_features_sql()

PRICE_HISTOGRAM_SQL = """
WITH p AS (SELECT CAST(price AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM homes) WHERE price IS NOT NULL),
b AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM p),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) t(i)),
counts AS (SELECT LEAST(CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin, COUNT(*) AS c
           FROM p CROSS JOIN b GROUP BY 1)
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 30) AS lower,
  CASE WHEN bins.bin = 30 THEN hi ELSE lo + bins.bin * ((hi - lo) / 30) END AS upper,
  COALESCE(c, 0) AS count
FROM bins CROSS JOIN b LEFT JOIN counts USING (bin)
"""

PRICE_BASELINE_METRICS_SQL = """
WITH h AS (SELECT CAST(price AS DOUBLE) AS price, bedrooms FROM (SELECT DISTINCT * FROM homes)
           WHERE price IS NOT NULL AND bedrooms IS NOT NULL),
s AS (SELECT price, AVG(price) OVER (PARTITION BY bedrooms) AS pred FROM h)
SELECT AVG(ABS(price - pred)) AS mae, SQRT(AVG((price - pred) ^ 2)) AS rmse,
  CASE WHEN VAR_POP(price) > 0 THEN 1 - AVG((price - pred) ^ 2) / VAR_POP(price) END AS r2, COUNT(*) AS rows
FROM s
"""


def _correlation_matrix_sql() -> str:
    cols = [TARGET, *FEATURES]
    cells = "\nUNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        f"CASE WHEN STDDEV_POP({a}) > 0 AND STDDEV_POP({b}) > 0 THEN "
        + ("1.0" if a == b else f"GREATEST(-1.0, LEAST(1.0, COVAR_POP({a}, {b}) / (STDDEV_POP({a}) * STDDEV_POP({b}))))")
        + " END AS correlation FROM features"
        for a in cols
        for b in cols
    )
    return "WITH features AS (" + HOUSING_FEATURES_SQL + ")\n" + cells


CORRELATION_MATRIX_SQL = _correlation_matrix_sql()
