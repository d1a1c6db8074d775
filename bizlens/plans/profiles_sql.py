"""Reference SQL (DuckDB dialect) stating what the raw-table profiles return,
over views named ``order_lines``, ``homes`` and ``employees``.

The per-column statements are spelled out from the declared schemas.
"""

from pyspark.sql import types as T

from bizlens.plans.profiles import HR_CATEGORICAL, RAW_TABLES
from bizlens.sources.tables import SCHEMAS


def _missing(table: str, field: T.StructField) -> str:
    c = field.name
    nan = f" OR isnan({c})" if isinstance(field.dataType, T.DoubleType) else ""
    return (
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL{nan}) AS missing, "
        f"100.0 * COUNT(*) FILTER (WHERE {c} IS NULL{nan}) / COUNT(*) AS missing_pct FROM {table}"
    )


MISSING_REPORT_SQL = "\nUNION ALL ".join(_missing(t, f) for t in RAW_TABLES for f in SCHEMAS[t].fields)

DUPLICATE_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in RAW_TABLES
)


def _schema_row(table: str, i: int, field: T.StructField, n_cols: int) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, {i + 1} AS ordinal, "
        f"'{field.dataType.simpleString()}' AS data_type, COUNT({field.name}) AS non_null, COUNT(*) AS table_rows, "
        f"{n_cols} AS table_columns FROM {table}"
    )


SCHEMA_REPORT_SQL = "\nUNION ALL ".join(
    _schema_row(t, i, f, len(SCHEMAS[t].fields)) for t in RAW_TABLES for i, f in enumerate(SCHEMAS[t].fields)
)

VALUE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS count, "
    f"round_even(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS pct FROM employees WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in HR_CATEGORICAL
)

DESCRIBE_NUMERIC_SQL = "\nUNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, COUNT({f.name}) AS count, AVG({f.name}) AS mean, STDDEV_SAMP({f.name}) AS std, "
    f"CAST(MIN({f.name}) AS DOUBLE) AS min, quantile_cont({f.name}, 0.25) AS p25, quantile_cont({f.name}, 0.5) AS p50, "
    f"quantile_cont({f.name}, 0.75) AS p75, CAST(MAX({f.name}) AS DOUBLE) AS max FROM employees"
    for f in SCHEMAS["employees"].fields
    if isinstance(f.dataType, T.LongType)
)


def _describe_all_row(field: T.StructField) -> str:
    c = field.name
    if isinstance(field.dataType, T.StringType):
        return (
            f"SELECT '{c}' AS column_name, COUNT({c}) AS count, COUNT(DISTINCT {c}) AS distinct, "
            f"(SELECT {c} FROM order_lines WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS top, "
            f"(SELECT COUNT(*) FROM order_lines WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS freq, "
            "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, "
            "CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM order_lines"
        )
    v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
    return (
        f"SELECT '{c}' AS column_name, COUNT({v}) AS count, CAST(NULL AS BIGINT) AS distinct, CAST(NULL AS VARCHAR) AS top, "
        f"CAST(NULL AS BIGINT) AS freq, AVG({v}) AS mean, STDDEV_SAMP({v}) AS std, MIN({v}) AS min, "
        f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, MAX({v}) AS max "
        "FROM order_lines"
    )


DESCRIBE_ALL_SQL = "\nUNION ALL ".join(
    _describe_all_row(f) for f in SCHEMAS["order_lines"].fields if f.name != "ingested_at"
)
