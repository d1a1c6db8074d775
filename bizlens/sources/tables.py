"""Declared schemas and readers for the three raw inputs.

Schemas are declared rather than inferred: inference costs an extra pass over
the data and silently changes types when a file happens to hold odd values.
``ingested_at`` is read as a session-zone ``timestamp`` so that streaming jobs
can put a watermark on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

_YES_NO = ["mainroad", "guestroom", "basement", "hotwaterheating", "airconditioning"]

HOMES_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ["home_id", "price", "area", "bedrooms", "bathrooms", "stories"]]
    + [T.StructField(c, T.StringType()) for c in _YES_NO]
    + [
        T.StructField("parking", T.LongType()),
        T.StructField("prefarea", T.StringType()),
        T.StructField("furnishingstatus", T.StringType()),
    ]
)

_EMPLOYEE_COLUMNS = [
    ("employee_number", "bigint"),
    ("age", "bigint"),
    ("attrition", "string"),
    ("business_travel", "string"),
    ("department", "string"),
    ("distance_from_home", "bigint"),
    ("education", "bigint"),
    ("education_field", "string"),
    ("employee_count", "bigint"),
    ("environment_satisfaction", "bigint"),
    ("gender", "string"),
    ("job_level", "bigint"),
    ("job_role", "string"),
    ("job_satisfaction", "bigint"),
    ("marital_status", "string"),
    ("monthly_income", "bigint"),
    ("num_companies_worked", "bigint"),
    ("over18", "string"),
    ("over_time", "string"),
    ("standard_hours", "bigint"),
    ("stock_option_level", "bigint"),
    ("total_working_years", "bigint"),
    ("work_life_balance", "bigint"),
    ("years_at_company", "bigint"),
    ("years_in_current_role", "bigint"),
    ("years_since_last_promotion", "bigint"),
    ("years_with_curr_manager", "bigint"),
]

EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if kind == "bigint" else T.StringType())
        for name, kind in _EMPLOYEE_COLUMNS
    ]
)

#: How timestamps are written in CSV exports.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "homes": HOMES_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Header CSV scan.  Types are inferred only when no schema is given."""
    reader = spark.read.option("header", True).option("escape", '"').option("encoding", encoding)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, record: str) -> DataFrame:
    """CSV export with a header, read as ``schema``; column ``record`` holds the text of records that do not fit.

    Quoted fields may hold line breaks, quotes are doubled, an empty field is null
    and ``""`` is empty text.  A file with line breaks in fields cannot be split, so
    large exports should consist of many files.
    """
    options = {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        "emptyValue": "",
        # Stands for an empty field, so it must be text that no field holds.
        "nullValue": "\0",
        "timestampFormat": CSV_TIMESTAMP,
        "columnNameOfCorruptRecord": record,
    }
    return spark.read.options(**options).schema(T.StructType([*schema.fields, T.StructField(record, T.StringType())])).csv(path)
