"""Profiles of the three raw tables, as read (repeats included)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import profiling
from bizlens.sources.tables import read_table, table_path

RAW_TABLES = ("order_lines", "homes", "employees")
HR_CATEGORICAL = ("attrition", "department", "job_role", "business_travel", "over_time")


def _each_table(spark: SparkSession, tables_dir: str, profile) -> DataFrame:
    parts = [profile(read_table(spark, tables_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _each_table(spark, tables_dir, profiling.schema_report)


def column_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column kinds as the files themselves declare them."""
    parts = [profiling.column_kinds(spark, spark.read.parquet(table_path(tables_dir, t)), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _each_table(spark, tables_dir, profiling.missing_report)


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _each_table(spark, tables_dir, profiling.duplicate_count)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the HR extract."""
    return profiling.describe(read_table(spark, tables_dir, "employees"))


def describe_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every order-line column except the ingestion time."""
    lines = read_table(spark, tables_dir, "order_lines")
    return profiling.describe_all(lines, [c for c in lines.columns if c != "ingested_at"])


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_counts(read_table(spark, tables_dir, "employees"), HR_CATEGORICAL)
