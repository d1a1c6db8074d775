"""Readers: declared-schema Parquet tables and header CSV files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from bizlens.sources.tables import ORDER_LINES_SCHEMA, read_csv, read_table


def test_read_table_uses_declared_schema(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "sf0.001"), "order_lines")
    assert df.schema == ORDER_LINES_SCHEMA
    assert df.count() > 0


def test_read_csv_with_and_without_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "listings.csv")
    with open(path, "w", encoding="utf-8") as f:
        # a quoted field with a comma, and an empty value
        f.write('price,area,furnishing\n4200000,5000,"semi, furnished"\n3100000,,unfurnished\n')
    inferred = read_csv(spark, path)
    assert [r.price for r in inferred.collect()] == [4200000, 3100000]
    assert inferred.collect()[0].furnishing == "semi, furnished"
    schema = T.StructType([T.StructField("price", T.LongType()), T.StructField("area", T.DoubleType()), T.StructField("furnishing", T.StringType())])
    declared = read_csv(spark, path, schema=schema)
    assert declared.schema == schema and declared.collect()[1].area is None
