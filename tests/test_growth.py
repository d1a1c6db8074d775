"""Steps whose cost must not outgrow their input."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame

from bizlens.operators.profiling import duplicate_count
from bizlens.plans import attrition
from bizlens.sources.tables import ORDER_LINES_SCHEMA
from bizlens.streaming import merge


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_of_employees_joins_nothing(spark, data_root):
    data, _, _ = attrition.prepared_split(spark, os.path.join(data_root, "sf0.001"))
    assert "Join" not in plan(data) and {r.split for r in data.select("split").distinct().collect()} == {"train", "test"}


def test_repeats_are_counted_without_holding_rows(spark):
    nan = float("nan")
    rows = [("a", None, nan), ("a", None, nan), (None, "a", nan), ("a", "", 0.0), ("a", "", -0.0), ("A", "", 0.0), ("a ", "", 0.0)]
    counts = duplicate_count(spark.createDataFrame(rows, "one string, two string, x double"), "t")
    assert tuple(counts.first()) == ("t", 7, 2, 5)
    assert "keys=[one" not in plan(counts)


def test_deliveries_are_stored_without_a_shuffle(spark):
    line = {"row_id": 1, "order_date": "3/1/2017", "profit": -0.0, "ingested_at": datetime(2017, 1, 4)}
    lines = spark.createDataFrame([tuple(line.get(c) for c in ORDER_LINES_SCHEMA.names)], ORDER_LINES_SCHEMA)
    stored = merge._stored_lines(merge.batch_key(lines), 1)
    assert "Exchange" not in plan(stored) and str(stored.first().profit) == "0.0"
