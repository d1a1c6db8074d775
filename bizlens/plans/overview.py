"""Headline figures for any picked months, regions and categories, from a small stored summary.

The summary has one row for each month, region and category: exact totals, and
sketches of the distinct orders and customers, which can be merged.  Its size depends
on those three alone, not on the number of order lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import month_start
from bizlens.functions.numeric import money
from bizlens.plans.sales import clean_lines
from bizlens.plans.workspace import new_run_dir

#: Sketches have 2^12 registers: 4 KB, and a standard error of about 1.6%.
SKETCH_BITS = 12


def write_summary(lines: DataFrame, path: str) -> None:
    """Store the summary of cleaned ``lines``."""
    # Two steps: an order's lines are one value to the sketches.
    orders = lines.groupBy(month_start("order_date").alias("month"), "region", "category", "order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(money("sales")).alias("sales"), F.sum(money("profit")).alias("profit")
    )
    summary = orders.groupBy("month", "region", "category").agg(
        F.sum("lines").alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.hll_sketch_agg("order_id", F.lit(SKETCH_BITS)).alias("orders"),
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"),
    )
    summary.write.parquet(path)


def answer_picks(summary: DataFrame, picks: DataFrame) -> DataFrame:
    """``picks`` that have lines, with their figures, read from ``summary`` alone.

    A pick has first_month, last_month (first days of months) and the arrays regions
    and categories; a null array takes all.  Counts of orders and customers are
    estimates, at least 1.
    """
    inside = F.col("month").between(F.col("first_month"), F.col("last_month"))
    for picked, column in (("regions", "region"), ("categories", "category")):
        inside &= F.col(picked).isNull() | F.array_contains(picked, F.col(column))
    # Both sides are small whatever the number of order lines.
    chosen = picks.join(F.broadcast(summary), inside)
    count = lambda sketch: F.greatest(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(1).cast("long"))
    total = lambda column: F.coalesce(F.sum(column).cast("double"), F.lit(0.0))
    return (
        chosen.groupBy("first_month", "last_month", "regions", "categories")
        .agg(
            F.sum("lines").alias("lines"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
            count("orders").alias("orders"),
            count("customers").alias("customers"),
        )
        .withColumn("sales_per_order", F.col("total_sales") / F.col("orders"))
    )


def every_pick(summary: DataFrame) -> DataFrame:
    """All spans of months with lines, each with every region or all and every category or all."""
    month = summary.select("month").distinct()
    spans = month.select(F.col("month").alias("first_month")).join(month.select(F.col("month").alias("last_month")), F.expr("first_month <= last_month"))
    choices = []
    for column, name in (("region", "regions"), ("category", "categories")):
        one = summary.select(F.array(column).alias(name)).distinct()
        choices.append(one.unionByName(summary.sparkSession.range(1).select(F.lit(None).cast("array<string>").alias(name))))
    return reduce(DataFrame.crossJoin, [spans, *choices])


def sales_overview_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview's figures for every span of months, region and category, and for all of them."""
    path = new_run_dir(spark, "sales_overview")
    write_summary(clean_lines(spark, tables_dir, "order_id", "customer_id", "region", "category", "sales", "profit"), path)
    summary = spark.read.parquet(path)
    return answer_picks(summary, every_pick(summary)).select(
        "first_month",
        "last_month",
        F.element_at("regions", 1).alias("region"),
        F.element_at("categories", 1).alias("category"),
        *["lines", "total_sales", "total_profit", "orders", "customers", "sales_per_order"],
    )
