"""Reports that follow customers, orders and deliveries through the line feed.

All of them read the cleaned lines and first reduce them to totals whose number is
bounded by the calendar or by the customers and products, not by the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import month_start, parse_day_first, week_ending
from bizlens.functions.numeric import nan_to_null
from bizlens.plans.sales import clean_lines, raw_lines, region_weekly_anomalies

MONEY = "decimal(38,4)"


def exact_sum(value: str | Column) -> Column:
    """Sum of money as a decimal, 0 without values, so that later sums and ties stay exact."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(column.cast("decimal(20,4)")), F.lit(0)).cast(MONEY)


def months_from(start: str, end: str) -> Column:
    """Whole calendar months from month ``start`` to month ``end``."""
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("int")


def anomaly_drivers(spark: SparkSession, tables_dir: str, weeks_before: int = 7) -> DataFrame:
    """What each sub-category added to every unusual week of a region.

    ``change`` is its total less its mean over the weeks before, so the changes of a
    week add up to the region's own.  Sub-categories without lines in that whole
    span are left out.
    """
    flagged = region_weekly_anomalies(spark, tables_dir).where("is_anomaly").select("region", "week")
    span = flagged.select("region", "week", F.explode(F.sequence(F.lit(0), F.lit(weeks_before))).alias("back"))
    span = span.withColumn("line_week", F.expr("date_sub(week, 7 * back)"))
    lines = clean_lines(spark, tables_dir, "region", "sub_category", "sales")
    totals = lines.groupBy("region", "sub_category", week_ending("order_date").alias("line_week")).agg(exact_sum("sales").alias("total"))
    now, before = F.when(F.col("back") == 0, F.col("total")), F.when(F.col("back") > 0, F.col("total"))
    parts = (
        span.join(totals, ["region", "line_week"])
        .groupBy("region", "week", "sub_category")
        .agg(exact_sum(now).alias("now"), exact_sum(before).alias("before"))
        .withColumn("difference", F.lit(weeks_before) * F.col("now") - F.col("before"))
    )
    week = Window.partitionBy("region", "week")
    whole = F.sum("difference").over(week).cast("double")
    return parts.select(
        "region",
        "week",
        "sub_category",
        F.col("now").cast("double").alias("sales"),
        (F.col("before").cast("double") / weeks_before).alias("usual"),
        (F.col("difference").cast("double") / weeks_before).alias("change"),
        F.when(whole != 0, 100.0 * F.col("difference").cast("double") / whole).alias("share_pct"),
        F.row_number().over(week.orderBy(F.abs("difference").desc(), "sub_category")).alias("driver_rank"),
    )


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the month of their first order: how many buy in each later month, and for how much."""
    lines = clean_lines(spark, tables_dir, "customer_id", "sales")
    months = lines.groupBy("customer_id", month_start("order_date").alias("month")).agg(exact_sum("sales").alias("total"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    activity = months.groupBy("cohort_month", "month").agg(F.count("*").alias("buyers"), F.sum("total").alias("total"))
    # From here on one row for each pair of months.
    cohort = Window.partitionBy("cohort_month")
    activity = activity.withColumns(
        {
            "since": months_from("cohort_month", "month"),
            "last": F.max("month").over(Window.partitionBy()),
            "customers": F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("buyers"))).over(cohort),
        }
    )
    until = F.coalesce(F.lead("since").over(cohort.orderBy("since")) - 1, months_from("cohort_month", "last"))
    filled = activity.withColumn("until", until).withColumn("months_since", F.explode(F.sequence("since", "until")))
    bought = F.col("months_since") == F.col("since")
    active = F.when(bought, F.col("buyers")).otherwise(0)
    return filled.select(
        "cohort_month",
        "months_since",
        "customers",
        active.alias("active"),
        (100.0 * active / F.col("customers")).alias("retention_pct"),
        F.when(bought, F.col("total").cast("double")).otherwise(0.0).alias("sales"),
    )


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than by chance.

    ``lift`` compares the orders holding both with the number expected if products
    were bought independently.  Every pair that occurs is reported.
    """
    baskets = clean_lines(spark, tables_dir, "order_id", "product_id").select("order_id", "product_id").distinct()
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    other = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(other, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    popularity = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(popularity.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * float(orders) / expected).alias("lift")
    )


def sales_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each month's sales was known so many months later.

    Lines may arrive long after their order date, so a recent month looks weaker
    than it is.  Arrival months are those of the stored time, whatever the
    session's time zone.
    """
    lines = clean_lines(spark, tables_dir, "sales", "ingested_at")
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / 86_400_000_000).cast("int"))
    arrivals = lines.groupBy(month_start("order_date").alias("month_start"), month_start(arrived).alias("arrived")).agg(
        F.count("*").alias("lines"), exact_sum("sales").alias("total")
    )
    # From here on one row for each pair of months.
    arrivals = arrivals.withColumn("last", F.max("arrived").over(Window.partitionBy()))
    arrival = F.struct(months_from("month_start", "arrived").alias("after"), "lines", "total")
    months = arrivals.groupBy("month_start").agg(
        F.collect_list(arrival).alias("arrivals"),
        F.sum("total").cast("double").alias("final_sales"),
        F.greatest(F.max(months_from("month_start", "last")), F.lit(0)).alias("months"),
    )
    known = months.withColumn("months_after", F.explode(F.sequence(F.lit(0), "months"))).withColumn(
        "known", F.filter("arrivals", lambda a: a["after"] <= F.col("months_after"))
    )
    total = lambda part, kind: F.aggregate("known", F.lit(0).cast(kind), lambda sum, a: (sum + a[part]).cast(kind))
    sales = total("total", MONEY).cast("double")
    return known.select(
        "month_start",
        "months_after",
        total("lines", "bigint").alias("known_lines"),
        sales.alias("known_sales"),
        "final_sales",
        F.when(F.col("final_sales") != 0, 100.0 * sales / F.col("final_sales")).alias("complete_pct"),
    )


def order_date_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cleaning drops for their order date, with the date their order's other lines agree on."""
    lines = raw_lines(spark, tables_dir).select("row_id", "order_id", "order_date", nan_to_null("sales").alias("sales"))
    undated = lines.where(parse_day_first("order_date").isNull()).distinct()
    dated = lines.select("order_id", parse_day_first("order_date").alias("date")).where("date IS NOT NULL")
    orders = dated.groupBy("order_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    agreed = F.col("first") == F.col("last")
    return undated.join(orders, "order_id", "left").select(
        "row_id",
        "order_id",
        F.col("order_date").alias("raw_order_date"),
        F.when(agreed, F.col("first")).alias("order_date"),
        F.when(agreed, "repaired").when(~agreed, "conflicting").otherwise("no dated line").alias("status"),
        "sales",
    )
