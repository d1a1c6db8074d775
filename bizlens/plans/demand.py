"""Demand of single products: one forecast model for all of them, and stock levels."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import month_start
from bizlens.functions.numeric import money_sum
from bizlens.operators.models import assemble
from bizlens.plans.sales import clean_lines

HORIZON = 3
#: Months' worth of catalogue-wide demand that a product's own level is drawn towards.
PRIOR_MONTHS = 3.0
#: Forecasts are one of these shares of the expected sales: the one nearest to past months' sales.
SHARES = (0.6, 0.7, 0.8, 0.9, 1.0)
DEMAND_INPUTS = ["last", "last_3", "last_6", "year_ago", "age", "month", "step", "log_level"]


def product_months(lines: DataFrame) -> tuple[DataFrame, date | None]:
    """(product_id, month, sales) from each product's first month to the last month of all lines, and that month."""
    totals = lines.groupBy("product_id", month_start("order_date").alias("month")).agg(money_sum("sales").alias("sales")).persist()
    last = totals.agg(F.max("month")).first()[0]
    first = totals.groupBy("product_id").agg(F.min("month").alias("first"))
    months = first.select("product_id", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(totals, ["product_id", "month"], "left").fillna(0.0, ["sales"]), last


def demand_inputs(series: DataFrame) -> DataFrame:
    """What each product's months up to ``month`` tell about the ``step``-th month after it (``target``).

    Sales are stated relative to the product's level: its mean over the last year,
    drawn towards the catalogue's mean, so that short and long, small and large series
    are alike to the model.
    """
    product = Window.partitionBy("product_id").orderBy("month")
    past = lambda months: product.rowsBetween(1 - months, 0)
    known = series.withColumns(
        {
            "year_sum": F.sum("sales").over(past(12)),
            "year_months": F.count("sales").over(past(12)),
            "age": F.row_number().over(product),
            "mean_3": F.avg("sales").over(past(3)),
            "mean_6": F.avg("sales").over(past(6)),
            **{f"ago_{step}": F.lag("sales", 12 - step).over(product) for step in range(1, HORIZON + 1)},
        }
    )
    # One row for each calendar month; decimals add up alike in any order.
    total = F.sum(F.col("year_sum").cast("decimal(24,4)")).cast("double")
    catalogue = known.groupBy("month").agg((total / F.sum("year_months")).alias("usual"))
    level = (F.col("year_sum") + PRIOR_MONTHS * F.col("usual")) / (F.col("year_months") + PRIOR_MONTHS)
    known = known.join(catalogue, "month").withColumn("level", F.greatest(level, F.lit(0.01)))
    steps = F.explode(F.array(*[F.struct(F.lit(s).alias("step"), F.col(f"ago_{s}").alias("ago")) for s in range(1, HORIZON + 1)]))
    rows = known.withColumn("ahead", steps)
    relative = lambda value: value / F.col("level")
    return rows.select(
        "product_id",
        F.col("month").alias("origin"),
        F.add_months("month", F.col("ahead.step")).alias("target"),
        "level",
        relative(F.col("sales")).alias("last"),
        relative(F.col("mean_3")).alias("last_3"),
        relative(F.col("mean_6")).alias("last_6"),
        F.coalesce(relative(F.col("ahead.ago")), F.lit(1.0)).alias("year_ago"),
        F.col("age").cast("double").alias("age"),
        F.month(F.add_months("month", F.col("ahead.step"))).cast("double").alias("month"),
        F.col("ahead.step").cast("double").alias("step"),
        F.log("level").alias("log_level"),
    )


def forecast_products(series: DataFrame, last: date, rounds: int = 20, depth: int = 4, seed: int = 42) -> DataFrame:
    """(product_id, month, forecast) for the months after ``last``, from one model of all ``series`` up to it.

    Later months are not looked at.  Boosted trees learn from every product's every
    past month; errors weigh by the product's level.  A product that sells now and then
    mostly sells less than its mean, so the forecast is the share of the expected sales
    that was nearest to past months.  Without two months of history there is nothing to
    learn from, and the forecast is the level.
    """
    known = series.where(F.col("month") <= F.lit(last))
    inputs = demand_inputs(known).persist()
    actual = known.select("product_id", F.col("month").alias("target"), "sales")
    examples = inputs.join(actual, ["product_id", "target"]).withColumn("ratio", F.col("sales") / F.col("level"))
    # The same rows in the same places give the same trees.
    partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examples = examples.repartition(partitions, "product_id").sortWithinPartitions("product_id", "target", "step").persist()
    now = inputs.where(F.col("origin") == F.lit(last))
    if examples.isEmpty():
        return now.select("product_id", F.col("target").alias("month"), F.col("level").alias("forecast"))
    trees = GBTRegressor(
        featuresCol="_features", labelCol="ratio", weightCol="level", maxIter=rounds, maxDepth=depth, stepSize=0.2, seed=seed, minInstancesPerNode=50
    )
    model = trees.fit(assemble(examples, DEMAND_INPUTS))
    expected = F.greatest(F.col("prediction"), F.lit(0.0)) * F.col("level")
    past = model.transform(assemble(examples, DEMAND_INPUTS))
    errors = past.agg(*[F.sum(F.abs(F.col("sales") - share * expected)) for share in SHARES]).first()
    share = SHARES[min(range(len(SHARES)), key=lambda i: errors[i])]
    scored = model.transform(assemble(now, DEMAND_INPUTS))
    return scored.select("product_id", F.col("target").alias("month"), (share * expected).alias("forecast"))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's last three months forecast without them, and its next three months."""
    series, last = product_months(clean_lines(spark, tables_dir, "product_id", "sales"))
    series = series.persist()
    empty = spark.createDataFrame([], "product_id string, kind string, period date, actual double, forecast double")
    if last is None:
        return empty
    cutoff = spark.range(1).select(F.add_months(F.lit(last), -HORIZON)).first()[0]
    held = forecast_products(series, cutoff).join(series, ["product_id", "month"]).withColumn("kind", F.lit("holdout"))
    ahead = forecast_products(series, last).withColumns({"kind": F.lit("forecast"), "sales": F.lit(None).cast("double")})
    return held.unionByName(ahead).select(
        "product_id", "kind", F.last_day("month").alias("period"), F.col("sales").alias("actual"), "forecast"
    )


def stock_levels(spark: SparkSession, tables_dir: str, year_days: int = 365, run_days: int = 28, share: float = 0.95) -> DataFrame:
    """Stock of each product and region that covers four weeks of demand in 95% of the last year's runs of 28 days."""
    lines = clean_lines(spark, tables_dir, "product_id", "region", "quantity")
    last = lines.agg(F.max("order_date")).first()[0]
    runs = year_days - run_days + 1
    day = F.datediff("order_date", F.date_sub(F.lit(last), year_days - 1))
    days = lines.withColumn("day", day).where("day >= 0").groupBy("product_id", "region", "day").agg(F.sum("quantity").alias("demand"))
    # A day counts in every run that holds it.
    holding = F.explode(F.sequence(F.greatest(F.col("day") - run_days + 1, F.lit(0)), F.least(F.col("day"), F.lit(runs - 1))))
    demand = days.select("product_id", "region", holding.alias("run"), "demand").groupBy("product_id", "region", "run").agg(F.sum("demand").alias("demand"))
    # At most as many values as there are runs; runs without lines are 0.
    some = demand.groupBy("product_id", "region").agg(F.collect_list("demand").alias("some"))
    ordered = some.select("product_id", "region", F.sort_array(F.concat("some", F.array_repeat(F.lit(0).cast("long"), runs - F.size("some")))).alias("runs"))
    mean = F.aggregate("runs", F.lit(0).cast("long"), lambda total, x: total + x) / runs
    needed = -int(-share * runs // 1)
    return ordered.select(
        "product_id",
        "region",
        mean.alias("mean_demand"),
        F.element_at("runs", -1).alias("peak_demand"),
        F.element_at("runs", needed).alias("reorder_level"),
        (F.element_at("runs", needed) - mean).alias("safety_stock"),
    )
