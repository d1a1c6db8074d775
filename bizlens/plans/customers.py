"""Customers judged as a whole: who buys unlike all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.numeric import money_sum, nan_to_null
from bizlens.operators.isolation import flag_highest, isolation_scores
from bizlens.plans.sales import clean_lines
from bizlens.plans.workspace import new_run_dir

BUYING_FEATURES = ["orders", "total_sales", "largest_line", "mean_discount"]


def buying_features(lines: DataFrame) -> DataFrame:
    """Orders, total sales, largest line and mean discount of every customer; 0 where nothing is known."""
    # Discounts are added as decimals, so that a mean does not depend on the lines' order.
    discount = nan_to_null("discount").cast("decimal(20,8)")
    # Two steps keep the distinct orders of a customer out of one buffer.
    orders = lines.groupBy("customer_id", "order_id").agg(
        F.sum(nan_to_null("sales").cast("decimal(20,4)")).alias("sales"),
        F.max(nan_to_null("sales")).alias("largest_line"),
        F.sum(discount).alias("discount"),
        F.count(discount).alias("discounts"),
    )
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.col("sales").cast("double")).alias("total_sales"),
        F.coalesce(F.max("largest_line"), F.lit(0.0)).alias("largest_line"),
        F.coalesce(F.try_divide(F.sum("discount").cast("double"), F.sum("discounts")), F.lit(0.0)).alias("mean_discount"),
    )


def customer_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's isolation score over its buying features, the highest 5% flagged."""
    features = buying_features(clean_lines(spark, tables_dir, "customer_id", "order_id", "sales", "discount"))
    path = new_run_dir(spark, "customer_outliers")
    features.write.parquet(f"{path}/features")
    isolation_scores(spark.read.parquet(f"{path}/features"), "customer_id", BUYING_FEATURES).write.parquet(f"{path}/scores")
    return flag_highest(spark.read.parquet(f"{path}/scores")).select("customer_id", *BUYING_FEATURES, "score", "is_anomaly")
