"""Looking at the order-line feed and mending its amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.numeric import nan_to_null
from bizlens.operators.quantiles import quantile_table
from bizlens.plans.sales import clean_lines, raw_lines


def feed_preview(spark: SparkSession, tables_dir: str, rows: int = 5) -> DataFrame:
    """The first and the last ``rows`` order lines of the feed as they arrived, exact repeats once.

    Each pass finds the next place from both ends in two columns, so no line is
    shuffled or sorted; only the lines at those places are then read whole.
    """
    lines = raw_lines(spark, tables_dir)
    place = F.struct("ingested_at", "row_id")
    ends: dict[str, list] = {"first": [], "last": []}
    for _ in range(rows):
        later = F.when(place > _place(ends["first"][-1]), place) if ends["first"] else place
        earlier = F.when(place < _place(ends["last"][-1]), place) if ends["last"] else place
        found = lines.agg(F.min(later).alias("first"), F.max(earlier).alias("last")).first()
        if found["first"] is None:
            break
        for part in ends:
            ends[part].append(found[part])
    places = [("first", i, *p) for i, p in enumerate(ends["first"], 1)]
    places += [("last", i, *p) for i, p in enumerate(reversed(ends["last"]), 1)]
    wanted = spark.createDataFrame(places, "part string, position int, ingested_at timestamp, row_id bigint")
    at = lines.where(F.col("row_id").isin(sorted({p[3] for p in places}))).distinct()
    return at.join(F.broadcast(wanted), ["ingested_at", "row_id"]).select("part", "position", *lines.columns)


def _place(found: Row) -> Column:
    return F.struct(F.lit(found["ingested_at"]).alias("ingested_at"), F.lit(found["row_id"]).cast("bigint").alias("row_id"))


def sales_amount_repair(spark: SparkSession, tables_dir: str, times: float = 10.0) -> DataFrame:
    """Every line's amount, with missing and implausible ones replaced by what the product usually costs.

    A unit price ``times`` above or below the product's median is implausible.
    """
    lines = clean_lines(spark, tables_dir, "product_id", "sales", "quantity", "discount")
    units = F.col("quantity") * (1 - nan_to_null("discount"))
    lines = lines.select("row_id", "product_id", "sales", units.alias("units"))
    lines = lines.withColumn("unit_price", F.when(F.col("units") > 0, F.col("sales") / F.col("units")))
    usual = quantile_table(lines, ["product_id"], "unit_price", [0.5], ["usual_price"])
    far = (F.col("unit_price") >= times * F.col("usual_price")) | (F.col("unit_price") <= F.col("usual_price") / times)
    status = F.when(F.col("sales").isNull(), "missing").when((F.col("usual_price") > 0) & far, "implausible").otherwise("kept")
    return lines.join(usual, "product_id", "left").select(
        "row_id",
        "product_id",
        "sales",
        "usual_price",
        status.alias("status"),
        F.when(status == "kept", F.col("sales")).otherwise(F.col("usual_price") * F.col("units")).alias("repaired_sales"),
    )
