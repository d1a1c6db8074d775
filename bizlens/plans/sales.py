"""Sales jobs over ``order_lines``: the raw feed, or the table cleaned from it.

Every job gets its lines from :func:`clean_lines`.  Raw lines are cleaned the
same way for all: day-first date parsing, lines without an order date dropped,
exact repeats kept once, NaN sales as null.  Money is summed as fixed-point decimal, so totals are
exact and repeatable however the work is partitioned.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import calendar_features, month_start, parse_day_first, season
from bizlens.functions.numeric import money, money_sum, nan_to_null, safe_div
from bizlens.operators import aggregates as agg
from bizlens.operators import series
from bizlens.operators.cleaning import CLEAN_LINE_COLUMNS, clean_order_lines, filter_in
from bizlens.plans.workspace import new_run_dir
from bizlens.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

SALES_DIMENSIONS = ("category", "sub_category", "region", "segment", "ship_mode")


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def clean_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The cleaned lines as a lazy plan over ``order_lines.parquet``.

    With ``columns`` only those (plus ``row_id``, ``order_date`` and the
    calendar columns) are read, deduplicated and returned.  Where
    :func:`write_clean_lines` wrote the table, known by its order dates being
    dates, it is read as it is, without parsing or a shuffle.
    """
    table = spark.read.parquet(table_path(tables_dir, "order_lines"))
    if dict(table.dtypes).get("order_date") != "date":
        return clean_order_lines(raw_lines(spark, tables_dir), list(columns) if columns else None)
    wanted = {"row_id", "order_date", "year", "month", "quarter", *columns} if columns else set(CLEAN_LINE_COLUMNS)
    return table.select(*[c for c in CLEAN_LINE_COLUMNS if c in wanted])


# ---------------------------------------------------------------------------
# Cleaned table
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class CleanReport:
    rows_read: int
    dropped_bad_order_date: int
    repeats_removed: int
    rows_written: int


def write_clean_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> CleanReport:
    """Write the cleaned lines partitioned by year and month and report the counts.

    The counts come from two narrow scans of the raw feed and the written
    table's own row count, so no extra shuffle is added to the write.
    """
    raw = raw_lines(spark, tables_dir)
    # range partitioning keeps each task on a contiguous span of dates, so each
    # task writes few (year, month) folders and files come out date-clustered;
    # row_id lets one busy month spread over several tasks
    clean = clean_order_lines(raw).repartitionByRange("order_date", "row_id")
    clean.write.mode("overwrite").partitionBy("year", "month").parquet(out_dir)
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_day_first("order_date").isNull()).alias("bad"),
    ).first()
    written = spark.read.parquet(out_dir).count()
    report = CleanReport(
        rows_read=counts["rows"],
        dropped_bad_order_date=counts["bad"],
        repeats_removed=counts["rows"] - counts["bad"] - written,
        rows_written=written,
    )
    log.info("sales_clean: %s", report)
    return report


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_clean_lines` back in column order."""
    return spark.read.parquet(path).select(*CLEAN_LINE_COLUMNS)


def write_clean_report(spark: SparkSession, report: CleanReport, path: str) -> None:
    """Keep the cleaning counts as a one-row JSON table beside the cleaned table."""
    spark.createDataFrame(
        [(report.rows_read, report.dropped_bad_order_date, report.repeats_removed, report.rows_written)],
        "rows_read bigint, dropped_bad_order_date bigint, repeats_removed bigint, rows_written bigint",
    ).coalesce(1).write.mode("overwrite").json(path)


def sales_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned line table, written partitioned by year and month under shared storage.

    The run folder holds ``table`` (the cleaned lines) and ``report`` (rows
    read, dropped for a missing or unparseable order date, repeats removed).
    """
    run = new_run_dir(spark, "sales_clean")
    table = os.path.join(run, "table")
    write_clean_report(spark, write_clean_lines(spark, tables_dir, table), os.path.join(run, "report"))
    return read_clean_table(spark, table)


# ---------------------------------------------------------------------------
# Revenue reports
# ---------------------------------------------------------------------------


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales and clean lines per category."""
    return agg.total_by(clean_lines(spark, tables_dir, "category", "sales"), ["category"], "sales", lines="lines")


def revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales and distinct orders per order year."""
    return clean_lines(spark, tables_dir, "order_id", "sales").groupBy("year").agg(
        money_sum("sales").alias("total_sales"), F.count_distinct("order_id").alias("orders")
    )


def region_year_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.total_by(clean_lines(spark, tables_dir, "region", "sales"), ["region", "year"], "sales")


def subcategory_year_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.total_by(clean_lines(spark, tables_dir, "sub_category", "sales"), ["sub_category", "year"], "sales")


def mean_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales per line (not per order) for each sub-category."""
    return agg.mean_by(clean_lines(spark, tables_dir, "sub_category", "sales"), ["sub_category"], "sales", out="avg_line_value")


def shipping_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean shipping days overall and per region; negative durations kept."""
    return agg.shipping_time(clean_lines(spark, tables_dir, "ship_date", "region"), "order_date", "ship_date", "region")


def sales_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = clean_lines(spark, tables_dir, "sales").withColumn("season", season("month"))
    return agg.total_by(lines, ["season"], "sales", lines="lines")


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales, distinct orders, sales per distinct order and total profit."""
    return agg.sales_kpis(clean_lines(spark, tables_dir, "order_id", "sales", "profit"))


def region_category_breakdown(
    spark: SparkSession,
    tables_dir: str,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Totals per (region, category) for the picked members; None means all."""
    lines = clean_lines(spark, tables_dir, "region", "category", "sales")
    picks = {}
    if regions is not None:
        picks["region"] = regions
    if categories is not None:
        picks["category"] = categories
    return agg.total_by(filter_in(lines, picks), ["region", "category"], "sales")


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest total sales, ties by product_id."""
    totals = agg.total_by(clean_lines(spark, tables_dir, "product_id", "sales"), ["product_id"], "sales")
    return agg.top_k(totals, "total_sales", k, tie="product_id").select("rank", "product_id", "total_sales")


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(spark, tables_dir, "order_date").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
    )


def distinct_values(spark: SparkSession, tables_dir: str, dimensions: Sequence[str] = SALES_DIMENSIONS) -> DataFrame:
    """Members of each dimension of the raw feed, one scan for all dimensions."""
    raw = raw_lines(spark, tables_dir)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    )
    return (
        raw.select(pairs.alias("p"))
        .select("p.dimension", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def order_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = clean_lines(spark, tables_dir, "order_date").select("row_id", "order_date")
    return calendar_features(lines, "order_date").select(
        "row_id", "order_date", "year", "month", "month_name", "iso_week", "weekday_name", "quarter", "season"
    )


# ---------------------------------------------------------------------------
# Spread and growth
# ---------------------------------------------------------------------------


def demand_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample std of each sub-category's monthly totals over its observed months."""
    return agg.volatility(clean_lines(spark, tables_dir, "sub_category", "sales"), "sub_category", "order_date", "sales")


def region_growth_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of each region's yearly totals, lowest first."""
    out = agg.growth_consistency(clean_lines(spark, tables_dir, "region", "sales"), "region", "year", "sales")
    return out.orderBy(F.col("yearly_total_std").asc_nulls_last(), "region")


def subcategory_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-to-last-year growth of each sub-category in percent."""
    return agg.growth_rate(clean_lines(spark, tables_dir, "sub_category", "sales"), "sub_category", "year", "sales")


def seasonality_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-year totals.  The lines are read once; the years come from the kept totals."""
    totals = clean_lines(spark, tables_dir, "sales").groupBy("month", "year").agg(F.sum(money("sales")).alias("sales")).persist()
    years = sorted(r[0] for r in totals.select("year").distinct().collect())
    return agg.seasonality_pivot(totals, "month", "year", "sales", years)


def demand_feature_table(lines: DataFrame, key: str) -> DataFrame:
    """Total, growth, volatility and mean line value per key, undefined values null.

    One shuffle reduces the lines to (key, month) totals; yearly totals,
    spread and line counts are derived from that small table, so a feed of
    any size costs one pass and the key's skew is absorbed by the partial
    aggregate.
    """
    monthly = lines.groupBy(key, F.trunc("order_date", "month").alias("_month")).agg(
        F.sum(nan_to_null("sales").cast("decimal(20,4)")).alias("_total"),
        F.count(nan_to_null("sales")).alias("_with_sales"),
    )
    monthly_d = monthly.withColumn("_total_d", F.coalesce(F.col("_total").cast("double"), F.lit(0.0)))
    per_key = monthly_d.groupBy(key).agg(
        F.coalesce(F.sum("_total").cast("double"), F.lit(0.0)).alias("total_sales"),
        F.stddev_samp("_total_d").alias("volatility"),
        safe_div(F.sum("_total").cast("double"), F.sum("_with_sales")).alias("avg_line_value"),
    )
    yearly = (
        monthly.groupBy(key, F.year("_month").alias("_year"))
        .agg(F.coalesce(F.sum("_total").cast("double"), F.lit(0.0)).alias("_ytotal"))
        .groupBy(key)
        .agg(
            F.min("_year").alias("_y0"),
            F.max("_year").alias("_y1"),
            F.min_by("_ytotal", "_year").alias("_t0"),
            F.max_by("_ytotal", "_year").alias("_t1"),
        )
        .select(
            key,
            F.when(
                (F.col("_y1") > F.col("_y0")) & (F.col("_t0") != 0),
                100.0 * (F.col("_t1") - F.col("_t0")) / F.col("_t0"),
            ).alias("growth_rate"),
        )
    )
    return per_key.join(yearly, key, "full").select(key, "total_sales", "growth_rate", "volatility", "avg_line_value")


DEMAND_FEATURES = ("total_sales", "growth_rate", "volatility", "avg_line_value")


def demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four demand features per sub-category, undefined values as 0."""
    return demand_feature_table(clean_lines(spark, tables_dir, "sub_category", "sales"), "sub_category").fillna(0.0, list(DEMAND_FEATURES))


def product_demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four demand features per product, undefined values as 0."""
    return demand_feature_table(clean_lines(spark, tables_dir, "product_id", "sales"), "product_id").fillna(0.0, list(DEMAND_FEATURES))


def customer_demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four demand features for every customer, undefined values as 0.

    The customer key has the longest tail of the feed (one row per customer),
    so this is the widest input a customer segmentation would read.
    """
    return demand_feature_table(clean_lines(spark, tables_dir, "customer_id", "sales"), "customer_id").fillna(
        0.0, list(DEMAND_FEATURES)
    )


def approx_line_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of line sales per sub-category.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and always returns observed values.
    """
    lines = clean_lines(spark, tables_dir, "sub_category", "sales").filter(F.col("sales").isNotNull())
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75, 0.9], accuracy)
    return lines.groupBy("sub_category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "sub_category", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])]
    )


def approx_monthly_orders(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct orders and customers per region and month."""
    lines = clean_lines(spark, tables_dir, "region", "order_id", "customer_id").withColumn("month_start", month_start("order_date"))
    out = lines.groupBy("region", "month_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("order_id", rsd).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
    )
    return out.select(
        "region",
        "month_start",
        "lines",
        F.least("orders", "lines").alias("orders"),
        F.least("customers", "lines").alias("customers"),
    )


# ---------------------------------------------------------------------------
# Weekly and monthly series
# ---------------------------------------------------------------------------


def weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.resample_weekly(clean_lines(spark, tables_dir, "sales"), "order_date", "sales")


def dimension_members(lines: DataFrame, dimensions: Sequence[str], include_all: bool = True) -> DataFrame:
    """Each line once per series it belongs to: ('all', 'all') and (dimension, member).

    The explode is narrow and runs before the partial aggregate, so all the
    series come out of a single scan.
    """
    tags = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("member"))] if include_all else []
    tags += [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in dimensions]
    return lines.withColumn("_tag", F.explode(F.array(*tags))).select("_tag.dimension", "_tag.member", "*").drop("_tag")


def monthly_series(
    lines: DataFrame, dimensions: Sequence[str] = ("category", "region"), include_all: bool = True, label: str = "end"
) -> DataFrame:
    """Dense monthly totals per (dimension, member) series.

    Lines are summed by month and all dimensions first, so only totals are copied
    once per dimension.
    """
    totals = lines.groupBy(month_start("order_date").alias("order_date"), *dimensions).agg(F.sum(money("sales")).alias("sales"))
    tagged = dimension_members(totals, dimensions, include_all)
    return series.resample_monthly(tagged, "order_date", "sales", ["dimension", "member"], label=label)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series overall and per category and region, empty months 0."""
    return monthly_series(clean_lines(spark, tables_dir, "category", "region", "sales"))


def subcategory_monthly(spark: SparkSession, tables_dir: str, label: str = "end") -> DataFrame:
    return series.resample_monthly(clean_lines(spark, tables_dir, "sub_category", "sales"), "order_date", "sales", ["sub_category"], label=label)


def monthly_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = subcategory_monthly(spark, tables_dir)
    return series.add_lags(ts, ["sub_category"], "month_end", "sales", (1, 2, 3))


def monthly_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = series.resample_monthly(clean_lines(spark, tables_dir, "sales"), "order_date", "sales")
    return series.difference(ts, [], "month_end", "sales")


def monthly_rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = subcategory_monthly(spark, tables_dir)
    ts = series.rolling_mean(ts, ["sub_category"], "month_end", "sales", 3, shift=0, out="mean_3")
    return series.rolling_mean(ts, ["sub_category"], "month_end", "sales", 3, shift=1, out="prev_mean_3")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.holdout_split(subcategory_monthly(spark, tables_dir), ["sub_category"], "month_end", 3)


def lag_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category forecasting frame with leak-free features, by month start."""
    ts = series.resample_monthly(clean_lines(spark, tables_dir, "category", "sales"), "order_date", "sales", ["category"], label="start")
    frame = series.lag_features(ts, ["category"], "month_start", "sales")
    return frame.select(
        "category", "month_start", "sales", "lag_1", "lag_2", "lag_3", "prev_mean_3", "month", "quarter"
    )


def seasonal_naive_backtest(spark: SparkSession, tables_dir: str, holdout: int = 3, season_length: int = 12) -> DataFrame:
    """Error of predicting each of the last months by the value a season earlier."""
    ts = subcategory_monthly(spark, tables_dir)
    keys = ["sub_category"]
    w = Window.partitionBy(*keys).orderBy("month_end")
    scored = (
        ts.withColumn("_pred", F.lag("sales", season_length).over(w))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        .withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("month_end").desc())))
        .filter((F.col("_n") >= season_length + holdout) & (F.col("_rn") <= holdout))
    )
    return forecast_errors(scored, keys, "sales", "_pred")


def forecast_errors(pred: DataFrame, keys: Sequence[str], actual: str, predicted: str) -> DataFrame:
    """MAE, RMSE and MAPE (percent, null when any actual is 0) per key."""
    e = F.col(actual) - F.col(predicted)
    return pred.groupBy(*keys).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(F.count_if(F.col(actual) == 0) == 0, 100.0 * F.avg(F.abs(e) / F.col(actual))).alias("mape"),
    )


def sales_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, seasonal and residual parts of the overall, category and region series."""
    ts = monthly_series(clean_lines(spark, tables_dir, "category", "region", "sales"))
    out = series.decompose(ts, ["dimension", "member"], "month_end", "sales", 12)
    return out.select("dimension", "member", "month_end", "sales", "trend", "seasonal", "residual")


# ---------------------------------------------------------------------------
# Rolling z-score anomalies
# ---------------------------------------------------------------------------


def region_weekly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals per region with a trailing 8-week z-score and a flag at |z| > 2."""
    weekly = series.resample_weekly(clean_lines(spark, tables_dir, "region", "sales"), "order_date", "sales", ["region"])
    return series.rolling_zscore(weekly, ["region"], "week", "sales", n=8, threshold=2.0)


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks analysed, weeks flagged and the most extreme flagged week per region."""
    flags = region_weekly_anomalies(spark, tables_dir)
    flagged = F.when(F.col("is_anomaly"), F.struct(F.abs("zscore").alias("a"), (-F.datediff("week", F.lit("1970-01-01"))).alias("t")))
    return flags.groupBy("region").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if("is_anomaly").alias("anomalies"),
        (100.0 * F.count_if("is_anomaly") / F.count(F.lit(1))).alias("anomaly_pct"),
        F.max_by(F.when(F.col("is_anomaly"), F.col("week")), flagged).alias("top_week"),
        F.max_by(F.when(F.col("is_anomaly"), F.col("zscore")), flagged).alias("top_zscore"),
    )


def product_weekly_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 8-week z-score for every product's weekly series."""
    weekly = series.resample_weekly(clean_lines(spark, tables_dir, "product_id", "sales"), "order_date", "sales", ["product_id"])
    return series.rolling_zscore(weekly, ["product_id"], "week", "sales", n=8, threshold=2.0)
