"""Keyed aggregates.  All run as Spark's partial-then-final aggregation, so
only one row per key and partition is shuffled however large the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import days_between
from bizlens.functions.numeric import money_sum, nan_to_null, safe_div


def total_by(df: DataFrame, keys: Sequence[str], value: str, out: str = "total_sales", lines: str | None = None) -> DataFrame:
    """Exact money total per key; a key whose values are all null sums to 0."""
    aggs = [money_sum(value).alias(out)]
    if lines:
        aggs.append(F.count(F.lit(1)).alias(lines))
    return df.groupBy(*keys).agg(*aggs)


def mean_by(df: DataFrame, keys: Sequence[str], value: str, out: str = "avg_value") -> DataFrame:
    """Mean of non-null, non-NaN values per key (null when there are none)."""
    x = nan_to_null(value)
    return df.groupBy(*keys).agg(
        safe_div(F.sum(x.cast("decimal(20,4)")).cast("double"), F.count(x)).alias(out)
    )


def event_rate(df: DataFrame, col: str, positive) -> DataFrame:
    """Percentage of all rows whose ``col`` equals ``positive``."""
    return df.agg((100.0 * F.count_if(F.col(col) == F.lit(positive)) / F.count(F.lit(1))).alias("rate_pct"))


def rate_by_group(df: DataFrame, by: str, label: str, positive="Yes", negative="No") -> DataFrame:
    """Rows, positives and ``100 * positives / rows`` per group, over labelled rows."""
    labelled = df.filter(F.col(label).isin(positive, negative))
    return labelled.groupBy(by).agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col(label) == positive).alias("leavers"),
    ).withColumn("attrition_pct", 100.0 * F.col("leavers") / F.col("employees"))


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, names: Sequence[str] | None = None) -> DataFrame:
    """Two-way counts with the column values given up front; empty cells are 0."""
    names = list(names or [str(v) for v in values])
    return df.groupBy(row).agg(
        *[F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    )


def shipping_time(df: DataFrame, order_date: str, ship_date: str, by: str) -> DataFrame:
    """Mean whole days from order to shipment, overall and per ``by``, in one pass.

    ``rollup`` computes both levels from the same partial aggregates; lines
    without a ship date are skipped and negative durations are kept.
    """
    days = df.select(by, days_between(order_date, ship_date).alias("_days")).filter(F.col("_days").isNotNull())
    rolled = days.rollup(by).agg(
        F.avg("_days").alias("mean_days"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping(by).alias("_g"),
    )
    return rolled.select(
        F.when(F.col("_g") == 1, "overall").otherwise(by).alias("scope"),
        F.when(F.col("_g") == 0, F.col(by)).alias(by),
        "mean_days",
        "lines",
    )


def _period_totals(df: DataFrame, key: str, period_col, value: str) -> DataFrame:
    return df.groupBy(key, period_col.alias("_period")).agg(money_sum(value).alias("_total"))


def volatility(df: DataFrame, key: str, date_col: str, value: str) -> DataFrame:
    """Sample std of monthly totals over the months a key actually has rows.

    Months without rows are not filled in, unlike the dense resamplers.
    """
    monthly = _period_totals(df, key, F.trunc(date_col, "month"), value)
    return monthly.groupBy(key).agg(
        F.count(F.lit(1)).alias("months"),
        F.stddev_samp("_total").alias("volatility"),
    )


def growth_consistency(df: DataFrame, key: str, year_col: str, value: str) -> DataFrame:
    """Sample std of yearly totals (levels, not growth rates) per key."""
    yearly = _period_totals(df, key, F.col(year_col), value)
    return yearly.groupBy(key).agg(
        F.count(F.lit(1)).alias("years"),
        F.stddev_samp("_total").alias("yearly_total_std"),
    )


def growth_rate(df: DataFrame, key: str, year_col: str, value: str) -> DataFrame:
    """``100 * (last year total - first year total) / first year total`` per key.

    First and last years are those with rows; null with a single year or a
    zero first-year total.
    """
    yearly = _period_totals(df, key, F.col(year_col), value)
    first_last = yearly.groupBy(key).agg(
        F.min("_period").alias("first_year"),
        F.max("_period").alias("last_year"),
        F.min_by("_total", "_period").alias("first_total"),
        F.max_by("_total", "_period").alias("last_total"),
    )
    return first_last.withColumn(
        "growth_rate",
        F.when(
            (F.col("last_year") > F.col("first_year")) & (F.col("first_total") != 0),
            100.0 * (F.col("last_total") - F.col("first_total")) / F.col("first_total"),
        ),
    )


def seasonality_pivot(df: DataFrame, month_col: str, year_col: str, value: str, years: Sequence[int]) -> DataFrame:
    """Month-by-year matrix of totals; cells without rows are null.

    The year list is passed in (from a bounded distinct query), so the pivot
    needs no extra pass and the output schema is explicit.
    """
    cells = df.groupBy(month_col, year_col).agg(F.sum(nan_to_null(value).cast("decimal(20,4)")).alias("_t"))
    cells = cells.withColumn("_t", F.coalesce(F.col("_t").cast("double"), F.lit(0.0)))
    wide = cells.groupBy(month_col).pivot(year_col, list(years)).agg(F.first("_t"))
    return wide.select(month_col, *[F.col(str(y)).cast("double").alias(str(y)) for y in years])


def sales_kpis(df: DataFrame, value: str = "sales", order_id: str | None = "order_id", profit: str | None = "profit") -> DataFrame:
    """Total sales, distinct orders, sales per order and total profit in one row.

    Without an order-id column every row counts as an order; without a profit
    column profit is null.
    """
    orders = F.count_distinct(order_id) if order_id and order_id in df.columns else F.count(F.lit(1))
    prof = money_sum(profit) if profit and profit in df.columns else F.lit(None).cast("double")
    out = df.agg(money_sum(value).alias("total_sales"), orders.alias("orders"), prof.alias("total_profit"))
    return out.select(
        "total_sales",
        "orders",
        F.coalesce(safe_div("total_sales", "orders"), F.lit(0.0)).alias("sales_per_order"),
        "total_profit",
    )


def top_k(df: DataFrame, order_col: str, k: int, tie: str, rank: str = "rank") -> DataFrame:
    """The ``k`` highest rows by ``order_col``, ties broken by ``tie``, ranked from 1.

    Spark plans the ordered limit as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition.
    """
    top = df.orderBy(F.col(order_col).desc_nulls_last(), F.col(tie).asc()).limit(k)
    w = Window.orderBy(F.col(order_col).desc_nulls_last(), F.col(tie).asc())
    return top.withColumn(rank, F.row_number().over(w))


def rank_by_probability(df: DataFrame, group: str, probability: str, tie: str, out: str, parts: int = 4096) -> DataFrame:
    """Rank from 1 within ``group``, highest probability first, ties to the smaller ``tie``.

    Each group is ranked in parts of the probability's range, which start after the
    rows of the parts before, so one large group does not end up in one task.
    """
    df = df.withColumn("_part", F.floor((1 - F.col(probability)) * parts))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, "_part").count().select(
        F.col(group).alias("_group"), F.col("_part").alias("_p"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(F.col(probability).desc(), tie))
    ranked = df.withColumn("_within", within).join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p")))
    return ranked.withColumn(out, (F.col("_start") + F.col("_within")).cast("int")).drop("_part", "_within", "_group", "_p", "_start")
