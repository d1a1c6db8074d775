"""Forecasting, stationarity and anomaly jobs over monthly and weekly sales series.

The lines are reduced to series by Spark (one shuffle), then every series is
fitted in parallel by a grouped Arrow function.  Forecast rows always carry
the period they forecast.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators import anomalies, forecasting, reports, series
from bizlens.plans.sales import clean_lines, monthly_series

log = logging.getLogger(__name__)

SERIES_KEYS = ["dimension", "member"]
# Boosting presets: the dashboard's (lags and previous-3 mean) and the per-segment one
# (adds month and quarter, deeper trees, fewer rounds).
DASHBOARD = {"rounds": 300, "depth": 3, "rate": 0.05, "calendar": False}
SEGMENT = {"rounds": 100, "depth": 6, "rate": 0.05, "calendar": True}


def total_monthly(spark: SparkSession, tables_dir: str, label: str = "end") -> DataFrame:
    """The overall monthly series as (dimension='all', member='all', period, sales)."""
    return monthly_series(clean_lines(spark, tables_dir, "sales"), dimensions=(), include_all=True, label=label)


def adf_stationarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ADF test on levels and first differences of the overall, category and region series."""
    ts = monthly_series(clean_lines(spark, tables_dir, "category", "region", "sales"))
    return forecasting.adf_series(ts, SERIES_KEYS, "month_end", "sales")


# ---------------------------------------------------------------------------
# Seasonal ARIMA and changepoint-trend models of all sales, every region and sub-category
# ---------------------------------------------------------------------------


def demand_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales of the whole feed, every region and every sub-category, each over the whole calendar."""
    lines = clean_lines(spark, tables_dir, "region", "sub_category", "sales")
    ts = monthly_series(lines, dimensions=("region", "sub_category"), include_all=True).persist()
    first, last = ts.agg(F.min("month_end"), F.max("month_end")).first()
    # Zero sales in the first and last month stretch every series to the whole calendar.
    ends = ts.select(*SERIES_KEYS).distinct().select(*SERIES_KEYS, F.explode(F.array(F.lit(first), F.lit(last))).alias("month_end"), F.lit(0.0).alias("sales"))
    return series.resample_monthly(ts.unionByName(ends), "month_end", "sales", SERIES_KEYS).persist()


def _with_errors(rows: DataFrame, keys, actual="actual", predicted="forecast") -> DataFrame:
    errs = forecasting.error_summary(rows, keys, actual, predicted)
    return rows.join(errs, keys, "left")


def sarima_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SARIMA (1,0,1)(1,1,1,12) of every series, fitted without its last 3 months and scored on them."""
    out = forecasting.sarima_series(demand_series(spark, tables_dir), SERIES_KEYS, "month_end", "sales")
    return _with_errors(out.filter(F.col("kind") == "backtest").drop("kind", "lower", "upper"), SERIES_KEYS)


def sarima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three months after the last for every series, from SARIMA, with 95% intervals judged by its past forecasts."""
    ts = demand_series(spark, tables_dir)
    ahead = next_months(ts, SERIES_KEYS, models=["sarima"])
    out = forecasting.calibrated_intervals(ahead, rolling_backtest(ts, SERIES_KEYS, models=["sarima"]), SERIES_KEYS, 0.95)
    return out.select(*SERIES_KEYS, "step", F.col("month_end").alias("period"), "forecast", "lower", "upper")


def trend_seasonal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changepoint trend + yearly seasonality of every series: the last three months, scored, and the next three.

    The 80% intervals are judged by past forecasts; those of the last three months
    only by what was known before them.
    """
    ts = demand_series(spark, tables_dir)
    past = rolling_backtest(ts, SERIES_KEYS, models=["trend_seasonal"]).persist()
    latest = past.agg(F.max("cutoff").alias("latest"))
    dated = past.join(F.broadcast(latest))  # one row
    scored = dated.where("cutoff = latest").select(*SERIES_KEYS, "step", "month_end", "actual", "forecast")
    ahead = next_months(ts, SERIES_KEYS, models=["trend_seasonal"]).withColumn("actual", F.lit(None).cast("double"))
    bounded = lambda rows, known, kind: forecasting.calibrated_intervals(rows, known, SERIES_KEYS, 0.8).select(
        *SERIES_KEYS, F.lit(kind).alias("kind"), F.col("month_end").alias("period"), "actual",
        F.col("forecast").alias("yhat"), F.col("lower").alias("yhat_lower"), F.col("upper").alias("yhat_upper"),
    )
    rows = bounded(scored, dated.where("month_end <= latest"), "backtest").unionByName(bounded(ahead, past, "forecast"))
    return rows.join(forecasting.error_summary(scored, SERIES_KEYS, "actual", "forecast"), SERIES_KEYS, "left")


def forecast_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend and yearly parts of every series' changepoint-trend model for each month and the horizon."""
    out = forecasting.trend_seasonal_series(demand_series(spark, tables_dir), SERIES_KEYS, "month_end", "sales", holdout=0)
    return out.select(*SERIES_KEYS, F.col("month_end").alias("period"), "kind", "actual", "yhat", "trend", "yearly")


# ---------------------------------------------------------------------------
# Boosted trees
# ---------------------------------------------------------------------------


def boosted_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month recursive forecast of total monthly sales (300 rounds, depth 3, rate 0.05)."""
    fc = forecasting.boosted_series_forecast(total_monthly(spark, tables_dir), SERIES_KEYS, "month_end", "sales", 3, **DASHBOARD)
    return fc.select("step", F.col("month_end").alias("period"), "forecast")


def boosted_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step-ahead holdout scores for total sales and every sub-category."""
    lines = clean_lines(spark, tables_dir, "sub_category", "sales")
    ts = monthly_series(lines, dimensions=("sub_category",), include_all=True)
    ts = ts.withColumn("series", F.when(F.col("dimension") == "all", F.lit("all")).otherwise(F.col("member")))
    bt = forecasting.boosted_series_backtest(ts.select("series", "month_end", "sales"), ["series"], "month_end", "sales", 3, **DASHBOARD)
    errs = forecasting.error_summary(bt, ["series"])
    return bt.join(errs, "series").select("series", F.col("month_end").alias("period"), "actual", "predicted", "mae", "rmse", "mape")


def segment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three months for every category and region from its full monthly history."""
    ts = monthly_series(clean_lines(spark, tables_dir, "category", "region", "sales"), dimensions=("category", "region"), include_all=False)
    fc = forecasting.boosted_series_forecast(ts, SERIES_KEYS, "month_end", "sales", 3, **SEGMENT)
    return fc.select("dimension", "member", "step", F.col("month_end").alias("period"), "forecast")


def history_with_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: monthly actuals followed by the three forecast months."""
    ts = monthly_series(clean_lines(spark, tables_dir, "category", "sales"), dimensions=("category",), include_all=False)
    fc = forecasting.boosted_series_forecast(ts, SERIES_KEYS, "month_end", "sales", 3, **SEGMENT)
    out = reports.history_with_forecast(ts, fc, ["member"], "month_end", "sales", "forecast")
    return out.select(F.col("member").alias("category"), "period", "kind", "value")


def forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category forecasts side by side: one row per month, one column per category."""
    fc = segment_forecast(spark, tables_dir).filter(F.col("dimension") == "category")
    # Every category has its column, also one whose history is too short to forecast.
    lines = clean_lines(spark, tables_dir, "category").filter(F.col("category").isNotNull())
    members = sorted(r[0] for r in lines.select("category").distinct().collect())
    return reports.forecast_pivot(fc, "member", "period", "forecast", members)


def forecast_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 3 minus step 1 forecast per member, and the strongest member per dimension."""
    return reports.forecast_growth(segment_forecast(spark, tables_dir), ["dimension"], "member")


def forecast_explorer(spark: SparkSession, tables_dir: str, dimension: str = "category", horizon: int = 3) -> DataFrame:
    """History, forecast and holdout errors for every member of a dimension; short series get a status."""
    if dimension not in ("category", "region", "sub_category"):
        raise ValueError(f"unknown dimension {dimension!r}")
    if not 1 <= horizon <= 3:
        raise ValueError("horizon must be 1 to 3")
    ts = monthly_series(clean_lines(spark, tables_dir, dimension, "sales"), dimensions=(dimension,), include_all=False, label="start").persist()
    lengths = ts.groupBy("member").agg(F.count(F.lit(1)).alias("_n"))
    fc = forecasting.boosted_series_forecast(ts, SERIES_KEYS, "month_start", "sales", horizon, label="start", **DASHBOARD)
    bt = forecasting.boosted_series_backtest(ts, SERIES_KEYS, "month_start", "sales", 3, **DASHBOARD)
    errs = forecasting.error_summary(bt, ["member"]).select("member", "mae", "rmse")
    actual = ts.select("member", F.lit("Actual").alias("kind"), F.col("month_start").alias("period"), F.col("sales").alias("value"))
    forecast = fc.select("member", F.lit("Forecast").alias("kind"), F.col("month_start").alias("period"), F.col("forecast").alias("value"))
    long_enough = lengths.filter(F.col("_n") >= 15).select("member")
    ok = (
        actual.join(long_enough, "member")
        .unionByName(forecast)
        .join(errs, "member", "left")
        .withColumn("status", F.lit("ok"))
    )
    short = lengths.filter(F.col("_n") < 15).select(
        "member",
        F.lit("Status").alias("kind"),
        F.lit(None).cast("date").alias("period"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("mae"),
        F.lit(None).cast("double").alias("rmse"),
        F.lit("too short").alias("status"),
    )
    return ok.unionByName(short)


#: Forecast models by name; of equally good ones the first is preferred.
FORECASTERS = ("sarima", "trend_seasonal", "boosted_trees")


def compare_models(ts: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Each series' holdout errors and next three forecasts under SARIMA, changepoint trend and boosted trees.

    All three are scored multi-step on the last three months, from models fitted
    without those, and refitted on the whole series for the forecasts.
    """
    sar = forecasting.sarima_series(ts, keys, "month_end", "sales").persist()
    sar_bt = sar.filter(F.col("kind") == "backtest").select(*keys, "month_end", "actual", F.col("forecast").alias("predicted"))
    sar_fc = sar.filter(F.col("kind") == "forecast").select(*keys, "step", "forecast")
    trend = forecasting.trend_seasonal_series(ts, keys, "month_end", "sales").persist()
    tr_bt = trend.filter(F.col("kind") == "backtest").select(*keys, "month_end", "actual", F.col("yhat").alias("predicted"))
    step = F.row_number().over(Window.partitionBy(*keys).orderBy("month_end"))
    tr_fc = trend.filter(F.col("kind") == "forecast").select(*keys, step.alias("step"), F.col("yhat").alias("forecast"))
    split = series.holdout_split(ts, keys, "month_end", 3)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").select(*keys, "month_end", F.col("sales").alias("actual"))
    gb_multi = forecasting.boosted_series_forecast(train, keys, "month_end", "sales", 3, min_periods=12, **DASHBOARD)
    gb_bt = gb_multi.join(test, [*keys, "month_end"]).select(*keys, "month_end", "actual", F.col("forecast").alias("predicted"))
    gb_fc = forecasting.boosted_series_forecast(ts, keys, "month_end", "sales", 3, **DASHBOARD).select(*keys, "step", "forecast")
    named = lambda parts: reduce(
        DataFrame.unionByName, [part.withColumn("model", F.lit(name)) for name, part in zip(FORECASTERS, parts, strict=True)]
    )
    return forecasting.error_summary(named([sar_bt, tr_bt, gb_bt]), [*keys, "model"]), named([sar_fc, tr_fc, gb_fc])


def sales_forecast_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of three models on the last three months, and each one's next three forecasts."""
    errors, forecasts = compare_models(total_monthly(spark, tables_dir).persist(), SERIES_KEYS)
    wide = forecasts.groupBy("model").pivot("step", [1, 2, 3]).agg(F.first("forecast"))
    wide = wide.select("model", *[F.col(str(s)).alias(f"forecast_{s}") for s in (1, 2, 3)])
    return errors.drop(*SERIES_KEYS).join(wide, "model", "left")


def next_months(ts: DataFrame, keys: Sequence[str], horizon: int = 3, models: Sequence[str] = FORECASTERS) -> DataFrame:
    """The next ``horizon`` months of every series under each model, with the model's own interval if it has one."""
    step = F.row_number().over(Window.partitionBy(*keys).orderBy("month_end")).alias("step")
    no_bound = F.lit(None).cast("double")
    forecasts = {
        "sarima": lambda: forecasting.sarima_series(ts, keys, "month_end", "sales", holdout=0, horizon=horizon)
        .select(*keys, "month_end", "step", "forecast", "lower", "upper"),
        "trend_seasonal": lambda: forecasting.trend_seasonal_series(ts, keys, "month_end", "sales", holdout=0, horizon=horizon)
        .where("kind = 'forecast'")
        .select(*keys, "month_end", step, F.col("yhat").alias("forecast"), F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper")),
        "boosted_trees": lambda: forecasting.boosted_series_forecast(ts, keys, "month_end", "sales", horizon, min_periods=12, **DASHBOARD)
        .select(*keys, "month_end", "step", "forecast", no_bound.alias("lower"), no_bound.alias("upper")),
    }
    return reduce(DataFrame.unionByName, [forecasts[model]().withColumn("model", F.lit(model)) for model in models])


def rolling_backtest(
    ts: DataFrame, keys: Sequence[str], least_months: int = 36, horizon: int = 3, models: Sequence[str] = FORECASTERS
) -> DataFrame:
    """Forecasters' errors at every past month end with ``least_months`` up to it and ``horizon`` after it.

    ``ts`` has the monthly series (keys, month_end, sales).  Each series is fitted once
    for each cutoff, on the months up to it alone; all fits are spread over the tasks.
    """
    calendar = Window.partitionBy(*keys).orderBy("month_end")
    numbered = ts.withColumn("_n", F.row_number().over(calendar)).withColumn("_months", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    cutoffs = numbered.where((F.col("_n") >= least_months) & (F.col("_n") <= F.col("_months") - horizon)).select(*keys, F.col("month_end").alias("cutoff"))
    known = ts.join(cutoffs, list(keys)).where("month_end <= cutoff").select(*keys, "cutoff", "month_end", "sales").persist()
    actual = ts.select(*keys, "month_end", F.col("sales").alias("actual"), F.lag("sales", 12).over(calendar).alias("naive"))
    return next_months(known, [*keys, "cutoff"], horizon, models).join(actual, [*keys, "month_end"])


def rolling_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts made at many past month ends, for all sales and every region and sub-category, beside what came."""
    return rolling_backtest(demand_series(spark, tables_dir), SERIES_KEYS).select(
        *SERIES_KEYS, "model", "cutoff", "step", F.col("month_end").alias("period"), "actual", "forecast", "naive", "lower", "upper"
    )


def coherent_demand_forecast(spark: SparkSession, tables_dir: str, least_months: int = 36) -> DataFrame:
    """Three months of sales for every region and sub-category, with totals that agree.

    Each (region, sub_category) cell is forecast by the model that did best on its
    own last three months, over the calendar of all lines.  Regions, sub-categories
    and the total are sums over the cells.  A feed of fewer than ``least_months``
    months gives no rows.
    """
    cell = ["region", "sub_category"]
    totals = series.resample_monthly(clean_lines(spark, tables_dir, *cell, "sales"), "order_date", "sales", cell, label="start").persist()
    first, last = totals.agg(F.min("month_start"), F.max("month_start")).first()
    months = 0 if last is None else 12 * (last.year - first.year) + last.month - first.month + 1
    # Zero sales in the first and last month stretch every cell to the whole calendar.
    ends = totals.select(*cell).distinct().select(*cell, F.explode(F.array(F.lit(first), F.lit(last))).alias("month_start"), F.lit(0.0).alias("sales"))
    ts = series.resample_monthly(totals.unionByName(ends), "month_start", "sales", cell).where(F.lit(months >= least_months)).persist()
    errors, forecasts = compare_models(ts, cell)
    order = F.array_position(F.array(*map(F.lit, FORECASTERS)), F.col("model"))
    rank = F.struct(F.coalesce("rmse", F.lit(float("inf"))), order)
    best = errors.groupBy(*cell).agg(F.min_by("model", rank).alias("model"))
    cells = forecasts.join(best, [*cell, "model"])
    levels = [("cell", *map(F.col, cell), F.col("model"))]
    levels += [("region", F.col("region"), None, None), ("sub_category", None, F.col("sub_category"), None), ("total", None, None, None)]
    text = lambda column: F.lit(None).cast("string") if column is None else column
    member = [F.struct(F.lit(n).alias("level"), text(r).alias("region"), text(s).alias("sub_category"), text(m).alias("model")) for n, r, s, m in levels]
    return (
        cells.select(F.explode(F.array(*member)).alias("at"), "step", "forecast")
        .groupBy("at.level", "at.region", "at.sub_category", "step", "at.model")
        .agg(F.sum("forecast").alias("forecast"))
        .select("level", "region", "sub_category", "step", F.last_day(F.add_months(F.lit(last), F.col("step"))).alias("period"), "forecast", "model")
    )


# ---------------------------------------------------------------------------
# Isolation-forest anomalies on weekly sales
# ---------------------------------------------------------------------------


def isolation_forest_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5% most isolated weekly totals in each region."""
    weekly = series.resample_weekly(clean_lines(spark, tables_dir, "region", "sales"), "order_date", "sales", ["region"])
    return anomalies.isolation_forest(weekly, ["region"], "week", "sales", contamination=0.05)


def weekly_anomaly_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall weekly totals with isolation-forest flags; logs weeks analysed and flagged."""
    weekly = series.resample_weekly(clean_lines(spark, tables_dir, "sales"), "order_date", "sales")
    flags = anomalies.isolation_forest(weekly, [], "week", "sales", contamination=0.05).persist()
    counts = anomalies.anomaly_counts(flags, []).first()
    log.info("weekly_anomaly_page: %s anomalies in %s weeks", counts["anomalies"], counts["periods"])
    return flags


def compare_anomaly_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals with the z-score and the isolation-forest flags, and each method's count."""
    weekly = series.resample_weekly(clean_lines(spark, tables_dir, "sales"), "order_date", "sales").persist()
    z = series.rolling_zscore(weekly, [], "week", "sales", n=8, threshold=2.0, out_flag="zscore_flag")
    forest = anomalies.isolation_forest(weekly, [], "week", "sales", contamination=0.05)
    both = z.join(forest.select("week", F.col("is_anomaly").alias("forest_flag")), "week")
    everything = Window.partitionBy()
    return both.select(
        "week",
        "sales",
        "zscore_flag",
        "forest_flag",
        F.count_if("zscore_flag").over(everything).alias("zscore_count"),
        F.count_if("forest_flag").over(everything).alias("forest_count"),
    )
