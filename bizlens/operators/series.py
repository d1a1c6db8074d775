"""Regular time series as long tables: ``(keys..., period, value)``.

Every operator takes ``keys`` (possibly empty for a single series) and works
on all series in one job.  Windows are always partitioned by the series keys
and run on aggregated series, whose length is bounded by the calendar, never
by the number of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import month_start, week_ending
from bizlens.functions.numeric import money_sum


def _window(keys: Sequence[str], period: str) -> Window:
    return Window.partitionBy(*keys).orderBy(period) if keys else Window.orderBy(period)


def _dense(totals: DataFrame, keys: Sequence[str], period: str, step: str, value: str) -> DataFrame:
    """Fill the gaps of each series between its own first and last period with 0.

    Each observed period emits itself plus the empty periods up to the next
    observed one (a ``lead`` over the series and an ``explode``), so the
    series is densified in one pass with no spine join.
    """
    back = F.expr(f"interval {step}")
    with_next = totals.withColumn("_next", F.lead(period).over(_window(keys, period)))
    upto = F.when(F.col("_next").isNull(), F.col(period)).otherwise(F.col("_next") - back)
    filled = with_next.select(*keys, period, value, F.explode(F.sequence(F.col(period), upto, back)).alias("_p"))
    return filled.select(
        *keys,
        F.col("_p").alias(period),
        F.when(F.col("_p") == F.col(period), F.coalesce(F.col(value), F.lit(0.0))).otherwise(F.lit(0.0)).alias(value),
    )


def resample_weekly(
    df: DataFrame,
    date_col: str,
    value_col: str,
    keys: Sequence[str] = (),
    out_period: str = "week",
    out_value: str = "sales",
) -> DataFrame:
    """Monday-to-Sunday totals labelled by the Sunday; empty weeks are 0.

    The partial aggregate runs before the shuffle, so only one row per
    (key, week, partition) crosses the network.
    """
    totals = df.groupBy(*keys, week_ending(date_col).alias(out_period)).agg(
        money_sum(value_col).alias(out_value)
    )
    return _dense(totals, keys, out_period, "7 days", out_value).select(*keys, out_period, out_value)


def resample_monthly(
    df: DataFrame,
    date_col: str,
    value_col: str,
    keys: Sequence[str] = (),
    label: str = "end",
    out_period: str | None = None,
    out_value: str = "sales",
) -> DataFrame:
    """Monthly totals labelled by month end (``label="end"``) or start; empty months are 0.

    The spine steps over month starts and applies ``last_day`` last, so a
    series never drifts from 29 February to 29 March.
    """
    out_period = out_period or ("month_end" if label == "end" else "month_start")
    totals = df.groupBy(*keys, month_start(date_col).alias(out_period)).agg(
        money_sum(value_col).alias(out_value)
    )
    dense = _dense(totals, keys, out_period, "1 month", out_value)
    if label == "end":
        dense = dense.withColumn(out_period, F.last_day(out_period))
    return dense.select(*keys, out_period, out_value)


def add_lags(
    ts: DataFrame, keys: Sequence[str], period: str, value: str, lags: Sequence[int] = (1, 2, 3), prefix: str = "lag_"
) -> DataFrame:
    """Values of the series ``k`` rows earlier, null where no such row exists."""
    w = _window(keys, period)
    return ts.withColumns({f"{prefix}{k}": F.lag(value, k).over(w) for k in lags})


def difference(ts: DataFrame, keys: Sequence[str], period: str, value: str, out: str = "diff") -> DataFrame:
    """First difference; the first row of each series is dropped."""
    w = _window(keys, period)
    return ts.withColumn(out, F.col(value) - F.lag(value, 1).over(w)).filter(F.col(out).isNotNull())


def _framed(agg: Column, keys: Sequence[str], period: str, start: int, end: int, value: str, n: int) -> Column:
    frame = _window(keys, period).rowsBetween(start, end)
    return F.when(F.count(value).over(frame) == n, agg.over(frame))


def rolling_mean(
    ts: DataFrame, keys: Sequence[str], period: str, value: str, n: int, shift: int = 0, out: str | None = None
) -> DataFrame:
    """Trailing mean of ``n`` rows ending ``shift`` rows back; null until ``n`` values exist.

    ``shift=0`` includes the current row, ``shift=1`` uses only earlier rows.
    """
    out = out or (f"mean_{n}" if shift == 0 else f"prev_mean_{n}")
    return ts.withColumn(out, _framed(F.avg(value), keys, period, 1 - n - shift, -shift, value, n))


def rolling_zscore(
    ts: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    n: int = 8,
    threshold: float = 2.0,
    out_score: str = "zscore",
    out_flag: str = "is_anomaly",
) -> DataFrame:
    """``(x - mean) / std`` over a window of ``n`` rows including ``x``.

    The score is null until ``n`` values exist or when the window is flat; a
    null score is never flagged.  Because the window holds the point itself,
    ``|z|`` cannot exceed ``(n - 1) / sqrt(n)``.
    """
    frame = _window(keys, period).rowsBetween(1 - n, 0)
    mean = F.avg(value).over(frame)
    std = F.stddev_samp(value).over(frame)
    full = F.count(value).over(frame) == n
    z = F.when(full & (std != 0), (F.col(value) - mean) / std)
    return ts.withColumn(out_score, z).withColumn(
        out_flag, F.coalesce(F.abs(F.col(out_score)) > threshold, F.lit(False))
    )


def holdout_split(ts: DataFrame, keys: Sequence[str], period: str, n: int = 3, out: str = "split") -> DataFrame:
    """The last ``n`` periods of each series are 'test', the rest 'train'."""
    w = Window.partitionBy(*keys).orderBy(F.col(period).desc()) if keys else Window.orderBy(F.col(period).desc())
    return ts.withColumn(out, F.when(F.row_number().over(w) <= n, "test").otherwise("train"))


def lag_features(
    ts: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    lags: int = 3,
    mean_window: int = 3,
    inclusive_mean: bool = False,
    calendar: bool = True,
) -> DataFrame:
    """Forecasting frame: lags 1..``lags``, a trailing mean, month and quarter.

    By default the mean covers the ``mean_window`` months before the current
    one, so the target never leaks into its own features; ``inclusive_mean``
    includes the current month instead.  Rows lacking any feature are dropped.
    """
    out = add_lags(ts, keys, period, value, range(1, lags + 1))
    if inclusive_mean:
        out = rolling_mean(out, keys, period, value, mean_window, shift=0, out=f"mean_{mean_window}")
        mean_col = f"mean_{mean_window}"
    else:
        out = rolling_mean(out, keys, period, value, mean_window, shift=1, out=f"prev_mean_{mean_window}")
        mean_col = f"prev_mean_{mean_window}"
    if calendar:
        out = out.withColumns({"month": F.month(period), "quarter": F.quarter(period)})
    needed = [f"lag_{k}" for k in range(1, lags + 1)] + [mean_col]
    return out.dropna(subset=needed)


def future_periods(ts: DataFrame, keys: Sequence[str], period: str, horizon: int = 3, label: str = "end") -> DataFrame:
    """The next ``horizon`` month labels after each series' last period."""
    last = ts.groupBy(*keys).agg(F.max(period).alias("_last"))
    steps = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    nxt = F.add_months(F.trunc("_last", "month"), F.col("step"))
    return steps.select(*keys, "step", (F.last_day(nxt) if label == "end" else nxt).alias(period))


def decompose(
    ts: DataFrame, keys: Sequence[str], period: str, value: str, season_length: int = 12
) -> DataFrame:
    """Additive decomposition into trend, seasonal and residual parts.

    Trend is the centred moving average of ``season_length + 1`` points with
    half weights at both ends (null for the first and last half-season).
    Seasonal is the mean detrended value per position modulo the season,
    shifted to sum to zero.  Series shorter than two seasons get no rows.
    """
    half = season_length // 2
    w = _window(keys, period)
    inner = w.rowsBetween(-(half - 1), half - 1)
    full = w.rowsBetween(-half, half)
    n_all = Window.partitionBy(*keys) if keys else Window.partitionBy()
    trend = F.when(
        F.count(value).over(full) == 2 * half + 1,
        (F.sum(value).over(inner) + 0.5 * (F.lag(value, half).over(w) + F.lead(value, half).over(w)))
        / season_length,
    )
    base = (
        ts.withColumn("_n", F.count(value).over(n_all))
        .filter(F.col("_n") >= 2 * season_length)
        .withColumn("_pos", (F.row_number().over(w) - 1) % season_length)
        .withColumn("trend", trend)
    )
    by_pos = base.groupBy(*keys, "_pos").agg(F.avg(F.col(value) - F.col("trend")).alias("_avg"))
    centred = by_pos.withColumn(
        "seasonal", F.col("_avg") - F.avg("_avg").over(Window.partitionBy(*keys) if keys else Window.partitionBy())
    ).drop("_avg")
    out = base.join(centred, [*keys, "_pos"], "left")
    return out.withColumn("residual", F.col(value) - F.col("trend") - F.col("seasonal")).drop("_n", "_pos")
