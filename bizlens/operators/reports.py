"""Report-shaping operators: ordering reports and laying out forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, cols: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Order a report; nulls go last in both directions."""
    flags = [ascending] * len(cols) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(cols, flags)])


def history_with_forecast(history: DataFrame, forecast: DataFrame, keys: Sequence[str], period: str, value: str, forecast_value: str) -> DataFrame:
    """Actual rows followed by forecast rows, tagged by kind, in one long table."""
    actual = history.select(*keys, F.col(period).alias("period"), F.lit("Actual").alias("kind"), F.col(value).alias("value"))
    fc = forecast.select(*keys, F.col(period).alias("period"), F.lit("Forecast").alias("kind"), F.col(forecast_value).alias("value"))
    return actual.unionByName(fc)


def column_label(member: str) -> str:
    """Column-name form of a member: lower case, spaces as underscores."""
    return "_".join(member.lower().split(" "))


def forecast_pivot(forecast: DataFrame, member: str, period: str, value: str, members: Sequence[str]) -> DataFrame:
    """One row per period and one column per member (members passed in, a bounded list)."""
    wide = forecast.groupBy(period).pivot(member, list(members)).agg(F.first(value))
    return wide.select(period, *[F.col(f"`{m}`").alias(column_label(m)) for m in members])


def forecast_growth(forecast: DataFrame, keys: Sequence[str], member: str, step: str = "step", value: str = "forecast") -> DataFrame:
    """Last minus first step per member, and the single strongest member per key (ties by name)."""
    growth = forecast.groupBy(*keys, member).agg((F.max_by(value, step) - F.min_by(value, step)).alias("growth"))
    w = Window.partitionBy(*keys).orderBy(F.col("growth").desc(), F.col(member)) if keys else Window.orderBy(F.col("growth").desc(), F.col(member))
    return growth.withColumn("is_strongest", F.row_number().over(w) == 1)
