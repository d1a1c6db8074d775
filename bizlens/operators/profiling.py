"""Profiles of a table: schema, missing values, repeats, summaries, histograms,
correlations and box-plot figures.

Every profile is computed with a fixed number of aggregate passes whatever
the number of columns: per-column statistics are packed into a single
``agg`` or computed once over an unpivoted ``(column_name, value)`` table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators.quantiles import quantile_table

QUANTILES = (0.25, 0.5, 0.75)


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _present(df: DataFrame, name: str) -> Column:
    """Value is neither null nor, for floating columns, NaN."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) if _is_float(df.schema[name].dataType) else c.isNotNull()


def schema_report(df: DataFrame, table_name: str) -> DataFrame:
    """Row and column counts plus each column's position, SQL type and non-null count.

    NaN counts as present here; see :func:`missing_report` for NaN as missing.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    meta = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.col("_rows"), F.explode(meta).alias("m")).select(
        F.lit(table_name).alias("table_name"),
        "m.column_name",
        "m.ordinal",
        "m.data_type",
        "m.non_null",
        F.col("_rows").alias("table_rows"),
        F.lit(len(cols)).alias("table_columns"),
    )


def column_kinds(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """Numeric, categorical and other columns of a schema, in table order."""
    groups: dict[str, list[str]] = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.NumericType):
            kind = "numeric"
        elif isinstance(f.dataType, T.StringType):
            kind = "categorical"
        else:
            kind = "other"
        groups.setdefault(kind, []).append(f.name)
    rows = [(table_name, kind, len(names), names) for kind, names in groups.items()]
    schema = "table_name string, kind string, n_columns int, columns array<string>"
    return spark.createDataFrame(rows, schema)


def missing_report(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls (and NaN in floating columns) per column, with their share of rows."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~_present(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)])
    return counts.select("_rows", F.explode(per_col).alias("m")).select(
        F.lit(table_name).alias("table_name"),
        "m.column_name",
        "m.missing",
        F.coalesce(F.try_divide(100.0 * F.col("m.missing"), F.col("_rows")), F.lit(0.0)).alias("missing_pct"),
    )


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows that repeat another row exactly (a row present k times adds k - 1).

    Nulls compare equal to nulls and NaN to NaN.  Rows are told apart by 128 bits of
    hash, so that tasks needn't hold whole rows: among a billion rows, the chance that
    two different ones count as equal is below 1 in 10^20.
    """
    values = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    groups = df.groupBy(*[F.xxhash64(F.lit(half), *values) for half in ("first", "second")]).count()
    return groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        (F.col("rows") - F.col("duplicate_rows")).cast("bigint").alias("distinct_rows"),
    )


def _unpivot_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long ``(column_name, value)`` rows of numeric values, as double; missing ones are null."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(_present(df, c), F.col(c).cast("double")).alias("value"),
            )
            for c in cols
        ]
    )
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def numeric_summary(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of ``value`` per key.

    Quartiles come from a distributed exact selection
    (:mod:`bizlens.operators.quantiles`), so no group is ever held in one
    aggregation buffer; keys are profile groupings such as column names.  A key
    with only null values has count 0 and null statistics.
    """
    moments = long.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = quantile_table(long.filter(F.col("value").isNotNull()), keys, "value", QUANTILES, ["p25", "p50", "p75"])
    return moments.join(quart, list(keys), "left").select(
        *keys, "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Summary statistics of numeric columns, one row per column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    return numeric_summary(_unpivot_numeric(df, cols), ["column_name"])


def describe_all(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Counts and most frequent value for text columns, statistics for numbers."""
    cols = list(cols) if cols is not None else df.columns
    nums = [c for c in cols if isinstance(df.schema[c].dataType, T.NumericType)]
    texts = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
    out = None
    if nums:
        num = numeric_summary(_unpivot_numeric(df, nums), ["column_name"]).select(
            "column_name", "count",
            F.lit(None).cast("bigint").alias("distinct"),
            F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq"),
            "mean", "std", "min", "p25", "p50", "p75", "max",
        )
        out = num
    if texts:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts])
        long = df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")
        present = F.col("value").isNotNull()
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        txt = counts.groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("count"),
            F.count("value").alias("distinct"),
            F.min_by("value", F.when(present, F.struct(-F.col("n"), F.col("value")))).alias("top"),
            F.max(F.when(present, F.col("n"))).alias("freq"),
        ).select(
            "column_name",
            F.col("count").cast("bigint").alias("count"),
            "distinct",
            "top",
            "freq",
            *[F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
        )
        out = txt if out is None else out.unionByName(txt)
    return out


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and percentage (2 places, halves to even) of each non-null value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "count", F.bround(100.0 * F.col("count") / F.col("_total"), 2).alias("pct")
    )


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts from min to max; the last bin also holds the max.

    A constant column is widened by 0.5 each way.  Empty bins are kept.
    """
    x = F.col(col).cast("double")
    values = df.select(x.alias("_x")).filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
    bounds = values.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise Pearson correlation, one row per ordered pair, null for a constant column.

    A pair counts the rows that have both values (neither null nor NaN).  Every task
    multiplies its rows as matrices and hands on one row of sums per pair, so
    hundreds of columns take one scan.
    """
    cols = list(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    # Sums are taken of differences to a value that occurs, or digits would be lost on large values.
    near = values.limit(1000).agg(*[F.any_value(F.nanvl(c, F.lit(None)), ignoreNulls=True) for c in values.columns]).first()
    origin = np.array([0.0 if v is None or np.isinf(v) else v for v in near])
    upper = np.triu_indices(len(cols))

    def pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, x, xx, xy = (np.zeros((len(cols), len(cols))) for _ in range(4))
        for batch in batches:
            rows = batch.to_numpy(dtype=float) - origin
            present = (~np.isnan(rows)).astype(float)
            rows = np.where(present, rows, 0.0)
            n += present.T @ present
            x += rows.T @ present
            xx += (rows * rows).T @ present
            xy += rows.T @ rows
        sums = {"n": n, "x": x, "y": x.T, "xx": xx, "yy": xx.T, "xy": xy}
        yield pd.DataFrame({"a": upper[0], "b": upper[1], **{name: m[upper] for name, m in sums.items()}})

    totals = ("n", "x", "y", "xx", "yy", "xy")
    schema = "a int, b int, " + ", ".join(f"{t} double" for t in totals)
    pairs = values.mapInPandas(pair_sums, schema).groupBy("a", "b").agg(*[F.sum(t).alias(t) for t in totals])
    spread = {c: F.col(c * 2) - F.col(c) * F.col(c) / F.col("n") for c in "xy"}
    varies = (F.col("n") > 0) & (spread["x"] > 1e-14 * F.col("xx")) & (spread["y"] > 1e-14 * F.col("yy"))
    r = (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / F.sqrt(spread["x"]) / F.sqrt(spread["y"])
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    found = pairs.select("a", "b", F.when(varies, r).alias("correlation"))
    names = F.array(*map(F.lit, cols))
    cells = df.sparkSession.range(len(cols) ** 2).select((F.col("id") / len(cols)).cast("int").alias("i"), (F.col("id") % len(cols)).cast("int").alias("j"))
    return (
        cells.select("i", "j", F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b"))
        .join(found, ["a", "b"], "left")
        .select(F.get(names, "i").alias("column_a"), F.get(names, "j").alias("column_b"), "correlation")
    )


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier count per group."""
    values = df.select(by, F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    freq = values.groupBy(by, "_x").agg(F.count(F.lit(1)).alias("_f"))
    counts = values.groupBy(by).agg(F.count(F.lit(1)).alias("employees"))
    quart = quantile_table(values, [by], "_x", QUANTILES, ["q1", "median", "q3"]).join(counts, by).select(
        by, "employees", "q1", "median", "q3"
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    joined = freq.join(quart.select(by, "_lo", "_hi"), by)
    fences = joined.groupBy(by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi")), F.col("_f"))), F.lit(0)).alias("outliers"),
    )
    return quart.join(fences, by).select(
        by, F.col("employees").cast("bigint").alias("employees"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )
