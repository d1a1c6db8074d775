"""Filters and cleaning steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.dates import parse_day_first
from bizlens.functions.numeric import nan_to_null

CLEAN_LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit", "ingested_at", "year", "month", "quarter",
]


def filter_in(df: DataFrame, members: Mapping[str, Sequence]) -> DataFrame:
    """AND of membership tests; an empty list keeps nothing."""
    cond: Column = F.lit(True)
    for col, values in members.items():
        values = list(values)
        cond = cond & (F.col(col).isin(values) if values else F.lit(False))
    return df.filter(cond)


def normalize_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text; case and surrounding white space stop mattering."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def restrict_to(c: Column, allowed: Sequence[str]) -> Column:
    """The value when it is one of ``allowed``, else null."""
    return F.when(c.isin(list(allowed)), c)


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Means of numeric columns in one aggregate pass (a single bounded row)."""
    if not cols:
        return {}
    row = df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column, ties to the smallest value."""
    if not cols:
        return {}
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.name", "kv.value").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("name", "value").count()
    best = counts.groupBy("name").agg(
        F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("mode")
    )
    found = {r["name"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def impute_mode(
    df: DataFrame,
    cols: Sequence[str],
    fit_on: DataFrame | None = None,
    modes: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """String nulls become the column's most frequent value (ties: smallest)."""
    if modes is None:
        modes = column_modes(fit_on if fit_on is not None else df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c]).cast(T.StringType())) for c in cols})


def clean_order_lines(lines: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = (), repeats: bool = False) -> DataFrame:
    """Raw order lines to the cleaned line table.

    Both dates are parsed day-first (unparseable text becomes null), lines
    without an order date are dropped, NaN sales become null, exact repeats
    are kept once and year, month and quarter of the order date are added.

    ``columns`` restricts the output to the columns a job needs (plus
    ``row_id`` and ``order_date``), so only those are read and shuffled.
    ``keys`` are carried along as they are; a line repeated under another key stays.
    With ``repeats`` exact repeats stay too, for callers that keep one line per
    ``row_id`` later; nothing is shuffled then.
    Repeats are removed with a hash ``DISTINCT`` over the kept columns: exact
    copies share every value and distinct lines differ in ``row_id``, so the
    result is the same as deduplicating whole rows.  The filter runs before
    the shuffle and the partial aggregate drops copies map-side.
    """
    raw_cols = [c for c in CLEAN_LINE_COLUMNS if c in lines.columns]
    if columns is not None:
        wanted = {"row_id", "order_date", *columns}
        raw_cols = [c for c in raw_cols if c in wanted]
    parsed = lines.select(*raw_cols, *keys).withColumns(
        {
            name: expr
            for name, expr in (
                ("order_date", parse_day_first("order_date")),
                ("ship_date", parse_day_first("ship_date")),
                ("sales", nan_to_null("sales")),
            )
            if name in raw_cols
        }
    ).filter(F.col("order_date").isNotNull())
    calendar = {"year": F.year("order_date"), "month": F.month("order_date"), "quarter": F.quarter("order_date")}
    out = (parsed if repeats else parsed.distinct()).withColumns(calendar)
    keep = [c for c in CLEAN_LINE_COLUMNS if c in raw_cols or c in calendar]
    return out.select(*keep, *keys)
