"""Feature preparation: dummies, scaling, seeded splits and class weights."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.numeric import nan_to_null


def level_name(level: str) -> str:
    """Column-name form of a level: lower case, each run of other characters one '_'."""
    return re.sub(r"[^a-z0-9]+", "_", str(level).lower()).strip("_")


def _kept_levels(levels: Sequence[str], drop_first: bool) -> list[str]:
    ordered = sorted(levels)
    return ordered[1:] if drop_first else ordered


def dummy_names(col: str, levels: Sequence[str], drop_first: bool = True) -> list[str]:
    """Names of the dummies :func:`dummy_columns` makes, in the same order."""
    return [f"{col}_{level_name(lv)}" for lv in _kept_levels(levels, drop_first)]


def dummy_columns(col: str, levels: Sequence[str], drop_first: bool = True) -> dict[str, Column]:
    """0/1 columns ``<col>_<level>`` for the sorted levels, the first dropped.

    A null value gives zeros in every dummy.
    """
    return {
        f"{col}_{level_name(lv)}": F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0))
        for lv in _kept_levels(levels, drop_first)
    }


def one_hot(df: DataFrame, levels: Mapping[str, Sequence[str]], drop_first: bool = True, keep_source: bool = False) -> DataFrame:
    """Replace each text column by its drop-first dummies (levels passed in)."""
    cols: dict[str, Column] = {}
    for col, lv in levels.items():
        cols.update(dummy_columns(col, lv, drop_first))
    out = df.withColumns(cols)
    return out if keep_source else out.drop(*levels.keys())


def scaling_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population std per column, one aggregate pass."""
    row = df.agg(
        *[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(nan_to_null(F.col(c).cast("double"))).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def standardize(
    df: DataFrame,
    cols: Sequence[str],
    fit_on: DataFrame | None = None,
    stats: Mapping[str, tuple[float | None, float | None]] | None = None,
    suffix: str = "",
) -> DataFrame:
    """``(x - mean) / population std``; a constant column becomes 0.

    Statistics come from ``fit_on`` (e.g. the training rows) or ``stats``, so
    the same scaling applies to rows scored later.
    """
    if stats is None:
        stats = scaling_stats(fit_on if fit_on is not None else df, cols)
    out = {}
    for c in cols:
        mean, std = stats[c]
        x = F.col(c).cast("double")
        out[f"{c}{suffix}"] = (
            F.lit(0.0) if not std else (x - F.lit(mean)) / F.lit(std)
        )
    return df.withColumns(out)


def seeded_hash(id_col: str, seed: int) -> Column:
    """A 64-bit hash of (seed, id): the row's position in a seeded shuffle."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


_LEVEL_BITS = 16


def _kth_smallest_hash(df: DataFrame, h: str, k_by_group: Mapping, group: str | None) -> dict:
    """Exact k-th smallest hash per group without a global sort.

    Each level counts rows in 2^16 buckets of the hash's next 16 bits (a
    bounded result), finds the bucket holding rank k, and narrows to it.
    After three levels a bucket holds only a handful of rows, which are
    read directly.  Every pass is a bounded aggregate; no partition ever holds
    more than its share of the input.
    """
    result = {}
    for g, k in k_by_group.items():
        if k <= 0:
            result[g] = None
            continue
        rows = df if group is None else df.filter(F.col(group) == F.lit(g))
        # shift the signed hash to an unsigned order-preserving key
        key = F.col(h)
        prefix_filter = F.lit(True)
        remaining = k
        prefix: list[int] = []
        for level in range(3):
            shift = 64 - _LEVEL_BITS * (level + 1)
            bucket = F.shiftrightunsigned(key.bitwiseXOR(F.lit(-(2**63))), shift).bitwiseAND(F.lit((1 << _LEVEL_BITS) - 1))
            counts = sorted(
                (r[0], r[1]) for r in rows.filter(prefix_filter).groupBy(bucket.alias("b")).count().collect()
            )
            for b, n in counts:
                if remaining <= n:
                    prefix.append(b)
                    prefix_filter = prefix_filter & (bucket == F.lit(b))
                    break
                remaining -= n
        tail = sorted(r[0] for r in rows.filter(prefix_filter).select(h).collect())
        result[g] = tail[remaining - 1]
    return result


def seeded_split(
    df: DataFrame,
    id_col: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    stratify: str | None = None,
    out: str = "split",
) -> DataFrame:
    """Exact seeded train/test split: ``ceil(fraction * n)`` test rows.

    A row's membership depends only on the seed and its id, never on row
    order or partitioning.  With ``stratify`` each class contributes its own
    share: class quotas are rounded so that they add up to ``ceil(fraction * n)``
    and each is within one row of the class's exact share.  Ids must be unique.
    """
    hashed = df.withColumn("_h", seeded_hash(id_col, seed))
    if stratify is None:
        n = hashed.count()
        k = math.ceil(test_fraction * n - 1e-9)
        cut = _kth_smallest_hash(hashed, "_h", {None: k}, None)[None]
        is_test = F.lit(False) if cut is None else F.col("_h") <= F.lit(cut)
        return hashed.withColumn(out, F.when(is_test, "test").otherwise("train")).drop("_h")
    counts = {r[0]: r[1] for r in hashed.groupBy(stratify).count().collect()}
    total_k = math.ceil(test_fraction * sum(counts.values()) - 1e-9)
    quotas = {g: math.floor(test_fraction * n) for g, n in counts.items()}
    # hand out the remaining rows to the classes with the largest remainders
    order = sorted(counts, key=lambda g: (-(test_fraction * counts[g] - quotas[g]), str(g)))
    for g in order[: max(0, total_k - sum(quotas.values()))]:
        quotas[g] += 1
    cuts = _kth_smallest_hash(hashed, "_h", quotas, stratify)
    cond = F.lit(False)
    for g, cut in cuts.items():
        if cut is not None:
            cond = cond | ((F.col(stratify) == F.lit(g)) & (F.col("_h") <= F.lit(cut)))
    return hashed.withColumn(out, F.when(cond, "test").otherwise("train")).drop("_h")


def class_weights(df: DataFrame, label: str) -> dict:
    """``n / (classes * class count)`` per class, from one bounded aggregate."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect() if r[0] is not None}
    n = sum(counts.values())
    return {g: n / (len(counts) * c) for g, c in counts.items()}


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Row weights giving every class the same total weight (n / classes)."""
    weights = class_weights(df, label)
    pairs = []
    for g, w in weights.items():
        pairs += [F.lit(g), F.lit(w)]
    return df.withColumn(out, F.try_element_at(F.create_map(*pairs), F.col(label)))
