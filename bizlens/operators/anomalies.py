"""Anomaly detection on series: isolation forest per series, reports, comparisons.

The forest is fitted per series inside ``applyInPandas``: Spark first reduces
the raw rows to one value per (series, period), so each group is a series
bounded by the calendar, and all series are fitted in parallel.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649


def average_path(n) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _tree_depths(sample: np.ndarray, x: np.ndarray, limit: int, rng: np.random.Generator) -> np.ndarray:
    """Path length of every x through one random isolation tree grown on ``sample``."""
    depth = np.zeros(len(x))
    # each work item: (points of the node, indices of x routed here, current depth)
    stack = [(sample, np.arange(len(x)), 0)]
    while stack:
        pts, idx, d = stack.pop()
        if len(idx) == 0:
            continue
        lo, hi = pts.min(), pts.max()
        if d >= limit or len(pts) <= 1 or lo == hi:
            depth[idx] = d + average_path(np.array([len(pts)]))[0]
            continue
        split = rng.uniform(lo, hi)
        left = x[idx] < split
        stack.append((pts[pts < split], idx[left], d + 1))
        stack.append((pts[pts >= split], idx[~left], d + 1))
    return depth


def isolation_scores(values: np.ndarray, trees: int = 100, max_samples: int = 256, seed: int = 0) -> np.ndarray:
    """Isolation-forest anomaly scores in (0, 1]; higher is more isolated."""
    x = np.asarray(values, dtype=float)
    n = len(x)
    if n == 0:
        return x
    psi = min(max_samples, n)
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    rng = np.random.default_rng(seed)
    total = np.zeros(n)
    for _ in range(trees):
        sample = x[rng.choice(n, size=psi, replace=False)]
        total += _tree_depths(sample, x, limit, rng)
    c = average_path(np.array([psi]))[0]
    if c == 0:
        return np.ones(n)
    return np.power(2.0, -(total / trees) / c)


def key_seed(key_values: Sequence, seed: int) -> int:
    """A stable per-series seed derived from the series key and a base seed."""
    text = "\x1f".join("" if v is None else str(v) for v in key_values)
    return (zlib.crc32(text.encode("utf-8")) ^ seed) & 0x7FFFFFFF


def isolation_forest(
    ts: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    contamination: float = 0.05,
    trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Score every period of every series and flag scores above the (1 - contamination) quantile."""
    keys = list(keys)
    tag = None
    if not keys:
        tag = "_series"
        ts = ts.withColumn(tag, F.lit(1))
        keys = [tag]
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in ts.select(*keys, period, value).schema.fields]
        + ["score double", "is_anomaly boolean"]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period).reset_index(drop=True)
        s = key_seed([pdf[k].iloc[0] for k in keys], seed)
        scores = isolation_scores(pdf[value].to_numpy(dtype=float), trees, max_samples, s)
        cut = np.percentile(scores, 100.0 * (1.0 - contamination)) if len(scores) else 0.0
        out = pdf[[*keys, period, value]].copy()
        out["score"] = scores
        out["is_anomaly"] = scores > cut
        return out

    out = ts.select(*keys, period, value).groupBy(*keys).applyInPandas(fit, schema)
    return out.drop(tag) if tag else out


def anomaly_counts(flags: DataFrame, keys: Sequence[str], flag: str = "is_anomaly") -> DataFrame:
    """Periods analysed and periods flagged per series."""
    return flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(F.col(flag)).alias("anomalies")
    )
