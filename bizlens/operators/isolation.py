"""Isolation forest over a table of any size.

Each tree is grown on a few hundred rows, so the trees fit everywhere: a bounded
sample, chosen by a hash of the row's key, grows them, and every row is then scored
where it lies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.anomalies import average_path
from bizlens.operators.quantiles import quantile_table

#: A tree as arrays over its nodes: feature (-1: leaf), split value, first child (the second follows), path length.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """A random tree over the rows of ``sample``; nodes split between a random feature's extremes."""
    limit = math.ceil(math.log2(max(len(sample), 2)))
    feature, split, child, length = [-1], [0.0], [0], [0.0]
    open_nodes = [(0, sample, 0)]
    while open_nodes:
        node, rows, depth = open_nodes.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth >= limit or not len(varied):
            length[node] = depth + float(average_path(np.array([len(rows)]))[0])
            continue
        chosen = int(rng.choice(varied))
        # A value above the lowest, so that both sides have rows.
        value = max(high[chosen] - rng.random() * (high[chosen] - low[chosen]), np.nextafter(low[chosen], np.inf))
        feature[node], split[node], child[node] = chosen, value, len(feature)
        left = rows[:, chosen] < value
        for side in (left, ~left):
            open_nodes.append((len(feature), rows[side], depth + 1))
            for column, empty in ((feature, -1), (split, 0.0), (child, 0), (length, 0.0)):
                column.append(empty)
    return np.array(feature), np.array(split), np.array(child), np.array(length)


def path_lengths(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """How deep ``tree`` isolates each row."""
    feature, split, child, length = tree
    node = np.zeros(len(rows), np.int64)
    while len(inner := np.flatnonzero(feature[node] >= 0)):
        at = node[inner]
        node[inner] = child[at] + (rows[inner, feature[at]] >= split[at])
    return length[node]


def isolation_scores(
    rows: DataFrame, key: str, features: Sequence[str], trees: int = 100, sample_rows: int = 256, seed: int = 42
) -> DataFrame:
    """``rows`` with ``score``: 2^(-mean path length / the expected one), in (0, 1], higher if more isolated.

    Every tree is grown on ``sample_rows`` rows, or all if there are fewer.  The
    samples are drawn from the ``trees * sample_rows`` rows of lowest key hash, so
    neither order nor partitioning of the rows matters.  Features must not be null.
    """
    drawn = rows.select(F.xxhash64(F.lit(seed), key).alias("_h"), *[F.col(c).cast("double").alias(c) for c in features])
    # Bounded by trees x sample_rows rows.
    pool = np.array([r[1:] for r in drawn.orderBy("_h", *features).limit(trees * sample_rows).collect()], float).reshape(-1, len(features))
    if not len(pool):
        return rows.withColumn("score", F.lit(None).cast("double"))
    rng = np.random.default_rng(seed)
    size = min(sample_rows, len(pool))
    forest = [grow_tree(pool[rng.choice(len(pool), size, replace=False)], rng) for _ in range(trees)]
    expected = float(average_path(np.array([size]))[0])

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        values = np.column_stack([c.to_numpy(float) for c in columns])
        total = sum(path_lengths(tree, values) for tree in forest)
        return pd.Series(np.power(2.0, -total / trees / expected) if expected else np.ones(len(values)))

    return rows.withColumn("score", score(*[F.col(c).cast("double") for c in features]))


def flag_highest(rows: DataFrame, score: str = "score", share: float = 0.05, out: str = "is_anomaly") -> DataFrame:
    """``rows`` with a flag on scores strictly above the (1 - ``share``) quantile of all scores."""
    cut = quantile_table(rows.select(F.lit(0).alias("all"), score), ["all"], score, [1 - share], ["cut"]).first()
    return rows.withColumn(out, F.lit(False) if cut is None else F.col(score) > F.lit(cut["cut"]))
