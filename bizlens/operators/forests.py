"""Random forests of fully grown trees whose size isn't bound by one machine's memory.

Trees without a depth limit hold about as many nodes as the input has rows, so a
forest is a table.  The top of each tree is grown over all rows, one pass a level,
until no node holds more than ``GROUP_ROWS`` of them; each of these nodes is then
grown to its end in a task of its own.  Only the tops pass through the driver.

Trees predict a weighted mean, which for a 0/1 target is the chance of a 1; with two
classes, the split that lowers variance most also lowers Gini impurity most.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A node with at most so many rows is grown to its end in one task.
GROUP_ROWS = 400_000
#: Values told apart in each feature.
BINS = 32
#: ``child`` is the left child, the right one follows it; 0 marks a leaf, in a top a node that is
#: grown further, and -1 a leaf of a top.  Bins up to ``cut`` go left.
NODE = np.dtype([("feature", "i2"), ("cut", "u1"), ("child", "<i4"), ("value", "<f8")])
#: Chances of drawing a row at most 0, 1, 2, ... times into a sample as large as the input.
_DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


class Forest(NamedTuple):
    """Fitted trees: their ``tops``, and a table of what grows below (``tree, node, nodes, gains``)."""

    features: list[str]
    edges: list[list[float]]
    tops: list[np.ndarray]
    top_gains: list[list[float]]
    below: DataFrame

    def save(self, path: str) -> None:
        """Write the forest to ``path``, which must not exist yet; ``path/tops`` is complete last."""
        self.below.write.parquet(f"{path}/below")
        tops = json.dumps([self.features, self.edges, [top.tolist() for top in self.tops], self.top_gains])
        self.below.sparkSession.createDataFrame([(tops,)], "tops string").coalesce(1).write.parquet(f"{path}/tops")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        features, edges, tops, gains = json.loads(spark.read.parquet(f"{path}/tops").first()["tops"])
        tops = [np.array([tuple(node) for node in top], NODE) for top in tops]
        return cls(features, edges, tops, gains, spark.read.parquet(f"{path}/below"))

    def importances(self) -> list[float]:
        """Each feature's share of a tree's total impurity decrease, averaged over the trees."""
        gains = np.array(self.top_gains)
        for r in self.below.select("tree", F.posexplode("gains")).groupBy("tree", "pos").agg(F.sum("col").alias("gain")).collect():
            gains[r["tree"], r["pos"]] += r["gain"]
        gains = gains[gains.sum(1) > 0]
        shares = (gains / gains.sum(1, keepdims=True)).sum(0)
        return (shares / max(1, len(gains))).tolist()

    def predict(self, df: DataFrame, out: str) -> DataFrame:
        """``df`` with the mean of all trees' predictions; equal features get equal predictions."""
        df = df.withColumn("_bins", _binned(self.features, self.edges))
        tops, trees = self.tops, len(self.tops)

        # Blocks of rows go to the nodes they reach in each tree, and their values back to the block.
        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block, pdf in _blocks(batches):
                x = _matrix(pdf["_bins"])
                # Tree -1 stands for the block itself.
                pieces = [(-1, block, block, b"", x.tobytes())]
                for tree, top in enumerate(tops):
                    for node, rows in _by_value(_reached(x, top)):
                        pieces.append((tree, node, block, rows.astype("<i4").tobytes(), x[rows].tobytes()))
                yield pd.DataFrame(pieces, columns=["tree", "node", "block", "rows", "bins"])

        width = len(self.features)

        def predict(pieces: pd.DataFrame, grown: pd.DataFrame) -> pd.DataFrame:
            if len(grown) and len(pieces):
                nodes = np.frombuffer(grown["nodes"].iloc[0], NODE)
                found = [nodes["value"][_reached(np.frombuffer(b, np.uint8).reshape(-1, width), nodes)] for b in pieces["bins"]]
                pieces = pieces.assign(bins=[values.tobytes() for values in found])
            return pieces[["block", "tree", "rows", "bins"]]

        def gather(pieces: pd.DataFrame) -> pd.DataFrame:
            # In the order of the trees, so that rounding doesn't depend on the other rows.
            block, *pieces = pieces.sort_values("tree", kind="stable").itertuples(index=False)
            x = np.frombuffer(block.bins, np.uint8).reshape(-1, width)
            total = np.zeros(len(x))
            for piece in pieces:
                total[np.frombuffer(piece.rows, "<i4")] += np.frombuffer(piece.bins, "<f8")
            return pd.DataFrame({"_bins": _texts(x), out: total / trees})

        # Spread evenly, since every row visits all trees; sorted, so that a repeated task makes the same blocks.
        spread = self.below.sparkSession.sparkContext.defaultParallelism
        distinct = df.select("_bins").distinct().repartition(spread, "_bins").sortWithinPartitions("_bins")
        pieces = distinct.mapInPandas(deal, "tree int, node long, block long, rows binary, bins binary")
        parts = _parts(self.below.sparkSession, tops)
        keys = ["tree", "node"]
        found = (
            pieces.repartition(parts, *keys).groupBy(*keys)
            .cogroup(self.below.select(*keys, "nodes").repartition(parts, *keys).groupBy(*keys))
            .applyInPandas(predict, "block long, tree int, rows binary, bins binary")
            .groupBy("block").applyInPandas(gather, f"_bins binary, {out} double")
        )
        return df.join(found, "_bins").drop("_bins")


def fit_forest(
    train: DataFrame, key: str, features: Sequence[str], target: str, weight: str | None = None,
    per_split: int | None = None, trees: int = 100, seed: int = 42, group_rows: int = GROUP_ROWS,
) -> Forest:
    """Bagged trees grown until no split lowers the impurity.

    Each split considers ``per_split`` features drawn anew, by default all.  How often a
    tree draws a row depends on the seed and the row's ``key`` alone.
    """
    edges = _edges(train, features)
    mean = train.agg(F.avg(target)).first()[0]
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    rows = train.select(
        F.xxhash64(F.lit(seed), key).alias("_hash"), _binned(features, edges).alias("_bins"), w.alias("_weight"),
        (F.col(target).cast("double") - F.lit(mean)).alias("_target"),
    ).persist()
    widths = [len(e) + 1 for e in edges]
    tops, gains = _grow_tops(rows, widths, per_split, trees, seed, group_rows)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, pdf in _blocks(batches):
            x, pieces = _matrix(pdf["_bins"]), []
            for tree, top in enumerate(tops):
                drawn, w, s = _sample(pdf, tree)
                for node, rows in _by_value(_reached(x[drawn], top)):
                    if top["child"][node] == 0:
                        pieces.append((tree, node, block, x[drawn[rows]].tobytes(), w[rows].tobytes(), s[rows].tobytes()))
                    else:  # nothing splits these rows, however many: their sums will do
                        pieces.append((tree, node, block, bytes(len(widths)), w[rows].sum().tobytes(), s[rows].sum().tobytes()))
            yield pd.DataFrame(pieces, columns=["tree", "node", "block", "bins", "weights", "sums"])

    def grow(pieces: pd.DataFrame) -> pd.DataFrame:
        tree, node = int(pieces["tree"].iloc[0]), int(pieces["node"].iloc[0])
        pieces = pieces.sort_values("block")
        x = np.frombuffer(b"".join(pieces["bins"]), np.uint8).reshape(-1, len(widths)).T.copy()
        w, s = (np.frombuffer(b"".join(pieces[c]), "<f8") for c in ("weights", "sums"))
        nodes, gain = _grow(x, w, s, widths, per_split, np.random.default_rng([seed, tree, node]))
        nodes["value"] += mean
        return pd.DataFrame({"tree": [tree], "node": [node], "nodes": [nodes.tobytes()], "gains": [gain.tolist()]})

    pieces = rows.mapInPandas(deal, "tree int, node long, block long, bins binary, weights binary, sums binary")
    pieces = pieces.repartition(_parts(train.sparkSession, tops), "tree", "node")
    below = pieces.groupBy("tree", "node").applyInPandas(grow, "tree int, node long, nodes binary, gains array<double>")
    return Forest(list(features), edges, tops, gains, below)


def _parts(spark: SparkSession, tops: list[np.ndarray]) -> int:
    """Partitions for what grows below the tops: one a node, so that no task holds many."""
    return max(spark.sparkContext.defaultParallelism, sum(int((top["child"] <= 0).sum()) for top in tops))


def _edges(df: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """Upper ends of each feature's bins but the last: its own values if they are few, else quantiles."""
    df = df.select(*[F.col(c).cast("double").alias(c) for c in features])
    values = df.select(F.posexplode(F.array(*features))).distinct().persist()
    few = [r["pos"] for r in values.groupBy("pos").count().where(F.col("count") <= BINS).collect()]
    edges = [[] for _ in features]
    for r in values.where(F.col("pos").isin(few)).sort("pos", "col").collect():
        edges[r["pos"]].append(r["col"])
    values.unpersist()
    many = [i for i in range(len(features)) if i not in few]
    found = df.approxQuantile([features[i] for i in many], [i / BINS for i in range(1, BINS + 1)], 0.001) if many else []
    for i, quantiles in zip(many, found, strict=True):
        edges[i] = sorted(set(quantiles))
    return [e[:-1] for e in edges]


def _binned(features: Sequence[str], edges: list[list[float]]) -> Column:
    """One byte a feature: the number of the bin that holds its value."""

    @F.pandas_udf("binary")
    def bins(rows: pd.DataFrame) -> pd.Series:
        x = [np.searchsorted(e, rows[c].to_numpy(float)) for c, e in zip(rows.columns, edges, strict=True)]
        return pd.Series(_texts(np.array(x, np.uint8).T))

    return bins(F.struct(*features))


def _texts(x: np.ndarray) -> list[bytes]:
    text, width = x.tobytes(), x.shape[1]
    return [text[i : i + width] for i in range(0, len(text), width)]


def _matrix(bins: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bins), np.uint8).reshape(len(bins), -1)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Non-empty batches with a number that no other batch has."""
    first = TaskContext.get().partitionId() << 32
    return ((first + i, pdf) for i, pdf in enumerate(batches) if len(pdf))


def _by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with its positions."""
    order = np.argsort(values, kind="stable")
    found, starts = np.unique(values[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]), strict=False)


def _sample(rows: pd.DataFrame, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that ``tree`` draws, with replacement: their positions, weights and weighted targets."""
    salt = np.random.default_rng(tree).integers(2**63, dtype=np.uint64)
    random = pd.util.hash_array(rows["_hash"].to_numpy().view(np.uint64) ^ salt) / 2.0**64
    times = np.searchsorted(_DRAWS, random)
    drawn = np.flatnonzero(times)
    w = times[drawn] * rows["_weight"].to_numpy()[drawn]
    return drawn, w, w * rows["_target"].to_numpy()[drawn]


def _reached(x: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``x`` ends in."""
    at, going = np.zeros(len(x), np.int64), np.arange(len(x))
    feature, cut, child = (np.ascontiguousarray(nodes[c]) for c in ("feature", "cut", "child"))
    while len(going := going[child[at[going]] > 0]):
        here = at[going]
        at[going] = child[here] + (x[going, feature[here]] > cut[here])
    return at


def _sums(x: np.ndarray, node: np.ndarray, values: Sequence[np.ndarray], k: int, width: int) -> np.ndarray:
    """Sums of ``values`` for each of ``k`` nodes and each bin of one feature."""
    cell = node * width + x
    return np.array([np.bincount(cell, v, k * width).reshape(k, width) for v in values])


def _best_cuts(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's best cut through one feature, and by how much it lowers the weighted variance (0: not at all)."""
    total, left = sums.sum(2, keepdims=True), sums.cumsum(2)
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = left[1] * left[1] / left[0] + right[1] * right[1] / right[0]
        gain = parts - total[1] ** 2 / total[0]
        # A side without rows may have a weight of rounding errors.
        good = (np.minimum(left[0], right[0]) > 1e-9 * total[0]) & (gain > 1e-10 * parts)
    gain[~good] = 0
    cut = gain.argmax(1)
    return cut, gain[np.arange(len(cut)), cut]


def _chosen(random: np.random.Generator, k: int, widths: Sequence[int], per_split: int | None) -> np.ndarray:
    """Which features each of ``k`` nodes may split on."""
    if per_split is None or per_split >= len(widths):
        return np.ones((k, len(widths)), bool)
    drawn = random.random((k, len(widths)))
    # A feature with one value for all rows parts nothing, so it mustn't take another's place.
    drawn[:, np.array(widths) < 2] = 1
    return drawn <= np.partition(drawn, per_split - 1, axis=1)[:, per_split - 1 : per_split]


def _best_splits(x: np.ndarray, w: np.ndarray, s: np.ndarray, node: np.ndarray, chosen: np.ndarray, widths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the largest impurity decrease (0: none), with its feature and cut."""
    k = len(chosen)
    best, feature, cut = np.zeros(k), np.zeros(k, np.int64), np.zeros(k, np.int64)
    for f, width in enumerate(widths):
        use = np.flatnonzero(chosen[:, f])
        if width < 2 or not len(use):
            continue
        if len(use) == k:
            sums = _sums(x[f], node, (w, s), k, width)
        else:
            place = np.full(k, -1)
            place[use] = np.arange(len(use))
            rows = np.flatnonzero(chosen[node, f])
            sums = _sums(x[f, rows], place[node[rows]], (w[rows], s[rows]), len(use), width)
        cuts, gain = _best_cuts(sums)
        better = gain > best[use]
        won = use[better]
        best[won], feature[won], cut[won] = gain[better], f, cuts[better]
    return best, feature, cut


def _grow(x: np.ndarray, w: np.ndarray, s: np.ndarray, widths: Sequence[int], per_split: int | None, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A tree over all rows, grown level by level, and each feature's impurity decrease.

    ``x`` has a line of bins for each feature, ``s`` the weighted targets.
    """
    levels, gains = [], np.zeros(len(widths))
    # Equal for rows with equal bins.
    kind = np.unique(np.ascontiguousarray(x.T).view(f"V{len(x)}"), return_inverse=True)[1].ravel()
    rows, node, k, size = np.arange(len(w)), np.zeros(len(w), np.int64), 1, 0
    while k:
        level = np.zeros(k, NODE)
        level["value"] = np.bincount(node, s, k) / np.bincount(node, w, k)
        levels.append(level)
        size += k
        # About half of all nodes hold rows of one kind, which no split parts.
        first, mixed = np.zeros(k, np.int64), np.zeros(k, bool)
        first[node] = kind
        mixed[node[kind != first[node]]] = True
        chosen = _chosen(random, k, widths, per_split)[mixed]
        use, going = np.flatnonzero(mixed), np.flatnonzero(mixed[node])
        node, k = (np.cumsum(mixed) - 1)[node[going]], len(use)
        x, w, s, kind = x[:, rows[going]], w[going], s[going], kind[going]
        best, feature, cut = _best_splits(x, w, s, node, chosen, widths)
        split = best > 0
        place = np.cumsum(split) - 1
        level["feature"][use], level["cut"][use] = feature, cut
        level["child"][use[split]] = size + 2 * place[split]
        gains += np.bincount(feature[split], best[split], len(widths))
        rows = np.flatnonzero(split[node])
        node, w, s, kind = node[rows], w[rows], s[rows], kind[rows]
        right = x[feature[node], rows] > cut[node]
        node, k = 2 * place[node] + right, 2 * int(split.sum())
    return np.concatenate(levels), gains


def _grow_tops(rows: DataFrame, widths: Sequence[int], per_split: int | None, trees: int, seed: int, group_rows: int) -> tuple[list[np.ndarray], list[list[float]]]:
    """Split the nodes of more than ``group_rows`` rows, a level of all trees in each pass."""
    tops, gains = [np.zeros(1, NODE) for _ in range(trees)], np.zeros((trees, len(widths)))
    large = {tree: [0] for tree in range(trees)} if rows.count() > group_rows else {}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {tree: [np.zeros(len(nodes), np.int64), np.zeros((2, len(nodes), sum(widths)))] for tree, nodes in large.items()}
        for pdf in batches:
            x = _matrix(pdf["_bins"]) if len(pdf) else None
            for tree, nodes in large.items() if len(pdf) else ():
                drawn, w, s = _sample(pdf, tree)
                place = np.full(len(tops[tree]), -1)
                place[nodes] = np.arange(len(nodes))
                node = place[_reached(x[drawn], tops[tree])]
                inside = node >= 0
                node, bins, values = node[inside], x[drawn[inside]], (w[inside], s[inside])
                found[tree][0] += np.bincount(node, minlength=len(nodes))
                found[tree][1] += np.concatenate([_sums(bins[:, f], node, values, len(nodes), n) for f, n in enumerate(widths)], 2)
        for tree, (n, total) in found.items():
            yield pd.DataFrame({"tree": tree, "node": large[tree], "n": n, "sums": [total[:, i].ravel() for i in range(len(n))]})

    def split(parts: pd.DataFrame) -> pd.DataFrame:
        tree, node = int(parts["tree"].iloc[0]), int(parts["node"].iloc[0])
        # Sorted, so that rounding doesn't depend on the order of arrival.
        total = np.sort(np.stack(parts["sums"]), axis=0).sum(0).reshape(2, 1, -1)
        best = (0.0, 0, 0)
        chosen = _chosen(np.random.default_rng([seed, tree, node, 1]), 1, widths, per_split)[0]
        for f, part in enumerate(np.split(total, np.cumsum(widths)[:-1], axis=2)):
            if chosen[f] and widths[f] > 1:
                cut, gain = _best_cuts(part)
                best = max(best, (float(gain[0]), -f, int(cut[0])))
        splits = [(tree, node, best[0], -best[1], best[2])] if parts["n"].sum() > group_rows else []
        return pd.DataFrame(splits, columns=["tree", "node", "gain", "feature", "cut"])

    while large:
        found = rows.mapInPandas(sums, "tree int, node long, n long, sums array<double>").groupBy("tree", "node")
        splits = found.applyInPandas(split, "tree int, node long, gain double, feature int, cut int").collect()
        large = {}
        for r in sorted(splits):
            top = tops[r["tree"]]
            if not r["gain"]:
                top["child"][r["node"]] = -1
                continue
            top[r["node"]] = (r["feature"], r["cut"], len(top), 0)
            gains[r["tree"], r["feature"]] += r["gain"]
            large.setdefault(r["tree"], []).extend([len(top), len(top) + 1])
            tops[r["tree"]] = np.concatenate([top, np.zeros(2, NODE)])
    return tops, gains.tolist()
