"""Packing documents into training sequences by cutting-stock column generation.

A document's ids are cut into full sequences and one remainder.  How the
remainders share sequences is a cutting-stock problem over the histogram of their
lengths: a linear program weighs patterns (how many pieces of which length fill a
sequence), and a knapsack over the program's prices finds each better pattern.
The rounded patterns then take the pieces by their rank among those of equal
length.  The histogram has at most one row per length, whatever the corpus size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.common import stored
from bizlens.llm.tokens import document_ids, encoding

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, part_rank long"
)


def pack_documents(documents: DataFrame, vocabulary: bytes, capacity: int = 1024) -> DataFrame:
    """One row per piece of ``documents`` (doc_id, text): where it lies in which sequence.

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's; ``ids_crc32`` is the checksum of the ids as little-endian unsigned
    32-bit numbers; ``doc_tokens`` includes the end id 0 that closes every
    document.  Null texts count as empty: one piece with the end id.  Rows with
    equal or null ids are packed one by one.
    """
    pieces = stored(cut_documents(documents, vocabulary, capacity), "packing-pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first_rank = by_part.select(
        "length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first_rank")
    )
    histogram = {r.length: r.pieces for r in by_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = documents.sparkSession.createDataFrame(
        pattern_places(cutting_patterns(histogram, capacity)),
        "length long, from_rank long, to_rank long, first_sequence long, times long, first_offset long",
    )
    rank = F.col("first_rank") + F.col("part_rank")
    within = F.col("rank") - F.col("from_rank")
    # The places are bounded by the number of lengths times the lengths in a pattern.
    return (
        pieces.join(first_rank, ["length", "part"])
        .withColumn("rank", rank)
        .join(F.broadcast(places), "length")
        .where(F.col("rank").between(F.col("from_rank"), F.col("to_rank") - 1))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            (F.col("first_sequence") + within % F.col("times")).alias("sequence_id"),
            (F.col("first_offset") + F.floor(within / F.col("times")) * F.col("length")).alias("offset"),
        )
    )


def cut_documents(documents: DataFrame, vocabulary: bytes, capacity: int) -> DataFrame:
    """The pieces of each document, numbered per task and length (``part``, ``part_rank``)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = encoding(vocabulary), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows.doc_id.astype("Int64"), rows.text, strict=True):
                ids = document_ids(text, encoder)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    size = len(piece)
                    out.append((doc_id, start, size, zlib.crc32(piece), len(ids), part, seen[size]))
                    seen[size] += 1
            pieces = pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield pieces.astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def cutting_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: pieces}) for each pattern; together they hold exactly the histogram.

    The linear program's patterns are used as often as they go in whole; the few
    pieces left over, fewer than its patterns hold, are packed largest first.
    """
    sizes = np.array(sorted(histogram), dtype=int)
    left = np.array([histogram[s] for s in sizes], dtype=int)
    found = []
    if len(sizes):
        patterns, times = _solve(sizes, left.astype(float), capacity)
        for pattern, whole in zip(patterns.T, np.floor(times + 1e-6).astype(int), strict=True):
            whole = min([whole, *(left[pattern > 0] // pattern[pattern > 0])])
            if whole > 0:
                left = left - whole * pattern
                found.append((int(whole), pattern))
        found += _largest_first(sizes, left, capacity)
    return [
        (int(times), {int(s): int(n) for s, n in zip(sizes, pattern, strict=True) if n}) for times, pattern in found
    ]


def pattern_places(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, ...]]:
    """For each pattern and length: the ranks it takes, its first sequence and the offset there."""
    rows, taken, sequence = [], {}, 0
    for times, pattern in patterns:
        offset = 0
        for size, copies in sorted(pattern.items(), reverse=True):
            first = taken.get(size, 0)
            taken[size] = first + times * copies
            rows.append((size, first, taken[size], sequence, times, offset))
            offset += size * copies
        sequence += times
    return rows


def _largest_first(sizes: np.ndarray, demand: np.ndarray, capacity: int, whole: bool = True) -> list:
    """Fill each pattern with the largest pieces that fit, and use it until one length runs out.

    Not ``whole``: pieces may be split among patterns, and each pattern closes one
    length, so there are as many patterns as lengths (a basis of the program).
    """
    left, open_, found = demand.copy(), demand > 0 if whole else np.ones(len(sizes), bool), []
    while open_.any():
        pattern, free, rest = np.zeros(len(sizes), int), capacity, np.flatnonzero(open_)
        while len(rest := rest[: np.searchsorted(sizes[rest], free, side="right")]):
            i, rest = rest[-1], rest[:-1]
            pattern[i] = min(free // sizes[i], left[i]) if whole else free // sizes[i]
            free -= pattern[i] * sizes[i]
        used = np.flatnonzero(pattern)
        share = left[used] // pattern[used] if whole else left[used] / pattern[used]
        times = share.min()
        left[used] -= times * pattern[used]
        if whole:
            open_ = left > 0
        else:
            open_[used[share.argmin()]] = False
        found.append((times, pattern))
    return found


def _solve(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """The linear program by revised simplex: patterns as columns, and how often to use each.

    It ends when no pattern improves it, or within ``gap`` (and at least one
    sequence) of the lower bound that the best pattern's value gives.
    """
    start = _largest_first(sizes, demand, capacity, whole=False)
    basis = np.column_stack([p for _, p in start]).astype(float)
    times = np.array([t for t, _ in start], dtype=float)
    inverse = np.linalg.inv(basis)
    for _ in range(20 * len(sizes)):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(sizes, prices, capacity)
        bound = max(times.sum() / value, (sizes * demand).sum() / capacity)
        if value <= 1 + 1e-7 or times.sum() <= bound + max(bound * gap, 1):
            break
        change = inverse @ pattern
        rising = change > 1e-9
        ratio = np.full(len(times), np.inf)
        ratio[rising] = times[rising] / change[rising]
        leaves = int(ratio.argmin())
        step = max(ratio[leaves], 0.0)
        times -= step * change
        times[leaves] = step
        np.maximum(times, 0, out=times)
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot
        basis[:, leaves] = pattern
    return basis.astype(int), times


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the pattern of the highest total price within ``capacity``."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room], choice[room] = best[room - 1], -1
        if n := fitting[room]:
            values = best[room - sizes[:n]] + prices[:n]
            i = int(values.argmax())
            if values[i] > best[room]:
                best[room], choice[room] = values[i], i
    pattern, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        i = choice[room]
        if i < 0:
            room -= 1
        else:
            pattern[i] += 1
            room -= sizes[i]
    return float(best[capacity]), pattern
