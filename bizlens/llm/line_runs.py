"""Removing repeated runs of lines with a suffix array over line ids.

Lines that occur twice or more are ranked, and prefix doubling ranks ever longer
runs: a run of 2n lines is ranked by the ranks of its two halves.  Suffixes that
share their first lines lie side by side in that order and form an interval of
common prefixes.  Doubling ends as soon as the runs are long enough to count as a
passage, so the number of rounds does not depend on how long repeats get.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.common import stored


def drop_repeated_runs(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """``documents`` (with text) without later copies of line runs of ``least_words`` words or more.

    A maximal run of lines that also occurs earlier (in an earlier row, or above in
    the same text) is deleted if it has that many words; the first copy stays.
    ``removed_lines`` counts a row's deleted lines; a text that loses all of them is
    empty.  Other texts and all other columns stay as they are, nulls included.  A
    column named removed_lines is replaced.
    """
    numbered = stored(
        documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-texts"
    )
    removed = repeated_runs(numbered.select("row", "document.text"), least_words)
    ranges = removed.groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges"), F.sum(F.expr("last - first + 1")).cast("int").alias("lines")
    )
    lines = F.split("document.text", "\n", -1)
    kept = F.filter(lines, lambda _, at: ~F.exists("ranges", lambda r: at.between(r["first"], r["last"])))
    text = F.when(F.col("ranges").isNull(), F.col("document.text")).otherwise(F.array_join(kept, "\n"))
    others = [c for c in documents.columns if c != "removed_lines"]
    return (
        numbered.join(ranges, "row", "left")
        .withColumn("new_text", text)
        .select(
            *[F.col("new_text").alias(c) if c == "text" else F.col(f"document.`{c}`") for c in others],
            F.coalesce("lines", F.lit(0)).alias("removed_lines"),
        )
    )


def repeated_runs(texts: DataFrame, least_words: int) -> DataFrame:
    """Line ranges (row, first, last) to delete from ``texts`` (row, text), apart from each other."""
    lines = stored(text_lines(texts, least_words), "text-lines")
    places = stored(_first_ranks(lines), "line-ranks")
    # The shortest passages that begin or end at a line: any longer repeat is made of them.
    ahead = places.where("ahead > 0").select("row", F.col("line").alias("first"), F.col("ahead").alias("length"))
    behind = places.where("behind > 0").select("row", F.expr("line - behind + 1").alias("first"), F.col("behind").alias("length"))
    passages = ahead.unionByName(behind).distinct()
    longest = places.agg(F.greatest(F.max("ahead"), F.max("behind"))).first()[0] or 0
    ranks, size, found = places.select("row", "line", "rank"), 1, []
    while size <= longest:
        start = ranks.withColumnsRenamed({"line": "first", "rank": "start_rank"})
        end = ranks.select("row", F.col("line").alias("end_line"), F.col("rank").alias("end_rank"))
        found.append(
            passages.where(F.col("length").between(size, 2 * size - 1))
            .join(start, ["row", "first"])
            .withColumn("end_line", F.col("first") + F.col("length") - size)
            .join(end, ["row", "end_line"])
            .select("row", "first", "length", "start_rank", "end_rank")
        )
        if 2 * size <= longest:
            ranks = stored(_doubled(ranks, size), "line-ranks")
        size *= 2
    if not found:
        return texts.select("row", F.lit(0).alias("first"), F.lit(0).alias("last")).where(F.lit(False))
    copies = stored(reduce(DataFrame.unionByName, found), "repeated-passages")
    same = ["length", "start_rank", "end_rank"]
    original = copies.groupBy(*same).agg(F.min(F.struct("row", "first")).alias("original"), F.count("*").alias("n"))
    later = copies.join(original.where("n > 1"), same).where(F.struct("row", "first") > F.col("original"))
    return _merged(later.select("row", "first", F.expr("first + length - 1").alias("last")))


def text_lines(texts: DataFrame, least_words: int) -> DataFrame:
    """Each line's id, and how many lines from it on (``ahead``) or up to it (``behind``) hold ``least_words`` words (0: none do)."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_text_lines(row, text, least_words) for row, text in zip(batch.row, batch.text, strict=True) if text is not None]
            if parts:
                yield pd.DataFrame(np.concatenate(parts), columns=["row", "line", "id", "ahead", "behind"])

    return texts.mapInPandas(split, "row long, line int, id long, ahead int, behind int")


def _text_lines(row: int, text: str, least_words: int) -> np.ndarray:
    lines = text.split("\n")
    total = np.cumsum([0] + [len(line.split()) for line in lines])
    at = np.arange(len(lines))
    end = np.searchsorted(total, total[:-1] + least_words)
    begin = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    ids = np.array([xxhash.xxh3_64_intdigest(line.encode()) for line in lines], np.uint64).view(np.int64)
    ahead, behind = np.where(end <= len(lines), end - at, 0), np.where(begin >= 0, at - begin + 1, 0)
    return np.column_stack([np.full(len(lines), row), at, ids, ahead, behind])


def _first_ranks(lines: DataFrame) -> DataFrame:
    """Lines that occur more than once, with their id's place in the order of all such lines."""
    ids = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").withColumn("bucket", F.shiftright("id", 52))
    # 4,096 buckets of the id order; each starts after the lines of the buckets before it.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = ids.groupBy("bucket").agg(F.sum("n").alias("lines"))
    starts = starts.select("bucket", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("start"))
    before = F.sum("n").over(Window.partitionBy("bucket").orderBy("id")) - F.col("n")
    ranks = ids.withColumn("before", before).join(F.broadcast(starts), "bucket")
    return lines.join(ranks.select("id", (F.col("start") + F.col("before")).alias("rank")), "id").drop("id")


def _doubled(ranks: DataFrame, size: int) -> DataFrame:
    """Ranks of runs of 2 * ``size`` lines that occur more than once, from those of ``size`` lines."""
    second = ranks.select("row", (F.col("line") - size).alias("line"), F.col("rank").alias("second"))
    pairs = ranks.join(second, ["row", "line"])
    groups = pairs.groupBy("rank", "second").agg(F.count("*").alias("n")).where("n > 1")
    before = F.sum("n").over(Window.partitionBy("rank").orderBy("second")) - F.col("n")
    ranked = groups.select("rank", "second", (F.col("rank") + before).alias("new_rank"))
    return pairs.join(ranked, ["rank", "second"]).select("row", "line", F.col("new_rank").alias("rank"))


def _merged(ranges: DataFrame) -> DataFrame:
    """Overlapping and touching ranges of a row as one."""
    order = Window.partitionBy("row").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (
        ranges.withColumn("opens", opens)
        .withColumn("group", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "group")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("row", "first", "last")
    )
