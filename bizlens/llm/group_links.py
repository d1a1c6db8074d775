"""Links between the alike members of groups, however large a group is.

Members of a group meet in tiles of bounded weight.  A group that fits one tile is
compared whole.  A larger one is dealt over several tiles, each with a copy of one
member common to all, so that what is alike in many tiles grows together.  The
members still apart from the group's largest cluster are then compared with the
whole group, piece against piece, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import spread, stored
from bizlens.llm.components import connected_components

#: Finds links (a, b) within each tile of rows (tile, item, body) sorted by tile.
TileLinks = Callable[[pd.DataFrame], pd.DataFrame]


def links_within_groups(rows: DataFrame, find_links: TileLinks, tile_weight: int) -> DataFrame:
    """Links (a, b) that connect all alike items of each group of ``rows`` (group, item, weight, body).

    Not every alike pair gets a link of its own, but each is connected.  ``rows`` is
    read several times, so it should come from stored data.
    """
    groups = (
        rows.groupBy("group")
        .agg(F.count("*").alias("members"), F.sum("weight").alias("total"), F.min_by("item", F.xxhash64("item")).alias("common"))
        .where("members > 1")
        .select("group", "common", F.ceil(F.col("total") / tile_weight).alias("pieces"))
    )
    joined = rows.join(groups, "group")
    own = F.pmod(F.xxhash64("item", F.lit(1)), F.col("pieces"))
    dealt = F.when(F.col("item") == F.col("common"), _numbers("pieces")).otherwise(F.array(own))
    tiles = F.transform(dealt, lambda piece: F.xxhash64("group", piece))
    links = stored(_compare(joined.withColumn("tiles", tiles), find_links), "links")
    large = joined.where("pieces > 1")
    if large.isEmpty():
        return links
    named = large.join(connected_components(links).withColumnRenamed("node", "item"), "item", "left")
    named = named.withColumn("component", F.coalesce("component", "item"))
    weights = named.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    largest = weights.groupBy("group").agg(F.max_by("component", F.struct("weight", "component")).alias("largest"), F.sum("weight").alias("all"), F.max("weight").alias("most"))
    apart = largest.where("all > most").select("group", "largest", F.ceil((F.col("all") - F.col("most")) / tile_weight).alias("apart_pieces"))
    left = F.pmod(F.xxhash64("item", F.lit(2)), F.col("apart_pieces"))
    tile = lambda piece, other: F.xxhash64("group", piece, other)
    beside = F.transform(_numbers("apart_pieces"), lambda other: tile(own, other))
    across = F.transform(_numbers("pieces"), lambda piece: tile(piece, left))
    tiles = F.when(F.col("component") == F.col("largest"), beside).otherwise(F.array_union(beside, across))
    return links.unionByName(_compare(named.join(apart, "group").withColumn("tiles", tiles), find_links))


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect the alike ones of ``count`` items: an item and those found from it.

    ``near(at, rest)`` marks the items in ``rest`` that are like item ``at``.  Items
    already connected are never compared with each other.
    """
    rest = np.arange(count)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            hit = near(at, rest)
            if hit.any():
                yield at, rest[hit]
                reached.extend(rest[hit])
                rest = rest[~hit]


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _compare(rows: DataFrame, find_links: TileLinks) -> DataFrame:
    """Run ``find_links`` on whole tiles; ``rows`` has the tiles each item goes to."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = int(np.searchsorted(batch.tile, batch.tile.iloc[-1]))
            if last or (kept and kept[-1].tile.iloc[-1] != batch.tile.iloc[0]):
                yield find_links(pd.concat([*kept, batch.iloc[:last]], ignore_index=True))
                kept = []
            kept.append(batch.iloc[last:])
        if kept:
            yield find_links(pd.concat(kept, ignore_index=True))

    tiles = spread(rows.select(F.explode("tiles").alias("tile"), "item", "body"), "tile")
    return tiles.sortWithinPartitions("tile").mapInPandas(link, "a long, b long")
