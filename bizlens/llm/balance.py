"""Dealing indivisible groups of documents to shards of nearly equal size.

Karmarkar-Karp differencing: every group starts as a partial partition with one
filled shard.  The two partial partitions of the largest spread are combined over
and over, the fullest shard of one with the emptiest of the other, until one is
left.  Large groups take part one by one; the many small ones are first tied into
small bundles, so a bounded number of pieces levels the shards however large a
single group is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.common import stored


def difference_partition(sizes: list[list[int]]) -> list[list[int]]:
    """Combine partial partitions (each a list of shard sizes) into one.

    Returns, for each of them, the final shard of each of its shards.
    """
    if not sizes:
        return []
    shards = len(sizes[0])
    # A node holds its shards from fullest to emptiest; children say where each came from.
    nodes: list[tuple] = []
    heap = []
    for item, loads in enumerate(sizes):
        order = sorted(range(shards), key=lambda s: -loads[s])
        sorted_loads = [loads[s] for s in order]
        nodes.append((item, order))
        heap.append((sorted_loads[-1] - sorted_loads[0], item, sorted_loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, one, a = heapq.heappop(heap)
        _, two, b = heapq.heappop(heap)
        joined = [a[s] + b[-1 - s] for s in range(shards)]
        order = sorted(range(shards), key=lambda s: -joined[s])
        loads = [joined[s] for s in order]
        nodes.append((one, two, order))
        heapq.heappush(heap, (loads[-1] - loads[0], len(nodes) - 1, loads))
    placed: list[list[int]] = [[] for _ in sizes]
    open_ = [(len(nodes) - 1, list(range(shards)))]
    while open_:
        at, final = open_.pop()
        node = nodes[at]
        if at < len(sizes):
            for rank, shard in enumerate(node[1]):
                if not placed[at]:
                    placed[at] = [0] * shards
                placed[at][shard] = final[rank]
        else:
            one, two, order = node
            back = [0] * shards
            for rank, s in enumerate(order):
                back[s] = final[rank]
            open_ += [(one, back), (two, back[::-1])]
    return placed


def balanced_shards(documents: DataFrame, shards: int = 8, bundles: int = 20_000) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): size, text_crc32, shard and slot.

    The size is the text's UTF-8 bytes plus 1.  Rows of equal text are one group
    and share a shard (null and empty texts are equal); the shards' total sizes are
    nearly equal, unless one group alone exceeds a shard's share.  Slots number a
    shard's rows from 0 without gaps.  Groups smaller than a ``bundles``-th of all
    bytes are dealt in that many bundles.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("group"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-rows",
    ).withColumn("bundle", F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("int"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * bundles >= total
    # At most ``bundles`` large groups and as many bundles reach the driver.
    pieces = (
        rows.groupBy("group", "bundle")
        .agg(F.sum("size").alias("size"))
        .groupBy(F.when(large, F.col("group")).alias("group"), F.when(~large, F.col("bundle")).alias("bundle"))
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    pieces.sort(key=lambda p: (-p["size"], p.group or "", p.bundle or 0))
    final = [lanes[0] for lanes in difference_partition([[p["size"]] + [0] * (shards - 1) for p in pieces])]
    of_group = [(p.group, shard) for p, shard in zip(pieces, final, strict=True) if p.group is not None]
    of_bundle = [(p.bundle, shard) for p, shard in zip(pieces, final, strict=True) if p.group is None]
    placed = rows.join(F.broadcast(spark.createDataFrame(of_group, "group string, group_shard int")), "group", "left").join(
        F.broadcast(spark.createDataFrame(of_bundle, "bundle int, bundle_shard int")), "bundle", "left"
    )
    shard = F.coalesce("group_shard", "bundle_shard").alias("shard")
    return _numbered(placed.select("doc_id", "size", "text_crc32", shard, "row"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Slots within each shard: rows are ranked among those of one scan task, then shifted by earlier tasks' counts."""
    rows = rows.withColumn("task", F.shiftright("row", 33))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "task").agg(F.count("*").alias("rows"))
    first = counts.select("shard", "task", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_slot"))
    rank = F.row_number().over(Window.partitionBy("shard", "task").orderBy("row"))
    return (
        rows.withColumn("rank", rank)
        .join(first, ["shard", "task"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - 1).alias("slot"))
    )
