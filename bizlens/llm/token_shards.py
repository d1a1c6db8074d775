"""Token sequences written in training order, as binary shards of a fixed stride.

The ids of each task's documents form a stream that is cut into sequences.  A keyed
Feistel permutation gives every sequence its slot in the training order, walking
on until it lands inside the range, so the order can be computed either way and
nothing is sorted at random.  Shard s holds the slots from s times the shard size;
a sequence lies at a multiple of the stride, so a reader can go on from any step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bizlens.llm.common import stored
from bizlens.llm.tokens import document_ids, encoding
from bizlens.plans.workspace import new_run_dir

ROUNDS = 4
PIECES = "part int, place long, doc_id long, start long, length int, offset int"


def permuted(index: np.ndarray, size: int, key: int, inverse: bool = False) -> np.ndarray:
    """The slot of each index below ``size`` (or with ``inverse`` the index of each slot)."""
    half = max((max(size - 1, 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    value = np.asarray(index).astype(np.uint64)
    outside = np.ones(len(value), bool)
    while outside.any():
        left, right = value[outside] >> np.uint64(half), value[outside] & mask
        for k in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left, k) & mask), left
            else:
                left, right = right, left ^ (_mix(right, k) & mask)
        value[outside] = (left << np.uint64(half)) | right
        outside = value >= size
    return value.astype(np.int64)


def _mix(value: np.ndarray, key: np.uint64) -> np.ndarray:
    value = (value ^ key) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def stride(sequence_tokens: int) -> int:
    """Bytes from one sequence to the next: unsigned 16-bit little-endian ids and a line feed."""
    return 2 * sequence_tokens + 1


def write_token_shards(
    documents: DataFrame, vocabulary: bytes, path: str | None = None, sequence_tokens: int = 1024, shard_sequences: int = 16384, key: int = 1
) -> DataFrame:
    """Write ``documents`` (doc_id, text) as shards and return where each document's ids lie.

    One row per document and sequence: doc_id, start (the document's ids before this
    part), length, slot, shard, byte_offset in the shard's file, and the folder
    ``path`` (by default a fresh one on shared storage) with one file in
    ``shard=<n>`` for each shard.  Every document ends with id 0, and null texts
    count as empty; the last sequence of each task is filled up with 0.

    The documents are read twice, first to count the sequences, then to write them,
    which needs no copy of the ids on disk.  Both times go over one RDD, whose
    partitions are fixed when it is made; ``documents`` should come from storage, so
    that a partition's rows keep their order.
    """
    spark = documents.sparkSession
    if encoding(vocabulary).n_vocab > 1 << 16:
        raise ValueError("the vocabulary has more ids than 16 bits hold")
    path = path or new_run_dir(spark, "token-shards")
    rows = documents.select("doc_id", "text").rdd

    def pieces(part: int, rows: Iterator[Row]) -> Iterator[tuple]:
        for place, _, held in _sequences(rows, vocabulary, sequence_tokens):
            for piece in held:
                yield (part, place, *piece)

    held = stored(spark.createDataFrame(rows.mapPartitionsWithIndex(pieces), PIECES, verifySchema=False), "token-pieces")
    counts = held.groupBy("part").agg((F.max("place") + 1).alias("n")).orderBy("part").collect()
    # Two numbers for each task that has sequences.
    number = {r.part: r.n for r in counts}
    first = dict(zip(number, np.cumsum([0, *number.values()]).tolist(), strict=False))
    total = sum(number.values())
    if held.where("start = 0").count() != documents.count():
        raise RuntimeError("the documents changed while they were read")

    def sequences(part: int, rows: Iterator[Row]) -> Iterator[tuple]:
        slots = permuted(np.arange(number.get(part, 0)) + first.get(part, 0), total, key).tolist()
        for place, ids, _ in _sequences(rows, vocabulary, sequence_tokens):
            yield slots[place] // shard_sequences, slots[place], ids

    (
        spark.createDataFrame(rows.mapPartitionsWithIndex(sequences), "shard int, slot long, ids binary", verifySchema=False)
        .repartitionById(max(-(-total // shard_sequences), 1), F.col("shard"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("ids").cast("string").alias("value"))
        .write.partitionBy("shard")
        .option("lineSep", "\n")
        .text(path)
    )
    starts = F.broadcast(spark.createDataFrame(list(first.items()), "part int, first long"))
    return (
        held.join(starts, "part")
        .withColumn("slot", _slot(F.col("first") + F.col("place"), total, key))
        .select(
            "doc_id",
            "start",
            "length",
            "slot",
            F.floor(F.col("slot") / shard_sequences).cast("int").alias("shard"),
            (F.col("slot") % shard_sequences * stride(sequence_tokens) + F.col("offset") * 2).alias("byte_offset"),
            F.lit(path).alias("path"),
        )
    )


def _sequences(rows: Iterator[Row], vocabulary: bytes, size: int) -> Iterator[tuple[int, bytes, list[tuple]]]:
    """Each full sequence of a task's documents, and the last: its number, ids and (doc_id, start, length, offset)."""
    encoder, place = encoding(vocabulary), 0
    buffer, filled, held = np.zeros(size, "<u2"), 0, []
    for doc_id, text in rows:
        ids, start = document_ids(text, encoder), 0
        while start < len(ids):
            length = min(len(ids) - start, size - filled)
            buffer[filled : filled + length] = ids[start : start + length]
            held.append((doc_id, start, length, filled))
            start, filled = start + length, filled + length
            if filled == size:
                yield place, buffer.tobytes(), held
                place, filled, held = place + 1, 0, []
    if filled:
        buffer[filled:] = 0
        yield place, buffer.tobytes(), held


def _slot(index: Column, size: int, key: int) -> Column:
    @F.pandas_udf("long")
    def slot(indices: pd.Series) -> pd.Series:
        return pd.Series(permuted(indices.to_numpy(), size, key))

    return slot(index)
