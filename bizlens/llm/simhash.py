"""Near-duplicate groups by 64-bit SimHash fingerprints and pivot distances.

Fingerprints a few bits apart agree on at least two of five bit blocks, so those
that share two blocks are compared.  Each fingerprint carries its distances to
fixed reference fingerprints (the pivots).  Two fingerprints cannot be closer than
the difference of their distances to any pivot, so the largest difference discards
most pairs, and counting differing bits confirms the rest.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import stored
from bizlens.llm.components import connected_components

SEED = 42
PIVOTS = tuple(int(p) for p in np.random.default_rng(5).integers(-(2**63), 2**63, 8))
#: Fingerprints compared in one piece of work; larger groups are compared piece against piece.
TILE_ROWS = 2048
#: Up to this size a group's links are all reported; a larger one reports one for each member.
SMALL_GROUP = 6
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the whole text as a signed 64-bit number; without words 0.

    A-Z are lower-cased, words are separated by ASCII white space, and every
    shingle counts as often as it occurs.  A bit is set if more than half the
    shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(len(words) - shingle_words + 1, 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, shingles, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words)), strict=False) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > shingles, bitorder="little").view("<i8")[0])


def simhash(text: str, shingle_words: int = 3) -> Column:
    """Fingerprint of the whole text in column ``text``."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(F.col(text))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): fingerprint and component_id.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Null and empty texts share fingerprint 0.  Repeated ids are kept; a
    null id never names a component unless the component has no other.
    """
    hashed = stored(documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "fingerprints")
    first = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    linked = linked.withColumnRenamed("node", "fingerprint")
    named = first.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = named.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` (with text) with the first row of each near-duplicate group, all columns unchanged.

    Rows are told apart by their place in the table, so repeated or null ids do no
    harm.  Null and empty texts are one group.
    """
    numbered = stored(
        documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-texts"
    )
    groups = near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "document.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return numbered.join(first, "row", "left_semi").select("document.*")


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprints`` at most ``max_bits`` bits apart.

    Not every close pair gets a link of its own, but each is connected.
    """
    blocks = np.array_split(np.arange(64), max_bits + 2)
    masks = [sum(1 << int(bit) for bit in [*a, *b]) for a, b in itertools.combinations(blocks, 2)]
    value = F.col("fingerprint")
    keys = [F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(_signed(mask)))) for i, mask in enumerate(masks)]
    distances = [F.shiftleft(F.bit_count(value.bitwiseXOR(F.lit(p))).cast("long"), 8 * i) for i, p in enumerate(PIVOTS)]
    table = distances[0]
    for distance in distances[1:]:
        table = table.bitwiseOR(distance)
    rows = fingerprints.select("fingerprint", table.alias("distances"), F.explode(F.array(*keys)).alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    pieces = F.ceil(F.col("members") / TILE_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), pieces)
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            last = int(np.searchsorted(rows.tile, rows.tile.iloc[-1])) if len(rows) else 0
            kept = rows.iloc[last:]
            yield _links(rows.iloc[:last], max_bits)
        if kept is not None:
            yield _links(kept, max_bits)

    return (
        rows.join(shared, "key")
        .select(F.explode(tiles).alias("tile"), "fingerprint", "distances")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInPandas(link, "a long, b long")
    )


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links within the tiles of ``rows``, which are sorted by tile."""
    tile, value = rows.tile.to_numpy(), rows.fingerprint.to_numpy().view(np.uint64)
    table = rows.distances.to_numpy().copy().view(np.int8).reshape(-1, len(PIVOTS))
    starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]]) if len(tile) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(tile)])
    left, right = [], []
    small = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
    for ahead in range(1, SMALL_GROUP):
        a = small[small + ahead < len(tile)]
        a = a[tile[a] == tile[a + ahead]]
        a = a[_close(table[a], table[a + ahead], value[a], value[a + ahead], max_bits)]
        left.append(value[a])
        right.append(value[a + ahead])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        for root, members in _clusters(value[start : start + size], table[start : start + size], max_bits):
            left.append(np.full(len(members), root))
            right.append(members)
    a, b = (np.concatenate([*side, np.empty(0, np.uint64)]).astype(np.uint64).view(np.int64) for side in (left, right))
    return pd.DataFrame({"a": a, "b": b})


def _close(table_a, table_b, value_a, value_b, max_bits: int) -> np.ndarray:
    near = np.abs(table_a - table_b).max(axis=1) <= max_bits
    near[near] = np.bitwise_count((value_a ^ value_b)[near]) <= max_bits
    return near


def _clusters(value: np.ndarray, table: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each connected cluster of a tile as its first fingerprint and the others."""
    rest = np.arange(len(value))
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached, members = [root], []
        while reached and len(rest):
            at = reached.pop()
            hit = _close(table[rest], table[at], value[rest], value[at], max_bits)
            reached.extend(rest[hit])
            members.append(rest[hit])
            rest = rest[~hit]
        if members and len(found := np.concatenate(members)):
            yield value[root], value[found]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits
