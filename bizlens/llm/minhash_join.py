"""Near-duplicate documents by MinHash: an inverted join over signature coordinates.

A signature has ``COORDINATES`` least hashes of a document's word shingles; two
documents agree on a coordinate with a chance equal to their similarity.  Documents
are posted under their (coordinate, value) pairs.  Two that agree on
``LEAST_MATCHES`` coordinates also share one of the rarest of their pairs (the
prefix), so only those lists are kept; documents whose pairs are shared too seldom
to reach the threshold are skipped.  Within a list, coordinates that agree are
counted, and what reaches the threshold is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import stored
from bizlens.llm.components import connected_components
from bizlens.llm.group_links import TileLinks, links_within_groups, spanning_links

COORDINATES = 64
#: Documents of similarity 0.8 agree on fewer coordinates with a chance below 2 in 10 million.
LEAST_MATCHES = 32
FACTORS = np.random.default_rng(17).integers(0, 2**63, COORDINATES + 8, np.uint64) * np.uint64(2) + np.uint64(1)
#: Documents of one posting list that are compared in one piece of work.
LIST_TILE = 4096
#: Shingles of the documents whose full sets are compared in one piece of work.
SET_TILE = 1_000_000
#: Up to this size posting lists are compared many at a time.
SHORT_LIST = 6
SHINGLES_AT_ONCE = 1 << 14


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes.

    A-Z are lower-cased and words are separated by ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(shingle_words, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTORS[COORDINATES + i % 8] + hashes[i : len(words) - size + 1 + i]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * FACTORS[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's random order over ``shingles``."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    turned = shingles ^ (shingles >> np.uint64(31))
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = turned[at : at + SHINGLES_AT_ONCE, None] * FACTORS[:COORDINATES]
        np.minimum(least, part.min(axis=0), out=least)
    return least


def near_duplicates(documents: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Rows are linked if their sets of distinct shingles share at least ``percent`` of
    their union.  ``component_id`` is the smallest doc_id reachable over links, the
    row's own included, and ``kept`` marks the rows that bear it.  Null and empty
    texts and texts of white space have no shingles and are linked with nothing.
    Rows of one id stay separate rows; a null id names a component only if it has no
    other.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    known = stored(texts.select("doc_id", "text_key", _sketch("text", shingle_words).alias("sketch")).select("doc_id", "text_key", "sketch.*"), "signatures")
    # Documents of equal sets are one item from here on.
    sets = known.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("source"), F.first("least").alias("least")
    )
    sets = stored(sets, "shingle-sets")
    candidates = connected_components(_agreeing(sets)).select(F.col("node").alias("set_key"), F.col("component").alias("group"))
    sources = sets.join(candidates, "set_key").select("group", F.col("set_key").alias("item"), F.col("n_shingles").alias("weight"), "source.*")
    same = texts["doc_id"].eqNullSafe(sources["doc_id"]) & (texts["text_key"] == sources["text_key"])
    members = stored(texts.join(sources, same).select("group", "item", "weight", F.col("text").alias("body")), "candidates")
    links = connected_components(links_within_groups(members, _set_links(shingle_words, percent), SET_TILE))
    linked = sets.join(links, F.col("set_key") == F.col("node")).select("set_key", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    alone = sets.join(linked, "set_key", "left_anti").select("set_key", F.col("first_id").alias("smallest"))
    named = linked.join(smallest, "component").select("set_key", "smallest").unionByName(alone)
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("smallest"))
    return known.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _sketch(text: str, shingle_words: int) -> Column:
    """Size, key and signature of each text's shingle set; the key of an empty set is null."""

    @F.pandas_udf("n_shingles long, set_key long, least binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, shingle_words)
            key = xxhash.xxh64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None
            rows.append((len(shingles), key, signature(shingles).tobytes() if len(shingles) else None))
        frame = pd.DataFrame(rows, columns=["n_shingles", "set_key", "least"])
        return frame.astype({"set_key": "Int64"})

    return sketch(F.col(text))


def _agreeing(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all ``sets`` (set_key, least) agreeing on enough coordinates."""
    posted = sets.select("set_key", F.explode(_pairs("least")).alias("pair"))
    shared = posted.groupBy("pair").agg(F.count("*").alias("documents")).where("documents > 1")
    # Pairs that occur once cannot meet another; they come first in the order of rarity.
    met = posted.join(shared, "pair").groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("documents", "pair"))).alias("pairs"))
    prefix = F.slice("pairs", 1, F.size("pairs") - LEAST_MATCHES + 1)
    lists = met.where(F.size("pairs") >= LEAST_MATCHES).select("set_key", prefix.alias("prefix"))
    rows = lists.join(sets.select("set_key", _brief("least").alias("body")), "set_key").select(
        F.explode("prefix.pair").alias("group"), F.col("set_key").alias("item"), F.lit(1).alias("weight"), "body"
    )
    return links_within_groups(stored(rows, "postings"), _signature_links, LIST_TILE)


def _pairs(least: str) -> Column:
    """A number for each (coordinate, value) of a signature."""
    value = lambda i: F.substring(F.col(least), i * 8 + 1, 8)
    return F.transform(F.sequence(F.lit(0), F.lit(COORDINATES - 1)), lambda i: F.xxhash64(i, value(i)))


def _brief(least: str) -> Column:
    """The signature cut to 16 bits for each coordinate, enough to count which agree."""

    @F.pandas_udf("binary")
    def cut(values: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(v, np.uint64).astype(np.uint16).tobytes() for v in values], dtype=object)

    return cut(F.col(least))


def _signature_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within posting lists: rows (tile, item, body) that agree on enough coordinates."""
    tile, item = rows.tile.to_numpy(), rows.item.to_numpy()
    values = np.frombuffer(b"".join(rows.body), np.uint16).reshape(-1, COORDINATES)
    near = lambda a, b: (values[a] == values[b]).sum(axis=1) >= LEAST_MATCHES
    starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
    sizes = np.diff(np.r_[starts, len(tile)])
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    short = np.flatnonzero(np.repeat(sizes <= SHORT_LIST, sizes))
    for ahead in range(1, SHORT_LIST):
        a = short[short + ahead < len(tile)]
        a = a[tile[a] == tile[a + ahead]]
        a = a[near(a, a + ahead)]
        left.append(item[a])
        right.append(item[a + ahead])
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST], strict=True):
        for root, found in spanning_links(size, lambda at, rest, s=start: near(np.full(len(rest), s + at), s + rest)):
            left.append(np.full(len(found), item[start + root]))
            right.append(item[start + found])
    # One link is found in many lists.
    return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)}).drop_duplicates()


def _set_links(shingle_words: int, percent: int) -> TileLinks:
    """Links of the texts in a tile whose full shingle sets are alike."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, group in rows.groupby("tile", sort=False):
            item = group.item.to_numpy()
            sets = [shingle_set(text, shingle_words) for text in group.body]
            size = np.array([len(s) for s in sets])
            starts = np.r_[0, np.cumsum(size)]
            number = np.unique(np.concatenate(sets), return_inverse=True)[1]
            present = np.zeros(len(number), bool)

            def near(at: int, rest: np.ndarray) -> np.ndarray:
                close = np.minimum(size[rest], size[at]) * 100 >= percent * np.maximum(size[rest], size[at])
                own = number[starts[at] : starts[at + 1]]
                present[own] = True
                both = np.array([np.count_nonzero(present[number[starts[i] : starts[i + 1]]]) for i in rest[close]], np.int64)
                present[own] = False
                close[close] = 100 * both >= percent * (size[rest[close]] + size[at] - both)
                return close

            for root, found in spanning_links(len(item), near):
                left.append(np.full(len(found), item[root]))
                right.append(item[found])
        return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})

    return find
