"""Ranked lexical search of many items at once by dense matrix products.

The items' terms are a compact vocabulary.  Every document is reduced once to its
counts of those terms; tiles of documents then become dense matrices of impacts,
which one matrix product multiplies with the items' term weights.  All values are
whole numbers and a product covers so few terms that its sums stay below 2^53, so
float64 arithmetic is exact and equal scores are truly equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.common import stored

#: Bytes of a term: ASCII letters and digits and everything beyond ASCII; A-Z are lower-cased, the rest separates.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: An impact is below this, whatever the document.
IMPACT_LIMIT = 1_000_000
DOCUMENT_TILE = 512
VOCABULARY_TILE = 4096
ITEM_TILE = 512
RESULT = "item_id long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """All terms of a whole text in order, as UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def rank_documents(documents: DataFrame, items: DataFrame, best: int = 50, block_chars: int = 8_000_000) -> DataFrame:
    """The ``best`` documents (doc_id, text) of each item (item_id, text): item_id, rank, doc_id, score.

    The score adds, over the item's terms, weight times impact: rare terms weigh
    more, further occurrences add less and less, and long documents count less.
    Only scores above 0 are ranked, equal ones by ascending doc_id.  Null texts have
    no terms; rows of one item_id are one item; documents and items without an id are
    not ranked, though such documents count in the statistics.

    Items are searched in blocks of about ``block_chars`` characters.  A block's
    vocabulary travels to all tasks and reads the documents once, so memory does not
    grow with the number of items.
    """
    known = items.select("item_id", "text").dropna()
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(-(-chars // block_chars), 1)
    found = []
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        vocabulary: dict[bytes, int] = {}
        wanted: dict[int, set[int]] = {}
        for item, text in zip(part.item_id, part.text, strict=True):
            wanted.setdefault(int(item), set()).update(vocabulary.setdefault(t, len(vocabulary)) for t in terms(text))
        found.append(stored(_search(documents, {i: sorted(t) for i, t in sorted(wanted.items())}, vocabulary, best), "ranked"))
    return reduce(DataFrame.unionByName, found)


def _search(documents: DataFrame, items: dict[int, list[int]], vocabulary: dict[bytes, int], best: int) -> DataFrame:
    counts = stored(documents.select("doc_id", _term_counts("text", vocabulary).alias("counts")).select("doc_id", "counts.*"), "term-counts")
    with_terms, total = counts.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the block's vocabulary.
    for term, number in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = number
    weight = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    tops = counts.where("doc_id IS NOT NULL AND size(terms) > 0").mapInPandas(_best_of_tiles(items, weight, with_terms, total, best), RESULT)
    # Tasks' best lists are merged in two steps, so that no task receives all lists of an item.
    order = [F.desc("score"), F.asc("doc_id")]
    share = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    tops = tops.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= best)
    tops = tops.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= best)
    return tops.select("item_id", "rank", "doc_id", "score")


def _term_counts(text: str, vocabulary: dict[bytes, int]) -> Column:
    """A text's number of terms, and which terms of ``vocabulary`` it holds how often."""

    @F.pandas_udf("size long, terms array<int>, times array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = terms(text)
            held = {vocabulary[t]: n for t, n in Counter(found).items() if t in vocabulary}
            rows.append((len(found), list(held), list(held.values())))
        return pd.DataFrame(rows, columns=["size", "terms", "times"])

    return count(F.col(text))


def _best_of_tiles(items: dict[int, list[int]], weight: np.ndarray, documents: int, total: int, best: int):
    """A task's best documents for each item, from products of item tiles and document tiles."""
    item_ids = np.array(list(items), np.int64)
    # Sums over a tile of terms stay below 2^53.
    width = max(min(VOCABULARY_TILE, 2**53 // (IMPACT_LIMIT * max(int(weight.max(initial=1)), 1))), 1)

    def tiles() -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
        """Each item tile's first row, and its weights over each tile of its own vocabulary."""
        for first in range(0, len(item_ids), ITEM_TILE):
            wanted = [items[i] for i in item_ids[first : first + ITEM_TILE].tolist()]
            own = np.unique(np.concatenate([np.array(t, np.int64) for t in wanted]))
            if not len(own):
                continue
            parts = []
            for at in range(0, len(own), width):
                columns = own[at : at + width]
                matrix = np.zeros((len(wanted), len(columns)))
                for row, held in enumerate(wanted):
                    inside = np.flatnonzero(np.isin(columns, held))
                    matrix[row, inside] = weight[columns[inside]]
                parts.append((columns, matrix))
            yield first, parts

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = list(tiles())
        least = np.zeros(len(item_ids), np.int64)
        kept = [np.empty((3, 0), np.int64)]
        for batch in batches:
            for at in range(0, len(batch), DOCUMENT_TILE):
                part = batch.iloc[at : at + DOCUMENT_TILE]
                doc_id, impact = part.doc_id.to_numpy(np.int64), _impacts(part, len(weight), documents, total)
                for first, parts in weights:
                    score = sum((matrix @ impact[columns]).astype(np.int64) for columns, matrix in parts)
                    floor = least[first : first + len(score), None]
                    row, column = np.nonzero((score >= floor) & (score > 0))
                    kept.append(np.stack([row + first, doc_id[column], score[row, column]]))
            if sum(k.shape[1] for k in kept) > 4 * best * len(item_ids):
                kept = [_best(np.concatenate(kept, axis=1), best, least)]
        row, doc_id, score = _best(np.concatenate(kept, axis=1), best, least)
        yield pd.DataFrame({"item_id": item_ids[row], "doc_id": doc_id, "score": score})

    return search


def _impacts(part: pd.DataFrame, size: int, documents: int, total: int) -> np.ndarray:
    """Impact of every vocabulary term in every document of ``part``, terms by rows."""
    held = part.terms.map(len).to_numpy()
    length = np.array([50 + 50 * int(n) * documents // total for n in part["size"]], np.int64)
    times = np.concatenate(part.times.to_list()).astype(np.int64)
    impact = np.zeros((size, len(part)))
    impact[np.concatenate(part.terms.to_list()), np.repeat(np.arange(len(part)), held)] = (
        1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, held))
    )
    return impact


def _best(rows: np.ndarray, best: int, least: np.ndarray) -> np.ndarray:
    """The best (item, doc_id, score) of each item; raises ``least`` to the score of its last place."""
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]]) if rows.shape[1] else np.empty(0, int)
    place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.r_[starts, rows.shape[1]]))
    last = place == best - 1
    least[rows[0, last]] = rows[2, last]
    return rows[:, place < best]
