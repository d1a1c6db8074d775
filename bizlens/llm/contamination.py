"""Finding benchmark passages in training text, edited copies included.

Where a text holds any three words in a row of a test item, Smith-Waterman
alignment compares the item with the words around them, so changed, missing or
added words lower the score instead of hiding the copy.  Common phrases lead to
many places without a copy; there the item's words that occur at all already bound
the score, and only places that can reach the least score are aligned.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import stored

#: Characters of scripts without spaces between words: each counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
SEED_WORDS = 3
MATCHES = "array<struct<item_id: long, score: double, first_word: int, last_word: int>>"


@dataclass
class ItemIndex:
    """A bounded block of test items: their words as numbers, and where their triples lie."""

    vocabulary: dict[str, int] = field(default_factory=dict)
    #: Each item's id, its words, and the score a passage needs.
    items: dict[int, tuple[int, np.ndarray, float]] = field(default_factory=dict)
    triples: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    places: list[list[tuple[int, int]]] = field(default_factory=list)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """One number for each triple of word numbers; negative if a word is in no item."""
        size = len(self.vocabulary) + 1
        a, b, c = (words[i : len(words) - SEED_WORDS + 1 + i] for i in range(SEED_WORDS))
        return np.where((a > 0) & (b > 0) & (c > 0), (a * size + b) * size + c, -1)

    def words(self, text: str) -> np.ndarray:
        found = WORD.findall(text.lower())
        return np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a text that begin an item's triple, and the triple's number."""
        if len(words) < SEED_WORDS or not len(self.triples):
            return np.empty(0, int), np.empty(0, int)
        codes = self.codes(words)
        at = np.flatnonzero(codes >= 0)
        found = np.minimum(np.searchsorted(self.triples, codes[at]), len(self.triples) - 1)
        same = self.triples[found] == codes[at]
        return at[same], found[same]


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    least_score: float = 0.5,
    least_words: int = 8,
    block_chars: int = 8_000_000,
) -> DataFrame:
    """``documents`` (with text) and a column ``passages``: the items each whole text holds.

    A passage has the item's id, the alignment score as a share of an exact copy's
    (``least_score`` or more), and the first and last word aligned.  Words are
    compared without case and punctuation; a match counts 1, a changed, missing or
    added word -1.  Items of fewer than ``least_words`` words are found as exact copies
    only.  Items of one or two words, too short to be evidence, and null texts match
    nothing.  A column named passages is replaced.

    Items travel to the tasks in blocks of about ``block_chars`` characters, and
    each block is held against all documents.  Between blocks the documents are written
    to shared storage, so only one block is ever held in memory.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    found = documents.withColumn("passages", F.array().cast(MATCHES))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        more = _passages("text", _index(part, least_score, least_words))
        found = found.withColumn("passages", F.concat("passages", more))
        if block + 1 < blocks:
            found = stored(found, "benchmark-passages")
    return found


def _index(items: pd.DataFrame, least_score: float, least_words: int) -> ItemIndex:
    index, texts = ItemIndex(), [(i, WORD.findall(t.lower())) for i, t in zip(items.item_id, items.text, strict=True)]
    texts = [(i, words) for i, words in texts if len(words) >= SEED_WORDS]
    for _, words in texts:
        for word in words:
            index.vocabulary.setdefault(word, len(index.vocabulary) + 1)
    places = defaultdict(list)
    for number, (item_id, words) in enumerate(texts):
        numbers = np.array([index.vocabulary[w] for w in words], np.int64)
        index.items[number] = (int(item_id), numbers, len(words) * (least_score if len(words) >= least_words else 1.0))
        for at, code in enumerate(index.codes(numbers).tolist()):
            places[code].append((number, at))
    index.triples = np.array(sorted(places), np.int64)
    index.places = [places[code] for code in index.triples.tolist()]
    return index


def _passages(text: str, index: ItemIndex) -> Column:
    @F.pandas_udf(MATCHES)
    def search(texts: pd.Series) -> pd.Series:
        present = np.zeros(len(index.vocabulary) + 1, bool)
        return pd.Series([_search(t, index, present) if t else [] for t in texts], dtype=object)

    return search(F.col(text))


def _search(text: str, index: ItemIndex, present: np.ndarray) -> list[dict]:
    """The items in one text; ``present`` has a false entry for each word number and is left so."""
    words = index.words(text)
    starts = defaultdict(set)
    for at, triple in zip(*index.hits(words), strict=True):
        for number, inside in index.places[triple]:
            starts[number].add(int(at) - inside)
    found = []
    for number, begins in starts.items():
        item_id, item, needed = index.items[number]
        size, best = len(item), (0, 0, 0)
        # Seeds that put the item at nearly the same place share one alignment.  An item
        # whose first words are missing may begin before the text does.
        reach = -size
        for begin in sorted(begins):
            if begin <= reach:
                continue
            reach = begin + size // 4
            low = max(begin - size // 2, 0)
            around = words[low : reach + size + size // 2]
            present[around] = True
            most = highest_score(present[item])
            present[around] = False
            if most < needed:
                continue
            score, first, last = align(item, around)
            best = max(best, (score, low + first, low + last))
        if best[0] >= needed:
            found.append({"item_id": item_id, "score": best[0] / size, "first_word": best[1], "last_word": best[2]})
    return found


def highest_score(present: np.ndarray) -> int:
    """No alignment scores more: the best stretch of an item's words, 1 for each that is present and -1 for others."""
    total = np.zeros(len(present) + 1, int)
    np.cumsum(np.where(present, 1, -1), out=total[1:])
    return int((total - np.minimum.accumulate(total)).max())


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of ``item`` in ``words``: score, first and last aligned position."""
    steps = np.arange(len(words) + 1)
    row, origin = np.zeros(len(words) + 1, int), steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(words == word, 1, -1)
        score, came = np.zeros_like(row), steps.copy()
        up = row - 1
        better = up > score
        score[better], came[better] = up[better], origin[better]
        better = np.r_[False, diagonal > score[1:]]
        score[better], came[better] = diagonal[better[1:]], origin[:-1][better[1:]]
        # A gap along the text costs 1 a word: carry the best score seen so far.
        lifted = score + steps
        top = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == top, steps, 0))
        row, origin = top - steps, came[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (int(row[at]), int(origin[at]), at - 1)
    return best
