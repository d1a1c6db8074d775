"""Spelling variants: words one edit apart, found by products of letter-count matrices.

One inserted, deleted or replaced letter changes a word's letter counts by a squared
distance of at most two and its length by at most one.  Words are put in blocks by
length and by how many letters of a few classes they hold, so only blocks that one
edit can connect are multiplied.  Pairs within that distance are checked letter by
letter.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import spread, stored

#: Letters that are about equally frequent in sum, each in one class only; all other letters are a sixth class.
LETTER_CLASSES = ("ecg", "to", "anb", "isu", "hrd")
#: A block's key is a number with this base: its length, then its letters of each class.
KEY_BASE = 2**10
BLOCK_WORDS = 2048


def count_words(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): the words of whole ``documents`` (with text) and how often each occurs.

    Words are unbroken runs of Latin letters up to U+00FF, A-Z lower-cased.  Shorter and
    rarer words are left out; null texts have none.
    """
    run = F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_letters},}}")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = documents.select(F.explode(F.regexp_extract_all("text", run, F.lit(0))).alias("word"))
    return words.groupBy(F.translate("word", upper, lower).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``words`` (word, n) with form, root, n_near and form_n.

    Two words are near if one inserted, deleted or replaced letter turns one into the
    other.  A word's form is its most frequent near word (ties: the first in code-point
    order) if that is at least ``times`` as frequent, else null.  Its root is where its
    forms lead in the end, the word itself without one.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words)
    both = near.unionByName(near.select(F.col("near").alias("word"), F.col("word").alias("near")))
    frequency = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    likeliest = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    best = both.join(frequency, "near").groupBy("word").agg(F.count("*").alias("n_near"), likeliest.alias("best"))
    rows = words.join(best, "word", "left")
    is_form = -F.col("best.minus_n") >= times * F.col("n")
    rows = stored(
        rows.select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each form is more frequent by a factor, which bounds the steps; every join doubles them.
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = math.log(max(words.agg(F.max("n")).first()[0] or 1, 2), max(times, 2)) + 1
    for _ in range(math.ceil(math.log2(steps)) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame) -> DataFrame:
    """Each pair (word, near) of distinct ``words`` one edit apart, once."""
    key = F.length("word").cast("long")
    for letters in LETTER_CLASSES:
        key = key * KEY_BASE + F.length("word") - F.length(F.translate("word", letters, ""))
    # Very long words may share a key with words of another length.
    keyed = words.select("word", key.alias("key"), F.length("word").alias("length"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("pieces"))
    piece = F.pmod(F.xxhash64("word"), F.col("pieces"))
    blocks = keyed.join(sizes, "key").groupBy("key", "length", piece.alias("piece")).agg(F.collect_list("word").alias("words"))
    blocks = stored(blocks, "word-blocks")
    one = ["key", "length", "piece"]
    step = F.explode(F.array(*[F.lit(step) for step in _steps()]))
    ones = blocks.select(*one, F.col("words").alias("one"), step.alias("step")).withColumn("other_key", F.col("key") + F.col("step"))
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in one], F.col("words").alias("other"))
    same = (F.col("step") == 0) & (F.col("length") == F.col("other_length")) & (F.col("piece") == F.col("other_piece"))
    once = (F.col("step") != 0) | (F.struct("length", "piece") <= F.struct("other_length", "other_piece"))
    # Blocks of a frequent key meet in one task, but are multiplied in many.
    pairs = spread(ones.join(others, "other_key").where(once), *one, "other_piece").sortWithinPartitions(*one)
    return pairs.select(*one, "one", "other", same.alias("same")).mapInPandas(_near_in_blocks, "word string, near string")


def _steps() -> list[int]:
    """What one edit adds to a block's key, taking of two opposite edits the one that adds."""
    letter = [KEY_BASE**i for i in range(len(LETTER_CLASSES))] + [0]
    replaced = [abs(a - b) for a, b in itertools.combinations(letter, 2)]
    return [0, *replaced, *[KEY_BASE ** len(LETTER_CLASSES) + new for new in letter]]


def _near_in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found, others, words = [], [], 0
        keys = list(zip(batch.key, batch.length, batch.piece, strict=True))
        for i, (other, same) in enumerate(zip(batch.other, batch.same, strict=True)):
            others.append((np.asarray(other, str), same))
            words += len(other)
            # Blocks compared with the same one are compared together, up to a bound.
            if words >= BLOCK_WORDS or i + 1 == len(keys) or keys[i + 1] != keys[i]:
                found.append(near_pairs(np.asarray(batch.one.iloc[i], str), others))
                others, words = [], 0
        if found:
            word, near = map(np.concatenate, zip(*found, strict=True))
            yield pd.DataFrame({"word": word, "near": near})


def near_pairs(one: np.ndarray, others: list[tuple[np.ndarray, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, near) of a word in ``one`` and a word in ``others`` that are one edit apart.

    All words of a block have one length.  A block marked true is ``one`` itself; its
    pairs are returned once.
    """
    width = max(words.dtype.itemsize for words in (one, *[o for o, _ in others])) // 4
    blocks = [words.astype(f"U{width}").view(np.uint32).reshape(len(words), width) for words in (one, *[o for o, _ in others])]
    first, rest = blocks[0], np.concatenate(blocks[1:])
    known = np.flatnonzero(np.bincount(np.concatenate([first.ravel(), rest.ravel()]))[1:]) + 1
    counts = [_letter_counts(letters, known) for letters in (first, rest)]
    norms = [np.einsum("ij,ij->i", c, c) for c in counts]
    distance = counts[0] @ (-2 * counts[1].T)
    distance += norms[0][:, None]
    distance += norms[1]
    a, b = np.divmod(np.flatnonzero((distance <= 2) & (distance > 0)), len(rest))
    # Pairs within one block come once.
    place = np.concatenate([np.arange(len(o)) if same else np.full(len(o), len(one)) for o, same in others])
    # One edit leaves the first or the last half of a word as it was.
    halves = [_halves(letters, first) for letters in blocks]
    head, tail = (np.concatenate([h[i] for h in halves[1:]]) for i in (0, 1))
    hopeful = (a < place[b]) & ((halves[0][0][a] == head[b]) | (halves[0][1][a] == tail[b]))
    a, b = a[hopeful], b[hopeful]
    edited = one_edit_apart(first[a], rest[b])
    return one[a[edited]], np.concatenate([o for o, _ in others])[b[edited]]


def _letter_counts(letters: np.ndarray, known: np.ndarray) -> np.ndarray:
    """How often each letter of ``known`` occurs in each row, as floats that hold its products exactly."""
    at = np.searchsorted(known, letters) + np.arange(len(letters))[:, None] * len(known)
    counts = np.bincount(at[letters > 0], minlength=len(letters) * len(known)).reshape(len(letters), -1)
    return counts.astype(np.float32 if letters.shape[1] < 2048 else np.float64)


def _halves(letters: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first and of the last letters of each row, half as many as a word of ``one`` has."""
    half = int(np.count_nonzero(one[0])) // 2
    size = int(np.count_nonzero(letters[0]))
    factors = np.arange(1, 2 * half, 2, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    wide = letters.astype(np.uint64)
    return wide[:, :half] @ factors, wide[:, max(size - half, 0) : max(size - half, 0) + half] @ factors


def one_edit_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows of letters (filled up with 0) differ by one replaced, inserted or deleted letter."""
    equal = one == other
    before = np.logical_and.accumulate(np.c_[np.ones(len(one), bool), equal[:, :-1]], axis=1)
    found = (~equal).sum(axis=1) == 1
    for short, long in ((one, other), (other, one)):
        # From the first difference on, the shorter word is the longer one shifted by a letter.
        shifted = np.c_[short[:, :-1] == long[:, 1:], short[:, -1] == 0]
        after = np.logical_and.accumulate(shifted[:, ::-1], axis=1)[:, ::-1]
        found |= (before & after).any(axis=1) & ((long > 0).sum(axis=1) == (short > 0).sum(axis=1) + 1)
    return found
