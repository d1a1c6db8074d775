"""Near-duplicate sets, ranked search and spelling variants against brute-force versions."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from bizlens.llm import group_links, lexical_search, minhash_join, spelling

#: Made-up texts: a base, copies of it with few and with many changed words, short and empty texts.
BASE = " ".join(f"word{i}" for i in range(120))


def edited(every: int, offset: int = 0) -> str:
    return " ".join(f"new{offset}x{i}" if i % every == offset else w for i, w in enumerate(BASE.split()))


TEXTS = [
    (9, BASE),
    (3, BASE.upper()),
    (4, edited(60, 7)),
    (5, edited(60, 31)),
    (6, edited(9)),
    (7, "three short words"),
    (8, "Three  short\nwords"),
    (10, "three short"),
    (11, ""),
    (12, None),
    (13, " \t\n"),
    (14, "a b c d e f g h i j k"),
    (15, "a b c d e f g h i j k l"),
    (16, "a b c d e f g h i j k l m n"),
    (17, "a b c d e f g h i j k l m n"),
]


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def components(sets: dict[int, set]) -> dict[int, int]:
    found = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((found[a], found[b]))
            found = {i: low if c == high else c for i, c in found.items()}
    return found


def check_near_duplicates(spark, texts) -> None:
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: r for r in minhash_join.near_duplicates(documents).collect()}
    sets = {i: shingles(t) for i, t in texts}
    expected = components(sets)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets
    }


def test_near_duplicates_match_all_pairs(spark):
    check_near_duplicates(spark, TEXTS)


def test_large_groups_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(minhash_join, "LIST_TILE", 4)
    monkeypatch.setattr(minhash_join, "SET_TILE", 700)
    rng = np.random.default_rng(3)
    words = BASE.split()
    texts = []
    for i in range(60):
        changed = list(words)
        for at in rng.choice(len(words), int(rng.integers(0, 7)), replace=False):
            changed[at] = f"changed{i}x{at}"
        texts.append((i, " ".join(changed)))
    check_near_duplicates(spark, texts + [(i + 100, t) for i, t in TEXTS])


def test_near_duplicates_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_join.near_duplicates(empty).count() == 0
    # Repeated and null ids, and columns named like the operator's own.
    odd = spark.createDataFrame([(1, BASE, "x"), (1, BASE, "y"), (None, BASE, "z"), (2, None, "x")], "doc_id long, text string, component_id string")
    rows = minhash_join.near_duplicates(odd).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [(0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True)]


def test_spanning_links_connect_chains():
    values = np.array([0, 10, 2, 1, 3, 11])
    links = [(a, int(b)) for a, found in group_links.spanning_links(6, lambda at, rest: abs(values[rest] - values[at]) <= 1) for b in found]
    assert {frozenset(map(int, link)) for link in links} == {frozenset(p) for p in ((0, 3), (3, 2), (2, 4), (1, 5))}


def rank_by_hand(texts, items, best):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(find(t)) for i, t in texts}
    n, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    ranked = []
    for item, text in items:
        scores = []
        for doc, count in counts.items():
            m = 50 + (50 * count.total() * n) // total
            score = 0
            for term in set(find(text)) & set(count):
                df = sum(term in c for c in counts.values())
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * count[term] // (1000 * count[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        ranked += [(item, rank, doc, -minus) for rank, (minus, doc) in enumerate(sorted(scores)[:best], 1)]
    return ranked


@pytest.mark.parametrize("tile", [4096, 3])
def test_search_matches_scores_by_hand(spark, monkeypatch, tile):
    monkeypatch.setattr(lexical_search, "VOCABULARY_TILE", tile)
    monkeypatch.setattr(lexical_search, "DOCUMENT_TILE", tile)
    texts = [*TEXTS, *[(100 + i, f"Word{i % 7} tie, wörd-{i % 3}! {'again ' * (i % 4)}") for i in range(40)]]
    items = [(1, "word1 word2; WORD3 word3"), (2, "tie again wörd"), (3, "nothing-at_all here"), (4, ""), (5, "tie")]
    found = lexical_search.rank_documents(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([*items, (6, None)], "item_id long, text string"), best=5, block_chars=20
    )
    assert sorted(map(tuple, found.collect())) == rank_by_hand(texts, items, 5)


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, None), (2, "...")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.rank_documents(documents, items).count() == 0
    assert lexical_search.rank_documents(documents.limit(0), items.limit(0)).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 8)
    rng = np.random.default_rng(8)
    words = {"".join(rng.choice(list("aoeté"), rng.integers(4, 7))): int(10 ** rng.uniform(0, 4)) for _ in range(250)}
    words |= {"a" * 5000: 3, "a" * 5001: 40, "x" + "a" * 4999: 5}
    rows = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    form, beside = {}, {w: [v for v in words if near(w, v)] for w in words}
    for word, around in beside.items():
        best = min(around, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 10 * words[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {w: (form[w], root(w), n, len(beside[w]), words[form[w]] if form[w] else None) for w, n in words.items()}
    assert {r.word: tuple(r)[1:] for r in rows} == expected
    assert len(set("".join(spelling.LETTER_CLASSES))) == len("".join(spelling.LETTER_CLASSES))


def test_words_are_runs_of_letters(spark):
    documents = spark.createDataFrame([("Letters, letters2 LETTERSÉ", 1), ("lettersÉ letter wordsĀwords", 2), (None, 3)], "text string, word int")
    assert sorted(map(tuple, spelling.count_words(documents).collect())) == [("letters", 2), ("lettersÉ", 2)]
    assert spelling.spelling_variants(spelling.count_words(documents.limit(0))).count() == 0
