"""Corpus operators against brute force, exact round trips and held-out accuracy.

Texts, ids and labels in these tests are made up.
"""

from __future__ import annotations

import glob
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizlens.llm import balance, contamination, language, line_runs, neighbours, order_minhash, packing, quality
from bizlens.llm import queries, simhash, token_shards, tokens, url_rules
from bizlens.llm.components import connected_components

WORDS = [a + b + c for a in ("ba", "ko", "ti", "ru", "me") for b in ("lan", "dor", "vis", "pel") for c in ("a", "os", "ek", "um", "ir")]
ODD_TEXTS = [None, "", " \n\t ", "word", "a b", "é ü ñ 中文 😀", "x" * 5000, "same line\n" * 200, "<|endoftext|> a"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    plain = [sentence(rng, rng.randint(5, 400)) for _ in range(60)]
    edited = [t.replace(t.split()[2], "changed", 1) for t in plain[:15]]
    return plain + edited + plain[:10] + ODD_TEXTS + [None]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", f"mine {i}") for i, t in enumerate(texts)] + [(None, texts[0], None, None), (7, texts[7], "en", "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, row string")


def test_token_ids_equal_the_tokenizer(texts):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = tokens.encoding(tokens.read_vocabulary())
    for text in texts:
        assert tokens.document_ids(text, encoder).tolist() == reference.encode(text or "", add_special_tokens=False).ids + [0]


def test_packing_covers_every_id_once(documents, nothing):
    vocabulary = tokens.read_vocabulary()
    encoder = tokens.encoding(vocabulary)
    rows = packing.pack_documents(documents, vocabulary, 128).collect()
    sequences, by_doc = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    for pieces in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(pieces))]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 128
    assert sorted(sequences) == list(range(len(sequences)))
    for row in documents.collect():
        ids = tokens.document_ids(row.text, encoder)
        pieces = by_doc[row.doc_id, len(ids)]
        for start in range(0, len(ids), 128):
            crc = zlib.crc32(ids[start : start + 128].tobytes())
            assert any(p.start == start and p.ids_crc32 == crc for p in pieces)
    assert packing.pack_documents(nothing, vocabulary).count() == 0


def test_patterns_waste_little():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(np.clip(rng.lognormal(5.5, 0.8, 20000).astype(int), 1, 1024), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    patterns = packing.cutting_patterns(histogram, 1024)
    held = {}
    for times, pattern in patterns:
        assert sum(size * n for size, n in pattern.items()) <= 1024
        for size, n in pattern.items():
            held[size] = held.get(size, 0) + times * n
    assert held == histogram
    assert sum(t for t, _ in patterns) * 1024 < 1.01 * sum(s * n for s, n in histogram.items())


def test_url_rules(spark):
    rules = spark.createDataFrame(queries.CRAWL_RULES, "host string, path string, verdict string")
    cases = {
        "http://a.example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://x.example.com/de/1#top": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://b.net": ("b.net", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "kept") for url in [*cases, "http://b.org/fr/"]], "url string, rule_digest string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url] and r.rule_digest == "kept"


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_brute_force(documents, nothing):
    rows = simhash.near_duplicate_groups(documents).collect()
    prints = sorted({brute_fingerprint(r.text) for r in documents.collect()})
    assert sorted({r.fingerprint % 2**64 for r in rows}) == prints
    group = {p: p for p in prints}
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            low, high = sorted((group[a], group[b]))
            group = {p: low if g == high else g for p, g in group.items()}
    smallest = {}
    for r in rows:
        if r.doc_id is not None:
            key = group[r.fingerprint % 2**64]
            smallest[key] = min(smallest.get(key, r.doc_id), r.doc_id)
    assert all(r.component_id == smallest[group[r.fingerprint % 2**64]] for r in rows)
    assert len(rows) == documents.count()
    assert simhash.near_duplicate_groups(nothing).count() == 0
    kept = simhash.one_of_each_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group.values()))


def test_close_fingerprints_in_large_groups_are_connected(spark):
    rng = random.Random(1)
    values, centre = set(), rng.getrandbits(64)
    while len(values) < 3000:
        centre ^= 1 << rng.randrange(64)
        values |= {centre, centre ^ (1 << rng.randrange(64)), rng.getrandbits(64)}
    values = sorted(values)
    array, group = np.array(values, np.uint64), {}
    for start in range(len(values)):
        open_ = [start] if start not in group else []
        while open_:
            at = open_.pop()
            if at not in group:
                group[at] = start
                open_ += [int(i) for i in np.flatnonzero(np.bitwise_count(array ^ array[at]) <= 3) if int(i) not in group]
    frame = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    found = {r.node % 2**64: r.component for r in connected_components(simhash.fingerprint_links(frame, 3)).collect()}
    pairs = {(group[i], found.get(v, v)) for i, v in enumerate(values)}
    assert len(pairs) == len({g for g, _ in pairs}) == len({c for _, c in pairs})


def test_next_document_and_fingerprints(documents, nothing, spark):
    rows = neighbours.beside_next(documents.where("row <> 'again'"), ranges=5).where("not guest").orderBy("doc_id").collect()
    for one, other in itertools.pairwise(rows):
        assert other.next_text == one.text
    assert rows[0].next_text == rows[-1].text
    assert neighbours.beside_next(nothing).count() == 0
    prints = order_minhash.order_minhash(documents.where("doc_id is not null").select("doc_id", "row", "text"), ["doc_id", "row"])
    by_text, text_of = {}, {(r.doc_id, r.row): r.text or "" for r in documents.collect()}
    for r in prints.collect():
        by_text.setdefault(text_of[r.doc_id, r.row], set()).add(r.fingerprint)
    assert all(len(p) == 1 for p in by_text.values())
    words = sentence(random.Random(9), 300).split()
    moved, other = words[150:] + words[:150], sentence(random.Random(10), 300).split()
    near = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(words[:-5])), (2, " ".join(moved)), (3, " ".join(other))], "id int, text string")
    found = {r.id: r.fingerprint for r in order_minhash.order_minhash(near, ["id"]).collect()}
    pairs = spark.createDataFrame([(i, found[0], found[i]) for i in (1, 2, 3)], "id int, a string, b string")
    like = {r.id: r.like for r in pairs.select("id", order_minhash.likeness("a", "b").alias("like")).collect()}
    assert like[1] > 0.7 and like[1] > like[2] > like[3] < 0.2


def brute_line_runs(texts: list[str], least_words: int) -> list[set[int]]:
    """Lines of each text in a run of enough words that also occurs at an earlier place."""
    lines = [t.split("\n") for t in texts]
    places = [(d, i) for d, text in enumerate(lines) for i in range(len(text))]
    deleted = [set() for _ in texts]
    for (a, i), (b, j) in itertools.combinations(places, 2):
        n = 0
        while i + n < len(lines[a]) and j + n < len(lines[b]) and lines[a][i + n] == lines[b][j + n]:
            n += 1
        if sum(len(line.split()) for line in lines[b][j : j + n]) >= least_words:
            deleted[b] |= set(range(j, j + n))
    return deleted


def test_repeated_line_runs_equal_brute_force(spark, nothing):
    rng = random.Random(5)
    lines = [sentence(rng, rng.randint(0, 6)) for _ in range(12)]
    texts = ["\n".join(rng.choice(lines) if rng.random() < 0.8 else sentence(rng, 4) for _ in range(rng.randint(1, 25))) for _ in range(25)]
    texts += [texts[3], "", "\n\n"]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, ranges string").coalesce(1)
    got = {r.doc_id: r for r in line_runs.drop_repeated_runs(frame, 10).collect()}
    for i, deleted in enumerate(brute_line_runs(texts, 10)):
        assert got[i].text == "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in deleted)
        assert got[i].removed_lines == len(deleted) and got[i].ranges == "kept"
    assert line_runs.drop_repeated_runs(nothing).count() == 0


def test_edited_benchmark_passages_are_found(spark, documents, nothing):
    rng = random.Random(8)
    items = [sentence(rng, 30) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "too short")], "item_id long, text string")
    rows = []
    for i, item in enumerate(items):
        words = item.split()
        for at in range(i % 5, 30, 7):
            words[at] = "other"
        if i % 2:
            del words[12]
        rows.append((i, f"{sentence(rng, 80)}. {' '.join(words).upper()}, {sentence(rng, 80)}", "kept"))
    planted = spark.createDataFrame(rows, "doc_id long, text string, passages string")
    found = contamination.find_passages(planted, benchmark).collect()
    assert all([p.item_id for p in r.passages] == [r.doc_id] for r in found)
    assert all(75 <= p.first_word <= 90 and 100 <= p.last_word <= 115 for r in found for p in r.passages)
    clean = contamination.find_passages(documents, benchmark, block_chars=1000).collect()
    assert len(clean) == documents.count() and not any(r.passages for r in clean)
    assert contamination.find_passages(nothing, benchmark).count() == 0
    assert not any(r.passages for r in contamination.find_passages(planted, benchmark.limit(0)).collect())


def test_benchmark_item_cut_off_at_either_end_of_a_text_is_found(spark):
    rng = random.Random(12)
    item = sentence(rng, 30).split()
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    texts = [" ".join(item[3:]) + " " + sentence(rng, 60), sentence(rng, 60) + " " + " ".join(item[:-3])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in contamination.find_passages(frame, benchmark).collect()}
    assert found == {0: [(5, 0.9, 0, 26)], 1: [(5, 0.9, 60, 86)]}


def test_many_edited_copies_of_a_benchmark_item_are_found(spark):
    rng = random.Random(13)
    item = [f"{word}{n}" for n, word in enumerate(sentence(rng, 30).split())]
    edited = ["other" if n % 6 == 3 else word for n, word in enumerate(item)]
    copies = [" ".join([sentence(rng, 40), *edited, sentence(rng, 40)]) for _ in range(12)] + [" ".join(item)]
    frame = spark.createDataFrame(list(enumerate(copies)), "doc_id int, text string")
    found = contamination.find_passages(frame, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert len(found) == 13 and all([p.item_id for p in r.passages] == [5] for r in found)


def test_score_bound_holds_for_every_alignment():
    rng = np.random.default_rng(4)
    for _ in range(300):
        item, words = rng.integers(1, 12, rng.integers(8, 30)), rng.integers(0, 12, rng.integers(1, 60))
        assert contamination.align(item, words)[0] <= contamination.highest_score(np.isin(item, words))


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_and_its_inverse(size):
    slots = token_shards.permuted(np.arange(size), size, 4)
    assert sorted(slots) == list(range(size))
    assert (token_shards.permuted(slots, size, 4, inverse=True) == np.arange(size)).all()


def test_token_shards_read_back(documents, nothing):
    vocabulary = tokens.read_vocabulary()
    places = token_shards.write_token_shards(documents, vocabulary, sequence_tokens=64, shard_sequences=32).toPandas()
    folder = places.path[0].removeprefix("file:")
    shards = {int(f.split("shard=")[1].split("/")[0]): open(f, "rb").read() for f in glob.glob(f"{folder}/shard=*/part-*")}
    sizes = [len(shards[s]) // token_shards.stride(64) for s in sorted(shards)]
    assert sizes[:-1] == [32] * (len(sizes) - 1) and sum(sizes) == places.slot.max() + 1
    read = []
    for p in places.sort_values("start").itertuples():
        ids = np.frombuffer(shards[p.shard][p.byte_offset : p.byte_offset + 2 * p.length], "<u2").tolist()
        same = [r for r in read if r[0] is not None and r[0] == p.doc_id and r[1] == p.start and p.start]
        if same:
            same[0][1] += len(ids)
            same[0][2].extend(ids)
        else:
            read.append([p.doc_id, len(ids), ids])
    encoder = tokens.encoding(vocabulary)
    want = [tokens.document_ids(r.text, encoder).tolist() for r in documents.where("doc_id is not null and doc_id <> 7").collect()]
    assert sorted(ids for doc, _, ids in read if doc == doc and doc != 7) == sorted(want)
    assert token_shards.write_token_shards(nothing, vocabulary).count() == 0


def test_shards_are_balanced_and_keep_equal_texts_together(documents, nothing):
    rows = balance.balanced_shards(documents, 4).toPandas()
    assert len(rows) == documents.count()
    text_of = {r.doc_id: r.text or "" for r in documents.collect()}
    shards = {}
    for r in rows.dropna().itertuples():
        shards.setdefault(text_of[int(r.doc_id)], set()).add(r.shard)
        assert r.size == len(text_of[int(r.doc_id)].encode()) + 1 and r.text_crc32 == zlib.crc32(text_of[int(r.doc_id)].encode())
    assert all(len(s) == 1 for s in shards.values())
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 0.05 * loads.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert balance.balanced_shards(nothing).count() == 0


def test_shards_are_level_beside_a_large_group_of_copies(spark):
    texts = spark.range(60_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    for copies, most in ((7_500, 0.126), (30_000, 0.334)):
        same = spark.range(copies).select(F.col("id").alias("doc_id"), F.lit("c" * 64).alias("text"))
        loads = balance.balanced_shards(texts.union(same)).groupBy("shard").agg(F.sum("size").alias("size")).toPandas()["size"]
        assert len(loads) == 8 and loads.max() <= most * loads.sum()
        assert sorted(loads)[-2] - loads.min() <= 0.001 * loads.sum()


def test_quality_on_held_out_documents(spark, sf_dir, documents, nothing):
    scores = queries.quality_scores(spark, sf_dir).toPandas().set_index("doc_id")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").toPandas().set_index("doc_id").quality
    held = scores[scores.held_out].join(labels, how="inner")
    assert len(held) > 30 and (held.predicted == held.quality).mean() > 0.9
    model = quality.fit_quality_model(documents, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, good int"))
    assert all(0 <= r.s <= 1 for r in documents.select(quality.quality_score("text", model).alias("s")).collect())
    empty = quality.fit_quality_model(nothing, spark.createDataFrame([], "doc_id long, good int"))
    assert documents.select(quality.quality_score("text", empty).alias("s")).distinct().collect() == [(0.5,)]


def test_language_on_held_out_documents(spark, sf_dir, documents, nothing):
    found = queries.predicted_languages(spark, sf_dir).toPandas().set_index("doc_id")
    lang = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id").lang
    held = found[found.held_out].join(lang)
    assert len(held) > 100 and (held.lang_pred == held.lang).mean() > 0.97
    model = language.fit_language_model(documents)
    for r in documents.select("text", language.predict_language("text", model).alias("p")).collect():
        assert (r.p.lang == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.p.score <= 1
    unknown = language.fit_language_model(nothing)
    assert {r.p.lang for r in documents.select(language.predict_language("text", unknown).alias("p")).collect()} == {"und"}
