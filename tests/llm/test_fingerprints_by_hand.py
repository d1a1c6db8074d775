"""Order MinHash fingerprints against the same figures worked out in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash

from bizlens.llm import order_minhash as om


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def chained(parts: list[bytes]) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return signed(value)


def number(value: int, size: int = 8) -> bytes:
    return value.to_bytes(size, "little", signed=True)


def fingerprint(text: str | None) -> str:
    pieces = re.findall(om.PIECE, text or "", re.ASCII)
    seen, elements = Counter(), []
    for at in range(max(len(pieces) - om.KMER_WORDS + 1, 1)):
        kmer = chained([p.encode() for p in pieces[at : at + om.KMER_WORDS]])
        seen[kmer] += 1
        elements.append((chained([number(kmer), number(seen[kmer], 4)]) & ~om.LOW, at))
    least = [min((value ^ order, at) for value, at in elements) for order in om.ORDERS]
    out = ""
    for i in range(om.SIGNATURES):
        j = (i + 1) % om.SIGNATURES
        picked = [(least[n][1], least[n][0] ^ om.ORDERS[n]) for n in (i, j)]
        first, second = sorted(picked, key=lambda p: p[0])
        out += f"{chained([number(i, 4), number(first[1]), number(second[1])]) % 16**om.DIGITS:04x}"
    return out


def test_fingerprints_equal_those_worked_out_by_hand(spark):
    rng = random.Random(4)
    words = ["red", "green", "extraordinarily", "水在标准大气压下的沸点"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(20)]
    texts += ["same same same same", "one", "", " \n ", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.fingerprint for r in om.order_minhash(frame, ["id"]).collect()}
    assert found == {i: fingerprint(t) for i, t in enumerate(texts)}
