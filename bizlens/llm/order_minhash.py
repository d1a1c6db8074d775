"""Document fingerprints that reflect edit distance: order MinHash, in DataFrame expressions alone.

Every k-mer (run of ``KMER_WORDS`` word pieces) is numbered by its occurrence in
the text, so repeats count.  Random orders each select their minimal k-mer; pairs
of selected k-mers are put back in text order and hashed.  Moving text about thus
changes a fingerprint even where the set of k-mers stays the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIGNATURES = 32
KMER_WORDS = 2
#: A word piece is a word or, in longer words and text without spaces, eight characters of it.
PIECE = r"\S{1,8}"
#: The low bits of a selected value hold the k-mer's position in the text; an array has no later one.
POSITION_BITS = 31
LOW = (1 << POSITION_BITS) - 1
ORDERS = tuple(int(x) & ~LOW for x in np.random.default_rng(11).integers(-(2**63), 2**63, SIGNATURES))
DIGITS = 4


def order_minhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and fingerprint (hex text) for each row of ``texts``, which ``keys`` identify.

    Null texts count as empty.  If ``texts`` is already partitioned by some of the
    keys, no further shuffle is needed.
    """
    # The pieces are a column of their own, so each text is split once.
    pieces = texts.select(*keys, F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)).alias("pieces"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("pieces") - KMER_WORDS + 1, F.lit(1)))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice("pieces", at, KMER_WORDS)))
    kmers = pieces.select(*keys, F.posexplode(hashes).alias("position", "kmer"))
    occurrence = F.row_number().over(Window.partitionBy(*keys, "kmer").orderBy("position"))
    numbered = kmers.select(
        *keys, F.xxhash64("kmer", occurrence).bitwiseAND(F.lit(~LOW)).bitwiseOR(F.col("position").cast("long")).alias("element")
    )
    least = [F.min(F.col("element").bitwiseXOR(F.lit(order))).alias(f"least_{i}") for i, order in enumerate(ORDERS)]
    selected = numbered.groupBy(*keys).agg(*least)
    return selected.select(*keys, F.concat(*map(_signature, range(SIGNATURES))).alias("fingerprint"))


def likeness(one: str, other: str) -> Column:
    """Share of equal signatures of two fingerprints, 0 to 1."""
    part = lambda name, i: F.substring(name, i * DIGITS + 1, DIGITS)
    equal = [(part(one, i) == part(other, i)).cast("int") for i in range(SIGNATURES)]
    return sum(equal[1:], equal[0]) / F.lit(float(SIGNATURES))


def _signature(i: int) -> Column:
    """Hash of the k-mers that two orders selected, in text order."""
    j = (i + 1) % SIGNATURES
    (a, a_at), (b, b_at) = (
        (F.col(f"least_{n}").bitwiseXOR(F.lit(ORDERS[n])).bitwiseAND(F.lit(~LOW)), F.col(f"least_{n}").bitwiseAND(F.lit(LOW)))
        for n in (i, j)
    )
    pair = F.when(a_at <= b_at, F.xxhash64(F.lit(i), a, b)).otherwise(F.xxhash64(F.lit(i), b, a))
    return F.lpad(F.lower(F.hex(F.pmod(pair, F.lit(16**DIGITS)))), DIGITS, "0")
