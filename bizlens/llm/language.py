"""Language identification in two steps: the family first, then the language within it.

A text's features are the frequencies of its letter pairs.  Linear support vector
machines, one for each pair of families, vote for the family; then those of the
pairs of languages inside that family, which resemble each other most, vote for
the language.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import fit_logistic, sigmoid

#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "pl", "cs", "sk", "sl", "hr", "sr", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he", "mt"),
}
UNDETERMINED = "und"
CLASSES = 64
WORD_SIGN = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether ``text`` holds a letter; number signs such as fractions are none."""
    return any(sign[0].isalpha() for sign in WORD_SIGN.finditer(text or ""))


def _byte_classes() -> bytes:
    """Bytes to 64 classes: 0 for ASCII non-letters, 1-26 for a-z, the rest for non-ASCII bytes."""
    table = bytearray(256)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = i + 1
    for byte in range(128, 256):
        table[byte] = 27 + byte % 37
    return bytes(table)


BYTE_CLASSES = _byte_classes()


@dataclass(frozen=True)
class Separator:
    """A linear SVM between two names: positive margins mean ``first``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


@dataclass(frozen=True)
class LanguageModel:
    families: dict[str, tuple[str, ...]]
    between_families: tuple[Separator, ...]
    within_family: dict[str, tuple[Separator, ...]]


def letter_pairs(text: str) -> np.ndarray:
    """Square roots of the letter-pair frequencies of a whole text (unit length, or all 0)."""
    codes = np.frombuffer(text.lower().encode().translate(BYTE_CLASSES), np.uint8)
    pairs = codes[:-1].astype(np.uint16) * CLASSES + codes[1:]
    counts = np.bincount(pairs, minlength=CLASSES * CLASSES).astype(np.float32)
    counts[0] = 0
    return np.sqrt(counts / max(counts.sum(), 1))


def fit_language_model(documents: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Learn from ``documents`` (doc_id, text, lang): at most ``sample_rows`` rows, chosen by a hash of the id.

    Rows with a null text or language are left out.  With no rows the model knows
    no language, and every text is undetermined.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = F.xxhash64("doc_id")
    # The ids are bounded by sample_rows.
    chosen = known.select("doc_id").orderBy(order, "doc_id").limit(sample_rows).distinct()

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            vectors = [letter_pairs(t) for t in rows.text]
            yield pd.DataFrame(
                {
                    "doc_id": rows.doc_id,
                    "lang": rows.lang,
                    "pairs": [np.flatnonzero(v).astype(np.int32) for v in vectors],
                    "values": [v[v > 0] for v in vectors],
                }
            )

    rows = (
        known.select("doc_id", "text", "lang")
        .join(F.broadcast(chosen), "doc_id")
        .mapInPandas(features, "doc_id long, lang string, pairs array<int>, values array<float>")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    x = np.zeros((len(rows), CLASSES * CLASSES), np.float32)
    for i, (pairs, values) in enumerate(zip(rows.pairs, rows["values"], strict=True)):
        x[i, pairs] = values
    lang = rows.lang.to_numpy(str)
    family_of = {name: family for family, names in FAMILIES.items() for name in names}
    family = np.array([family_of.get(name, name) for name in lang], dtype=object)
    families = {f: tuple(sorted(set(lang[family == f]))) for f in sorted(set(family))}
    return LanguageModel(
        families,
        _separators(x, family),
        {f: _separators(x[family == f], lang[family == f]) for f in families},
    )


def predict_language(text: str, model: LanguageModel) -> Column:
    """Struct (lang, score) for the whole text in column ``text``.

    The score, 0 to 1, is the family's probability times the language's.  A text
    that is null or has no letter is ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_predict(t, model) for t in texts], columns=["lang", "score"])

    return predict(F.col(text))


def _predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    if not model.families or not has_letter(text):
        return UNDETERMINED, 0.0
    x = letter_pairs(text)
    family, sure = _vote(x, tuple(model.families), model.between_families)
    lang, surer = _vote(x, model.families[family], model.within_family[family])
    return lang, sure * surer


def _vote(x: np.ndarray, names: tuple[str, ...], separators: tuple[Separator, ...]) -> tuple[str, float]:
    """The name with the most one-versus-one wins, and its least probability against another."""
    chance = {(s.first, s.second): sigmoid((x @ s.weights + s.bias) * s.slope + s.intercept) for s in separators}
    against = {name: [] for name in names}
    for (first, second), p in chance.items():
        against[first].append(float(p))
        against[second].append(float(1 - p))
    best = max(names, key=lambda n: (sum(p >= 0.5 for p in against[n]), sum(against[n])))
    return best, min(against[best], default=1.0)


def _separators(x: np.ndarray, names: np.ndarray) -> tuple[Separator, ...]:
    found = []
    for first, second in itertools.combinations(sorted(set(names)), 2):
        rows = (names == first) | (names == second)
        is_first = names[rows] == first
        weights, bias = _fit_svm(x[rows], np.where(is_first, 1.0, -1.0))
        slope, intercept = fit_logistic(x[rows] @ weights + bias, is_first)
        found.append(Separator(first, second, weights, bias, slope, intercept))
    return tuple(found)


def _fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 10.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Linear SVM by dual coordinate descent; the bias is the weight of a constant feature."""
    norms = (x * x).sum(axis=1) + 1
    alpha, weights, bias = np.zeros(len(y)), np.zeros(x.shape[1], np.float32), 0.0
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            slack = y[i] * (x[i] @ weights + bias) - 1
            new = min(max(alpha[i] - slack / norms[i], 0.0), penalty)
            if new != alpha[i]:
                change = (new - alpha[i]) * y[i]
                weights += np.float32(change) * x[i]
                bias += change
                alpha[i] = new
    return weights, float(bias)
