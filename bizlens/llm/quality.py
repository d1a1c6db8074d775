"""Text quality from compressed sizes.

Two Zstandard dictionaries are built, one from text labelled good and one from
text labelled bad.  A text that resembles the good sample gets smaller under the
good dictionary, so the difference of the two compressed sizes, divided by the
text's size, is a score; a logistic fit on other labelled rows turns it into the
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import fit_logistic, stored

BLOCK_BYTES = 4096
LEVEL = 3
#: Added to a text's size, so that the score of a few bytes stays small.
SIZE_OFFSET = 40


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    dictionary_rows: int = 2500,
    calibration_rows: int = 4000,
    sample_chars: int = 2048,
    dictionary_bytes: int = 256 * 1024,
) -> QualityModel:
    """Learn from ``labels`` (doc_id, good 0/1) and the texts of ``documents`` (doc_id, text).

    At most ``dictionary_rows`` rows of each class, chosen by a hash of their id,
    give one ``sample_chars`` piece each (anywhere in the text) to that class's
    dictionary.  At most ``calibration_rows`` other rows are scored whole to fit
    the probability.  Labels that are null or have no document are left out; with
    no labels at all every score is 0.5.
    """
    order = F.xxhash64("doc_id")
    labelled = labels.where(F.col("good").isin(0, 1)).select("doc_id", F.col("good").cast("int").alias("good"))
    learn, calibrate = labelled.where(order % 2 == 0), labelled.where(order % 2 != 0)
    chosen = calibrate.orderBy(order, "doc_id").limit(calibration_rows).withColumn("part", F.lit("calibrate"))
    for good in (0, 1):
        rows = learn.where(F.col("good") == good).orderBy(order, "doc_id").limit(dictionary_rows)
        chosen = chosen.unionByName(rows.withColumn("part", F.lit("learn")))
    # The ids are bounded by the three limits above.
    sample = stored(
        documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id"),
        "quality-sample",
    )
    blocks = F.greatest(F.ceil(F.length("text") / sample_chars), F.lit(1))
    start = (F.pmod(order, blocks) * sample_chars + 1).cast("int")
    pieces = (
        sample.where(F.col("part") == "learn")
        .select("doc_id", "good", F.substring("text", start, F.lit(sample_chars)).alias("piece"))
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    good, bad = (
        _dictionary([p.encode() for p in pieces.piece[pieces.good == g]], dictionary_bytes) for g in (1, 0)
    )
    scored = (
        sample.where(F.col("part") == "calibrate")
        .select("good", size_difference("text", good, bad).alias("difference"))
        .toPandas()
    )
    slope, intercept = fit_logistic(scored.difference.to_numpy(float), scored.good.to_numpy() == 1)
    return QualityModel(good, bad, slope, intercept)


def quality_score(text: str, model: QualityModel) -> Column:
    """Probability (0 to 1) that the whole text in column ``text`` is good; null counts as empty."""
    difference = size_difference(text, model.good, model.bad)
    exponent = F.least(F.greatest(difference * model.slope + model.intercept, F.lit(-30.0)), F.lit(30.0))
    return 1 / (1 + F.exp(-exponent))


def size_difference(text: str, good: bytes, bad: bytes) -> Column:
    """(bytes under ``bad`` - bytes under ``good``) / text bytes, over all blocks of the text."""

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        under_good, under_bad = _compressor(good), _compressor(bad)
        for texts in batches:
            yield pd.Series([_difference(t, under_good, under_bad) for t in texts], dtype=float)

    return difference(F.col(text))


def _difference(text: str | None, under_good, under_bad) -> float:
    data = (text or "").encode()
    saved = 0
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES]
        saved += len(under_bad.compress(block)) - len(under_good.compress(block))
    return saved / (len(data) + SIZE_OFFSET)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; with too few samples to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=500, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=LEVEL, **plain)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, **plain)
