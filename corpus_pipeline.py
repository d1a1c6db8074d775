"""Documents to packed training sequences in five stages.

Each stage is a function of (spark, docs, tables_dir), where ``docs`` has the
columns of ``documents``; all but the last return those columns.  ``run`` writes
every stage's result to shared storage and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import contamination, language, line_runs, packing, simhash, tokens
from bizlens.llm.common import read_table, stored


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts and texts without a letter.

    Where no document has a language label there is no language to know, and all stay.
    """
    model = language.fit_language_model(docs)
    if not model.families:
        return docs
    return docs.where(language.predict_language("text", model)["lang"] != language.UNDETERMINED)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later copies of passages, and documents of which nothing else was left."""
    kept = line_runs.drop_repeated_runs(docs)
    return kept.where((F.col("removed_lines") == 0) | (F.trim("text") != "")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited."""
    found = contamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("passages") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 ids."""
    return packing.pack_documents(docs, tokens.read_vocabulary())


STAGES = [
    ("language identification", keep_known_language),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
