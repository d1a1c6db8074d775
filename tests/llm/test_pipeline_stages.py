"""Each stage of the corpus pipeline on made-up documents that hold what it must catch."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import sentence

COLUMNS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def plain() -> list[tuple]:
    rng = random.Random(21)
    return [(i, "\n".join(sentence(rng, 12) for _ in range(12)), "en", "made up") for i in range(30)]


def kept(spark, stage, rows, folder="") -> dict[int, str]:
    documents = spark.createDataFrame(rows, COLUMNS)
    result = stage(spark, documents, folder)
    assert result.columns == documents.columns
    return {r.doc_id: r.text for r in result.collect()}


def test_language_stage_drops_texts_without_letters(spark, plain):
    rows = [*plain, (90, None, "en", None), (91, "12 345 --", None, None), (92, "", "en", None)]
    assert kept(spark, corpus_pipeline.keep_known_language, rows).keys() == {r[0] for r in plain}


def test_line_stage_deletes_later_copies_of_passages(spark, plain):
    passage = "\n".join(plain[0][1].split("\n")[:6])
    rows = [*plain, (90, f"an opening of its own\n{passage}\nan end of its own", "en", None), (91, passage, "en", None), (92, "", "en", None)]
    found = kept(spark, corpus_pipeline.drop_repeated_passages, rows)
    assert found.pop(90) == "an opening of its own\nan end of its own"
    assert found.pop(92) == "" and found == {r[0]: r[1] for r in plain}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, plain):
    rows = [*plain, (90, plain[3][1], "en", None), (91, plain[4][1].upper(), "en", None)]
    assert kept(spark, corpus_pipeline.keep_one_of_near_duplicates, rows).keys() == {r[0] for r in plain}


def test_benchmark_and_packing_stages(spark, plain, tmp_path):
    item = sentence(random.Random(22), 30)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [*plain, (90, f"{plain[5][1]} {item} {plain[6][1]}", "en", None), (91, None, None, None)]
    found = kept(spark, corpus_pipeline.drop_contaminated, rows, str(tmp_path))
    assert found.keys() == {r[0] for r in plain} | {91}
    pieces = corpus_pipeline.pack(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r[0] for r in rows}


def test_all_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
