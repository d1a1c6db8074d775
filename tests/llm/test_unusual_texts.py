"""Texts that general corpora hold now and then: endless white space, no labels, short and unspaced items."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bizlens.llm import contamination, language, tokens

MANY = 2_000_000


@pytest.mark.parametrize(
    "text",
    [" " * MANY + "x", "x" + " " * MANY, "a" + "\n" * MANY + "b c", "a" * MANY, " \n" * 500_000 + "  b", " " * MANY + "<|endoftext|>z", (" " * 20_000 + "hello ") * 3],
    ids=["spaces", "trailing", "lines", "letters", "mixed", "special", "several"],
)
def test_ids_of_endless_runs(text):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = tokens.document_ids(text, tokens.encoding(tokens.read_vocabulary()))
    expected = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert np.array_equal(ids, [*expected, 0])


def test_number_signs_are_no_letters():
    assert [language.has_letter(t) for t in (None, "", "½ ②", "12 _", "½ a", "字")] == [False] * 4 + [True] * 2


def test_unlabelled_documents_stay(spark):
    documents = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_language(spark, documents, "").count() == 2


def test_short_and_unspaced_items_are_found(spark):
    items = [(1, "what is the boiling point"), (2, "水在标准大气压下的沸点是多少摄氏度"), (3, "yes")]
    texts = [
        (1, "Quiz: What is the boiling point? Answer below."),
        (2, "what is the melting point, yes"),
        (3, "问题一：水在标准大气压下的沸点是多少摄氏度？请回答。"),
        (4, "水在山上的沸点"),
        (5, None),
    ]
    found = contamination.find_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {r.doc_id: [p.item_id for p in r.passages] for r in found.collect()} == {1: [1], 2: [], 3: [2], 4: [], 5: []}
