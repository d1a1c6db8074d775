"""Forests of fully grown trees, grown in pieces."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from bizlens.operators import forests
from bizlens.operators.forests import Forest, fit_forest


@pytest.mark.parametrize("per_split", [None, 2])
def test_forest_grown_in_pieces(spark, tmp_path, per_split):
    rng = np.random.default_rng(5)
    x, flag = rng.uniform(0, 10, 600), rng.integers(0, 2, 600)
    y = np.where(x > 5, 40.0, 10.0) + 5 * flag
    rows = [(i, float(a), int(b), 7, float(c)) for i, (a, b, c) in enumerate(zip(x, flag, y, strict=True))]
    # Made-up copies of one row: no split parts them, though they're more than one task may hold.
    rows += [(i, 20.0, 0, 7, 100.0) for i in range(600, 900)]
    df = spark.createDataFrame(rows, "id int, x double, flag int, same int, y double").repartition(3, "id")
    settings = {"key": "id", "features": ["x", "flag", "same"], "target": "y", "trees": 3, "per_split": per_split}
    fit_forest(df, **settings, group_rows=100).save(f"{tmp_path}/pieces")
    pieces = Forest.load(spark, f"{tmp_path}/pieces")
    assert max(len(top) for top in pieces.tops) > 1
    shares = pieces.importances()
    assert sum(shares) == pytest.approx(1) and shares[0] > shares[1] > shares[2] == 0
    got = {r.id: r for r in pieces.predict(df, "p").collect()}
    assert len(got) == 900 and np.mean([abs(r.p - r.y) for r in got.values()]) < (2 if per_split is None else 6)
    assert pieces.predict(df.where("id = 3"), "p").first().p == got[3].p
    if per_split is None:
        whole = fit_forest(df, **settings)
        assert all(len(top) == 1 for top in whole.tops)
        assert {r.id: pytest.approx(r.p) for r in whole.predict(df, "p").collect()} == {i: r.p for i, r in got.items()}
        assert whole.importances() == pytest.approx(shares)


def test_rows_of_one_kind_are_not_searched_for_splits(monkeypatch):
    searched, best_splits = [], forests._best_splits

    def counted(x, w, s, node, chosen, widths):
        searched.append(len(chosen))
        return best_splits(x, w, s, node, chosen, widths)

    monkeypatch.setattr(forests, "_best_splits", counted)
    x = np.repeat(np.arange(8, dtype=np.uint8), 5)[None]
    target = np.arange(40.0) ** 2
    nodes, gains = forests._grow(x, np.ones(40), target, [8], None, np.random.default_rng(1))
    assert len(nodes) == 15 and sum(searched) == 7 == (nodes["child"] > 0).sum() and gains[0] > 0
    found = nodes["value"][forests._reached(x.T, nodes)]
    assert found == pytest.approx(np.repeat(target.reshape(8, 5).mean(1), 5))


def test_scoring_is_spread_over_all_tasks(spark, capsys):
    df = spark.createDataFrame([(i, i % 9, float(i % 9)) for i in range(50)], "id int, x int, y double")
    scored = fit_forest(df, "id", ["x"], "y", trees=2).predict(df, "p")
    scored.explain()
    # However small the rows are, they aren't brought together in a few tasks.
    assert re.search(r"hashpartitioning\(_bins#\d+, \d+\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert scored.count() == 50
