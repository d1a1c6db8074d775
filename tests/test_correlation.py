"""Correlations of narrow, wide and gappy tables against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from bizlens.operators.profiling import correlation_matrix
from tests.conftest import spark_rows


def _matrix(rows: pd.DataFrame, cols) -> np.ndarray:
    return rows.pivot(index="column_a", columns="column_b", values="correlation").loc[cols, cols].to_numpy(dtype=float)


def test_five_hundred_columns_equal_numpy(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(600, 500)) @ rng.normal(size=(500, 500)) + 1e7
    data[:, 7] = 0.1  # constant
    cols = [f"c{i}" for i in range(500)]
    got = _matrix(spark_rows(correlation_matrix(spark.createDataFrame(pd.DataFrame(data, columns=cols)).repartition(3), cols)), cols)
    others = np.arange(500) != 7
    assert np.isnan(got[7]).all() and np.isnan(got[:, 7]).all()
    assert np.allclose(got[np.ix_(others, others)], np.corrcoef(data[:, others].T), atol=1e-9)


def test_gaps_constants_and_empty_tables(spark):
    table = pd.DataFrame({"a": [1.0, 2.0, None, 4.0, 9.0], "b": [2.0, None, 3.0, 1.0, 0.0], "c": [None] * 5, "d": [5.0] * 5}).astype(float)
    df = spark.createDataFrame(table)
    got = _matrix(spark_rows(correlation_matrix(df, list("abcd"))), list("abcd"))
    want = table.corr().to_numpy()
    assert np.allclose(got, want, equal_nan=True)
    nothing = spark_rows(correlation_matrix(df.limit(0), ["a", "b"]))
    assert len(nothing) == 4 and nothing.correlation.isna().all()
