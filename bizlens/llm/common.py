"""Helpers the corpus operators share: stored tables and one-variable calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.plans.workspace import new_run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``tables_dir``, a Parquet file or folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` once to a fresh folder on shared storage and read it back.

    Later steps then start from files every executor can see: a lost executor
    costs no more than the tasks it was running, and row numbers or other values
    given out during the write never change.
    """
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """``frame`` dealt by ``keys`` over all shuffle partitions, for steps that take long on few bytes."""
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def key_remainder(key: str, modulus: int) -> Column:
    """``crc32`` of the key's text, modulo ``modulus``: a split that never moves a row."""
    return F.crc32(F.col(key).cast("string")) % modulus


def fit_logistic(values: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and intercept turning a score into the probability of ``positive``.

    Newton steps on the logistic loss with a slight ridge, so separable or
    one-sided samples still give finite numbers.  No values: (0, 0), that is 0.5.
    """
    if len(values) == 0:
        return 0.0, 0.0
    spread = float(values.std()) or 1.0
    x = np.column_stack([values / spread, np.ones(len(values))])
    y = positive.astype(float)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + 1e-2 * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]) / spread, float(w[1])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
