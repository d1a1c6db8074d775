"""Supervised models on MLlib (forests: :mod:`bizlens.operators.forests`), configured to the estimators the analyses use.

Features stay plain numeric columns; a vector is assembled only inside the
fit and scoring calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.forests import Forest

VECTOR = "_features"


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR, handleInvalid="error").transform(df)


def fit_linear(train: DataFrame, features: Sequence[str], target: str):
    """Ordinary least squares with an intercept (normal equations, no penalty)."""
    lr = LinearRegression(featuresCol=VECTOR, labelCol=target, solver="normal", regParam=0.0, standardization=False)
    return lr.fit(assemble(train, features))


def fit_logistic(train: DataFrame, features: Sequence[str], label: str, weight: str | None = None, c: float = 1.0, max_iter: int = 1000):
    """L2 logistic regression with penalty strength ``c`` on the summed loss.

    MLlib averages the weighted loss, so the equivalent penalty is
    ``1 / (c * sum of weights)``; features are used as given (no internal
    standardization).
    """
    total_w = train.agg(F.sum(F.col(weight)) if weight else F.count(F.lit(1))).first()[0]
    lr = LogisticRegression(
        featuresCol=VECTOR, labelCol=label, weightCol=weight, regParam=1.0 / (c * float(total_w)),
        elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-8, fitIntercept=True,
    )
    return lr.fit(assemble(train, features))


def fit_boosted_classifier(train: DataFrame, features: Sequence[str], label: str, rounds: int = 100, rate: float = 0.1, depth: int = 3, seed: int = 42):
    """Unweighted gradient-boosted trees (logistic loss)."""
    gbt = GBTClassifier(
        featuresCol=VECTOR, labelCol=label, maxIter=rounds, stepSize=rate, maxDepth=depth, seed=seed,
        maxBins=64, subsamplingRate=1.0, featureSubsetStrategy="all",
    )
    return gbt.fit(assemble(train, features))


def predict_value(model, df: DataFrame, features: Sequence[str], out: str = "prediction") -> DataFrame:
    if isinstance(model, Forest):
        return model.predict(df, out)
    scored = model.transform(assemble(df, features))
    return scored.withColumnRenamed("prediction", out).drop(VECTOR)


def predict_probability(model, df: DataFrame, features: Sequence[str], out: str = "probability_1") -> DataFrame:
    """Class-1 probability of a binary classifier."""
    scored = model.transform(assemble(df, features))
    p1 = scored.withColumn("_p1", vector_to_array("probability")[1])
    return p1.drop(VECTOR, "rawPrediction", "probability", "prediction").withColumnRenamed("_p1", out)


def ranked_terms(spark: SparkSession, names: Sequence[str], values: Sequence[float], k: int, by_abs: bool, value_name: str) -> DataFrame:
    """The ``k`` largest model terms (by value or absolute value), ties by name, ranked from 1.

    The term list is model metadata (one entry per feature), not data rows.
    """
    rows = [(n, float(v)) for n, v in zip(names, values)]
    rows.sort(key=lambda r: (-(abs(r[1]) if by_abs else r[1]), r[0]))
    ranked = [(i + 1, n, v) for i, (n, v) in enumerate(rows[:k])]
    return spark.createDataFrame(ranked, f"rank int, feature string, {value_name} double")
