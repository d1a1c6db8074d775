"""Planted-signal and law checks for splits, weights and the supervised models."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.operators import models
from bizlens.operators.features import balanced_weights, seeded_split
from bizlens.plans import attrition


def test_seeded_split_is_exact_and_order_free(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "key")
    a = seeded_split(df, "key", 0.2, 42)
    b = seeded_split(df.repartition(7).orderBy(F.rand(3)), "key", 0.2, 42)
    assert a.filter("split = 'test'").count() == math.ceil(0.2 * 1003)
    assert sorted(r.key for r in a.filter("split = 'test'").collect()) == sorted(r.key for r in b.filter("split = 'test'").collect())
    c = seeded_split(df, "key", 0.2, 7)
    assert {r.key for r in a.filter("split = 'test'").collect()} != {r.key for r in c.filter("split = 'test'").collect()}


def test_stratified_split_keeps_class_shares(spark):
    rows = [(i, 1 if i % 6 == 0 else 0) for i in range(997)]
    df = spark.createDataFrame(rows, "key long, label int")
    out = seeded_split(df, "key", 0.2, 42, stratify="label")
    counts = {r.label: r.n for r in out.filter("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    sizes = {r.label: r.n for r in df.groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert sum(counts.values()) == math.ceil(0.2 * 997)
    for g in sizes:
        assert abs(counts[g] - 0.2 * sizes[g]) <= 1


def test_balanced_weights_sum_per_class(spark):
    df = spark.createDataFrame([(i, "Yes" if i < 3 else "No") for i in range(10)], "id int, y string")
    sums = {r.y: r.w for r in balanced_weights(df, "y").groupBy("y").agg(F.sum("weight").alias("w")).collect()}
    assert sums == {"Yes": 5.0, "No": 5.0}


def test_linear_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(1)
    x1, x2 = rng.normal(size=400), rng.normal(size=400)
    y = 3.0 + 2.0 * x1 - 1.5 * x2 + rng.normal(scale=0.01, size=400)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double")
    m = models.fit_linear(df, ["x1", "x2"], "y")
    assert abs(m.intercept - 3.0) < 0.01 and abs(m.coefficients[0] - 2.0) < 0.01 and abs(m.coefficients[1] + 1.5) < 0.01


def test_logistic_separates_planted_logit(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 2))
    p = 1 / (1 + np.exp(-(2.5 * x[:, 0] - 2.0 * x[:, 1] - 1.0)))
    y = (rng.uniform(size=600) < p).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, label int")
    w = balanced_weights(df, "label")
    m = models.fit_logistic(w, ["a", "b"], "label", weight="weight")
    assert m.coefficients[0] > 0 > m.coefficients[1]


def test_attrition_models_and_scores(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = {r.model: r for r in attrition.attrition_models(spark, tables).collect()}
    assert set(out) == {"logistic", "random_forest", "gradient_boosting"}
    assert out["logistic"].roc_auc >= 0.7 and all(r.roc_auc > 0.5 for r in out.values())
    top = {r.feature: r.coefficient for r in attrition.attrition_coefficient_importance(spark, tables).collect()}
    assert top.get("over_time_yes", 0) > 0
    scores = attrition.attrition_risk_scores(spark, tables)
    assert scores.count() == spark.read.parquet(os.path.join(tables, "employees.parquet")).count()
    assert scores.filter((F.col("probability") > 0.5) != F.col("predicted")).count() == 0
    by_label = attrition.labelled(spark, tables).join(scores, "employee_number").groupBy("attrition").agg(F.avg("probability").alias("p"))
    p = {r.attrition: r.p for r in by_label.collect()}
    assert p["Yes"] > p["No"]


def test_attrition_encoding_keeps_absent_levels_and_folds_department(spark):
    # two made-up employees; most listed levels never occur
    base = {c: 1 for c in attrition.NUMERIC}
    rows = [
        {**base, "employee_number": 1, "attrition": "Yes", "department": "  sales ", "business_travel": "Non-Travel",
         "education_field": "Other", "gender": "Male", "job_role": "Manager", "marital_status": "Single", "over_time": "Yes",
         "employee_count": 1, "over18": "Y", "standard_hours": 80, "monthly_income": None},
        {**base, "employee_number": 2, "attrition": "No", "department": "RESEARCH & DEVELOPMENT", "business_travel": "Travel_Rarely",
         "education_field": "Medical", "gender": "Female", "job_role": "Research Scientist", "marital_status": "Married",
         "over_time": "No", "employee_count": 1, "over18": "Y", "standard_hours": 80, "monthly_income": 3000},
    ]
    from bizlens.sources.tables import EMPLOYEES_SCHEMA

    df = spark.createDataFrame([tuple(r[f.name] for f in EMPLOYEES_SCHEMA.fields) for r in rows], EMPLOYEES_SCHEMA)
    out = attrition.encode_employees(df, {c: 2.0 for c in attrition.NUMERIC}).orderBy("employee_number").collect()
    assert out[0].department_sales == 1 and out[1].department_research_development == 1
    assert out[0].job_role_laboratory_technician == 0 and out[1].job_role_laboratory_technician == 0
    assert out[0].monthly_income == 2.0 and out[0].label == 1 and out[1].label == 0
    assert "employee_count" not in out[0].asDict() and "over18" not in out[0].asDict()
