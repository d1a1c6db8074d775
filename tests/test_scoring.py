"""Scoring with kept models, and forecasts that add up."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bizlens.plans import attrition, forecasts
from tests.conftest import spark_rows


def test_retention_priorities(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = attrition.retention_priorities(spark, tables).collect()
    scores = {r.employee_number: r.probability for r in attrition.attrition_risk_scores(spark, tables).collect()}
    assert len(rows) == attrition.employees(spark, tables).where("attrition = 'No'").count()
    assert all(r.probability == pytest.approx(scores[r.employee_number], abs=1e-12) for r in rows)
    departments = defaultdict(list)
    for r in rows:
        departments[r.department].append(r)
        assert (r.top_factor is None) == (r.contribution is None) and (r.contribution or 1) > 0
    for staff in departments.values():
        order = sorted(staff, key=lambda r: (-r.probability, r.employee_number))
        assert [r.risk_rank for r in order] == list(range(1, len(staff) + 1))
    model, preparation = attrition.risk_model(spark, tables)
    person = next(r for r in rows if r.top_factor)
    features = attrition.encode_employees(attrition.employees(spark, tables), preparation["means"])
    features = features.where(F.col("employee_number") == person.employee_number).first()
    parts = {}
    for name, weight in zip(attrition.FEATURES, model.coefficients, strict=True):
        mean, std = preparation["scaling"][name]
        parts[name] = weight * (features[name] - mean) / std if std else 0.0
    assert person.top_factor == max(parts, key=parts.get) and person.contribution == pytest.approx(max(parts.values()))


def test_coherent_forecast_adds_up(spark, data_root):
    rows = spark_rows(forecasts.coherent_demand_forecast(spark, os.path.join(data_root, "sf0.001")))
    assert set(rows.level) == {"cell", "region", "sub_category", "total"} and len(rows[rows.level == "total"]) == 3
    assert rows[rows.level == "cell"].model.isin(forecasts.FORECASTERS).all()
    assert not rows.duplicated(["level", "region", "sub_category", "step"]).any()
    sums = rows.groupby(["level", "step"]).forecast.sum().unstack("level")
    for level in ("cell", "region", "sub_category"):
        assert sums[level].to_numpy() == pytest.approx(sums["total"].to_numpy())
