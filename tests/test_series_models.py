"""Planted-signal checks for segmentation, forecasting and anomaly detection."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd

from bizlens.operators import anomalies
from bizlens.plans import forecasts, sales


def test_trend_seasonal_components_sum(spark, data_root):
    out = forecasts.forecast_components(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert np.allclose(out.trend + out.yearly, out.yhat)


def test_isolation_forest_flags_spikes():
    rng = np.random.default_rng(3)
    x = rng.normal(100, 5, size=209)
    x[[20, 90, 150]] = [400, 380, 10]
    scores = anomalies.isolation_scores(x, seed=7)
    cut = np.percentile(scores, 95)
    flagged = set(np.nonzero(scores > cut)[0])
    assert {20, 90, 150} <= flagged and abs(len(flagged) - 0.05 * 209) <= 2
    assert np.all((scores > 0) & (scores <= 1))


def test_weekly_forest_job_laws(spark, data_root):
    out = forecasts.isolation_forest_weeks(spark, os.path.join(data_root, "sf0.01")).toPandas()
    for _, g in out.groupby("region"):
        assert abs(g.is_anomaly.sum() - 0.05 * len(g)) <= 2
        assert g.loc[g.sales.idxmax(), "is_anomaly"]


def test_forecast_views_agree(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    fc = forecasts.segment_forecast(spark, tables).toPandas()
    table = forecasts.forecast_table(spark, tables).toPandas()
    cats = fc[fc.dimension == "category"]
    for _, r in cats.iterrows():
        col = "_".join(r.member.lower().split(" "))
        assert table.loc[table.period == r.period, col].iloc[0] == r.forecast
    growth = forecasts.forecast_growth(spark, tables).toPandas()
    assert growth.groupby("dimension").is_strongest.sum().eq(1).all()
    hist = forecasts.history_with_forecast(spark, tables).toPandas()
    for _, g in hist.groupby("category"):
        assert g[g.kind == "Forecast"].period.min() > g[g.kind == "Actual"].period.max()


def test_explorer_marks_short_series(spark, data_root):
    out = forecasts.forecast_explorer(spark, os.path.join(data_root, "sf0.01"), "sub_category", 2).toPandas()
    ok = out[out.status == "ok"]
    assert (ok.groupby("member").kind.apply(lambda k: (k == "Forecast").sum()) == 2).all()
    assert out[out.kind == "Status"].status.eq("too short").all()


def test_explorer_validates_parameters_and_labels_months_by_start(spark, data_root):
    import pytest

    tables = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError):
        forecasts.forecast_explorer(spark, tables, "city")
    with pytest.raises(ValueError):
        forecasts.forecast_explorer(spark, tables, "region", 4)
    out = forecasts.forecast_explorer(spark, tables, "region", 1).toPandas()
    dated = out[out.period.notna()]
    assert all(d.day == 1 for d in dated.period)
    for _, g in out[out.status == "ok"].groupby("member"):
        assert (g.kind == "Forecast").sum() == 1 and g.mae.notna().all()
