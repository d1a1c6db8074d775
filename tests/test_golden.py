"""Small hand-checked cases for the operators' semantic traps."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bizlens.functions.dates import calendar_features, parse_day_first, week_ending
from bizlens.operators import aggregates as agg
from bizlens.operators import metrics, profiling, series
from bizlens.operators.cleaning import impute_mode
from bizlens.operators.features import one_hot, standardize

D = dt.date


def test_day_first_parsing(spark):
    df = spark.createDataFrame([("08/11/2017",), ("1/2/2017",), ("31/02/2017",), ("2017-02-01",), ("N/A",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_day_first("s")).collect()]
    assert got == [D(2017, 11, 8), D(2017, 2, 1), None, None, None, None, None]


def test_calendar_features_iso_week(spark):
    df = calendar_features(spark.createDataFrame([(D(2021, 1, 1),)], "d date"), "d").first()
    assert (df.year, df.iso_week, df.month_name, df.weekday_name, df.quarter, df.season) == (2021, 53, "January", "Friday", 1, "Winter")


def test_weeks_end_on_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 5, 23, 0),), (dt.datetime(2020, 1, 6),)], "t timestamp")
    assert [r[0] for r in df.select(week_ending(F.to_date("t"))).collect()] == [D(2020, 1, 5), D(2020, 1, 12)]


def test_monthly_gaps_are_zero_and_volatility_uses_observed_months(spark):
    df = spark.createDataFrame([("k", D(2020, 1, 15), 1.0), ("k", D(2020, 4, 2), 2.0)], "key string, d date, v double")
    ts = series.resample_monthly(df, "d", "v", ["key"]).orderBy("month_end").collect()
    assert [r.sales for r in ts] == [1.0, 0.0, 0.0, 2.0]
    assert ts[1].month_end == D(2020, 2, 29)
    vol = agg.volatility(df, "key", "d", "v").first()
    assert vol.months == 2 and math.isclose(vol.volatility, 0.707107, rel_tol=1e-6)


def test_future_month_ends_from_leap_day(spark):
    ts = spark.createDataFrame([(D(2020, 2, 29), 1.0)], "p date, v double")
    got = [r.p for r in series.future_periods(ts, [], "p", 3).orderBy("step").collect()]
    assert got == [D(2020, 3, 31), D(2020, 4, 30), D(2020, 5, 31)]


def test_lags_and_rolling_means(spark):
    ts = spark.createDataFrame([(D(2020, m, 1), float(10 * m)) for m in range(1, 5)], "p date, v double")
    out = series.add_lags(ts, [], "p", "v")
    out = series.rolling_mean(out, [], "p", "v", 3, shift=0, out="m3")
    out = series.rolling_mean(out, [], "p", "v", 3, shift=1, out="pm3")
    rows = out.orderBy("p").collect()
    last = rows[-1]
    assert (last.lag_1, last.lag_2, last.lag_3, last.m3, last.pm3) == (30.0, 20.0, 10.0, 30.0, 20.0)
    assert rows[1].m3 is None and rows[2].pm3 is None


def test_zscore_window_includes_point(spark):
    vals = [10.0] * 7 + [50.0]
    ts = spark.createDataFrame([(D(2020, 1, 5) + dt.timedelta(weeks=i), v) for i, v in enumerate(vals)], "w date, v double")
    rows = series.rolling_zscore(ts, [], "w", "v").orderBy("w").collect()
    assert all(r.zscore is None for r in rows[:7])
    assert math.isclose(rows[7].zscore, 2.474874, rel_tol=1e-6) and rows[7].is_anomaly
    flat = spark.createDataFrame([(D(2020, 1, 5) + dt.timedelta(weeks=i), 10.0) for i in range(8)], "w date, v double")
    last = series.rolling_zscore(flat, [], "w", "v").orderBy("w").collect()[-1]
    assert last.zscore is None and last.is_anomaly is False


def test_quartiles_and_box(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3, 10)], "g string, x double")
    d = profiling.describe(df, ["x"]).first()
    assert (d.p25, d.p50, d.p75) == (1.75, 2.5, 4.75)
    b = profiling.box_stats(df, "g", "x").first()
    assert (b.lower_whisker, b.upper_whisker, b.outliers) == (1.0, 3.0, 1)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert [r.c for r in impute_mode(df, ["c"]).collect()][-1] == "a"


def test_one_hot_drop_first_and_nulls(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("C",)], "c string")
    out = one_hot(df, {"c": ["C", "a", "b"]})
    assert out.columns == ["c_a", "c_b"]
    assert [tuple(r) for r in out.collect()] == [(0, 1), (0, 0), (1, 0), (0, 0)]


def test_standardize_population_std(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    rows = standardize(df, ["x", "c"]).collect()
    assert [round(r.x, 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert all(r.c == 0.0 for r in rows)


def test_growth_rate_first_to_last_year(spark):
    df = spark.createDataFrame([("k", 2015, 100.0), ("k", 2016, 500.0), ("k", 2017, 150.0), ("one", 2015, 5.0), ("zero", 2015, 0.0), ("zero", 2016, 3.0)], "key string, y int, v double")
    got = {r.key: r.growth_rate for r in agg.growth_rate(df, "key", "y", "v").collect()}
    assert got == {"k": 50.0, "one": None, "zero": None}


def test_regression_metrics(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0)], "y double, p double")
    m = metrics.regression_metrics(df, "y", "p").first()
    assert math.isclose(m.mae, 16.666667, rel_tol=1e-6) and math.isclose(m.rmse, 19.148542, rel_tol=1e-6)
    assert math.isclose(m.r2, 0.945, rel_tol=1e-9)


def test_binary_metrics_from_counts(spark):
    rows = [(1, 1)] * 29 + [(1, 0)] * 18 + [(0, 1)] * 55 + [(0, 0)] * 100
    m = metrics.binary_metrics(spark.createDataFrame(rows, "a int, p int"), "a", "p").first()
    assert round(m.recall, 3) == 0.617 and round(m.f1, 3) == 0.443


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first().auc == 0.875
    curve = metrics.roc_curve(spark, df, "y", "s").orderBy("point").collect()
    assert (curve[0].fpr, curve[0].tpr) == (0.0, 0.0) and (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)


def test_decomposition_recovers_trend_and_season(spark):
    s = [5.0, -3.0, 2.0, 0.0, 1.0, -4.0, 6.0, -2.0, -1.0, 3.0, -5.0, -2.0]
    rows = [(D(2018 + t // 12, t % 12 + 1, 1), 100.0 + 2 * t + s[t % 12]) for t in range(36)]
    ts = spark.createDataFrame(rows, "p date, v double")
    out = series.decompose(ts, [], "p", "v").orderBy("p").collect()
    for t, r in enumerate(out):
        if 6 <= t <= 29:
            assert math.isclose(r.trend, 100 + 2 * t, abs_tol=1e-9)
            assert math.isclose(r.residual, 0.0, abs_tol=1e-9)
        else:
            assert r.trend is None
        assert math.isclose(r.seasonal, s[t % 12], abs_tol=1e-9)


def test_short_series_not_decomposed(spark):
    ts = spark.createDataFrame([(D(2018 + t // 12, t % 12 + 1, 1), float(t)) for t in range(23)], "p date, v double")
    assert series.decompose(ts, [], "p", "v").count() == 0


@pytest.mark.parametrize("bins", [30])
def test_histogram_counts_everything(spark, bins):
    vals = [1.0, 1.0, 2.5, 7.0, 10.0, None]  # the null is skipped
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = profiling.histogram(df, "x", bins).orderBy("bin").collect()
    assert len(h) == bins and sum(r["count"] for r in h) == 5 and h[-1]["count"] == 1 and h[-1].upper == 10.0
    const = profiling.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", bins).collect()
    assert sum(r["count"] for r in const) == 2 and min(r.lower for r in const) == 2.5


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from bizlens.operators.quantiles import quantile_table

    rng = np.random.default_rng(4)
    vals = np.concatenate([rng.lognormal(3, 2, 3000), np.zeros(500), [1e7]])
    rows = [("a", float(v)) for v in vals] + [("b", 5.0)] * 3 + [("c", 1.0), ("c", 2.0)]
    rows += [("d", v) for v in (-math.inf, 1.0, 2.0, 3.0, math.inf)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.25, 0.5, 0.75, 0.9]
    # Values spread over all magnitudes, and nulls that do not count.
    spread = [("e", float(2.0**i)) for i in range(-300, 300)]
    df = df.unionByName(spark.createDataFrame([*spread, ("e", None), ("f", None)], "g string, v double"))
    table = quantile_table(df, ["g"], "v", qs, [str(q) for q in qs])
    res = {(r["g"],): {q: r[str(q)] for q in qs} for r in table.collect()}
    assert ("f",) not in res
    assert all(math.isclose(res[("e",)][q], float(np.quantile([v for _, v in spread], q)), rel_tol=1e-12) for q in qs)
    for q in qs:
        assert math.isclose(res[("a",)][q], float(np.quantile(vals, q)), rel_tol=1e-12)
        assert res[("b",)][q] == 5.0
    assert [res[("d",)][q] for q in (0.25, 0.5, 0.75)] == [1.0, 2.0, 3.0]
    for q in qs:
        assert math.isclose(res[("c",)][q], 1.0 + q, rel_tol=1e-12)


def test_auc_and_curve_over_many_scores_match_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(9)
    y = rng.integers(0, 2, 3000)
    s = np.round(rng.normal(size=3000) + y, 2)  # rounding makes ties
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double").repartition(8)
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert math.isclose(metrics.roc_auc(df, "y", "s").first().auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)
    curve = metrics.roc_curve(spark, df, "y", "s").orderBy("point").collect()
    thresholds = sorted(set(s.tolist()), reverse=True)
    assert [r.point for r in curve] == list(range(len(thresholds) + 1))
    for r in curve[1::50]:
        assert math.isclose(r.tpr, (pos >= r.threshold).mean(), rel_tol=1e-12)
        assert math.isclose(r.fpr, (neg >= r.threshold).mean(), rel_tol=1e-12)


def test_duplicate_count_treats_null_and_nan_as_equal(spark):
    nan = float("nan")
    rows = [(1, None, nan), (1, None, nan), (1, None, nan), (2, "a", 1.0), (2, "a ", 1.0)]
    df = spark.createDataFrame(rows, "k int, s string, x double")
    r = profiling.duplicate_count(df, "t").first()
    assert (r.rows, r.duplicate_rows, r.distinct_rows) == (5, 2, 3)
    m = {x.column_name: x.missing for x in profiling.missing_report(df, "t").collect()}
    assert m == {"k": 0, "s": 3, "x": 3}


def test_day_first_dates_take_only_real_short_dates(spark):
    typed = ["1/2/2017", "01/02/2017", "001/2/2017", "1/2/0000", "1/2/2017\n", "31/02/2017"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(typed)], "i int, s string")
    got = [r.d is not None for r in df.select("i", parse_day_first("s").alias("d")).orderBy("i").collect()]
    assert got == [True, True, False, False, False, False]


def test_all_null_columns_are_described(spark):
    from bizlens.operators.profiling import describe_all

    df = spark.createDataFrame([(1, None, None), (2, None, None)], "a int, b double, c string")
    got = {r.column_name: r["count"] for r in describe_all(df).collect()}
    assert got == {"a": 2, "b": 0, "c": 0}


def test_auc_over_many_scores_does_not_depend_on_the_cache(spark):
    from bizlens.operators.metrics import roc_auc

    rows = spark.range(20000).selectExpr("int(id % 3 = 0) AS y", "double(id % 3 = 0) * 0.3 + (id * 7919 % 20011) / 20011 AS s")
    auc = roc_auc(rows, "y", "s")
    spark.catalog.clearCache()
    pdf = rows.toPandas()
    rank = pdf.s.rank()
    p, n = pdf.y.sum(), (1 - pdf.y).sum()
    assert abs(auc.first()["auc"] - (rank[pdf.y == 1].sum() - p * (p + 1) / 2) / (p * n)) < 1e-9
