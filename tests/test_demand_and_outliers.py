"""Jobs over the whole catalogue, customer base and feed: planted cases, laws and independent SQL."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bizlens.operators.isolation import flag_highest, isolation_scores
from bizlens.plans import attrition, customers, demand, feed_checks, forecasts, overview
from bizlens.plans.attrition_sql import TENURE_SURVIVAL_SQL
from bizlens.plans.feed_checks_sql import FEED_PREVIEW_SQL, SALES_AMOUNT_REPAIR_SQL, STOCK_LEVELS_SQL
from bizlens.plans.sales import clean_lines
from tests.conftest import duck_query, frames_match, spark_rows

CASES = [
    (attrition.tenure_survival, TENURE_SURVIVAL_SQL, ["dimension", "member", "year"]),
    (feed_checks.feed_preview, FEED_PREVIEW_SQL, ["part", "position"]),
    (feed_checks.sales_amount_repair, SALES_AMOUNT_REPAIR_SQL, ["row_id"]),
    (demand.stock_levels, STOCK_LEVELS_SQL, ["product_id", "region"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, keys):
    tables_dir = os.path.join(data_root, folder)
    frames_match(spark_rows(job(spark, tables_dir)), duck_query(sql, tables_dir), keys)


def test_isolation_finds_planted_rows_however_stored(spark):
    rng = np.random.default_rng(6)
    rows = pd.DataFrame({"key": [f"k{i}" for i in range(5000)], "a": rng.normal(10, 2, 5000), "b": rng.gamma(2, 3, 5000)})
    rows.loc[[17, 2400], ["a", "b"]] = [60.0, 90.0]
    rows.loc[30:40, ["a", "b"]] = [9.0, 4.0]
    frame = spark.createDataFrame(rows)
    flagged = flag_highest(isolation_scores(frame, "key", ["a", "b"]).persist()).toPandas().set_index("key")
    assert flagged.is_anomaly[["k17", "k2400"]].all() and flagged.score.between(0, 1).all()
    assert flagged.score.nlargest(2).index.isin(["k17", "k2400"]).all()
    assert 0.04 <= flagged.is_anomaly.mean() <= 0.06
    assert flagged.score[[f"k{i}" for i in range(30, 41)]].nunique() == 1
    again = isolation_scores(frame.orderBy(F.desc("a")).repartition(7), "key", ["a", "b"]).toPandas().set_index("key")
    assert (again.score == flagged.score[again.index]).all()


@pytest.mark.parametrize("rows", [[], [("a", 1.0)], [("a", 1.0), ("b", 1.0)]])
def test_isolation_of_tiny_tables(spark, rows):
    scores = isolation_scores(spark.createDataFrame(rows, "key string, x double"), "key", ["x"])
    assert [r.is_anomaly for r in flag_highest(scores).collect()] == [False] * len(rows)


def test_customer_outliers(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = spark_rows(customers.customer_outliers(spark, tables_dir)).set_index("customer_id")
    lines = spark_rows(clean_lines(spark, tables_dir, "customer_id", "order_id", "sales", "discount")).groupby("customer_id")
    assert len(rows) == lines.ngroups and abs(rows.is_anomaly.sum() - 0.05 * len(rows)) <= max(2, 0.01 * len(rows))
    assert (rows.orders == lines.order_id.nunique()[rows.index]).all()
    assert np.allclose(rows.total_sales, lines.sales.sum()[rows.index])
    assert np.allclose(rows.mean_discount, lines.discount.mean().fillna(0)[rows.index])


def test_product_forecast_learns_from_all_products(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = spark_rows(demand.product_demand_forecast(spark, tables_dir))
    series, last = demand.product_months(clean_lines(spark, tables_dir, "product_id", "sales"))
    sales = spark_rows(series)
    assert not rows.duplicated(["product_id", "period"]).any() and np.isfinite(rows.forecast).all()
    assert (rows[rows.kind == "forecast"].groupby("product_id").size() == 3).all()
    assert set(rows.product_id) == set(sales.product_id)
    held = rows[rows.kind == "holdout"].copy()
    month = lambda dates: pd.to_datetime(dates).dt.to_period("M")
    before = {(p, m): s for p, m, s in zip(sales.product_id, month(sales.month) + 12, sales.sales, strict=True)}
    naive = np.array([before.get(key, 0.0) for key in zip(held.product_id, month(held.period), strict=True)])
    assert (held.forecast - held.actual).abs().sum() < np.abs(naive - held.actual).sum()
    assert 1 / 3 < held.forecast.sum() / held.actual.sum() < 3
    # What was sold in the last three months changes no forecast made before them.
    cutoff = (pd.Timestamp(last) - pd.DateOffset(months=3)).date()
    changed = series.withColumn("sales", F.when(F.col("month") > F.lit(cutoff), F.lit(1e6)).otherwise(F.col("sales")))
    again = spark_rows(demand.forecast_products(changed, cutoff)).set_index(["product_id", "month"]).forecast
    held["month"] = month(held.period).dt.to_timestamp().dt.date
    before = held.set_index(["product_id", "month"]).forecast
    assert np.allclose(before, again[before.index])


def test_short_feeds_are_forecast_at_their_level(spark):
    series = spark.createDataFrame([("a", pd.Timestamp("2020-05-01").date(), 10.0), ("b", pd.Timestamp("2020-05-01").date(), 30.0)], "product_id string, month date, sales double")
    rows = demand.forecast_products(series, pd.Timestamp("2020-05-01").date()).collect()
    assert len(rows) == 6 and all(10 < r.forecast < 30 for r in rows)


def test_overview_picks(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = spark_rows(overview.sales_overview_picks(spark, tables_dir))
    lines = spark_rows(clean_lines(spark, tables_dir, "order_id", "customer_id", "region", "category", "sales", "profit"))
    lines["month"] = pd.to_datetime(lines.order_date).dt.to_period("M").dt.to_timestamp().dt.date
    assert len(rows) == len(rows.drop_duplicates(["first_month", "last_month", "region", "category"])) > 10_000
    off = []
    for r in rows.sample(300, random_state=5).itertuples():
        mine = lines[lines.month.between(r.first_month, r.last_month)]
        mine = mine[(mine.region == r.region) | pd.isna(r.region)]
        mine = mine[(mine.category == r.category) | pd.isna(r.category)]
        assert r.lines == len(mine) and r.total_sales == pytest.approx(mine.sales.sum()) and r.total_profit == pytest.approx(mine.profit.sum())
        for estimate, exact in ((r.orders, mine.order_id.nunique()), (r.customers, mine.customer_id.nunique())):
            off.append(0 if abs(estimate - exact) <= 1 else abs(estimate / exact - 1))
    assert np.quantile(off, 0.95) <= 0.05 and max(off) <= 0.1


def test_rolling_backtest_sees_no_later_months(spark):
    months = pd.date_range("2015-01-31", periods=41, freq="ME").date
    value = lambda i: 100.0 + i + 20 * np.sin(i * np.pi / 6)
    series = spark.createDataFrame([("a", m, float(value(i))) for i, m in enumerate(months)], "member string, month_end date, sales double")
    rows = spark_rows(forecasts.rolling_backtest(series, ["member"]))
    assert len(rows) == 3 * 3 * 3 and set(rows.model) == set(forecasts.FORECASTERS)
    assert sorted(set(rows.cutoff)) == list(months[35:38])
    assert np.allclose(rows.naive, [value(list(months).index(p) - 12) for p in rows.month_end])
    later = series.withColumn("sales", F.when(F.col("month_end") > F.lit(months[36]), F.lit(1e5)).otherwise(F.col("sales")))
    again = spark_rows(forecasts.rolling_backtest(later, ["member"]))
    key = ["model", "cutoff", "step"]
    both = rows[rows.cutoff <= months[36]].merge(again, on=key)
    assert np.allclose(both.forecast_x, both.forecast_y) and len(both) == 18
