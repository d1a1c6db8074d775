"""Sales jobs against independent DuckDB SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from bizlens.plans import sales
from bizlens.plans import sales_sql as q
from tests.conftest import duck_query, frames_match, spark_rows

CASES = [
    (sales.revenue_by_category, q.REVENUE_BY_CATEGORY_SQL, ["category"]),
    (sales.revenue_by_year, q.REVENUE_BY_YEAR_SQL, ["year"]),
    (sales.region_year_revenue, q.REGION_YEAR_REVENUE_SQL, ["region", "year"]),
    (sales.subcategory_year_revenue, q.SUBCATEGORY_YEAR_REVENUE_SQL, ["sub_category", "year"]),
    (sales.mean_line_value, q.MEAN_LINE_VALUE_SQL, ["sub_category"]),
    (sales.shipping_time, q.SHIPPING_TIME_SQL, ["scope", "region"]),
    (sales.sales_by_season, q.SALES_BY_SEASON_SQL, ["season"]),
    (sales.sales_kpis, q.SALES_KPIS_SQL, []),
    (sales.region_category_breakdown, q.REGION_CATEGORY_BREAKDOWN_SQL, ["region", "category"]),
    (sales.top_products, q.TOP_PRODUCTS_SQL, ["rank"]),
    (sales.date_coverage, q.DATE_COVERAGE_SQL, []),
    (sales.distinct_values, q.DISTINCT_VALUES_SQL, ["dimension", "value"]),
    (sales.order_calendar_features, q.ORDER_CALENDAR_FEATURES_SQL, ["row_id"]),
    (sales.demand_volatility, q.DEMAND_VOLATILITY_SQL, ["sub_category"]),
    (sales.region_growth_consistency, q.REGION_GROWTH_CONSISTENCY_SQL, ["region"]),
    (sales.subcategory_growth_rate, q.SUBCATEGORY_GROWTH_RATE_SQL, ["sub_category"]),
    (sales.seasonality_pivot, q.SEASONALITY_PIVOT_SQL, ["month"]),
    (sales.demand_features, q.DEMAND_FEATURES_SQL, ["sub_category"]),
    (sales.product_demand_features, q.PRODUCT_DEMAND_FEATURES_SQL, ["product_id"]),
    (sales.customer_demand_features, q.CUSTOMER_DEMAND_FEATURES_SQL, ["customer_id"]),
    (sales.weekly_sales, q.WEEKLY_SALES_SQL, ["week"]),
    (sales.monthly_sales, q.MONTHLY_SALES_SQL, ["dimension", "member", "month_end"]),
    (sales.monthly_lags, q.MONTHLY_LAGS_SQL, ["sub_category", "month_end"]),
    (sales.monthly_difference, q.MONTHLY_DIFFERENCE_SQL, ["month_end"]),
    (sales.monthly_rolling_means, q.MONTHLY_ROLLING_MEANS_SQL, ["sub_category", "month_end"]),
    (sales.holdout_split, q.HOLDOUT_SPLIT_SQL, ["sub_category", "month_end"]),
    (sales.lag_feature_frame, q.LAG_FEATURE_FRAME_SQL, ["category", "month_start"]),
    (sales.seasonal_naive_backtest, q.SEASONAL_NAIVE_BACKTEST_SQL, ["sub_category"]),
    (sales.sales_decomposition, q.SALES_DECOMPOSITION_SQL, ["dimension", "member", "month_end"]),
    (sales.region_weekly_anomalies, q.REGION_WEEKLY_ANOMALIES_SQL, ["region", "week"]),
    (sales.anomaly_summary, q.ANOMALY_SUMMARY_SQL, ["region"]),
    (sales.product_weekly_zscore, q.PRODUCT_WEEKLY_ZSCORE_SQL, ["product_id", "week"]),
    (sales.sales_clean, q.SALES_CLEAN_SQL, ["row_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, keys):
    tables_dir = os.path.join(data_root, folder)
    got = spark_rows(job(spark, tables_dir))
    want = duck_query(sql, tables_dir)
    frames_match(got, want, keys)


def test_clean_report_counts(spark, data_root):
    import tempfile

    tables_dir = os.path.join(data_root, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="clean-"), "table")
    report = sales.write_clean_lines(spark, tables_dir, out)
    counts = duck_query(
        "SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE NOT regexp_full_match(COALESCE(order_date, ''), "
        "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR try_strptime(order_date, '%d/%m/%Y') IS NULL) AS bad FROM order_lines",
        tables_dir,
    ).iloc[0]
    kept = duck_query(q.SALES_CLEAN_SQL, tables_dir)
    assert report.rows_read == counts.n and report.dropped_bad_order_date == counts.bad
    assert report.rows_written == len(kept) and report.repeats_removed == counts.n - counts.bad - len(kept)


def test_sales_clean_writes_month_partitions_and_report(spark, data_root):
    import glob

    tables_dir = os.path.join(data_root, "sf0.001")
    df = sales.sales_clean(spark, tables_dir)
    table = df.inputFiles()[0].split("/year=")[0].replace("file://", "")
    run = os.path.dirname(table)
    months = glob.glob(os.path.join(table, "year=*", "month=*"))
    assert len(months) == df.select("year", "month").distinct().count()
    report = spark.read.json(os.path.join(run, "report")).first()
    assert report.rows_written == df.count()
    assert report.rows_read == report.rows_written + report.dropped_bad_order_date + report.repeats_removed


def test_approximate_queries_stay_within_their_tolerances(spark, data_root):
    import numpy as np

    tables_dir = os.path.join(data_root, "sf0.01")
    lines = duck_query(q.CLEAN_LINES_SQL + " SELECT sub_category, region, order_id, customer_id, order_date, sales FROM lines", tables_dir)
    quant = spark_rows(sales.approx_line_value_quantiles(spark, tables_dir))
    for _, r in quant.iterrows():
        vals = np.sort(lines.loc[(lines.sub_category == r.sub_category) & lines.sales.notna(), "sales"].to_numpy())
        n = len(vals)
        assert r.lines == n and r.p25 <= r.p50 <= r.p75 <= r.p90
        for qv, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            ranks = np.nonzero(vals == r[col])[0]
            assert len(ranks) and np.min(np.abs(ranks - qv * n)) <= 0.01 * n + 1
    approx = spark_rows(sales.approx_monthly_orders(spark, tables_dir))
    lines["month_start"] = lines.order_date.astype("datetime64[ns]").dt.to_period("M").dt.to_timestamp().dt.date
    exact = lines.groupby(["region", "month_start"]).agg(o=("order_id", "nunique"), c=("customer_id", "nunique"), n=("order_id", "size"))
    good = 0
    for _, r in approx.iterrows():
        e = exact.loc[(r.region, r.month_start)]
        assert r.lines == e.n and r.orders <= r.lines and r.customers <= r.lines
        good += abs(r.orders - e.o) <= 0.05 * e.o and abs(r.customers - e.c) <= 0.05 * e.c
    assert good >= 0.95 * len(approx)


def test_breakdown_filters_and_totals(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    full = spark_rows(sales.region_category_breakdown(spark, tables_dir))
    by_cat = spark_rows(sales.revenue_by_category(spark, tables_dir)).set_index("category").total_sales
    summed = full.groupby("category").total_sales.sum()
    for cat, total in by_cat.items():
        assert abs(summed.get(cat, 0.0) - total) <= 1e-6 * max(1.0, abs(total))
    assert sales.region_category_breakdown(spark, tables_dir, regions=[]).count() == 0
    west = spark_rows(sales.region_category_breakdown(spark, tables_dir, regions=["West"], categories=["Furniture"]))
    assert set(zip(west.region, west.category)) <= {("West", "Furniture")}
