"""Sales jobs give the same results from the raw feed and from the table cleaned from it."""

from __future__ import annotations

import os

import pytest

from bizlens.plans import sales
from tests.conftest import frames_match, spark_rows


@pytest.fixture(scope="module")
def clean_dir(spark, sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clean"))
    sales.write_clean_lines(spark, sf_dir, os.path.join(folder, "order_lines.parquet"))
    return folder


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (sales.revenue_by_category, ["category"]),
        (sales.shipping_time, ["region"]),
        (sales.monthly_sales, ["dimension", "member", "month_end"]),
        (sales.seasonality_pivot, ["month"]),
        (sales.region_weekly_anomalies, ["region", "week"]),
    ],
)
def test_raw_and_cleaned_input_agree(spark, sf_dir, clean_dir, job, keys):
    frames_match(spark_rows(job(spark, clean_dir)), spark_rows(job(spark, sf_dir)), keys)


def test_cleaned_input_is_read_without_a_shuffle(spark, sf_dir, clean_dir):
    lines = sales.clean_lines(spark, clean_dir, "sales")
    assert lines.columns == sales.clean_lines(spark, sf_dir, "sales").columns
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
