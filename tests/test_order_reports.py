"""Customer, order and delivery reports against independent DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from bizlens.plans import orders
from bizlens.plans import orders_sql as sql
from tests.conftest import duck_query, frames_match, spark_rows

CASES = [
    (orders.anomaly_drivers, sql.ANOMALY_DRIVERS_SQL, ["region", "week", "sub_category"]),
    (orders.customer_cohorts, sql.CUSTOMER_COHORTS_SQL, ["cohort_month", "months_since"]),
    (orders.product_affinity, sql.PRODUCT_AFFINITY_SQL, ["product_a", "product_b"]),
    (orders.sales_completeness, sql.SALES_COMPLETENESS_SQL, ["month_start", "months_after"]),
    (orders.order_date_repair, sql.ORDER_DATE_REPAIR_SQL, ["row_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, query, keys):
    tables_dir = os.path.join(data_root, folder)
    frames_match(spark_rows(job(spark, tables_dir)), duck_query(query, tables_dir), keys)
