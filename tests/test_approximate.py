"""Approximate reports stay within their error bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from starforge.plans import reports
from starforge.plans.warehouse import warehouse
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {(r.yr, r.mth): (r.customers, r.rows) for r in reports.approx_distinct_customers_by_month(spark, path).collect()}
    staged = warehouse(spark, path).staged_orders().where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    exact = staged.groupBy(F.year("order_date").alias("yr"), F.month("order_date").alias("mth")).agg(
        F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows"))
    want = {(r.yr, r.mth): (r.n, r.rows) for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, (n, rows) in want.items():
        assert got[k][1] == rows
        assert abs(got[k][0] - n) <= 0.05 * n, k


def _exact_quantile(values, q):
    values = sorted(values)
    need = math.ceil(q * len(values))
    return float(values[max(need, 1) - 1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_quantiles_within_two_percent(spark, folder):
    path = data_dir(folder)
    got = {r.category: r for r in reports.approx_sales_quantiles_by_category(spark, path).collect()}
    staged = warehouse(spark, path).staged_orders().where(F.col("sales").isNotNull())
    groups = {}
    for r in staged.select("category", "sales").collect():
        groups.setdefault(r.category, []).append(r.sales)
    assert got.keys() == groups.keys()
    for cat, values in groups.items():
        assert got[cat].lines == len(values)
        for q, field in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = _exact_quantile(values, q)
            assert abs(getattr(got[cat], field) - exact) <= 0.02 * abs(exact), (cat, q)
