"""The set-based history and fact loads agree with a literal run-by-run simulation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.plans.warehouse import warehouse
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
FACT_COLUMNS = [
    "fct_primary_key", "cust_surr_id", "order_id", "ship_mode", "order_date_id", "ship_date_id", "location_surr_id",
    "prod_surr_id", "customer_id", "emp_id", "sales", "quantity", "cost_percent", "updated_at",
]


def _inputs(spark, folder):
    wh = warehouse(spark, data_dir(folder))
    files = [r.asDict() for r in wh.raw("staged_files").collect()]
    runs = [{"seq": r.seq, "run_id": r.run_id, "run_ts": r.run_ts, "mode": r.mode} for r in wh.runs]
    return wh, files, runs


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_history(spark, folder):
    wh, files, runs = _inputs(spark, folder)
    staged = [r.asDict() for r in wh.staged_orders().select("customer_id", "customer_name", "updated_at", "source_file").collect()]
    want = brute.snapshot_check(staged, files, runs, ["customer_id"], ["customer_name"], ["updated_at"], ["customer_name"])
    cols = ["customer_id", "customer_name", "updated_at", "valid_from", "valid_to"]
    got = [r.asDict() for r in wh.customer_versions().collect()]
    assert _bag(got, cols) == _bag(want, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_history(spark, folder):
    wh, files, runs = _inputs(spark, folder)
    cols_in = ["product_id", "category", "sub_category", "product_name", "updated_at", "source_file"]
    staged = [r.asDict() for r in wh.staged_orders().select(*cols_in).collect()]
    want = brute.snapshot_check(
        staged, files, runs, ["product_id", "product_name"], ["category", "sub_category"], ["updated_at"],
        ["category", "sub_category"],
    )
    cols = ["product_id", "product_name", "category", "sub_category", "updated_at", "valid_from", "valid_to"]
    got = [r.asDict() for r in wh.product_versions().collect()]
    assert _bag(got, cols) == _bag(want, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_employee_history(spark, folder):
    wh, files, runs = _inputs(spark, folder)
    staff = [r.asDict() for r in wh.staged_employees().collect()]
    want = brute.snapshot_employees(staff, files, runs)
    cols = ["emp_id", "first_name", "last_name", "level", "state", "age", "hire_date", "job_title", "status",
            "updated_at", "valid_from", "valid_to"]
    got = [r.asDict() for r in wh.employee_versions().collect()]
    assert _bag(got, cols) == _bag(want, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_fact(spark, folder):
    wh, files, runs = _inputs(spark, folder)
    staged_df = wh.staged_orders()
    staged = [r.asDict() for r in staged_df.collect()]
    want = brute.fact_incremental(staged, staged_df.columns, files, runs)
    cols = FACT_COLUMNS
    got = [r.asDict() for r in wh.fact_incremental().select(*cols).collect()]
    assert _bag(got, cols) == _bag(want, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_true_upsert_fact(spark, folder):
    wh, files, runs = _inputs(spark, folder)
    staged_df = wh.staged_orders()
    staged = [r.asDict() for r in staged_df.collect()]
    want = brute.fact_incremental(staged, staged_df.columns, files, runs, by_order=True)
    cols = FACT_COLUMNS
    got = [r.asDict() for r in wh.fact_true_upsert().select(*cols).collect()]
    assert _bag(got, cols) == _bag(want, cols)


def test_fact_load_log(spark):
    wh, files, runs = _inputs(spark, "sf0.001")
    staged_df = wh.staged_orders()
    staged = [r.asDict() for r in staged_df.collect()]
    want = []
    brute.fact_incremental(staged, staged_df.columns, files, runs, log=want)
    _, stepwise = wh.load_fact(log=True)
    assert [(r[0], r[2], r[3], r[4], r[5], r[6], r[7]) for r in stepwise] == want
    assert wh.load_log() == stepwise


@pytest.mark.parametrize("folder", FOLDERS)
def test_set_based_load_log(spark, folder):
    wh, files, runs = _inputs(spark, folder)
    staged_df = wh.staged_orders()
    staged = [r.asDict() for r in staged_df.collect()]
    want = []
    brute.fact_incremental(staged, staged_df.columns, files, runs, log=want)
    assert [(r[0], r[2], r[3], r[4], r[5], r[6], r[7]) for r in wh.load_log()] == want


def test_full_refresh_keeps_one_row_per_dedupe_key(spark):
    wh, _, _ = _inputs(spark, "odd")
    fact = wh.fact_full_refresh()
    staged = wh.staged_orders()
    keys = ["order_id", "order_date", "ship_date", "ship_mode", "sales", "quantity", "cost_percent"]
    assert fact.count() == staged.select(*keys).distinct().count()
    assert fact.where(F.col("fct_primary_key").isNull()).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["customers", "products", "employees"])
def test_daily_step_on_stored_history_equals_replay(spark, folder, name):
    wh, _, _ = _inputs(spark, folder)
    daily = wh.snapshot_daily(name)
    full = wh.employee_versions() if name == "employees" else wh.check_versions(name)
    cols = daily.columns
    got = Counter(tuple(r) for r in daily.collect())
    want = Counter(tuple(r) for r in full.select(*cols).collect())
    assert got == want


@pytest.mark.parametrize("by_order", [False, True])
def test_fact_backfill_equals_runs_at_every_cutoff(spark, by_order):
    wh, files, runs = _inputs(spark, "odd")
    staged_df = wh.staged_orders()
    staged = [r.asDict() for r in staged_df.collect()]
    cols = FACT_COLUMNS
    for upto in (2, 9, 31, 46, 63, 65, len(runs)):
        want = brute.fact_incremental(staged, staged_df.columns, files, runs[:upto], by_order=by_order)
        got = [r.asDict() for r in wh.fact_backfill(upto, one_per_order=by_order).select(*cols).collect()]
        assert _bag(got, cols) == _bag(want, cols), upto
