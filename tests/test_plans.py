"""Physical plans keep the shapes the design relies on."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from starforge.operators import scd2
from starforge.plans import marts, audits, jobs, reports
from starforge.plans.warehouse import warehouse
from starforge.sources import tables
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("build", [
    lambda spark, path: reports.sales_summary(spark, path),
    lambda spark, path: reports.order_detail(spark, path),
    lambda spark, path: reports.finance_orders(spark, path),
    lambda spark, path: audits.fact_relationships(spark, path),
    lambda spark, path: audits.staging_audit(spark, path),
    lambda spark, path: warehouse(spark, path).candidates(len(warehouse(spark, path).runs)),
], ids=["sales_summary", "order_detail", "finance_orders", "fact_relationships", "staging_audit", "candidates"])
def test_no_cartesian_products_or_python(spark, build):
    plan = _plan(build(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan


def test_calendar_is_broadcast_and_scans_are_pruned(spark):
    plan = _plan(reports.sales_summary(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,1)" in plan


def test_snapshot_replay_reduces_before_the_shuffle(spark):
    wh = warehouse(spark, data_dir("sf0.001"))
    rows = wh.loaded_orders().where(F.col("customer_id").isNotNull())
    plan = _plan(scd2.replay_check(
        rows, ["customer_id"], ["customer_name", "updated_at"], ["customer_name"],
        [F.col("updated_at").desc_nulls_last(), F.col("customer_name").asc_nulls_first()],
    ))
    tree = plan.split("\n\n")[0]
    # A partial limit before the exchange and a final one after it.
    assert tree.count("WindowGroupLimit") >= 2
    assert tree.index("WindowGroupLimit") < tree.rindex("Exchange")
    assert "ReadSchema: struct<customer_id:string,customer_name:string,updated_at:timestamp_ntz" in plan


def test_daily_build_merges_landed_rows_and_holds_a_failed_fact(spark):
    folder = data_dir("odd")
    manifest = {(r.kind, r.name): r for r in jobs.daily_build(spark, folder).collect()}
    assert manifest["mart table", "dim_customers_current"].status == "published"
    audit = manifest["audit", "fact_audit"]
    assert audit.rows == 17
    for kind, name in (("mart table", "fact_orders"), ("mart table", "sales_summary"), ("mart view", "order_detail")):
        assert manifest[kind, name].status == ("published" if audit.status == "passed" else "held")
    assert manifest["load", "order_rows"].rows > 0
    assert manifest["merge", "fact_orders"].rows > warehouse(spark, folder).fact_incremental().count()
    assert manifest["quarantine", "order values"].rows == marts.read_mart(spark, folder, "order_quarantine").count() > 0


def test_weekly_full_refresh_publishes_the_rebuilt_fact(spark):
    folder = data_dir("odd")
    manifest = {(r.kind, r.name): r for r in jobs.weekly_full_refresh(spark, folder).collect()}
    assert manifest["mart table", "fact_orders"].rows == warehouse(spark, folder).fact_full_refresh().count()
    assert len([kind for kind, _ in manifest if kind.startswith("mart")]) == 12


def test_survivors_reduce_copies_before_the_shuffle(spark):
    wh = warehouse(spark, data_dir("odd"))
    tree = _plan(wh.survivors_plan()).split("\n\n")[0]
    assert tree.count("WindowGroupLimit") >= 2


def test_lines_alone_with_their_key_are_not_shuffled(spark):
    wh = warehouse(spark, data_dir("odd"))
    tree = _plan(wh.survivors_plan()).split("\n\n")[0]
    single = tree[tree.rindex("Project"):]
    assert "Union" in tree and "Window" not in single and "Exchange hashpartitioning" not in single.split("BroadcastExchange")[0]


def _unmoved(df) -> str:
    """The part of a plan that passes rows through which are alone with their key."""
    tree = _plan(df).split("\n\n")[0]
    above, _, _ = tree.partition("Union")
    assert "Union" in tree and "Window" not in above and "Exchange" not in above
    return tree[tree.rindex("Project"):].split("BroadcastExchange")[0]


def test_duplicate_report_only_counts_rows_without_copies(spark):
    tree = _plan(audits.duplicate_deliveries(spark, data_dir("odd"))).split("\n\n")[0]
    assert "Union" in tree and "Window" not in tree[tree.rindex("Union"):].split("HashAggregate")[-1]


def test_fact_rows_meet_stored_orphans_without_a_shuffle(spark):
    folder = data_dir("sf0.001")
    fact = warehouse(spark, folder).fact_incremental()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the fact or its keys
    try:
        plan = _plan(reports._charged(spark, folder, fact, "sales"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_reports_join_large_dimensions_by_short_keys(spark):
    for report in (reports.order_detail, reports.finance_orders):
        assert "unhex(prod_surr_id" in _plan(report(spark, data_dir("sf0.001")))


def test_orders_with_one_line_are_not_compared(spark):
    wh = warehouse(spark, data_dir("sf0.001"))
    assert "Window" not in _unmoved(wh.candidates(len(wh.runs), one_per_order=True))
