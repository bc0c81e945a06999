"""The next run carries stored tables on, and equals a literal simulation of all runs up to it."""

import datetime as dt
import shutil
from collections import Counter

import pytest
from starforge.plans import history_store, marts, models, monthly, next_run, order_store, reports
from starforge.plans.warehouse import in_use
from tests import brute
from tests.conftest import data_dir

EMPLOYEE = ["emp_id", "first_name", "last_name", "level", "state", "age", "hire_date", "job_title", "status", "updated_at"]


def _bag(rows, columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


def _simulated(spark, folder):
    """The next run's warehouse, its stage listing and its schedule, for the simulation."""
    build = next_run.NextRun(spark, data_dir(folder))
    files = [r.asDict() for r in build.raw("staged_files").collect()]
    landed = {r.source_file for t in build.landed.values() for r in t.select("source_file").distinct().collect()}
    assert landed
    for f in files:
        if f["path"] in landed:  # not in the raw tables before this run, whenever it arrived
            f["modification_time"] = max(f["modification_time"], build.run_ts - dt.timedelta(days=2))
    return build, files, [{"seq": r.seq, "run_id": r.run_id, "run_ts": r.run_ts, "mode": r.mode} for r in build.runs]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_histories_equal_simulation(spark, folder):
    build, files, runs = _simulated(spark, folder)
    orders = [r.asDict() for r in build.staged_orders().collect()]
    staff = [r.asDict() for r in build.staged_employees().collect()]
    want = {
        "customers": brute.snapshot_check(orders, files, runs, ["customer_id"], ["customer_name"], ["updated_at"], ["customer_name"]),
        "products": brute.snapshot_check(orders, files, runs, ["product_id", "product_name"], ["category", "sub_category"],
                                         ["updated_at"], ["category", "sub_category"]),
        "employees": brute.snapshot_employees(staff, files, runs),
    }
    label = {"customers": ("customer_id", "customer_name"), "products": ("product_id", "product_name"), "employees": ("emp_id", "last_name")}
    changed = Counter()
    for name, rows in want.items():
        columns = history_store.HISTORIES[name].columns
        assert _bag(build.check_versions(name).collect(), columns) == _bag(rows, columns), name
        before = build.before.employee_versions() if name == "employees" else build.before.check_versions(name)
        known = _bag(before.collect(), columns)
        for row, copies in (_bag(rows, columns) - known).items():
            v = dict(zip(columns, row))
            changed[name, str(v[label[name][0]]), v[label[name][1]], "closed" if v["valid_to"] else "opened", v["valid_from"], v["valid_to"]] += copies
    assert Counter(map(tuple, next_run.snapshots_next_run(spark, build.folder).collect())) == changed


def test_only_months_with_new_lines_are_rewritten(spark):
    build = next_run.NextRun(spark, data_dir("sf0.001"))
    ledger, entry = build._orders
    before = next(e for e in ledger.entries() if e.run < entry.run)
    touched = {str(r[0]) for r in build.staged_orders().join(build.landed["order_rows"].select("source_file").distinct(), "source_file")
               .select(order_store._month_of_line()).distinct().collect()}
    for table in ("lines", "fact"):
        old, new = before.tables[table].parts, entry.tables[table].parts
        assert {m for m in new if new[m] != old.get(m)} == touched & set(new)
        assert set(old) - touched


def test_a_run_writes_only_what_is_new(spark):
    build = next_run.NextRun(spark, data_dir("sf0.001"))
    ledger, entry = build._orders
    before = next(e for e in ledger.entries() if e.run < entry.run)
    for table in ("lines", "fact"):
        old, new = ({f for part in e.tables[table].parts.values() for f in part} for e in (before, entry))
        assert old < new, "earlier files stay in use"
        assert sum(spark.read.parquet(f).count() for f in new - old) <= build.landed["order_rows"].count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_figures_follow_the_fact(spark, folder):
    build = next_run.NextRun(spark, data_dir(folder))
    for name, figures in monthly.FIGURES.items():
        want = figures(build.fact_incremental())
        got = build.figures(name).select(*want.columns)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect())), name


def test_a_full_refresh_rebuilds_from_all_lines(spark):
    build = next_run.NextRun(spark, data_dir("odd"))
    ledger, entry = build._orders
    none = ledger.read(entry.tables["lines"]).limit(0)
    rebuilt = order_store.merge_run(ledger, entry, none, "later", "", rebuild=True)
    want = models.staging.fact_rows(models.staging.dedupe_orders(build.staged_orders()))
    loaded = {r.path for r in build.file_loads().select("path").collect()}
    if {r.source_file for r in build.raw("order_rows").select("source_file").distinct().collect()} <= loaded:
        got = ledger.read(rebuilt.tables["fact"]).select(*want.columns)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_published_fact_and_summary(spark):
    folder = data_dir("sf0.001")
    report = next_run.publish_next_run(spark, folder)
    build = next_run.NextRun(spark, folder)
    checks = {(r.check_name, r.column_name): r for r in report.collect()}
    fact, before = build.fact_incremental().toPandas(), build.before.fact_incremental().toPandas()
    assert len(checks) == 17
    for (check, column), r in checks.items():
        for failures, table in ((r.failures, fact), (r.failures_before, before)):
            values = table[column]
            bad = {"not_null": lambda: values.isna(), "unique": lambda: values.value_counts() > 1, "positive_value": lambda: values.dropna() <= 0}
            assert failures == bad[check]().sum(), (check, column)
    summary = next_run.sales_summary_next_run(spark, folder)
    with in_use(build):
        want = reports.sales_summary(spark, folder).collect()
    assert Counter(map(tuple, summary.collect())) == Counter(map(tuple, want))
    assert marts.read_mart(spark, folder, "sales_summary").count() == len(want)


def test_stepwise_history_reads_the_raw_rows_once(spark, monkeypatch, tmp_path):
    shutil.copytree(data_dir("sf0.001"), tmp_path / "tables")
    stage, calls = next_run.staging.stage_orders, []
    monkeypatch.setattr(next_run.staging, "stage_orders", lambda raw: calls.append(1) or stage(raw))
    next_run.snapshot_customers_stepwise(spark, str(tmp_path / "tables"), upto=4)
    assert len(calls) == 2  # the empty start and the lines of all runs
    got = next_run.snapshot_customers_stepwise(spark, str(tmp_path / "tables"), upto=6)
    assert len(calls) == 3
    want = models.warehouse(spark, data_dir("sf0.001")).check_versions("customers", upto_seq=6)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))
