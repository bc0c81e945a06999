"""The next build run: what has landed since the last one, merged into the stored warehouse.

``NextRun`` is a warehouse like any other, so every report, audit and mart can be
read from it, but its order fact and histories are carried on from what earlier
runs stored. A run that a ledger already holds is not run again. Input that an
earlier run has seen must still be there: if the listing of staged files or the
schedule up to that run has changed, the run before it counts, and if none is
left, the tables are built from the raw rows once more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import session
from starforge.ledger import Entry, Ledger, Table
from starforge.operators.contracts import enforce_contract
from starforge.operators.dedupe import keep_first
from starforge.operators.quality import all_passed
from starforge.plans import history_store, loads, marts, order_store, reports, staging
from starforge.plans import schedule as sched
from starforge.plans.fact_audit import stored_audit
from starforge.plans.monthly import FIGURES
from starforge.plans.warehouse import FACT_CONTRACT, STORED_FORMAT, Warehouse, in_use, warehouse
from starforge.sources import tables

NEXT_RUN = dt.datetime(2021, 5, 2)

Step = Callable[[Ledger, Entry, sched.Run, str], Entry]


class Input:
    """What has arrived by when: the stage listing and the schedule, one row per file and per run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        listing = tables.staged_files(spark, folder).select("path", "feed", "length", "modification_time").collect()
        self.files = sorted(listing, key=lambda f: (f.modification_time, f.path))
        self.runs = sched.schedule(spark, folder)

    def basis(self, run: str) -> str:
        """Names all that a run at this time could see."""
        time = dt.datetime.fromisoformat(run) if run else dt.datetime.min
        files = [tuple(f) for f in self.files if f.modification_time <= time]
        return session.short_hash(repr((STORED_FORMAT, files, [r for r in self.runs if r.run_ts <= time])))

    def arrived(self, after: str, upto: dt.datetime) -> list[str]:
        """Paths of the files that arrived after one run and by the next."""
        start = dt.datetime.fromisoformat(after) if after else dt.datetime.min
        return [f.path for f in self.files if start < f.modification_time <= upto]


def carried(ledger: Ledger, seen: Input, runs: list[sched.Run], first: Callable[[], Entry], step: Step) -> Entry:
    """The entry after the last of ``runs``: newest stored run that still holds, then each later one, committed in turn."""
    last = runs[-1].run_ts.isoformat(sep=" ")
    held = [e for e in ledger.entries() if e.run <= last and e.basis == seen.basis(e.run)]
    entry = max(held, key=lambda e: e.run) if held else ledger.commit(first())
    for run in runs:
        time = run.run_ts.isoformat(sep=" ")
        if time > entry.run:
            entry = ledger.commit(step(ledger, entry, run, seen.basis(time)))
    return entry


class NextRun(Warehouse):
    """The warehouse after one more incremental run at ``run_ts``."""

    def __init__(self, spark: SparkSession, folder: str, run_ts: dt.datetime = NEXT_RUN) -> None:
        super().__init__(spark, folder)
        self.input_state = session.short_hash(f"{self.input_state} {run_ts}")
        self.seen, self.run_ts = Input(spark, folder), run_ts
        runs = [r for r in self.seen.runs if r.run_ts < run_ts]
        self.before = warehouse(spark, folder)
        self._runs = [*runs, sched.Run(len(runs) + 1, max((r.run_id for r in runs), default=0) + 1, run_ts, "incremental")]

    @cached_property
    def landed(self) -> dict[str, DataFrame]:
        """Landed rows that the given raw tables lack, by raw table."""
        return {name: loads.landed_rows(self.spark, self.folder, feed, self.run_ts) for feed, (name, _) in loads.FEEDS.items()}

    def raw(self, name: str) -> DataFrame:
        rows = super().raw(name)
        return rows.unionByName(self.landed[name]) if name in ("order_rows", "staff_extracts") else rows

    def _new_orders(self, entry: Entry, run: sched.Run) -> tuple[DataFrame | None, list[str]]:
        """Staged lines that are new to a run, and the landed files among their sources."""
        given = self.seen.arrived(entry.run, run.run_ts)
        taken = entry.notes.get("landed", [])
        landed = []
        if run.run_ts == self.run_ts:
            landed = [r.source_file for r in self.landed["order_rows"].select("source_file").distinct().collect()]
        new = sorted(set(landed) - set(taken))
        if not given and not new:
            return None, taken
        rows = super().raw("order_rows").where(F.col("source_file").isin(given))
        if new:
            rows = rows.unionByName(self.landed["order_rows"].where(F.col("source_file").isin(new)))
        return staging.stage_orders(rows.withColumn("__postal", F.col("postal_code"))), sorted({*taken, *new})

    # ---- the order fact -----------------------------------------------------
    @cached_property
    def _orders(self) -> tuple[Ledger, Entry]:
        ledger = Ledger(self.spark, "orders", self.folder)

        def first() -> Entry:
            last = self.before.runs[-1].run_ts.isoformat(sep=" ") if self.before.runs else ""
            lines, fact = self.before.survivors().drop("from_seq", "to_seq"), self.before.fact_state()
            return order_store.first_entry(
                last, self.seen.basis(last), lines, self.before.folder_of("order_survivors"), fact, self.before.folder_of("fact_incremental"))

        def step(ledger: Ledger, entry: Entry, run: sched.Run, basis: str) -> Entry:
            lines, landed = self._new_orders(entry, run)
            lines = self.before.loaded_orders().drop("load_seq", "load_ts").limit(0) if lines is None else lines
            after = order_store.merge_run(ledger, entry, lines, run.run_ts.isoformat(sep=" "), basis, run.rebuilds)
            after.notes["landed"] = landed
            return after

        return ledger, carried(ledger, self.seen, self.runs, first, step)

    def fact_state(self) -> DataFrame:
        return order_store.read_fact(*self._orders)

    def figures_before(self, name: str) -> DataFrame:
        """Figures of the fact that this run started from."""
        ledger, entry = self._orders
        held = [e for e in ledger.entries() if e.run < entry.run and e.basis == self.seen.basis(e.run)]
        return self._memo(f"{name}_before", lambda: FIGURES[name](order_store.read_fact(ledger, max(held, key=lambda e: e.run))))

    # ---- histories ------------------------------------------------------------
    def _newest_extract(self, run: sched.Run) -> str | None:
        """The staff file that a run reads: the newest one with rows in the raw table."""
        held = {r.source_file for r in self.raw("staff_extracts").select("source_file").distinct().collect()}
        if run.run_ts < self.run_ts:  # landed files were not there yet
            held -= {r.source_file for r in self.landed["staff_extracts"].select("source_file").distinct().collect()}
        return next((f.path for f in self.seen.files[::-1] if f.path in held and f.modification_time <= run.run_ts), None)

    def history(self, name: str) -> tuple[Ledger, Entry]:
        """The ledger and entry of a history after this run."""
        ledger, history = Ledger(self.spark, name, self.folder), history_store.HISTORIES[name]

        def first() -> Entry:
            last = self.before.runs[-1].run_ts.isoformat(sep=" ") if self.before.runs else ""
            staff = name == "employees"
            stored = self.before.employee_versions() if staff else self.before.check_versions(name)
            source = stored if staff else self.before.check_source(name, len(self.before.runs))
            return history_store.first_entry(ledger, history, last, self.seen.basis(last), stored, source)

        def step(ledger: Ledger, entry: Entry, run: sched.Run, basis: str) -> Entry:
            if name == "employees":
                path = self._newest_extract(run)
                rows = self.staged_employees().where((F.col("source_file") == path) & F.col("updated_at").isNotNull())
                return history_store.carry_on(ledger, history, entry, rows if path else None, run.run_ts, basis)
            lines, landed = self._new_orders(entry, run)
            after = history_store.carry_on(ledger, history, entry, lines, run.run_ts, basis)
            after.notes["landed"] = landed
            return after

        return ledger, carried(ledger, self.seen, self.runs, first, step)

    def check_versions(self, name: str, upto_seq: int | None = None) -> DataFrame:
        ledger, entry = self.history(name)
        return history_store.versions(ledger, history_store.HISTORIES[name], entry)

    def employee_versions(self, upto_seq: int | None = None) -> DataFrame:
        return self.check_versions("employees")

    def history_changes(self) -> DataFrame:
        """One row per version that this run opened or closed, over all histories."""
        parts = []
        for name, key, label in (
            ("customers", "customer_id", "customer_name"), ("employees", "emp_id", "last_name"), ("products", "product_id", "product_name"),
        ):
            ledger, entry = self.history(name)
            parts.append(history_store.changes(ledger, history_store.HISTORIES[name], entry).select(
                F.lit(name).alias("snapshot"), F.col(key).cast("string").alias("natural_key"), F.col(label).alias("name"),
                "change", "valid_from", "valid_to"))
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---- queries -------------------------------------------------------------------


def fact_orders_next_run(spark: SparkSession, folder: str, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    """The order fact after the next run has loaded the landing files and merged them into the stored fact."""
    return NextRun(spark, folder, run_ts).fact_incremental()


def snapshots_next_run(spark: SparkSession, folder: str, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    """The customer, employee and product versions that the next run opens or closes."""
    return NextRun(spark, folder, run_ts).history_changes()


def sales_summary_next_run(spark: SparkSession, folder: str, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    """The sales summary after the next run, published in place of the one before.

    It adds up monthly sums per product, which are made of the fact once a run and stored.
    """
    with in_use(NextRun(spark, folder, run_ts)):
        marts.publish(reports.sales_summary_from_figures(spark, folder), folder, "sales_summary")
    return marts.read_mart(spark, folder, "sales_summary")


def publish_next_run(spark: SparkSession, folder: str, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    """Audit the order fact after the next run beside the one it started from; publish it if every check passes.

    Both audits add up failures per month.
    """
    build = NextRun(spark, folder, run_ts)
    candidate = enforce_contract(build.fact_incremental(), FACT_CONTRACT, "fact_orders")
    names = ["check_name", "column_name"]
    before = stored_audit(build.figures_before).select(*names, F.col("failures").alias("failures_before"))
    report = session.materialize(
        stored_audit(build.figures).join(before, names).select(*names, "failures_before", "failures", "passed"), "fact_orders_audit")
    if all_passed(report):
        marts.publish(candidate, folder, "fact_orders")
    return report


def snapshot_customers_stepwise(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """Customer history computed run by run, each run carrying on from the versions that the one before stored.

    A job that stopped carries on after its last stored run. ``upto`` ends it after so many runs.
    """
    seen, ledger, history = Input(spark, folder), Ledger(spark, "customers-stepwise", folder), history_store.HISTORIES["customers"]
    raw = tables.order_rows(spark, folder)

    def first() -> Entry:
        return history_store.first_entry(ledger, history, "", seen.basis(""), None, staging.stage_orders(raw).limit(0))

    def new_lines(after: str) -> Table:
        """What the runs after one load, a part for each: one line per customer."""
        loads = sched.file_loads(tables.staged_files(spark, folder), runs)
        if after:
            loads = loads.where(F.col("load_ts") > F.lit(after).cast("timestamp_ntz"))
        rows = sched.with_load_run(staging.stage_orders(raw), loads).select(*history.keys, *history.payload, "load_seq")
        return ledger.store(keep_first(rows, [*history.keys, "load_seq"], history.order()), "load_seq")

    def step(ledger: Ledger, entry: Entry, run: sched.Run, basis: str) -> Entry:
        nonlocal lines
        lines = lines or new_lines(entry.run)  # the raw rows are read once for all runs to come
        seq = str(run.seq)
        return history_store.carry_on(ledger, history, entry, ledger.read(lines, [seq]) if seq in lines.parts else None, run.run_ts, basis)

    lines: Table | None = None
    runs = seen.runs[:upto]
    entry = carried(ledger, seen, runs, first, step) if runs else first()
    return history_store.versions(ledger, history, entry)
