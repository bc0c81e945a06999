"""The retail warehouse: every model of the star schema, built once per session.

``warehouse(spark, folder)`` returns the build for a folder of raw tables. Each
model is computed on first use, written as Parquet under the shared work folder
and read back, so reports that share a model (the order fact, the
current dimensions) read the stored table instead of recomputing its plan, the
way published marts are read. Written state also cuts the lineage of the
run-by-run loads.

Models are stored under a name that depends on the content of the input folder.
A later session finds them and computes nothing anew; after a change to the
input, models are built again and the earlier ones stay readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import session
from starforge.functions.calendar import DEFAULT_END, DEFAULT_START, date_dimension, date_spine
from starforge.functions.keys import surrogate_key
from starforge.operators import scd2
from starforge.operators.contracts import enforce_contract, parse_contract
from starforge.operators.dedupe import keep_first, keep_first_of_few_copies, split_repeated
from starforge.operators.incremental import assert_same_schema, incremental_merge, since_millisecond
from starforge.plans import schedule as sched
from starforge.plans import staging
from starforge.plans.monthly import FIGURES
from starforge.sources import tables

FACT_CONTRACT = parse_contract(
    "fct_primary_key string, cust_surr_id string, order_id string, ship_mode string, order_date_id int, "
    "ship_date_id int, location_surr_id string, prod_surr_id string, customer_id string, emp_id string, "
    "sales decimal(20,2), quantity bigint, cost_percent decimal(3,2), updated_at timestamp_ntz"
)
CUSTOMERS_CONTRACT = parse_contract(
    "cust_surr_id string, customer_id string, customer_name string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current int, updated_at timestamp_ntz"
)
EMPLOYEES_CONTRACT = parse_contract(
    "emp_surr_id string, emp_id bigint, first_name string, last_name string, level string, state string, "
    "age bigint, hire_date date, job_title string, status string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current int, updated_at timestamp_ntz"
)
PRODUCTS_CONTRACT = parse_contract(
    "prod_surr_id string, product_id string, category string, sub_category string, product_name string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current int, updated_at timestamp_ntz"
)
LOCATION_CONTRACT = parse_contract(
    "location_surr_id string, country_region string, state string, city string, postal_code string, region string"
)

# Location key over the raw postal code text, carried beside the fact's own key.
RAW_LOCATION_KEY = "raw_location_surr_id"

EMPLOYEE_PAYLOAD = ["first_name", "last_name", "level", "state", "age", "hire_date", "job_title", "status", "updated_at"]

# Part of the name of stored models; raise it when a model's meaning changes.
STORED_FORMAT = 3


class Warehouse:
    """Models of one folder of raw tables, materialized on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._paths: dict[str, str] = {}
        self._runs: list[sched.Run] | None = None
        self.rebuilt_fact: DataFrame | None = None
        self.input_state = session.input_state(spark, folder)

    # ---- plumbing -------------------------------------------------------
    def _memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._paths:
            root = f"{session.work_root(self.spark)}/models/{STORED_FORMAT}-{self.input_state}/{name}"
            self._paths[name] = session.newest_version(self.spark, root) or session.write_version(build(), root)
        return self.spark.read.parquet(self._paths[name])

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The model ``name``, built on first use."""
        return self._memo(name, build)

    def folder_of(self, name: str) -> str:
        """Where a model that has been built is stored."""
        return self._paths[name]

    def _memo_written(self, name: str, build: Callable[[], str]) -> DataFrame:
        """Like ``_memo`` for builders that write their own folder and return its path."""
        if name not in self._paths:
            root = f"{session.work_root(self.spark)}/models/{STORED_FORMAT}-{self.input_state}/{name}"
            stored = session.newest_version(self.spark, root)
            self._paths[name] = stored or session.adopt_version(self.spark, build(), root)
        return self.spark.read.parquet(self._paths[name])

    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    @property
    def runs(self) -> list[sched.Run]:
        if self._runs is None:
            self._runs = sched.read_schedule(self.raw("build_runs"))
        return self._runs

    def file_loads(self) -> DataFrame:
        return sched.file_loads(self.raw("staged_files"), self.runs)

    # ---- staging --------------------------------------------------------
    def staged_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("order_rows"))

    def loaded_orders(self) -> DataFrame:
        """Staged order lines tagged with the run that loaded their file.

        A lazy plan, not a stored copy: each consumer reads only the raw
        columns it uses (column pruning reaches the Parquet scan), and the file
        listing is the small side of the join.
        """
        raw = self.raw("order_rows")
        staged = staging.stage_orders(raw.withColumn("__postal", F.col("postal_code")))
        return sched.with_load_run(staged, self.file_loads())

    def staged_employees(self) -> DataFrame:
        return staging.stage_employees(self.raw("staff_extracts"))

    # ---- snapshots ------------------------------------------------------
    # Check-strategy snapshots carved out of the order lines:
    # (keys, payload, watched columns, preference among a key's lines as (column, direction)).
    CHECK_SNAPSHOTS = {
        "customers": (
            ["customer_id"], ["customer_name", "updated_at"], ["customer_name"],
            [("updated_at", "desc_nulls_last"), ("customer_name", "asc_nulls_first")],
        ),
        "products": (
            ["product_id", "product_name"], ["category", "sub_category", "updated_at"], ["category", "sub_category"],
            [("updated_at", "desc_nulls_last"), ("category", "asc_nulls_first"), ("sub_category", "asc_nulls_first")],
        ),
    }

    def _spec(self, name: str):
        keys, payload, watched, prefer = self.CHECK_SNAPSHOTS[name]
        return keys, payload, watched, [getattr(F.col(c), how)() for c, how in prefer]

    def _snapshot_lines(self, name: str, upto_seq: int | None) -> DataFrame:
        keys = self.CHECK_SNAPSHOTS[name][0]
        rows = self.loaded_orders()
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
        return rows if upto_seq is None else rows.where(F.col("load_seq") <= upto_seq)

    def check_versions(self, name: str, upto_seq: int | None = None) -> DataFrame:
        """History of a check-strategy snapshot after every run (or up to ``upto_seq``)."""
        keys, payload, watched, prefer = self._spec(name)
        label = f"{name}_versions" + ("" if upto_seq is None else f"_upto{upto_seq}")
        return self._memo(label, lambda: scd2.replay_check(
            self._snapshot_lines(name, upto_seq), keys=keys, payload=payload, watched=watched, prefer=prefer
        ))

    def check_source(self, name: str, seq: int) -> DataFrame:
        """The snapshot's source at run ``seq``: one line per key, the preferred one."""
        keys, payload, _, prefer = self._spec(name)
        rows = self._snapshot_lines(name, seq).select(*keys, *payload)
        return keep_first(rows, keys, list(prefer) + [F.col(c).asc_nulls_first() for c in payload])

    def customer_versions(self) -> DataFrame:
        return self.check_versions("customers")

    def product_versions(self) -> DataFrame:
        return self.check_versions("products")

    def staff_epochs(self) -> list[tuple[int, str, int, dt.datetime]]:
        """(epoch, file path, seq, run time) for each staff file that becomes the
        newest loaded extract at some run, in run order."""
        files = self.raw("staff_extracts").select(F.col("source_file").alias("path")).distinct()
        loaded = files.join(self.file_loads(), "path").select("path", "modification_time", "load_seq", "load_ts")
        newest = {}
        for r in loaded.collect():
            cur = newest.get(r.load_seq)
            if cur is None or (r.modification_time, r.path) > (cur.modification_time, cur.path):
                newest[r.load_seq] = r
        out = []
        for i, seq in enumerate(sorted(newest), start=1):
            out.append((i, newest[seq].path, seq, newest[seq].load_ts))
        return out

    def _staff_observations(self, epochs) -> tuple[DataFrame, DataFrame]:
        """One staged row per employee and extract: the latest ``updated_at``, ties
        to the smallest remaining columns."""
        ep_df = self.spark.createDataFrame(
            [(e, p, s, t.isoformat(sep=" ")) for e, p, s, t in epochs],
            "epoch int, path string, seq int, ts string",
        ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
        staged = self.staged_employees().where(F.col("emp_id").isNotNull() & F.col("updated_at").isNotNull())
        obs = staged.join(F.broadcast(ep_df.select(F.col("path").alias("source_file"), "epoch")), "source_file")
        rest = [c for c in EMPLOYEE_PAYLOAD if c != "updated_at"]
        order = [F.col("updated_at").desc()] + [F.col(c).asc_nulls_first() for c in rest]
        return keep_first(obs.drop("source_file"), ["emp_id", "epoch"], order), ep_df

    def employee_versions(self, upto_seq: int | None = None) -> DataFrame:
        """Employee history after every run (or up to ``upto_seq``)."""
        def build():
            epochs = [e for e in self.staff_epochs() if upto_seq is None or e[2] <= upto_seq]
            obs, ep_df = self._staff_observations(epochs)
            return scd2.replay_timestamp(obs, ep_df, ["emp_id"], EMPLOYEE_PAYLOAD, last_epoch=len(epochs))
        label = "employee_versions" + ("" if upto_seq is None else f"_upto{upto_seq}")
        return self._memo(label, build)

    def employee_source(self, seq: int) -> DataFrame:
        """The employee snapshot's source at run ``seq``: the newest loaded extract."""
        epochs = [e for e in self.staff_epochs() if e[2] <= seq]
        if not epochs:
            return self.staged_employees().select("emp_id", *EMPLOYEE_PAYLOAD).limit(0)
        obs, _ = self._staff_observations(epochs[-1:])
        return obs.drop("epoch")

    def snapshot_step(self, name: str, seq: int, prev: DataFrame | None) -> DataFrame:
        """Apply run ``seq`` to stored history ``prev`` with the one-run SCD2 step."""
        run = self.runs[seq - 1]
        base = ["valid_from", "valid_to"]
        if name == "employees":
            payload = EMPLOYEE_PAYLOAD
            src = self.employee_source(seq)
            if prev is not None:
                prev = prev.select("emp_id", *payload, *base)
            return scd2.scd2_step(prev, src, ["emp_id"], payload, run.run_ts, strategy="timestamp")
        keys, payload, watched, _ = self.CHECK_SNAPSHOTS[name]
        if prev is not None:
            prev = prev.select(*keys, *payload, *base)
        return scd2.scd2_step(prev, self.check_source(name, seq), keys, payload, run.run_ts,
                              strategy="check", watched=watched)

    def snapshot_daily(self, name: str) -> DataFrame:
        """History after the last run, computed the way a daily job does: the
        history through the previous run is stored, and the last run is applied
        to it with the one-run step. The result is stored as the new state."""
        last = len(self.runs)
        if last <= 1:
            prev = None
        elif name == "employees":
            prev = self.employee_versions(upto_seq=last - 1)
        else:
            prev = self.check_versions(name, upto_seq=last - 1)
        return session.materialize(self.snapshot_step(name, last, prev), f"{name}_state_run{last}")

    # ---- dimensions -----------------------------------------------------
    def customers_history_rows(self) -> DataFrame:
        """What the history dimension holds, before its contract is enforced."""
        v = scd2.with_validity(self.customer_versions())
        v = v.withColumn("cust_surr_id", surrogate_key(v, "customer_id", "customer_name"))
        return v.drop("opened_seq", "closed_seq")  # bookkeeping of the replay

    def dim_customers_history(self) -> DataFrame:
        rows = lambda: enforce_contract(self.customers_history_rows(), CUSTOMERS_CONTRACT, "dim_customers_history")
        return self._memo("dim_customers_history", rows)

    def employees_history_rows(self) -> DataFrame:
        """What the history dimension holds, before its contract is enforced."""
        v = scd2.with_validity(self.employee_versions())
        v = v.withColumn("emp_surr_id", surrogate_key(v, "emp_id", "first_name", "last_name"))
        return v.drop("opened_seq", "closed_seq")  # bookkeeping of the replay

    def dim_employees_history(self) -> DataFrame:
        rows = lambda: enforce_contract(self.employees_history_rows(), EMPLOYEES_CONTRACT, "dim_employees_history")
        return self._memo("dim_employees_history", rows)

    def products_history_rows(self) -> DataFrame:
        """What the history dimension holds, before its contract is enforced."""
        v = scd2.with_validity(self.product_versions())
        v = v.withColumn("prod_surr_id", surrogate_key(v, *staging.PRODUCT_COLUMNS))
        return v.drop("opened_seq", "closed_seq")  # bookkeeping of the replay

    def dim_products_history(self) -> DataFrame:
        rows = lambda: enforce_contract(self.products_history_rows(), PRODUCTS_CONTRACT, "dim_products_history")
        return self._memo("dim_products_history", rows)

    def dim_customers_current(self) -> DataFrame:
        return scd2.current_rows(self.dim_customers_history())

    def dim_employees_current(self) -> DataFrame:
        return scd2.current_rows(self.dim_employees_history())

    def dim_products_current(self) -> DataFrame:
        return scd2.current_rows(self.dim_products_history())

    def location_rows(self) -> DataFrame:
        return staging.location_dimension(staging.stage_location(self.raw("order_rows")))

    def dim_location(self) -> DataFrame:
        return self._memo("dim_location", lambda: enforce_contract(self.location_rows(), LOCATION_CONTRACT, "dim_location"))

    def dim_date(self, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
        """The calendar; ``refreshed_at`` is the time of the build run, the last one of the schedule."""
        built_at = self.runs[-1].run_ts if self.runs else None
        return date_dimension(date_spine(self.spark, start, end), built_at)

    # ---- the order fact -------------------------------------------------
    def survivors(self) -> DataFrame:
        """For every de-duplication key, the surviving line over the schedule as
        intervals of runs: the line survives from ``from_seq`` up to, not
        including, ``to_seq`` (NULL: to the end).

        Loaded lines only accumulate, so a key's survivor changes only when a
        run loads a line that sorts first. The best line per key and run is
        kept first (reduced in each map task before the shuffle); a running
        minimum of the survivor order over a key's runs then gives the survivor
        as of each run, and a new interval starts wherever it differs from the
        previous run's. Lines that are alone with their key, usually most of
        them, survive from their run to the end and are not compared at all.
        """
        return self._memo("order_survivors", self.survivors_plan)

    def survivors_plan(self) -> DataFrame:
        """The plan that computes ``survivors`` (before it is stored)."""
        keys = staging.ORDER_DEDUPE_KEYS
        lines, single = split_repeated(self.loaded_orders(), keys)
        rest = [c for c in lines.columns if c not in keys and c not in ("updated_at", "load_seq", "load_ts")]
        # First the best line per key and run: a partial top-1 in each map task, so a
        # group of copies, however large, is cut down before it is shuffled.
        sort = [F.col("updated_at").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
        per_run = keep_first(lines.drop("load_ts"), keys + ["load_seq"], sort)
        # Survivor order as a struct: non-NULL updated_at first, earliest first, then the rest, NULLs first.
        order = F.struct(F.col("updated_at").isNull().alias("__u_null"), "updated_at", *rest)
        in_runs = Window.partitionBy(*keys).orderBy("load_seq")
        ranked = per_run.select(
            *keys, "load_seq",
            F.min(order).over(in_runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__best"),
        )
        starts = ranked.withColumn("__prev_best", F.lag("__best").over(in_runs)).where(
            ~F.col("__prev_best").eqNullSafe(F.col("__best"))
        )
        changing = starts.select(
            *keys,
            *[F.col(f"__best.{c}").alias(c) for c in ["updated_at", *rest]],
            F.col("load_seq").alias("from_seq"),
            F.lead("load_seq").over(in_runs).alias("to_seq"),
        )
        return changing.unionByName(
            single.select(*keys, "updated_at", *rest, F.col("load_seq").alias("from_seq"), F.lit(None).cast("int").alias("to_seq")))

    def _one_per_order(self, rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
        """Greatest ``updated_at`` per order (NULL lowest), ties to the smallest
        fact key, then the remaining fact columns; NULL orders dropped."""
        rest = [c for c in staging.FACT_COLUMNS if c not in ("order_id", "updated_at", "fct_primary_key")]
        return keep_first_of_few_copies(
            rows.where(F.col("order_id").isNotNull()),
            ["order_id", *extra_keys],
            [F.col("updated_at").desc_nulls_last(), F.col("fct_primary_key").asc()]
            + [F.col(c).asc_nulls_first() for c in rest],
        )

    def candidates(self, seq: int, one_per_order: bool = False) -> DataFrame:
        """Fact rows of the lines loaded by run ``seq``, de-duplicated."""
        alive = (F.col("from_seq") <= seq) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))
        lines = self.survivors().where(alive).drop("from_seq", "to_seq")
        rows = staging.fact_rows(lines, keep_raw_location=True)
        return self._one_per_order(rows) if one_per_order else rows

    def fact_backfill(self, upto_seq: int, one_per_order: bool = False) -> DataFrame:
        """The fact after runs 1..``upto_seq`` in one set-based pass.

        A rebuild replaces the fact, so only runs from the last rebuild ``L``
        matter. High-water marks never fall, and after ``L`` the mark is at
        least the rebuild's largest ``updated_at`` (``M``); so only survivor
        lines with ``updated_at >= M`` (the hot lines) can be kept by a later
        run. For each later run the hot lines alive at that run give its mark
        (running maximum of the marks before) and its kept rows; each key's
        rows then come from the last batch that held the key: the rebuild, or
        the latest run that kept it. This equals applying the runs one by one
        (the tests check it) but writes the fact once.
        """
        runs = self.runs[:upto_seq]
        key = "order_id" if one_per_order else "fct_primary_key"
        start = max(i for i, r in enumerate(runs) if r.rebuilds or i == 0)
        base, size, top = None, 0, None
        # An empty fact counts as a first run: move the rebuild forward past empty runs.
        while start < len(runs):
            base = self.candidates(runs[start].seq, one_per_order)
            size, top = base.agg(F.count(F.lit(1)), F.max("updated_at")).first()
            if size or start == len(runs) - 1:
                break
            start += 1
        if base is None:
            return self.candidates(0, one_per_order)
        later = [r.seq for r in runs[start + 1:]]
        if not later or top is None or size == 0:
            return base
        first, last = later[0], later[-1]
        hot_lines = self.survivors().where(
            (F.col("updated_at") >= sched.ts_literal(top)) & (F.col("from_seq") <= last)
            & (F.col("to_seq").isNull() | (F.col("to_seq") > first))
        )
        per_run = self._hot_per_run(hot_lines, first, last, one_per_order)
        run_max = {r: m for r, m in per_run.groupBy("run_seq").agg(F.max("updated_at")).collect()}
        marks, mark = {}, top
        for seq in later:
            marks[seq] = mark
            if run_max.get(seq) is not None and run_max[seq] > mark:
                mark = run_max[seq]
        mark_df = self.spark.createDataFrame(
            [(seq, m.isoformat(sep=" ")) for seq, m in marks.items()], "run_seq int, mark string"
        ).withColumn("mark", F.col("mark").cast("timestamp_ntz"))
        kept = per_run.join(F.broadcast(mark_df), "run_seq").where(F.col("updated_at") >= F.col("mark")).drop("mark")
        newest = F.max("run_seq").over(Window.partitionBy(key))
        latest = kept.withColumn("__newest", newest).where(F.col("run_seq") == F.col("__newest"))
        latest = latest.drop("run_seq", "__newest")
        if not one_per_order:
            return incremental_merge(base, latest.select(*base.columns), [key], since_millisecond("updated_at", top))
        latest = session.materialize(latest, "fact_upsert-latest")  # of known size, so that few rows do not shuffle the fact
        untouched = base.join(latest.select(key).distinct(), key, "left_anti").select(*base.columns)
        return untouched.unionByName(latest)

    def _hot_per_run(self, hot_lines: DataFrame, first: int, last: int, one_per_order: bool) -> DataFrame:
        """Fact rows of hot lines, once per run (``run_seq``) in which the line survives."""
        span_from = F.greatest(F.col("from_seq"), F.lit(first))
        span_to = F.least(F.coalesce(F.col("to_seq") - 1, F.lit(last)), F.lit(last))
        lines = hot_lines.withColumn("run_seq", F.explode(F.sequence(span_from, span_to)))
        rows = staging.fact_rows(lines, keep_raw_location=True, extra=("run_seq",))
        return self._one_per_order(rows, extra_keys=("run_seq",)) if one_per_order else rows

    def _step(self, fact: DataFrame | None, fact_rows: int, fact_mark, run: sched.Run, first: bool,
              one_per_order: bool):
        """One run of the incremental load on stored state ``fact``.

        Returns ``(new_fact, candidates, kept, mark, rebuilt)``; nothing is
        written. The first run, a full refresh or an empty fact rebuilds; any
        other run keeps candidates at or after the mark, drops fact rows whose
        key they hold and appends them. The incoming schema must equal the
        stored one, and both sides must match the fact contract.
        """
        label = "fact_upsert" if one_per_order else "fact"
        key = ["order_id"] if one_per_order else ["fct_primary_key"]
        cand = self.candidates(run.seq, one_per_order)
        enforce_contract(cand.drop(RAW_LOCATION_KEY), FACT_CONTRACT, label)
        rebuilt = first or run.rebuilds or fact is None or fact_rows == 0
        if rebuilt:
            return cand, cand, cand, None, True
        assert_same_schema(cand, fact)
        mark = fact_mark
        kept = cand.where(F.col("updated_at") >= sched.ts_literal(mark)) if mark is not None else cand.limit(0)
        if one_per_order:
            kept = session.materialize(kept, f"{label}-kept")
        new_fact = incremental_merge(fact, kept, key)
        enforce_contract(new_fact.drop(RAW_LOCATION_KEY), FACT_CONTRACT, label)
        return new_fact, cand, kept, mark, False

    def load_fact(self, one_per_order: bool = False, log: bool = False):
        """Replay the incremental fact load run by run over the schedule.

        Returns ``(fact, log_rows)``. A full refresh replaces the fact, so
        without ``log`` the loop starts at the last rebuild and skips runs that
        load no new file (re-running them changes nothing). Each state is
        written to a new folder before the next run reads it; a failed run
        leaves the previous state readable, and states older than the previous
        one are removed.
        """
        runs = self.runs
        file_seqs = {r.load_seq for r in self.file_loads().select("load_seq").distinct().collect()}
        start = 0
        if not log:
            start = max(i for i, r in enumerate(runs) if r.rebuilds or i == 0)
        fact, fact_rows, fact_mark, log_rows, written = None, 0, None, [], []
        label = "fact_upsert" if one_per_order else "fact"
        for i in range(start, len(runs)):
            run = runs[i]
            changes = run.rebuilds or run.seq in file_seqs or i == start
            if not log and not changes:
                continue
            new_fact, cand, kept, mark, rebuilt = self._step(fact, fact_rows, fact_mark, run, i == start, one_per_order)
            path = session.fresh_dir(self.spark, f"{label}-run{run.run_id}")
            new_fact = session.spark_read_written(new_fact, path)
            written.append(path)
            if len(written) > 2:
                session.remove_own_dir(written.pop(0))
            # Row count and high-water mark of the new state in one aggregate.
            new_rows, next_mark = new_fact.agg(F.count(F.lit(1)), F.max("updated_at")).first()
            if log:
                passes = F.lit(True) if rebuilt else (
                    F.col("updated_at") >= sched.ts_literal(mark) if mark is not None else F.lit(False))
                n_cand, n_kept = cand.agg(F.count(F.lit(1)), F.count_if(passes)).first()
                replaced = 0 if rebuilt else fact_rows + n_kept - new_rows
                log_rows.append((run.run_id, run.mode, rebuilt, mark, n_cand, n_kept, replaced, new_rows))
            fact, fact_rows, fact_mark = new_fact, new_rows, next_mark
        if fact is None:
            path = session.fresh_dir(self.spark, f"{label}-empty")
            fact = session.spark_read_written(self.candidates(0, one_per_order), path)
            written.append(path)
        self._last_fact_path = written[-1]
        return fact, log_rows

    def load_log(self) -> list[tuple]:
        """Per-run figures of the incremental load, set-based.

        (run_id, mode, rebuilt, mark, candidates, kept, replaced, fact_rows)
        for every run, equal to what ``load_fact(log=True)`` records run by
        run. Candidate counts come from counting survivor intervals alive at
        each run; within each stretch after a rebuild only hot lines (at or
        above the rebuild's largest ``updated_at``) can be kept, so marks,
        kept rows and replaced rows are computed from those alone.
        """
        runs = self.runs
        if not runs:
            return []
        surv = self.survivors()
        opened = surv.select(F.col("from_seq").alias("seq"), F.lit(1).alias("d"))
        closed = surv.where(F.col("to_seq").isNotNull()).select(F.col("to_seq").alias("seq"), F.lit(-1).alias("d"))
        deltas = {r.seq: r.d for r in opened.unionByName(closed).groupBy("seq").agg(F.sum("d").alias("d")).collect()}
        count, cand = 0, {}
        for run in runs:
            count += deltas.get(run.seq, 0)
            cand[run.seq] = count
        # Rebuild runs: the first, full refreshes, and any run that finds the fact empty.
        rebuilt, empty = {}, True
        for i, run in enumerate(runs):
            rebuilt[run.seq] = i == 0 or run.rebuilds or empty
            if rebuilt[run.seq]:
                empty = cand[run.seq] == 0
        bases = [r.seq for r in runs if rebuilt[r.seq] and cand[r.seq] > 0]

        def alive(seq):
            return (F.col("from_seq") <= seq) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))

        tops = surv.agg(*[F.max(F.when(alive(b), F.col("updated_at"))).alias(f"m{b}") for b in bases]).first() \
            if bases else None
        segments = []  # (base seq, its top, later incremental seqs)
        for b in bases:
            later = []
            for run in runs[b:]:
                if rebuilt[run.seq]:
                    break
                later.append(run.seq)
            top = tops[f"m{b}"]
            if later and top is not None:
                segments.append((b, top, later))
        per_run: dict[int, tuple[int, int]] = {}
        marks: dict[int, object] = {}
        if segments:
            stretches = F.array(*[
                F.struct(F.lit(b).alias("seg"), sched.ts_literal(top).alias("top"), F.lit(later[-1]).alias("last"))
                for b, top, later in segments
            ])
            met = F.filter(stretches, lambda s: (F.col("updated_at") >= s["top"]) & (F.col("from_seq") <= s["last"])
                           & (F.col("to_seq").isNull() | (F.col("to_seq") > s["seg"])))
            last = F.col("met.last")
            span = F.sequence(F.greatest("from_seq", "met.seg"), F.least(F.coalesce(F.col("to_seq") - 1, last), last))
            hot_lines = surv.withColumn("met", F.explode(met)).select(
                *surv.columns, F.col("met.seg").alias("seg"), F.explode(span).alias("run_seq")
            )
            hot = session.materialize(
                staging.fact_rows(hot_lines, extra=("seg", "run_seq")).select("seg", "run_seq", "fct_primary_key", "updated_at"),
                "load_log_hot",
            )
            run_max = {r.run_seq: r.mx for r in hot.where(F.col("run_seq") > F.col("seg"))
                       .groupBy("run_seq").agg(F.max("updated_at").alias("mx")).collect()}
            for b, top, later in segments:
                mark = top
                for seq in later:
                    marks[seq] = mark
                    if run_max.get(seq) is not None and run_max[seq] > mark:
                        mark = run_max[seq]
            mark_df = self.spark.createDataFrame(
                [(seq, m.isoformat(sep=" ")) for seq, m in marks.items()], "run_seq int, mark string"
            ).withColumn("mark", F.col("mark").cast("timestamp_ntz"))
            base_rows = hot.where(F.col("run_seq") == F.col("seg"))
            kept_rows = hot.join(F.broadcast(mark_df), "run_seq").where(F.col("updated_at") >= F.col("mark"))
            batches = base_rows.unionByName(kept_rows.select(*base_rows.columns)).groupBy(
                "seg", "run_seq", "fct_primary_key").agg(F.count(F.lit(1)).alias("n"))
            by_key = Window.partitionBy("seg", "fct_primary_key").orderBy("run_seq")
            flagged = batches.withColumn("prev_n", F.lag("n").over(by_key)).where(F.col("run_seq") > F.col("seg"))
            per_run = {r.run_seq: (r.kept, r.replaced) for r in flagged.groupBy("run_seq").agg(
                F.sum("n").alias("kept"), F.sum(F.coalesce("prev_n", F.lit(0))).alias("replaced")).collect()}
        rows, fact_rows = [], 0
        for run in runs:
            if rebuilt[run.seq]:
                fact_rows = cand[run.seq]
                rows.append((run.run_id, run.mode, True, None, cand[run.seq], cand[run.seq], 0, fact_rows))
                continue
            kept, replaced = per_run.get(run.seq, (0, 0))
            fact_rows = fact_rows - replaced + kept
            rows.append((run.run_id, run.mode, False, marks.get(run.seq), cand[run.seq], kept, replaced, fact_rows))
        return rows

    def fact_after_schedule(self, one_per_order: bool = False) -> str:
        """Folder of the fact after the last run, loaded the way a daily job does:
        the state after the previous run (a set-based backfill) is stored, then
        the last run is applied to it with the one-run step. Rows before the
        high-water mark, which the step cannot replace, are written only once."""
        label = "fact_upsert" if one_per_order else "fact"
        runs = self.runs
        if not runs:
            path = session.fresh_dir(self.spark, f"{label}-empty")
            self.candidates(0, one_per_order).write.parquet(path, compression=session.CODEC)
            return path
        path = session.fresh_dir(self.spark, f"{label}-run{runs[-1].run_id}")
        prev, prev_rows, prev_mark = None, 0, None
        if len(runs) > 1 and not one_per_order and not runs[-1].rebuilds:
            prev = self.fact_backfill(len(runs) - 1)
            prev_rows, prev_mark = prev.agg(F.count(F.lit(1)), F.max("updated_at")).first()
            if prev_mark is not None:
                recent = since_millisecond("updated_at", prev_mark)
                prev.where(~recent).write.mode("errorifexists").parquet(path, compression=session.CODEC)
                prev = session.materialize(prev.where(recent), f"{label}-backfill")
        elif len(runs) > 1:
            prev = session.materialize(self.fact_backfill(len(runs) - 1, one_per_order), f"{label}-backfill")
            prev_rows, prev_mark = prev.agg(F.count(F.lit(1)), F.max("updated_at")).first()
        new_fact, *_ = self._step(prev, prev_rows, prev_mark, runs[-1], len(runs) == 1, one_per_order)
        new_fact.write.mode("append").parquet(path, compression=session.CODEC)
        return path

    def fact_state(self) -> DataFrame:
        """The incremental fact with the raw-postal location key alongside."""
        if self.rebuilt_fact is not None:
            return self.rebuilt_fact.withColumn(RAW_LOCATION_KEY, F.col("location_surr_id"))
        return self._memo_written("fact_incremental", lambda: self.fact_after_schedule())

    def fact_incremental(self) -> DataFrame:
        if self.rebuilt_fact is not None:
            return self.rebuilt_fact
        return self.fact_state().drop(RAW_LOCATION_KEY)

    def figures(self, name: str) -> DataFrame:
        """Stored monthly figures of the order fact (see ``monthly``)."""
        if self.rebuilt_fact is not None:
            return FIGURES[name](self.rebuilt_fact)
        return self._memo(name, lambda: FIGURES[name](self.fact_incremental()))

    def fact_true_upsert(self) -> DataFrame:
        return self._memo_written(
            "fact_true_upsert", lambda: self.fact_after_schedule(one_per_order=True)
        ).drop(RAW_LOCATION_KEY)

    def full_refresh_rows(self) -> DataFrame:
        return staging.fact_rows(staging.dedupe_orders(self.staged_orders()))

    def fact_full_refresh(self, seq: int | None = None) -> DataFrame:
        """Fact rebuilt from all raw order rows (``seq`` None) or from the lines
        loaded by run ``seq``."""
        if seq is None:
            rows = self.full_refresh_rows()
        else:
            rows = self.candidates(seq).drop(RAW_LOCATION_KEY)
        return enforce_contract(rows, FACT_CONTRACT, "fact_orders")


_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}
_IN_USE: dict[tuple[str, str], Warehouse] = {}


@contextmanager
def in_use(build: Warehouse) -> Iterator[None]:
    """Within this context, every model and report of the folder reads from ``build``."""
    key = (build.spark.sparkContext.applicationId, build.folder.rstrip("/"))
    _IN_USE[key] = build
    try:
        yield
    finally:
        del _IN_USE[key]


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The (session-wide) build of ``folder``."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    if key in _IN_USE:
        return _IN_USE[key]
    wh = _WAREHOUSES.get(key)
    if wh is None or wh.spark is not spark or wh.input_state != session.input_state(spark, folder):
        wh = Warehouse(spark, folder)
        _WAREHOUSES[key] = wh
    return wh
