"""Type-2 slowly changing dimensions.

A history table holds one row per version of a key: the key columns, payload
columns, ``valid_from`` and ``valid_to`` (NULL while the version is open).

Two ways to compute a history are offered:

* ``scd2_step`` applies one build run to the stored history: a full outer join
  of the open versions with the run's source, then an explode of one or two
  version structs per key. Closed versions pass through untouched. This is the
  daily job's operator.
* ``replay_check`` and ``replay_timestamp`` compute the history after a whole
  schedule of runs in one set-based pass, from candidates tagged with the run
  that first saw them. They give the same result as applying ``scd2_step`` run
  after run (the tests check this), but cost one shuffle by key instead of one
  job per run, which is what a backfill of years of runs needs.

Change detection comes in two strategies. ``check`` opens a new version when a
watched column differs NULL-safely; the version starts at the run time.
``timestamp`` opens a new version when the source ``updated_at`` advances past
the open version's start; the version starts at that ``updated_at``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.dedupe import keep_first

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
# Stands in for the end of an open version in published dimensions.
OPEN_END = "2099-12-31 00:00:00"


def _ts(value: dt.datetime | str) -> Column:
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def _differs(a: Sequence[Column], b: Sequence[Column]) -> Column:
    out = F.lit(False)
    for x, y in zip(a, b):
        out = out | ~x.eqNullSafe(y)
    return out


def scd2_step(
    prev: DataFrame | None,
    src: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    run_ts: dt.datetime,
    strategy: str = "check",
    watched: Sequence[str] = (),
    updated_at: str = "updated_at",
    close_missing: bool = True,
) -> DataFrame:
    """History after one run.

    ``src`` must hold one row per key (callers de-duplicate first). With
    ``strategy='check'`` a version changes when a ``watched`` column differs and
    starts at ``run_ts``; with ``strategy='timestamp'`` it changes when
    ``src[updated_at]`` is later than the open version's start and starts at
    that time. With ``close_missing`` an open key absent from ``src`` is closed
    at ``run_ts``.
    """
    cols = list(keys) + list(payload)
    T = _ts(run_ts)
    src = src.select(*cols)
    if prev is None:
        start = T if strategy == "check" else F.col(updated_at)
        return src.select(*cols, start.alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO))

    closed = prev.where(F.col(VALID_TO).isNotNull()).select(*cols, VALID_FROM, VALID_TO)
    open_rows = prev.where(F.col(VALID_TO).isNull()).select(
        *keys, *[F.col(c).alias(f"__o_{c}") for c in payload], F.col(VALID_FROM).alias("__o_from")
    )
    incoming = src.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in payload], F.lit(True).alias("__s_here"))
    j = open_rows.join(incoming, list(keys), "full_outer")

    has_open = F.col("__o_from").isNotNull()
    has_src = F.col("__s_here").isNotNull()
    if strategy == "check":
        changed = _differs([F.col(f"__o_{c}") for c in watched], [F.col(f"__s_{c}") for c in watched])
        new_from = T
    elif strategy == "timestamp":
        changed = F.col(f"__s_{updated_at}") > F.col("__o_from")
        new_from = F.col(f"__s_{updated_at}")
    else:
        raise ValueError(f"unknown strategy {strategy!r}")

    none_ts = F.lit(None).cast("timestamp_ntz")
    old_end = (
        F.when(has_src & changed, new_from)
        .when(~has_src & F.lit(close_missing), T)
        .otherwise(none_ts)
    )
    old_row = F.struct(
        *[F.col(k).alias(k) for k in keys],
        *[F.col(f"__o_{c}").alias(c) for c in payload],
        F.col("__o_from").alias(VALID_FROM),
        old_end.alias(VALID_TO),
    )
    new_row = F.struct(
        *[F.col(k).alias(k) for k in keys],
        *[F.col(f"__s_{c}").alias(c) for c in payload],
        new_from.alias(VALID_FROM),
        none_ts.alias(VALID_TO),
    )
    versions = F.when(has_open & has_src & changed, F.array(old_row, new_row)).when(
        has_open, F.array(old_row)
    ).otherwise(F.array(new_row))
    touched = j.select(F.explode(versions).alias("v")).select("v.*")
    return closed.unionByName(touched)


def replay_check(
    candidates: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    watched: Sequence[str],
    prefer: Sequence[Column],
    seq: str = "load_seq",
    ts: str = "load_ts",
) -> DataFrame:
    """History after every run, for a source that only grows.

    ``candidates`` holds source rows tagged with the run (``seq`` and its time
    ``ts``) that first made them visible; a row stays in the source for every
    later run. At each run the source row of a key is the first of the rows seen
    so far under ``prefer`` (ties broken by the payload, ascending, NULLs
    first). A version opens at the first run and wherever the source row's
    ``watched`` columns differ from the previous run's. Because the source only
    grows, a key never leaves it, so no version closes by absence.

    Output: keys, payload, valid_from, valid_to, plus ``opened_seq`` and
    ``closed_seq`` (NULL while open) for run logs.
    """
    keys, payload = list(keys), list(payload)
    tiebreak = [F.col(c).asc_nulls_first() for c in payload]
    # Shrink to one candidate per key and run first; a partial top-1 runs before the shuffle.
    per_run = keep_first(candidates.select(*keys, *payload, seq, ts), keys + [seq], list(prefer) + tiebreak)
    by_key = Window.partitionBy(*keys)
    ranked = per_run.withColumn("__rank", F.dense_rank().over(by_key.orderBy(*prefer, *tiebreak)))
    running = by_key.orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = ranked.select(
        *keys, seq, ts, F.min(F.struct("__rank", *payload)).over(running).alias("__best")
    ).select(*keys, seq, ts, *[F.col(f"__best.{c}").alias(c) for c in payload])
    in_order = by_key.orderBy(seq)
    lagged = best.select(
        "*",
        F.lag(seq).over(in_order).alias("__prev_seq"),
        *[F.lag(c).over(in_order).alias(f"__prev_{c}") for c in watched],
    )
    starts = lagged.where(
        F.col("__prev_seq").isNull()
        | _differs([F.col(c) for c in watched], [F.col(f"__prev_{c}") for c in watched])
    )
    return starts.select(
        *keys,
        *payload,
        F.col(ts).alias(VALID_FROM),
        F.lead(ts).over(in_order).alias(VALID_TO),
        F.col(seq).alias("opened_seq"),
        F.lead(seq).over(in_order).alias("closed_seq"),
    )


def replay_timestamp(
    observations: DataFrame,
    epochs: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    last_epoch: int,
    updated_at: str = "updated_at",
) -> DataFrame:
    """History after a sequence of full extracts, timestamp strategy, hard deletes on.

    ``observations`` holds one row per key and extract it appears in, with the
    extract's dense index ``epoch`` (1..``last_epoch``) and a non-NULL
    ``updated_at``. ``epochs`` maps ``epoch`` to the run that first used it
    (``seq``, ``ts``). Within a streak of consecutive extracts the open version
    starts at the running maximum of ``updated_at``: a new version opens exactly
    when ``updated_at`` rises above every earlier value of the streak. A streak
    that ends before the last extract is closed at the run of the next extract.
    A key that comes back opens a new version from its own ``updated_at``.

    Output: keys, payload, valid_from, valid_to, opened_seq, closed_seq.
    """
    keys, payload = list(keys), list(payload)
    by_key = Window.partitionBy(*keys).orderBy("epoch")
    streaks = observations.withColumn("__streak", F.col("epoch") - F.row_number().over(by_key))
    in_streak = Window.partitionBy(*keys, "__streak").orderBy("epoch")
    flagged = streaks.select(
        "*",
        F.max(updated_at).over(in_streak.rowsBetween(Window.unboundedPreceding, -1)).alias("__prev_max"),
        F.max("epoch").over(Window.partitionBy(*keys, "__streak")).alias("__streak_end"),
    )
    inserts = flagged.where(F.col("__prev_max").isNull() | (F.col(updated_at) > F.col("__prev_max")))
    chained = inserts.select(
        "*",
        F.lead(updated_at).over(in_streak).alias("__next_from"),
        F.lead("epoch").over(in_streak).alias("__next_epoch"),
    )
    gone = F.when(F.col("__streak_end") < F.lit(last_epoch), F.col("__streak_end") + 1)
    with_close = chained.withColumn("__close_epoch", F.coalesce(F.col("__next_epoch"), gone))
    ep = epochs.select("epoch", "seq", "ts")
    opened = ep.select(F.col("epoch").alias("__oe"), F.col("seq").alias("opened_seq"))
    closing = ep.select(F.col("epoch").alias("__ce"), F.col("seq").alias("closed_seq"), F.col("ts").alias("__close_ts"))
    out = with_close.join(opened, F.col("epoch") == F.col("__oe"), "left").join(
        closing, F.col("__close_epoch") == F.col("__ce"), "left"
    )
    return out.select(
        *keys,
        *payload,
        F.col(updated_at).alias(VALID_FROM),
        F.coalesce(F.col("__next_from"), F.col("__close_ts")).alias(VALID_TO),
        "opened_seq",
        "closed_seq",
    )


def validity_problems(history: DataFrame, key: str) -> DataFrame:
    """Broken validity in a history: one row per (version, problem).

    'open' marks each open version of a key beyond its earliest; 'overlap' a
    version whose interval meets an earlier-starting one (open end unbounded)
    or that starts at the same instant as another; 'inverted' an end before
    its start. One window pass, partitioned by key.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    by_start = Window.partitionBy(key).orderBy(VALID_FROM)
    open_w = Window.partitionBy(key, F.col(VALID_TO).isNull()).orderBy(VALID_FROM)
    flagged = history.select(
        key, VALID_FROM, VALID_TO,
        F.max(F.coalesce(VALID_TO, far)).over(by_start.rowsBetween(Window.unboundedPreceding, -1)).alias("__prev_end"),
        F.count(F.lit(1)).over(Window.partitionBy(key, VALID_FROM)).alias("__same_start"),
        F.row_number().over(open_w).alias("__open_rank"),
    )
    problems = F.array(
        F.when(F.col(VALID_TO).isNull() & (F.col("__open_rank") > 1), F.lit("open")),
        F.when((F.col("__same_start") > 1) | (F.col("__prev_end") > F.col(VALID_FROM)), F.lit("overlap")),
        F.when(F.col(VALID_TO) < F.col(VALID_FROM), F.lit("inverted")),
    )
    return flagged.select(key, VALID_FROM, VALID_TO, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


def with_validity(history: DataFrame, open_end: str = OPEN_END) -> DataFrame:
    """Replace an open end by the sentinel and add ``is_current`` (1 while open)."""
    return history.withColumn("is_current", F.col(VALID_TO).isNull().cast("int")).withColumn(
        VALID_TO, F.coalesce(F.col(VALID_TO), F.lit(open_end).cast("timestamp_ntz"))
    )


def current_rows(dim: DataFrame) -> DataFrame:
    """Open versions only, without the flag."""
    return dim.where(F.col("is_current") == 1).drop("is_current")


def key_history(dim: DataFrame, key_col: str, value) -> DataFrame:
    """Every version of one key, newest first."""
    return dim.where(F.col(key_col) == F.lit(value)).orderBy(F.col(VALID_FROM).desc())


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    left_key: Column,
    right_key: str,
    instant: Column,
    how: str = "left",
) -> DataFrame:
    """Attach the version valid at ``instant``: equi-join on the key plus the
    half-open interval ``valid_from <= instant < valid_to`` (open end unbounded)."""
    cond = (
        (left_key == F.col(right_key))
        & (F.col(VALID_FROM) <= instant)
        & (F.col(VALID_TO).isNull() | (instant < F.col(VALID_TO)))
    )
    return df.join(history, cond, how)
