"""Type-2 histories as stored tables that each run carries on.

Open and closed versions are kept apart. A run joins its source to the open
versions, rewrites those, and adds the versions it closed as a part of their
own; what earlier runs closed is never read or written again. Histories carved
out of the order lines also keep their source, one row per key, so a run reads
only the order files that are new to it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.ledger import Entry, Ledger, Table
from starforge.operators import scd2
from starforge.operators.dedupe import keep_first
from starforge.plans.schedule import ts_literal
from starforge.plans.warehouse import EMPLOYEE_PAYLOAD, Warehouse

#: When a version was opened, which ``valid_from`` does not tell for employees.
OPENED_AT = "opened_at"
_OPEN = "is_open"


@dataclass(frozen=True)
class History:
    name: str
    keys: list[str]
    payload: list[str]
    strategy: str
    watched: list[str]
    prefer: list[tuple[str, str]]

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.payload, scd2.VALID_FROM, scd2.VALID_TO]

    def order(self) -> list[Column]:
        """Which of a key's source rows counts."""
        return [getattr(F.col(c), how)() for c, how in self.prefer] + [F.col(c).asc_nulls_first() for c in self.payload]


HISTORIES = {
    name: History(name, keys, payload, "check", watched, prefer)
    for name, (keys, payload, watched, prefer) in Warehouse.CHECK_SNAPSHOTS.items()
} | {"employees": History("employees", ["emp_id"], EMPLOYEE_PAYLOAD, "timestamp", [], [("updated_at", "desc")])}


def first_entry(ledger: Ledger, history: History, run: str, basis: str, versions: DataFrame | None, source: DataFrame) -> Entry:
    """The state to carry on from: the versions after some run (None: before the first) and the source that it saw.

    Only check-strategy histories keep their source, as it grows from run to run.
    """
    entry = Entry(run, basis)
    if versions is None:
        versions = source.select(*history.keys, *history.payload).withColumns(
            {c: F.lit(None).cast("timestamp_ntz") for c in (scd2.VALID_FROM, scd2.VALID_TO)}).limit(0)
    versions = versions.select(*history.columns).withColumn(OPENED_AT, F.lit(None).cast("timestamp_ntz"))
    _put(ledger, entry, versions, run)
    if history.strategy == "check":
        entry.tables["source"] = ledger.store(source.select(*history.keys, *history.payload))
    return entry


def _put(ledger: Ledger, entry: Entry, versions: DataFrame, run: str) -> None:
    """Store open versions in place of those in ``entry``, and closed ones as a part of their own."""
    stored = ledger.store(versions.withColumn(_OPEN, F.col(scd2.VALID_TO).isNull()), _OPEN)
    entry.tables["open"] = Table(stored.schema, {"all": stored.parts.get("true", [])})
    closed = entry.tables.setdefault("closed", Table(stored.schema))
    if "false" in stored.parts:
        closed.parts[run] = stored.parts["false"]


def carry_on(ledger: Ledger, history: History, before: Entry, news: DataFrame | None, run_ts: dt.datetime, basis: str) -> Entry:
    """The entry after one more run; it is not committed yet.

    ``news`` holds the source rows that are new to the run: staged lines, or the
    whole newest extract for employees. With None the run changes nothing.
    """
    run = run_ts.isoformat(sep=" ")
    entry = before.after(run, basis)
    if news is None:
        return entry
    for key in history.keys:
        news = news.where(F.col(key).isNotNull())
    source = news.select(*history.keys, *history.payload)
    if history.strategy == "check":
        source = ledger.read(before.tables["source"]).unionByName(source)
    source = keep_first(source, history.keys, history.order())
    if history.strategy == "check":
        entry.tables["source"] = ledger.store(source)
        source = ledger.read(entry.tables["source"])
    versions = scd2.scd2_step(
        ledger.read(before.tables["open"]), source.withColumn(OPENED_AT, ts_literal(run_ts)), history.keys,
        [*history.payload, OPENED_AT], run_ts, strategy=history.strategy, watched=history.watched,
    )
    _put(ledger, entry, versions, run)
    return entry


def versions(ledger: Ledger, history: History, entry: Entry) -> DataFrame:
    """Every version after the run of ``entry``."""
    return ledger.read(entry.tables["open"]).unionByName(ledger.read(entry.tables["closed"])).select(*history.columns)


def changes(ledger: Ledger, history: History, entry: Entry) -> DataFrame:
    """Versions that the run of ``entry`` opened or closed, told apart by ``change``."""
    opened = ledger.read(entry.tables["open"]).where(F.col(OPENED_AT) == F.lit(entry.run).cast("timestamp_ntz"))
    closed = ledger.read(entry.tables["closed"], [entry.run])
    return opened.withColumn("change", F.lit("opened")).unionByName(closed.withColumn("change", F.lit("closed"))).select(
        *history.columns, "change")
