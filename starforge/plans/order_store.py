"""The order fact as a stored table that each run carries on.

Two tables are kept: the loaded order lines and the fact. A run adds its new lines
and the fact rows they bring as files of their own and leaves all earlier files as
they are, so it writes no more than it loads. Both keys hold the order date, so new
lines can only displace lines and fact rows of their own months; and a run replaces
no fact row older than the high-water mark. What a run replaced is therefore told by
its mark and months alone, and readers leave it out of the earlier files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge import session
from starforge.ledger import Entry, Ledger, Table
from starforge.operators.contracts import enforce_contract
from starforge.operators.dedupe import keep_first, sharing_keys
from starforge.operators.incremental import incremental_merge, since_high_water, since_millisecond
from starforge.plans import staging
from starforge.plans.monthly import month_of_fact
from starforge.plans.schedule import ts_literal
from starforge.plans.warehouse import FACT_CONTRACT, RAW_LOCATION_KEY


def _month_of_line() -> Column:
    day = F.col("order_date")
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def _month_of_fact() -> Column:
    return F.coalesce(month_of_fact(), F.lit(0))


def _months(rows: DataFrame, month: Column) -> list[int]:
    return sorted(r[0] for r in rows.select(month).distinct().collect())


def _replaced(mark: dt.datetime | None, months: list[int]) -> Column:
    """Fact rows that a run with this high-water mark takes out of earlier files."""
    return since_millisecond("updated_at", mark) & _month_of_fact().isin(months) if mark else F.lit(False)


def _note_size(entry: Entry, written: DataFrame) -> None:
    """Keep whether the fact has rows, and its greatest ``updated_at``, in the entry's notes."""
    rows, mark = written.agg(F.count("*"), F.max("updated_at").cast("string")).first()
    entry.notes["filled"] = entry.notes.get("filled", False) or rows > 0
    entry.notes["mark"] = max(filter(None, [entry.notes.get("mark"), mark]), default=None)


def _put_whole_fact(entry: Entry, fact: DataFrame, where: str) -> None:
    """Let the fact consist of the rows stored in one folder."""
    entry.tables["fact"] = Table(fact.schema.json(), {str(m): [where] for m in _months(fact, _month_of_fact())})
    entry.notes |= {"layers": [[where, None, []]], "filled": False, "mark": None}
    _note_size(entry, fact)


def first_entry(run: str, basis: str, lines: DataFrame, lines_in: str, fact: DataFrame, fact_in: str) -> Entry:
    """The state to carry on from: order lines and fact rows after some run, in the folders that hold them already."""
    entry = Entry(run, basis, tables={"lines": Table(lines.schema.json(), {str(m): [lines_in] for m in _months(lines, _month_of_line())})})
    _put_whole_fact(entry, fact, fact_in)
    return entry


def read_fact(ledger: Ledger, entry: Entry) -> DataFrame:
    """The fact after the run of ``entry``."""
    layers, schema = entry.notes["layers"], entry.tables["fact"].schema
    rows = None
    for i, (where, _, _) in enumerate(layers):
        layer = ledger.read(Table(schema, {"all": [where]}))
        for _, mark, months in layers[i + 1:]:
            layer = layer.where(~_replaced(mark and dt.datetime.fromisoformat(mark), months))
        rows = layer if rows is None else rows.unionByName(layer)
    return rows


def high_water_mark(entry: Entry) -> dt.datetime | None:
    """Greatest ``updated_at`` of the fact."""
    return dt.datetime.fromisoformat(entry.notes["mark"]) if entry.notes["mark"] else None


def merge_run(ledger: Ledger, before: Entry, new_lines: DataFrame, run: str, basis: str, rebuild: bool = False) -> Entry:
    """The entry after a run that loads ``new_lines`` (staged order lines); it is not committed yet.

    An ordinary run keeps surviving lines at or after the high-water mark and
    replaces the fact rows with their keys. A line survives if no loaded line with
    its de-duplication key sorts before it. Lines that were there before and still
    survive only replace themselves, so months without new lines stay as they are.
    A rebuild, or a run that finds the fact empty, takes every surviving line.
    """
    entry = before.after(run, basis)
    lines = entry.tables["lines"]
    stored = ledger.store(new_lines.select(*ledger.read(lines).columns))
    months = _months(ledger.read(stored), _month_of_line())
    lines.parts |= {str(m): lines.parts.get(str(m), []) + stored.parts["all"] for m in months}
    if rebuild or not before.notes["filled"]:
        fact = staging.fact_rows(staging.dedupe_orders(ledger.read(lines)), keep_raw_location=True)
        enforce_contract(fact.drop(RAW_LOCATION_KEY), FACT_CONTRACT, "fact_orders")
        written = ledger.store(fact)
        _put_whole_fact(entry, ledger.read(written), written.parts["all"][0])
        return entry
    if not months:
        return entry
    mark = high_water_mark(before)
    held = ledger.read(lines, [str(m) for m in months]).where(_month_of_line().isin(months))
    recent = since_high_water(held, "updated_at", ts_literal(mark)) if mark else held.limit(0)
    keys = staging.ORDER_DEDUPE_KEYS
    first = keep_first(sharing_keys(held, recent, keys), keys, staging.dedupe_order(held.columns))
    candidates = staging.fact_rows(first, keep_raw_location=True)
    kept = session.materialize(
        since_high_water(candidates, "updated_at", ts_literal(mark)) if mark else candidates.limit(0), "fact_orders-kept")
    merged = incremental_merge(read_fact(ledger, before).where(_replaced(mark, months)), kept, ["fct_primary_key"])
    enforce_contract(merged.drop(RAW_LOCATION_KEY), FACT_CONTRACT, "fact_orders")
    written = ledger.store(merged)
    where = written.parts["all"]
    fact = entry.tables["fact"]
    fact.parts |= {str(m): fact.parts.get(str(m), []) + where for m in months}
    entry.notes["layers"] = [*before.notes["layers"], [*where, before.notes["mark"], months]]
    _note_size(entry, ledger.read(written))
    return entry
