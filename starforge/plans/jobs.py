"""The scheduled jobs: the weekday build and the Sunday full refresh.

The weekday build loads the landed drops into the raw tables, carries the stored
snapshot histories and the order fact on by one run, and publishes the marts. The full refresh rebuilds the fact from every raw row,
and the reports it publishes read that fact. In both, marts that depend on the
fact are held back when its audit fails. The result is a manifest with one row
per load, audit, snapshot and mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.quality import all_passed
from starforge.plans import audits, loads, models
from starforge.plans.fact_audit import stored_audit
from starforge.plans.history_store import HISTORIES
from starforge.plans.next_run import NextRun
from starforge.plans.publish import publish_marts
from starforge.plans.warehouse import Warehouse, in_use

_Row = tuple[str, str, str, int]


def _published(spark: SparkSession, folder: str) -> list[_Row]:
    return [(f"mart {r.kind}", r.mart, r.status, r.rows) for r in publish_marts(spark, folder).collect()]


def _audited(name: str, report: DataFrame) -> _Row:
    return "audit", name, "passed" if all_passed(report) else "failed", report.count()


def _manifest(spark: SparkSession, rows: list[_Row]) -> DataFrame:
    return spark.createDataFrame(rows, "kind string, name string, status string, rows long")


def daily_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load new drops, stage, test, snapshot, merge the fact, audit and publish.

    The run carries on from the tables that the one before it stored. Repeating
    it loads and merges nothing twice.
    """
    build = NextRun(spark, folder)
    with in_use(build):
        rows = [("load", name, "loaded", landed.count()) for name, landed in build.landed.items()]
        malformed = {feed: loads.malformed_lines(spark, folder, feed) for feed in loads.FEEDS}
        rows += [("quarantine", f"{feed} lines", "written", lines.count() if lines else 0) for feed, lines in malformed.items()]
        rows.append(("quarantine", "order values", "written", models.quarantine_order_rows(spark, folder).count()))
        rows.append(_audited("staging_audit", audits.staging_audit(spark, folder)))
        rows.append(_audited("staff_audit", audits.staff_audit(spark, folder)))
        rows.append(_audited("location_audit", audits.location_audit(spark, folder)))
        changed = {(r.snapshot, r.change): r["count"] for r in build.history_changes().groupBy("snapshot", "change").count().collect()}
        rows += [("snapshot", name, change, changed.get((name, change), 0)) for name in HISTORIES for change in ("opened", "closed")]
        rows.append(("merge", "fact_orders", "stored", build.fact_incremental().count()))
        rows.append(_audited("fact_audit", stored_audit(build.figures)))
        return _manifest(spark, rows + _published(spark, folder))


def weekly_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the fact from every raw row, keep snapshot history, republish every mart."""
    build = Warehouse(spark, folder)
    build.rebuilt_fact = build.stored("fact_full_refresh", build.fact_full_refresh)
    with in_use(build):
        rows = [_audited("dim_audit", audits.dim_audit(spark, folder))]
        return _manifest(spark, rows + _published(spark, folder))
