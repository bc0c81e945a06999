"""Loading the landing CSV drops into the raw tables.

The stage listing names each landing file and ``drop_lines`` holds its text.
A load first writes those files to a landing folder (as they would sit in the
object store), then reads them back by column position with an explicit
schema. Malformed lines go to a quarantine table with their path, line number
and text. The rows of new files join the raw rows of their feed, where the next
build run finds them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import session
from starforge.ledger import Entry, Ledger, Table
from starforge.plans.schedule import ts_literal
from starforge.sources import csv_drops, tables
from starforge.sources.stage import list_folder

RAW_STAFF_TEXT = ["emp_id", "name", "surname", "level", "state", "age", "hire_date", "job_title", "status", "updated_at"]


def land_feed(spark: SparkSession, folder: str, feed: str, landing_root: str) -> list[str]:
    """Write the landing files of one feed that are not there yet; returns the physical paths of the new ones."""
    files = tables.staged_files(spark, folder).where(F.col("feed") == feed)
    if session.exists(spark, landing_root):
        there = list_folder(spark, landing_root, "*.csv").select(csv_drops.stage_path_of(F.col("path"), landing_root).alias("path"))
        files = files.join(there, "path", "left_anti")
    lines = tables.drop_lines(spark, folder).join(files.select("file_id"), "file_id")
    written = csv_drops.write_landing_files(lines, files, landing_root).select("physical_path").collect()
    return sorted(r.physical_path for r in written)


def typed_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Text fields as raw columns: everything text except ``updated_at``."""
    return rows.select(
        *[F.col(c).try_cast("timestamp_ntz").alias(c) if c == "updated_at" else F.col(c) for c in columns],
        "source_file",
        "line_number",
    )


def load_landed(spark: SparkSession, paths: list[str], landing_root: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Parse landed CSV files into (rows, quarantine)."""
    if not paths:
        empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in columns) + ", source_file string, line_number bigint")
        return typed_rows(empty, columns), spark.createDataFrame([], "source_file string, line_number bigint, line string")
    lines = csv_drops.read_lines(spark, paths).select(
        csv_drops.stage_path_of(F.col("file_path"), landing_root).alias("source_file"), "line_number", "line"
    )
    rows, bad = csv_drops.parse_csv_lines(lines, columns)
    return typed_rows(rows, columns), bad


#: Raw table of each feed, and the columns of its files.
FEEDS = {"orders": ("order_rows", tables.RAW_ORDER_COLUMNS), "employees": ("staff_extracts", RAW_STAFF_TEXT)}


def _landed(spark: SparkSession, folder: str, feed: str) -> Ledger:
    """What was loaded from landing files: rows and malformed lines, a part for each load."""
    return Ledger(spark, f"landed-{feed}", folder)


def load_drops(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Load all landing files of a feed by column position.

    Rows of files that are new to the raw table join it (see ``raw_rows``), and
    malformed lines go to its quarantine, in one step: a load that fails leaves
    nothing behind, and no file joins twice.
    """
    name, columns = FEEDS[feed]
    landing = session.fresh_dir(spark, "landing")
    rows, bad = load_landed(spark, land_feed(spark, folder, feed, landing), landing, columns)
    rows = session.materialize(rows, f"{name}-landed")
    ledger = _landed(spark, folder, feed)
    before = ledger.newest() or Entry("", notes={"files": []}, tables={"rows": Table(rows.schema.json()), "malformed": Table(bad.schema.json())})
    files = tables.staged_files(spark, folder).where(F.col("feed") == feed).join(tables.drop_lines(spark, folder), "file_id", "left_semi")
    new = sorted({r.path for r in files.select("path").collect()} - set(before.notes["files"]))
    if new:
        entry = before.after(max(new), "")
        entry.notes["files"] = before.notes["files"] + new
        for table, found in (("rows", rows), ("malformed", bad)):
            entry.tables[table].parts[new[0]] = ledger.store(found.where(F.col("source_file").isin(new))).parts["all"]
        ledger.commit(entry)
    return rows


def landed_rows(spark: SparkSession, folder: str, feed: str, upto: dt.datetime) -> DataFrame:
    """Raw rows of landing files that arrived by ``upto`` and that the given raw table lacks; loads what is due."""
    name, columns = FEEDS[feed]
    raw = tables.read_table(spark, folder, name)
    arrived = tables.staged_files(spark, folder).where((F.col("feed") == feed) & (F.col("modification_time") <= ts_literal(upto)))
    due = arrived.join(tables.drop_lines(spark, folder).select("file_id").distinct(), "file_id", "left_semi").join(
        raw.select(F.col("source_file").alias("path")).distinct(), "path", "left_anti")
    paths = sorted({r.path for r in due.select("path").collect()})  # one per landing file
    ledger = _landed(spark, folder, feed)
    entry = ledger.newest()
    if paths and not (entry and set(paths) <= set(entry.notes["files"])):
        load_drops(spark, folder, feed)
        entry = ledger.newest()
    if not entry:
        return raw.limit(0)
    return ledger.read(entry.tables["rows"]).where(F.col("source_file").isin(paths)).select(*raw.columns)


def malformed_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame | None:
    """The quarantine of a feed: source_file, line_number and line; None before its first load."""
    ledger = _landed(spark, folder, feed)
    entry = ledger.newest()
    return entry and ledger.read(entry.tables["malformed"])


def load_order_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing order drops by column position into the raw orders; malformed lines are quarantined."""
    return load_drops(spark, folder, "orders")


def load_staff_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing staff extract by column position into the raw staff rows; malformed lines are quarantined."""
    return load_drops(spark, folder, "employees")
