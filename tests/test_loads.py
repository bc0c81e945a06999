"""Loading CSV lines by position, and the restartable streaming jobs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from starforge.plans import loads
from starforge.sources import csv_drops, tables
from tests.conftest import data_dir


def test_csv_lines_split_and_quarantine(spark):
    # Lines made up for the test: a header with a byte-order mark, a CRLF line,
    # quoted commas and doubled quotes, a missing field, an extra field, a stray quote.
    lines = [
        (1, "\ufeffa,b,c"),
        (2, "1,plain,x\r"),
        (3, '2,"has, comma","say ""hi"""'),
        (4, "3,,"),
        (5, "4,missing"),
        (6, "5,one,two,three"),
        (7, '6,"unclosed,x'),
        (8, ""),
    ]
    df = spark.createDataFrame([("stage://f.csv", n, t) for n, t in lines], "source_file string, line_number long, line string")
    rows, bad = csv_drops.parse_csv_lines(df, ["a", "b", "c"])
    got = sorted((r.line_number, r.a, r.b, r.c) for r in rows.collect())
    assert got == [(2, "1", "plain", "x"), (3, "2", "has, comma", 'say "hi"'), (4, "3", None, None)]
    assert sorted(r.line_number for r in bad.collect()) == [5, 6, 7]


def test_load_order_drops_reads_every_landing_line(spark):
    folder = data_dir("odd")
    rows = loads.load_order_drops(spark, folder)
    files = tables.staged_files(spark, folder).where(F.col("feed") == "orders").select("file_id")
    lines = tables.drop_lines(spark, folder).join(files, "file_id")
    data_lines = lines.where((F.col("line_number") > 1) & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert rows.count() <= data_lines
    assert rows.where(F.col("source_file").startswith("stage://")).count() == rows.count()
    assert rows.select("source_file", "line_number").distinct().count() == rows.count()


def test_loading_twice_adds_no_rows(spark):
    folder = data_dir("sf0.001")
    rows = loads.load_order_drops(spark, folder).count()
    loads.load_order_drops(spark, folder)
    loaded = loads.landed_rows(spark, folder, "orders", dt.datetime(2022, 1, 1))
    assert loaded.count() == rows


def test_landed_files_are_read_in_splits_with_exact_lines(spark, tmp_path):
    # Lines made up for the test: a very long field, a line separator inside quotes, lone carriage returns.
    text = ["a,b", "1," + "x" * 100_000, '2,"one\u2028two"', "3,a\rb", "", *[f"{n},row" for n in range(4, 3000)]]
    lines = spark.createDataFrame([(7, n, t) for n, t in enumerate(text, 1)], "file_id long, line_number long, line string")
    files = spark.createDataFrame([(7, "stage://drops/f.csv")], "file_id long, path string")
    written = csv_drops.write_landing_files(lines, files, f"file:{tmp_path}").collect()
    assert [(r.path, r.lines) for r in written] == [("stage://drops/f.csv", len(text))]
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        split = csv_drops.split_lines(spark.read, written[0].physical_path)
        assert split.select("block").distinct().count() > 3
        got = sorted((r.line_number, r.line) for r in csv_drops.number_lines(split).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == list(enumerate(text, 1))


def _parse_ts(text):
    import datetime as dt

    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed,width", [("orders", 21), ("employees", 10)])
def test_drop_loads_match_a_line_by_line_parse(spark, folder, feed, width):
    from tests import brute

    path = data_dir(folder)
    files = tables.staged_files(spark, path).where(F.col("feed") == feed)
    paths = {r.file_id: r.path for r in files.collect()}
    lines = [(r.file_id, r.line_number, r.line) for r in tables.drop_lines(spark, path).collect()]
    want_rows, want_bad = brute.load_drop(lines, paths, width)
    got = (loads.load_order_drops if feed == "orders" else loads.load_staff_drop)(spark, path)
    cols = got.columns[:width]
    got_rows = sorted(
        (r.source_file, r.line_number, tuple(r[c] for c in cols)) for r in got.collect()
    )
    want = sorted(
        (p, n, tuple(f[:width - 1]) + (_parse_ts(f[width - 1]),)) for p, n, f in want_rows
    )
    assert got_rows == want
    assert len(want_bad) + len(want_rows) > 0


def test_preview_returns_whole_rows(spark):
    from collections import Counter

    from starforge.plans import models

    path = data_dir("odd")
    sample = models.preview(spark, path, n=25).collect()
    table = Counter(tuple(r) for r in tables.order_rows(spark, path).collect())
    assert len(sample) == min(25, sum(table.values()))
    assert not Counter(tuple(r) for r in sample) - table


def test_contract_check_reports_ok_and_flags_drift(spark):
    from starforge.operators.contracts import contract_report, parse_contract
    from starforge.plans import audits

    report = audits.contract_check(spark, data_dir("sf0.001"))
    assert {r.status for r in report.collect()} == {"ok"}
    df = spark.createDataFrame([(1, "x")], "a int, c string")
    got = {(r.column_name, r.status) for r in contract_report(spark, {"t": (df, parse_contract("a bigint, b string"))}).collect()}
    assert got == {("a", "type"), ("b", "missing"), ("c", "extra")}
