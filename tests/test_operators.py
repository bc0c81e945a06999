"""Operators on small hand-built inputs: SCD2 steps, merges, rollups, checks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators import quality as q
from starforge.operators import scd2
from starforge.operators.contracts import ContractViolation, enforce_contract, parse_contract
from starforge.operators.incremental import SchemaDrift, incremental_merge
from starforge.operators.star import rollup_sales, running_mean, running_sum

JAN1, JAN2, FEB1, FEB2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)


def _versions(df):
    return sorted((r.emp_id, r.job_title, r.valid_from, r.valid_to) for r in df.collect())


def _scenario(spark, strategy):
    run1 = spark.createDataFrame([(k, "AE", JAN1) for k in (1, 2, 3, 4)], "emp_id long, job_title string, updated_at timestamp_ntz")
    run2 = spark.createDataFrame(
        [(1, "MGR", JAN1), (2, "SPB", FEB1), (4, "AE", FEB1), (5, "AE", FEB1)],
        "emp_id long, job_title string, updated_at timestamp_ntz",
    )
    kw = dict(keys=["emp_id"], payload=["job_title", "updated_at"], strategy=strategy, watched=["job_title"])
    h1 = scd2.scd2_step(None, run1, run_ts=JAN2, **kw)
    h2 = scd2.scd2_step(h1, run2, run_ts=FEB2, **kw)
    h3 = scd2.scd2_step(h2, run2, run_ts=FEB2, **kw)
    return h2, h3


def test_scd2_timestamp_scenario(spark):
    h2, h3 = _scenario(spark, "timestamp")
    assert _versions(h2) == [
        (1, "AE", JAN1, None),
        (2, "AE", JAN1, FEB1), (2, "SPB", FEB1, None),
        (3, "AE", JAN1, FEB2),
        (4, "AE", JAN1, FEB1), (4, "AE", FEB1, None),
        (5, "AE", FEB1, None),
    ]
    assert _versions(h3) == _versions(h2)


def test_scd2_check_scenario(spark):
    h2, h3 = _scenario(spark, "check")
    assert _versions(h2) == [
        (1, "AE", JAN2, FEB2), (1, "MGR", FEB2, None),
        (2, "AE", JAN2, FEB2), (2, "SPB", FEB2, None),
        (3, "AE", JAN2, FEB2),
        (4, "AE", JAN2, None),
        (5, "AE", FEB2, None),
    ]
    assert _versions(h3) == _versions(h2)


def test_scd2_null_to_value_is_a_change(spark):
    s1 = spark.createDataFrame([(1, None)], "emp_id long, job_title string")
    s2 = spark.createDataFrame([(1, "AE")], "emp_id long, job_title string")
    kw = dict(keys=["emp_id"], payload=["job_title"], strategy="check", watched=["job_title"])
    h = scd2.scd2_step(scd2.scd2_step(None, s1, run_ts=JAN2, **kw), s2, run_ts=FEB2, **kw)
    assert sorted((r.job_title or "", r.valid_to is None) for r in h.collect()) == [("", False), ("AE", True)]


def test_validity_and_as_of(spark):
    h2, _ = _scenario(spark, "timestamp")
    dim = scd2.with_validity(h2)
    assert dim.where("is_current = 1").count() == 4
    assert dim.where(F.col("valid_to") == F.lit(scd2.OPEN_END).cast("timestamp_ntz")).count() == 4
    facts = spark.createDataFrame([(2, dt.datetime(2024, 1, 15)), (2, FEB1), (3, dt.datetime(2024, 3, 1))],
                                  "k long, at timestamp_ntz")
    hist = h2.withColumnRenamed("emp_id", "hk")
    got = sorted((r.k, r.at, r.job_title) for r in scd2.as_of_join(facts, hist, F.col("k"), "hk", F.col("at")).collect())
    assert got == [(2, dt.datetime(2024, 1, 15), "AE"), (2, FEB1, "SPB"), (3, dt.datetime(2024, 3, 1), None)]


def test_incremental_merge_replaces_keys_and_refuses_drift(spark):
    prev = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    delta = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v long")
    assert sorted(incremental_merge(prev, delta, ["k"]).collect()) == [("a", 1), ("b", 3), ("c", 4)]
    with pytest.raises(SchemaDrift):
        incremental_merge(prev, delta.withColumn("v", F.col("v").cast("int")), ["k"])


def test_contract_enforced_before_write(spark):
    contract = parse_contract("k string, amount decimal(20,2)")
    ok = spark.createDataFrame([(Decimal("1.00"), "x")], "amount decimal(20,2), K string")
    assert enforce_contract(ok, contract).columns == ["k", "amount"]
    with pytest.raises(ContractViolation):
        enforce_contract(ok.withColumn("amount", F.col("amount").cast("double")), contract)
    with pytest.raises(ContractViolation):
        enforce_contract(ok.withColumn("extra", F.lit(1)), contract)


def test_rollup_windows_fixture(spark):
    rows = [(2018, 1, "A", "a", Decimal("10")), (2018, 1, "B", "b", Decimal("20")), (2018, 2, "A", "a", Decimal("30"))]
    df = spark.createDataFrame(rows, "order_year int, order_month int, category string, sub_category string, sales decimal(20,2)")
    df = df.withColumn("order_id", F.lit("o")).withColumn("quantity", F.lit(1).cast("bigint"))
    s = rollup_sales(df, ["order_year", "order_month", "category", "sub_category"])
    order = [F.col("order_year").asc_nulls_last(), F.col("order_month").asc_nulls_last()]
    w2 = Window.partitionBy("order_year").orderBy(*order)
    w3 = Window.partitionBy("order_year", "category").orderBy(*order)
    w4 = Window.partitionBy("order_year", "sub_category").orderBy(*order)
    out = s.select("order_year", "order_month", "category", "sub_category", "total_sales",
                   running_sum("total_sales", w2).alias("w2"), running_mean("total_sales", w3).alias("w3"),
                   running_sum("total_sales", w4).alias("w4"), running_mean("total_sales", w4).alias("w5"))
    got = {
        (r.order_year, r.order_month, r.category, r.sub_category): tuple(int(x) for x in r[4:]) for r in out.collect()
    }
    want = {
        (2018, 1, "A", "a"): (10, 90, 10, 10, 10), (2018, 1, "A", None): (10, 90, 10, 60, 20),
        (2018, 1, "B", "b"): (20, 90, 20, 20, 20), (2018, 1, "B", None): (20, 90, 20, 60, 20),
        (2018, 1, None, None): (30, 90, 30, 60, 20), (2018, 2, "A", "a"): (30, 180, 20, 40, 20),
        (2018, 2, "A", None): (30, 180, 20, 120, 24), (2018, 2, None, None): (30, 180, 30, 120, 24),
        (2018, None, None, None): (60, 240, 40, 180, 30), (None, None, None, None): (60, 60, 60, 60, 60),
    }
    assert got == want


def test_rounded_mean_is_half_away_from_zero(spark):
    df = spark.createDataFrame([("g", Decimal("0.01")), ("g", Decimal("0.02")), ("h", Decimal("-0.01")),
                                ("h", Decimal("-0.02"))], "k string, sales decimal(20,2)")
    df = df.withColumn("order_id", F.lit("o")).withColumn("quantity", F.lit(1).cast("bigint"))
    s = rollup_sales(df, ["k"]).where(F.col("k").isNotNull())
    got = {r.k: r.average_sales_per_order for r in s.collect()}
    assert got == {"g": Decimal("0.02"), "h": Decimal("-0.02")}


def test_audit_counts_planted_faults(spark):
    df = spark.createDataFrame(
        [("a", 1, "A"), ("a", 0, "B"), (None, -1, "A"), ("b", None, None)], "id string, qty long, status string"
    )
    report = q.audit(df, [q.not_null("id"), q.unique("id"), q.positive_value("qty"),
                          q.accepted_values("status", ["A"])])
    got = {(r.check_name, r.column_name): (r.failures, r.passed) for r in report.collect()}
    assert got == {
        ("not_null", "id"): (1, False), ("unique", "id"): (1, False),
        ("positive_value", "qty"): (2, False), ("accepted_values", "status"): (1, False),
    }
    assert not q.all_passed(report)
    clean = q.audit(df.where("id = 'b'"), [q.not_null("id"), q.unique("id")])
    assert q.all_passed(clean)


def test_freshness_and_diff(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 4, 1, 0, 0, 0),)], "updated_at timestamp_ntz")
    r = q.freshness(df, "updated_at", "2021-04-02 00:00:01").first()
    assert (r.age_seconds, r.status) == (86401, "warn")
    r = q.freshness(df, "updated_at", "2021-04-02 00:00:00").first()
    assert (r.age_seconds, r.status) == (86400, "pass")
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "v string")
    e = spark.createDataFrame([("x",), ("z",)], "v string")
    assert sorted(q.diff_rows(a, e, ["v"]).collect()) == [("missing", "z"), ("unexpected", "x"), ("unexpected", "y")]


def test_update_where_changes_only_matching_rows(spark):
    from starforge.operators.incremental import update_where

    df = spark.createDataFrame([(1, "AE", JAN1), (2, "AE", JAN1)], "emp_id long, job_title string, updated_at timestamp_ntz")
    out = update_where(df, F.col("emp_id") == 1, {"job_title": "MGR"}, "updated_at", F.lit(FEB1).cast("timestamp_ntz"))
    assert sorted(out.collect()) == [(1, "MGR", FEB1), (2, "AE", JAN1)]


def test_list_folder_reads_metadata(spark, tmp_path):
    from starforge.sources.stage import list_folder

    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.csv").write_text("h\n1\n")
    (tmp_path / "y.tmp").write_text("zz")
    rows = list_folder(spark, str(tmp_path), "*.csv").collect()
    assert [(r.path.endswith("a/x.csv"), r.length) for r in rows] == [(True, 4)]


def test_validity_problems_finds_planted_faults(spark):
    d = dt.datetime
    rows = [
        ("ok", d(2024, 1, 1), d(2024, 2, 1)), ("ok", d(2024, 2, 1), None),
        ("two_open", d(2024, 1, 1), None), ("two_open", d(2024, 3, 1), None),
        ("overlap", d(2024, 1, 1), d(2024, 3, 1)), ("overlap", d(2024, 2, 1), d(2024, 4, 1)),
        ("same", d(2024, 1, 1), d(2024, 2, 1)), ("same", d(2024, 1, 1), d(2024, 3, 1)),
        ("inverted", d(2024, 3, 1), d(2024, 1, 1)),
    ]
    hist = spark.createDataFrame(rows, "k string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted((r.k, r.problem, r.valid_from) for r in scd2.validity_problems(hist, "k").collect())
    assert got == [
        ("inverted", "inverted", d(2024, 3, 1)),
        ("overlap", "overlap", d(2024, 2, 1)),
        ("same", "overlap", d(2024, 1, 1)), ("same", "overlap", d(2024, 1, 1)),
        ("two_open", "open", d(2024, 3, 1)), ("two_open", "overlap", d(2024, 3, 1)),
    ]


def test_freshness_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 3, 13, 12, 0, 0),)], "updated_at timestamp_ntz")
        # 2021-03-14 is a daylight-saving change in that zone; zone-less time has none.
        r = q.freshness(df, "updated_at", "2021-03-14 12:00:00").first()
        assert (r.age_seconds, r.status) == (86400, "pass")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_only_repeated_keys_are_compared(spark):
    from starforge.operators.dedupe import keep_first, keep_first_of_few_copies, split_repeated

    rows = spark.range(5000).selectExpr("IF(id < 40, id DIV 4, id) AS k", "IF(id % 7 = 0, NULL, 'x') AS t", "id AS v")
    rows = rows.unionByName(spark.createDataFrame([(None, None, 1), (None, None, 2)], rows.schema))
    repeated, single = split_repeated(rows, ["k", "t"])
    assert single.groupBy("k", "t").count().where("count > 1").count() == 0
    assert repeated.join(single, ["k"], "left_semi").count() < 40 and 30 <= repeated.count() < 100
    order = [F.col("v").desc()]
    assert sorted(map(str, keep_first_of_few_copies(rows, ["k", "t"], order).collect())) == sorted(
        map(str, keep_first(rows, ["k", "t"], order).collect()))


def test_merge_of_recent_rows_replaces_keys_of_the_same_millisecond(spark):
    from starforge.operators.incremental import since_millisecond

    def fact(*rows):
        return spark.createDataFrame(rows, "k string, t string, v int").withColumn("t", F.col("t").cast("timestamp_ntz"))

    held = fact(("a", "2021-01-01 00:00:00.000100", 1), ("b", "2021-01-02 00:00:00.000100", 1), ("c", None, 1))
    new = fact(("b", "2021-01-02 00:00:00.000900", 2), ("d", "2021-01-03 00:00:00", 2))
    mark = dt.datetime(2021, 1, 2, microsecond=900)
    assert sorted((r.k, r.v) for r in incremental_merge(held, new, ["k"], since_millisecond("t", mark)).collect()) == [("a", 1), ("b", 2), ("c", 1), ("d", 2)]
