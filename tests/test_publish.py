"""Stored models, published marts, contract drift, and values at the edges of the parsers."""

import pytest
from pyspark.sql import functions as F

from starforge.functions.keys import surrogate_key
from starforge.functions.parse import parse_date, parse_integer
from starforge.operators.contracts import ContractViolation
from starforge.plans import audits, marts, reports
from starforge.plans.warehouse import Warehouse, warehouse
from starforge.sources.csv_drops import parse_csv_lines
from tests.conftest import data_dir


def test_a_catalog_table_with_data_of_its_own_is_not_replaced(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("dim_taken")
    with pytest.raises(ValueError):
        marts.publish(spark.range(1), "any", "dim_taken")
    assert spark.table("dim_taken").count() == 3
    spark.sql("DROP TABLE dim_taken")


def test_a_mart_in_a_schema_of_its_own_is_replaced(spark):
    for rows in (3, 5):
        assert marts.publish(spark.range(rows), "any", "ids", database="reporting") == rows
        assert spark.table("reporting.ids").count() == rows
    marts.publish(spark.range(2).selectExpr("string(id) as name"), "any", "ids", database="reporting")
    assert spark.table("reporting.ids").columns == ["name"]
    spark.sql("DROP DATABASE reporting CASCADE")


def test_later_builds_find_stored_models(spark):
    folder = data_dir("sf0.001")
    rows = warehouse(spark, folder).dim_location().count()

    def fail():
        raise AssertionError("built again")

    assert Warehouse(spark, folder).stored("dim_location", fail).count() == rows


def test_contract_check_shows_drift_and_the_write_is_refused(spark, monkeypatch):
    rows = Warehouse.location_rows
    monkeypatch.setattr(Warehouse, "location_rows", lambda self: rows(self).withColumn("city", F.lit(1)).withColumn("more", F.lit(1)))
    found = {(r.table_name, r.column_name): r.status for r in audits.contract_check(spark, data_dir("odd")).collect()}
    assert found["dim_location", "city"] == "type" and found["dim_location", "more"] == "extra"
    assert {s for (t, _), s in found.items() if t != "dim_location"} == {"ok"}
    with pytest.raises(ContractViolation):
        build = Warehouse(spark, data_dir("odd"))
        build.input_state = "not stored yet"
        build.dim_location()


def test_orders_outside_calendar(spark):
    folder = data_dir("odd")
    got = reports.orders_outside_calendar(spark, folder).collect()
    fact, want = warehouse(spark, folder).fact_incremental().collect(), 0
    for r in fact:
        want += sum(d is not None and not 20170101 <= d <= 20201231 for d in (r.order_date_id, r.ship_date_id))
    assert len(got) == want
    assert all(not 2017 <= r.date_day.year <= 2020 for r in got)


def test_quoted_fields_load_exactly(spark):
    # Field texts made up for the test.
    long = 'say ""hi"", ' * 10_000
    lines = ["a,b,c", f'1,"{long}",x', '2,"line sep\u0085",', ',"",""', '"un,closed,x', '3,4', 'a"b,1,2']
    rows = [("f", i, line) for i, line in enumerate(lines, 1)]
    good, bad = parse_csv_lines(spark.createDataFrame(rows, "source_file string, line_number long, line string"), ["a", "b", "c"])
    got = {r.line_number: (r.a, r.b, r.c) for r in good.collect()}
    assert got == {2: ("1", long.replace('""', '"'), "x"), 3: ("2", "line sep\u0085", None), 4: (None, None, None)}
    assert sorted(r.line_number for r in bad.collect()) == [5, 6, 7]


def test_keys_do_not_depend_on_the_session_time_zone(spark):
    df = spark.sql("select timestamp_ntz'2019-03-10 02:30:00.5' as t, timestamp_ntz'2019-03-10 02:30:00' as u")
    keys = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        keys.append(df.select(surrogate_key(df, "t"), surrogate_key(df, "u")).first())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert keys[0] == keys[1]
    want = spark.sql("select md5('2019-03-10 02:30:00.500'), md5('2019-03-10 02:30:00.000')").first()
    assert tuple(keys[0]) == tuple(want)


def test_any_white_space_around_values_is_ignored(spark):
    df = spark.createDataFrame([("\t2019-02-03\r", "\n 7 ")], "d string, n string")
    day, number = df.select(parse_date(F.col("d")), parse_integer(F.col("n"))).first()
    assert (str(day), number) == ("2019-02-03", 7)
