"""Scalar functions: hash keys, lenient parsing and calendar attributes."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.calendar import date_dimension, date_spine
from starforge.functions.keys import surrogate_key, surrogate_key_of
from starforge.functions.parse import integer_or_null, parse_date, parse_decimal, parse_integer


def test_key_vectors(spark):
    df = spark.createDataFrame(
        [("a", "b"), ("a", None)], "x string, y string"
    )
    got = [r[0] for r in df.select(surrogate_key(df, "x", "y")).collect()]
    assert got == ["8ca2ed590cf2ea2404f2e67641bcdf50", "6231b1e7ffe3b9d15edc44e40e6f694c"]


def test_key_formats_dates_and_timestamps(spark):
    df = spark.createDataFrame(
        [("O-1", dt.date(2018, 1, 5), dt.datetime(2024, 1, 1))], "o string, d date, t timestamp_ntz"
    )
    assert df.select(surrogate_key(df, "o", "d", "t")).first()[0] == "145e3e90d97773117d6cd325ed9048c1"


def test_location_key_text_and_integer_postal(spark):
    row = [("United States", "Vermont", "Burlington", "05408", "East")]
    df = spark.createDataFrame(row, "c string, s string, ci string, p string, r string")
    text_key = df.select(surrogate_key(df, "c", "s", "ci", "p", "r")).first()[0]
    as_int = df.withColumn("p", parse_integer(F.col("p")))
    int_key = as_int.select(surrogate_key(as_int, "c", "s", "ci", "p", "r")).first()[0]
    assert text_key == "91d8142d57176e62b9413d9d11cb3b31"
    assert int_key == "99c40c89b9fbf6294ad4e74da6cdf8a7"
    mixed = surrogate_key_of([(F.col("c"), T.StringType())])
    assert df.select(mixed).first()[0] is not None


def test_lenient_parsing(spark):
    values = ["2.0", " 7 ", "2.5", "-2.5", "N/A", "1e5", "05408", "05408-1234", "58.5", "1.25", "0.585",
              "2019-02-30", "2019-02-28", "1/5/2018", "2020-1-5", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s", parse_integer(F.col("s")).alias("i"), parse_decimal(F.col("s"), 20, 2).alias("d"),
        parse_decimal(F.col("s"), 3, 2).alias("c"), parse_date(F.col("s")).alias("dt"),
        integer_or_null(F.col("s")).alias("k"),
    ).collect()
    got = {r.s: (r.i, None if r.d is None else str(r.d), None if r.c is None else str(r.c), r.dt, r.k) for r in rows}
    assert got["2.0"][0] == 2 and got[" 7 "][0] == 7
    assert got["2.5"][0] == 3 and got["-2.5"][0] == -3
    assert got["N/A"] == (None, None, None, None, None)
    assert got["1e5"][0] is None
    assert got["05408"][0] == 5408 and got["05408-1234"][0] is None
    assert got["58.5"][2] is None and got["1.25"][2] == "1.25" and got["0.585"][2] == "0.59"
    assert got["2019-02-30"][3] is None and got["2019-02-28"][3] == dt.date(2019, 2, 28)
    assert got["1/5/2018"][3] == dt.date(2018, 1, 5) and got["2020-1-5"][3] is None
    assert got["2.0"][4] == 2 and got["2.5"][4] is None


GOLDEN = [
    # date, quarter, day of week, name, weekend, holiday
    ("2024-01-01", 1, 1, "monday", 0, 1),
    ("2024-05-31", 2, 5, "friday", 0, 1),
    ("2024-06-01", 2, 6, "saturday", 1, 0),
    ("2024-06-02", 2, 0, "sunday", 1, 0),
    ("2024-06-19", 2, 3, "wednesday", 0, 1),
    ("2024-07-04", 3, 4, "thursday", 0, 1),
    ("2024-09-01", 3, 0, "sunday", 1, 1),
    ("2024-09-02", 3, 1, "monday", 0, 0),
    ("2024-11-11", 4, 1, "monday", 0, 1),
    ("2024-11-28", 4, 4, "thursday", 0, 1),
    ("2024-12-25", 4, 3, "wednesday", 0, 1),
]


def test_calendar_golden_rows(spark):
    spine = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, *_ in GOLDEN], "date_day date")
    dim = date_dimension(spine, dt.datetime(2024, 1, 1))
    got = {
        r.date_day.isoformat(): (r.quarter_of_yr, r.day_of_wk, r.day_name, r.weekend_flag, r.holiday_flag)
        for r in dim.collect()
    }
    for d, *want in GOLDEN:
        assert got[d] == tuple(want), d
    first = dim.where(F.col("date_day") == "2024-01-01").first()
    assert first.date_id == 20240101 and first.yr == 2024 and first.mth == 1 and first.wk_of_yr == 1


def test_calendar_range_totals(spark):
    dim = date_dimension(date_spine(spark), dt.datetime(2021, 1, 1))
    agg = dim.agg(F.count("*"), F.sum("weekend_flag"), F.sum("holiday_flag")).first()
    assert tuple(agg) == (1461, 417, 35)
    assert dim.where(F.col("date_day") == "2017-01-01").first().wk_of_yr == 52
    week_rules = {r.date_day.isoformat() for r in dim.where(
        (F.col("holiday_flag") == 1) & F.col("mth").isin(9, 11) & (F.dayofmonth("date_day") != 11)).collect()}
    assert week_rules == {"2017-09-03", "2018-09-02", "2019-09-01", "2017-11-30", "2018-11-29",
                          "2019-11-28", "2020-11-26"}
