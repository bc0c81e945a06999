"""Calendar attributes and the date dimension.

Day-of-week numbering runs from Sunday = 0 to Saturday = 6. Week numbers are ISO
weeks. The holiday flag follows a rule list: fixed month/day dates plus two
week-based rules, which approximate Labor Day and Thanksgiving the way the
published calendar does (a Sunday or Monday in September's ISO week 35, and a
Thursday in November's ISO week 48).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.keys import date_key

# Default calendar range: 2017-01-01 up to, not including, 2021-01-01 (1,461 days).
DEFAULT_START = dt.date(2017, 1, 1)
DEFAULT_END = dt.date(2021, 1, 1)

# Fixed holidays as (month, day): New Year, Jan 18, May 31, Juneteenth,
# Independence Day, Veterans Day, Christmas.
FIXED_HOLIDAYS = [(1, 1), (1, 18), (5, 31), (6, 19), (7, 4), (11, 11), (12, 25)]
# Week-based holidays as (month, ISO week, days of week with Sunday = 0).
WEEK_HOLIDAYS = [(9, 35, (0, 1)), (11, 48, (4,))]

# Lower-case day names, Sunday first.
DAY_NAMES = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


def day_of_week(col: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(col) - 1).cast("int")


def day_name(col: Column) -> Column:
    """Lower-case English day name; a NULL date falls to 'saturday'."""
    dow = day_of_week(col)
    expr = F.when(dow == 0, DAY_NAMES[0])
    for i, name in enumerate(DAY_NAMES[1:6], start=1):
        expr = expr.when(dow == i, name)
    return expr.otherwise(DAY_NAMES[6])


def weekend_flag(col: Column) -> Column:
    return F.when(day_of_week(col).isin(0, 6), 1).otherwise(0).cast("int")


def holiday_flag(col: Column, fixed=FIXED_HOLIDAYS, week_rules=WEEK_HOLIDAYS) -> Column:
    """1 when the date matches any holiday rule, else 0."""
    m, d, wk, dow = F.month(col), F.dayofmonth(col), F.weekofyear(col), day_of_week(col)
    cond = F.lit(False)
    for month, day in fixed:
        cond = cond | ((m == month) & (d == day))
    for month, week, days in week_rules:
        cond = cond | ((m == month) & (wk == week) & dow.isin(*days))
    return F.when(cond, 1).otherwise(0).cast("int")


def date_spine(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """One ``date_day`` per day from ``start`` up to but excluding ``end``.

    Generated from ``range`` so the rows are produced in parallel by executors.
    """
    days = (end - start).days
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def date_dimension(spine: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Calendar attributes of each ``date_day``; ``refreshed_at`` is the build time."""
    d = F.col("date_day")
    return spine.select(
        date_key(d).alias("date_id"),
        d.alias("date_day"),
        F.year(d).alias("yr"),
        F.quarter(d).alias("quarter_of_yr"),
        F.month(d).alias("mth"),
        F.weekofyear(d).alias("wk_of_yr"),
        day_of_week(d).alias("day_of_wk"),
        day_name(d).alias("day_name"),
        weekend_flag(d).alias("weekend_flag"),
        holiday_flag(d).alias("holiday_flag"),
        F.lit(run_ts).cast("timestamp_ntz").alias("refreshed_at"),
    )
