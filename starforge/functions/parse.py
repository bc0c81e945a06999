"""Lenient parsing of raw text into typed values.

Raw feeds deliver every value as text. Staging turns text into integers, dates
and decimals; a value that does not parse becomes NULL instead of failing the
load, and the quarantine report lists such values. Surrounding white space is
ignored. Integers accept an optional sign and fraction and round half away from
zero; dates accept yyyy-MM-dd and M/d/yyyy and must be real calendar dates;
decimals round half away from zero to their scale and are NULL when out of
range. Everything is a built-in expression, so parsing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Shapes accepted as numbers and as the two delivered date formats (\z: the very end of the text).
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _plain_number(text: Column) -> Column:
    """The trimmed text when it is a plain signed number, else NULL."""
    t = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(t.rlike(NUMBER_PATTERN), t)


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """decimal(precision, scale), rounded half away from zero; NULL if invalid."""
    wide = _plain_number(text).try_cast("decimal(38,18)")
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def parse_integer(text: Column) -> Column:
    """bigint, with a fraction rounded half away from zero ('2.0' is 2)."""
    wide = _plain_number(text).try_cast("decimal(38,18)")
    return F.round(wide, 0).try_cast("bigint")


def parse_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd or M/d/yyyy, else NULL."""
    t = F.btrim(text, F.lit(WHITE_SPACE))
    iso = F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    us = F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
    return F.coalesce(iso, us)

# Integer text: digits with an optional sign and an all-zero fraction ('17.0').
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"


def integer_or_null(text: Column) -> Column:
    """Text read as an integer key: NULL unless it is a whole number."""
    t = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(t.rlike(INTEGER_PATTERN), t).try_cast("decimal(38,18)").try_cast("bigint")
