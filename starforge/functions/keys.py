"""Hash surrogate keys and integer date keys.

A surrogate key is the lower-case hex MD5 of the values' text joined by '-'.
NULL is written as a fixed placeholder so that (a, NULL) and (a) differ.
Integers are written in plain digits, dates as yyyy-MM-dd and timestamps as
yyyy-MM-dd HH:mm:ss.SSS. The key names attribute values, not row versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder hashed in place of a NULL value.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def key_text(col: Column, dtype: T.DataType) -> Column:
    """Text form of one value for hashing."""
    if isinstance(dtype, T.TimestampNTZType):  # formatting would pass through the session's time zone
        parts = F.split(col.cast("string"), r"\.")
        return F.concat(parts[0], F.lit("."), F.rpad(F.substring(F.coalesce(F.get(parts, F.lit(1)), F.lit("")), 1, 3), 3, "0"))
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def surrogate_key_of(pairs: list[tuple[Column, T.DataType]]) -> Column:
    """MD5 key over (column, type) pairs."""
    parts = [F.coalesce(key_text(c, t), F.lit(NULL_TOKEN)) for c, t in pairs]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def surrogate_key(df: DataFrame, *names: str) -> Column:
    """MD5 key over columns of ``df``, typed from its schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return surrogate_key_of([(F.col(n), types[n]) for n in names])


def date_key(col: Column) -> Column:
    """yyyymmdd as an integer; NULL for NULL."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")
