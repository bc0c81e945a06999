"""Top-1 per key.

``keep_first`` keeps one row per key with ``row_number() = 1``. Catalyst turns
that filter into a WindowGroupLimit that already keeps one row per key inside
each map partition before the shuffle, so a hot key holding a large share of
the rows is cut down where it sits instead of landing whole in one task.

``split_repeated`` sets rows apart whose key occurs once. Where copies are few,
most rows need no comparison, and only short hashes of their keys are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 64-bit words of the filter that marks repeated keys. Every task holds the filter, so its size is fixed.
FILTER_WORDS = 1 << 20


def _with_hit(df: DataFrame, keys: Sequence[str], hashes: DataFrame) -> DataFrame:
    """Rows with ``__hit``: whether their key may be one of those whose 64-bit ``__hash`` is in ``hashes``.

    The hashes set bits of a broadcast filter; a row whose bit is not set has none of these keys.
    """
    word, bit = F.expr(f"pmod(shiftright(__hash, 6), {FILTER_WORDS})"), F.expr("CAST(__hash & 63 AS INT)")
    words = hashes.groupBy(word.alias("__word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(__hash & 63 AS INT))")).alias("__bits"))
    rows = df.withColumn("__hash", F.xxhash64(*keys)).withColumn("__word", word).join(F.broadcast(words), "__word", "left")
    return rows.select(*df.columns, F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False)).alias("__hit"))


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may occur more than once (all that do, and a few others), and the rest. NULLs are equal."""
    repeated = df.select(F.xxhash64(*keys).alias("__hash")).groupBy("__hash").count().where("count > 1")
    rows = _with_hit(df, keys, repeated)
    return rows.where("__hit").drop("__hit"), rows.where("NOT __hit").drop("__hit")


def sharing_keys(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key may occur in ``others`` (all that do, and a few more), found without a shuffle of ``df``. NULLs are equal."""
    return _with_hit(df, keys, others.select(F.xxhash64(*keys).alias("__hash"))).where("__hit").drop("__hit")


def keep_first_of_few_copies(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``keep_first`` for tables in which most keys occur once: only repeated ones are compared."""
    repeated, single = split_repeated(df, keys)
    return keep_first(repeated, keys, order).unionByName(single)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")

