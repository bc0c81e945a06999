"""What the text operators share: the word rule, tables and joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space (space, tab, line feed to carriage return).
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def split_words(text: Column) -> Column:
    """The words of a text as an array; empty for a text without any."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.split(bare, WORD_GAP)).otherwise(F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """Number of words; 0 for null and blank texts."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.size(F.split(bare, WORD_GAP))).otherwise(0).cast("long")


def join_hot(left: DataFrame, right: DataFrame, key: str, how: str = "left", also: Sequence[str] = ()) -> DataFrame:
    """Join on an integer column of which one value may hold a large share of ``left``, and on the columns ``also``.

    Adaptive execution splits a hot partition only if both inputs of the join
    were just exchanged. ``right`` is often an aggregate that is partitioned by
    the key already, so a second column derived from the key forces the exchange.
    """
    part = F.pmod(F.col(key), F.lit(8191)).alias("_part")
    return left.select("*", part).join(right.select("*", part), [key, "_part", *also], how).drop("_part")
