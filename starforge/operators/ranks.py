"""Scores by rank over a table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize


def values_at(df: DataFrame, column: str, places: Sequence[int]) -> list:
    """The values at the given places (from 1) when the rows are sorted by ``column``.

    Rows are dealt out by range, so no task sorts them all; only the number of
    rows of each range and the values asked for reach the driver.
    """
    sorted_parts = df.select(column).repartitionByRange(column).withColumn("part", F.spark_partition_id())
    dealt = materialize(sorted_parts, "by-range")
    ranges = dealt.groupBy("part").agg(F.count("*").alias("n"), F.min(column).alias("least")).orderBy("least").collect()
    found, before = {}, 0
    for part, n, _ in ranges:
        wanted = [p - before for p in places if before < p <= before + n]
        if wanted:
            at = F.row_number().over(Window.partitionBy("part").orderBy(column)).alias("at")
            rows = dealt.where(F.col("part") == part).select(column, at).where(F.col("at").isin(wanted)).collect()
            found |= {before + place: value for value, place in rows}
        before += n
    return [found[p] for p in places]


def rank_scores(df: DataFrame, columns: Sequence[str], grades: int = 5) -> list[Column]:
    """A score from 1 to ``grades`` for each column: 1 + the whole part of ``grades`` times the share of rows with a smaller value.

    Equal values score alike. Columns hold no NULLs. A value scores more than g
    if at least g/grades of all rows are smaller, so it is compared with one value for each g.
    """
    n = df.count()
    scores = []
    for column in columns:
        places = [-(-n * g // grades) for g in range(1, grades)] if n else []
        bounds = values_at(df, column, sorted(set(places)))
        by_place = dict(zip(sorted(set(places)), bounds))
        score = F.lit(1)
        for place in places:
            score = score + (F.col(column) > F.lit(by_place[place])).cast("int")
        scores.append(score)
    return scores
