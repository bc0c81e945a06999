"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest one and then
does the same for the smaller neighbours, until the links form stars. Links and
labels stay in tables; the driver sees one count and one checksum per round.
Every round is written to the shared work folder, so a lost executor costs no
more than the round in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import join_hot
from starforge.session import materialize


def _hang(pairs: DataFrame) -> DataFrame:
    """Add to each pair (a, b) the smallest of a and all its partners."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return join_hot(pairs, least, "a", "inner")


def components(links: DataFrame) -> DataFrame:
    """``links`` has two bigint columns a and b. Returns (node, component).

    The component is the smallest node reachable. Nodes without a link to
    another node are not returned; loops, nulls and repeated links are ignored.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = materialize(stars, "links"), None
    while True:
        count, check = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not count or (count, check) == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = count, check
        both = stars.union(stars.select("b", "a"))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _hang(large)
        small = small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select("b", "m")).distinct()
        stars = materialize(small, "links")
