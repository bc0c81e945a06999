"""Mixing sources to target weights by a low-discrepancy schedule.

Every source gets a target number of words: its share by weight of a budget of
150% of all words, at most twice what it has, the excess going to the others by
weight. Each source's documents form one shuffled stream of words, cut into
blocks of equal length. A schedule of slots maps the points i * golden ratio
(mod 1) through the cumulative targets, which names a source for each slot; the
r-th slot of a source takes its r-th block, starting over after the last. Any
stretch of the schedule therefore holds the sources close to their weights. A
source's last slot takes as much of its block as the target still asks for, and
a source that the points have met too rarely gets its last slots at the end.

Running totals over a source are taken in two steps, within pieces of bounded
size and over the few totals of the pieces, so a source with most of the rows
is spread over many tasks. Everything is built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import count_words, join_hot, split_words, table
from starforge.session import materialize

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
#: Hash pieces of a source's stream, and consecutive slots whose ranks are counted together.
STREAM_PIECES = 1024
SLOTS_TOGETHER = 1 << 14
#: Cells in which the points of the schedule meet the ranges of the sources.
GRID_CELLS = 4096
_GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``sizes`` has (source, source_size), one row per source. Adds weight, target and ``up_to``.

    Sources take the weights in turn, in code point order with null last. With
    the sources sorted by how soon they reach their limit, the limits that bind
    are a prefix, found from running sums: the level of the others rises up to
    the end of that prefix and falls from there. ``up_to`` is the running sum of
    targets. One row per source: the sorts here see no documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    limit = sizes.select(
        "*",
        turn[(F.row_number().over(by_name) - 1) % len(weights)].alias("weight"),
        (F.lit(float(MAX_REPEATS)) * F.col("source_size")).alias("cap"),
    )
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.lit(budget) * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    leveled = limit.withColumn("level", level).withColumn(
        "free_level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("free_level") * F.col("weight"), F.col("cap")))
    shared = leveled.select("source", "source_size", "weight", target.alias("target"))
    return shared.withColumn("up_to", F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, 0)))


def _streams(sized: DataFrame) -> DataFrame:
    """Adds ``first``: how many words of the source's shuffled stream come before the document."""
    piece = F.pmod("row_key", F.lit(STREAM_PIECES)).alias("piece")
    placed = sized.select("*", piece)
    within = Window.partitionBy("source_no", "piece").orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source_no", "piece").agg(F.sum("size").alias("words"))
    offsets = offsets.select("source_no", "piece", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    ranked = placed.withColumn("first", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return ranked.join(offsets, ["source_no", "piece"]).withColumn("first", F.col("first") + F.col("before")).drop("before", "piece")


def schedule(sources: DataFrame, total: float, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: (slot, source_no, rank), ranks counting from 0 within a source.

    ``sources`` has (source_no, target, up_to), with up_to the running sum of
    targets and ``total`` their sum. Points and the ranges of the sources meet
    in cells of a grid over the total, so no slot is held against all sources.
    """
    slots = sources.sparkSession.range(math.ceil(total / block_words)).withColumnRenamed("id", "slot")
    turn = (F.col("slot") + 0.5) * F.lit(_GOLDEN)
    cell = lambda point: F.floor(point / F.lit(total / GRID_CELLS))
    slots = slots.withColumn("point", (turn - F.floor(turn)) * F.lit(total)).withColumn("cell", cell(F.col("point")))
    start = F.col("up_to") - F.col("target")
    ranges = sources.where("target > 0").select(
        "source_no", "up_to", start.alias("start"), F.explode(F.sequence(cell(start), cell(F.col("up_to")))).alias("cell")
    )
    named = slots.join(ranges, "cell").where("point >= start and point < up_to")
    named = named.select("slot", "source_no", F.floor(F.col("slot") / SLOTS_TOGETHER).alias("part"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = named.groupBy("source_no", "part").agg(F.count("*").alias("n"))
    counts = counts.select("source_no", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot")) - 1
    return named.withColumn("rank", rank).join(counts, ["source_no", "part"]).select(
        "slot", "source_no", (F.col("rank") + F.col("before")).alias("rank")
    )


def _prepare(docs: DataFrame, weights: Sequence[float], budget: float) -> tuple[DataFrame, DataFrame, float]:
    """Sized documents with the figures of their source, the sources, and the words of the whole mix."""
    size, key = count_words(F.col("text")).alias("size"), _row_key().alias("row_key")
    sized = materialize(docs.select("doc_id", "source", size, key), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget)
    numbered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no")
    sources = materialize(sources.select("*", numbered), "sources")
    total = sources.agg(F.max("up_to")).first()[0] or 0.0
    named = sources.select("source_no", "source_size", "target", F.col("source").alias("_source"))
    return sized.join(named, sized["source"].eqNullSafe(named["_source"])).drop("_source"), sources, total


def _row_key() -> Column:
    return F.xxhash64(F.lit(0), "doc_id", "text")


def _taken_blocks(sized: DataFrame, sources: DataFrame, total: float, block_words: int) -> DataFrame:
    """One row per document with words, block it stands in, and slot that takes the block.

    ``n_words`` counts the document's words in the block, ``round`` how often the
    source started over before the slot. Both slot and round are null where no
    slot takes the block.
    """
    placed = _streams(sized.where("size > 0"))
    block = lambda at: F.floor(at / block_words)
    end = F.col("first") + F.col("size")
    pieces = placed.withColumn("block", F.explode(F.sequence(block(F.col("first")), block(end - 1))))
    # The target is some whole rounds through the source's stream and the first words, ``rest``, of one more.
    wanted = F.round("target").cast("long")
    blocks = sources.where("source_size > 0").select(
        "source_no", F.ceil(F.col("source_size") / block_words).alias("n_blocks"),
        F.floor(wanted / F.col("source_size")).alias("rounds"), (wanted % F.col("source_size")).alias("rest"),
    ).withColumn("n_slots", F.col("rounds") * F.col("n_blocks") + F.ceil(F.col("rest") / block_words))
    slots = schedule(sources, total, block_words)
    met = blocks.join(slots.groupBy("source_no").agg(F.count("*").alias("met")), "source_no", "left").withColumn("met", F.coalesce("met", F.lit(0)))
    late = met.where("met < n_slots").select("source_no", F.explode(F.sequence(F.col("met"), F.col("n_slots") - 1)).alias("rank"))
    late = late.select((F.lit(math.ceil(total / block_words)) + F.col("rank")).alias("slot"), "source_no", "rank")
    slots = slots.unionByName(late).join(blocks, "source_no").where("rank < n_slots").select(
        "slot", "source_no", "rounds", "rest", (F.col("rank") % F.col("n_blocks")).alias("block"), F.floor(F.col("rank") / F.col("n_blocks")).alias("round")
    )
    met = pieces.join(slots, ["source_no", "block"], "left")
    stop = F.least(end, (F.col("block") + 1) * block_words, F.when(F.col("round") == F.col("rounds"), F.col("rest")))
    return met.withColumn("n_words", F.greatest(stop - F.greatest("first", F.col("block") * block_words), F.lit(0)))


def mix_amounts(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns one row per row of ``docs``: doc_id, size, source_size, target and
    taken. A null text has size 0. Repeated rows are counted each by itself.
    """
    sized, sources, total = _prepare(docs, weights, budget)
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("n_words")).otherwise(0)).alias("taken")
    columns = ["doc_id", "size", "source_size", "target"]
    rows = _taken_blocks(sized, sources, total, block_words).groupBy(*columns, "row_key", "first").agg(taken)
    return rows.select(*columns, "taken").union(sized.where("size = 0").select(*columns, F.lit(0).cast("long")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time it takes a document.

    Of a document that a round takes in part, the row has the first words,
    joined by single spaces. Documents without words are left out.
    """
    sized, sources, total = _prepare(docs, weights, budget)
    blocks = _taken_blocks(sized, sources, total, block_words).where("slot is not null and n_words > 0")
    taken = blocks.groupBy("row_key", "first", "size", "round").agg(F.sum("n_words").alias("_taken"))
    taken = taken.select(F.col("row_key").alias("_key"), F.col("size").alias("_size"), "_taken")
    texts = docs.withColumn("_key", _row_key()).dropDuplicates(["_key"])
    cut = F.array_join(F.slice(split_words(F.col("text")), 1, F.col("_taken").cast("int")), " ")
    mixed = join_hot(taken, texts, "_key", "inner").withColumn("text", F.when(F.col("_taken") < F.col("_size"), cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast("long"))
    return mixed.select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every row of the documents table."""
    return mix_amounts(table(spark, folder, "documents"))
