"""Linking quotations in chats to the messages they quote.

Lines that start with ``>`` marks are quotations; the number of marks is their
depth. Each quoted line is normalised, hashed and joined to the latest earlier
message of the conversation that wrote it. A message answers the latest earlier
message whose lines it quotes at depth 1. Conversations are then rebuilt in the
order of replies, without the quotations.

Only joins and aggregates on (conversation, line) or (conversation, message)
are used, so one very long conversation is spread over many tasks. A line that
very many of its messages hold is searched in pieces of ``PIECE`` turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import join_hot
from starforge.session import materialize

PIECE = 1024
_MARKS = r"^[ \t]*(?:>[ \t]*)+"


def _normal(line: Column) -> Column:
    return F.lower(F.btrim(F.regexp_replace(line, r"\s+", " ")))


def quoted_lines(messages: DataFrame) -> DataFrame:
    """One row per line with text: conv_id, turn, place, depth (0: own words), line without marks, and its hash."""
    lines = messages.select("conv_id", "turn", F.posexplode(F.split("text", "\r?\n")).alias("place", "raw"))
    marks = F.regexp_extract("raw", _MARKS, 0)
    depth = F.char_length(marks) - F.char_length(F.translate(marks, ">", ""))
    lines = lines.select("conv_id", "turn", "place", depth.alias("depth"), F.regexp_replace("raw", _MARKS, "").alias("line"))
    return lines.withColumn("hash", F.xxhash64("conv_id", _normal(F.col("line")))).where(_normal(F.col("line")) != "")


def _latest_writers(lines: DataFrame) -> DataFrame:
    """(key, source_turn) for each line and turn that holds it: the latest earlier turn that wrote the line, if any."""
    written = F.max(F.when(F.col("depth") == 0, F.col("turn"))).alias("written")
    held = lines.groupBy("hash", "turn").agg(written).withColumn("piece", F.floor(F.col("turn") / PIECE))
    held = materialize(held.withColumn("part", F.xxhash64("hash", "piece")), "line-turns")
    before = lambda by, order: Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    pieces = held.groupBy("hash", "piece", "part").agg(F.max("written").alias("last"))
    pieces = pieces.select("part", F.max("last").over(before("hash", "piece")).alias("carried"))
    held = held.withColumn("latest", F.max("written").over(before("part", "turn")))
    found = join_hot(held, pieces, "part").withColumn("source_turn", F.coalesce("latest", "carried"))
    return found.where("source_turn is not null").select(F.xxhash64("hash", "turn").alias("key"), "source_turn")


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per quoted line that some earlier message wrote: conv_id, turn, place, depth, source_turn."""
    lines = quoted_lines(messages)
    quoted = lines.where("depth > 0").withColumn("key", F.xxhash64("hash", "turn"))
    return join_hot(quoted, _latest_writers(lines), "key", "inner").drop("key", "hash", "line")


def reply_order(messages: DataFrame) -> DataFrame:
    """Conversations without quotations, in the order of replies.

    ``messages`` has (conv_id, turn, role, text). Returns per message: conv_id,
    turn, role, reply_to (the turn it answers, null if it quotes nothing known),
    thread (turn that the chain of replies starts from), depth (replies from
    there) and text without quoted lines. Sorted by conv_id, thread, depth and
    turn, a reply comes after what it answers. Null texts stay null; rows that
    repeat a (conv_id, turn) share their place.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    links = link_quotations(messages).where("depth = 1").groupBy("conv_id", "turn").agg(F.max("source_turn").alias("reply_to"))
    links = materialize(links.withColumn("key", F.xxhash64("conv_id", "turn")), "replies")
    # Follow the replies upwards, doubling the distance covered in each round.
    paths = links.select("key", "conv_id", F.col("reply_to").alias("top"), F.lit(1).alias("steps"))
    while True:
        above = paths.select(F.col("key").alias("up"), F.col("top").alias("next"), F.col("steps").alias("more"))
        paths = join_hot(paths.withColumn("up", F.xxhash64("conv_id", "top")), above, "up")
        steps = (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
        paths = materialize(paths.select("key", "conv_id", F.coalesce("next", "top").alias("top"), steps, F.isnotnull("next").alias("moved")), "replies")
        if not paths.agg(F.max("moved")).first()[0]:
            break
    placed = links.select("key", "reply_to").join(paths.select("key", F.col("top").alias("thread"), "steps"), "key")
    own = F.filter(F.split("text", "\r?\n"), lambda x: ~x.rlike(_MARKS))
    text = F.when(F.col("text").rlike("(?m)" + _MARKS), F.btrim(F.array_join(own, "\n"), F.lit("\r\n"))).otherwise(F.col("text"))
    keyed = messages.withColumn("text", text).withColumn("key", F.xxhash64("conv_id", "turn"))
    return join_hot(keyed, placed, "key").select(
        "conv_id", "turn", "role", "reply_to",
        F.coalesce("thread", "turn").alias("thread"), F.coalesce("steps", F.lit(0)).cast("long").alias("depth"), "text",
    )
