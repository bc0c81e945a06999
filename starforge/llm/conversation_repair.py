"""Repairing chats: the cheapest edits that give each conversation a valid order of roles.

A valid conversation is empty, or an optional system message followed by pairs
of a user and an assistant message. Messages are dealt to tasks by conversation
and sorted by turn, and each task streams through them once. What dynamic
programming must know of a conversation fits into a small state: for each place
in the role pattern, how much more it costs than the cheapest one, and how its
edits compare as text. There are few such states, so each step is looked up
after its first time, and one step number per message leads back to its edits.
Step numbers and texts of a conversation stay in memory up to a limit and go to
an unnamed file of the task beyond it, so one conversation may be of any length.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# Places in the role pattern: nothing yet, after the system message, after a user message, after a pair.
_START, _SYSTEM, _USER, _PAIR = range(4)
_FOLLOWS = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_PAIR, "u"): _USER, (_USER, "a"): _PAIR}
_WANTED = {_START: "user", _SYSTEM: "user", _PAIR: "user", _USER: "assistant"}
_COMPLETE = (_START, _PAIR)
#: A place this much dearer than another can never lead to a cheaper whole: two insertions and a deletion reach as far.
_HOPELESS = 2 * COST[INSERT] + COST[DELETE]
_IN_MEMORY = 4 << 20
_LEGAL = {"su", "ua", "au"}

State = tuple[tuple[int, int, int], ...]  # (place, extra cost, rank of its edits among the places)


def _insertions(place: int) -> Iterator[tuple[str, int]]:
    """Up to two inserted messages, and the place they lead to."""
    yield "", place
    for n in (1, 2):
        place = _FOLLOWS[place, _WANTED[place][0]]
        yield INSERT * n, place


class Steps:
    """Steps of the dynamic program, each worked out once: by state, role initial and fault."""

    def __init__(self) -> None:
        self.known: dict[tuple[State, str, int], tuple[int, State, int]] = {}
        self.back: list[dict[int, tuple[int, str]]] = []

    def take(self, state: State, initial: str, fault: int) -> tuple[int, State, int]:
        """Number of the step, the state after it, and what the cheapest place has cost."""
        key = state, initial if initial in "sua" else "", fault
        if key not in self.known:
            self.known[key] = self._work_out(*key)
        return self.known[key]

    def _work_out(self, state: State, initial: str, fault: int) -> tuple[int, State, int]:
        best: dict[int, tuple[int, int, str, int]] = {}

        def offer(place: int, *offered) -> None:
            if place not in best or offered < best[place]:
                best[place] = offered

        stays = TRUNCATED_COST if fault == TRUNCATED else 0
        for origin, extra, rank in state:
            for inserted, place in _insertions(origin):
                cost = extra + COST[INSERT] * len(inserted)
                offer(place, cost + COST[DELETE], rank, inserted + DELETE, origin)
                if fault in (BLANK, DUPLICATE):
                    continue
                if (place, initial) in _FOLLOWS:
                    offer(_FOLLOWS[place, initial], cost + COST[KEEP] + stays, rank, inserted + KEEP, origin)
                wanted = _WANTED[place][0]
                if wanted != initial:
                    offer(_FOLLOWS[place, wanted], cost + COST[REROLE] + stays, rank, inserted + REROLE, origin)
        least = min(b[0] for b in best.values())
        kept = {place: b for place, b in best.items() if b[0] - least <= _HOPELESS}
        # Edits up to a message end with that message's own letter, so no two places' edits begin one another.
        ranks = {place: i for i, place in enumerate(sorted(kept, key=lambda p: kept[p][1:3]))}
        self.back.append({place: (b[3], b[2]) for place, b in kept.items()})
        return len(self.back) - 1, tuple((p, b[0] - least, ranks[p]) for p, b in sorted(kept.items())), least

    def finish(self, state: State) -> tuple[int, str, int]:
        """The place that the cheapest whole repair ends at, the insertions after it, and their cost."""
        ends = []
        for place, extra, rank in state:
            for inserted, end in _insertions(place):
                if end in _COMPLETE:
                    ends.append((extra + COST[INSERT] * len(inserted), rank, inserted, place))
        cost, _, inserted, place = min(ends)
        return place, inserted, cost


class Conversation:
    """One conversation as it streams by, message by message in order of turn."""

    def __init__(self, steps: Steps) -> None:
        self.steps, self.state = steps, ((_START, 0, 0),)
        self.faults, self.illegal, self.cost, self.messages = [0, 0, 0, 0], 0, 0, 0
        self.first = self.last = None
        self.turns, self.before = 0, ""
        self.path, self.texts = (tempfile.SpooledTemporaryFile(_IN_MEMORY) for _ in range(2))

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        number, self.state, cost = self.steps.take(self.state, role[:1], fault)
        self.path.write(struct.pack("<I", number))
        for part in (role, text) if fault not in (BLANK, DUPLICATE) else ("", ""):  # those are never kept
            part = part.encode()
            self.texts.write(struct.pack("<I", len(part)) + part)
        self.cost += cost
        self.faults[fault] += 1
        self.illegal += self.messages > 0 and self.before + role[:1] not in _LEGAL
        self.before, self.messages = role[:1], self.messages + 1
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn

    def edits(self) -> str:
        """Initials of the cheapest edits in order; of equally cheap ones the least in ASCII order."""
        place, inserted, cost = self.steps.finish(self.state)
        self.cost += cost
        back, end, block = [inserted], self.path.tell(), 1 << 18
        while end:
            start = max(end - block, 0)
            self.path.seek(start)
            for (number,) in reversed(list(struct.iter_unpack("<I", self.path.read(end - start)))):
                place, letters = self.steps.back[number][place]
                back.append(letters)
            end = start
        return "".join(reversed(back))

    def repaired(self, edits: str) -> Iterator[tuple[str, str]]:
        """Role and text of each message after the edits."""
        self.texts.seek(0)
        read = lambda: self.texts.read(struct.unpack("<I", self.texts.read(4))[0]).decode()
        place = _START
        for edit in edits:
            role, text = ("", "") if edit == INSERT else (read(), read())
            if edit == DELETE:
                continue
            role = role if edit == KEEP else _WANTED[place]
            place = _FOLLOWS[place, role[0]]
            yield role, text

    def gaps(self) -> int:
        """Turn numbers missing between the first and the last one."""
        return 0 if self.first is None else self.last - self.first + 1 - self.turns

    def close(self) -> None:
        self.path.close()
        self.texts.close()


Report = Callable[[Conversation, str], Iterator[tuple]]


def _stream(report: Report, columns: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Stream sorted messages through one conversation after another, across batches; ``report`` gives each one's rows."""
    def close(chat: Conversation, name: str | None) -> list[tuple]:
        rows = [(name, *row) for row in report(chat, chat.edits())]
        chat.close()
        return rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, chat, name = Steps(), None, None
        for batch in batches:
            out = []
            for key, turn, role, text, fault in zip(*(batch[c].tolist() for c in ("conv", "turn", "role", "text", "fault"))):
                if chat is None or key != name:
                    if chat is not None:
                        out += close(chat, name)
                    chat, name = Conversation(steps), key
                if fault >= 0:
                    chat.add(None if turn is None else int(turn), role, text, fault)
            yield pd.DataFrame(out, columns=columns)
        if chat is not None:
            yield pd.DataFrame(close(chat, name), columns=columns)

    return run


def _sorted_messages(messages: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Messages with their first fault, dealt by conversation and sorted by turn.

    Repeats are told by a window over equal messages, so no task remembers all it
    has seen. ``conversations`` adds a row without message for each of its ids.
    """
    rows = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    bare = F.btrim("text", F.lit(WHITE_SPACE))
    fault = F.when(bare == "", BLANK).when(F.col("repeat"), DUPLICATE).when(
        ~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    rows = rows.withColumn("repeat", earlier).withColumn("fault", fault).drop("repeat")
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("fault", F.lit(-1)), allowMissingColumns=True)
    # Ids and turns travel as text, which keeps nulls and large numbers as they are.
    rows = rows.select(F.col("conv_id").cast("string").alias("conv"), "turn", "role", "text", "fault")
    order = ["conv", F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), "text", "fault"]
    return rows.repartition("conv").sortWithinPartitions(*order).withColumn("turn", F.col("turn").cast("string"))


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The messages of each conversation after the cheapest edits: conv_id, position from 0, role and text."""
    key = messages.schema["conv_id"].dataType
    rows = _sorted_messages(messages, None).mapInPandas(
        _stream(lambda chat, edits: ((i, *m) for i, m in enumerate(chat.repaired(edits))), ["conv", "position", "role", "text"]),
        "conv string, position long, role string, text string",
    )
    return rows.select(F.col("conv").cast(key).alias("conv_id"), "position", "role", "text")


def _findings(chat: Conversation, edits: str) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for i, (role, text) in enumerate(chat.repaired(edits)):
        digest.update((("\n" if i else "") + f"{role}:{text}").encode())
    counts = [chat.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)]
    yield chat.gaps(), *counts, chat.illegal, chat.cost, edits, digest.hexdigest()


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong with it and how it is repaired.

    ``messages`` has conv_id, turn, role and text; other columns are not read.
    Null roles and texts count as empty, and a null turn comes first. Messages of
    one turn go by role and text. Each message has at most one fault: blank, a
    repeat of an earlier one, or truncated (it does not end with ``.``, ``!`` or
    ``?``). Blank and repeated ones are deleted; a truncated one that stays costs
    extra. Keeping a message is free; giving it another role, deleting it and
    inserting an empty one cost 1, 2 and 5.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other, both before the repair. ``audit`` holds the initials of
    the edits, ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    A conversation that only ``conversations`` names has zeros and no edits.
    """
    key = messages.schema["conv_id"].dataType
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ["conv", *counts, "audit", "repaired_sha256"]
    schema = "conv string, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string"
    rows = _sorted_messages(messages, conversations).mapInPandas(_stream(_findings, columns), schema)
    return rows.select(F.col("conv").cast(key).alias("conv_id"), *columns[1:])
