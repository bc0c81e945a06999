"""Repairs against an exhaustive search over edits. All chats here are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

from starforge.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, extra string"
VALID = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Cost, edits and repaired messages of rows (role, text, fault), from a search over whole edit strings."""
    heap, best = [(0, "", 0, "", ())], None
    seen = set()
    while heap:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if best and cost > best[0]:
            break
        if (at, roles[-2:], len(roles), edits) in seen:
            continue
        seen.add((at, roles[-2:], len(roles), edits))
        if at == len(rows) and VALID.fullmatch(roles):
            best = min(best, (cost, edits, out)) if best else (cost, edits, out)
        if not any(VALID.fullmatch(roles + more) for more in ("", "a", "ua")):
            continue
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles, out))
            if fault in ("", "truncated"):
                more = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, roles + (role[:1] or "?"), out + ((role, text),)))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, roles + new[0], out + ((new, text),)))
        if edits[-2:] != "II":
            for new in ("user", "assistant"):
                heapq.heappush(heap, (cost + 5, edits + "I", at, roles + new[0], out + ((new, ""),)))
    return best


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, faults, marked = set(), {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}, []
    for _, role, text in rows:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        marked.append((role, text, fault))
    cost, edits, out = cheapest(marked)
    turns = {t for t, *_ in rows if t is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(marked))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults["blank"], faults["duplicate"], faults["truncated"],
            illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def chats(count):
    dice, rows = random.Random(7), []
    for conv in range(count):
        for turn in range(dice.randrange(0, 7)):
            role = dice.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = dice.choice(["Yes.", "No!", "And then", "", None, " \n", f"Fine {turn}.", f"Why {turn}? ", "ça va?"])
            rows += [(conv, dice.choice([turn, turn, turn, turn + 3, None]), role, text, "x")] * dice.choice([1, 1, 1, 2])
    return rows


def test_equals_exhaustive_search(spark):
    rows = chats(250)
    named = spark.createDataFrame([(i,) for i in range(-1, 250)] * 2, "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in cr.repair_report(spark.createDataFrame(rows, SCHEMA), named).collect()}
    assert len(got) == 251
    for conv in got:
        assert got[conv] == expected([r[1:4] for r in rows if r[0] == conv]), conv


def test_spilled_conversations_over_many_batches(spark, monkeypatch):
    """One long chat, cut into small batches and held in files, gives the same as in memory."""
    dice = random.Random(3)
    rows = [(5, t, dice.choice(["user", "assistant"]), f"Turn {t}{dice.choice(['.', ''])}", "") for t in range(3000)]
    messages = spark.createDataFrame(rows, SCHEMA)
    want = cr.repair_report(messages).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    steps = cr.Steps()
    monkeypatch.setattr(cr, "_IN_MEMORY", 100)
    chat = cr.Conversation(steps)
    for _, turn, role, text, _ in rows:
        chat.add(turn, role, text, cr.SOUND if text[-1] == "." else cr.TRUNCATED)
    edits = chat.edits()
    try:
        assert cr.repair_report(messages).collect() == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (edits, chat.cost) == (want[0].audit, want[0].cost)
    assert VALID.fullmatch("".join(role[0] for role, _ in chat.repaired(edits)))


def test_messages_and_empty_table(spark):
    chat = [(1, 0, "assistant", "Hello.", ""), (1, 1, "assistant", "Well?", ""), (None, 0, "user", "Hi.", "")]
    got = cr.repaired_messages(spark.createDataFrame(chat, SCHEMA)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in got] == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Well?")]
    assert cr.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
