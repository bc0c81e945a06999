"""Periodic runs: stretches of a text in which a phrase is repeated over and over.

A run is a maximal stretch of words with smallest period p that is at least two
periods long. Every run holds a Lyndon root, a longest Lyndon word at some
position under the order of the words or under its reverse. The first phase of a
grouping suffix sorter gives these words for all positions: groups of suffixes
that share a prefix are taken from the greatest down, and each lengthens the
prefix of the nearest smaller suffix before each of its members. Roots are then
extended to both sides by comparing the words themselves.

Both tasks and memory are bounded by portions of documents, and by the longest
single text. Texts are searched only where a six-word phrase recurs within the
text: every run of 12 words or more consists of such phrases.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
_PHRASE = LEAST_WORDS // 2  # a run of n words with period p repeats n - p words in a row, at least this many
_PORTION = 4 << 20

RUNS = "array<struct<start:int,length:int,period:int>>"


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position.

    ``codes`` holds texts of positive numbers, each with a 0 before it.
    """
    by_code = np.argsort(codes, kind="stable")
    sorted_codes = codes[by_code]
    first = np.searchsorted(sorted_codes, sorted_codes)
    group_of = np.empty(len(codes), np.int64)
    group_of[by_code] = first
    place_of = np.empty(len(codes), np.int64)
    place_of[by_code] = np.arange(len(codes))
    suffixes, place, group = by_code.tolist(), place_of.tolist(), group_of.tolist()
    size = np.bincount(first, minlength=len(codes)).tolist()
    length, before = [1] * len(codes), [0] * len(codes)
    end, bottom = len(codes), size[0]
    while end > bottom:  # the lowest group holds the zeros
        start = group[suffixes[end - 1]]
        members = suffixes[start:end]
        if len(members) > 1:
            members.sort()
        end, own = start, length[members[0]]
        followers: dict[int, int] = {}
        for member in members:
            at = member - 1
            while group[at] > start:
                at = before[at]
            if group[at] == start:
                at = before[at]
            before[member] = at
            if group[at]:
                followers[at] = followers.get(at, 0) + 1
        if not followers:
            continue
        # More copies of the prefix make a greater suffix: those go to the top of their group first.
        for copies in sorted(set(followers.values()), reverse=True):
            moved = [at for at, n in followers.items() if n == copies]
            for at in moved:
                old = group[at]
                size[old] -= 1
                last, here = old + size[old], place[at]
                other = suffixes[last]
                suffixes[here], place[other] = other, here
                suffixes[last], place[at] = at, last
            new = [group[at] + size[group[at]] for at in moved]
            for at, top in zip(moved, new):
                group[at] = top
                size[top] += 1
                length[at] += copies * own
    return np.array(length, np.int64)


def _matches(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words in a row from ``at`` (backwards if ``step`` is -1) equal the word one period later."""
    count, block = 0, 64
    while True:
        if step > 0:
            one, two = codes[at + count : at + count + block], codes[at + count + period : at + count + period + block]
            one = one[: len(two)]
        else:
            top = at - count + 1
            low = max(top - block, 0)
            one, two = codes[low:top][::-1], codes[low + period : top + period][::-1]
        differs = np.flatnonzero(one != two)
        if len(differs) or not len(one):
            return count + (int(differs[0]) if len(differs) else 0)
        count, block = count + len(one), block * 2


def runs_of(codes: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Runs of at least ``least`` words as (start, length, period), in no order.

    ``codes`` holds texts of positive numbers, each with a 0 before it and one at the end.
    """
    apart = codes.copy()
    bounds = np.flatnonzero(codes == 0)
    apart[bounds] = -1 - np.arange(len(bounds))  # bounds equal nothing, so no run crosses them
    top, n, found = int(codes.max(initial=0)) + 1, len(codes), set()
    for order in (codes, np.where(codes > 0, top - codes, 0)):
        period = lyndon_lengths(order)
        at = np.flatnonzero(codes > 0)
        period = period[at]
        # Words in a row that equal the word one period later, up to the fewest that a run has.
        need = np.minimum(np.maximum(least - period, period), max(1, least // 2))
        right, left = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        on_right, on_left = np.ones(len(at), bool), np.ones(len(at), bool)
        for k in range(max(1, least // 2)):
            on_right &= apart[np.minimum(at + k, n - 1)] == apart[np.minimum(at + k + period, n - 1)]
            on_right &= at + k + period < n
            on_left &= apart[np.maximum(at - 1 - k, 0)] == apart[np.maximum(at - 1 - k, 0) + period]
            right += on_right
            left += on_left
        likely = np.flatnonzero(right + left >= need)
        likely = likely[np.lexsort((at[likely], period[likely]))]
        last_period = last_end = -1
        for i, p in zip(at[likely].tolist(), period[likely].tolist()):
            if p == last_period and i <= last_end:
                continue  # another root of the run just found
            start = i - _matches(apart, i - 1, p, -1)
            last_period, last_end = p, i + _matches(apart, i, p, 1)
            if last_end + p - start >= max(least, 2 * p):
                found.add((start, last_end + p - start, p))
    return list(found)


def _recurring(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words stand in a phrase that the same text has twice (and a few others, as phrases are hashed)."""
    n = len(codes) - _PHRASE + 1
    if n < 1:
        return np.zeros(len(codes), bool)
    mixed = np.zeros(n, np.uint64)
    for k in range(_PHRASE):
        mixed = (mixed ^ codes[k : k + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed = (mixed ^ text[:n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    whole = np.flatnonzero(text[:n] == text[_PHRASE - 1 :])
    order = whole[np.argsort(mixed[whole])]
    same = mixed[order[1:]] == mixed[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    edge = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edge, order[twice], 1)
    np.add.at(edge, order[twice] + _PHRASE, -1)
    return np.cumsum(edge[:-1]) > 0


def text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words, by start and then period."""
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers) + 1) for words in texts for w in words], np.int64)
    sizes = np.array([len(words) for words in texts], np.int64)
    first, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    inside = np.flatnonzero(_recurring(codes, text))
    if not len(inside):
        return out
    # The stretches that recur, each with a bound before it, and a bound at the end.
    new = np.append(True, (np.diff(inside) > 1) | (np.diff(text[inside]) > 0))
    at = np.arange(len(inside)) + np.cumsum(new)
    cut, origin = np.zeros(at[-1] + 2, np.int64), np.zeros(at[-1] + 2, np.int64)
    cut[at], origin[at] = codes[inside], inside
    for start, length, period in runs_of(cut):
        word = int(origin[start])
        out[text[word]].append((word - int(first[text[word]]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, with one period of each run kept."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = list(itertools.compress(words, keep))
    return b" ".join(words).decode()


def find_runs(docs: DataFrame) -> DataFrame:
    """Return doc_id, runs and collapsed for each row of ``docs``, from its whole text.

    ``runs`` lists (start, length, period) in words from 0, by start and then
    period; ``collapsed`` is the text with each repeated phrase kept once. A null
    or blank text has no runs and collapses to an empty one. Repeated rows are
    each searched; other columns are not read.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            start = size = 0
            for i in range(len(texts)):
                size += len(texts[i].as_buffer() or b"")
                if size < _PORTION and i + 1 < len(texts):
                    continue
                words = [(t or b"").split() for t in texts[start : i + 1].to_pylist()]
                runs = text_runs(words)
                rows = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
                yield pa.RecordBatch.from_arrays([
                    ids[start : i + 1],
                    pa.array(rows, pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "length", "period")]))),
                    pa.array([collapse(w, r) for w, r in zip(words, runs)], pa.string()),
                ], ["doc_id", "runs", "collapsed"])
                start, size = i + 1, 0

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        search, f"doc_id {key}, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    length, period = -F.col("longest.shorter").cast("long"), F.col("longest.period").cast("long")
    return find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").cast("long").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
