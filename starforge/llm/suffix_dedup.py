"""Removing long passages that occur more than once, by sorted suffixes.

A byte goes if some string of ``length`` bytes covers it that also starts
elsewhere, in the same text or another. Sorting the suffix of every byte would
move each text ``length`` times over the network. Instead, each window of
``length`` bytes is represented by an anchor: the position with the smallest
hash in the middle of the window. Equal windows have equal anchors, so windows
only need comparing where the text around their anchors, the core, is the same.

Anchors are dealt out by core as four numbers each. Most have a core of their
own, and most others agree with another anchor in all of their windows; hashes
settle both. What is left are the ends of repeated passages. For these, the
bytes by which the windows reach beyond the core are fetched from the texts. The
continuations to the right and, reversed, to the left are ordered like the
suffixes of a suffix array, by deep-shallow sorting: multikey quicksort to a
shallow depth, and blind tries for the groups that still agree there. The common
prefixes of neighbours then tell which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import join_hot, table
from starforge.session import materialize

LENGTH = 200
SHALLOW_DEPTH = 32
_KEY_BYTES = 8
_GRAM = 8
_SEGMENT = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ROWS_AT_ONCE = 50_000
_REMEMBERED = 500_000


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def _blind_trie(strings: list[bytes]) -> list[bytes]:
    """Order distinct strings through a trie that stores branching depths, not the bytes between them."""
    root: list | bytes = strings[0]
    for new in strings[1:]:
        node = root
        while isinstance(node, list):  # to any leaf near by, looking only at branching bytes
            node = node[1].get(new[node[0] : node[0] + 1]) or next(iter(node[1].values()))
        depth = common_prefix(node, new)
        above, node = None, root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][new[node[0] : node[0] + 1]]
        if isinstance(node, list) and node[0] == depth:
            node[1][new[depth : depth + 1]] = new
            continue
        leaf = node
        while isinstance(leaf, list):
            leaf = next(iter(leaf[1].values()))
        fork = [depth, {leaf[depth : depth + 1]: node, new[depth : depth + 1]: new}]
        if above is None:
            root = fork
        else:
            above[1][new[above[0] : above[0] + 1]] = fork
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += [node[1][k] for k in sorted(node[1], reverse=True)]
        else:
            out.append(node)
    return out


def deep_shallow_sort(strings: list[bytes]) -> list[bytes]:
    """Distinct strings in byte order."""
    out: list[bytes] = []
    stack = [(strings, 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            out += group
        elif depth >= SHALLOW_DEPTH:
            out += _blind_trie(group)
        else:
            pivot = group[len(group) // 2][depth : depth + _KEY_BYTES]
            less, same, more = [], [], []
            for s in group:
                key = s[depth : depth + _KEY_BYTES]
                (same if key == pivot else less if key < pivot else more).append(s)
            if len(pivot) < _KEY_BYTES:  # the string ends here, so it is alone
                stack += [(more, depth), (same, SHALLOW_DEPTH), (less, depth)]
            else:
                stack += [(more, depth), (same, depth + _KEY_BYTES), (less, depth)]
    return out


class _Shape:
    """How windows of one length split into anchor range, core and reach."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.width = max(1, (length - _GRAM) * 5 // 6)  # anchors of a window stand within this many places
        self.reach = self.width - 1  # bytes by which a window exceeds its core
        self.core = length - self.reach
        self.lead = (self.core - _GRAM) // 2  # from the start of the core to the anchor


def _smallest_in_reach(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive keys, from running minima within blocks."""
    n = len(keys) - width + 1
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(text: bytes, shape: _Shape) -> Iterator[tuple[int, int, int]]:
    """(start of the core, first window, last window) for each anchor; windows are given by their start."""
    windows = len(text) - shape.length + 1
    for base in range(0, windows, _SEGMENT):
        n = min(_SEGMENT, windows - base) + shape.width - 1
        grams = np.ndarray((n,), "<u8", text, base + shape.lead, (1,))
        keys = grams * _MIX
        keys ^= keys >> np.uint64(29)
        keys *= _MIX
        keys = (keys & ~_PLACE) | np.arange(n, dtype=np.uint64)
        core = (_smallest_in_reach(keys, shape.width) & _PLACE).astype(np.int64) + base
        first = np.flatnonzero(np.concatenate(([True], core[1:] != core[:-1])))
        last = np.append(first[1:], len(core)) - 1
        yield from zip(core[first].tolist(), (first + base).tolist(), (last + base).tolist())


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _encoded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _deal(texts: DataFrame, shape: _Shape) -> DataFrame:
    """One row per anchor: hashes of the core and of all its windows together, the text, and the windows.

    ``place`` packs the start of the core and how far the windows reach before and after it.
    Where a task meets the same windows a third time, they are ``known`` to be
    repeated. Such rows get a key of their own, so a very common passage is not
    gathered in one place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        digest, seen, met = xxhash.xxh3_64_intdigest, {}, {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                cores, spans, keys, places, known = [], [], [], [], []
                if len(met) > _REMEMBERED:
                    met.clear()
                for key, text in zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns)):
                    seen[key] = seen.get(key, 0) + 1
                    if seen[key] > 2:  # two copies prove the repetition
                        continue
                    body = _encoded(text)
                    for core, first, last in anchors(body, shape):
                        span = digest(body[first : last + shape.length], core - first)
                        met[span] = times = met.get(span, 0) + 1
                        known.append(times > 2)
                        spans.append(span)
                        places.append((core * shape.length + core - first) * shape.length + last - first)
                        cores.append(digest(body[core : core + shape.core]) if times < 3 else digest(b"%d %d" % (key, core)))
                    keys += [key] * (len(cores) - len(keys))
                hashes = [pa.array(np.array(h, np.uint64).view(np.int64)) for h in (cores, spans)]
                arrays = [*hashes, pa.array(keys, pa.int64()), pa.array(places, pa.int64()), pa.array(known, pa.bool_())]
                yield pa.RecordBatch.from_arrays(arrays, ["core", "span", "text_key", "place", "known"])

    return texts.mapInArrow(run, "core long, span long, text_key long, place long, known boolean")


def _windows(place: np.ndarray, shape: _Shape) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of the core, first and last window of packed places."""
    rest, more = np.divmod(place, shape.length)
    core, before = np.divmod(rest, shape.length)
    return core, core - before, core - before + more


def _settle(dealt: DataFrame, shape: _Shape) -> DataFrame:
    """Anchors with a core that others have too: ``settled`` if all their windows are repeated, ``asked`` if their bytes are needed.

    Where a core has anchors with different windows, each different one is
    asked for, once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in _with_end(batches):
            if batch is not None:
                held = pa.Table.from_batches([*(held.to_batches() if held else []), batch]).combine_chunks()
                core = held.column("core").to_numpy()
                whole = int(np.searchsorted(core, core[-1]))
            elif held is None:
                return
            else:
                whole = held.num_rows
            rows, held = held.slice(0, whole), held.slice(whole)
            core, span = rows.column("core").to_numpy(), rows.column("span").to_numpy()
            if not len(core):
                continue
            same_core, same_span = core[1:] == core[:-1], (core[1:] == core[:-1]) & (span[1:] == span[:-1])
            settled = np.append(same_span, False) | np.insert(same_span, 0, False)
            settled |= rows.column("known").to_numpy()
            group = np.cumsum(np.insert(~same_core, 0, True)) - 1
            first = np.insert(~same_span, 0, True)
            asked = first & (np.bincount(group, first) > 1)[group]
            keep = settled | asked
            columns = [rows.column(c).filter(pa.array(keep)) for c in ("core", "text_key", "place")]
            yield from pa.table([*columns, pa.array(settled[keep]), pa.array(asked[keep])], ["core", "text_key", "place", "settled", "asked"]).to_batches()

    ordered = dealt.repartition("core").sortWithinPartitions("core", "span")
    return ordered.mapInArrow(run, "core long, text_key long, place long, settled boolean, asked boolean")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def _fetch(texts: DataFrame, asked: DataFrame, shape: _Shape) -> DataFrame:
    """The asked anchors with the bytes before and after their cores."""
    places = asked.groupBy("text_key").agg(F.collect_list(F.struct("core", "place")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for key, text, places in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "places"))):
                if key in seen:  # a copy
                    continue
                seen.add(key)
                body = _encoded(text)
                for core, first, last, p in zip(*(x.tolist() for x in _windows(np.array([p["place"] for p in places]), shape)), places):
                    end = core + shape.core
                    for column, value in zip(rows, (p["core"], key, core, body[first:core], body[end : last + shape.length])):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, kinds)], ["core", "text_key", "place", "before", "after"])

    joined = join_hot(texts, places, "text_key", "inner")
    return joined.mapInArrow(run, "core long, text_key long, place long, before binary, after binary")


def _order(groups: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each string in the sorted order of its group, counted on over all groups, and what neighbours share."""
    ranks, shared = [], []
    for strings in groups:
        ordered = deep_shallow_sort(list(set(strings)))
        rank = {s: i for i, s in enumerate(ordered, len(shared))}
        ranks += [rank[s] for s in strings]
        shared.append(-1)
        shared += [common_prefix(a, b) for a, b in zip(ordered, ordered[1:])]
    return np.array(ranks, np.int64), np.array(shared, np.int64)


def _repeated(before: list[list[bytes]], after: list[list[bytes]], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor, the least and the most bytes before the core of a window that occurs twice; least > most: none."""
    left, left_shared = _order([[b[::-1] for b in g] for g in before])
    right, right_shared = _order(after)
    most_left = np.array([len(b) for g in before for b in g])
    least_left = reach - np.array([len(a) for g in after for a in g])
    least, most = np.full(len(left), reach + 1), np.full(len(left), -1)
    for n in range(reach + 1):
        rows = np.flatnonzero((least_left <= n) & (n <= most_left))
        if len(rows) > 1:
            same_left = np.cumsum(left_shared < n)[left[rows]]
            same_right = np.cumsum(right_shared < reach - n)[right[rows]]
            both = same_left * (len(right_shared) + 1) + same_right
            order = np.argsort(both, kind="stable")
            twin = both[order][1:] == both[order][:-1]
            hit = rows[order[np.append(twin, False) | np.insert(twin, 0, False)]]
            least[hit], most[hit] = np.minimum(least[hit], n), n
    return least, most


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``texts`` has (text_key, text). Returns (text_key, start, stop) of bytes inside repeated windows; spans may overlap."""
    shape = _Shape(length)
    anchored = materialize(_settle(_deal(texts, shape), shape), "anchors")
    dealt = _fetch(texts, anchored.where("asked"), shape).repartition("core").sortWithinPartitions("core")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _ROWS_AT_ONCE and held[0].column(0)[0] != batch.column(0)[-1]:
                rows = pa.Table.from_batches(held).combine_chunks()
                core = rows.column("core").to_numpy()
                whole = int(np.searchsorted(core, core[-1]))
                yield from compare(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield from compare(pa.Table.from_batches(held).combine_chunks())

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        core = rows.column("core").to_numpy()
        same = core[1:] == core[:-1]
        rows = rows.filter(pa.array(np.append(same, False) | np.insert(same, 0, False)))
        if not rows.num_rows:
            return
        core = rows.column("core").to_numpy()
        cuts = [0, *(np.flatnonzero(core[1:] != core[:-1]) + 1).tolist(), len(core)]
        before, after = rows.column("before").to_pylist(), rows.column("after").to_pylist()
        groups = list(zip(cuts, cuts[1:]))
        least, most = _repeated([before[a:b] for a, b in groups], [after[a:b] for a, b in groups], shape.reach)
        hit = least <= most
        place = rows.column("place").to_numpy()
        found = pa.table([rows.column("text_key").filter(pa.array(hit)), pa.array((place - most)[hit]), pa.array((place - least)[hit] + length)],
                         ["text_key", "start", "stop"])
        yield from found.to_batches()

    more = F.col("place") % length
    before = F.floor(F.col("place") / length) % length
    first = F.floor(F.col("place") / (length * length)) - before
    settled = anchored.where("settled").select("text_key", first.alias("start"), (first + more + length).alias("stop"))
    return settled.union(dealt.mapInArrow(run, "text_key long, start long, stop long"))


def _merge(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """``docs`` with the added columns _kept, _removed (bytes) and _spans (maximal removed runs).

    ``_kept`` is binary, or with ``as_text`` a string without split characters.

    A null text counts as empty. Texts shorter than ``length`` stay whole.
    Repeated rows are repeats like any other.
    """
    keyed = docs.withColumn("_text_key", _text_key())
    texts = keyed.where(F.octet_length("text") >= length).select(F.col("_text_key").alias("text_key"), "text")
    spans = repeated_spans(texts, length).groupBy(F.col("text_key").alias("_text_key"))
    spans = spans.agg(F.collect_set(F.struct("start", "stop")).alias("_found"))
    joined = join_hot(keyed, spans, "_text_key").select(*docs.columns, "_found")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, found in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                body, gone, at, parts = _encoded(text or ""), _merge(found), 0, []
                for start, stop in gone:
                    parts.append(body[at:start])
                    at = stop
                kept.append(b"".join([*parts, body[at:]]))
                removed.append(len(body) - len(kept[-1]))
                runs.append(len(gone))
            rest = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            new = [rest, pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], [*batch.schema.names[:-1], "_kept", "_removed", "_spans"])

    schema = joined.drop("_found").schema.add("_kept", "string" if as_text else "binary").add("_removed", "long").add("_spans", "long")
    return joined.mapInArrow(run, schema)


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages cut out of the texts, columns unchanged.

    A character that a cut splits goes as a whole. Texts of which nothing stays
    are dropped; texts that were null or empty before stay.
    """
    cut = without_repeats(docs, length, as_text=True).where("_removed = 0 or _kept <> ''")
    cut = cut.withColumn("text", F.when(F.col("_removed") > 0, F.col("_kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What cutting repeated passages does to each text of the documents table."""
    cut = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"), F.col("_removed").alias("n_removed"), F.col("_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256")
    )
