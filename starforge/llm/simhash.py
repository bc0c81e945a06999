"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints are embedded as 32 counts of set bits, one per two-bit segment.
The Manhattan distance of two such vectors never exceeds the number of
differing bits, so a range join in the space of counts finds every link. The
range join is a grid join: for a distance of at most 3, one of four blocks of
the vector must agree exactly, and so must one of four parts of the other three
blocks. Each fingerprint therefore stands in 16 grid cells of 14 counts, and
only fingerprints sharing a cell are compared: by Manhattan distance first,
then bit by bit. Copies are folded into one fingerprint before the join, and a
cell hands on a spanning forest of its links rather than all pairs, so a large
group of near copies costs about its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import join_hot, table
from starforge.llm.components import components
from starforge.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_LOW_BITS = 0x5555555555555555
_AT_ONCE = 1 << 14


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[words_per_shingle - 1 :] - 1).tolist() or [len(line)]
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, _AT_ONCE):
        hashes = [digest(line[a:b], _SEED) for a, b in zip(starts[at : at + _AT_ONCE], stops[at : at + _AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, row_key, fingerprint bigint), one row per row of ``docs``; the key hashes id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("row_key"), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "fingerprint"])

    rows = docs.select("doc_id", _row_key().alias("row_key"), "text")
    return rows.mapInArrow(run, "doc_id long, row_key long, fingerprint long")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def grid_masks() -> list[int]:
    """Bits of the packed count vector that make up each of the 16 kinds of cell."""
    masks = []
    for block in range(4):
        rest = [s for s in range(32) if s // 8 != block]
        masks += [sum(3 << 2 * s for s in [*range(8 * block, 8 * block + 8), *rest[6 * i : 6 * i + 6]]) for i in range(4)]
    return masks


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segment_counts(prints: np.ndarray) -> np.ndarray:
    """The embedding: set bits of each two-bit segment, one row per fingerprint."""
    packed = (prints & np.uint64(_LOW_BITS)) + ((prints >> np.uint64(1)) & np.uint64(_LOW_BITS))
    return ((packed[:, None] >> (2 * np.arange(32, dtype=np.uint64))) & np.uint64(3)).astype(np.int8)


def _near(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints are within reach: the Manhattan bound first, exact bits for the rest."""
    hit = np.abs(_segment_counts(one) - _segment_counts(other)).sum(axis=1) <= max_bits
    hit[hit] = np.bitwise_count((one ^ other)[hit]) <= max_bits
    return hit


def _forest(prints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join the fingerprints of one cell just as all its links would."""
    left, right, rest = [], [], prints
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            hit = _near(here[:1], rest, max_bits)
            if hit.any():
                found, rest = rest[hit], rest[~hit]
                left.append(np.repeat(here[:1], len(found)))
                right.append(found)
                reached.append(found)
            if len(here) > 1:
                reached.append(here[1:])
    return left, right


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` has distinct fingerprints. Returns links (a, b) that connect whatever is within ``max_bits``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid holds links of at most 3 differing bits")
    f = F.col("fingerprint")
    one, two = f.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(f, 1).bitwiseAND(F.lit(_LOW_BITS))
    counts = one.bitwiseXOR(two).bitwiseOR(F.shiftleft(one.bitwiseAND(two), 1))  # their sum, without overflow
    cells = F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(grid_masks())])
    placed = prints.select(f, F.explode(cells).alias("cell")).repartition("cell").sortWithinPartitions("cell", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cell, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _and_end(batches):
            last = batch is None
            if not last:
                held_cell = np.concatenate((held_cell, batch.column("cell").to_numpy(zero_copy_only=False)))
                held = np.concatenate((held, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)))
            whole = len(held) if last else int(np.searchsorted(held_cell, held_cell[-1])) if len(held) else 0
            cell, rows, held_cell, held = held_cell[:whole], held[:whole], held_cell[whole:], held[whole:]
            yield from _compare(cell, rows, max_bits)

    return placed.mapInArrow(run, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def _compare(cell: np.ndarray, rows: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal cells: small runs pairwise and all at once, large ones one by one."""
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(cell)))
    left, right = [], []
    for lag in range(1, 8):
        at = np.concatenate([starts[(sizes <= 8) & (sizes > lag)] + k for k in range(8 - lag)]) if len(starts) else starts
        at = at[at + lag < len(cell)]
        at = at[cell[at] == cell[at + lag]]
        hit = _near(rows[at], rows[at + lag], max_bits) if len(at) else np.zeros(0, bool)
        left.append(rows[at][hit])
        right.append(rows[at + lag][hit])
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        more = _forest(rows[start : start + size], max_bits)
        left += more[0]
        right += more[1]
    a, b = (np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64) for x in (left, right))
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _grouped(docs: DataFrame, words_per_shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows, and (fingerprint, component) with the first document of either."""
    prints = materialize(fingerprints(docs, words_per_shingle), "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first")
    distinct = materialize(prints.groupBy("fingerprint").agg(first), "fingerprint-groups")
    groups = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(groups, "fingerprint", "left")
    return prints, linked.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return (doc_id, fingerprint bigint, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included; null ids count only if a component has no other. Null, empty and
    blank texts have fingerprint 0 and are linked like any other.
    """
    prints, linked = _grouped(docs, words_per_shingle, max_bits)
    smallest = linked.groupBy("component").agg(F.min("first")["doc_id"].alias("component_id"))
    named = join_hot(linked, smallest, "component").select("fingerprint", "component_id")
    return join_hot(prints, named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without all but the first row of each group of near duplicates, columns unchanged."""
    _, linked = _grouped(docs, words_per_shingle, max_bits)
    kept = linked.groupBy("component").agg(F.min("first")["row_key"].alias("_row_key")).select("_row_key")
    found = docs.withColumn("_row_key", _row_key()).join(kept, "_row_key", "left_semi")
    return found.dropDuplicates(["_row_key"]).drop("_row_key")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table, with fingerprints in hexadecimal."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
