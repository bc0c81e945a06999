"""Packing documents into sequences of bounded length, with little padding.

Documents are dealt at random to groups of bounded size; each group is packed
by itself. Every document is tokenised and ends with an end token. What fills
whole sequences is cut off first; the rests go first-fit decreasing: longest
first, each into the first sequence with room. A tournament tree over the free
room of the open sequences finds that sequence in logarithmic time.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import table
from starforge.llm.token_counts import TOKENIZER_FILE, byte_letters, in_pieces, in_portions
from starforge.llm.word_split import distinct_words

LENGTH = 2048
END_TOKEN = 1
GROUP_BYTES = 4 << 20
_REMEMBERED = 200_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Rooms:
    """Tournament tree over the free room of open sequences: each node holds the larger of its two."""

    def __init__(self, most: int, length: int) -> None:
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.tree = [length] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into the first sequence with room for it; returns the sequence and its room before."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        room, at = tree[node], node - self.leaves
        tree[node] = room - size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return at, room


def first_fit_decreasing(sizes: list[int], length: int) -> list[tuple[int, int, int]]:
    """(document, sequence, offset) of rests of at most ``length`` tokens, in order of packing."""
    rooms, out = Rooms(len(sizes), length), []
    for doc in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[doc]:
            at, room = rooms.place(sizes[doc])
            out.append((doc, at, length - room))
    return out


@cache
def _encoder(path: str):
    """The tokenizer file's vocabulary in a fast encoder, and its special tokens."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letter, special = byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letter[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), special


def encode(texts: list[str], path: str, known: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Token ids of each text, special tokens in it included. Each distinct word is encoded once."""
    encoder, special = _encoder(path)
    marked = [i for i, t in enumerate(texts) if any(s in t for s in special)]
    words, number, ends = distinct_words(texts)
    if len(known) > _REMEMBERED:
        known.clear()
    for word in words:
        if word not in known:
            known[word] = np.array(encoder.encode_ordinary(word), np.uint32)
    pieces = [known[w] for w in words]
    sizes = np.array([len(p) for p in pieces], np.int64)
    pool, first = np.concatenate([*pieces, np.zeros(0, np.uint32)]), np.cumsum(sizes) - sizes
    out, start = [], 0
    for end in ends.tolist():
        here = number[start:end]
        count = sizes[here]
        place = np.repeat(first[here] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        out.append(pool[place])
        start = end
    for i in marked:
        out[i] = np.array(encoder.encode(texts[i], allowed_special="all"), np.uint32)
    return out


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_token: int = END_TOKEN, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Return one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    A null text counts as empty and still has its end token. Repeated rows are
    packed each by itself. ``ids`` holds the piece's token ids as little-endian
    unsigned 32-bit integers. ``tokenizer`` is a file path on every machine.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0
    groups = math.ceil(total / group_bytes) or 1
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("text", "doc_id"), F.lit(groups)))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

    def run(group: pa.Table) -> pa.Table:
        known: dict[str, np.ndarray] = {}
        rows = sorted(zip(group.column("doc_id").to_pylist(), group.column("text").to_pylist()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        pieces, starts = in_pieces([t for _, t in rows])
        encoded = [ids for p in in_portions(pieces) for ids in encode(p, tokenizer, known)]
        tokens = [np.concatenate([*encoded[a:b], [end_token]]).astype(np.uint32) for a, b in zip(starts, [*starts[1:], len(encoded)])]
        first, out = group.column("part")[0].as_py() << 32, []
        whole = 0
        for i, ids in enumerate(tokens):
            for start in range(0, len(ids) - length + 1, length):
                out.append((i, start, length, whole, 0))
                whole += 1
        rests = [len(t) % length for t in tokens]
        out += [(i, len(tokens[i]) - rests[i], rests[i], whole + at, offset) for i, at, offset in first_fit_decreasing(rests, length)]
        return pa.table({
            "doc_id": pa.array([rows[o[0]][0] for o in out], pa.int64()),
            "start": pa.array([o[1] for o in out], pa.int64()),
            "length": pa.array([o[2] for o in out], pa.int64()),
            "doc_tokens": pa.array([len(tokens[o[0]]) for o in out], pa.int64()),
            "sequence_id": pa.array([first + o[3] for o in out], pa.int64()),
            "offset": pa.array([o[4] for o in out], pa.int64()),
            "ids": pa.array([tokens[o[0]][o[1] : o[1] + o[2]].astype("<u4").tobytes() for o in out], pa.binary()),
        })

    return dealt.groupBy("part").applyInArrow(run, schema)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The documents table packed into sequences, with a checksum in place of each piece's token ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack(table(spark, folder, "documents"), path)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
