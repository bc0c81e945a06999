"""Token counts by a finite-state form of a byte-level BPE tokenizer.

The vocabulary and merge rules are compiled once into an automaton whose states
are tokens. A transition from one token to the next exists if the merge rules
keep the border between them, and emits one token. The tokens of a word are the
only path through the automaton that spells it, so the state after each byte,
and the number of tokens emitted so far, follow from the states before it.
Texts are split into words by the chunked transducer of ``word_split``; each
distinct word of a batch runs through the automaton once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import table
from starforge.llm.word_split import cut_long, distinct_words

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 512
_NEVER = np.int64(1) << 40
_BASE = np.uint64(0xA0761D6478BD642F)
_CHARS_AT_ONCE = 1 << 21
_REMEMBERED = 400_000
_LONG_WORD = 64


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _hash(token: bytes) -> int:
    h = 0
    for b in token:
        h = (h * int(_BASE) + b + 1) % (1 << 64)
    return h


class TokenAutomaton:
    """Compiled vocabulary of a tokenizer file: which token may follow which."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        letter = byte_letters()
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        parts = {vocab[a + b]: (vocab[a], vocab[b], rank) for rank, (a, b) in reversed(list(enumerate(merges)))}
        self.tokens = {bytes(letter[c] for c in t): i for t, i in vocab.items() if i in parts or len(t) == 1}
        self.size = np.int64(max(vocab.values()) + 1)
        pairs = sorted((vocab[a] * int(self.size) + vocab[b], rank) for rank, (a, b) in enumerate(merges))
        self.pair_keys, self.pair_ranks = (np.array(x, np.int64) for x in zip(*pairs))
        self.left, self.left_rank = self._edge(parts, 0)
        self.right, self.right_rank = self._edge(parts, 1)
        hashes = sorted((_hash(t), i) for t, i in self.tokens.items())
        self.hashes, self.ids = np.array([h for h, _ in hashes], np.uint64), np.array([i for _, i in hashes], np.int64)
        self.longest = max(map(len, self.tokens))
        self.seen_pairs, self.seen_fits = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)

    def _edge(self, parts: dict[int, tuple[int, int, int]], side: int) -> tuple[np.ndarray, np.ndarray]:
        """Each token's outermost pieces on one side, from the single byte up, with the rank of the merge into the next."""
        edges = {}
        for token in self.tokens.values():
            pieces, ranks = [token], [int(_NEVER)]
            while pieces[-1] in parts:
                ranks.append(parts[pieces[-1]][2])
                pieces.append(parts[pieces[-1]][side])
            edges[token] = pieces[::-1], ranks[::-1]
        depth = max(len(p) for p, _ in edges.values())
        pieces, ranks = np.zeros((self.size, depth), np.int64), np.full((self.size, depth), _NEVER)
        for token, (p, r) in edges.items():
            pieces[token, : len(p)], ranks[token, : len(r)] = p, r
        return pieces, ranks

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER)

    def follows(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border of the tokens, for arrays of pairs.

        Both sides grow by their own merges in order of rank. A merge across the
        border comes first if it ranks before the next one on the left, and not
        after the next one on the right.
        """
        key = one * self.size + two
        slot = (key * 0x9E3779B1 >> 7) & ((1 << 20) - 1)
        fits = self.seen_fits[slot]
        new = np.flatnonzero(self.seen_pairs[slot] != key)
        if len(new):
            u, t, rows = one[new], two[new], np.arange(len(new))
            i, j, good = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), np.ones(len(new), bool)
            while len(rows):
                a, b = u[rows], t[rows]
                next_left, next_right = self.right_rank[a, i[rows]], self.left_rank[b, j[rows]]
                across = self._rank(self.right[a, i[rows]], self.left[b, j[rows]])
                bad = (across < next_left) & (across <= next_right)
                good[rows[bad]] = False
                grow = next_left <= next_right
                i[rows] += grow
                j[rows] += ~grow
                rows = rows[~bad & (np.minimum(next_left, next_right) < _NEVER)]
            fits[new] = good
            self.seen_pairs[slot[new]], self.seen_fits[slot[new]] = key[new], good
        return fits

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        out = np.zeros(len(words), np.int64)
        for low, high in ((1, 8), (9, 16), (17, 32), (33, _LONG_WORD)):
            rows = np.flatnonzero((sizes >= low) & (sizes <= high))
            rows = rows[np.argsort(-sizes[rows], kind="stable")]
            if len(rows):
                out[rows] = self._count_together([words[r] for r in rows], sizes[rows])
        for row in np.flatnonzero(sizes > _LONG_WORD):
            out[row] = self._count_long(words[row])
        return out

    def _count_together(self, words: list[bytes], sizes: np.ndarray) -> np.ndarray:
        n, most = len(words), int(sizes[0])
        letters = np.frombuffer(b"".join(w.ljust(most, b"\0") for w in words), np.uint8).reshape(n, most)
        sums = np.zeros((most + 1, n), np.uint64)
        state, emitted = np.full((most + 1, n), -1, np.int64), np.zeros((most + 1, n), np.int64)
        power = np.multiply.accumulate(np.full(most + 1, _BASE))
        for end in range(1, most + 1):
            sums[end] = sums[end - 1] * _BASE + letters[:, end - 1] + np.uint64(1)
            rows = np.arange(np.searchsorted(-sizes, -end, side="right"))
            for size in range(1, min(end, self.longest) + 1):
                spelt = sums[end][rows] - sums[end - size][rows] * power[size - 1]
                at = np.minimum(np.searchsorted(self.hashes, spelt), len(self.hashes) - 1)
                known = np.flatnonzero(self.hashes[at] == spelt)
                token, found = self.ids[at[known]], rows[known]
                if size < end:
                    fits = self.follows(state[end - size][found], token)
                    known, token, found = known[fits], token[fits], found[fits]
                state[end][found], emitted[end][found] = token, emitted[end - size][found] + 1
                rows = np.delete(rows, known)
                if not len(rows):
                    break
        return emitted[sizes, np.arange(n)]

    def _count_long(self, word: bytes) -> int:
        """The same for one long word, keeping only the states that a token can reach back to."""
        state, emitted = {0: -1}, {0: 0}
        for end in range(1, len(word) + 1):
            for size in range(1, min(end, self.longest) + 1):
                token = self.tokens.get(word[end - size : end])
                if token is None:
                    continue
                if size == end or self._fits(state[end - size], token):
                    state[end], emitted[end] = token, emitted[end - size] + 1
                    break
            state.pop(end - self.longest, None)
            emitted.pop(end - self.longest, None)
        return emitted[len(word)]

    @cache
    def _fits(self, one: int, two: int) -> bool:
        return bool(self.follows(np.array([one]), np.array([two]))[0])


@cache
def automaton(path: str) -> TokenAutomaton:
    return TokenAutomaton(path)


def cut_special(texts: list[str], special: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts cut at special tokens: the parts, the text of each part, and the special tokens per text."""
    if not any(s in t for s in special for t in texts):
        return texts, np.arange(len(texts)), np.zeros(len(texts), np.int64)
    import re

    found = [re.split("|".join(map(re.escape, special)), t) for t in texts]
    sizes = np.array([len(f) for f in found])
    return [p for f in found for p in f], np.repeat(np.arange(len(texts)), sizes), sizes - 1


def in_pieces(texts: list[str], most: int = _CHARS_AT_ONCE) -> tuple[list[str], np.ndarray]:
    """The texts with long ones cut between words, and where each text's pieces start."""
    pieces = [cut_long(t, most) for t in texts]
    sizes = np.array([len(p) for p in pieces], np.int64)
    return [p for text in pieces for p in text], np.cumsum(sizes) - sizes


def in_portions(texts: list[str], most: int = _CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Consecutive texts of together about ``most`` characters; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def count_tokens(texts: list[str], path: str, known: dict[str, int]) -> np.ndarray:
    """Tokens of each text. ``known`` remembers words between calls."""
    machine = automaton(path)
    parts, text, extra = cut_special(texts, machine.special)
    words, number, ends = distinct_words(parts)
    counts = np.array([known.get(w, -1) for w in words], np.int64)
    new = np.flatnonzero(counts < 0)
    counts[new] = machine.count([words[i].encode("utf-8", "surrogatepass") for i in new])
    if len(known) > _REMEMBERED:
        known.clear()
    known.update(zip([words[i] for i in new], counts[new].tolist()))
    sums = np.concatenate(([0], np.cumsum(counts[number]) if len(number) else []))
    out = extra.copy()
    np.add.at(out, text, np.diff(sums[np.concatenate(([0], ends)).astype(np.int64)]).astype(np.int64))
    return out


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit per row of ``docs``; a null text counts as empty.

    ``tokenizer`` is the path of the tokenizer file on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            pieces, first = in_pieces(batch.column("text").to_pylist())
            counts = [count_tokens(p, tokenizer, known) for p in in_portions(pieces)]
            found = pa.array(np.add.reduceat(np.concatenate(counts), first) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the documents table. ``tokenizers`` is a folder, by default the one TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_token_counts(table(spark, folder, "documents"), path)
