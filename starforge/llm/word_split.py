"""Splitting texts into the words of a byte-level tokenizer, by a small deterministic transducer.

The transducer reads one symbol per character: its kind, and for apostrophes
and white space what follows. Each transition says whether a new word starts.
A batch of texts is cut into chunks of equal length. The transitions of a chunk
combine into one map from entry to exit state; a parallel prefix scan over the
maps gives each chunk its entry state, and a last pass marks the starts.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np

_CHUNK = 64
_WORD_SPACE = re.compile(r"(?<=\S) (?=\S)")
_BREAK = 0xD800  # parts texts; a surrogate, which no text holds
_LETTER, _NUMBER, _OTHER, _SHORT, _LONG, _LAST_SPACE, _SPACE, _LAST_GAP, _GAP, _RESET = range(10)
_FRESH, _IN_LETTER, _IN_NUMBER, _IN_OTHER, _AFTER_SPACE, _IN_GAP, _SKIP_ONE, _SKIP_TWO = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a word starts, by state and symbol."""
    goes, starts = np.zeros((8, 10), np.int8), np.ones((8, 10), bool)
    for state in range(8):
        for symbol, inside in ((_LETTER, _IN_LETTER), (_NUMBER, _IN_NUMBER), (_OTHER, _IN_OTHER)):
            goes[state, symbol], starts[state, symbol] = inside, state not in (inside, _AFTER_SPACE)
        for symbol, rest in ((_SHORT, _SKIP_ONE), (_LONG, _SKIP_TWO)):  # 's 't 'm 'd and 're 've 'll
            joined = state in (_IN_OTHER, _AFTER_SPACE)
            goes[state, symbol], starts[state, symbol] = _IN_OTHER if joined else rest, not joined
        for symbol in (_SPACE, _GAP):
            goes[state, symbol], starts[state, symbol] = _IN_GAP, state != _IN_GAP
        goes[state, _LAST_SPACE], goes[state, _LAST_GAP], goes[state, _RESET] = _AFTER_SPACE, _FRESH, _FRESH
    for symbol in range(9):
        goes[_SKIP_ONE, symbol], goes[_SKIP_TWO, symbol] = _FRESH, _SKIP_ONE
        starts[_SKIP_ONE, symbol] = starts[_SKIP_TWO, symbol] = False
    return goes.ravel(), starts.ravel()


_GOES, _STARTS = _transitions()


@cache
def _kinds() -> np.ndarray:
    kinds = np.full(0x110000, _OTHER, np.int8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kinds[code] = _LETTER if group == "L" else _NUMBER
    kinds[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _GAP
    kinds[32], kinds[_BREAK] = _SPACE, _RESET
    return kinds


def _symbols(codes: np.ndarray) -> np.ndarray:
    kinds = _kinds()[codes]
    gap = (kinds == _SPACE) | (kinds == _GAP)
    last = np.flatnonzero(gap[:-1] & ~gap[1:] & (kinds[1:] != _RESET))
    symbols = kinds.copy()
    symbols[last] -= 1
    quotes = np.flatnonzero(codes[:-2] == ord("'"))
    one, two = codes[quotes + 1], codes[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    symbols[quotes[long]] = _LONG
    return symbols


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Which characters start a word. Texts are parted by _BREAK, which is a word of its own."""
    symbols = np.full(-(-len(codes) // _CHUNK) * _CHUNK, _RESET, np.int8)
    symbols[: len(codes)] = _symbols(codes)
    columns = np.ascontiguousarray(symbols.reshape(-1, _CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.int8), (columns.shape[1], 1))
    for column in columns:
        maps = _GOES[maps * np.int8(10) + column[:, None]]
    step = 1
    while step < len(maps):  # after each step a map covers twice as many chunks
        maps = np.concatenate((maps[:step], np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), axis=1)))
        step *= 2
    state = np.concatenate(([_FRESH], maps[:-1, _FRESH])).astype(np.int8)
    starts = np.empty(columns.shape, bool)
    for row, column in zip(starts, columns):
        at = state * np.int8(10) + column
        row[:] = _STARTS[at]
        state = _GOES[at]
    return starts.T.ravel()[: len(codes)]


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    both = (np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64))
    for p in both:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return both


def _same(codes: np.ndarray, one: np.ndarray, two: np.ndarray, size: np.ndarray) -> bool:
    """Whether all stretches of ``codes`` from ``one`` equal those of the same size from ``two``."""
    other = np.flatnonzero(one != two)
    one, shift, size = one[other], (two - one)[other], size[other]
    ends = np.cumsum(size)
    for low in range(0, len(size), _CHUNK * 1024):  # a bounded number of words at a time
        part = slice(low, low + _CHUNK * 1024)
        at = np.arange(size[part].sum()) + np.repeat(one[part] - (ends[part] - size[part] - (ends[low] - size[low])), size[part])
        if not np.array_equal(codes[at], codes[at + np.repeat(shift[part], size[part])]):
            return False
    return True


def distinct_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of the texts, the word number of each occurrence, and where each text's occurrences end.

    Words are brought together by hash, and then each occurrence is compared with the first one of its hash.
    """
    joined = chr(_BREAK).join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(word_starts(codes))
    size = 1 << max(16, (len(codes) + 1).bit_length())
    up, down = _powers(size)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * up[: len(codes)], dtype=np.uint64)))
    end = np.append(first[1:], len(codes))
    hashes = (sums[end] - sums[first]) * down[first]
    parts = codes[first] == _BREAK
    words = ~parts
    start, stop = first[words], end[words]
    _, one, number = np.unique(hashes[words], return_index=True, return_inverse=True)
    size, like = stop - start, one[number]
    if np.array_equal(size, size[like]) and _same(codes, start, start[like], size):
        a, b = start[one].tolist(), stop[one].tolist()
        return [joined[i:j] for i, j in zip(a, b)], number, np.cumsum(words)[parts]
    # Different words share a hash: number the words themselves.
    known: dict[str, int] = {}
    number = np.array([known.setdefault(joined[i:j], len(known)) for i, j in zip(start.tolist(), stop.tolist())], np.int64)
    return list(known), number, np.cumsum(words)[parts]


def cut_long(text: str, most: int) -> list[str]:
    """A text in pieces of about ``most`` characters, cut where a word begins whatever stands before.

    Such places are single spaces between characters that are not white space.
    """
    pieces, start = [], 0
    while len(text) - start > most:
        found = _WORD_SPACE.search(text, start + most)
        if not found:
            break
        pieces.append(text[start : found.start()])
        start = found.start()
    return [*pieces, text[start:]]
