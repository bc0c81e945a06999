"""Repeated passages against a plain version that looks at every window."""

import hashlib
import random
from collections import Counter

from starforge.llm import suffix_dedup


def plain(texts, length):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield len(b), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()


def texts():
    dice = random.Random(11)
    letters = lambda n, a="abcdefghé ": "".join(dice.choices(a, k=n))
    passage, short = letters(900), letters(215)
    out = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 500, letters(200), letters(3000)]
    for _ in range(25):
        start = dice.randrange(0, 500)
        out.append(letters(dice.randrange(300), "ab") + passage[start : start + dice.randrange(150, 400)] + letters(dice.randrange(300), "ab"))
        out.append(letters(40) + short[dice.randrange(0, 15) :] + letters(40))
    return out + [out[-1]] * 4 + [letters(50) + passage + letters(50) for _ in range(30)] + [(short + "\n") * 20] + [passage + "!" + passage]


def test_removed_bytes_equal_plain_version(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, core int")
    got = {r.doc_id: r for r in suffix_dedup.without_repeats(docs).collect()}
    for (i, text), want in zip(rows, plain([t for _, t in rows], 200), strict=True):
        r = got[i]
        assert (len((text or "").encode()), r._removed, r._spans, hashlib.sha256(r._kept).hexdigest()) == want, i
    kept = suffix_dedup.drop_repeated_passages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r._kept or not r._removed}
    assert suffix_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_sort_orders_like_bytes():
    dice = random.Random(2)
    for size in (1, 2, 7, 300):
        strings = {bytes(dice.choices(b"ab", k=dice.randrange(0, 90))) for _ in range(size)}
        strings |= {b"a" * 60 + s for s in strings}
        mixed = list(strings)
        dice.shuffle(mixed)
        assert suffix_dedup.deep_shallow_sort(mixed) == sorted(strings)
