"""Runs against a search over all periods."""

import random

import numpy as np

from starforge.llm import periodic_runs as pr


def slow_runs(words, least):
    """Every maximal stretch of smallest period p, found by comparing words p apart."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - start >= max(least, 2 * p):
                    found.setdefault((start, i + p - start), p)  # the smallest period comes first
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def lyndon(word):
    return all(word < word[i:] for i in range(1, len(word)))


def samples(count, most=40):
    dice = random.Random(5)
    for _ in range(count):
        yield [dice.randrange(1, dice.choice([2, 3, 4, 9])+1) for _ in range(dice.randrange(0, most))]
    a, b = [1], [1, 2]
    for _ in range(7):
        a, b = b, b + a
        yield b
    yield [1, 2, 3] * 9 + [4] + [2, 1] * 12


def test_lyndon_lengths():
    for word in samples(300, 25):
        got = pr.lyndon_lengths(np.array([0, *word, 0]))[1 : len(word) + 1]
        want = [max(n for n in range(1, len(word) - i + 1) if lyndon(word[i : i + n])) for i in range(len(word))]
        assert got.tolist() == want, word


def test_runs_of_any_length():
    for least in (2, 5, 12):
        for word in samples(400):
            got = sorted((start - 1, n, p) for start, n, p in pr.runs_of(np.array([0, *word, 0]), least))
            assert got == slow_runs(word, least), (least, word)


def test_texts_together():
    texts = [[b"%d" % w for w in word] for word in samples(300, 90)]
    assert pr.text_runs(texts) == [slow_runs(t, 12) for t in texts]


def test_odd_rows(spark):
    long_text = "one two three " * 70_000
    rows = [(1, None, "x"), (2, "", "x"), (3, "a\tb  c", "x"), (4, "ha " * 20 + "end", "x"), (4, "ha " * 20 + "end", "x"),
            (None, long_text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(map(tuple, pr.find_runs(docs).collect()), key=str)
    assert [(d, [tuple(r) for r in runs], text) for d, runs, text in got] == [
        (1, [], ""), (2, [], ""), (3, [], "a b c"), (4, [(0, 20, 1)], "ha end"), (4, [(0, 20, 1)], "ha end"),
        (None, [(0, 210_000, 3)], "one two three"),
    ]
    report = {r.doc_id: r for r in pr.run_digests(docs).collect()}
    assert (report[4].n_runs, report[4].start, report[4].length, report[4].period, report[4].exponent_milli) == (1, 0, 20, 1, 20000)
    assert report[1].n_runs == 0 and report[1].start is None and report[1].exponent_milli is None
    assert pr.find_runs(docs.limit(0)).count() == 0
