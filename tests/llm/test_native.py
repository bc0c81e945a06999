"""Quality rules and source mixing against plain Python versions."""

import random
import re

import pytest

from starforge.llm import mixing, quality_rules

TEXTS = [
    None, "", " \n\t", "one", "a b c", "a b c a b c", "a b c d a b c x a b c", "x x x x x",
    "line one\nline one\n\n \nline two\nline one", "§ é* 漢字 #5 <b>|x|</b>\r\nend\x0bof\x0cit", " ".join("abcdefghij" * 9),
    "The cat and the dog. " * 3 + " ".join(f"word{i} of" for i in range(60)),
]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text in enumerate(TEXTS):
        r, want = got[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)
    assert got[len(TEXTS) - 1].kept and not got[10].kept


def plain_targets(sizes, weights, budget=1.5):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), budget * sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_mix_reaches_targets(spark):
    dice = random.Random(1)
    rows = [(i, " ".join(["w"] * dice.choice([0, 3, 80, 900])), dice.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(400)]
    rows += [(900, "same row", "a")] * 3 + [(901, None, "b")] * 2 + [(None, "no id", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_amounts(docs).collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, len((t or "").split())) for i, t, _ in rows)
    sizes = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want = sorted(plain_targets(sizes, mixing.WEIGHTS).values())
    assert sorted({round(r.target, 6) for r in got}) == sorted({round(x, 6) for x in want})
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    for target in {r.target for r in got}:
        assert sum(r.taken for r in got if r.target == target) == pytest.approx(target, abs=0.51)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in got)
    assert sorted(map(tuple, mixing.mix_amounts(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, got), key=str)


def test_small_sources_reach_their_targets(spark):
    rows = [(i, "one two " * 10, f"small {i}") for i in range(3)] + [(i, "word " * 500, "big") for i in range(3, 90)]
    got = mixing.mix_amounts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [r.taken for r in sorted(got, key=lambda r: r.doc_id)[:3]] == [40, 40, 40]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_amounts(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert quality_rules.apply_rules(docs).count() == 0
