"""SimHash fingerprints and groups against a plain all-pairs version."""

import random

import pytest
import xxhash

from starforge.llm import simhash
from starforge.llm.components import components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for gap in "\t\n\x0b\x0c\r":
        words = words.replace(gap, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=3):
    """Smallest id reachable, by repeated passes over all pairs."""
    found = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, f in prints:
            for j, g in prints:
                if (f ^ g).bit_count() <= max_bits and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def texts():
    dice = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(dice.choices(words, k=400)) for _ in range(12)]
    near = [b.replace(b.split()[7], "changed", 1) for b in base for _ in range(2)]
    crowd = [base[0] + f" extra{i}" for i in range(40)]
    return base + near + crowd + base[:3] + ["", None, " \t\n", "one", "ONE", "Two words", "é É", "a b c d"]


def test_fingerprint_equals_plain_version():
    for text in texts():
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == plain_components([(i, plain_fingerprint(t)) for i, t in rows])
    kept = simhash.keep_first_of_groups(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert kept.columns == docs.columns


def test_grid_links_connect_all_within_reach(spark):
    dice = random.Random(5)
    prints = [dice.getrandbits(64) for _ in range(60)]
    for f in prints[:60]:
        for k in range(1, 5):
            prints.append(f ^ sum(1 << b for b in dice.sample(range(64), k)))
    prints = sorted(set(prints))
    signed = [(f - (1 << 64) if f >> 63 else f,) for f in prints]
    links = simhash.links(spark.createDataFrame(signed, "fingerprint long"))
    for a, b in links.collect():
        assert ((a ^ b) % (1 << 64)).bit_count() <= 3
    want = plain_components([(s, f) for (s,), f in zip(signed, prints)])
    got = {r.node: r.component for r in components(links).collect()}
    assert {s: got.get(s, s) for (s,) in signed} == want


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, "x y z"), (1, "x y z"), (1, "p q r s"), (None, "x y z"), (None, "lone text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.text, r.doc_id) for r in simhash.keep_first_of_groups(docs).collect()) == [
        ("lone text here", None), ("p q r s", 1), ("x y z", 1)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("bits", [-1, 4])
def test_unsupported_distance_is_refused(spark, bits):
    with pytest.raises(ValueError):
        simhash.links(spark.createDataFrame([(1,)], "fingerprint long"), bits)
