"""Linked vectors against all pairs."""

import numpy as np

import pytest

from starforge.llm import neighbours


def test_links_equal_all_pairs(spark):
    dice = np.random.default_rng(6)
    base = dice.standard_normal((300, 24))
    near = base[:60] + 0.2 * dice.standard_normal((60, 24))
    crowd = base[0] + 0.12 * dice.standard_normal((120, 24))
    values = [*np.concatenate((base, near, crowd)).tolist(), base[1].tolist(), base[1].tolist()]
    rows = [(i, v, int(i % 7 == 3)) for i, v in enumerate(values)]
    odd = [(9000, None, 1), (9001, [0.0] * 24, 1), (9002, [None] + [1.0] * 23, 1), (9003, [float("nan")] * 24, 1), (9004, values[0], None), (9005, [], 1)]
    data = spark.createDataFrame([(i, v, g, "x") for i, v, g in rows + odd], "vec_id long, embedding array<double>, label int, node string")
    got = {r.vec_id: r for r in neighbours.near_vectors(data).collect()}
    assert len(got) == len(rows) + len(odd)
    v = np.array(values)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.array([g for _, _, g in rows])
    link = (v @ v.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(v), dtype=bool)
    found = sum(got[i].n_links for i, _, _ in rows)
    assert all(got[i].n_links <= link[i].sum() for i, _, _ in rows)
    assert found >= 0.97 * link.sum()
    for i, _, _ in odd:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    reach = np.arange(len(v))
    for _ in range(20):
        reach = np.array([min(reach[i], *reach[link[i]]) if link[i].any() else reach[i] for i in range(len(v))])
    assert np.mean([got[i].component_id == reach[i] for i in range(len(v))]) >= 0.99
    assert all(got[i].kept == (got[i].component_id == i) for i in range(len(v)))


def _groups_side_by_side():
    """Two tight groups of 20 around centres with cosine 0.95, so that all 40 vectors link with each other."""
    dice = np.random.default_rng(2)
    first, second = np.linalg.qr(dice.standard_normal((64, 2)))[0].T
    centres = np.repeat([first, 0.95 * first + np.sqrt(1 - 0.95**2) * second], 20, axis=0)
    return (centres + 0.005 * dice.standard_normal((40, 64))).tolist()


def test_links_between_tight_groups_are_found(spark):
    data = spark.createDataFrame([(i, v, 1) for i, v in enumerate(_groups_side_by_side())], "vec_id long, embedding array<double>, label int")
    got = neighbours.near_vectors(data).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(39, 0)}


def test_all_pairs_are_compared_when_the_search_misses_too_much(spark, monkeypatch):
    dice = np.random.default_rng(3)
    chain = np.cumsum(0.05 * dice.standard_normal((200, 24)), axis=0) + dice.standard_normal(24)
    data = spark.createDataFrame([(i, v, 1) for i, v in enumerate(chain.tolist())], "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    monkeypatch.setattr(neighbours, "_connect", lambda nodes, near, groups, *_: (near, groups))
    got = {r.vec_id: r for r in neighbours.near_vectors(data).collect()}
    v = chain / np.linalg.norm(chain, axis=1, keepdims=True)
    link = (v @ v.T >= 0.93) & ~np.eye(len(v), dtype=bool)
    reach = np.arange(len(v))
    for _ in range(len(v)):
        reach = np.minimum(reach, np.where(link, reach, len(v)).min(axis=1))
    assert [got[i].n_links for i in range(len(v))] == link.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(v))] == reach.tolist()


@pytest.mark.parametrize("crowd, pairs, alone", [(100, 50, 0), (0, 1, 2000)])
def test_missing_pairs_are_noticed(spark, monkeypatch, crowd, pairs, alone):
    """Neither a large group nor many vectors without links hide that a first search found no pair."""
    dice = np.random.default_rng(4)
    base = dice.standard_normal((pairs, 64))
    values = np.concatenate((base, base + 0.05, np.ones((crowd, 64)) + 0.01 * dice.standard_normal((crowd, 64)), dice.standard_normal((alone, 64))))
    data = spark.createDataFrame([(i, v, 1) for i, v in enumerate(values.tolist())], "vec_id long, embedding array<double>, label int")
    search = neighbours._connect

    def first_without_pairs(nodes, near, groups, min_cosine, seed):
        return search(nodes if seed else nodes.where(f"first_id >= {2 * pairs}"), near, groups, min_cosine, seed)

    monkeypatch.setattr(neighbours, "_connect", first_without_pairs)
    got = {r.vec_id: r for r in neighbours.near_vectors(data).collect()}
    assert all(got[i].n_links == 1 and got[i + pairs].component_id == i for i in range(pairs))


def test_empty_table(spark):
    data = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert neighbours.near_vectors(data).count() == 0
