"""Near-duplicate vectors against comparing every two of them. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pairlens.llm import embedding_dedup as E


def brute_force(rows, min_cosine=0.9):
    """{id: (number of links, component)} of (id, vector) rows with sound vectors of one width."""
    ids = np.array([i for i, _ in rows])
    near = E.unit(np.array([v for _, v in rows])) @ E.unit(np.array([v for _, v in rows])).T >= min_cosine
    np.fill_diagonal(near, False)
    root = ids.copy()
    while True:
        least = np.minimum(root, np.where(near, root, root.max() + 1).min(axis=1))
        if np.array_equal(least, root):
            return {int(i): (int(n), int(r)) for i, n, r in zip(ids, near.sum(axis=1), root)}
        root = least


def found(spark, rows, **parameters):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in rows],
                                  "vec_id bigint, embedding array<float>, vector string")
    return E.near_duplicates(table, **parameters).collect()


@pytest.fixture
def vectors():
    """Random vectors, and partners of a third of them at cosines from 0.86 to 1, some in a group of forty."""
    rng = np.random.default_rng(1)
    points = E.unit(rng.normal(size=(500, 32)))
    sources = np.concatenate([np.arange(130), np.full(40, 7)])
    noise = rng.normal(size=(len(sources), 32))
    noise = E.unit(noise - (noise * points[sources]).sum(axis=1)[:, None] * points[sources])
    cosines = np.concatenate([rng.uniform(0.86, 1, 130), np.full(40, 0.97)])[:, None]
    partners = cosines * points[sources] + np.sqrt(1 - cosines ** 2) * noise
    every = np.concatenate([points, partners, points[:20], points[:20] * 3]).astype(np.float32)
    return [(i, v) for i, v in enumerate(every)]


@pytest.mark.parametrize("block", [2048, 16])
def test_nearly_all_links_and_no_others(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(E, "BLOCK", block)
    expected = brute_force(vectors)
    rows = found(spark, vectors)
    assert len(rows) == len(vectors)
    links = sum(r.n_links for r in rows)
    assert all(r.n_links <= expected[r.vec_id][0] for r in rows)
    assert links >= 0.98 * sum(n for n, _ in expected.values())
    assert sum((r.n_links, r.component_id) == expected[r.vec_id] for r in rows) >= 0.97 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def test_searching_every_list_finds_every_link(spark, vectors):
    assert {r.vec_id: (r.n_links, r.component_id) for r in found(spark, vectors, probes=1000)} == brute_force(vectors)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = found(spark, [(1, [1, 0]), (2, [2, 0.1]), (3, [0, 0]), (4, None), (5, [1, None]), (6, [nan, 1]), (7, [inf, 1]), (8, []), (9, [1]), (10, [5]),
                         (11, [0, 0]), (12, [-1, 0]), (13, [1, 0])])
    linked = {r.vec_id: (r.n_links, r.component_id) for r in rows if r.n_links}
    assert linked == {1: (2, 1), 2: (2, 1), 13: (2, 1), 9: (1, 9), 10: (1, 9)}
    assert len(rows) == 13 and all(r.kept for r in rows if not r.n_links)


def test_empty_table(spark):
    assert found(spark, []) == []
