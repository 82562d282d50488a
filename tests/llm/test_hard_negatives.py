"""Hard negatives against comparing every two vectors. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairlens.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def brute_force(rows, positives=5, negatives=3):
    sound = [(i, [math.floor(256 * float(x)) for x in v], y) for i, v, y, _ in rows
             if y is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, v, y in sound:
        if i % 10:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(v, w)), j, z) for j, w, z in sound if j != i and len(w) == len(v))
        for s, j, _ in [r for r in ranked if r[2] == y][:positives]:
            hard = [(n, t) for t, n, z in ranked if z != y and 50 * -s <= 100 * -t <= 95 * -s][:negatives]
            found += [(i, j, rank, n, -s, -t) for rank, (n, t) in enumerate(hard, 1)]
    return sorted(found)


def mined(spark, rows):
    return sorted(tuple(r) for r in H.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect())


def random_rows(n, width=24, labels=4, clusters=6):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(clusters, width))
    points = centres[rng.integers(0, clusters, n)] + 0.6 * rng.normal(size=(n, width))
    return [(i, [float(x) for x in np.float32(p)], int(rng.integers(0, labels)), "x") for i, p in enumerate(points)]


@pytest.mark.parametrize("pack_rows", [2048, 40])
def test_same_rows_as_comparing_all(spark, monkeypatch, pack_rows):
    monkeypatch.setattr(H, "PACK_ROWS", pack_rows)
    monkeypatch.setattr(H, "RUN_PACKS", 1)
    rows = random_rows(300)
    expected = brute_force(rows)
    assert len(expected) > 200
    assert mined(spark, rows) == expected


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1, None), (1, [1.0, 0.5], 1, None), (2, [1.0, 0.5], 1, None), (3, [0.9, 0.3], 2, None), (4, [0.9, 0.3], 2, None),
            (5, [0.8, 0.5], 2, None), (6, [0.7, 0.7], None, None), (7, None, 2, None), (8, [None, 1.0], 2, None), (9, [nan, 1.0], 2, None),
            (10, [inf, 1.0], 1, None), (11, [], 2, None), (12, [1.0], 2, None), (20, [-1.0, -1.0], 2, None), (30, [0.0, 0.0], 2, None),
            (40, [3e6, 1.0], 1, None), (41, [2e6, 1.0], 2, None)]
    assert mined(spark, rows) == brute_force(rows)
    assert mined(spark, []) == []


def test_intervals_hold_every_product_and_are_narrow():
    rng = np.random.default_rng(4)
    for width in (3, 64, 100):
        vectors = np.floor(256 * rng.normal(size=(200, width)))
        pack = H.Pack(np.arange(200), np.zeros(200), vectors, np.empty((200, 0))).encoded()
        low, high = H.product_intervals(pack, pack)
        exact = vectors @ vectors.T
        assert ((low <= exact) & (exact <= high)).all()
        lengths = np.linalg.norm(vectors, axis=1)
        assert np.median((high - low) / np.outer(lengths, lengths)) < 0.6
