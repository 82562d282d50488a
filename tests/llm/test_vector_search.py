"""Exact search against sorting all products."""

import math
import random

from pairlens.llm import vector_search


def _expected(vectors, asked, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])) if q in whole else []
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_matches_sorting_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    monkeypatch.setattr(vector_search, "SHARDS_PER_RUN", 3)
    rng = random.Random(9)
    vectors = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.251, 1.0]) for _ in range(4)]) for i in range(900)]
    vectors += [(900, None), (910, []), (920, [math.nan, 1.0, 1.0, 1.0]), (930, [None, 1.0, 1.0, 1.0]), (940, [math.inf] * 4), (950, [1.0, 2.0]), (951, [3.0, 4.0]),
                (960, [1e12, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id bigint, embedding array<double>, rank int")
    found = vector_search.search(table, table.filter("vec_id % 10 = 0"), k=5)
    huge = {960}  # its scores pass the range that floating point holds exactly
    assert {tuple(r) for r in found.collect()} == _expected(vectors, [i for i, _ in vectors if i % 10 == 0], 5)
    assert huge <= {r.query_id for r in found.collect()}


def test_fewer_candidates_than_asked_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id bigint, embedding array<float>")
    assert {tuple(r) for r in vector_search.search(table, table, k=5).collect()} == {(1, 1, 2, 131072), (2, 1, 1, 131072)}
    assert vector_search.search(table.limit(0), table, k=5).count() == vector_search.search(table, table.limit(0), k=5).count() == 0
