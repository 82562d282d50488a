"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from pairlens.plans import responses
from tests.conftest import table_roots

ROOTS = table_roots(("sf0.01", "sf0.1", "odd"))


def _con(root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW responses AS SELECT * FROM read_parquet('{root}/responses.parquet')")
    return con


@pytest.mark.parametrize("root", ROOTS)
def test_approx_distinct_keys_error(spark, root):
    exact = dict(((m, d), n) for m, d, n in _con(root).execute("""
        SELECT model, dataset, count(DISTINCT CASE dataset WHEN 'disinfo' THEN prompt_disinfo
               WHEN 'medqa' THEN original_question ELSE content_key END) FROM responses GROUP BY ALL""").fetchall())
    got = {(r.model, r.dataset): r.approx_keys for r in responses.approx_distinct_keys(spark, root).collect()}
    assert set(got) == set(exact)
    within = 0
    for k, n in exact.items():
        if n < 100:
            assert abs(got[k] - n) <= 2, (k, got[k], n)
            within += 1
        elif abs(got[k] - n) <= 0.05 * n:
            within += 1
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("root", ROOTS)
def test_approx_length_quantiles_rank_error(spark, root):
    rows = _con(root).execute("""
        WITH lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) rn
                                      FROM responses) WHERE rn = 1)
        SELECT model, variant, list_sort(list(length(output))) FROM lines WHERE output IS NOT NULL GROUP BY ALL
    """).fetchall()
    exact = {(m, v): lens for m, v, lens in rows}
    got = {(r.model, r.variant): r for r in responses.approx_length_quantiles(spark, root).collect()}
    assert set(got) == set(exact)
    for key, lens in exact.items():
        n = len(lens)
        r = got[key]
        assert r.n == n
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in lens if x < value) + 1
            hi = sum(1 for x in lens if x <= value)
            assert value in lens
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, q, value, lo, hi, target)
