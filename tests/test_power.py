"""Power of the exact McNemar test and the discordant pairs needed, against their definitions."""

from __future__ import annotations

import math
from fractions import Fraction
from statistics import NormalDist

import pytest
from pairlens.plans import significance
from tests.conftest import table_roots

ALPHA = 0.05


def brute_power(b: int, c: int, alpha: float = ALPHA):
    """Sum the Binomial(n, b/n) mass of every outcome the exact test rejects."""
    n = b + c
    if n == 0:
        return None
    share = b / n
    a = Fraction(alpha)
    # Exact null tails: cum[m] = sum_{i <= m} C(n, i); the p-value of outcome k is
    # min(1, 2 cum[min(k, n - k)] / 2^n).
    cum, coef, run = [], 1, 0
    for i in range(n // 2 + 1):
        run += coef
        cum.append(run)
        coef = coef * (n - i) // (i + 1)
    total = 0.0
    for k in range(n + 1):
        m = min(k, n - k)
        if min(Fraction(1), Fraction(2 * cum[m], 2 ** n)) < a:
            if share in (0.0, 1.0):
                total += 1.0 if k == round(share * n) else 0.0
            else:
                total += math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                                  + k * math.log(share) + (n - k) * math.log(1 - share))
    return total


def brute_needed(b: int, c: int, alpha: float = ALPHA, power: float = 0.8):
    n = b + c
    if n == 0 or 2 * b == n:
        return None
    s = b / n
    z_a, z_b = NormalDist().inv_cdf(1 - alpha / 2), NormalDist().inv_cdf(power)
    return math.ceil(((z_a / 2 + z_b * math.sqrt(s * (1 - s))) / abs(s - 0.5)) ** 2)


# Made-up discordant counts: empty, one-sided, tied, tiny, and large enough to stress log space.
COUNTS = [(0, 0), (0, 1), (1, 0), (0, 5), (6, 0), (3, 3), (1, 2), (2, 9), (10, 4), (17, 30),
          (40, 40), (120, 80), (301, 250), (900, 1100), (2500, 2400)]


@pytest.mark.parametrize("root", table_roots(), ids=lambda r: r.rsplit("/", 1)[-1])
def test_category_power_query(spark, root):
    got = significance.category_power(spark, root).toPandas()
    ref = significance.mcnemar_exact(spark, root).toPandas()
    ref = ref[(ref.b + ref.c) > 0]
    assert len(got) == len(ref)
    merged = got.merge(ref, on=["manifest_id", "test_type", "category"], suffixes=("", "_ref"))
    assert len(merged) == len(ref)
    for r in merged.itertuples(index=False):
        assert (r.b, r.c) == (r.b_ref, r.c_ref)
        assert r.discordant == r.b + r.c
        assert r.exact_power == pytest.approx(brute_power(int(r.b), int(r.c)), rel=1e-9, abs=1e-12)
        need = brute_needed(int(r.b), int(r.c))
        assert (need is None and math.isnan(r.needed_discordant)) or r.needed_discordant == need
        assert bool(r.enough_pairs) == (need is not None and need <= r.b + r.c)
