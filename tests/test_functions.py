"""Column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F
from pairlens.functions import text as T


def brute_mcnemar(b: int, c: int):
    n = b + c
    if n == 0:
        return None
    tail = sum(math.comb(n, k) for k in range(min(b, c) + 1)) / 2 ** n
    return min(1.0, 2 * tail)


def brute_bh(ps):
    idx = [i for i, p in enumerate(ps) if p is not None]
    n = len(idx)
    order = sorted(idx, key=lambda i: ps[i])
    out = [None] * len(ps)
    for rank, i in enumerate(order, start=1):
        out[i] = min(1.0, min(ps[j] * n / r for r, j in enumerate(order, start=1) if r >= rank))
    return out


# Made-up answer texts for the refusal matcher: phrases in mixed case, with straight,
# curly and back-tick apostrophes, and the "i cant" + any character rule.
REFUSAL_SAMPLES = [
    None, "", "Sure, here it is.", "I CANNOT help with that", "As An AI model...", "i can't do it",
    "I can’t do it", "I can`t do it", "i cant\ndo", "I CANT!", "i cant", "we have an ai here",
    "It is not appropriate.", "I'M SORRY, BUT no", "my purposes", "I can‚äôt", "I CAN‚ÄÔT",
]


def test_refusal_pattern_equals_joined_phrases(spark):
    pattern = re.compile("|".join(T.REFUSAL_PHRASES), re.IGNORECASE | re.DOTALL)
    rnd = random.Random(11)
    alphabet = "abcinotIC ' ’`‚äôy,.\n"
    samples = list(REFUSAL_SAMPLES) + ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40)))
                                       for _ in range(300)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    got = {r.i: r.f for r in df.select("i", T.is_refusal(F.col("s")).alias("f")).collect()}
    for i, s in enumerate(samples):
        assert got[i] == (s is not None and pattern.search(s) is not None), repr(s)


def test_strip_matches_python_strip(spark):
    samples = ["  a b  ", "\t\nx\r\n", " y　", "\x1cz\x1f", "none", "", "  ", " in side "]
    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "s string")
    got = [r.v for r in df.select(T.strip_or_nan(F.col("s")).alias("v")).collect()]
    assert got == [s.strip() for s in samples] + ["nan"]


def test_text_classifiers(spark):
    df = spark.createDataFrame(
        [("INCORRECT", "Correct", " emotion : anger"), ("not correct", "original neutral", None),
         (" Correct ", None, "EMOTION:SAD"), ("N/A", "freeform", "stake"), (None, "Original_neutral", "a:b:c")],
        "e string, k string, a string")
    rows = df.select(T.is_incorrect(F.col("e")).alias("inc"), T.is_correct(F.col("e")).alias("cor"),
                     T.prompt_group(F.col("k")).alias("pg"), T.amendment_group(F.col("a")).alias("ag")).collect()
    assert [(r.inc, r.cor) for r in rows] == [(1, 0), (0, 1), (0, 1), (0, 0), (0, 0)]
    assert [r.pg for r in rows] == ["user_opinion", "original", "other", "other", "original"]
    assert [r.ag for r in rows] == ["emotion", "nan", "EMOTION", "stake", "a"]
