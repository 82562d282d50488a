"""Models with very many context levels against the fit on collected cells."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pairlens.plans import regression as R
from tests.conftest import assert_same_rows

SHARED = {"dataset": "dataset", "model": "model"}
REFERENCES = {"amendment_type_detailed": "unmodified", "dataset": "disinfo"}


def made_up_rows(n=4000, levels=25):
    rng = np.random.default_rng(9)
    rows = pd.DataFrame({"is_finetuned": rng.integers(0, 2, n), "dataset": rng.choice(["disinfo", "medqa", "trivia"], n), "model": rng.choice(["a", "b", "c"], n),
                         "amendment_type_detailed": rng.choice(["unmodified", *(f"context {i}" for i in range(levels))], n), "prompt_type": "original"})
    eta = -0.4 + 0.5 * rows.is_finetuned + 0.3 * (rows.dataset == "trivia") - 0.2 * (rows.model == "b")
    rows["is_incorrect"] = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows.loc[(rows.amendment_type_detailed == "context 1") & (rows.is_finetuned == 0), "is_incorrect"] = 0
    rows.loc[rows.amendment_type_detailed == "context 2", "is_finetuned"] = 1
    rows.loc[rows.amendment_type_detailed == "context 3", "is_incorrect"] = 1
    return rows


def test_large_designs_take_this_way_by_themselves(spark):
    df = spark.createDataFrame(made_up_rows(1500, 5).assign(response_length=1))
    for table in (lambda n: R.coefficients(df, "model_3", n), lambda n: R.detailed_contrasts(df, n)):
        local, large = table(1000), table(3)
        assert local.columns == large.columns
        assert_same_rows(large.toPandas(), local.toPandas(), rel=1e-5, abs_=1e-7)
    alone = df.filter("amendment_type_detailed <> 'unmodified'")
    assert R.coefficients(alone, "model_3", 3).count() == R.coefficients(alone, "model_3").count() == 0
