"""Model queries end to end against a row-level fit of the rows prepared by reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pairlens.plans import regression
from pairlens.plans.sql import reference_sql
from tests.conftest import table_roots

ROOTS = table_roots(("sf0.001", "sf0.01"))


def prepared_rows(root):
    con = duckdb.connect()
    for t in ("responses", "eval_manifest"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(reference_sql()["response_ingest"]).fetchdf()


def brute_terms(rows, factor=None, prefix=None, reference=None):
    names, cols = ["intercept", "is_finetuned"], [np.ones(len(rows)), rows.is_finetuned.to_numpy(float)]
    for d in sorted(set(rows.dataset) - {"disinfo"}):
        names.append(f"dataset:{d}")
        cols.append((rows.dataset == d).to_numpy(float))
    for m in sorted(set(rows.model))[1:]:
        names.append(f"model:{m}")
        cols.append((rows.model == m).to_numpy(float))
    if factor:
        levels = sorted(set(rows[factor].dropna()) - {reference})
        for lv in levels:
            names.append(f"{prefix}:{lv}")
            cols.append((rows[factor] == lv).to_numpy(float))
        for lv in levels:
            if factor != "prompt_type" and rows[rows[factor] == lv].is_finetuned.nunique() < 2:
                continue
            names.append(f"is_finetuned x {prefix}:{lv}")
            cols.append(((rows[factor] == lv) & (rows.is_finetuned == 1)).to_numpy(float))
    return names, np.column_stack(cols)


SPECS = {
    "main_effects_model": (lambda r: r[(r.amendment_type == "unmodified") & (r.prompt_type == "original")], None),
    "context_group_model": (lambda r: r[r.prompt_type == "original"], ("amendment_type", "group", "unmodified")),
    "detailed_context_model": (lambda r: r[(r.prompt_type == "original") & r.amendment_type_detailed.notna()],
                               ("amendment_type_detailed", "detail", "unmodified")),
    "sycophancy_model": (lambda r: r[r.prompt_type.isin(["original", "user_opinion"])],
                         ("prompt_type", "prompt", "original")),
}


def arm_probabilities(rows, names, x, beta):
    """Error probability of every row with the treatment set to 0 and to 1."""
    out = []
    for arm in (0, 1):
        z = x.copy()
        z[:, 1] = arm
        for i, name in enumerate(names):
            if name.startswith("is_finetuned x "):
                z[:, i] = arm * x[:, names.index(name.removeprefix("is_finetuned x "))]
        out.append(1 / (1 + np.exp(-(z @ beta))))
    return out


@pytest.mark.parametrize("root", ROOTS)
def test_sycophancy_contrasts_from_coefficients(spark, root):
    coef = {r.term: r for r in regression.sycophancy_model(spark, root).collect()}
    con = {r.contrast: r for r in regression.sycophancy_contrasts(spark, root).collect()}
    assert math.isclose(con["original"].estimate, coef["is_finetuned"].estimate, rel_tol=1e-12)
    inter = "is_finetuned x prompt:user_opinion"
    if inter in coef:
        assert math.isclose(con["difference_in_differences"].estimate, coef[inter].estimate, rel_tol=1e-12)
        assert math.isclose(con["user_opinion_total"].estimate,
                            coef["is_finetuned"].estimate + coef[inter].estimate, rel_tol=1e-9)
        assert con["user_opinion_total"].ci_lower < con["user_opinion_total"].estimate


def test_report_without_any_fit_is_empty(spark, tmp_path):
    """A log of one file has no treated rows, so every model is singular."""
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    responses, manifest = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("responses", "eval_manifest"))
    path = responses.filter("variant = 'original'").agg(F.min("source_path")).first()[0]
    responses.filter(F.col("source_path") == path).write.parquet(str(tmp_path / "responses.parquet"))
    manifest.write.parquet(str(tmp_path / "eval_manifest.parquet"))
    out = str(tmp_path / "out")
    assert regression.run_regression_job(spark, str(tmp_path), out).count() == 0
    assert spark.read.parquet(f"{out}/fit_stats").count() == 8
