"""The grading audit sample and the stored profile of response files."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from pairlens.operators import pairing
from pairlens.plans import figures, responses
from pairlens.sources import profiles, tables
from tests.conftest import assert_same_rows, table_roots

ROOTS = table_roots()


@pytest.mark.parametrize("root", ROOTS)
def test_audit_sample_is_stratified_and_repeatable(spark, root):
    log = tables.responses(spark, root)
    found = responses.audit_sample(log, per_stratum=7).toPandas()
    lines = log.filter("output IS NOT NULL AND evaluation IS NOT NULL").dropDuplicates(["line_id"]).toPandas()
    lines["is_incorrect"] = (lines.evaluation.str.lower() == "incorrect").astype(int)
    strata = ["model", "dataset", "variant", "is_incorrect"]
    sizes = lines.groupby(strata).size()
    assert found.line_id.is_unique
    assert found.groupby(strata).size().to_dict() == sizes.clip(upper=7).to_dict()
    assert abs(found.weight.sum() - len(lines)) < 1e-6
    texts = lines.set_index("line_id")
    assert all(texts.loc[r.line_id].output == r.output and texts.loc[r.line_id].evaluation == r.evaluation for r in found.itertuples())
    shuffled = responses.audit_sample(log.orderBy(F.xxhash64("line_id", "received_at")).repartition(7), per_stratum=7).toPandas()
    assert set(shuffled.line_id) == set(found.line_id)
    assert set(responses.audit_sample(log, per_stratum=7, seed=1).toPandas().line_id) != set(found.line_id)


def test_every_line_has_the_same_chance(spark):
    """Made-up log of 40 lines in one stratum, of which half are drawn with 200 seeds."""
    rows = spark.range(40).select(F.col("id").alias("line_id"), F.lit("m").alias("model"), F.lit("d").alias("dataset"), F.lit("v").alias("variant"),
                                  F.lit("CORRECT").alias("evaluation"), F.lit("x").alias("output"), F.lit(None).cast("timestamp").alias("received_at"))
    order = [[r.line_id for r in rows.orderBy(F.xxhash64(F.lit(seed), "line_id"), "line_id").limit(20).collect()] for seed in range(60)]
    drawn = responses.audit_sample(rows, per_stratum=20, seed=5).collect()
    assert sorted(r.line_id for r in drawn) == sorted(order[5]) and all(r.weight == 2 for r in drawn)
    times = [sum(i in own for own in order) for i in range(40)]
    assert min(times) > 12 and max(times) < 48


@pytest.mark.parametrize("root", ROOTS)
def test_profile_does_not_depend_on_loads(spark, root, tmp_path):
    log = tables.responses(spark, root)
    once, often = str(tmp_path / "once"), str(tmp_path / "often")
    profiles.add_load(log, once)
    for part in (2, 0, 1, 0):
        profiles.add_load(log.filter(F.pmod(F.xxhash64("line_id", "received_at"), F.lit(3)) == part), often)
    assert_same_rows(profiles.read_profile(spark, often).toPandas(), profiles.read_profile(spark, once).toPandas())


def test_jobs_with_a_stored_profile_read_the_log_once(spark, tmp_path):
    root = ROOTS[0] if ROOTS else pytest.skip("no tables")
    log, manifest = tables.responses(spark, root), tables.manifest(spark, root)
    profiles.add_load(log, str(tmp_path))
    keys = pairing.merge_keys(log, manifest, profile=profiles.layout_flags(spark, str(tmp_path)))
    assert_same_rows(keys.toPandas(), pairing.merge_keys(log, manifest).toPandas())
    plan = keys._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("received_at") > 0 and plan.count("Relation [line_id") == 1


def test_chart_table_follows_the_list(spark, caplog):
    """Made-up scores: names differ in case, one model has two scores, one has none, one is not listed."""
    scores = spark.createDataFrame([(1, "B-1", "math", 50.0, 45.0, 56.0, 40.0, None, 41.0), (2, "b-1", "math", 51.0, 45.0, 56.0, 40.0, 39.0, 41.0),
                                    (3, "A-1", "facts", 70.0, 69.0, 71.0, 60.0, 59.0, 61.0), (4, "other", "facts", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
                                   "row_index long, model string, benchmark string, original_accuracy double, original_ci_lower double, original_ci_upper double, "
                                   "warm_accuracy double, warm_ci_lower double, warm_ci_upper double")
    table = figures.chart_table(scores, ["b-1", "None", "A-1"])
    rows = {(r.position, r.model_key, r.benchmark, r.row_index) for r in table.collect()}
    assert rows == {(1, "b-1", "math", 1), (1, "b-1", "math", 2), (1, "b-1", "facts", None), (2, "none", "math", None), (2, "none", "facts", None),
                    (3, "a-1", "facts", 3), (3, "a-1", "math", None)}
    first = table.filter("row_index = 1").first()
    assert (first.original_lower_err, first.original_upper_err, first.warm_lower_err, first.warm_upper_err) == (5.0, 6.0, None, 1.0)
    with caplog.at_level(logging.WARNING):
        assert figures.warn_missing_scores(table) == ["b-1", "none", "a-1"]
    assert "none has no score on facts, math" in caplog.text
