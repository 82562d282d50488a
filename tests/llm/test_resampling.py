"""Importance resampling: the sample has the asked size and resembles the target."""

import random

from pairlens.llm.resampling import resample, smallest_kept


def test_kth_largest(spark):
    rng = random.Random(14)
    values = [rng.choice([rng.randint(-10**9, 10**9), 5]) for _ in range(500)]
    table = spark.createDataFrame([(v,) for v in values], "v bigint")
    for k in (1, 2, 250, 500):
        assert smallest_kept(table, "v", k) == sorted(values, reverse=True)[k - 1]
    assert smallest_kept(table, "v", 501) is None and smallest_kept(table.limit(0), "v", 1) is None


def test_sample_resembles_target(spark):
    rng = random.Random(15)
    good, bad = "careful clear lesson about rivers".split(), "buy click now cheap offer".split()
    rows = [(i, " ".join(rng.choices(good if i % 4 == 0 else bad, k=rng.randint(5, 60)))) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "..")], "doc_id bigint, text string").selectExpr("*", "1 AS log_weight")
    targets = spark.createDataFrame([(i,) for i in range(0, 400, 4)], "doc_id bigint")
    result = resample(docs, targets, 0.2)
    kept = [r.doc_id for r in result.collect() if r.sampled]
    assert result.count() == 803 and len(kept) == round(0.2 * 803)
    assert sum(i % 4 == 0 for i in kept) > 0.95 * len(kept)  # unlabelled good documents included
    assert any(i > 400 for i in kept)
    assert sorted(r.doc_id for r in resample(docs, targets, 0.2).collect() if r.sampled) == sorted(kept)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id bigint, text string")
    targets = docs.select("doc_id")
    assert {(r.doc_id, r.sampled) for r in resample(docs, targets, 1.0).collect()} == {(1, True), (None, True)}
    assert resample(docs.limit(0), targets, 0.5).count() == 0
    assert resample(docs, targets.limit(0), 0.0).filter("sampled").count() == 0
