"""All stages of the corpus pipeline on a small table. The documents are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "the house and water with good people under this small light which they have seen near old trees".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def documents(labelled):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(30)]
    texts += [texts[0], texts[1].replace(" ", "  "), texts[2] + " end", None, "", "12 34 !?", "Write to someone@mail.example or +49 30 1234567 " + texts[3][::-1]]
    return [(i, t, "en" if labelled and i % 2 else None, "web", 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_clean_documents(spark, labelled):
    rows = documents(labelled)
    docs = spark.createDataFrame(rows, SCHEMA)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left.append({r.doc_id: r.text for r in docs.collect()})
    languages, exact, near, clean = left
    assert set(languages) == set(range(37)) - {33, 34, 35}
    assert set(exact) == set(languages) - {30, 1}  # of two texts equal but for blanks the longer one stays
    assert set(near) <= set(exact) and {0, *range(4, 30), 36} <= set(near)
    assert set(clean) == set(near)
    assert all(clean[i] == rows[i][1] for i in clean if i != 36)
    assert clean[36].startswith("Write to [EMAIL] or [PHONE] ")
    places = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in places} == set(clean)


def test_empty_table_and_whole_run(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
    spark.createDataFrame(documents(True), SCHEMA).write.parquet(str(tmp_path / "some/documents.parquet"))
    assert 27 <= corpus_pipeline.run(spark, str(tmp_path / "some")).select("doc_id").distinct().count() <= 32
