"""Exact deduplication against a dictionary of normalised texts."""

import hashlib
import re

from pairlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

TEXTS = ["a b c", "abc", "a\tb\nc  ", "abd", None, "", " \r\n", "a bc", "Abc", "x" * 200_000, "x" * 100_000 + " " + "x" * 100_000,
         "a b c", "déjà vu", "déjàvu", "🙂 🙂", "🙂🙂 "]
SCHEMA = "doc_id bigint, text string, row int, kept string, id string, maybe int, p0 int"


def _table(spark, texts):
    return spark.createDataFrame([(i, t, i, "k", "x", 1, 2) for i, t in enumerate(texts, 10)], SCHEMA)


def _expected(texts):
    groups = {}
    for i, t in enumerate(texts, 10):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}


def test_groups_match_a_dictionary(spark):
    texts = TEXTS + ["same"] * 3000 + [f"text {i}" for i in range(2000)]
    assert {tuple(r) for r in exact_duplicates(_table(spark, texts)).collect()} == _expected(texts)


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    docs = _table(spark, TEXTS)
    kept = drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, *_, stays, _ in _expected(TEXTS) if stays)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a "), (None, "a"), (None, "a"), (3, None)], "doc_id bigint, text string")
    assert sorted(drop_exact_duplicates(docs).collect(), key=str) == sorted([(2, "a "), (3, None), (None, "a"), (None, "a")], key=str)
    assert exact_duplicates(docs.filter("doc_id IS NULL")).filter("kept AND keep_id IS NULL").count() == 2
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
