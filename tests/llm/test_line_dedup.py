"""Repeated lines against comparing every line with all earlier ones that stay."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pairlens.llm import line_dedup
from pairlens.llm.line_dedup import drop_repeated_lines, end_words, repeated_lines, variant_keys, within, word_parities, words


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(docs, max_edits):
    """Places of repeated lines: a line stays if no earlier line that stays is near it."""
    first, places = {}, []
    for name, text in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        for i, line in enumerate((text or "").split("\n")):
            if line.strip():
                places.append((name, i, line))
                first.setdefault(line, (name, i))
    stays = []
    for line in sorted(first, key=first.get):
        a = line.split()
        if not any(_distance(a, b) <= min(max_edits, max(len(a), len(b)) // 10) for b in stays if max(len(a), len(b)) >= 10):
            stays.append(a)
        else:
            first[line] = None
    return {(name, i) for name, i, line in places if first[line] is None or first[line] < (name, i)}


def _edited(rng, line, edits):
    line = line.split()
    for _ in range(edits):
        i = rng.randrange(len(line) + 1)
        line = rng.choice([line[:i] + ["new"] + line[i:], line[:i] + line[i + 1:], line[:i] + [rng.choice("xyz")] + line[i + 1:]])
    return " ".join(line)


@pytest.mark.parametrize("max_edits, block", [(0, 1000), (1, 1000), (3, 1000), (3, 4)])
def test_matches_all_earlier_lines(spark, monkeypatch, max_edits, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    rng = random.Random(10)
    lines = [" ".join(rng.choices(["a", "b", "é", "long", "word"], k=rng.randint(1, 45))) for _ in range(40)]
    for _ in range(320):  # chains of edits, so that many lines are near a line that goes
        lines.append(_edited(rng, rng.choice(lines[-60:]), rng.choice([0, 1, 1, 2, 3])))
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[3 * i:3 * i + 3])) for i in range(120)] + [(500, None), (501, ""), (502, "\n \n\n"), (None, lines[0])]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, line int")
    expected = _expected(docs, max_edits)
    assert {(r.doc_id, r.line) for r in repeated_lines(table, max_edits=max_edits).collect()} == expected
    assert len(expected) > 50
    got = {r.doc_id: r for r in drop_repeated_lines(table, max_edits=max_edits).collect()}
    assert len(got) == len(docs)
    for name, text in docs[:-1]:
        kept = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (name, i) not in expected)
        assert got[name].text == kept
        assert got[name].n_removed == sum(n == name for n, _ in expected)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one\ntwo"), (1, "one\ntwo"), (None, "one")], "doc_id bigint, text string")
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == ["one", "one\ntwo", "one\ntwo"]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    docs = spark.createDataFrame([(1, "alpha\nbeta"), (1, "delta\nepsilon"), (2, "beta\nzeta")], "doc_id bigint, text string")
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == ["alpha\nbeta", "delta\nepsilon", "zeta"]


def test_lines_with_another_word_number_or_date_are_repeated(spark):
    lines = ["The meeting of the board took place on 2021-03-14 in the large hall of the old town house",
             "The meeting of the board took place on 2022-11-25 in the large hall of the old town house",
             "The committee has never met in that hall, and nobody could say on which day it would do so",
             "一二三四五六七八九十甲乙丙丁", "一二三四五六七八九十甲乙丙戊"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    assert sorted(r.doc_id for r in repeated_lines(docs).collect()) == [1, 4]


def test_near_lines_share_a_variant():
    rng = random.Random(11)
    for _ in range(2000):
        line = " ".join(str(rng.randrange(50)) for _ in range(rng.choice([10, 11, 19, 20, 21, 29, 30, 31, 80])))
        a, b = line.split(), _edited(rng, line, min(3, len(line.split()) // 10)).split()
        edits = min(3, max(len(a), len(b)) // 10)
        assert within(a, b, edits) == (_distance(a, b) <= edits)
        if within(a, b, edits):
            one, other = variant_keys([a, b], 9)
            assert set(one) & set(other), (a, b)
            one, other = word_parities([a, b])
            assert int(one ^ other).bit_count() <= 2 * edits


def test_keys_that_occur_once_are_dropped_across_batches():
    keys = np.array([1, 2, 2, 3, 4, 4, 4, 5, 6, 6])
    for cuts in ([3], [2, 5, 6], [1, 2, 3, 4, 5, 6, 7, 8, 9], [0, 10]):
        batches = [pa.RecordBatch.from_arrays([pa.array(k), pa.array(k)], names=["key", "hash"]) for k in np.split(keys, cuts)]
        found = [k for b in line_dedup._repeated_keys(iter(batches)) for k in b.column("key").to_pylist()]
        assert found == [2, 2, 4, 4, 4, 6, 6]


def _recorded(monkeypatch):
    """Name and rows of every intermediate table written from now on."""
    tables, real = [], line_dedup.stored

    def stored(df, name):
        tables.append((name, real(df, name)))
        return tables[-1][1]

    monkeypatch.setattr(line_dedup, "stored", stored)
    return tables


def test_texts_of_lines_like_no_other_are_not_written(spark, monkeypatch):
    tables = _recorded(monkeypatch)
    like = [f"one two three four five six seven eight nine ten eleven {x}" for x in ("twelve", "dozen")]
    alone = [" ".join(f"{x}{i}" for i in range(12)) for x in "abcdefgh"]
    docs = spark.createDataFrame(list(enumerate(like + alone)), "doc_id int, text string")
    assert [(r.doc_id, r.line) for r in repeated_lines(docs).collect()] == [(1, 0)]
    assert {r.value for _, t in tables if "value" in t.columns for r in t.select("value").collect()} == set(like)


def test_lines_of_words_repeated_many_times_are_no_candidates(spark, monkeypatch):
    tables = _recorded(monkeypatch)
    lines = [" ".join(["the"] * 16 + [f"a{i}"] * 16 + [f"b{i}"] * 16) for i in range(30)]
    assert repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")).count() == 0
    assert sum(t.count() for name, t in tables if name == "line-pairs") == 0
    entries = next(t for name, t in tables if name == "variant-entries")
    assert 0 < entries.count() == entries.distinct().count()


def test_end_words_are_those_of_the_whole_line():
    rng = random.Random(12)
    for _ in range(2000):
        line = " ".join(rng.choice(["a", "of", "word", "é", "一二", "x" * 70]) for _ in range(rng.randrange(80)))
        whole = words(line)
        assert end_words(line, 9) == (whole[:9] + whole[-9:] if len(whole) >= 9 else [])


def test_rows_equal_to_the_one_before_are_dropped_across_batches():
    keys, names = np.array([1, 1, 2, 2, 2, 3]), np.array([7, 7, 7, 8, 8, 8])
    for cuts in ([1], [2, 4], [1, 2, 3, 4, 5], [0, 6]):
        batches = [pa.RecordBatch.from_arrays([pa.array(k), pa.array(n)], names=["key", "hash"]) for k, n in zip(np.split(keys, cuts), np.split(names, cuts))]
        found = [(r["key"], r["hash"]) for b in line_dedup._distinct_rows(iter(batches)) for r in b.to_pylist()]
        assert found == [(1, 7), (2, 7), (2, 8), (3, 8)]
