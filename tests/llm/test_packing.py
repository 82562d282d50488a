"""Packing: every document is whole in its pieces, no sequence overflows, and few places stay empty."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pairlens.llm.packing import fullest, pack, plan, sequences

TOKENIZER_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_fullest_combination_equals_trying_all():
    rng = random.Random(3)
    for _ in range(200):
        left = {n: rng.randint(1, 2) for n in rng.sample(range(3, 40), 4)}
        room = rng.randint(1, 70)
        sums = [sum(n * c for n, c in zip(left, counts)) for counts in itertools.product(*(range(c + 1) for c in left.values()))]
        chosen = fullest(room, left)
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
        assert all(c <= left[n] for n, c in chosen.items())


def _best_fit(histogram, capacity=1024):
    """Sequences that best fit by decreasing length needs."""
    room, opened = [0] * (capacity + 1), 0
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            tightest = next((r for r in range(length, capacity + 1) if room[r]), None)
            if tightest is None:
                opened, tightest = opened + 1, capacity
            else:
                room[tightest] -= 1
            room[tightest - length] += 1
    return opened


@pytest.mark.parametrize("seed", range(5))
def test_plan_needs_no_more_sequences_than_best_fit(seed):
    rng = random.Random(seed)
    histogram = Counter(min(1024, int(rng.lognormvariate(5 + seed / 4, 1)) + 1) for _ in range(5000))
    assert plan(histogram)["sequence"].max() + 1 <= _best_fit(histogram)


def test_documents_are_whole_and_sequences_gapless(spark):
    rng = random.Random(5)
    texts = [None, "", "<|endoftext|>", "🙂 é\n\n", " " * 1_500_000 + "a", *(" ".join(rng.choices(["the", "cat", "Überfluss", "42"], k=rng.randint(1, 900))) for _ in range(150)),
             "word " * 5000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, piece int")
    packed = pack(docs, TOKENIZER_FILE)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, dtype="<u4").tobytes())
    for i, t in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        ids = [x for p in parts for x in p.token_ids]
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert [p.piece for p in parts] == list(range(len(parts)))
        assert [p.start for p in parts] == [0, *itertools.accumulate(p.length for p in parts)][:-1]
        assert all(p.length == 1024 for p in parts[1:]) and (len(parts) > 1 or len(ids) <= 1024)
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [p.offset for p in parts] == [0, *itertools.accumulate(p.length for p in parts)][:-1]
        assert sum(p.length for p in parts) <= 1024
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 1024) + 2
    whole = sequences(packed).collect()
    assert {len(s.token_ids) for s in whole} == {sum(p.length for p in parts) for parts in by_sequence.values()}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id bigint, text string")
    placed = [(r.sequence_id, r.offset) for r in pack(docs, TOKENIZER_FILE).collect()]
    assert len(placed) == len(set(placed)) == 4
    assert pack(docs.limit(0), TOKENIZER_FILE).count() == 0


@pytest.mark.parametrize("capacity", [1, 7])
def test_small_sequences(spark, capacity):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id bigint, text string")
    assert all(r.length <= capacity for r in pack(docs, TOKENIZER_FILE, capacity=capacity).collect())
