"""Directly addressable codes: whole files and single tokens come back as they were written."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from pairlens.llm import token_codes
from pairlens.session import scratch_path

TOKENIZER_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_levels_give_back_every_id():
    rng = np.random.default_rng(7)
    for ids in (np.array([], dtype=np.int64), np.array([0]), np.array([2**32 - 1, 0, 255, 256, 65535, 65536]),
                rng.integers(0, 50_257, 5000), rng.integers(0, 300, 1537), np.full(1024, 256)):
        levels = token_codes.to_levels(ids)
        assert token_codes.all_tokens(levels).tolist() == ids.tolist()
        assert [token_codes.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_corpus_round_trip_and_random_access(spark, monkeypatch):
    monkeypatch.setattr(token_codes, "BLOCK_TOKENS", 500)
    rng = random.Random(8)
    texts = [None, "", "<|endoftext|>", "word " * 3000, *(" ".join(rng.choices(["a", "token", "Übung", "2027"], k=rng.randint(0, 60))) for _ in range(200))]
    names = rng.sample(range(-50, 5000), len(texts))
    docs = spark.createDataFrame(list(zip(names, texts, names)), "doc_id bigint, text string, part int")
    path = scratch_path(spark, "codes")
    token_codes.write_corpus(docs, TOKENIZER_FILE, path)
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    tokenizer.encode_special_tokens = True
    expected, corpus = {}, []
    for name, text in sorted(zip(names, texts), key=lambda x: x[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[name] = (len(corpus), len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()), ids)
        corpus += ids
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32, r.token_ids) for r in token_codes.read_documents(spark, path).collect()}
    assert got == expected
    asked = [0, 1, len(corpus) - 1, len(corpus), *rng.sample(range(len(corpus)), 50)]
    found = {r.position: r.token for r in token_codes.read_tokens(spark, path, spark.createDataFrame([(p,) for p in asked], "position bigint")).collect()}
    assert found == {p: corpus[p] for p in asked if p < len(corpus)}


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id bigint, text string")
    for table, n in ((docs, 3), (docs.limit(0), 0)):
        path = scratch_path(spark, "codes")
        token_codes.write_corpus(table, TOKENIZER_FILE, path)
        starts = sorted(r.start for r in token_codes.read_documents(spark, path).collect())
        assert starts == [0, 2, 4][:n]
