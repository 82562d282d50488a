"""Byte-level BPE against ``tiktoken`` on the same vocabulary, and round trips."""

import base64
import os
import random

import tiktoken
from pyspark.sql import functions as F

from pairlens.llm.byte_bpe import decoded, encode
from pairlens.llm.tokenizer import SPLIT_PATTERN

RANK_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_and_bytes_return(spark):
    with open(RANK_FILE, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    expected = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    letters = "aaabcdeéüßñ中文日本ж🙂0123  \n\t.,-'"
    texts = [None, "", " ", "don't  stop", "<|endoftext|>", "a" * 5000, "ab" * 3000, "́x", " " * 3000,
             *("".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(300)),
             *("".join(rng.choices("aeinrst", k=rng.randint(1, 500))) for _ in range(100)),
             *("".join(chr(rng.choice([rng.randrange(0x20, 0xD800), rng.randrange(0xE000, 0x30000)])) for _ in range(80)) for _ in range(50))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, result int")
    encoded = encode(docs, RANK_FILE).select("row.doc_id", "result.ids")
    rows = encoded.withColumn("bytes", decoded(encoded, F.col("ids"), RANK_FILE)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == expected.encode_ordinary(text), text[:50]
        assert bytes(r.bytes) == text.encode()
    assert encode(docs.limit(0), RANK_FILE).count() == 0
