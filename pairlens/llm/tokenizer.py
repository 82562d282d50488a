"""Encoding with a byte-level BPE vocabulary file of the ``tokenizers`` library.

The file is read with ``tokenizers``; the merging itself is done by ``tiktoken``,
which gives the same ids from the same vocabulary about six times as fast. Texts
that its pattern matcher gives up on (runs of a million blanks) go to ``tokenizers``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

END_OF_DOCUMENT = 2
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encode_function(vocabulary: str) -> Callable[[str], np.ndarray]:
    tokenizer, byte_of = Tokenizer.from_str(vocabulary), _byte_of_character()
    tokenizer.encode_special_tokens = True
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], Callable[[str], np.ndarray]]:
    """A function for Spark tasks that returns the encode function of a vocabulary file.

    The driver reads the file (about 1.5 MB) and sends it to the executors, which
    need not see its path. A special token's name in a text is ordinary text, so no
    document can forge the end of another.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    return lambda: _encode_function(shared.value)
