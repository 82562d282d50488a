"""Byte-level BPE encoding and decoding over a segment tree of pair ranks.

A word starts as single bytes. The leaves of a tree over its positions hold the
rank of the pair that starts there, every inner node the smaller of its two
children, so the root is the leftmost pair of lowest rank. A merge changes three
leaves (the merged pair, the one before it and the one it swallows) and the path
above each, which takes logarithmic time. Words of similar length are encoded
together: one array holds all their trees.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.llm.texts import map_texts

# The matches of ``tokenizer.SPLIT_PATTERN``, found sooner: the commonest kind comes first, and no run gives back what it took.
WORDS = r"""\x20?\p{L}++|\x20?\p{N}++|'(?:[stmd]|re|ve|ll)|\x20?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s++"""
NO_PAIR = np.int64(1) << np.int64(60)
# Words whose ids a worker remembers, and tree leaves it builds at once.
REMEMBERED_WORDS = 300_000
LEAVES_AT_ONCE = 1 << 19


class ByteBPE:
    """A vocabulary of byte strings with their ranks, which are the token ids."""

    def __init__(self, rank_lines: bytes):
        """``rank_lines``: one base64 token and its rank per line."""
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.split = regex.compile(WORDS)
        self.size = max(self.ranks.values()) + 1
        self.tokens = np.full(self.size, None, dtype=object)
        self.tokens[list(self.ranks.values())] = list(self.ranks)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        # First ranks by two bytes; 256 stands for the end of a word.
        self.byte_pairs = np.full((257, 257), NO_PAIR)
        self.byte_pairs[:256, :256] = self._rank(self.byte_ids[:, None], self.byte_ids)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts, each match of the split pattern encoded for itself.

        The new words of all texts are encoded together, which costs far less than text by text.
        """
        words = [self.split.findall(text) for text in texts]
        distinct = set().union(*words)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = distinct
        self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype="<i4") for w in words]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())

    def _learn(self, words: set[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode("utf-8", "replace")
            rank = self.ranks.get(data)
            if rank is not None:
                self.known[word] = rank.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((word, data))
        for width, group in by_width.items():
            step = max(1, LEAVES_AT_ONCE // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                for (word, _), ids in zip(part, self._merge([data for _, data in part], width)):
                    self.known[word] = ids

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; ``NO_PAIR`` where it cannot be merged or an id is missing (-1)."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids (as little-endian 32-bit integers) of words of at most ``width`` bytes, a power of two."""
        n, spots = len(words), np.arange(width)
        lengths = np.array([len(w) for w in words])
        values = np.full((n, width + 1), 256)
        values[:, :width][spots < lengths[:, None]] = np.frombuffer(b"".join(words), dtype=np.uint8)
        ids = np.append(self.byte_ids, -1)[values]  # the last column stands for "no neighbour"
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.concatenate([[width], np.arange(width)]), (n, 1))
        # Node 1 is the root, nodes width to 2 * width - 1 are the leaves; a value is rank * width + position.
        tree = np.full((n, 2 * width), NO_PAIR)
        first = self.byte_pairs[values[:, :-1], values[:, 1:]]
        tree[:, width:] = np.where(first < NO_PAIR, first * width + spots, NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            at = best % width
            gone = after[rows, at]
            ids[rows, at] = best // width
            ids[rows, gone] = -1
            following = after[rows, gone]
            after[rows, at] = following
            before[rows, following] = at
            previous = before[rows, at]
            three = np.concatenate([rows, rows, rows])
            leaf = np.concatenate([at, gone, previous])
            right = np.concatenate([following, gone, at])
            value = self._rank(ids[three, leaf], ids[three, right])
            real = leaf < width
            three, leaf, value = three[real], leaf[real], value[real]
            tree[three, width + leaf] = np.where(value < NO_PAIR, value * width + leaf, NO_PAIR)
            node = (width + leaf) >> 1
            for _ in range(width.bit_length() - 1):
                tree[three, node] = np.minimum(tree[three, 2 * node], tree[three, 2 * node + 1])
                node >>= 1
            rows = rows[tree[rows, 1] < NO_PAIR]
        return [row[row >= 0].astype("<i4").tobytes() for row in ids[:, :width]]


_loaded: dict[int, ByteBPE] = {}


def _vocabulary(rank_lines: bytes) -> ByteBPE:
    """The vocabulary, built once per Python worker."""
    key = hash(rank_lines)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBPE(rank_lines)
    return _loaded[key]


def _shared_ranks(df: DataFrame, rank_file: str):
    """The rank file (under 1 MB), read on the driver and sent to the executors."""
    with open(rank_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``row`` (the kept columns) and ``result.ids``: token ids of every whole text. Null counts as empty."""
    ranks = _shared_ranks(docs, rank_file)

    def run(texts):
        vocabulary = _vocabulary(ranks.value)
        ids = vocabulary.encode([t or "" for t in texts])
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        values = pa.array(np.concatenate(ids) if ids else np.empty(0, dtype=np.int32), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), values)], names=["ids"])

    return map_texts(docs, run, "struct<ids: array<int>>", text, keep)


def decoded(df: DataFrame, ids: Column, rank_file: str) -> Column:
    """The bytes that a column of token ids of ``df`` stands for; null stays null."""
    ranks = _shared_ranks(df, rank_file)

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(ranks.value)
        return column.map(lambda row: None if row is None else vocabulary.decode(row))

    return decode(ids)
