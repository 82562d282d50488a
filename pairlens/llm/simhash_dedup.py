"""Near-duplicate detection by SimHash fingerprints within a small Hamming distance.

Finding neighbours: two fingerprints that differ in at most d bits, cut into
``d // 2 + 1`` segments, have one segment that differs in at most one bit. Every
fingerprint is indexed under each of its segments with each single bit wiped
out, so such a pair shares a key. Fingerprints under one key are compared in
full, and only the links that hold a group together are passed on, never all
pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairlens.llm import bloom
from pairlens.llm.components import connected_components
from pairlens.llm.storage import stored
from pairlens.llm.texts import map_texts

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints of one key that are compared at once; larger groups are cut into
# blocks of this size and compared block against block.
BLOCK = 512


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set when over half of the shingle hashes have it (repeats count)."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, runs)], dtype="<u8")
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """Bitwise majority. Sums bit b of all eight bytes at once, in rows of 255 so that no byte overflows."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, dtype="<u8")
    padded[: len(hashes)] = hashes
    ones = np.empty((8, 8), dtype=np.int64)  # byte, bit
    for bit in range(8):
        lanes = ((padded >> np.uint64(bit)) & np.uint64(0x0101010101010101)).reshape(-1, 255).sum(axis=1)
        ones[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((2 * ones > len(hashes)).ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for every row; null and blank texts give 0."""

    def run(texts):
        values = np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(values)], names=["fingerprint"])

    out = map_texts(docs, run, "struct<fingerprint: bigint>", text, keep=[doc_id])
    return out.select(F.col("row")[doc_id].alias("doc_id"), "result.fingerprint")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments: few enough that one of them differs in at most one bit."""
    n = max_bits // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]


def wildcard_keys(fingerprint: Column, max_bits: int) -> Column:
    """All keys of a fingerprint: one segment's bits with one of them wiped out, and which segment and bit it was."""
    keys = []
    for s, (start, width) in enumerate(segments(max_bits)):
        if width > 56:
            raise ValueError("max_bits must be at least 2")
        value = F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << width) - 1))
        keys += [F.struct(F.lit(s * 64 + i).cast("short").alias("wiped"), value.bitwiseAND(F.lit(~(1 << i))).alias("bits"))
                 for i in range(width)]
    return F.array(*keys)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the ``node``s of distinct fingerprints, enough to connect all that are within ``max_bits``.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``.
    """
    indexed = prints.select("node", "fingerprint", F.explode(wildcard_keys(F.col("fingerprint"), max_bits)).alias("key"))
    by_key = Window.partitionBy("key.wiped", "key.bits")
    sized = stored(indexed.withColumn("place", F.row_number().over(by_key.orderBy("fingerprint")) - 1)
                   .withColumn("size", F.count("*").over(by_key)).filter("size > 1")
                   .select(F.xxhash64("key.wiped", "key.bits").alias("key"), "place", "size", "node", "fingerprint"), "shared-keys")
    last = F.floor((F.col("size") - 1) / BLOCK).cast("int")
    own = F.floor(F.col("place") / BLOCK).cast("int")
    # Every two blocks of a large group meet once: block i goes to the pairs (i, j) and (j, i) with i <= j.
    pairs = F.transform(F.sequence(F.lit(0), last), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    large = sized.filter(F.col("size") > BLOCK).select("key", F.inline(pairs), "node", "fingerprint")
    small = sized.filter(F.col("size") <= BLOCK).select("key", F.lit(0).alias("i"), F.lit(0).alias("j"), "node", "fingerprint")
    dealt = small.unionByName(large)
    grouped = dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, node, value in _whole_groups(batches):
            a, b = _spanning_links(group, node, value, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return grouped.mapInArrow(run, "a bigint, b bigint").distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows as arrays (group number, node, fingerprint) that never cut a group; holds one group over."""
    held = None
    for batch in batches:
        rows = np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], axis=1)
        starts = np.flatnonzero(np.any(rows[:3, 1:] != rows[:3, :-1], axis=0)) + 1
        cut = starts[-1] if len(starts) else 0
        if cut:
            yield _numbered(rows[:, :cut])
        held = rows[:, cut:]
    if held is not None and held.shape[1]:
        yield _numbered(held)


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    changes = np.any(rows[:3, 1:] != rows[:3, :-1], axis=0)
    return np.concatenate([[0], np.cumsum(changes)]), rows[3], rows[4].view(np.uint64)


def _spanning_links(group: np.ndarray, node: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all rows within each group; return a link from each node to the smallest node it is connected with."""
    left, right, step = [], [], 1
    at = np.arange(len(group) - 1)
    while len(at := at[at + step < len(group)]):
        at = at[group[at] == group[at + step]]
        near = at[np.bitwise_count(value[at] ^ value[at + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
    if not left:
        return node[:0], node[:0]
    a, b = np.concatenate(left), np.concatenate(right)
    root = node.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if np.array_equal(before, root):
            break
    linked = node != root
    return node[linked], root[linked]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over such links. Null and
    blank texts share fingerprint zero and are linked like any others. A row with
    a null id has a fingerprint and no component. Equal fingerprints are reduced
    to one row before anything is compared.
    """
    prints = stored(fingerprints(docs, doc_id, text, words), "fingerprints")
    distinct = stored(prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = connected_components(near_links(distinct, max_bits))
    classes = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one member of each near-duplicate group left, the one with the smallest id.

    Rows whose id cannot be among the dropped ones pass through without a shuffle.
    """
    dropped = stored(near_duplicates(docs, doc_id, text, words, max_bits).filter("doc_id <> component_id")
                     .select(F.col("doc_id").alias(doc_id)).distinct(), "near-copies")
    maybe, clear = bloom.split(docs, doc_id, dropped)
    return clear.unionByName(maybe.join(dropped, doc_id, "left_anti").select(*docs.columns))
