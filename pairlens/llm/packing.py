"""Packing documents into fixed-length training sequences by minimum bin slack.

The documents' token counts are all that decides how they fit together, and a
sequence of 1024 tokens allows 1024 different piece lengths. So the packing is
planned on the histogram of lengths, which has that bound at any corpus size,
and the plan is then applied to the pieces as a Spark job.

Planning takes the longest piece left and finds, by subset sums over the
available lengths held as bits of one integer, the combination that leaves the
least slack beside it. The combination is removed as often as its pieces last.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairlens.llm.storage import stored
from pairlens.llm.texts import map_texts
from pairlens.llm.tokenizer import END_OF_DOCUMENT, encoder

SEQUENCE_TOKENS = 1024
# Pieces that are numbered in one sorted group.
GROUP_ROWS = 10_000


def fullest(room: int, left: dict[int, int]) -> Counter:
    """The multiset of available lengths with the largest sum up to ``room``; longer lengths are preferred."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n, c in left.items() if c and n <= room), reverse=True):
        copies, size = min(left[length], room // length), 1
        while copies:  # 1, 2, 4, ... copies make up every number of them
            size = min(size, copies)
            steps.append((reach, length, size))
            reach |= (reach << (length * size)) & mask
            copies -= size
            size *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for before, length, size in reversed(steps):
        if not before >> total & 1:
            chosen[length] += size
            total -= length * size
    return chosen


def plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where pieces go. Of the pieces of one ``length``, numbered from 0, those from ``first`` on go into
    sequences from ``sequence`` on, ``copies`` in each, from position ``offset`` on."""
    left, placed, used, sequence = dict(histogram), [], Counter(), 0
    while any(left.values()):
        longest = max(n for n, c in left.items() if c)
        left[longest] -= 1
        chosen = fullest(capacity - longest, left)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            placed.append((length, used[length], sequence, copies, offset))
            used[length] += copies * times
            left[length] -= copies * times
            offset += copies * length
        sequence += times
    return pd.DataFrame(placed, columns=["length", "first", "sequence", "copies", "offset"], dtype="int64").sort_values(["length", "first"])


def cut(ids: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, np.ndarray]]:
    """(start, ids) of a document's pieces: full ones, but for the first, which takes the remainder."""
    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
    return [(a, ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]


def pieces(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
           capacity: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, token_ids]): tokenised documents, cut where longer than a sequence.

    Every document ends with the end-of-document id; a null text counts as empty.
    """
    load = encoder(docs.sparkSession, tokenizer_file)
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("token_ids", pa.list_(pa.int32()))] if with_ids else []

    def run(texts):
        encode, out = load(), []
        for t in texts:
            parts = cut(np.append(encode(t or ""), END_OF_DOCUMENT).astype("<u4"), capacity)
            out.append([{"piece": i, "start": start, "length": len(ids), "ids_crc32": zlib.crc32(ids.tobytes()),
                         **({"token_ids": ids.astype(np.int32)} if with_ids else {})} for i, (start, ids) in enumerate(parts)])
        return pa.StructArray.from_arrays([pa.array(out, pa.list_(pa.struct(fields)))], names=["pieces"])

    columns = "piece: int, start: bigint, length: bigint, ids_crc32: bigint" + ", token_ids: array<int>" * with_ids
    out = map_texts(docs, run, f"struct<pieces: array<struct<{columns}>>>", text, keep=[doc_id])
    return out.select(F.col("row")[doc_id].alias("doc_id"), F.inline("result.pieces"))


def place(cut_docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (a stored table with doc_id, piece, length, ...)."""
    spark = cut_docs.sparkSession
    histogram = {r["length"]: r["count"] for r in cut_docs.groupBy("length").count().collect()}  # one row per length
    where = spark.sparkContext.broadcast(plan(histogram, capacity))

    # Number the pieces of each length: within small groups first, then by the groups' sizes.
    groups = -(-sum(histogram.values()) // GROUP_ROWS) or 1
    grouped = cut_docs.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = grouped.groupBy("length", "group").count().select(
        "length", "group", (F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    numbered = grouped.withColumn("number", within).join(before, ["length", "group"])

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def locate(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table = where.value
        wide = np.int64(1) << np.int64(48)  # length and number as one sortable key
        at = table.iloc[np.searchsorted(table["length"].to_numpy() * wide + table["first"].to_numpy(),
                                        length.to_numpy() * wide + number.to_numpy(), side="right") - 1]
        nth = number.to_numpy() - at["first"].to_numpy()
        copies = at["copies"].to_numpy()
        return pd.DataFrame({"sequence_id": at["sequence"].to_numpy() + nth // copies,
                             "offset": at["offset"].to_numpy() + nth % copies * length.to_numpy()})

    spot = locate("length", F.col("number") + F.col("before"))
    return numbered.withColumn("spot", spot).select(*cut_docs.columns, "spot.sequence_id", "spot.offset")


def pack(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document with its place in a sequence of at most ``capacity`` tokens."""
    return place(stored(pieces(docs, tokenizer_file, doc_id, text, capacity, with_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, token_ids, documents): the training sequences of packed pieces that carry their ids.

    ``documents`` lists doc_id and the position where each piece begins.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "token_ids")))
    return packed.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.flatten("pieces.token_ids").alias("token_ids"),
        F.transform("pieces", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["offset"].alias("offset"))).alias("documents"))
