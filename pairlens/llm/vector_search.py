"""Exact nearest neighbours by inner product, as tiled matrix products.

Vectors are packed into matrices: blocks of queries and shards of candidates.
Each task multiplies one block of queries with a run of shards, tile by tile,
selects the best of a tile partially, and merges them into the block's running
top lists. The lists of the runs are then merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairlens.llm.storage import stored

QUERY_ROWS = 512
SHARD_ROWS = 4096
SHARDS_PER_RUN = 32
SCALE = 256
NONE = np.iinfo(np.int64).min


def _matrices(rows: DataFrame, size: int) -> DataFrame:
    """(width, number, ids, matrix): vectors of equal width packed into matrices of at most ``size`` rows.

    Components become floor(256 * x). Null vectors and those with a null or
    non-finite component, or no component, are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_width: dict[int, list] = {}
            for name, vector in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
                if name is not None and vector and None not in vector and np.isfinite(vector).all():
                    by_width.setdefault(len(vector), []).append((name, vector))
            for width, found in by_width.items():
                for i in range(0, len(found), size):
                    part = found[i:i + size]
                    matrix = np.floor(SCALE * np.array([v for _, v in part], dtype=np.float64))
                    yield pa.RecordBatch.from_pylist([{"width": width, "ids": np.array([n for n, _ in part], dtype=np.int64).tobytes(),
                                                       "matrix": matrix.tobytes()}], schema=schema)

    schema = pa.schema([("width", pa.int32()), ("ids", pa.binary()), ("matrix", pa.binary())])
    packed = rows.mapInArrow(pack, "width int, ids binary, matrix binary")
    return packed.withColumn("number", F.monotonically_increasing_id())


def tile_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of each query's k best candidates but itself, best first, ties to the smaller id.

    Missing places have the score ``NONE``. Products are exact: sums that could
    leave the exact range of floating point are computed with Python's integers.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors, n = ids[order], vectors[order], len(ids)
    reach = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if reach * n < 2.0**52:
        # One number orders by score, then by place, which follows the id.
        key = (queries @ vectors.T).astype(np.int64) * n + np.arange(n - 1, -1, -1)
        key[query_ids[:, None] == ids] = NONE
        top = np.argpartition(~key, min(k, n) - 1, axis=1)[:, :k] if n > k else np.tile(np.arange(n), (len(key), 1))
        top = np.take_along_axis(top, np.argsort(~np.take_along_axis(key, top, axis=1), axis=1), axis=1)
        best = np.take_along_axis(key, top, axis=1)
        return ids[top], np.where(best == NONE, NONE, best // n)
    whole = np.vectorize(int, otypes=[object])
    scores = np.clip(whole(queries) @ whole(vectors).T, NONE + 1, np.iinfo(np.int64).max).astype(np.int64)
    scores[query_ids[:, None] == ids] = NONE
    top = np.array([sorted(range(n), key=lambda i: (-int(row[i]), i))[:k] for row in scores])
    return ids[top], np.take_along_axis(scores, top, axis=1)


def merge(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of each row, best first, ties to the smaller id."""
    order = np.lexsort((ids, -np.maximum(scores, NONE + 1)), axis=1)[:, :k]
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)


def search(vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products over all vectors but itself.

    Vectors are compared with those of equal width. Scores beyond 64 bits are
    cut to that range. Every query meets every vector: queries travel once per
    run of shards, and shards once per block of queries.
    """
    def narrow(df: DataFrame) -> DataFrame:
        return df.select(df[vec_id].cast("bigint").alias("id"), df[vector].cast("array<double>").alias("vector"))

    blocks = stored(_matrices(narrow(queries), QUERY_ROWS), "query-blocks")
    shards = stored(_matrices(narrow(vectors), SHARD_ROWS), "vector-shards")
    runs = -(-shards.count() // SHARDS_PER_RUN) or 1
    numbers = blocks.select("width", F.col("number").alias("block"))
    run = F.pmod(F.xxhash64("number"), F.lit(runs))
    dealt = shards.withColumn("run", run).join(numbers, "width").select("block", "run", F.struct("ids", "matrix", "width").alias("shard"))
    asked = blocks.select(F.col("number").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"),
                          F.struct("ids", "matrix", "width").alias("query"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, best = None, None
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            if place != (row["block"], row["run"]):
                if best:
                    yield _top_rows(*best)
                place, best = (row["block"], row["run"]), None
                query_ids, query = _unpacked(row["query"])
            found = tile_best(query_ids, query, *_unpacked(row["shard"]), k)
            best = (query_ids, *(found if best is None else merge(np.hstack([best[1], found[0]]), np.hstack([best[2], found[1]]), k)))
        if best:
            yield _top_rows(*best)

    lists = dealt.join(asked, ["block", "run"]).sortWithinPartitions("block", "run").mapInArrow(multiply, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _unpacked(packed: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(packed["ids"], dtype=np.int64), np.frombuffer(packed["matrix"]).reshape(-1, packed["width"])


def _top_rows(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    real = scores != NONE
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, real.sum(axis=1))), pa.array(ids[real]), pa.array(scores[real])],
                                      names=["query_id", "vec_id", "score"])
