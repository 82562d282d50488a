"""Token ids on disk as directly addressable codes.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of every
id and a bitmap that says which ids go on; level 1 holds the next chunk of those
that do, and so on. Counting the bitmap's ones up to a position gives the place
on the next level, and a directory of counts makes that one short step. So small
ids take one byte, and any token can be read without decoding its neighbours.

A stored corpus is a Parquet table with one row per block of whole documents,
about a million tokens each, in ascending order of document id. Blocks are
written without compression, so that the codes lie in the files as they are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairlens.llm.texts import text_slices
from pairlens.llm.tokenizer import END_OF_DOCUMENT, encoder

CHUNK_BITS = 8
DIRECTORY_BITS = 512
BLOCK_TOKENS = 1 << 20

Level = dict[str, bytes]  # chunks, more (bitmap), counts (directory)
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("counts", pa.binary())])
DOCUMENT = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()),
                   ("documents", pa.list_(DOCUMENT)), ("levels", pa.list_(LEVEL))])


def to_levels(ids: np.ndarray) -> list[Level]:
    """Encode ids (not negative) as levels of chunks, bitmaps and count directories."""
    levels, rest = [], ids.astype(np.uint64)
    while True:
        higher = rest >> np.uint64(CHUNK_BITS)
        goes_on = higher > 0
        bitmap = np.packbits(goes_on, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (DIRECTORY_BITS // 8)))
        ones = np.bitwise_count(bitmap).reshape(-1, DIRECTORY_BITS // 8).sum(axis=1, dtype=np.int64)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bitmap.tobytes(),
                       "counts": (np.cumsum(ones) - ones).astype("<u4").tobytes()})
        if not goes_on.any():
            return levels
        rest = higher[goes_on]


def token_at(levels: list[Level], position: int) -> int:
    """One id by its position: per level one chunk, one bit and at most 512 bits to count."""
    value = 0
    for i, level in enumerate(levels):
        value |= level["chunks"][position] << (CHUNK_BITS * i)
        if not level["more"][position // 8] >> position % 8 & 1:
            break
        block = position // DIRECTORY_BITS
        bits = int.from_bytes(level["more"][block * DIRECTORY_BITS // 8:position // 8 + 1], "little")
        bits &= (1 << position % DIRECTORY_BITS) - 1
        position = int.from_bytes(level["counts"][4 * block:4 * block + 4], "little") + bits.bit_count()
    return value


def all_tokens(levels: list[Level]) -> np.ndarray:
    """Every id of a block in order."""
    higher = np.empty(0, dtype="<u4")
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], dtype=np.uint8).astype("<u4")
        goes_on = np.unpackbits(np.frombuffer(level["more"], dtype=np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[goes_on] |= higher << CHUNK_BITS
        higher = chunks
    return higher


def write_corpus(docs: DataFrame, tokenizer_file: str, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenise every document, end it with the end-of-document id and write the codes to a new folder ``path``.

    A null text counts as empty. Range partitions keep the order of ids without
    passing the corpus through one task.
    """
    load = encoder(docs.sparkSession, tokenizer_file)

    def run(batches):
        encode, part, block, held, size = load(), TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for piece in text_slices(batch, "text"):
                for name, t in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                    ids = np.append(encode(t or ""), END_OF_DOCUMENT)
                    held.append((name, ids.astype("<u4")))
                    size += len(ids)
                    if size >= BLOCK_TOKENS:
                        yield _block(part, block, held)
                        block, held, size = block + 1, [], 0
        if held:
            yield _block(part, block, held)

    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].cast("string").alias("text"))
    blocks = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run, "part int, block int, n_tokens bigint, documents array<struct<doc_id:bigint,start:bigint,n_tokens:bigint>>, "
             "levels array<struct<chunks:binary,more:binary,counts:binary>>")
    blocks.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)


def _block(part: int, block: int, held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    start, documents = 0, []
    for name, ids in held:
        documents.append({"doc_id": name, "start": start, "n_tokens": len(ids)})
        start += len(ids)
    row = {"part": part, "block": block, "n_tokens": start, "documents": documents,
           "levels": to_levels(np.concatenate([ids for _, ids in held]))}
    return pa.RecordBatch.from_pylist([row], schema=BLOCK)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, block, first): the position of each block's first token in the whole corpus.

    Sums per file part are added up first, so no task sees more than one row per part.
    """
    sizes = spark.read.parquet(path).select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    return sizes.withColumn("within", within).join(before, "part").select("part", "block", (F.col("before") + F.col("within")).alias("first"))


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, token_ids]) of every document in a written corpus."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tokens, out = all_tokens(row["levels"]), []
                for d in row["documents"]:
                    ids = tokens[d["start"]:d["start"] + d["n_tokens"]]
                    out.append({**d, "part": row["part"], "block": row["block"], "ids_crc32": zlib.crc32(ids.tobytes()),
                                **({"token_ids": ids.astype(np.int32)} if with_ids else {})})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([*((f.name, f.type) for f in DOCUMENT), ("part", pa.int32()), ("block", pa.int32()), ("ids_crc32", pa.int64()),
                        *([("token_ids", pa.list_(pa.int32()))] if with_ids else [])])
    documents = spark.read.parquet(path).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, part int, block int, ids_crc32 bigint" + ", token_ids array<int>" * with_ids)
    return documents.join(block_starts(spark, path), ["part", "block"]).withColumn("start", F.col("first") + F.col("start")).drop("part", "block", "first")


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """(position, token): ids at given positions of the whole corpus; ``positions`` has the column ``position``.

    Positions past the end have no row. Only blocks that hold a wanted position are opened.
    """
    starts = block_starts(spark, path)
    sized = starts.join(spark.read.parquet(path).select("part", "block", "n_tokens"), ["part", "block"])
    wanted = positions.join(sized, (positions["position"] >= sized["first"]) & (positions["position"] < sized["first"] + sized["n_tokens"]))
    asked = wanted.groupBy("part", "block", "first").agg(F.collect_set("position").alias("positions"))
    blocks = spark.read.parquet(path).select("part", "block", "levels").join(asked, ["part", "block"]).select("first", "positions", "levels")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = [(p, token_at(row["levels"], p - row["first"])) for p in row["positions"]]
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found]), pa.array([t for _, t in found])], names=["position", "token"])

    return blocks.mapInArrow(run, "position bigint, token bigint")
