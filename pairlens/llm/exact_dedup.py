"""Exact deduplication with a two-pass Bloom filter.

Pass one hashes every text and sets its bits in a filter that remembers which
bits were set more than once. Pass two tests every row against that filter: a
row whose bits were set once has no copy and passes straight through, without a
shuffle; only possibly repeated rows are grouped by their full hash.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.llm import bloom
from pairlens.llm.skew import join_groups
from pairlens.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """SHA-256 (hex) of a text without white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after deleting white space. Of equal texts
    the longest original stays, then the smallest id. Null texts count as empty
    and equal each other. A row with a null id stands alone (keep_id null). Rows
    repeating an id share its verdict; ``drop_exact_duplicates`` keeps one.
    """
    digests = stored(docs.select(
        docs[doc_id].alias("doc_id"), content_hash(docs[text]).alias("text_sha256"),
        F.char_length(F.coalesce(docs[text], F.lit(""))).alias("n_chars")), "content-hashes")
    total = digests.count()
    bits = bloom.filter_bits(total)
    repeated = bloom.repetition_filter(digests.filter("doc_id IS NOT NULL"), "text_sha256", bits)
    key = F.when(F.col("doc_id").isNotNull(), F.col("text_sha256"))
    marked = bloom.mark(digests, key, repeated, bits)

    single = marked.filter("NOT maybe").select(
        "row.doc_id", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "row.text_sha256")
    rows = marked.filter("maybe").select("row.*")
    # Partial aggregation reduces a group of any size to one row per task before the shuffle.
    groups = rows.groupBy("text_sha256").agg(
        F.max(F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("order"))).alias("best"), F.count("*").alias("group_size")
    ).select("text_sha256", (-F.col("best.order")).alias("keep_id"), "group_size")
    grouped = join_groups(rows, groups, "text_sha256", "group_size", total).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    return single.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; only rows with a possible copy are shuffled.

    A row delivered twice stays once. Rows with a null id stay as they are.
    """
    verdicts = stored(exact_duplicates(docs, doc_id, text).filter("group_size > 1")
                      .select(F.col("doc_id").alias(doc_id), "text_sha256", "kept"), "copies")
    copies, single = bloom.split(docs, doc_id, verdicts)
    hashed = copies.select(F.struct("*").alias("row"), copies[doc_id].alias("id"),
                           content_hash(copies[text]).alias("text_sha256"))
    dropped = verdicts.filter("NOT kept").select(F.col(doc_id).alias("id"), "text_sha256").distinct()
    remaining = hashed.join(dropped, ["id", "text_sha256"], "left_anti").dropDuplicates(["id", "text_sha256"])
    return single.unionByName(remaining.select("row.*"))
