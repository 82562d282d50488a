"""The corpus jobs: functions of (spark, table_root) that apply an operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm import (byte_bpe, embedding_dedup, exact_dedup, language_mixture, line_dedup, packing, resampling, sanitise, simhash_dedup,
                          token_codes, vector_search)
from pairlens.session import scratch_path
from pairlens.sources.tables import read_table


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate component it belongs to."""
    return simhash_dedup.near_duplicates(read_table(spark, root, "documents"))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, root, "documents"), _tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, that models are not trained on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, with its share of the text; two thirds of the labels train the model.

    ``und`` (score 0) stands for a text that is null or has no letter.
    """
    docs = read_table(spark, root, "documents")
    model = language_mixture.train(docs.filter(~_held_out(F.col("doc_id"))))
    top = F.try_element_at("result.languages", F.lit(1))
    return language_mixture.identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", _held_out(F.col("row.doc_id")).alias("held_out"),
        F.coalesce(top["lang"], F.lit(language_mixture.UNDETERMINED)).alias("lang_pred"),
        F.coalesce(top["share"], F.lit(0.0)).alias("score"), "result.languages")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document, counted by kind, with digests of where it stands.

    ``spans`` also lists all places of words that disclose some (kind ``word``).
    """
    found = sanitise.findings(read_table(spark, root, "documents"))
    base = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    added = F.transform(F.coalesce("words", F.array().cast("array<struct<kind:string,start:int,end:int>>")),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    added = F.transform(F.array_sort(added), lambda s: F.concat_ws(":", F.lit("word"), s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, sanitise.PATTERNS), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, added), ",").alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, root, "documents"), ranks, keep=["doc_id"]).select("row.doc_id", "result.ids")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(encoded, F.col("ids"), ranks), 256).alias("decoded_sha256"))


def token_code_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as directly addressable token codes and return what the files hold per document."""
    path = scratch_path(spark, "token-codes")
    token_codes.write_corpus(read_table(spark, root, "documents"), _tokenizer_file("byte_bpe_50k.json"), path)
    return token_codes.read_documents(spark, path, with_ids=False)


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document and whether the quality sample keeps it.

    Labels of good quality that are not toxic name the target; their share among
    all labels sets the size of the sample.
    """
    labels = read_table(spark, root, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("int"))).first()[0] or 0.0
    return resampling.resample(read_table(spark, root, "documents"), labels.filter(good), share).withColumnRenamed("sampled", "kept")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier place holds already, exactly or but for a few edits."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector, by exact integer inner product."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """How many near-duplicates every vector has, whatever their labels, and which vector of each group stays."""
    return embedding_dedup.near_duplicates(read_table(spark, root, "embeddings"))
