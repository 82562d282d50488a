"""Preparing a raw document table for language-model training, stage by stage.

Every stage takes (spark, docs, root) and returns a DataFrame: the documents it
keeps, with the columns they came with, or in the last stage their places in
training sequences. Every stage takes an empty table. Repeated rows are equal texts, of
which one stays, and rows with a null id are kept unless a stage says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm import exact_dedup, language_mixture, packing, sanitise, simhash_dedup
from pairlens.llm.storage import stored
from pairlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be found: null texts and those without a letter.

    Where no document names its language there is nothing to learn from, and every text with a letter stays.
    """
    model = language_mixture.train(docs)
    if not model.languages:
        return docs.filter(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return language_mixture.identify(docs, model).filter(F.size("result.languages") > 0).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space: the longest, then the one with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group linked by SimHash fingerprints, the one with the smallest id."""
    return simhash_dedup.drop_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data, and words that disclose it, in every text. No document goes."""
    return sanitise.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every piece of a document its place in a sequence of 1024 tokens; a text without characters still has its end token."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read back by the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
