"""A stored profile of every response file: which columns it carries, and whether all its lines arrived.

Each load of log rows adds what it saw to two small tables below a folder: one row per
file and load with the columns that had a value, and the position and id of every line.
The profile is a summary of both, so loads can come in any order, overlap and repeat
lines. Jobs that need to know a file's layout read the profile and not the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.functions.text import DEFAULT_PAIRING_KEY_COLUMN, PAIRING_KEY_COLUMNS


def add_load(responses: DataFrame, store: str) -> None:
    """Add the rows of one load to the tables below ``store``."""
    seen = [F.max(F.col(c).isNotNull()).alias(c) for c in responses.columns]
    present = F.filter(F.array(*(F.when(F.col(f"seen.{c}"), F.lit(c)) for c in sorted(responses.columns))), lambda c: c.isNotNull())
    files = responses.groupBy(F.col("source_path").alias("file")).agg(F.struct(*seen).alias("seen"), F.min("dataset").alias("dataset"), F.max("received_at").alias("last_received"))
    files.select(F.col("file").alias("source_path"), "dataset", present.alias("columns"), "last_received").write.mode("append").parquet(f"{store}/files")
    responses.select("source_path", "row_in_file", "line_id").distinct().write.mode("append").parquet(f"{store}/lines")


def read_profile(spark: SparkSession, store: str) -> DataFrame:
    """One row per file over all loads so far.

    ``missing_positions`` counts the places from 0 to the file's last one that no line
    has, ``repeated_positions`` those that more than one line claims.
    """
    files = spark.read.parquet(f"{store}/files").groupBy("source_path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("columns")))).alias("present_columns"), F.max("last_received").alias("last_received"))
    # A file of any length is counted by place first, so no task holds all its lines.
    places = spark.read.parquet(f"{store}/lines").distinct().groupBy("source_path", "row_in_file").agg(F.count("*").alias("lines"))
    gaps = places.groupBy("source_path").agg(
        F.sum("lines").alias("n_lines"), (F.max("row_in_file") + 1 - F.count("row_in_file")).cast("bigint").alias("missing_positions"),
        F.count_if((F.col("lines") > 1) & F.col("row_in_file").isNotNull()).alias("repeated_positions"))
    kind = F.when(_has("prompt_type"), "prompt_type").when(_has("prompt_template"), "prompt_template")
    return files.join(gaps, "source_path").select("source_path", "n_lines", "present_columns", kind.alias("prompt_kind_column"), "missing_positions", "repeated_positions", "last_received")


def _has(column: str) -> Column:
    return F.array_contains("present_columns", column)


def layout_flags(spark: SparkSession, store: str) -> DataFrame:
    """The layout of every file as ``operators.lines.resolved_lines`` takes it, read from the stored tables alone."""
    files = spark.read.parquet(f"{store}/files").groupBy("source_path").agg(
        F.min("dataset").alias("dataset"), F.array_distinct(F.flatten(F.collect_list("columns"))).alias("present_columns"))
    key = F.coalesce(*(F.when(F.col("dataset") == d, _has(c)) for d, c in PAIRING_KEY_COLUMNS.items()), _has(DEFAULT_PAIRING_KEY_COLUMN))
    return files.select("source_path", _has("prompt_type").alias("has_prompt_type"), _has("response_length").alias("has_response_length"), key.alias("has_pairing_key"))
