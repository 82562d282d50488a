"""Readers for the Parquet tables the jobs consume.

A *table root* is a folder holding one ``<name>.parquet`` per table. Readers
only name the table; the column selection of each job is pushed down to the
Parquet scan by Catalyst, so a job that needs three columns reads three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESPONSES = "responses"
MANIFEST = "eval_manifest"
RESULT_SHEETS = "result_sheets"
CAPABILITY_SCORES = "capability_scores"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def responses(spark: SparkSession, root: str) -> DataFrame:
    """The response log: one row per logged (and possibly re-delivered) graded answer."""
    return read_table(spark, root, RESPONSES)


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The comparison manifest: one row per model x dataset x treated condition."""
    return read_table(spark, root, MANIFEST)


def result_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Published significance sheets, as text."""
    return read_table(spark, root, RESULT_SHEETS)


def capability_scores(spark: SparkSession, root: str) -> DataFrame:
    """General capability benchmark scores per model."""
    return read_table(spark, root, CAPABILITY_SCORES)
