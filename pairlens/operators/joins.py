"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a derived lookup table (files, manifest entries,
# covariate cells) may have to be shipped to every executor.
MAX_BROADCAST_ROWS = 100_000


def localize(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """Evaluate a small DataFrame once and return it as a local relation.

    Returns None when it has more than ``max_rows`` rows (only ``max_rows + 1``
    rows are ever fetched to find out). A local relation carries exact size
    statistics and is not recomputed by later jobs that use it.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return local_relation(df.sparkSession, rows, df.schema)


def local_relation(spark, rows, schema) -> DataFrame:
    """A DataFrame of collected ``rows`` held in one partition (it is small by construction)."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a side expected to be small (a dimension or an aggregate).

    The small side is evaluated once, checked against ``max_rows`` and
    broadcast; beyond the limit the join falls back to Spark's shuffle join,
    with adaptive execution free to re-plan from runtime statistics.
    """
    local = localize(small, max_rows)
    if local is None:
        return big.join(small, on, how)
    return big.join(F.broadcast(local), on, how)
