"""Joining rows with a table of their groups when a few groups hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with more than this share of the rows is joined by broadcast. Under 1000 groups can be that large.
LARGE_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per ``key``; ``size`` counts its rows, of ``total`` in all).

    Rows of large groups stay where they are; the others are shuffled by key,
    so no task gets more than a thousandth of the rows for one key.
    """
    large = groups.filter(F.col(size) > F.lit(LARGE_SHARE * total))
    small = groups.filter(F.col(size) <= F.lit(LARGE_SHARE * total))
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(others.join(small, key))
