"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.llm.skew import join_groups
from pairlens.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; ``component`` is the smallest node reachable.

    Alternates two steps until every node points straight at its component's
    smallest node: each node's larger neighbours, then its smaller ones, are
    re-linked to the smallest node next to it. The number of links never grows
    and a chain halves in length each time, so few passes are needed. Each pass
    is written to the shared folder; nothing but an emptiness test reaches the
    driver. Minima are combined before each shuffle, and the links of a hub stay
    where they are when they are given its minimum.
    """
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .filter("high > low").distinct(), "links")
    while not _is_settled(links):
        links = stored(_relink_larger(links), "links")
        links = stored(_relink_smaller(links), "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _relink_larger(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("next")))
    smallest = both.groupBy("node").agg(F.min("next").alias("least"), F.count("*").alias("size")).select("node", F.least("node", "least").alias("least"), "size")
    return (join_groups(both.filter("next > node"), smallest, "node", "size", 2 * links.count())
            .select(F.col("next").alias("high"), F.col("least").alias("low")).distinct())


def _relink_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("size"))
    moved = join_groups(links, smallest, "high", "size", links.count()).filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node is either a root or has one link, to a root."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 AND up > 0").isEmpty()
