"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackhop.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``edges`` has two columns of one type that can be ordered, one row per link in either direction;
    links to null and from a node to itself are ignored. Returns ``node`` and
    ``component``, one row for each node that is not its component's smallest.

    Stars are merged in alternation (Kiveris et al., 2014), so the number of
    passes grows with the logarithm of the graph, not with its diameter. Every
    pass is checkpointed; only a row count and a checksum reach the driver.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, seen = checkpointed(links), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return links.toDF("node", "component")
        seen = mark
        links = checkpointed(_small_star(_large_star(links)))
