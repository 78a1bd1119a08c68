"""Connected components of a graph of links, computed by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """The smallest node that every node can reach: columns ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Every round ties the larger neighbours of a node,
    and then its smaller ones, to the least node among them, until each component is a star
    around its smallest node. The number of rounds grows with the logarithm of the longest path,
    and links of one node never meet in a task: they are reduced to a minimum first.
    """
    links = _downward(links).transform(checkpointed)
    state = _fingerprint(links)
    while True:
        links = _small_star(_large_star(links)).transform(checkpointed)
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the least of the node and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.withColumnRenamed("a", "b"), "b", "left").select(
        "a", F.coalesce("least", "b").alias("b")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(tied.unionByName(least.select("a", F.col("least").alias("b"))))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
