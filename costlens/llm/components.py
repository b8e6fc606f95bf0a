"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.plans.staging import Stager


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").union(least)


def components(links: DataFrame, stager: Stager, name: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node with a link.

    ``links`` has columns ``a`` and ``b``. Stars are contracted in turns, each written as a table so that
    neither lineage nor lost executors hurt; the number of turns grows with the logarithm of the
    longest chain, and nothing but a checksum of the links reaches the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        links = stager.stage(links, f"{name}_{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before, turn = state, turn + 1
        links = _small_star(_large_star(links).distinct()).distinct()
