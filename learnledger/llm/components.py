"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnledger.session import shared_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _state(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two long columns ``a`` and ``b``; the result has ``node`` and
    ``component``, one row per node that has a link to another node. Loops, repeated
    links and links with a null end are ignored, and no links give no rows.

    Each round lets every node point its larger, then its smaller neighbours at the
    smallest one it knows, which turns the graph into stars in a number of rounds that
    grows with the logarithm of its size. Only minima are gathered per node, so a node with
    very many links is pre-aggregated like any other. Rounds are cut with ``checkpoint``.
    """
    shared_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest_neighbour(both), "a").where("b > a") \
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = _smallest_neighbour(larger)
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
