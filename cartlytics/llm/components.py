"""Connected components of a graph of links, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.llm.common import materialise


def _smallest_neighbour(links: DataFrame, upward: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest node among them and itself.

    ``upward`` takes each node's larger neighbours from links seen from both ends;
    otherwise each node's smaller neighbours and itself.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    seen = links.union(turned) if upward else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = seen.groupBy(F.col("a").alias("centre")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
    # Merged, as broadcasts of every round would pile up in the driver.
    joined = seen.join(smallest.hint("merge"), seen["a"] == smallest["centre"])
    moved = joined.filter("b > a" if upward else "b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upward:
        moved = moved.union(smallest.select(F.col("centre").alias("a"), F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger end of ``links`` has one link and is no other link's smaller end."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("n_up"), F.min("up").alias("low"))
    return nodes.filter("n_up > 1 OR (n_up = 1 AND low = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``).

    Each round replaces links by links to smaller nodes until every component is a
    star around its smallest node; the number of rounds grows with the logarithm of
    the longest chain. Nodes without links do not appear.
    """
    downward = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialise(downward.distinct(), "links")
    while not _are_stars(links):
        links = materialise(_smallest_neighbour(_smallest_neighbour(links, upward=True), upward=False), "links")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
