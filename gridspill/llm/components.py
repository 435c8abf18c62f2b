"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspill.sources.store import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step: hang neighbours of every node on its smallest neighbour.

    The large star moves neighbours above the node, the small star the node
    and its neighbours below it. Both keep the components as they are.
    """
    ends = links.select(F.col("u").alias("node"), F.col("v").alias("near"))
    both = ends.unionByName(links.select(F.col("v").alias("node"), F.col("u").alias("near")))
    if not large:
        both = both.where("near <= node")
    lowest = both.groupBy("node").agg(F.min("near").alias("low"))
    lowest = lowest.withColumn("low", F.least("low", "node"))
    moved = both.join(lowest, "node").select(F.col("near").alias("u"), F.col("low").alias("v"),
                                             "node")
    moved = moved.where("u > node") if large else moved.unionByName(
        lowest.select(F.col("node").alias("u"), F.col("low").alias("v"), "node"))
    return moved.where("u != v").select("u", "v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``; the smallest node names its component.

    Alternates large-star and small-star steps until the links stop changing,
    which takes a number of steps logarithmic in the number of nodes. A node
    with many links is never gathered into one task: its minimum is combined
    per map task and joined back. Self-links and repeated links are harmless.
    """
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    links = cut_lineage(links.where("u != v").select("u", "v").distinct())
    mark = None
    while True:
        links = cut_lineage(_star(_star(links, large=True), large=False))
        before, mark = mark, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            break
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
