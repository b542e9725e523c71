"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import written


def _nearest(links: DataFrame) -> DataFrame:
    """For each node ``u`` the smallest of itself and its neighbours."""
    return links.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the smallest of them."""
    near = _nearest(links)
    moved = links.join(near, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(near.select("u", F.col("low").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is the smallest node that it reaches.

    ``links`` has bigint columns ``u`` and ``v``; direction, repeats, self-links and rows with nulls don't matter.
    Each round works on links only, reduces every node to its smallest neighbour before any join, and writes its
    result to the shared checkpoint folder. The rounds needed grow with the logarithm of a component's size.
    """
    links = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links, before = written(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = state
        links = written(_small_star(_large_star(links).distinct()).distinct(), "links")
