"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _settled(edges: DataFrame) -> bool:
    """Whether every component is a star: a node with a smaller neighbour has no other link."""
    ends = edges.select(F.col("u").alias("node"), "v").unionByName(
        edges.select(F.col("v").alias("node"), F.lit(None).cast("bigint").alias("v")))
    nodes = ends.groupBy("node").agg(F.count("v").alias("smaller"), F.count("*").alias("links"))
    return nodes.agg(F.count_if(F.expr("smaller > 0 and links > 1"))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two bigint columns ``u`` and ``v`` in any order, repeats
    allowed. Returns ``node, component`` for the nodes that occur in a link with
    another node.

    Alternates two steps until every component is a star around its smallest
    node: each node hands its larger neighbours to its smallest one, then its
    smaller neighbours. Every chain at least halves, the number of links never
    grows, and a node with very many links is reduced by partial minima before
    any shuffle.
    """
    edges = stored(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    while not _settled(edges):
        both = _both_ways(edges)
        large = (both.join(_lowest(both).select("u", F.least("u", "m").alias("m")), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stored(large, "links")
        low = _lowest(large)
        small = (large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
