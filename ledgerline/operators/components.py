"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes.  *Large star*: every node hands
the smallest node it knows to its larger neighbours.  *Small star*: every node
links its smaller neighbours, and itself, to the smallest of them.  Each step
keeps the components and shortens the paths, so a chain of n nodes settles in
a number of rounds that grows with the logarithm of n.  A hub with very many
links only ever appears as one row per link.  Each round is written to shared
storage, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.staging import Stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``); component is the smallest node.

    Null ends and self-links are ignored.  Nodes without a link to another node
    do not appear.  No links give an empty result.
    """
    stage = Stage(links.sparkSession, "components")
    edges = stage.keep(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = stage.keep(_small_star(_large_star(edges)))
        stage.drop_before()
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links; equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    larger = both.where(F.col("to") > F.col("node"))
    return larger.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    joined = edges.join(least, "node")
    moved = joined.where(F.col("to") != F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least.select("node", F.col("least").alias("to"))).distinct()
