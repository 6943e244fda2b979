"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.session import cut_lineage


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node, and the node, to the smallest of them.

    ``larger_only`` moves only neighbours above the node, else only those below it.
    The smallest neighbour is found by a grouped minimum and joined back, so a node
    with very many neighbours is spread over several tasks.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    joined = both.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``component``) for every node of an edge between two different nodes.

    ``component`` is the smallest node that can be reached. In turns, every node links its
    larger neighbours, then its smaller ones, to the smallest node it knows. The edges
    never grow in number and end as stars around the smallest nodes.
    """
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = cut_lineage(_toward_smallest(_toward_smallest(edges, True), False))
