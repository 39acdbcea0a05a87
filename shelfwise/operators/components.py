"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node that occurs in ``links`` with the smallest node it reaches.

    ``links`` has two columns ``a`` and ``b`` of one type with an order; rows with a null end and
    self links are ignored. Returns ``node, root`` for all nodes but the roots
    themselves. Each round points neighbours at their smallest common
    neighbour, first from the small end, then from the large one, so the
    number of rounds grows with the logarithm of the longest chain. Minima
    are aggregated before each join, and the adaptive skew join splits a node
    with very many links. No links: no rows.
    """
    edges = _oriented(links)
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = _small_star(_large_star(edges))


def _oriented(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
            .where("real").select("a", "b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()
