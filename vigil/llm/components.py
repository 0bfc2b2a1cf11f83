"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hung_on_smallest(edges: DataFrame) -> DataFrame:
    """Link each row's ``b`` to the smallest of ``a`` and all that ``a`` is linked with."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a")


def components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b: long) is connected with.

    Returns node and component for every node that has an edge. Alternates two
    steps that hang nodes on their smallest neighbour until nothing changes,
    which takes a logarithmic number of rounds whatever the shape of the graph
    (Kiveris et al., "Connected Components in MapReduce and Beyond"). Edges stay
    distributed; each round is written to ``folder``.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before, turn = stored(edges, folder, f"{name}_0"), None, 0
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before, turn = state, turn + 1
        large = _hung_on_smallest(_both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        near = _hung_on_smallest(large)
        small = near.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            near.select("a", F.col("m").alias("b"))).distinct()
        edges = stored(small, folder, f"{name}_{turn}")
