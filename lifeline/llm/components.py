"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeline.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b: longs);
    a component is named by its smallest node.

    Each pass joins every node's neighbours to its smallest neighbour, first
    upwards, then downwards, until all components are stars.  The number of
    edges never grows and the passes needed grow with the logarithm of the
    longest path.  Minima are combined before the shuffle, and a node with very many
    neighbours meets its one minimum in a plain join, which Spark can split.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .where("u <> v").distinct()
    edges = work.save(edges, f"{name}-0")
    before, turn = None, 0
    while True:
        turn += 1
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u <> v").distinct()
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(low).where("u <> v").distinct()
        edges = work.save(down, f"{name}-{turn}")
        work.drop(f"{name}-{turn - 1}")
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(edges.select("v", "v").distinct())
        before = state
