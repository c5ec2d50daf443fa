"""Connected components of a graph too large for one machine.

Works on a table of edges by the alternating star method (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): each round links every node to the smallest node it knows of, so long
paths halve, and the table ends as one star around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours (only the larger ones, or all) at the smallest of them and itself."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    moved = edges.join(lowest, "u")
    if larger_only:
        moved = moved.where("v > u")
    return moved.select(F.col("v").alias("u"), F.col("low").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) to (node, component), where component is the smallest node reachable.

    Nodes that are the smallest of their component, and nodes without edges, have no row. Loops,
    repeated and reversed edges and edges with a NULL end are harmless.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, larger_only=True).where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("v"))
        small = _to_smallest(large, larger_only=False).where("u != v")
        stars = small.unionByName(lowest).distinct().checkpoint()
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
