"""Connected components of a graph too large for one machine, by alternating large and small stars.

Each round links every node's larger neighbours, then its smaller ones, to the smallest node it knows.
The graph turns into stars around the smallest node of each component in a logarithmic number of rounds.
Every round is written to shared storage, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Edges from a node to itself and repeated edges have no effect; without edges the result is empty.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = written(edges.where("a <> b").select(larger, smaller).distinct(), "components")
    state = None
    while state != (state := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())):
        both = stars.union(stars.select("b", "a"))
        centre = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outer = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        centre = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(centre, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = written(inner.union(centre).distinct(), "components")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
