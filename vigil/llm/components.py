"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import saved


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges`` (columns a, b of type long).

    Each pass puts the nodes in a new random order, points every node at the first of itself and its
    neighbours, and contracts the edges accordingly.  In a random order about half the nodes are
    first nowhere, whatever the graph's shape, so passes grow with the logarithm of its size.  The
    order is a hash, so a repeated task gives the same result.  ``root`` is the smallest node of the
    component.  Nothing but the question whether edges remain reaches the driver.  An empty edge
    table gives no rows.
    """
    edges = saved(spark, edges.select("a", "b").where("a <> b").distinct(), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        turn = F.lit(len(steps))
        placed = {end: F.struct(F.xxhash64(turn, end).alias("place"), F.col(end).alias("node")) for end in ("a", "b")}
        step = both.groupBy("a").agg(F.min(placed["b"]).alias("first")).select(
            F.col("a").alias("from_node"), F.least("first", placed["a"])["node"].alias("to_node"))
        steps.append(step := saved(spark, step, "contraction"))
        for end in ("a", "b"):
            edges = edges.join(step, F.col(end) == F.col("from_node")).drop(end, "from_node").withColumnRenamed("to_node", end)
        ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = saved(spark, ordered.where("a <> b").distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        moved = found.join(step, found["last"] == step["from_node"], "left")
        return moved.select("node", F.coalesce("to_node", "last").alias("last"))

    found = saved(spark, reduce(follow, steps[1:], steps[0].toDF("node", "last")), "components")
    return found.join(found.groupBy("last").agg(F.min("node").alias("root")), "last").select("node", "root")
