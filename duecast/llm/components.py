"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.llm.scratch import Scratch, skew_aware_join


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``vertex`` in the two-column edge list ``links`` with its component's minimum vertex, ``root``.

    Each iteration shortcuts a vertex's edge to its minimum neighbour to that neighbour's minimum, and
    moves every other edge to the minimum neighbours of its endpoints (Liu and Tarjan, 2019). The edge
    count never grows, path lengths halve, and the graph converges to a forest of stars.
    """
    edges = links.toDF("one", "other")
    while True:
        directed_edges = edges.selectExpr(
            "greatest(one, other) AS child", "least(one, other) AS parent"
        )
        graph = scratch.store(directed_edges.filter("child <> parent").distinct())
        vertices = scratch.store(
            graph.select(
                F.explode(F.array("child", "parent")).alias("vertex"), "parent"
            )
            .groupBy("vertex")
            .agg(F.min("parent").alias("root"), F.count("*").alias("count"))
        )
        if vertices.filter("count > 1 AND root <> vertex").isEmpty():
            return vertices.drop("count")
        for key, other_key in (("child", "parent"), ("parent", "child")):
            graph = skew_aware_join(
                graph, vertices.toDF(key, f"below_{key}", "count"), [key], [other_key]
            ).drop("count")
        edges = graph.selectExpr(
            "if(parent = below_child, child, below_child) AS one",
            "below_parent AS other",
        )
