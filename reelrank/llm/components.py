"""Connected components by iterative joins (Liu and Tarjan, Simple Concurrent Labeling Algorithms, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from reelrank.plans.joins import lookup_join_all
from reelrank.plans.staging import stage, stage_and_measure


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the minimum id in its component.

    ``input_edges`` has two columns of integer ids. Each iteration connects every node to the minimum parent of its
    minimum parent and moves its other edges to its minimum parent. The edge count never grows, a path of length n
    converges in about log(n) iterations, and no component is ever collected into a single partition.
    """
    edges = _orient_edges(input_edges, *map(col, input_edges.columns))
    while True:
        children, (any_unconverged,) = stage_and_measure(
            _find_min_parents(edges), bool_or("unsettled")
        )
        min_parents = children.select("node", "lowest")
        if not any_unconverged:
            return min_parents.toDF("node", "root")
        joined = lookup_join_all(
            edges,
            [
                (min_parents, "node"),
                (min_parents.toDF("parent", "grandparent"), "parent"),
            ],
            "left",
        )
        new_src = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("lowest")
        )
        edges = _orient_edges(joined, new_src, coalesce("grandparent", "parent"))


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges as ``(node, parent)`` with the smaller id as the parent, dropping self-loops."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return stage(edges.filter(src != dst).select(*endpoints).distinct())


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Return the minimum parent of each node that has one. A node has converged once that is its only edge."""
    endpoints = edges.unionByName(
        edges.select(col("parent").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), (count("*") > 1).alias("unsettled")
    )
    return nodes.filter(col("lowest").isNotNull())
