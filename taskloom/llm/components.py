"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.operators.joins import SkewedJoinLookup
from taskloom.sources.workspace import materialize


def _orient_edge(left, right) -> list:
    return [F.greatest(left, right).alias("node"), F.least(left, right).alias("lower")]


def connected_components(edges_df: DataFrame) -> SkewedJoinLookup:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes have no entry.

    The first two columns of ``edges_df`` are the edge endpoints. In each iteration, a node keeps only the edge to its
    smallest neighbour (its parent) and reattaches its other edges to that parent, while pointer jumping replaces each
    edge's lower endpoint with its own parent. Path lengths halve and the edge count never grows, until every
    component converges to a star.
    """
    left, right = map(F.col, edges_df.columns[:2])
    edges = edges_df.filter(left != right).select(_orient_edge(left, right))
    while True:
        parents = SkewedJoinLookup(
            edges.groupBy("node").agg(F.min("lower").alias("root")), ["node"]
        )
        with_upper_parent = parents.attach_to(edges).select(
            F.col("node").alias("upper"),
            F.col("root").alias("parent"),
            F.col("lower").alias("node"),
        )
        with_both_parents = parents.attach_to(with_upper_parent, "left")
        is_parent = F.col("node") == F.col("parent")
        source = F.when(is_parent, F.col("upper")).otherwise(F.col("parent"))
        target = F.coalesce("root", "node")
        is_changed = (~is_parent | F.isnotnull("root")).alias("moved")
        edges = materialize(
            with_both_parents.select(*_orient_edge(source, target), is_changed).hint(
                "rebalance"
            )
        )
        if edges.filter("moved").isEmpty():
            return parents
        edges = edges.filter(F.col("node") != F.col("lower")).drop("moved")
