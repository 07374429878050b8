"""Compute the connected components of an edge list using only joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, least, nvl

from pricelake.cluster import checkpoint_narrow
from pricelake.operators.joins import skew_join


def _compress_paths(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and redirect other edges to their endpoints' parents."""
    endpoints = edges.select("high", "low", explode(array("high", "low")).alias("id"))
    with_parents = (
        skew_join(endpoints, parents, ["id"], "left")
        .groupBy("high", "low")
        .agg(
            expr("max(nvl(component, id)) FILTER (WHERE id = high) AS above_high"),
            expr("max(nvl(component, id)) FILTER (WHERE id = low) AS above_low"),
        )
    )
    other_endpoint = expr("if(low = above_high, high, above_high)")
    return with_parents.select(
        greatest(other_endpoint, "above_low").alias("high"),
        least(other_endpoint, "above_low").alias("low"),
        expr("low != above_high OR low != above_low AS moved"),
    ).filter("high != low")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for a two-column edge list.

    The smallest id in each component is omitted. Edges are undirected and may be duplicated;
    self-loops and edges with a null endpoint are ignored.

    A node's parent is its smallest neighbor with a lower id. Each iteration halves the tree depth
    and merges adjacent trees (Liu and Tarjan, 2019), so long chains converge quickly. The edge
    count never grows, and the edges of a high-degree node are never collected in a single task.
    """
    oriented_edges = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = checkpoint_narrow(oriented_edges.filter("high != low"))
    while True:
        min_neighbors = edges.groupBy(col("high").alias("id")).agg(
            F.min("low").alias("component")
        )
        parents = checkpoint_narrow(min_neighbors)
        edges = checkpoint_narrow(_compress_paths(edges, parents))
        if edges.filter("moved").isEmpty():
            return parents


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a unique ``id``; an isolated node is its own component."""
    return df.join(components, "id", "left").withColumn(
        "component", nvl("component", "id")
    )
