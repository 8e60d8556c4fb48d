"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from studypace.operators.large_groups import with_group_aggregate
from studypace.sources.workspace import IterationState


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    Each step reconnects nodes to their smallest neighbour using a salted minimum, so a high-degree node never skews a
    single task. The edge count never grows, and a chain converges in roughly O(log n) steps.
    """
    edges = links.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    state = IterationState("edges")
    edges = state.replace(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = state.replace(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    pairs = edges.select(
        "root",
        explode(create_map("node", "root", "root", "node")).alias(
            "centre", "neighbour"
        ),
    )
    pairs_with_min = with_group_aggregate(
        pairs, "lowest", F.min, col("root"), "centre", salt_by="neighbour"
    )
    larger_neighbours = pairs_with_min.filter(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), col("lowest").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    edges_with_min = with_group_aggregate(
        edges, "lowest", F.min, col("root"), "node", salt_by="root"
    )
    return edges_with_min.select(
        child_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent, and that parent is a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()
