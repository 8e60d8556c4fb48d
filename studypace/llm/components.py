"""Connected components of linked rows. Tasks contract their edges locally to reduce the distributed iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from studypace.operators.components import connected_components
from studypace.operators.large_groups import with_group_aggregate

_EDGES_PER_TASK = 1 << 19


def components_of(edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK) -> DataFrame:
    """Return each ``node`` with its component ``root``, given a materialized edge list of ``node`` and ``other``."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= edges_per_task:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    coalesced_edges = edges.select("node", "other").coalesce(
        1 + edges.count() // edges_per_task
    )
    return connected_components(
        coalesced_edges.mapInArrow(contract_edges, "node long, root long"),
        "node",
        "root",
    )


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every element points to the minimum of its set."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node``. An isolated node is its own root."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_min(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_first``, the minimum of ``first`` over the connected component of each ``node``."""
    return with_group_aggregate(
        with_roots(nodes, roots), "component_first", F.min, col("first"), "root", "node"
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each node to the smallest node in its component, which preserves connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoints.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
