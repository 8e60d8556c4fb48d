"""Exact near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, even after
projection onto the leading principal axes. Vectors are sorted by their cell in a grid of that width. Two intervals of
the sorted sequence are joined by splitting them recursively, and pruned once their bounding boxes are more than epsilon
apart. Each split is made at a cell boundary on the first axis that has one, which keeps the bounding boxes tight.

The upper levels of the recursion are DataFrame joins on intervals, down to runs of consecutive vectors. The remaining
runs are grouped into tiles of bounded byte size, and the recursion continues within each task.

Pruning depends on the data. Without dominant principal components, nearly all pairs of vectors are compared.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    floor,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
    zip_with,
)

from studypace.frames import broadcast_if_small, join_null_safe, spread
from studypace.llm.arrays import list_array
from studypace.llm.components import components_of, union_sets, with_component_min
from studypace.llm.vectors import as_matrix, inner_products, is_finite, sample_matrix
from studypace.operators.large_groups import number_sorted_rows
from studypace.sources.workspace import Materializer, drafts, materialize

_FAN_OUT = 16
_MAX_AXES = 32
_LEAF_ROWS = 128
_ROWS_PER_BATCH = 4096
_MAX_BROADCAST_BOUNDARIES = 1 << 16
# Tolerance for the float32 and bounding box prefilters, so rounding errors do not discard true matches.
_MARGIN = 1e-3


def embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    explained_variance: float = 0.9,
    tile_bytes: int = 16 << 20,
    sample_rows: int = 4096,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows match if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts the other
    rows that match directly, ``component_id`` is the smallest id in the connected component, and ``kept`` flags the
    row with that id.

    The grid uses enough principal axes, up to 32, to reach the ``explained_variance`` ratio on a sample of at most
    ``sample_rows`` vectors. Each task holds about ``tile_bytes`` of vectors. These three parameters only affect
    performance. ``compared`` accumulates the number of pairs that were not pruned.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. Duplicate rows match
    each other like any identical vectors. A row with a null id is matched as usual but never kept. Other columns are
    ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a cosine above 0 and up to 1")
    embedding = col("embedding")
    is_valid = is_finite(embedding) & exists(embedding, lambda x: x != 0)
    fingerprint = when(
        is_valid, array(xxhash64(embedding), xxhash64(lit(1), embedding))
    )
    rows = embeddings.select(
        col("vec_id").cast("long"),
        embedding.alias("vector"),
        fingerprint.alias("fingerprint"),
    )

    with drafts(embeddings.sparkSession) as store:
        dedup_aggs = (
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
        unique_vectors = store(
            rows.dropna(subset="fingerprint").groupBy("fingerprint").agg(*dedup_aggs),
            "vectors",
        )
        num_vectors = unique_vectors.count()
        epsilon = math.sqrt(2 - 2 * threshold) + _MARGIN
        sample = sample_matrix(unique_vectors, num_vectors, sample_rows)
        basis = _principal_axes(sample, explained_variance)
        vector_bytes = max(1, sample.shape[1]) * (
            4 if dict(rows.dtypes)["vector"] == "array<float>" else 8
        )
        rows_per_run = max(1, tile_bytes // (2 * _FAN_OUT * vector_bytes))
        points = _assign_runs(
            store(_with_grid_order(unique_vectors, basis, epsilon), "points"),
            rows_per_run,
            store,
        )

        def join(tile: pa.Table) -> pa.Table:
            tile_edges, num_compared = _join_tile(tile, basis, threshold, epsilon)
            if compared is not None:
                compared.add(num_compared)
            return tile_edges

        run_tiles = _assign_runs_to_tiles(
            points, len(basis), math.ceil(num_vectors / rows_per_run), epsilon, store
        )
        tiled = spread(
            points.select("run", "node", "copies", "vector").join(run_tiles, "run"),
            "left",
            "right",
        )
        edges = store(
            tiled.groupBy("left", "right").applyInArrow(
                join, "node long, links long, other long"
            ),
            "links",
        )

        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = points.select("fingerprint", "node", "copies", "first").join(
            degrees, "node", "left"
        )
        nodes = with_component_min(nodes, components_of(edges))
        component_id = coalesce("component_first", "vec_id")
        result = join_null_safe(
            rows.drop("vector"), nodes, ["fingerprint"], "left"
        ).select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
        )
        return materialize(result, "near-vectors")


def _principal_axes(sample: np.ndarray, explained_variance: float) -> np.ndarray:
    """Return the normalized sample's leading principal axes as orthonormal rows, or a zero row if it is empty."""
    if not len(sample):
        return np.zeros((1, 1))
    unit_vectors = _normalize_vectors(sample)
    _, singular_values, axes = np.linalg.svd(
        unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
    )
    cum_variance = np.cumsum(np.square(singular_values))
    return axes[
        : min(
            1 + np.searchsorted(cum_variance, explained_variance * cum_variance[-1]),
            _MAX_AXES,
        )
    ]


def _with_grid_order(
    vectors: DataFrame, basis: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each vector's projected ``position``, its grid ``cell``, and ``node``, its row number in cell order."""

    def build_projection(
        element_type: str, convert: Callable[[np.ndarray], np.ndarray]
    ) -> Column:
        @arrow_udf(f"array<{element_type}>")
        def project(batch: pa.Array) -> pa.Array:
            positions = inner_products(_normalize_vectors(as_matrix(batch)), basis)
            return list_array(
                np.full(len(batch), len(basis)), convert(positions.ravel())
            )

        return project("vector")

    cell = build_projection(
        "short", lambda positions: np.floor(positions / epsilon).astype(np.int16)
    )
    numbered = number_sorted_rows(
        vectors.withColumn("cell", cell).orderBy("cell", "fingerprint"), "node"
    )
    return numbered.withColumn("position", build_projection("float", np.float32))


def _assign_runs(
    points: DataFrame, rows_per_run: int, store: Materializer
) -> DataFrame:
    """Add each point's ``run`` id.

    A new run starts in every block of ``rows_per_run`` rows, at a cell boundary on the first axis that changes there.
    """
    points = points.withColumn("stretch", floor((col("node") - 1) / rows_per_run))
    starts = points.filter((col("node") - 1) % rows_per_run == 0).select(
        "stretch", "cell"
    )
    next_starts = starts.select(
        (col("stretch") - 1).alias("stretch"), col("cell").alias("next_cell")
    )
    axis = array_position(
        zip_with("cell", "next_cell", lambda x, y: x != y), True
    ).cast("int")
    boundary = F.slice("next_cell", 1, axis).alias("border")
    boundaries = store(
        starts.join(next_starts, "stretch")
        .filter(axis > 0)
        .select("stretch", boundary),
        "borders",
    )
    is_past_boundary = coalesce(col("cell") >= col("border"), lit(False))
    with_boundaries = points.join(
        broadcast_if_small(boundaries, _MAX_BROADCAST_BOUNDARIES), "stretch", "left"
    )
    return with_boundaries.withColumn(
        "run", col("stretch") + is_past_boundary.cast("int")
    )


def _assign_runs_to_tiles(
    points: DataFrame, axes: int, num_runs: int, epsilon: float, store: Materializer
) -> DataFrame:
    """Map each ``run`` to the tiles that need it.

    A tile joins a ``left`` and a ``right`` group of runs, and includes only the runs near one in the opposite group.
    """
    boxes = points.groupBy(col("run").alias("interval")).agg(
        array(*_bounding_box_aggs(axes)).alias("corners")
    )
    corners = store(
        boxes.select("interval", explode("corners").alias("position")), "boxes"
    )
    tile_keys = (floor(col(side) / _FAN_OUT).alias(side) for side in ("left", "right"))
    candidates = find_candidate_intervals(corners, axes, num_runs, epsilon)
    return store(
        candidates.select(
            *tile_keys, explode(array("left", "right")).alias("run")
        ).distinct(),
        "tiles",
    )


def _bounding_box_aggs(axes: int) -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of the positions' bounding box."""
    coordinates = [col("position")[axis] for axis in range(axes)]
    return [
        array(*map(agg, coordinates)).alias(name)
        for name, agg in (("low", F.min), ("high", F.max))
    ]


def find_candidate_intervals(
    points: DataFrame, axes: int, intervals: int, epsilon: float
) -> DataFrame:
    """Return the interval pairs, with ``left`` <= ``right``, that remain after level-by-level bounding box pruning."""

    def gap(axis: int) -> Column:
        a_to_b = col("b.low")[axis] - col("a.high")[axis]
        b_to_a = col("a.low")[axis] - col("b.high")[axis]
        return greatest(a_to_b, b_to_a, lit(0.0))

    pairs = points.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    span = 1
    while span < intervals:
        span *= _FAN_OUT
    while span > 1:
        span //= _FAN_OUT
        interval_groups = points.groupBy(floor(col("interval") / span).alias("part"))
        boxes = interval_groups.agg(*_bounding_box_aggs(axes))
        parent = floor(col("part") / _FAN_OUT)
        box = struct("part", "low", "high")
        pairs = (
            pairs.join(boxes.select(parent.alias("left"), box.alias("a")), "left")
            .join(boxes.select(parent.alias("right"), box.alias("b")), "right")
            .filter(
                (col("a.part") <= col("b.part"))
                & (sum(gap(axis) ** 2 for axis in range(axes)) <= epsilon**2)
            )
            .select(col("a.part").alias("left"), col("b.part").alias("right"))
        )
    return pairs


def find_candidate_leaves(
    positions: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively split two intervals and yield the pairs of row ranges that may contain a match.

    ``left`` must either equal or precede ``right``.
    """
    cells = np.floor(positions / epsilon)
    # For each pair of consecutive rows, find the first axis on which their cells differ.
    boundary_axes = np.pad(
        cells[1:] != cells[:-1], ((0, 0), (0, 1)), constant_values=True
    ).argmax(axis=1)
    ranges, children = list(dict.fromkeys([left, right])), []
    for rows in ranges:
        if len(rows) <= _LEAF_ROWS:
            children.append([len(children)] * 2)
            continue
        range_axes = boundary_axes[rows.start : rows.stop - 1]
        split_points = 1 + np.flatnonzero(range_axes == range_axes.min())
        split_point = split_points[np.abs(split_points - len(rows) / 2).argmin()]
        children.append([len(ranges), len(ranges) + 1])
        ranges += rows[:split_point], rows[split_point:]
    children, (starts, stops) = (
        np.array(children),
        np.array([(rows.start, rows.stop) for rows in ranges]).T,
    )
    low, high = (
        np.array([agg(positions[rows.start : rows.stop], 0) for rows in ranges])
        for agg in (np.min, np.max)
    )

    def join_ranges(
        left_id: int, right_ids: np.ndarray
    ) -> Iterator[tuple[range, range]]:
        gaps = np.maximum(
            low[right_ids] - high[left_id], low[left_id] - high[right_ids]
        ).clip(min=0)
        right_ids = right_ids[
            (np.square(gaps).sum(axis=1) <= epsilon**2)
            & (stops[right_ids] > starts[left_id])
        ]
        if not len(right_ids):
            return
        right_children = np.unique(children[right_ids])
        if len(right_children) > len(right_ids) or len(ranges[left_id]) > _LEAF_ROWS:
            for left_child in set(children[left_id]):
                yield from join_ranges(left_child, right_children)
            return
        # Adjacent leaves share an endpoint, so merge them into one range for comparison.
        for begin, end in (
            np.setxor1d(starts[right_ids], stops[right_ids], assume_unique=True)
            .reshape(-1, 2)
            .tolist()
        ):
            for batch_start in range(begin, end, _ROWS_PER_BATCH):
                yield ranges[left_id], range(
                    batch_start, min(batch_start + _ROWS_PER_BATCH, end)
                )

    return join_ranges(0, np.array([ranges.index(right)]))


def _join_tile(
    tile: pa.Table, basis: np.ndarray, threshold: float, epsilon: float
) -> tuple[pa.Table, int]:
    """Return each matched node's degree and component root within the tile, plus the number of pairs compared."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    groups = tile["run"].to_numpy() // _FAN_OUT
    left_indices, right_indices = (
        np.flatnonzero(groups == tile[side][0].as_py()) for side in ("left", "right")
    )
    vectors = _rescale_vectors(as_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = (vectors / norms[:, None]).astype(np.float32)

    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    num_compared = 0
    full_ranges = range(left_indices[0], left_indices[-1] + 1), range(
        right_indices[0], right_indices[-1] + 1
    )
    for left, right in find_candidate_leaves(
        inner_products(unit_vectors, basis), *full_ranges, epsilon
    ):
        is_close = (
            unit_vectors[left.start : left.stop]
            @ unit_vectors[right.start : right.stop].T
            >= threshold - _MARGIN
        )
        num_compared += is_close.size
        if is_close.any():
            rows = left.start + np.flatnonzero(is_close.any(1))
            columns = right.start + np.flatnonzero(is_close.any(0))
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.outer(norms[rows], norms[columns])
            )
            is_match = (cosines >= threshold) & (rows[:, None] < columns)
            degrees[rows] += is_match @ copies[columns]
            degrees[columns] += copies[rows] @ is_match
            src, dst = np.nonzero(is_match)
            union_sets(roots, rows[src], columns[dst])
    return (
        pa.table({"node": nodes, "links": degrees, "other": nodes[roots]}).filter(
            degrees > 0
        ),
        num_compared,
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring, preserving cosine similarity."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
