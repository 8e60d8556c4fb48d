"""Key computation, page serialization and page search for a pivot-distance index.

Pivots are unit vectors, and distances are angular. An annulus is a contiguous run of vectors with similar norms and
similar angles to the same pivot. By the triangle inequality, the angle from a query to an annulus is a lower bound on
its angle to every vector in it. Combined with their norms, this gives an upper bound on their inner products.
"""

import io

import numpy as np
import pyarrow as pa

from studypace.llm.arrays import list_array, element_positions, run_starts
from studypace.llm.vectors import as_matrix, inner_products

KEY_SCHEMA = "band int, pivot int, angle double, length double"
PAGE_SCHEMA = (
    "vec_ids array<long>, vectors binary, annuli "
    "array<struct<band: int, pivot: int, start: long, inner: double, outer: double, shortest: double, longest: double>>"
)
# Scores saturate at plus or minus this value.
MAX_SCORE = (1 << 63) - 1
# Added to the cosine in every upper bound to allow for floating-point error in the angles.
MARGIN = 1e-5

_ANNULUS_ROWS = 256
_BANDS_PER_DOUBLING = 2
_PIVOT_ROUNDS = 4


def fit_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Fit up to ``max_pivots`` unit vectors to the sample, using spherical k-means with k-means++ initialization."""
    unit_vectors = _normalize_vectors(sample[sample.any(axis=1)])
    if not len(unit_vectors):
        return np.ones((1, 1))
    rng = np.random.default_rng(0)
    seed_indices = []
    min_distances = np.full(len(unit_vectors), 2.0)
    while len(seed_indices) < max_pivots and min_distances.max() > MARGIN:
        seed_indices.append(
            rng.choice(len(unit_vectors), p=min_distances / min_distances.sum())
        )
        min_distances = np.minimum(
            min_distances, 1 - unit_vectors @ unit_vectors[seed_indices[-1]]
        ).clip(min=0)
    pivots = unit_vectors[seed_indices]
    for _ in range(_PIVOT_ROUNDS):
        cluster_sums = np.zeros_like(pivots)
        np.add.at(cluster_sums, (unit_vectors @ pivots.T).argmax(axis=1), unit_vectors)
        pivots = np.where(
            cluster_sums.any(axis=1, keepdims=True),
            _normalize_vectors(cluster_sums),
            pivots,
        )
    return pivots


def compute_pivot_angles(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return a matrix of angles with one row per vector and one column per pivot."""
    return np.arccos(inner_products(_normalize_vectors(vectors), pivots).clip(-1, 1))


def compute_index_keys(vectors: np.ndarray, pivots: np.ndarray) -> pa.StructArray:
    """Return each vector's ``KEY_SCHEMA`` struct: its norm band, nearest pivot, angle to that pivot, and norm."""
    cosines = inner_products(_normalize_vectors(vectors), pivots)
    norms = np.linalg.norm(vectors, axis=1)
    bands = np.round(_BANDS_PER_DOUBLING * np.log2(np.maximum(norms, 0.5))).astype(
        np.int32
    )
    keys = [
        bands,
        cosines.argmax(axis=1).astype(np.int32),
        np.arccos(cosines.max(axis=1).clip(-1, 1)),
        norms,
    ]
    return pa.StructArray.from_arrays(keys, ["band", "pivot", "angle", "length"])


def as_page(rows: pa.Table) -> pa.RecordBatch:
    """Pack rows of ``vec_id``, ``vector`` and the ``KEY_SCHEMA`` columns into a single ``PAGE_SCHEMA`` row.

    The rows must already be sorted by index key.
    """
    band, pivot, angle, norm = (
        rows[name].to_numpy() for name in ("band", "pivot", "angle", "length")
    )
    starts = run_starts(band, pivot, np.arange(len(rows)) // _ANNULUS_ROWS)
    annuli = {"band": band[starts], "pivot": pivot[starts], "start": starts}
    for values, min_field, max_field in (
        (angle, "inner", "outer"),
        (norm, "shortest", "longest"),
    ):
        annuli |= {
            min_field: np.minimum.reduceat(values, starts),
            max_field: np.maximum.reduceat(values, starts),
        }
    vectors = as_matrix(rows["vector"])
    buffer = io.BytesIO()
    np.save(
        buffer,
        vectors.astype(np.min_scalar_type(-1 - int(np.abs(vectors).max(initial=0)))),
    )
    return pa.record_batch(
        {
            "vec_ids": list_array(np.array([len(rows)]), rows["vec_id"].to_numpy()),
            "vectors": [buffer.getvalue()],
            "annuli": list_array(
                np.array([len(starts)]), pa.record_batch(annuli).to_struct_array()
            ),
        }
    )


def search_page(
    query_batch: pa.StructArray, page: pa.Table, pivots: np.ndarray, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` matches in the page that meet its threshold, and the number of pairs scored.

    Each query has ``query_id``, ``vector``, and a threshold given by the score (``floor``) and id (``floor_id``) of its
    current k-th best match.
    """
    queries = as_matrix(query_batch.field("vector"))
    query_ids = query_batch.field("query_id").to_numpy()
    thresholds, threshold_ids = (
        query_batch.field(name).to_numpy().copy() for name in ("floor", "floor_id")
    )
    vectors = np.load(io.BytesIO(page["vectors"][0].as_py())).astype(float)
    ids = page["vec_ids"][0].values.to_numpy()
    _, pivot_ids, starts, min_angles, max_angles, min_norms, max_norms = map(
        np.asarray, page["annuli"][0].values.flatten()
    )
    query_sq_norms = np.square(queries).sum(axis=1)
    sq_norms = np.square(vectors).sum(axis=1)

    angles = compute_pivot_angles(pivots[pivot_ids], queries)
    cosines = (
        np.cos(np.maximum(min_angles - angles, angles - max_angles).clip(min=0))
        + MARGIN
    )
    upper_bounds = cosines * np.where(cosines > 0, max_norms, min_norms)
    scan_order = np.argsort(-upper_bounds.max(axis=0))
    upper_bounds = np.maximum(
        upper_bounds * np.sqrt(query_sq_norms)[:, None], -MAX_SCORE
    )

    top_k = np.empty((3, 0), np.int64)
    stops = np.append(starts[1:], len(ids))
    pair_count = 0
    for annulus in scan_order:
        active = np.flatnonzero(upper_bounds[:, annulus] >= thresholds)
        rows = slice(starts[annulus], stops[annulus])
        scores = _compute_scores(
            queries[active], vectors[rows], query_sq_norms[active], sq_norms[rows]
        )
        pair_count += scores.size
        hit_rows, hit_cols = np.nonzero(scores >= thresholds[active, None])
        query_idx = active[hit_rows]
        hit_ids = ids[rows][hit_cols]
        scores = scores[hit_rows, hit_cols]
        eligible = (
            (scores > thresholds[query_idx]) | (hit_ids <= threshold_ids[query_idx])
        ) & (hit_ids != query_ids[query_idx])
        if eligible.any():
            top_k = np.hstack(
                [top_k, np.stack([hit_ids, -scores, query_idx])[:, eligible]]
            )
            top_k = top_k[:, np.lexsort(top_k)]
            ranks = element_positions(np.bincount(top_k[2]))
            kth_ids, kth_neg_scores, kth_query_idx = top_k[:, ranks == k - 1]
            thresholds[kth_query_idx], threshold_ids[kth_query_idx] = (
                -kth_neg_scores,
                kth_ids,
            )
            top_k = top_k[:, ranks < k]
    return (
        pa.table(
            {"query_id": query_ids[top_k[2]], "vec_id": top_k[0], "score": -top_k[1]}
        ),
        pair_count,
    )


def _compute_scores(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_sq_norms: np.ndarray,
    sq_norms: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products, saturating at ``MAX_SCORE``, in the fastest dtype that the squared norms allow."""
    if query_sq_norms.max(initial=0) * sq_norms.max(initial=0) < 2.0**104:
        return inner_products(queries, vectors).astype(np.int64)
    queries = queries.astype(np.int64)
    vectors = vectors.astype(np.int64)
    scores = inner_products(queries, vectors)
    may_overflow = np.outer(query_sq_norms, sq_norms) >= 2.0**124
    for row in np.flatnonzero(may_overflow.any(axis=1)):
        (exact_scores,) = inner_products(
            queries[[row]].astype(object), vectors[may_overflow[row]].astype(object)
        )
        scores[row, may_overflow[row]] = exact_scores.clip(-MAX_SCORE, MAX_SCORE)
    return scores


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
