"""Test exact nearest-centroid search, including tie-breaking, and compare clustering with Lloyd's algorithm."""

import hashlib
import math
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studypace.llm.centroids import (
    CentroidClustering,
    quantize_embeddings,
    load_centroids,
)
from studypace.llm.vantage_tree import VantageTree
from tests.llm.corpora import create_corpus_df
from tests.support import sort_rows, rows_of

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 0.0]),
    (902, [math.nan] * 3),
    (903, [math.inf] * 3),
    (904, [1.0]),
    (905, []),
]
# Use a small grid so that distance ties are common.
POINTS = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-1, 1)), min_size=1, max_size=30
)


def nearest(vector, centroids) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_kmeans(
    rows: list[tuple], clusters: int, rounds: int
) -> tuple[list[list[int]], list[tuple]]:
    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"0:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def quantize(x: float) -> int:
        return max(-(1 << 62), min(math.floor(1024 * float(np.float32(x))), 1 << 62))

    rows = [(vec_id, [quantize(x) for x in vector]) for vec_id, vector in rows]
    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:clusters]]
    for _ in range(rounds):
        labels = [nearest(vector, centroids)[1] for _, vector in rows]
        groups = [
            [row[1] for row, label in zip(rows, labels) if label == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(axis) // len(group) for axis in zip(*group)] or old
            for group, old in zip(groups, centroids)
        ]
    return centroids, [
        (vec_id, *nearest(vector, centroids)[::-1]) for vec_id, vector in rows
    ]


@settings(max_examples=300, deadline=None)
@given(POINTS, POINTS, st.sampled_from([1, 10**8, 10**17]), st.integers(2, 4))
def test_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    centroids, vectors, scale, leaf_size
):
    centroids, vectors = (np.array(points) * scale for points in (centroids, vectors))
    labels, distances, _ = VantageTree(centroids, leaf_size).nearest(vectors)
    expected = [nearest(vector, centroids.tolist()) for vector in vectors.tolist()]
    assert list(zip(distances.tolist(), labels.tolist())) == expected


def test_search_prunes_most_centroids():
    rng = np.random.default_rng(0)
    regions = np.repeat(rng.integers(-1000, 1000, (16, 64)), 32, axis=0)
    centroids = regions + rng.integers(-200, 200, regions.shape)
    vectors = np.repeat(centroids, 4, axis=0) + rng.integers(-10, 10, (2048, 64))
    labels, _, comparisons = VantageTree(centroids).nearest(vectors)
    assert (labels == np.arange(2048) // 4).all() and comparisons < 0.25 * len(
        vectors
    ) * len(centroids)


def test_queue_memory_is_bounded_when_nothing_can_be_pruned(monkeypatch):
    monkeypatch.setattr("studypace.llm.vantage_tree._QUEUED_NODES", 1 << 15)
    rng = np.random.default_rng(2)
    centroids, vectors = (
        rng.integers(-1000, 1000, (count, 32)) for count in (256, 2000)
    )
    tree = VantageTree(centroids)
    tracemalloc.start()
    try:
        labels, distances, _ = tree.nearest(vectors)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    squared_distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert (labels == squared_distances.argmin(axis=0)).all() and (
        distances == squared_distances.min(axis=0)
    ).all()
    assert peak_bytes < 1 << 20 and not len(tree.nearest(vectors[:0]).cluster)


def blobs() -> list[tuple]:
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(5, 3)), 40, axis=0) + rng.normal(
        0, 0.4, (200, 3)
    )
    rows = list(enumerate(vectors.tolist()))
    return [*rows, *rows[:3], *[rows[9]] * 100, (None, [0.0, 0.0, 0.0])]


VECTORS_WITH_OUTLIERS = [
    *blobs()[:40],
    (500, [1e30, -1e30, 0.0]),
    (501, [1e7, 1.0, 2.0]),
]
CASES = {
    "blobs with copies": (blobs(), 4),
    "fewer than the clusters, and one stays empty": (
        [(1, [1.0] * 3), (2, [1.0] * 3), (None, [-0.001, 0.0, 0.0])],
        4,
    ),
    "distances beyond 64 bits": (VECTORS_WITH_OUTLIERS, 0),
    "huge centroids": (VECTORS_WITH_OUTLIERS, 2),
    "nothing usable": ([], 4),
}


@pytest.mark.parametrize("rows, rounds", CASES.values(), ids=CASES)
def test_clustering_matches_reference_kmeans(spark, rows, rounds):
    def null_on_overflow(value: int) -> int | None:
        return value if value < 1 << 63 else None

    vectors_df = quantize_embeddings(
        create_corpus_df(spark, "embeddings", rows + INVALID_VECTORS), dimensions=3
    )
    clustering, (centroids, members) = CentroidClustering(
        vectors_df, 6, rounds
    ), reference_kmeans(rows, 6, rounds)
    assert rows_of(clustering.members) == sort_rows(
        (*member[:2], null_on_overflow(member[2])) for member in members
    )
    cluster_distances = [
        [member[2] for member in members if member[1] == i]
        for i in range(len(centroids))
    ]
    inertia = null_on_overflow(sum(map(sum, cluster_distances)))
    expected = [
        (i, centroids[i], len(dists), null_on_overflow(sum(dists)), inertia)
        for i, dists in enumerate(cluster_distances)
    ]
    assert rows_of(clustering.summary()) == expected


def test_rejects_centroids_exceeding_broadcast_limit(spark):
    vectors_df = quantize_embeddings(
        create_corpus_df(spark, "embeddings", [(1, [0.5] * 64)]), dimensions=64
    )
    with pytest.raises(ValueError, match="components"):
        CentroidClustering(vectors_df, clusters=1 << 20)


def test_resuming_from_saved_centroids_matches_single_run(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(5).normal(size=(150, 3)).tolist()))
    vectors_df = quantize_embeddings(
        create_corpus_df(spark, "embeddings", rows + INVALID_VECTORS), dimensions=3
    )
    CentroidClustering(vectors_df, clusters=5, rounds=1).save(str(tmp_path))
    saved = load_centroids(spark, str(tmp_path))
    resumed, (centroids, members) = CentroidClustering(
        vectors_df, saved, rounds=2
    ), reference_kmeans(rows, clusters=5, rounds=3)
    assert saved.tolist() != centroids == resumed.centroids.tolist()
    assert rows_of(resumed.members) == sort_rows(members)


def test_initial_centroids_are_preserved_on_empty_input_and_must_match_dimensions(
    spark, tmp_path
):
    vectors_df = quantize_embeddings(
        create_corpus_df(spark, "embeddings", [(1, [0.0, 0.0])]), dimensions=2
    )
    equidistant = np.array([[0, 3], [3, 0]])
    assert rows_of(CentroidClustering(vectors_df, equidistant, rounds=0).members) == [
        (1, 0, 9)
    ]
    assert (
        CentroidClustering(vectors_df.limit(0), equidistant).centroids.tolist()
        == equidistant.tolist()
    )
    with pytest.raises(ValueError, match="as many components"):
        CentroidClustering(vectors_df, np.array([[1, 2, 3]]))
    with pytest.raises(FileNotFoundError):
        load_centroids(spark, str(tmp_path))
