"""Test that the epsilon grid order join matches a brute-force all-pairs comparison and prunes distant intervals."""

import math

import numpy as np

from studypace.llm.grid_join import (
    embedding_near_duplicates,
    find_candidate_intervals,
    find_candidate_leaves,
)
from tests.llm.corpora import (
    clustered_vectors,
    create_corpus_df,
    connected_component_ids,
)
from tests.support import create_df, sort_rows, rows_of


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    clusters = np.repeat(rng.normal(size=(12, 6)), 15, axis=0) + rng.normal(
        0, 0.3, (180, 6)
    )
    arc = [[math.cos(step / 4), math.sin(step / 4), 0, 0, 0, 0] for step in range(12)]
    # The cosine similarity of this pair is exactly 0.95.
    boundary_pair = [[0, 0, 0, 0, 0, 1], [0, 1, 2, 3, 5, 19]]
    vectors = np.vstack(
        [
            clusters,
            arc,
            boundary_pair,
            np.tile(clusters[0], (90, 1)),
            clusters[1] * 1e30,
        ]
    ).astype(np.float32)
    ids = [*rng.permutation(len(vectors) - 2).tolist(), 7, None]
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [*zip(ids, vectors.tolist()), *enumerate(invalid_vectors, 1000)]

    vectors_f64 = vectors.astype(float)
    norms = np.linalg.norm(vectors_f64, axis=1)
    adjacency = (
        vectors_f64 @ vectors_f64.T / np.outer(norms, norms) >= 0.95
    ) & ~np.eye(len(vectors_f64), dtype=bool)
    roots = connected_component_ids(ids, np.argwhere(adjacency))
    expected = [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, n_links, root in zip(ids, adjacency.sum(axis=1), roots)
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in rows[len(ids) :]]

    result_df = embedding_near_duplicates(
        create_corpus_df(spark, "embeddings", rows), tile_bytes=3000, sample_rows=50
    )
    assert rows_of(result_df) == sort_rows(expected)


def test_prunes_most_pairs_of_clustered_vectors(spark):
    vectors = clustered_vectors(clusters=40, size=300)
    comparisons = spark.sparkContext.accumulator(0)
    embeddings_df = create_corpus_df(spark, "embeddings", enumerate(vectors.tolist()))
    result_df = embedding_near_duplicates(
        embeddings_df, threshold=0.97, tile_bytes=2 << 20, compared=comparisons
    )
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    link_counts = np.concatenate(
        [
            (chunk @ normalized.T >= 0.97).sum(axis=1) - 1
            for chunk in np.split(normalized, 12)
        ]
    )
    assert link_counts.any() and rows_of(result_df, "vec_id", "n_links") == list(
        enumerate(link_counts)
    )
    assert 0 < comparisons.value < 0.2 * len(vectors) ** 2 / 2


def test_distant_intervals_are_never_paired(spark):
    points_df = create_df(
        spark,
        "interval long, position array<double>",
        [(step // 2, [step]) for step in range(80)],
    )
    expected_pairs = [
        (left, right) for left in range(40) for right in (left, left + 1) if right < 40
    ]
    assert (
        rows_of(find_candidate_intervals(points_df, axes=1, intervals=40, epsilon=1.5))
        == expected_pairs
    )


def test_recursion_prunes_most_leaves_without_missing_close_pairs():
    positions = np.random.default_rng(2).uniform(0, 20, (4000, 2))
    positions = positions[np.lexsort(np.floor(positions / 0.3).T[::-1])]
    visit_counts = np.zeros((4000, 4000), np.int8)
    for left, right in find_candidate_leaves(positions, range(4000), range(4000), 0.3):
        visit_counts[left.start : left.stop, right.start : right.stop] += 1
    squared_norms = np.square(positions).sum(axis=1)
    within_epsilon = np.triu(
        squared_norms[:, None] + squared_norms - 2 * positions @ positions.T <= 0.3**2
    )
    assert (visit_counts[within_epsilon] == 1).all() and visit_counts.mean() < 0.15
