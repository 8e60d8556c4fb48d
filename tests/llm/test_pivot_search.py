"""Tests that the pivot index returns the exact top-k inner products, including ties, and prunes most candidates."""

import math

import numpy as np
import pytest

from studypace.llm.pivot_search import PivotIndex, quantize
from tests.llm.corpora import clustered_vectors, create_corpus_df
from tests.support import rows_of

INVALID_VECTORS = [
    (900, None),
    (905, [1.0, None]),
    (910, [math.nan]),
    (915, [math.inf]),
    (None, [1.0]),
]


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, tuple(math.floor(256 * float(np.float32(x))) for x in vector))
        for vec_id, vector in rows
    ]
    results = []
    for query_id, query in sorted({row for row in vectors if row[0] % 5 == 0}):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def clusters_with_ties() -> list[tuple]:
    rng = np.random.default_rng(4)
    clusters = np.repeat(rng.normal(size=(10, 5)), 30, axis=0) + rng.normal(
        0, 0.1, (300, 5)
    )
    vectors = np.vstack(
        [clusters, np.tile(clusters[0], (150, 1)), rng.integers(-1, 2, (60, 5)) / 256]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    return [*rows, *rows[:10], (-5, [0.0] * 5), (-10, [2.0, -1.0]), (-15, [])]


@pytest.mark.parametrize(
    "rows",
    [
        clusters_with_ties(),
        [
            (0, [4e6, 1 / 256]),
            (1, [4e6, 1 / 256]),
            (2, [4e6, 2 / 256]),
            (3, [-4e6, 0.0]),
        ],
    ],
    ids=["clusters with ties", "fewer than k, with scores beyond double precision"],
)
def test_search_matches_brute_force(spark, rows):
    vectors_df = quantize(create_corpus_df(spark, "embeddings", rows + INVALID_VECTORS))
    index = PivotIndex(vectors_df, pivots=8, page_rows=40, sample_rows=200)
    assert rows_of(
        index.search(vectors_df.filter("vec_id % 5 = 0"), k=5, block_rows=16)
    ) == brute_force_top_k(rows, 5)


def test_handles_large_norm_vectors_as_queries_and_candidates(spark):
    rows = [
        *clusters_with_ties(),
        (1000, [1e12, 1 / 256]),
        (1001, [1 / 256, 1e7]),
        (1002, [-1e12, 0.0, 3.0]),
    ]
    vectors_df = quantize(create_corpus_df(spark, "embeddings", rows))
    index = PivotIndex(vectors_df, pivots=8, page_rows=200)
    assert rows_of(
        index.search(vectors_df.filter("vec_id % 5 = 0"), k=5)
    ) == brute_force_top_k(rows, 5)


def test_scores_saturate_on_int64_overflow(spark):
    rows = [
        (0, [1e9, 1.0]),
        (1, [1e30, 0.0]),
        (2, [1e9, 0.0]),
        (3, [-1e9, 0.0]),
        (4, [0.0, 1.0]),
    ]
    vectors_df = quantize(create_corpus_df(spark, "embeddings", rows))
    max_long = (1 << 63) - 1
    hits_df = PivotIndex(vectors_df).search(vectors_df.filter("vec_id = 0"))
    assert rows_of(hits_df, "rank", "vec_id", "score") == [
        (1, 1, max_long),
        (2, 2, max_long),
        (3, 4, 65536),
        (4, 3, -max_long),
    ]


def test_prunes_most_pairs_of_clustered_vectors_despite_large_norm_outlier(spark):
    embeddings = clustered_vectors(clusters=40, size=150)
    embeddings[7] *= 1e6
    vectors_df = quantize(
        create_corpus_df(spark, "embeddings", enumerate(embeddings.tolist()))
    )
    num_scored = spark.sparkContext.accumulator(0)
    hits_df = PivotIndex(vectors_df).search(
        vectors_df.filter("vec_id % 50 = 0"), scored=num_scored
    )

    quantized = np.floor(256 * embeddings.astype(float)).astype(np.int64)
    query_ids = np.arange(0, len(embeddings), 50)
    scores = quantized[query_ids] @ quantized.T
    scores[np.arange(len(query_ids)), query_ids] = -(1 << 62)
    assert [row[2] for row in rows_of(hits_df)] == np.argsort(-scores, kind="stable")[
        :, :5
    ].ravel().tolist()
    assert 0 < num_scored.value < 0.1 * scores.size
