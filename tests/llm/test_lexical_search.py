"""Tests that lexical search matches brute-force scoring while skipping most documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studypace.llm import lexical_search
from studypace.llm.lexical_search import LexicalIndex
from studypace.llm.list_merging import TopKHeap, Postings, collect_top_k
from tests.llm.corpora import create_corpus_df, make_document, prose
from tests.support import sort_rows, rows_of

POSTING_LISTS = st.lists(
    st.dictionaries(st.integers(0, 24), st.integers(0, 6), min_size=1), max_size=5
)


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_top_k(
    documents: list[tuple], items: list[tuple], k: int
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text, *_ in documents
        if extract_terms(text)
    ]
    num_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }

    def bm25_score(query_tf: Counter, tf: Counter) -> int:
        length_norm = 12 * (75 + 25 * tf.total() * num_docs // total_length)
        return sum(
            query_tf[t] * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + length_norm))
            for t in query_tf & tf
        )

    results = []
    for item_id, text in set(items):
        query_tf = Counter(extract_terms(text))
        scores = sorted(
            (-bm25_score(query_tf, tf), doc_id is None, doc_id or 0)
            for doc_id, tf in term_freqs
        )
        hits = [
            (None if is_null_id else doc_id, -neg_score)
            for neg_score, is_null_id, doc_id in scores[:k]
            if neg_score
        ]
        results += [(item_id, rank, *hit) for rank, hit in enumerate(hits, 1)]
    return sort_rows(results)


def postings(gains: dict[int, int]) -> Postings:
    return Postings(*np.array(sorted(gains.items())).T.copy())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(POSTING_LISTS, POSTING_LISTS), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_merging_posting_lists_returns_top_k_across_shards(shards, k):
    heap, total_scores = TopKHeap(k), Counter()
    for shard, (short_lists, long_lists) in enumerate(shards):
        doc_keys = [(position % 3, position, shard) for position in range(25)]
        collect_top_k(
            list(map(postings, short_lists)),
            list(map(postings, long_lists)),
            doc_keys,
            heap,
        )
        for term_scores in short_lists + long_lists:
            total_scores.update(
                {doc_keys[position]: score for position, score in term_scores.items()}
            )
    assert (
        sorted(heap.entries)
        == sorted((score, key) for key, score in total_scores.items() if score)[-k:]
    )


def test_skips_most_entries_in_long_posting_lists():
    rng, num_docs = np.random.default_rng(0), 20_000

    def generate_postings(count: int, weight: int) -> Postings:
        return Postings(
            np.sort(rng.choice(num_docs, count, replace=False)),
            weight * rng.integers(5, 9, count),
        )

    short_lists = [generate_postings(200, 46) for _ in range(10)]
    long_lists = [generate_postings(10_000, 7) for _ in range(5)]
    assert (
        collect_top_k(short_lists, long_lists, range(num_docs), TopKHeap(10))
        < num_docs / 10
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(12)
    rows = [
        make_document(doc_id, prose(rng, rng.randint(1, 80))) for doc_id in range(200)
    ]
    duplicates = [
        make_document(doc_id, "The same old_text, É é 42")
        for doc_id in (*range(330, 300, -1), None, -7)
    ]
    edge_cases = [
        make_document(400, None),
        make_document(401, " ?! "),
        make_document(402, "ba " * 300_000 + "needle"),
        rows[0],
        rows[0],
    ]
    return rows + duplicates + edge_cases


@pytest.fixture(scope="module")
def items(corpus) -> list[tuple]:
    rng = random.Random(13)
    items = [(item_id, prose(rng, 12)) for item_id in range(12)]
    edge_cases = [
        (20, None),
        (21, "unheard"),
        (22, "OLD old É"),
        (23, "needle"),
        (24, corpus[0][1]),
        (25, "ba be " * 50_000),
    ]
    return [*items, *edge_cases, items[0], (1, "same 42"), (None, "text")]


@pytest.fixture(scope="module")
def index(spark, corpus) -> LexicalIndex:
    return LexicalIndex(create_corpus_df(spark, "documents", corpus), shard_bytes=3000)


@pytest.mark.parametrize("k, long_share", [(5, 0.05), (40, 0.0), (1, 1.0)])
def test_search_matches_brute_force(spark, index, corpus, items, k, long_share):
    hits_df = index.search(
        create_corpus_df(spark, "benchmark", items),
        k,
        long_share=long_share,
        block_rows=8,
    )
    assert rows_of(hits_df) == brute_force_top_k(corpus, items, k)


def test_search_matches_brute_force_when_queries_exceed_broadcast_limit(
    spark, index, corpus, items, monkeypatch
):
    monkeypatch.setattr(lexical_search, "_BROADCAST_BYTES", 0)
    assert rows_of(
        index.search(create_corpus_df(spark, "benchmark", items), 5)
    ) == brute_force_top_k(corpus, items, 5)


def test_separately_indexed_batches_rank_as_one_corpus(spark, corpus, items, tmp_path):
    with pytest.raises(FileNotFoundError):
        LexicalIndex.load(spark, str(tmp_path))
    for batch_id, rows in [
        ("may", corpus[:9]),
        ("june", corpus[1::2]),
        ("july", []),
        ("may", corpus[::2]),
    ]:
        LexicalIndex(create_corpus_df(spark, "documents", rows)).save(
            str(tmp_path), batch_id
        )
    hits_df = LexicalIndex.load(spark, str(tmp_path)).search(
        create_corpus_df(spark, "benchmark", items), 5
    )
    assert rows_of(hits_df) == brute_force_top_k(corpus, items, 5)


def test_returns_no_hits_without_queries_or_indexed_terms(spark, index, items):
    assert index.search(create_corpus_df(spark, "benchmark", [])).isEmpty()
    empty_index = LexicalIndex(
        create_corpus_df(
            spark, "documents", [make_document(1, None), make_document(2, "...")]
        )
    )
    assert empty_index.search(create_corpus_df(spark, "benchmark", items)).isEmpty()
