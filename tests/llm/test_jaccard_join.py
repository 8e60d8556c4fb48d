"""Tests that the Jaccard join finds the same pairs and groups as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studypace.llm import jaccard_join, shingles
from studypace.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from studypace.llm.shingles import build_ranked_sets, shingle_sets
from studypace.operators.large_groups import SkewedKeys
from studypace.sources.workspace import drafts
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus_df,
    make_document,
    generate_words,
    connected_component_ids,
    split_words,
)
from tests.support import sort_rows, rows_of


def get_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], percent: int
) -> list[tuple[int, int]]:
    pairs = combinations([i for i, shingle_set in enumerate(sets) if shingle_set], 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    return [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(8)

    def mutate(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    template, passage, long_doc, boundary = (
        generate_words(rng, count) for count in (150, 90, 30_000, 23)
    )
    texts = [mutate(template, rng.randint(1, 3)) for _ in range(150)]
    texts += [generate_words(rng, rng.randint(5, 30)) + passage for _ in range(40)]
    texts.append(generate_words(rng, 70))
    for _ in range(8):
        texts.append(mutate(texts[-1], 1))
    # With 4-word shingles, boundary[:20] has 17 of boundary's 20 shingles, exactly the 85% threshold.
    texts += [
        boundary,
        boundary[:20],
        boundary[4:],
        long_doc,
        mutate(long_doc, 100),
        mutate(long_doc, 2000),
    ]
    rng.shuffle(texts)
    rows = [make_document(10 * i, " ".join(words)) for i, words in enumerate(texts)]
    edge_cases = [
        "a b",
        "A\tB\n",
        "a b c",
        "b a",
        "Ü",
        "ü",
        "a b",
        "z " * 50,
        "z z z z z",
        "",
        "",
        " \n",
        None,
        None,
    ]
    rows += [
        make_document(-1 - i, text, None, None) for i, text in enumerate(edge_cases)
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        make_document(None, rows[1][1]),
        make_document(None, "no id"),
        make_document(20, rows[3][1]),
    ]


@pytest.mark.parametrize(("first_depth", "growth"), [(16, 256), (2, 12)])
def test_groups_match_brute_force(spark, corpus, monkeypatch, first_depth, growth):
    monkeypatch.setattr(jaccard_join, "_FIRST_DEPTH", first_depth)
    monkeypatch.setattr(jaccard_join, "_DEPTH_GROWTH", growth)
    ids = [row[0] for row in corpus]
    sets = [get_shingles(row[1], 4) for row in corpus]
    components, classes = (
        connected_component_ids(ids, brute_force_similar_pairs(sets, percent))
        for percent in (85, 100)
    )
    groups_df = near_duplicate_groups(
        create_corpus_df(spark, "documents", corpus), width=4, percent=85
    )
    assert rows_of(groups_df) == sort_rows(
        zip(ids, map(len, sets), components, classes)
    )


def test_splitting_skewed_keys_preserves_components(spark, corpus, monkeypatch):
    monkeypatch.setattr(SkewedKeys, "MIN_SHARE", 5)
    ids = [row[0] for row in corpus]
    sets = [get_shingles(row[1], 4) for row in corpus]
    groups_df = near_duplicate_groups(
        create_corpus_df(spark, "documents", corpus), width=4, percent=85
    )
    assert rows_of(groups_df, "doc_id", "component_id") == sort_rows(
        zip(ids, connected_component_ids(ids, brute_force_similar_pairs(sets, 85)))
    )


@pytest.mark.parametrize("tile_side", [1024, 16])
def test_returns_all_similar_pairs_of_distinct_sets_with_overlap(
    spark, corpus, monkeypatch, tile_side
):
    monkeypatch.setattr(jaccard_join, "_TILE_SIDE", tile_side)
    rows = corpus[:-5]
    min_ids = {
        get_shingles(text, 5): doc_id for doc_id, text, *_ in sorted(rows, reverse=True)
    }
    sets = sorted(min_ids, key=min_ids.get)
    pairs = [(sets[i], sets[j]) for i, j in brute_force_similar_pairs(sets, 80)]
    expected = sorted(
        (min_ids[a], min_ids[b], len(a & b), len(a | b)) for a, b in pairs
    )
    assert (
        len(expected) > 1000
        and rows_of(similar_pairs(create_corpus_df(spark, "documents", rows)))
        == expected
    )


def test_exact_duplicates_alone_do_not_create_candidates(spark):
    rng = random.Random(3)
    texts = [" ".join(generate_words(rng, 300)) for _ in range(200)]
    rows = [
        make_document(doc_id, text)
        for doc_id, text in enumerate([*texts, *texts, f"{texts[0]} more"])
    ]
    with drafts(spark) as store:
        candidates = rows_of(
            build_ranked_sets(
                create_corpus_df(spark, "documents", rows), 4, 85, store
            ).contenders,
            "node",
        )
    assert {(0,), (400,)} <= set(candidates) and len(candidates) < 20


@pytest.mark.parametrize(
    ("setting", "value"),
    [("_MAX_BITMAP_WORDS", 1), ("_PROBE_MARGIN", 0), ("_PROBE_MARGIN", 9)],
)
def test_bitmap_size_and_probe_margin_cause_no_false_negatives(
    spark, corpus, monkeypatch, setting, value
):
    monkeypatch.setattr(shingles, setting, value)
    rows = corpus[:-5]
    min_ids = {
        get_shingles(text, 4): doc_id for doc_id, text, *_ in sorted(rows, reverse=True)
    }
    sets = list(min_ids)
    matched_ids = {
        (min_ids[sets[i]],)
        for pair in brute_force_similar_pairs(sets, 85)
        for i in pair
    }
    with drafts(spark) as store:
        candidates = rows_of(
            build_ranked_sets(
                create_corpus_df(spark, "documents", rows), 4, 85, store
            ).contenders,
            "node",
        )
    assert matched_ids and matched_ids <= set(candidates)


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(generate_words(random.Random(1), 80))
    rows = [
        (3, text),
        (2, text + " more"),
        (None, text),
        (4, "other"),
        (4, "other"),
        (4, "else"),
        (5, ""),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(
        create_corpus_df(spark, "documents", [make_document(*row) for row in rows])
    )
    actual = deduped_df.collect()
    assert sort_rows(row[:2] for row in actual) == [
        (2, text + " more"),
        (4, "else"),
        (4, "other"),
        (5, ""),
        (6, None),
    ]
    assert_extra_columns_preserved(deduped_df, actual)


@given(
    st.lists(st.none() | st.text("aAb \n\x0b\x1cé", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_hash_counts_match_distinct_shingle_counts(texts, width):
    hashes, sizes = shingle_sets(pa.array(texts, pa.string()), width)
    sets = [get_shingles(text, width) for text in texts]
    assert sizes.tolist() == [len(shingle_set) for shingle_set in sets]
    assert len(set(hashes)) == len(frozenset().union(*sets))
