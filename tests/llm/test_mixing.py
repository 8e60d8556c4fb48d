"""Tests that mixing gives each source its capped share and apportions blocks by the highest averages method."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from studypace.llm.apportionment import shard_quotas
from studypace.llm.mixing import (
    Mix,
    Recipe,
    cyclic_weights,
    document_sizes,
    mix_documents,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus_df,
    make_document,
    split_words,
)
from tests.support import create_df, rows_of

RECIPE = Recipe(share=1.5, max_repeats=2, block_words=10, blocks_per_shard=50)
WEIGHTS = {"B": 5, "a": 2, "blank": 1, "hot": 5, "tiny": 2, "é": 1, None: 5}


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(3)
    sources = (
        ["hot"] * 120 + ["a"] * 60 + ["é"] * 70 + ["B"] * 40 + [None] * 20 + ["tiny"]
    )
    rows = [
        make_document(doc_id, "w " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "blank"),
        (901, " ", "blank"),
        (902, "", "hot"),
        (None, "no id", "a"),
        (903, "w " * 900, "é"),
    ]
    return [*rows, rows[0], *(make_document(*row) for row in edge_cases)]


@pytest.fixture(scope="module")
def mix(spark, corpus) -> Mix:
    sizes_df = document_sizes(create_corpus_df(spark, "documents", corpus))
    return Mix(sizes_df, cyclic_weights(sizes_df, (5, 2, 1)), RECIPE)


@pytest.fixture(scope="module")
def takes(mix) -> list:
    return mix.takes().collect()


def totals(pairs) -> Counter:
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def test_redistributes_excess_from_capped_sources(corpus, takes):
    sizes, capped = totals((row[3], len(split_words(row[1]))) for row in corpus), {}
    for _ in WEIGHTS:
        remaining, uncapped_weight = 1.5 * sizes.total() - sum(capped.values()), sum(
            WEIGHTS[s] for s in WEIGHTS if s not in capped
        )
        targets = {
            source: capped.get(source, remaining * WEIGHTS[source] / uncapped_weight)
            for source in WEIGHTS
        }
        capped |= {
            source: 2 * sizes[source]
            for source in WEIGHTS
            if targets[source] > 2 * sizes[source]
        }
    assert len(takes) == len(corpus) and 1 < len(capped) < len(WEIGHTS)
    sampled_words = totals((row.source, row.taken) for row in takes)
    for row in takes:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(sampled_words[row.source] - row.target) < RECIPE.block_words
        )


def test_shard_quotas_match_highest_averages_method(mix, takes):
    sources = {
        row.source: row for row in sorted(takes, key=lambda row: row.source or "")
    }
    quotas = {
        (shard, source): blocks for shard, source, blocks in mix.quotas().collect()
    }
    allocated, expected = Counter(), Counter()
    for block in range(sum(quotas.values())):
        remaining = {
            name: 2 * row.source_size - allocated[name] * RECIPE.block_words
            for name, row in sources.items()
        }
        block_fractions = {
            name: min(1, words / RECIPE.block_words)
            for name, words in remaining.items()
            if words > 0
        }
        selected = max(
            block_fractions,
            key=lambda name: sources[name].target
            / (2 * allocated[name] + block_fractions[name]),
        )
        allocated[selected] += 1
        expected[block // RECIPE.blocks_per_shard, selected] += 1
    assert quotas == expected


def test_blocks_have_equal_size_and_sum_to_sampled_words(mix, takes):
    segments = mix.contents().collect()
    capacity = {row.source: 2 * row.source_size for row in takes}
    block_size = RECIPE.block_words
    blocks = Counter(
        (row.shard, row.source, (row.place + n) // block_size)
        for row in segments
        for n in range(row.words)
    )
    for (_, source, block), words in blocks.items():
        assert words == min(block_size, capacity[source] - block * block_size)
    assert Counter(block[:2] for block in blocks) == {
        row[:2]: row.blocks for row in mix.quotas().collect()
    }
    assert totals((row.doc_id, row.words) for row in segments) == +totals(
        (row.doc_id, row.taken) for row in takes
    )
    assert (
        max(
            Counter(
                row.source for row in takes if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_repeat_counts_match_allocation_regardless_of_partitioning(
    spark, corpus, takes
):
    docs_df = create_corpus_df(spark, "documents", corpus[::-1]).repartition(7)
    mixed_df = mix_documents(
        docs_df, create_df(spark, "source string, weight int", WEIGHTS.items()), RECIPE
    )
    rows = mixed_df.collect()
    expected = totals(
        (row.doc_id, int(row.taken / row.size + 0.5)) for row in takes if row.size
    )
    assert Counter(row.doc_id for row in rows) == +expected
    assert_extra_columns_preserved(mixed_df, rows)


def test_sampling_depends_on_seed_and_excludes_unweighted_sources(spark):
    sizes_df = create_df(
        spark,
        "doc_id long, source string, size long",
        [(n, "ab"[n % 2], 10) for n in range(40)],
    )
    weights_df = create_df(
        spark, "source string, weight int", [("a", 1), ("absent", 9)]
    )
    mixes = (
        Mix(sizes_df, weights_df, replace(RECIPE, share=0.25, seed=seed))
        for seed in (1, 2)
    )
    first, second = (
        rows_of(mix.takes().filter("taken > 0"), "doc_id", "source", "taken")
        for mix in mixes
    )
    assert (
        first != second
        and [row[1:] for row in first]
        == [row[1:] for row in second]
        == [("a", 10)] * 10
    )


def test_mixing_does_not_shuffle_or_sort_texts(spark):
    docs_df = create_corpus_df(
        spark, "documents", [make_document(doc_id, "w " * 10) for doc_id in range(40)]
    )
    mixed_df = mix_documents(docs_df, cyclic_weights(docs_df, (1,)), RECIPE)
    assert Counter(Counter(row.doc_id for row in mixed_df.collect()).values()) == {
        1: 20,
        2: 20,
    }
    assert not re.search(
        "Exchange hash|Sort|Python|Arrow",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_source_of_duplicate_rows_meets_target(spark):
    rows = [make_document(None, "w " * 10, "same")] * 40 + [
        make_document(doc_id, "w " * 10, "varied") for doc_id in range(40)
    ]
    empty_docs = [make_document(doc_id, "", "same") for doc_id in range(100, 300)]
    docs_df = create_corpus_df(spark, "documents", rows + empty_docs)
    mixed_df = mix_documents(docs_df, cyclic_weights(docs_df, (1,)), RECIPE)
    assert Counter(row.source for row in mixed_df.collect()) == {
        "same": 60,
        "varied": 60,
    }


@pytest.mark.parametrize("words", [50_001, 50_000_000_001])
def test_block_size_is_fixed_at_any_scale_and_tiny_sources_meet_targets(spark, words):
    rows = [(1, "large", words), (2, "small", 1000), (3, "tiny", 100), (4, "word", 1)]
    sizes_df = create_df(spark, "doc_id long, source string, size long", rows)
    large, *small = (
        Mix(sizes_df, cyclic_weights(sizes_df, (1,)), Recipe(share=1.5))
        .takes()
        .orderBy("doc_id")
        .collect()
    )
    assert large.taken == 16 * round(large.target / 16)
    assert [(row.target, row.taken) for row in small] == [
        (2000, 2000),
        (200, 200),
        (2, 2),
    ]


def test_quotient_ties_are_broken_by_source_name(spark):
    sources_df = create_df(
        spark,
        "origin string, target double, on_offer long",
        [(name, 70.0, 100) for name in "cab"],
    )
    expected = Counter((block // 4, "abc"[block % 3]) for block in range(21))
    assert {
        (row.shard, row.origin): row.blocks
        for row in shard_quotas(sources_df, 10, 4).collect()
    } == expected


def test_counts_all_words_in_very_long_text(spark):
    docs_df = create_corpus_df(spark, "documents", [make_document(1, "w\n" * 500_000)])
    assert rows_of(document_sizes(docs_df), "size") == [(500_000,)]
