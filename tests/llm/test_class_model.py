"""Test that the class-based language model learns a synthetic grammar's classes and matches reference scores."""

import random
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from studypace.llm.bigram_tiles import FAN_OUT, PACKED_COUNTS_SCHEMA, TileGrid
from studypace.llm.class_model import ClassModel
from studypace.llm.word_classes import log_likelihood, move_to_best_class
from tests.llm.corpora import create_corpus_df, make_document, split_words
from tests.support import rows_of

CLASSES = 8
PARTLY_OOV_TEXT = "THE1 never\xa0seen"
PARTS_OF_SPEECH = [
    [f"{prefix}{i}" for i in range(8)] for prefix in ("the", "cat", "sees", "soon")
]


def generate_sentences(rng: random.Random, count: int) -> str:
    words = [
        rng.choice(pos_words) for _ in range(count) for pos_words in PARTS_OF_SPEECH
    ]
    return " ".join([*words, f"Rare{rng.randrange(300)}é"])


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(6)
    return [generate_sentences(rng, rng.randint(1, 9)) for _ in range(400)] + [
        None,
        "",
        " \t",
    ]


@pytest.fixture(scope="module")
def model(spark, training) -> ClassModel:
    documents_df = create_corpus_df(
        spark, "documents", [make_document(1, text) for text in training]
    )
    return ClassModel(documents_df, classes=CLASSES, rounds=8)


def test_different_parts_of_speech_get_disjoint_classes(model):
    classes = [
        set(model.classes_of(" ".join(pos_words))[:-1]) for pos_words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))


def test_scores_match_reference_and_favor_grammatical_text(spark, model, training):
    counts = Counter(token for text in training for token in [*split_words(text), " "])
    words = sorted(
        {*counts, *split_words(PARTLY_OOV_TEXT), *(f"rare{i}é" for i in range(300))}
        - {" "}
    )
    class_by_word = dict(
        zip([*words, " "], model.classes_of(" ".join(words)), strict=True)
    )

    def to_class_sequence(text: str | None) -> list[int]:
        return [0, *map(class_by_word.get, split_words(text)), 0]

    transitions = Counter(
        bigram for text in training for bigram in pairwise(to_class_sequence(text))
    )
    totals = Counter(curr for _, curr in transitions.elements())
    class_sizes = Counter(class_by_word[word] for word in counts)
    train_tokens = counts.total()

    def compute_expected_scores(text: str | None) -> tuple:
        tokens, score = [*split_words(text), " "], 0.0
        for token, (prev, curr) in zip(tokens, pairwise(to_class_sequence(text))):
            prior = (totals[curr] + 1) / (train_tokens + CLASSES)
            score += log10(
                (transitions[prev, curr] + CLASSES * prior) / (totals[prev] + CLASSES)
            )
            score += (
                log10(
                    (counts[token] + 0.5)
                    / (totals[curr] + 0.5 * (class_sizes[curr] + 1))
                )
                if curr
                else 0
            )
        base_score = sum(
            log10((counts[token] + 1) / (train_tokens + len(counts) + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    rng = random.Random(7)
    held_out = generate_sentences(rng, 50_000)
    texts = [
        held_out,
        " ".join(sorted(held_out.split())),
        PARTLY_OOV_TEXT,
        None,
        "",
        *training[:20],
    ]
    rows = [
        make_document(*row)
        for row in (*enumerate(texts), (2, texts[2]), (None, texts[-1]))
    ]
    scored_rows = model.score(create_corpus_df(spark, "documents", rows)).collect()
    assert model.train_tokens == counts.total() and len(scored_rows) == len(rows)
    for doc_id, *values in scored_rows:
        assert values == pytest.approx(
            compute_expected_scores(texts[-1 if doc_id is None else doc_id])
        )
    by_id = {row.doc_id: row for row in scored_rows}
    assert (
        by_id[0].score > 0.7 * by_id[0].base_score
        and by_id[1].perplexity > 10 * by_id[0].perplexity
    )


def test_many_words_with_same_suffix_are_separated_by_context(spark):
    nouns, verbs = (
        [f"{prefix}{i}s" for i in range(2500)] for prefix in ("noun", "verb")
    )
    texts = [
        *(f"the {noun} sleeps " * 16 for noun in nouns),
        *(f"it {verb} well " * 16 for verb in verbs),
    ]
    model = ClassModel(
        create_corpus_df(
            spark, "documents", [make_document(1, text) for text in texts]
        ),
        classes=CLASSES,
    )
    noun_classes, verb_classes = (
        set(model.classes_of(" ".join(words))[:-1]) for words in (nouns, verbs)
    )
    assert not noun_classes & verb_classes


def test_classes_and_scores_are_independent_of_batch_size_and_partitioning(
    spark, model, training
):
    documents_df = create_corpus_df(
        spark,
        "documents",
        [make_document(*row) for row in enumerate(reversed(training))],
    ).repartition(3)
    batched_model = ClassModel(
        documents_df, classes=CLASSES, rounds=8, portion_bytes=2000
    )
    assert rows_of(batched_model.vocabulary) == rows_of(model.vocabulary)
    assert batched_model.transitions.tolist() == model.transitions.tolist()
    documents_df = documents_df.union(
        create_corpus_df(
            spark,
            "documents",
            [make_document(-1, f"cat1 cat1 never {training[0]} seen the2")],
        )
    )
    for actual, expected in zip(
        *(rows_of(m.score(documents_df)) for m in (batched_model, model)), strict=True
    ):
        assert actual == pytest.approx(expected)


def test_singleton_words_are_clustered_by_context_when_min_count_is_one(spark):
    texts = [
        *(f"the noun{n}s sleeps" for n in range(40)),
        *(f"it verb{n}s well well" for n in range(40)),
    ]
    model = ClassModel(
        create_corpus_df(
            spark, "documents", [make_document(1, text) for text in texts]
        ),
        CLASSES,
        8,
        min_count=1,
    )
    classes = model.classes_of(" ".join(text.split()[1] for text in texts))
    assert not set(classes[:40]) & set(classes[40:80])


def test_word_moves_to_max_likelihood_class_and_stays_on_ties():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 12, 400)
    classes = np.array([0, *rng.integers(1, 5, 11)])

    def count_transitions(class_id: int) -> np.ndarray:
        class_sequence = np.where(tokens == 7, class_id, classes[tokens])
        return (
            np.bincount(5 * np.roll(class_sequence, 1) + class_sequence, minlength=25)
            .reshape(5, 5)
            .astype(float)
        )

    next_tokens, prev_tokens = (
        np.roll(tokens, shift)[tokens == 7] for shift in (-1, 1)
    )
    next_counts, prev_counts = (
        np.bincount(classes[context[context != 7]], minlength=5)
        for context in (next_tokens, prev_tokens)
    )
    counts = count_transitions(1)
    best_class = max(range(1, 5), key=lambda c: log_likelihood(count_transitions(c)))
    assert (
        move_to_best_class(
            counts, 1, next_counts, prev_counts, (next_tokens == 7).sum()
        )
        == best_class
    )
    assert (counts == count_transitions(best_class)).all()

    single_class_counts = np.zeros((4, 4))
    boundary_counts = np.array([5.0, 0, 0, 0])
    single_class_counts[0, 3] = single_class_counts[3, 0] = 5
    assert (
        move_to_best_class(single_class_counts, 3, boundary_counts, boundary_counts, 0)
        == 3
    )
    single_class_counts[3, 3] = 50
    assert (
        move_to_best_class(single_class_counts, 3, boundary_counts, boundary_counts, 0)
        == 1
    )


def test_output_size_per_batch_stays_bounded_as_corpus_grows():
    unit_ids = np.arange(300_000)
    tokens = np.random.default_rng(1).zipf(1.2, 500_000) % len(unit_ids)
    baseline, *scaled = (
        TileGrid.of(len(unit_ids), 10**exponent, 64).count(unit_ids, tokens, 0)
        for exponent in (8, 10, 12, 14)
    )
    assert all(
        len(counts) <= FAN_OUT and counts.nbytes < 1.25 * baseline.nbytes
        for counts in scaled
    )


def test_multi_stage_aggregation_sums_bigram_counts_into_tiles(spark):
    grid = TileGrid(bands=11, places=3)
    batches = np.random.default_rng(2).integers(0, 33, (5, 200))
    packed_counts = pa.concat_tables(
        grid.count(np.arange(33), tokens, i) for i, tokens in enumerate(batches)
    )
    actual = []
    for tile in (
        grid.sum_into_tiles(spark.createDataFrame(packed_counts, PACKED_COUNTS_SCHEMA))
        .toArrow()
        .to_pylist()
    ):
        (row, column), (left, right, counts) = divmod(tile["tile"], 11), grid.bigrams(
            tile
        )
        actual += zip(zip(11 * left + row, 11 * right + column), counts)
    assert sorted(actual) == sorted(
        Counter(
            pair for batch in batches for pair in zip(np.roll(batch, 1), batch)
        ).items()
    )
