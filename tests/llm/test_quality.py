"""Tests that the co-trained classifier separates junk from prose on unlabelled documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from studypace.llm.quality import QualityClassifier
from studypace.llm.quality_views import content_view, metadata_view
from studypace.llm.tables import load_corpus_table
from tests.llm.corpora import (
    SCHEMAS,
    assert_extra_columns_preserved,
    create_corpus_df,
    make_document,
    junk,
    prose,
)
from tests.support import create_arrow_table, rows_of


def fit_logistic_regression(features: np.ndarray, targets: np.ndarray):
    design, weights = np.c_[features, np.ones(len(features))], np.zeros(
        features.shape[1] + 1
    )
    for _ in range(60):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + 0.05 * np.eye(
            len(weights)
        )
        weights -= (
            np.linalg.solve(hessian, design.T @ (probs - targets) + 0.05 * weights) / 2
        )
    return lambda rows: rows @ weights[:-1] + weights[-1]


def reference_co_training(
    batch: pa.RecordBatch, is_good: np.ndarray, rounds: int
) -> list[tuple[float, np.ndarray]]:
    """Return the held-out loss and scores for each co-training round.

    ``is_good`` labels the leading rows of ``batch``. Every confident prediction on the remaining rows becomes a
    pseudo-label for the other view.
    """
    views = [
        view.astype(np.float16).astype(float)
        for view in (content_view(batch["text"]), metadata_view(batch))
    ]
    num_labelled = len(is_good)
    prior = np.log(is_good.sum() / (~is_good).sum())
    soft_targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % 3
    results, logits = [], np.zeros((2, len(batch)))
    for _ in range(rounds + 1):
        held_out = np.zeros((2, num_labelled))
        for view_index, (features, teacher_logits) in enumerate(
            zip(views, logits[::-1, num_labelled:].copy())
        ):
            is_confident = (teacher_logits > max(prior, 0) + np.log(9)) | (
                teacher_logits < min(prior, 0) - np.log(9)
            )
            targets = np.r_[is_good, teacher_logits > 0]
            raw_logits = np.zeros((num_labelled, 1))
            for fold in range(3):
                train_mask = np.r_[folds != fold, is_confident]
                raw_logits[folds == fold, 0] = fit_logistic_regression(
                    features[train_mask], targets[train_mask]
                )(features[:num_labelled][folds == fold])
            train_mask = np.r_[folds >= 0, is_confident]
            calibrate = fit_logistic_regression(raw_logits, soft_targets)
            logits[view_index] = calibrate(
                fit_logistic_regression(features[train_mask], targets[train_mask])(
                    features
                )[:, None]
            )
            held_out[view_index] = calibrate(raw_logits)
        blend = fit_logistic_regression(held_out.T, soft_targets)
        loss = np.log1p(np.exp(np.where(is_good, -1, 1) * blend(held_out.T))).mean()
        results.append((loss, 1 / (1 + np.exp(-np.c_[logits.T, blend(logits.T)]))))
    return results


def test_scores_match_best_round_of_reference_co_training(spark):
    rng = random.Random(8)
    good_mask = np.array([rng.random() < 0.7 for _ in range(240)])
    doc_specs = enumerate(
        (prose, "ab") if is_good else (junk, "bcc") for is_good in good_mask
    )
    rows = [
        make_document(n, make_text(rng, rng.randint(2, 60)), rng.choice(sources))
        for n, (make_text, sources) in doc_specs
    ]
    good_mask[0] = ~good_mask[0]
    labels = create_corpus_df(
        spark, "labels", enumerate(good_mask[:60].astype(int).tolist())
    )
    classifier = QualityClassifier(
        create_corpus_df(spark, "documents", rows), labels, rounds=2
    )
    (batch,) = create_arrow_table(SCHEMAS["documents"], rows).to_batches()
    losses, scores = zip(*reference_co_training(batch, good_mask[:60], rounds=2))
    assert [model.held_out_loss for model in classifier.history] == pytest.approx(
        losses, abs=1e-3
    )
    assert classifier.model is classifier.history[np.argmin(losses)]
    assert np.array(rows_of(classifier.scores()))[:, 1:] == pytest.approx(
        scores[np.argmin(losses)], abs=1e-3
    )
    assert sum(classifier.history[-1].pseudo_labels.values()) > 20


def test_learns_class_too_rare_for_uniform_sampling(spark):
    rng = random.Random(9)
    rows = [make_document(doc_id, prose(rng, 40)) for doc_id in range(5000)]
    rows += [
        make_document(doc_id, prose(rng, 40).upper().replace(" ", "!! "))
        for doc_id in range(5000, 5030)
    ]
    labels = create_corpus_df(
        spark, "labels", [(doc_id, int(doc_id < 5000)) for doc_id in range(5004)]
    )
    classifier = QualityClassifier(
        create_corpus_df(spark, "documents", rows), labels, rounds=0, max_labelled=100
    )
    assert rows_of(classifier.keep_good(), "doc_id") == [
        (doc_id,) for doc_id in range(5000)
    ]
    # The 100-row sample alone cannot estimate a junk rate below 1%.
    assert (
        classifier.scores()
        .where("doc_id < 5000")
        .groupBy()
        .avg("quality_score")
        .first()[0]
        > 0.999
    )


def test_predicts_held_out_labels(spark, large_dir):
    documents, labels = (
        load_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    scores = QualityClassifier(documents, labels.where("doc_id % 3 = 0")).scores()
    held_out = scores.join(labels.where("doc_id % 3 != 0"), "doc_id").toPandas()
    pass_rate = (held_out["quality_score"] >= 0.5).groupby(held_out["quality"]).mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.05
    assert ((held_out["quality_score"] - held_out["quality"]) ** 2).mean() < 0.01


def test_content_view_learns_unlabelled_junk_type_from_metadata_pseudo_labels(spark):
    rng = random.Random(7)

    def make_menu_text() -> str:
        return prose(rng, 100).replace(" ", " | ")

    rows = [
        make_document(doc_id, prose(rng, rng.randint(60, 160)), "library")
        for doc_id in range(300)
    ]
    rows += [
        make_document(doc_id, junk(rng, 100), "farm") for doc_id in range(300, 360)
    ]
    rows += [
        make_document(doc_id, make_menu_text(), "farm") for doc_id in range(400, 600)
    ]
    labels = [(doc_id, int(doc_id < 300)) for doc_id in range(240, 360)] + [
        (1, None),
        (None, 0),
        (2, 0),
        (2, 1),
    ]
    documents = create_corpus_df(spark, "documents", rows)
    labels = create_corpus_df(spark, "labels", labels)
    classifier = QualityClassifier(documents, labels, rounds=2)
    assert min(classifier.history[-1].pseudo_labels.values()) > 50
    assert classifier.model.held_out_loss <= classifier.history[0].held_out_loss

    unseen_df = create_corpus_df(
        spark, "documents", [make_document(1, make_menu_text(), "elsewhere")]
    )
    classifier.model = classifier.history[0]
    assert classifier.scores(unseen_df).first().content_score > 0.5
    classifier.model = classifier.history[-1]
    assert classifier.scores(unseen_df).first().content_score < 0.5

    good_doc = make_document(1, prose(rng, 100), None, None)
    edge_cases = [
        good_doc,
        good_doc,
        make_document(None, good_doc[1]),
        make_document(2, None),
        make_document(3, " "),
        make_document(4, "buy " * 200_000),
    ]
    filtered_df = classifier.keep_good(create_corpus_df(spark, "documents", edge_cases))
    assert rows_of(filtered_df, "doc_id") == [(None,), (1,), (1,)]
    assert_extra_columns_preserved(filtered_df, filtered_df.collect())


def test_drops_only_blank_documents_when_labels_have_one_class(spark):
    documents = create_corpus_df(
        spark,
        "documents",
        [make_document(1, "one"), make_document(2, "### two"), make_document(3, "")],
    )
    classifier = QualityClassifier(
        documents, create_corpus_df(spark, "labels", [(1, 1)])
    )
    assert rows_of(classifier.keep_good(documents), "doc_id") == [(1,), (2,)]


def test_trains_on_one_label_per_class_and_threshold_is_inclusive(spark):
    rng = random.Random(10)
    rows = [
        make_document(1, prose(rng, 80)),
        make_document(2, "### " * 80),
        make_document(2, prose(rng, 80)),
        make_document(3, None),
    ]
    rows.append(make_document(4, "### " * 70))
    labels = create_corpus_df(spark, "labels", [(1, 1), (4, 0)])
    classifier = QualityClassifier(
        create_corpus_df(spark, "documents", rows), labels, rounds=0
    )
    assert rows_of(classifier.keep_good(), "doc_id", "text") == [
        rows[0][:2],
        rows[2][:2],
    ]
    max_score, _ = max(rows_of(classifier.scores(), "quality_score", "doc_id"))
    assert classifier.keep_good(threshold=max_score).count() == 1
