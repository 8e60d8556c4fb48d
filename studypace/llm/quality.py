"""Document quality scoring by co-training two classifiers (Blum and Mitchell, COLT 1998).

One logistic regression uses content features and another uses page metadata. In each round both score the corpus, and
each is retrained with the other's high-confidence predictions as pseudo-labels. Their scores are calibrated on held-out
labels, and a final logistic regression blends the two calibrated views. The round with the lowest held-out loss is
selected, so pseudo-labels are used only when they help.

Documents require ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, all nullable; other columns are ignored or
passed through. Each row is scored independently on its full text, without truncation, and a document without words
always scores 0. Labels require ``doc_id`` and a ``quality`` of 1 or 0; null and conflicting labels are ignored. If
either class has no labelled documents, no model is trained and every document with words scores 1. Empty input produces
an empty result.
"""

import logging
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from studypace.llm.arrays import split_batches_by_bytes
from studypace.llm.quality_views import content_view, metadata_view
from studypace.llm.rows import split_by_document_keys, row_struct
from studypace.llm.words import WORD_PATTERN
from studypace.sources.workspace import Materializer, drafts, materialize

VIEWS = ("content", "metadata")

_LOG = logging.getLogger(__name__)
_PAGE_COLUMNS = {
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
_FOLDS = 3
_RIDGE = 0.05
_NEWTON_STEPS = 30
# A prediction is high-confidence if its odds exceed both this value and this multiple of the class's prior odds.
_SURE_ODDS = 9.0


class _LinearModel(NamedTuple):
    """A linear model that maps features to log-odds."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


class _Labels(NamedTuple):
    """Binary labels (``good``) and inverse-probability sample weights (``stands_for``) of the sampled documents."""

    good: np.ndarray
    stands_for: np.ndarray

    @classmethod
    def of(cls, is_good: np.ndarray, class_counts: dict[bool, int]) -> Self:
        return cls(
            is_good,
            np.where(
                is_good,
                class_counts[True] / is_good.sum(),
                class_counts[False] / (~is_good).sum(),
            ),
        )

    def totals(self) -> tuple[float, float]:
        return self.stands_for[self.good].sum(), self.stands_for[~self.good].sum()

    def prior_odds(self) -> float:
        return float(np.log(np.divide(*self.totals())))

    def calibration(self, logits: np.ndarray) -> _LinearModel:
        """Fit sample-weighted Platt scaling. Smoothed targets avoid overconfidence on few labels (Platt, 1999)."""
        n_good, n_bad = self.totals()
        return _fit_logistic_regression(
            logits,
            np.where(self.good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2)),
            self.stands_for,
        )

    def loss(self, logits: np.ndarray) -> float:
        return float(
            np.average(
                np.logaddexp(0, logits) - self.good * logits, weights=self.stands_for
            )
        )


class TrainingRound(NamedTuple):
    """The models from one round, their held-out log loss, and the number of ``pseudo_labels`` used by each view."""

    views: dict[str, _LinearModel]
    blend: _LinearModel
    held_out_loss: float
    pseudo_labels: dict[str, int]


class QualityClassifier:
    """A semi-supervised classifier trained on ``documents``, with ``labels`` for a subset of them.

    Training uses at most ``max_labelled`` labelled documents, sampled by id hash; all others are treated as unlabelled.
    The sample is stratified, with up to half reserved for each class so that a rare class is never missed, and
    calibration restores the true class proportions. In each of the ``rounds``, each view gives the other about
    ``pseudo_labels_per_round`` more pseudo-labels per class. ``history`` holds a :class:`TrainingRound` for the
    supervised baseline and for each round. Scoring uses ``model``, the earliest of them with the lowest held-out loss.
    """

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        rounds: int = 3,
        max_labelled: int = 8192,
        pseudo_labels_per_round: int = 256,
    ):
        if max_labelled < 2:
            raise ValueError("A classifier needs room for a label of each kind")
        self._documents = documents
        features = _described(
            documents, col("doc_id").cast("long"), _digest().alias("digest")
        )
        self._features = materialize(features, "features")
        with drafts(documents.sparkSession) as materialize_temp:
            train_df = self._features.filter("has_words")
            self.history = _co_train(
                train_df,
                labels,
                rounds,
                max_labelled,
                pseudo_labels_per_round,
                materialize_temp,
            )
        self.model = min(
            self.history,
            key=lambda training_round: training_round.held_out_loss,
            default=None,
        )

    def scores(self, documents: DataFrame | None = None) -> DataFrame:
        """Return each row's ``doc_id``, ``content_score``, ``metadata_score`` and ``quality_score``.

        Each score is a predicted probability that the document is good. If ``documents`` is omitted, score the training
        documents from their materialized features.
        """
        features = (
            self._features
            if documents is None
            else _described(documents, col("doc_id"))
        )
        return features.select("doc_id", *self._chances())

    def keep_good(
        self, documents: DataFrame | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return the documents whose ``quality_score`` is at least ``threshold``, preserving all columns.

        If ``documents`` is omitted, filter the training documents by excluding the keys rejected on the basis of their
        materialized features.
        """
        is_good = col("quality_score") >= threshold
        if documents is not None:
            return (
                _described(documents, row_struct())
                .select("row", *self._chances())
                .filter(is_good)
                .select("row.*")
            )
        rejected = self._features.select("doc_id", "digest", *self._chances()).filter(
            ~is_good
        )
        rejected = materialize(
            rejected.select("doc_id", "digest").distinct(), "rejected-rows"
        )
        return split_by_document_keys(self._documents, _digest(), rejected)[1]

    def _chances(self) -> list[Column]:
        probs = [lit(1.0)] * 3
        if self.model is not None:
            view_logits = _log_odds(self.model.views)
            blend = self.model.blend
            blended = sum(
                float(weight) * logit
                for weight, logit in zip(blend.weights, view_logits)
            )
            probs = [
                1 / (1 + exp(-logit))
                for logit in (*view_logits, blended + blend.intercept)
            ]
        named_probs = zip((*VIEWS, "quality"), probs)
        return [
            when(col("has_words"), prob).otherwise(0.0).alias(f"{name}_score")
            for name, prob in named_probs
        ]


def _co_train(
    features: DataFrame,
    labels: DataFrame,
    rounds: int,
    max_labelled: int,
    pseudo_labels_per_round: int,
    materialize_temp: Materializer,
) -> list[TrainingRound]:
    quality = col("quality").cast("int")
    label_ranges = labels.groupBy("doc_id").agg(
        F.min(quality).alias("lowest"), F.max(quality).alias("highest")
    )
    valid_labels = label_ranges.filter("lowest = highest").join(
        features, "doc_id", "left_semi"
    )
    valid_labels = materialize_temp(
        valid_labels.select("doc_id", (col("lowest") > 0).alias("good")), "labels"
    )
    class_counts = dict(valid_labels.groupBy("good").count().collect())
    if len(class_counts) < 2:
        _LOG.warning(
            "The labels do not show both good and bad documents, so none with words will be rejected"
        )
        return []

    def sample_class(is_good: bool) -> DataFrame:
        quota = max(max_labelled // 2, max_labelled - class_counts[not is_good])
        return (
            valid_labels.filter(col("good") == is_good)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(quota)
        )

    sample = broadcast(
        materialize_temp(sample_class(True).union(sample_class(False)), "sample")
    )
    labelled = _collect_sample(features.join(sample, "doc_id"), "doc_id", max_labelled)
    known = _Labels.of(labelled["good"].to_numpy(), class_counts)
    unlabelled = features.join(sample, "doc_id", "left_anti")
    history = [_fit_round(labelled, known, dict.fromkeys(VIEWS, labelled.slice(0, 0)))]
    for round_number in range(1, rounds + 1):
        pseudo_labelled = _select_pseudo_labels(
            unlabelled,
            history[-1].views,
            known.prior_odds(),
            round_number * pseudo_labels_per_round,
        )
        history.append(_fit_round(labelled, known, pseudo_labelled))
    return history


def _log_odds(models: dict[str, _LinearModel]) -> list[Column]:
    @arrow_udf("content double, metadata double")
    def predict_logits(views: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [models[view](_unpack_matrix(views.field(view))) for view in VIEWS], VIEWS
        )

    logits = predict_logits("views")
    return [logits[view] for view in VIEWS]


def _select_pseudo_labels(
    unlabelled: DataFrame, models: dict[str, _LinearModel], prior: float, limit: int
) -> dict[str, pa.Table]:
    """For each view, uniformly sample about ``limit`` of the other view's high-confidence predictions per class."""
    margin = float(np.log(_SURE_ODDS))
    low = min(prior, 0) - margin
    high = max(prior, 0) + margin
    predictions = array(
        *(
            when(logit > high, True).when(logit < low, False)
            for logit in reversed(_log_odds(models))
        )
    )
    candidates = unlabelled.select(
        "digest", "views", posexplode(predictions).alias("pupil", "good")
    ).dropna(subset="good")
    fraction = lit(0.0)
    for view_idx, is_good, count in (
        candidates.groupBy("pupil", "good").count().collect()
    ):
        fraction = when(
            (col("pupil") == view_idx) & (col("good") == is_good), limit / count
        ).otherwise(fraction)
    sampled = candidates.filter(pmod("digest", lit(1 << 48)) < fraction * (1 << 48))
    rows = _collect_sample(
        sampled.withColumn("offer", xxhash64("digest", "pupil")),
        "offer",
        2 * len(VIEWS) * limit,
    )
    return {
        view: rows.filter(pa.array(rows["pupil"].to_numpy() == view_idx))
        for view_idx, view in enumerate(VIEWS)
    }


def _digest() -> Column:
    """Hash a row's id and every column that affects its score."""
    return xxhash64("doc_id", *_PAGE_COLUMNS, *map(isnull, _PAGE_COLUMNS))


def _described(documents: DataFrame, *kept: Column) -> DataFrame:
    """Return the ``kept`` columns, both feature ``views`` packed as float16 bytes, and a ``has_words`` flag."""

    @arrow_udf("content binary, metadata binary")
    def extract_features(pages: pa.Array) -> pa.Array:
        content, metadata = [], []
        for batch in split_batches_by_bytes([pa.RecordBatch.from_struct_array(pages)]):
            content += [
                row.tobytes() for row in content_view(batch["text"]).astype(np.float16)
            ]
            metadata += [
                row.tobytes() for row in metadata_view(batch).astype(np.float16)
            ]
        return pa.StructArray.from_arrays(
            [pa.array(content, pa.binary()), pa.array(metadata, pa.binary())], VIEWS
        )

    page = struct(
        *(
            col(name).cast(data_type).alias(name)
            for name, data_type in _PAGE_COLUMNS.items()
        )
    )
    has_words = coalesce(col("text").rlike(WORD_PATTERN), lit(False))
    return documents.select(
        *kept, extract_features(page).alias("views"), has_words.alias("has_words")
    )


def _collect_sample(df: DataFrame, key: str, limit: int) -> pa.Table:
    """Deterministically deduplicate by ``key`` and collect the first ``limit`` rows in key order."""
    deduplicated = df.groupBy(key).agg(
        F.min(struct(*df.drop(key).columns)).alias("row")
    )
    return deduplicated.orderBy(key).limit(limit).select("row.*").toArrow()


def _fit_round(
    labelled: pa.Table, known: _Labels, pseudo_labelled: dict[str, pa.Table]
) -> TrainingRound:
    models, oof_logits = zip(
        *(_fit_view(labelled, known, pseudo_labelled[view], view) for view in VIEWS)
    )
    oof_logits = np.column_stack(oof_logits)
    blend = known.calibration(oof_logits)
    pseudo_label_counts = {view: len(rows) for view, rows in pseudo_labelled.items()}
    return TrainingRound(
        dict(zip(VIEWS, models)),
        blend,
        known.loss(blend(oof_logits)),
        pseudo_label_counts,
    )


def _fit_view(
    labelled: pa.Table, known: _Labels, pseudo_labelled: pa.Table, view: str
) -> tuple[_LinearModel, np.ndarray]:
    """Fit one view and return its calibrated model and the calibrated out-of-fold log-odds of the labelled rows.

    If a class has only one labelled row, that row cannot be held out and is scored by the model fitted on all rows.
    """
    is_good = known.good
    packed = [
        chunk.field(view)
        for rows in (labelled, pseudo_labelled)
        for chunk in rows["views"].chunks
    ]
    features = _unpack_matrix(pa.concat_arrays(packed))
    targets = np.append(is_good, pseudo_labelled["good"].to_numpy())
    folds = np.full(len(targets), -1)
    for class_indices in (np.flatnonzero(is_good), np.flatnonzero(~is_good)):
        if len(class_indices) > 1:
            folds[class_indices] = np.arange(len(class_indices)) % _FOLDS

    model = _fit_logistic_regression(features, targets)
    oof_logits = model(features[: len(is_good)])
    for fold in range(_FOLDS):
        is_train = folds != fold
        oof_logits[~is_train[: len(is_good)]] = _fit_logistic_regression(
            features[is_train], targets[is_train], start=model
        )(features[~is_train])
    (slope,), intercept = known.calibration(oof_logits[:, None])
    if slope < 0:
        # A view that does worse than chance on held-out labels is uninformative, so fall back to the prior.
        slope, intercept = 0.0, known.prior_odds()
    return (
        _LinearModel(slope * model.weights, float(slope * model.intercept + intercept)),
        slope * oof_logits + intercept,
    )


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    times: np.ndarray | float = 1.0,
    start: _LinearModel | None = None,
) -> _LinearModel:
    """Fit an L2-regularized logistic regression using Newton's method with backtracking line search.

    ``times`` holds the sample weights, and ``start`` is an optional warm-start model.
    """
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1]) if start is None else np.append(*start)

    def compute_loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            times * (np.logaddexp(0, logits) - targets * logits)
        ).sum() + _RIDGE / 2 * candidate @ candidate

    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        weighted_design = design * np.sqrt(times * probs * (1 - probs))[:, None]
        gradient = design.T @ (times * (probs - targets)) + _RIDGE * weights
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + _RIDGE * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step < 1e-6:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return _LinearModel(weights[:-1], float(weights[-1]))


def _unpack_matrix(packed: pa.Array) -> np.ndarray:
    rows = packed.to_numpy(zero_copy_only=False)
    return (
        np.frombuffer(b"".join(rows), np.float16).reshape(len(rows), -1).astype(float)
    )
