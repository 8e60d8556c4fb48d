"""Linear models fitted with MLlib and returned as column expressions, so that scoring is a plain projection."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exists,
    exp,
    greatest,
    lit,
)

from studypace.frames import cached, union_all

_LOG = logging.getLogger(__name__)


def fit_hours(
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    passes: int = 4,
    repeats: Column | int = 1,
    small_error: float = 0.25,
) -> Column:
    """Fit a least absolute deviations regression of ``label`` on ``features`` and return a non-negative prediction.

    Logged hours have extreme outliers, such as shared accounts that log more than any single learner, and these would
    dominate a squared loss. The fit uses iteratively reweighted least squares. The first feature is both the initial
    prediction and the fallback when there is too little training data. ``repeats`` is each row's frequency weight.
    Absolute residuals are floored at ``small_error``, which keeps the weights of exact predictions finite.
    """
    coefs = [1.0] + [0.0] * (len(features) - 1)
    values = _value_columns(features)
    with cached(
        _select_training_examples(
            train_df, label, features, lit(repeats).alias("repeats")
        )
    ) as examples:
        informative = examples.filter(
            (col("label") != 0) & exists(array(*values), lambda value: value != 0)
        )
        if informative.count() > len(features):
            regression = LinearRegression(
                solver="normal", fitIntercept=False, regParam=1e-6, weightCol="weight"
            )
            # MLlib rejects constant labels. An all-zero row adds label variance without affecting the fit.
            zero_row = examples.sparkSession.range(1, numPartitions=1).select(
                lit(1).alias("repeats")
            )
            assembled = _with_feature_vector(
                union_all(examples, zero_row).fillna(0.0), values
            )
            for _ in range(passes):
                abs_error = greatest(
                    F.abs(col("label") - _linear_combination(coefs, values)),
                    lit(small_error),
                )
                model = regression.fit(
                    assembled.withColumn("weight", col("repeats") / abs_error)
                )
                coefs = model.coefficients.toArray().tolist()
        else:
            _LOG.warning(
                "Too few cases to fit %d features; the first feature serves as the estimate",
                len(features),
            )
    return greatest(_linear_combination(coefs, features), lit(0.0))


def fit_probability(
    train_df: DataFrame, outcome: Column, features: Sequence[Column]
) -> Column:
    """Estimate P(``outcome``) by logistic regression, or return a smoothed base rate if only one class is present."""
    with cached(_select_training_examples(train_df, outcome, features)) as examples:
        num_examples, num_positives = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            return lit((num_positives + 1) / (num_examples + 2))
        regression = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5)
        model = regression.fit(_with_feature_vector(examples, _value_columns(features)))
    return 1 / (
        1
        + exp(
            -model.intercept
            - _linear_combination(model.coefficients.toArray().tolist(), features)
        )
    )


def _select_training_examples(
    df: DataFrame, label: Column, features: Sequence[Column], *extra_columns: Column
) -> DataFrame:
    """Select the label and features as double columns, which cache far more compactly than vectors."""
    values = (
        feature.cast("double").alias(f"value_{i}") for i, feature in enumerate(features)
    )
    return df.select(label.cast("double").alias("label"), *values, *extra_columns)


def _value_columns(features: Sequence[Column]) -> list[Column]:
    return [col(f"value_{i}") for i in range(len(features))]


def _with_feature_vector(examples: DataFrame, values: Sequence[Column]) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(*values)))


def _linear_combination(coefs: Sequence[float], features: Sequence[Column]) -> Column:
    return sum((feature * coef for coef, feature in zip(coefs, features)), lit(0.0))
