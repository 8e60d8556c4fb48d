"""Imputation of missing actual hours in log entries."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from studypace.functions.dates import iso_weekday
from studypace.functions.labels import category_rank
from studypace.functions.measures import coalesce_zero, normalize_hours, total
from studypace.models.fitting import fit_hours
from studypace.operators.activity import deduplicate_entries
from studypace.sources.workspace import materialize

# Smoothing strength: the number of hours or entries at which the observed ratio and the prior get equal weight.
_PRIOR_WEIGHT = 10.0
# Non-core categories are grouped into one subject, so each learner has at most 42 key combinations.
_HABIT_KEYS = ["learner_id", "subject", "weekday"]


def impute_missing_actuals(activity: DataFrame, train_cutoff: date) -> DataFrame:
    """Return an ``estimate`` for entries with a null actual and, for validation, all entries from ``train_cutoff`` on.

    The baseline is the entered target times the learner's historical adherence: overall, by subject and by weekday.
    Entries without a target use the learner's average hours instead. Sparse groups are smoothed towards broader
    estimates, which also covers new learners and unseen categories.
    """
    enriched = activity.withColumns(
        {"subject": coalesce_zero(category_rank()), "weekday": iso_weekday("date")}
    )
    entries = materialize(
        deduplicate_entries(enriched, *_HABIT_KEYS, "date", "target", "actual"),
        "entries",
    )
    is_train = (col("date") < train_cutoff) & col("actual").isNotNull()
    habits = materialize(_build_habit_features(entries, is_train), "habits")
    target = normalize_hours("target")
    features = [
        coalesce(
            target * col("in_subject") * col("on_weekday") / col("adherence"),
            col("usual_hours"),
        ),
        *(
            coalesce_zero(target) * col(name)
            for name in ("in_subject", "on_weekday", "adherence")
        ),
        coalesce_zero(target),
        when(target == 0, col("usual_hours")).otherwise(0.0),
    ]
    train_samples = (
        entries.filter(is_train).groupBy(*_HABIT_KEYS, "target", "actual").count()
    )
    estimate = fit_hours(
        train_samples.join(habits, _HABIT_KEYS),
        col("actual"),
        features,
        repeats=col("count"),
    )
    scoring_samples = entries.filter(~is_train).join(habits, _HABIT_KEYS)
    return scoring_samples.select(
        "entry_id", "learner_id", "date", "target", "actual", estimate.alias("estimate")
    )


def _build_habit_features(entries: DataFrame, is_train: Column) -> DataFrame:
    """Compute adherence and average hours from the training rows, for each observed learner, subject and weekday."""
    actual, target = (
        when(is_train, normalize_hours(name)) for name in ("actual", "target")
    )
    group_totals = entries.groupBy(*_HABIT_KEYS).agg(
        count_if(is_train).alias("entries"),
        total(actual).alias("hours"),
        total(when(target > 0, actual)).alias("aimed_hours"),
        total(target).alias("aim"),
    )
    adherence = _smoothed_ratio("aimed_hours", "aim", lit(1.0))
    return group_totals.select(
        *_HABIT_KEYS,
        adherence.alias("adherence"),
        _smoothed_ratio("aimed_hours", "aim", adherence, "subject").alias("in_subject"),
        _smoothed_ratio("aimed_hours", "aim", adherence, "weekday").alias("on_weekday"),
        _smoothed_ratio(
            "hours", "entries", _smoothed_ratio("hours", "entries", lit(1.0)), "subject"
        ).alias("usual_hours"),
    )


def _smoothed_ratio(
    numerator: str, denominator: str, prior: Column, *by: str
) -> Column:
    """Return a ratio of sums, partitioned by learner and ``by`` and smoothed towards ``prior``."""
    num_sum, denom_sum = (
        F.sum(name).over(Window.partitionBy("learner_id", *by))
        for name in (numerator, denominator)
    )
    return (num_sum + _PRIOR_WEIGHT * prior) / (denom_sum + _PRIOR_WEIGHT)
