"""Learner activity forecasts. Each model trains on data before ``scoring_period`` and scores the samples within it.

Features use only data available at prediction time, so the scored rows measure accuracy without data leakage.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asinh,
    avg,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    tanh,
    unix_date,
    weekday,
    when,
)

from studypace.functions.dates import day_bitmask, month_start, week_start
from studypace.functions.measures import coalesce_zero, normalize_hours, total
from studypace.models.fitting import fit_hours, fit_probability
from studypace.operators.activity import filter_date_range
from studypace.operators.schools import with_learner_columns
from studypace.periods import Period
from studypace.sources.workspace import materialize

_DROPOUT_DAYS = 28
# Weekly row count at which the raw logged total and the normalized averages get equal weight.
_STEADY_ROWS = 200
# Weekly hours added to every account's baseline, so that scaling by it cannot give an inactive one unbounded weight.
_LOWEST_LEVEL = 20


def forecast_weekly_hours(activity: DataFrame, scoring_period: Period) -> DataFrame:
    """Forecast next week's hours for each learner active this week, based on their recent hours and targets.

    A single model is trained on and scores all accounts. Hours are scaled by each account's recent baseline so that a
    shared account does not dominate the fit. Noise averages out in weeks with more rows, so the feature weights shift
    smoothly from normalized averages to raw logged hours as the row count grows.
    """
    weeks = _weekly(
        activity,
        total("actual").alias("logged"),
        total(normalize_hours("actual")).alias("hours"),
        total(normalize_hours("target")).alias("aim"),
        F.max(weekday("date")).alias("last_weekday"),
        count("*").alias("rows"),
    )
    adherence = (_aggregate_over_weeks(F.sum("hours"), -11, 0) + 1) / (
        _aggregate_over_weeks(F.sum("aim"), -11, 0) + 1
    )
    raw_weight = 1 - 1 / (1 + (col("rows") / _STEADY_ROWS) ** 2)
    normalized_features = {
        "last_month": _aggregate_over_weeks(avg("hours"), -3, 0),
        "last_quarter": _aggregate_over_weeks(avg("hours"), -11, 0),
        "last_week": col("hours"),
        "aim_kept": col("aim") * adherence,
        "tailing_off": _aggregate_over_weeks(avg("hours"), -3, 0)
        * (6 - col("last_weekday"))
        / 6,
    }
    features = {
        name: (1 - raw_weight) * value for name, value in normalized_features.items()
    }
    features["as_logged"] = raw_weight * greatest(
        col("logged").cast("double"), lit(0.0)
    )
    samples = weeks.select(
        "learner_id",
        (normalized_features["last_quarter"] + _LOWEST_LEVEL).alias("level"),
        date_add("week_start", 7).alias("next_week"),
        col("logged").alias("previous_actual"),
        coalesce_zero(_aggregate_over_weeks(first("logged"), 1, 1)).alias("actual"),
        *(value.alias(name) for name, value in features.items()),
    )
    samples = materialize(samples.withColumnRenamed("next_week", "week_start"), "cases")
    label, *scaled = (col(name) / col("level") for name in ("actual", *features))
    predicted = fit_hours(
        _filter_completed_weeks(samples, scoring_period),
        label,
        scaled,
        small_error=0.01,
    ) * col("level")
    forecasts = filter_date_range(samples, scoring_period, "week_start").withColumn(
        "predicted_actual", predicted
    )
    return forecasts.drop("level", *features)


def predict_target_miss(activity: DataFrame, scoring_period: Period) -> DataFrame:
    """Predict, as of Wednesday night, the probability that a learner active this week misses their weekly target."""
    gap = coalesce_zero("actual") - coalesce_zero("target")
    normalized_gap = coalesce_zero(normalize_hours("actual")) - coalesce_zero(
        normalize_hours("target")
    )
    is_early_week = weekday("date") <= 2
    weeks = _weekly(
        activity,
        bool_or(is_early_week).alias("is_case"),
        (F.sum(gap) < 0).alias("missed"),
        total(when(is_early_week, gap.cast("double"))).alias("early_gap"),
        total(when(is_early_week, normalize_hours("target"))).alias("early_aim"),
        total(when(~is_early_week, normalized_gap)).alias("late_gap"),
    )

    def trailing_agg(aggregate: Column, num_weeks: int) -> Column:
        return coalesce_zero(_aggregate_over_weeks(aggregate, -num_weeks, -1))

    # Scale gaps by the learner's historical late-week variability to make accounts comparable.
    scale = trailing_agg(stddev_pop("late_gap"), 26) + 0.25 * sqrt(col("early_aim") + 1)
    features = {
        "lead": asinh(col("early_gap") / scale),
        "expected_lead": asinh(
            (col("early_gap") + trailing_agg(avg("late_gap"), 26)) / scale
        ),
        "recent_finish": asinh(trailing_agg(avg("late_gap"), 6) / scale),
        "relative_lead": tanh(col("early_gap") / (col("early_aim") + 1)),
        "miss_rate": (trailing_agg(count_if("missed"), 26) + 1)
        / (trailing_agg(count("*"), 26) + 2),
    }
    samples = materialize(weeks.withColumns(features).filter("is_case"), "cases")
    probability = fit_probability(
        _filter_completed_weeks(samples, scoring_period),
        col("missed"),
        list(map(col, features)),
    )
    return filter_date_range(samples, scoring_period, "week_start").select(
        "learner_id", "week_start", "missed", probability.alias("probability")
    )


def dropout_risk(
    activity: DataFrame,
    learners: DataFrame,
    scoring_period: Period,
    history_days: int = 730,
) -> DataFrame:
    """Predict, at each month start, the risk that a learner active in the last 28 days logs nothing in the next 28.

    ``history_days`` limits the training data to months that began within that many days before ``scoring_period``.
    Every sample within ``scoring_period`` is scored.
    """
    month_starts = array(
        *(add_months(month_start("date"), offset) for offset in range(3))
    )
    days_ago = datediff("as_of", "date")
    months = (
        activity.withColumn("as_of", explode(month_starts))
        .groupBy("learner_id", "as_of")
        .agg(
            (count_if(days_ago.between(1 - _DROPOUT_DAYS, 0)) == 0).alias("dropped"),
            F.min(when(days_ago > 0, days_ago)).alias("newest"),
            F.max(days_ago).alias("oldest"),
            bit_count(day_bitmask(when(days_ago > 0, days_ago))).alias("active_days"),
            coalesce_zero(
                bit_count(day_bitmask(when(days_ago.between(1, 7), days_ago)))
            ).alias("last_week"),
        )
        .filter(col("newest") <= _DROPOUT_DAYS)
    )
    samples = materialize(
        with_learner_columns(months, learners, "grade", "joined_on"), "cases"
    )
    days_inactive = col("newest") - 1
    activity_rate = col("active_days") / (col("oldest") - col("newest") + 3)
    features = [
        log1p(days_inactive),
        log1p(days_inactive * activity_rate),
        col("last_week"),
        log("active_days"),
        log1p(greatest(coalesce(datediff("as_of", "joined_on"), lit(365)), lit(0))),
        coalesce("grade", lit(9.5)),
    ]
    # Entries with mistyped years look like learners active for a single day, so train only on recent history.
    train_period = Period(
        scoring_period.first - timedelta(history_days),
        scoring_period.first - timedelta(_DROPOUT_DAYS),
    )
    risk = fit_probability(
        filter_date_range(samples, train_period, "as_of"), col("dropped"), features
    )
    return filter_date_range(samples, scoring_period, "as_of").select(
        "learner_id", "as_of", "dropped", risk.alias("risk")
    )


def _weekly(activity: DataFrame, *aggregates: Column) -> DataFrame:
    weeks = activity.groupBy("learner_id", week_start("date").alias("week_start")).agg(
        *aggregates
    )
    return weeks.withColumn("day", unix_date("week_start"))


def _aggregate_over_weeks(
    aggregate: Column, start_offset: int, end_offset: int
) -> Column:
    """Apply ``aggregate`` over a per-learner range window, bounded by inclusive week offsets from the current row."""
    window = Window.partitionBy("learner_id").orderBy("day")
    return aggregate.over(window.rangeBetween(7 * start_offset, 7 * end_offset))


def _filter_completed_weeks(samples: DataFrame, scoring_period: Period) -> DataFrame:
    return samples.filter(date_add("week_start", 7) <= scoring_period.first)
