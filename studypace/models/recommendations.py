"""Schedule recommendations for next year, based on how learners responded to past schedule changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    least,
    lit,
    max_by,
    regr_slope,
    struct,
    when,
)

from studypace.frames import join_null_safe
from studypace.functions.measures import HOURS_PER_DAY
from studypace.models.fitting import fit_hours
from studypace.operators.schedules import HOURS_COLUMNS, START
from studypace.operators.schools import with_learner_columns
from studypace.periods import Period
from studypace.sources.workspace import materialize

# Candidate adjustments to daily planned hours.
ADJUSTMENT_STEPS = (-1.0, -0.75, -0.5, -0.25, 0.0, 0.25, 0.5, 0.75, 1.0)
# Penalty for a one-hour adjustment, in study hours. It is quadratic in the step size, which favours small steps.
_CHANGE_PENALTY = 0.4


def measure_change_responses(
    ledger: DataFrame, days: DataFrame, history: Period, window_days: int = 28
) -> DataFrame:
    """Compute mean daily planned and actual hours by day type, for the ``window_days`` before and from each change.

    Every thirteenth week is also measured, with or without a change, to capture drift under an unchanged plan. So is
    the first day after ``history``, whose outcome is not yet known. Days with planned or actual hours that are
    impossible for one person are excluded.
    """
    day = col("date")
    next_year = history.last + timedelta(days=1)
    control_dates = [
        history.first + timedelta(offset) for offset in range(0, history.days, 7 * 13)
    ]
    has_full_windows = day.between(
        history.first + timedelta(window_days), next_year - timedelta(window_days)
    )
    is_measured = has_full_windows & ((day == col(START)) | day.isin(control_dates))
    change_day = when(is_measured, day).when(day == history.last, next_year)
    # The collected list is bounded: at most one element per learner and calendar day.
    enriched = ledger.withColumn(
        "change_days", collect_list(change_day).over(Window.partitionBy("learner_id"))
    )
    nearby_changes = F.filter(
        "change_days",
        lambda d: datediff("date", d).between(-window_days, window_days - 1),
    )
    has_valid_hours = col("planned").between(0, HOURS_PER_DAY) & col("actual").between(
        0, HOURS_PER_DAY
    )
    offset = datediff("date", "change_day")
    means = (
        avg(when(condition, col(name).cast("double"))).alias(f"{name}_{suffix}")
        for suffix, condition in (("before", offset < 0), ("after", offset >= 0))
        for name in ("planned", "actual")
    )
    return (
        enriched.filter(has_valid_hours)
        .join(broadcast(days.select("date", "is_holiday")), "date")
        .withColumn("change_day", explode(nearby_changes))
        .groupBy("learner_id", "change_day", "is_holiday")
        .agg(
            *means,
            max_by("planned", when(offset < 0, offset)).cast("double").alias("current"),
        )
    )


def fit_response(responses: DataFrame) -> Column:
    """Fit daily actual hours given ``planned_after`` on all previously active learners, including those who stopped.

    Increases and decreases have separate effects, both proportional to the learner's adherence to the previous plan.
    Larger increases have diminishing returns.
    """
    step = col("planned_after") - col("planned_before")
    adherence = least(
        (col("actual_before") + 0.05) / (col("planned_before") + 0.1), lit(1.5)
    )
    increase = greatest(step, lit(0.0)) * adherence
    decrease = least(step, lit(0.0)) * adherence
    centred_grade = coalesce("grade", lit(9.5)) - 9.5
    features = [
        col("actual_before"),
        increase,
        decrease,
        increase * step,
        increase * centred_grade,
    ]
    train_samples = responses.filter(
        (col("actual_before") > 0) & col("actual_after").isNotNull()
    )
    return fit_hours(train_samples, col("actual_after"), features, passes=6)


def recommend_schedule(
    ledger: DataFrame,
    days: DataFrame,
    learners: DataFrame,
    history: Period,
    break_even: float | None = None,
) -> DataFrame:
    """Recommend a schedule starting the day after ``history``, for each learner who is known or had a plan in it.

    Hours are increased if the learner is expected to study more than the ``break_even`` fraction of the added time, and
    decreased if they would lose less than that fraction of the removed time. It defaults to the mean marginal response.

    ``basis`` gives the source of each recommendation: ``own_study``; ``unchanged`` for learners with no recent
    activity; or ``peers``, imputed from active learners in the same grade when there is no usable plan. The output
    also includes the current planned hours and the expected actual hours.
    """
    responses = with_learner_columns(
        measure_change_responses(ledger, days, history), learners, "grade"
    )
    responses = materialize(responses, "responses")
    upcoming = responses.filter(col("change_day") > history.last)
    predicted_hours = fit_response(responses)
    if break_even is None:
        break_even = _mean_marginal_response(upcoming, predicted_hours)
    proposals = materialize(
        _select_best_adjustments(upcoming, predicted_hours, break_even), "proposals"
    )
    all_learners = proposals.join(
        learners.select("learner_id", "grade"), "learner_id", "full"
    )
    basis = (
        when(col("is_studying"), "own_study")
        .when(~col("is_studying"), "unchanged")
        .otherwise("peers")
    )
    return _impute_from_peers(all_learners).select(
        "learner_id",
        lit(history.last + timedelta(days=1)).alias(START),
        *proposals.drop("learner_id", "is_studying").columns,
        basis.alias("basis"),
    )


def _mean_marginal_response(upcoming: DataFrame, predicted_hours: Column) -> float:
    """Estimate the change in actual hours per planned hour for active learners, around their current plan."""
    perturbed = upcoming.filter(col("actual_before") > 0).withColumn(
        "step", explode(lit([-0.5, 0.5]))
    )
    perturbed = perturbed.withColumn("planned_after", col("current") + col("step"))
    return perturbed.agg(regr_slope(predicted_hours, "step")).first()[0] or 0.0


def _select_best_adjustments(
    upcoming: DataFrame, predicted_hours: Column, break_even: float
) -> DataFrame:
    """Select each learner's highest-benefit step in :data:`ADJUSTMENT_STEPS`, for working days and for holidays."""
    is_studying = col("actual_before") > 0
    step = col("step")
    proposed = col("planned_after")
    candidates = (
        upcoming.withColumn("step", explode(lit(list(ADJUSTMENT_STEPS))))
        .withColumn("planned_after", col("current") + step)
        .filter(
            (step == 0) | (is_studying & (proposed > 0) & (proposed <= HOURS_PER_DAY))
        )
        .withColumn("expected", when(is_studying, predicted_hours).otherwise(0.0))
    )
    benefit = col("expected") - break_even * proposed - _CHANGE_PENALTY * step * step
    scored_candidate = struct(
        benefit.alias("benefit"), "planned_after", "current", "expected"
    )
    columns = []
    for day_type, is_holiday in (("weekday", False), ("holiday", True)):
        best = F.max(when(col("is_holiday") == is_holiday, scored_candidate))
        columns += [
            best["planned_after"].alias(f"{day_type}_time"),
            best["current"].alias(f"current_{day_type}_time"),
            best["expected"].alias(f"expected_{day_type}_actual"),
        ]
    return candidates.groupBy("learner_id").agg(
        *columns, bool_or(is_studying).alias("is_studying")
    )


def _impute_from_peers(proposals: DataFrame) -> DataFrame:
    """Fill null hours with the mean proposal for active learners (by grade, else overall), to the quarter hour."""
    active_learners = proposals.filter(col("is_studying"))
    rounded_means = [
        (F.round(avg(name) * 4) / 4).alias(f"typical_{name}") for name in HOURS_COLUMNS
    ]
    overall_means = active_learners.agg(*rounded_means).first()
    joined = join_null_safe(
        proposals,
        active_learners.groupBy("grade").agg(*rounded_means),
        ["grade"],
        "left",
    )
    return joined.withColumns(
        {
            name: coalesce(
                name, f"typical_{name}", lit(overall_means[f"typical_{name}"])
            )
            for name in HOURS_COLUMNS
        }
    )
