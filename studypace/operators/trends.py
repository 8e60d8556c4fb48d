"""Trend analysis of weekly hours: linear regression, smoothing, correlations and week effects."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    date_add,
    datediff,
    expr,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from studypace.frames import with_column_evaluated_once
from studypace.functions.dates import week_start
from studypace.functions.measures import (
    HOURS_PER_DAY,
    coalesce_zero,
    over_target,
    total,
)
from studypace.operators.summaries import sum_actual_target
from studypace.periods import Period
from studypace.sources.workspace import materialize
from studypace.vocabulary import SUBJECTS


def achievement_trend(
    activity: DataFrame, origin: date, min_points: int = 10
) -> DataFrame:
    """Fit a least-squares line of daily hours over target against weeks since ``origin``, per learner and category."""
    points = sum_actual_target(
        activity, ["learner_id", "category", "date"]
    ).withColumns(
        {"x": datediff("date", lit(origin)) / 7, "y": over_target().cast("double")}
    )
    covariance = covar_pop("x", "y")
    slope = when(_has_variation("y"), covariance / var_pop("x")).otherwise(0.0)
    regressions = points.groupBy("learner_id", "category").agg(
        count("*").cast("int").alias("points"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        when(_has_variation("y"), slope * covariance / var_pop("y")).alias("r_squared"),
    )
    return regressions.filter(col("points") >= min_points)


def smoothed_weekly_hours(
    activity: DataFrame,
    period: Period,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
    horizon: int = 4,
) -> DataFrame:
    """Apply Holt's linear smoothing to weekly hours per learner and category, and forecast ``horizon`` weeks ahead.

    ``activity`` must fall within ``period``, which must be a whole number of weeks. Each series runs from its first
    logged week to the end of the period.
    """
    series = (
        _weekly_hours(activity, period, "category")
        .groupBy("learner_id", "category")
        .agg(
            F.min("week_no").alias("first_week"),
            map_from_entries(collect_list(struct("week_no", "hours"))).alias("hours"),
        )
    )
    first_week = col("first_week")
    hours = col("hours")

    def update_state(state: Column, week: Column) -> Column:
        level = level_weight * coalesce(hours[week], lit(0.0)) + (1 - level_weight) * (
            state.level + state.trend
        )
        trend = trend_weight * (level - state.level) + (1 - trend_weight) * state.trend
        return struct(level.alias("level"), trend.alias("trend"))

    num_weeks = period.days // 7
    later_weeks = F.slice(sequence(first_week, lit(num_weeks - 1)), 2, num_weeks)
    initial_state = struct(hours[first_week].alias("level"), lit(0.0).alias("trend"))
    smoothed = series.select(
        "learner_id",
        "category",
        (num_weeks - first_week).alias("weeks"),
        inline(array(aggregate(later_weeks, initial_state, update_state))),
    )
    return smoothed.withColumn(
        "projected", greatest(col("level") + horizon * col("trend"), lit(0.0))
    )


def subject_correlation(
    activity: DataFrame, subjects: Sequence[str] = SUBJECTS
) -> DataFrame:
    """Compute the Pearson correlation of weekly hours over target per subject pair, using learner-weeks with both."""
    hours_over_target = over_target(coalesce_zero("actual"), coalesce_zero("target"))
    columns = {subject: f"over_{index}" for index, subject in enumerate(subjects)}
    sums = {
        name: F.sum(when(col("category") == subject, hours_over_target))
        for subject, name in columns.items()
    }
    pivoted = (
        activity.filter(col("category").isin(*subjects))
        .groupBy("learner_id", week_start("date"))
        .agg(*(hours.cast("double").alias(name) for name, hours in sums.items()))
    )
    pairs = (
        struct(
            lit(subject_a).alias("category_a"),
            lit(subject_b).alias("category_b"),
            col(columns[subject_a]).alias("a"),
            col(columns[subject_b]).alias("b"),
        )
        for subject_a, subject_b in combinations(subjects, 2)
    )
    return (
        pivoted.select(inline(array(*pairs)))
        .dropna()
        .groupBy("category_a", "category_b")
        .agg(
            count("*").alias("learner_weeks"),
            when(
                _has_variation("a") & _has_variation("b"), _correlation("a", "b")
            ).alias("correlation"),
        )
    )


def adjusted_weekly_effort(
    activity: DataFrame, period: Period, penalty: float = 5.0
) -> DataFrame:
    """Adjust weekly mean hours for the mix of active learners, using ridge regression on learner and week effects.

    Given the week effects, each learner's effect has a closed form. Substituting it leaves one linear equation per
    week, whose coefficients Spark sums over all learners in a single pass. That weeks-by-weeks system is solved
    directly, without iteration. ``activity`` must fall within ``period``, which must be a whole number of weeks.
    """
    num_weeks = period.days // 7
    valid_hours = _weekly_hours(activity, period).filter(
        col("hours").between(0, 7 * HOURS_PER_DAY)
    )
    equations = materialize(
        _week_equations(valid_hours, num_weeks, penalty), "week-equations"
    )
    levels = _solve_week_levels(equations.collect(), num_weeks, penalty)
    return equations.select(
        date_add(lit(period.first), col("week_no") * 7).alias("week_start"),
        "observations",
        (col("hours") / col("observations")).alias("mean_actual"),
        get(lit(levels), "week_no").alias("adjusted_actual"),
    )


def _week_equations(
    weekly_hours: DataFrame, num_weeks: int, penalty: float
) -> DataFrame:
    """Aggregate the normal equation terms for each week.

    These are the week's totals, plus its learners' shrinkage-weighted totals and ``overlap`` with every week.
    """
    learner_stats = weekly_hours.groupBy("learner_id").agg(
        collect_list(struct("week_no", "hours")).alias("weeks"),
        F.sum("hours").alias("learner_hours"),
        (1 / (count("*") + penalty)).alias("shrink"),
    )
    shrinkage = col("shrink")
    is_active = transform(
        sequence(lit(0), lit(num_weeks - 1)),
        lambda week: array_contains("week_nos", week),
    )
    observations = (
        with_column_evaluated_once(learner_stats, "week_nos", col("weeks.week_no"))
        .withColumns(
            {
                "is_active": is_active.cast("array<double>"),
                "learner_weeks": size("weeks"),
            }
        )
        .select(
            "is_active", "shrink", "learner_hours", "learner_weeks", inline("weeks")
        )
    )
    overlap_sql = ", ".join(
        f"sum(shrink * is_active[{week}])" for week in range(num_weeks)
    )
    return observations.groupBy("week_no").agg(
        count("*").alias("observations"),
        F.sum("hours").alias("hours"),
        F.sum(shrinkage * col("learner_hours")).alias("learner_hours"),
        F.sum(shrinkage * col("learner_weeks")).alias("learner_weeks"),
        expr(f"array({overlap_sql})").alias("overlap"),
    )


def _solve_week_levels(
    equations: list[Row], num_weeks: int, penalty: float
) -> list[float]:
    """Return the overall mean plus each week's effect, indexed by ``week_no``. Weeks without observations are 0."""
    levels = np.zeros(num_weeks)
    if equations:
        week_nos, counts, hours, learner_hours, learner_weeks, overlap = map(
            np.array, zip(*equations)
        )
        mean = hours.sum() / counts.sum()
        residuals = (hours - mean * counts) - (learner_hours - mean * learner_weeks)
        levels[week_nos] = mean + np.linalg.solve(
            np.diag(counts + penalty) - overlap[:, week_nos], residuals
        )
    return levels.tolist()


def _weekly_hours(activity: DataFrame, period: Period, *group_cols: str) -> DataFrame:
    """Sum each learner's ``hours`` per ``week_no``, the zero-based week index within the period."""
    if period.days == 0 or period.days % 7:
        raise ValueError(
            f"{period.first} through {period.last} is not a whole number of weeks"
        )
    week_no = (datediff("date", lit(period.first)) / 7).cast("int").alias("week_no")
    return activity.groupBy("learner_id", *group_cols, week_no).agg(
        total("actual").cast("double").alias("hours")
    )


def _has_variation(column: str) -> Column:
    """Check whether a group's values differ. Floating-point variance can be non-zero even for constant values."""
    return F.min(column) < F.max(column)


def _correlation(x_col: str, y_col: str) -> Column:
    """Compute Pearson's r as an aggregate. The built-in ``corr`` raises on a constant column in ANSI mode."""
    return try_divide(covar_pop(x_col, y_col), sqrt(var_pop(x_col) * var_pop(y_col)))
