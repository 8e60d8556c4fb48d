"""Compare logged hours with the generated plan.

Daily metrics read a *ledger*: one row per learner and planned day. The ledger is partitioned by learner, with at most
one row per day of the year for each, so window functions over it need no further shuffle. Weekly metrics and totals
aggregate the log directly to that grain, which shuffles far less data.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lag,
    least,
    lit,
    when,
)

from studypace.frames import spread, union_all
from studypace.functions.dates import labelled_week_start, month_start
from studypace.functions.measures import (
    achievement_rate,
    coalesce_zero,
    over_target,
    safe_divide,
    total,
)
from studypace.operators.activity import filter_date_range, with_week
from studypace.operators.schedules import START, planned_days
from studypace.periods import Period


def daily_ledger(
    intervals: DataFrame, days: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return non-null ``planned`` and ``actual`` hours for each learner in ``intervals`` and each date in ``days``."""
    daily_actuals = activity.groupBy("learner_id", "date").agg(
        total("actual").alias("actual")
    )
    return (
        _union_with_planned_days(daily_actuals, intervals, days, ["learner_id"])
        .groupBy("learner_id", "date")
        .agg(
            _single_value_or_zero("hours").alias("planned"),
            _single_value_or_zero("actual").alias("actual"),
            F.max(START).alias(START),
        )
        .filter(col(START).isNotNull())
    )


def weekly_plan(calendar: DataFrame) -> DataFrame:
    """Aggregate a plan calendar to ``planned`` hours per learner and week."""
    weeks = calendar.groupBy("learner_id", labelled_week_start("date").alias("date"))
    return with_week(weeks.agg(total("hours").alias("planned"))).select(
        "learner_id", "week", "planned"
    )


def plan_vs_actual_weekly(
    intervals: DataFrame, days: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return planned and logged hours for every week of the plan, including weeks with no activity."""
    weeks = with_week(
        _aggregate_plan_vs_actual(
            intervals, days, activity, ["learner_id"], labelled_week_start("date")
        )
    )
    return weeks.select(
        "learner_id", "week", "planned", "actual", "plan_rate", "over_plan"
    )


def subject_plan_vs_actual(
    subject_intervals: DataFrame, days: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return planned and logged hours per learner, planned subject and month.

    A subject that is never logged has no user-entered targets, so the log summaries cannot show that it is behind.
    """
    months = _aggregate_plan_vs_actual(
        subject_intervals,
        days,
        activity,
        ["learner_id", "category"],
        month_start("date"),
    )
    return months.withColumnRenamed("date", "month_start")


def fiscal_year_progress(ledger: DataFrame) -> DataFrame:
    """Return the burn-up curve: cumulative planned and actual hours, and the percentage of the year's plan done."""
    full_year_window = _learner_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = ledger.select(
        "learner_id",
        "date",
        _to_date(F.sum("planned")).alias("planned_to_date"),
        _to_date(F.sum("actual")).alias("actual_to_date"),
        F.sum("planned").over(full_year_window).alias("year_plan"),
    )
    return running_totals.withColumns(
        {
            "balance": over_target("actual_to_date", "planned_to_date"),
            "year_rate": achievement_rate("actual_to_date", "year_plan"),
        }
    ).drop("year_plan")


def year_end_outlook(
    calendar: DataFrame, activity: DataFrame, as_of: date, recent_days: int = 28
) -> DataFrame:
    """Return each learner's progress before ``as_of`` and a year-end projection based on their recent pace.

    ``recent_rate`` is the percentage of planned hours studied in the last ``recent_days``. ``projected_actual``
    extrapolates that rate, and is null if nothing was planned in those days. ``required_rate`` is the percentage of the
    remaining plan needed to meet the full-year plan. ``activity`` must begin on the calendar's first day.
    """
    is_past = col("date") < as_of
    span_filters = {
        "to_date": is_past,
        "recently": is_past & (col("date") >= as_of - timedelta(recent_days)),
    }
    planned_totals = calendar.groupBy("learner_id").agg(
        *_span_totals(
            "hours", "planned", {**span_filters, "ahead": ~is_past & (col("hours") > 0)}
        )
    )
    actual_totals = (
        activity.filter(is_past)
        .groupBy("learner_id")
        .agg(*_span_totals("actual", "actual", span_filters))
    )
    totals = planned_totals.join(actual_totals, "learner_id", "left").fillna(0)
    shortfall = over_target("planned_to_date", "actual_to_date")
    projected_remaining = safe_divide("actual_recently", "planned_recently") * col(
        "planned_ahead"
    )
    return totals.select(
        "learner_id",
        "planned_to_date",
        "actual_to_date",
        shortfall.alias("shortfall"),
        "planned_ahead",
        achievement_rate("actual_recently", "planned_recently").alias("recent_rate"),
        achievement_rate(shortfall + col("planned_ahead"), "planned_ahead").alias(
            "required_rate"
        ),
        (col("actual_to_date") + projected_remaining).alias("projected_actual"),
    )


def catch_up_plan(
    calendar: DataFrame, activity: DataFrame, replan_from: date
) -> DataFrame:
    """Allocate each learner's shortfall before ``replan_from`` to their remaining days, in proportion to the plan."""
    learners_behind = year_end_outlook(calendar, activity, replan_from).filter(
        col("shortfall") > 0
    )
    remaining_days = calendar.filter((col("date") >= replan_from) & (col("hours") > 0))
    extra_hours = safe_divide(
        col("shortfall").cast("double") * col("hours"), "planned_ahead"
    )
    return remaining_days.join(learners_behind, "learner_id").select(
        "learner_id",
        "date",
        "shortfall",
        col("hours").alias("planned"),
        extra_hours.alias("extra"),
        (col("hours") + extra_hours).alias("revised"),
    )


def carryover_backlog(ledger: DataFrame) -> DataFrame:
    """Compute the daily backlog of missed hours. Extra study reduces the backlog, but a surplus does not carry over.

    A running sum floored at zero equals the plain running sum minus its running minimum (capped at zero), so no
    recursion is needed.
    """
    cumulative_deficit = ledger.withColumn(
        "owed", _to_date(F.sum(col("planned") - col("actual")))
    )
    backlog = cumulative_deficit.withColumn(
        "backlog", col("owed") - least(_to_date(F.min("owed")), lit(0))
    )
    last_zero_backlog_date = coalesce(
        _to_date(F.max(when(col("backlog") == 0, col("date")))),
        date_sub(_to_date(F.min("date")), 1),
    )
    days_behind = datediff("date", last_zero_backlog_date).alias("days_behind")
    return backlog.select(
        "learner_id", "date", "planned", "actual", "backlog", days_behind
    )


def missed_plan_spells(ledger: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` planned days without study. Unplanned days neither extend nor break one."""
    has_studied = col("actual") > 0
    return (
        ledger.filter(col("planned") > 0)
        .withColumn("spell", _to_date(count_if(has_studied)))
        .filter(~has_studied)
        .groupBy("learner_id", "spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("missed_days"),
            total("planned").alias("missed_hours"),
        )
        .filter(col("missed_days") >= min_days)
        .drop("spell")
    )


def schedule_change_effect(
    ledger: DataFrame, year: Period, window_days: int = 28
) -> DataFrame:
    """Compare planned and actual hours in the ``window_days`` before and after each schedule change.

    The after window includes the change date, and both windows must fall within ``year``. ``uptake`` is the change in
    actual hours divided by the change in planned hours.
    """
    measures = ("planned", "actual")
    running_totals = ledger.withColumns(
        {name: _to_date(F.sum(name)) for name in measures}
    )
    window_totals = []
    for name in measures:
        at_start, at_change, at_end = (
            lag(name, offset, 0).over(_learner_date_window())
            for offset in (window_days + 1, 1, 1 - window_days)
        )
        window_totals += [
            (at_change - at_start).alias(f"{name}_before"),
            (at_end - at_change).alias(f"{name}_after"),
        ]
    changes = running_totals.select("learner_id", "date", START, *window_totals).filter(
        col("date") == col(START)
    )
    eligible_period = Period(
        year.first + timedelta(window_days), year.last - timedelta(window_days - 1)
    )
    uptake = safe_divide(
        over_target("actual_after", "actual_before"),
        over_target("planned_after", "planned_before"),
    )
    return (
        filter_date_range(changes, eligible_period)
        .drop("date")
        .withColumn("uptake", uptake)
    )


def _union_with_planned_days(
    actuals: DataFrame, intervals: DataFrame, days: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the dated totals in ``actuals`` with the planned days, partitioned by schedule.

    The totals are shuffled with the intervals as one-day intervals, so days are generated after that single shuffle.
    """
    one_day_intervals = actuals.withColumn("valid_to", col("date")).withColumnRenamed(
        "date", "valid_from"
    )
    return planned_days(spread(union_all(intervals, one_day_intervals), *keys), days)


def _aggregate_plan_vs_actual(
    intervals: DataFrame,
    days: DataFrame,
    activity: DataFrame,
    keys: Sequence[str],
    period_start: Column,
) -> DataFrame:
    """Sum hours per schedule and week or month, dated by ``period_start``. ``activity`` must lie within ``days``."""
    actuals = activity.groupBy(*keys, period_start).agg(
        total("actual").alias("actual"), F.min("date").alias("date")
    )
    days_with_period = days.withColumn("first_day", period_start)
    combined = _union_with_planned_days(
        actuals.select(*keys, "date", "actual"), intervals, days_with_period, keys
    )
    totals = combined.groupBy(*keys, col("first_day").alias("date")).agg(
        total("hours").alias("planned"),
        _single_value_or_zero("actual").alias("actual"),
        F.max(START).alias(START),
    )
    measures = {
        "plan_rate": achievement_rate("actual", "planned"),
        "over_plan": over_target("actual", "planned"),
    }
    return totals.filter(col(START).isNotNull()).drop(START).withColumns(measures)


def _span_totals(
    hours_col: str, prefix: str, span_filters: Mapping[str, Column]
) -> list[Column]:
    """Build one conditional sum of ``hours_col`` per span, aliased ``{prefix}_{span}``."""
    return [
        total(when(condition, col(hours_col))).alias(f"{prefix}_{span}")
        for span, condition in span_filters.items()
    ]


def _single_value_or_zero(hours_col: str) -> Column:
    """Aggregate to the group's only non-null value, or 0. Unlike a sum, this does not widen the decimal type."""
    return coalesce_zero(F.max(hours_col))


def _learner_date_window() -> WindowSpec:
    return Window.partitionBy("learner_id").orderBy("date")


def _to_date(aggregate: Column) -> Column:
    return aggregate.over(
        _learner_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
