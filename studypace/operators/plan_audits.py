"""Schedule and plan audits: missing data, revisions and reconciliation against the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from studypace.frames import spread
from studypace.functions.measures import (
    is_invalid_daily_hours,
    coalesce_zero,
    over_target,
)
from studypace.operators.activity import deduplicate_entries
from studypace.operators.business_days import describe_days
from studypace.operators.ranges import join_segments, split_by_month
from studypace.operators.schedules import (
    HOURS_COLUMNS,
    START,
    expand_intervals,
    pick_daily_hours,
    interval_end_date,
    with_start_date,
)
from studypace.periods import Period

SUBJECT_KEYS = ("learner_id", "category")


def schedule_audit(
    raw_changes: DataFrame, learners: DataFrame, year: Period
) -> DataFrame:
    """Return data quality counts, the year's anchor date and a planning status for each learner in either table.

    ``status`` is ``no_schedule``, ``no_anchor``, ``blank_start`` (an hours value is null at the anchor) or ``ok``.
    """
    has_invalid_hours = is_invalid_daily_hours("weekday_time") | is_invalid_daily_hours(
        "holiday_time"
    )
    stats_by_start = (
        with_start_date(raw_changes)
        .select("change_id", "learner_id", START, *HOURS_COLUMNS)
        .distinct()
        .groupBy("learner_id", START)
        .agg(
            F.count("*").alias("changes"),
            count_if(has_invalid_hours).alias("odd_hours"),
            ((F.count("weekday_time") == 0) | (F.count("holiday_time") == 0)).alias(
                "has_blank"
            ),
        )
    )
    has_valid_start = col(START).isNotNull()
    anchor_candidate = when(col(START) <= year.first, col(START))
    counts = {
        "changes": col("changes"),
        "bad_dates": when(~has_valid_start, col("changes")),
        "superseded": when(has_valid_start, col("changes") - 1),
        "odd_hours": when(has_valid_start, col("odd_hours")),
    }
    audits = stats_by_start.groupBy("learner_id").agg(
        *(F.sum(count).alias(name) for name, count in counts.items()),
        F.max(anchor_candidate).alias("anchor"),
        max_by("has_blank", anchor_candidate).alias("blank_start"),
    )
    status = (
        when(col("changes").isNull(), "no_schedule")
        .when(col("anchor").isNull(), "no_anchor")
        .when(col("blank_start"), "blank_start")
        .otherwise("ok")
    )
    return audits.join(learners.select("learner_id"), "learner_id", "full").select(
        "learner_id",
        *(coalesce_zero(name).alias(name) for name in counts),
        "anchor",
        status.alias("status"),
    )


def holiday_revision_impact(
    intervals: DataFrame, old_days: DataFrame, new_days: DataFrame
) -> DataFrame:
    """Return the planned days whose holiday was added, removed or renamed, with the old and new hours.

    The two day tables are compared once, which avoids building or joining the full calendars.
    """
    old_name = col("old_name")
    new_name = col("new_name")
    revised_days = (
        old_days.select("date", col("holiday_name").alias("old_name"))
        .join(new_days.select("date", col("holiday_name").alias("new_name")), "date")
        .filter(~old_name.eqNullSafe(new_name))
    )
    return expand_intervals(intervals, revised_days).select(
        "learner_id",
        "date",
        when(old_name.isNull(), "added")
        .when(new_name.isNull(), "removed")
        .otherwise("renamed")
        .alias("revision"),
        old_name,
        new_name,
        pick_daily_hours(old_name.isNotNull()).alias("old_hours"),
        pick_daily_hours(new_name.isNotNull()).alias("new_hours"),
    )


def plan_restatement(changes: DataFrame, days: DataFrame, year: Period) -> DataFrame:
    """Return the days whose ``final_hours`` differ from ``known_hours``, the plan as of the start of that day.

    A change takes effect in the final plan on its start date, and in the known plan on the later of its start date and
    the day after it was recorded. Changes are never removed, so in each view the anchor and the effective values are
    running maxima over the year. This avoids rebuilding the plan for every day.
    """
    effective_dates = {
        "final": greatest(START, lit(year.first)),
        "known": greatest(START, lit(year.first), date_add(to_date("recorded_at"), 1)),
    }
    view_starts = array(
        *(
            struct(lit(view).alias("view"), day.alias("valid_from"))
            for view, day in effective_dates.items()
        )
    )
    candidates = {}
    for view in effective_dates:
        in_view = col("view") == view
        candidates[f"{view}_anchor"] = when(
            in_view & (col(START) <= year.first), col(START)
        )
        for name in HOURS_COLUMNS:
            ranked_value = struct(START, "change_id", col(name).alias("hours"))
            candidates[f"{view}_{name}"] = when(
                in_view & col(name).isNotNull(), ranked_value
            )
    daily_latest = (
        changes.select("*", inline(view_starts))
        .filter(col("valid_from") <= year.last)
        .groupBy("learner_id", "valid_from")
        .agg(*(F.max(value).alias(name) for name, value in candidates.items()))
    )
    learner_window = Window.partitionBy("learner_id").orderBy("valid_from")
    intervals = spread(daily_latest, "learner_id").withColumns(
        {
            **{name: F.max(name).over(learner_window) for name in candidates},
            "valid_to": interval_end_date(["learner_id"], year),
        }
    )

    def resolve_hours(view: str) -> Column:
        latest_change = when(col("is_holiday"), col(f"{view}_holiday_time")).otherwise(
            col(f"{view}_weekday_time")
        )
        return when(
            latest_change[START] >= col(f"{view}_anchor"), latest_change["hours"]
        ).alias(f"{view}_hours")

    return (
        expand_intervals(intervals.filter(col("final_anchor").isNotNull()), days)
        .select("learner_id", "date", resolve_hours("known"), resolve_hours("final"))
        .filter(~col("known_hours").eqNullSafe(col("final_hours")))
    )


def target_reconciliation(
    activity: DataFrame, subject_intervals: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the entries whose logged target is ``blank``, or ``above`` or ``below`` the subject's scheduled hours."""
    segments = split_by_month(subject_intervals, "valid_from", "valid_to")
    scheduled = describe_days(join_segments(activity, segments, SUBJECT_KEYS), holidays)
    planned = scheduled.withColumn("planned", pick_daily_hours())
    mismatches = planned.filter(
        col("planned").isNotNull() & ~col("target").eqNullSafe(col("planned"))
    )
    difference = over_target("target", "planned")
    return deduplicate_entries(
        mismatches, "learner_id", "date", "category", "target", "planned"
    ).withColumns(
        {
            "finding": when(difference > 0, "above")
            .when(difference < 0, "below")
            .otherwise("blank"),
            "difference": difference,
        }
    )


def infer_schedule_from_log(activity: DataFrame, holidays: DataFrame) -> DataFrame:
    """Infer subject schedules from logged targets, emitting a row whenever the weekday or holiday target changes.

    Each day's target comes from its latest received entry. Forward-filling both hours columns reproduces every target.
    """
    daily = (
        activity.filter(col("target").isNotNull())
        .groupBy(*SUBJECT_KEYS, "date")
        .agg(max_by("target", struct("received_at", "entry_id")).alias("target"))
    )
    day_type_window = Window.partitionBy(*SUBJECT_KEYS, "is_holiday").orderBy("date")
    return (
        describe_days(daily, holidays)
        .withColumn("previous", lag("target").over(day_type_window))
        .filter(~col("target").eqNullSafe(col("previous")))
        .select(
            *SUBJECT_KEYS,
            col("date").alias(START),
            when(~col("is_holiday"), col("target")).alias("weekday_time"),
            when(col("is_holiday"), col("target")).alias("holiday_time"),
        )
    )
