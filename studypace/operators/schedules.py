"""Expand effective-dated schedule changes into daily planned hours.

A change sets ``weekday_time`` and ``holiday_time`` from ``apply_start_dt`` until the next change; a null value means
unchanged. A fiscal year is planned from its *anchor*, the latest change on or before its first day, and inherits no
values from earlier changes. ``keys`` names the columns that identify a schedule.

All sorting is done on the change points, at most one per schedule and calendar day. Daily rows are generated last and
are never shuffled.
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    date_sub,
    first,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    raise_error,
    when,
)

from studypace.frames import (
    ColumnOrName,
    as_column,
    join_null_safe,
    spread,
    with_column_evaluated_once,
)
from studypace.functions.dates import (
    WEEKEND_DAYS,
    fiscal_year_bounds,
    fiscal_year_of,
    parse_iso_date,
)
from studypace.operators.activity import filter_date_range
from studypace.operators.business_days import business_days, date_spine
from studypace.operators.ranges import join_segments, split_by_active_months
from studypace.periods import FISCAL_START_MONTH, Period

START = "apply_start_dt"
HOURS_COLUMNS = ("weekday_time", "holiday_time")
CALENDAR_COLUMNS = ("date", "weekday_name", "is_holiday", "holiday_name", "hours")

OnMissingAnchor = Literal["error", "drop"]


def with_start_date(raw_changes: DataFrame) -> DataFrame:
    """Parse the user-entered ``apply_start_dt`` as a date, or null if it is unparseable."""
    return with_column_evaluated_once(raw_changes, START, parse_iso_date(START))


def valid_changes(raw_changes: DataFrame) -> DataFrame:
    return with_start_date(raw_changes).filter(col(START).isNotNull())


def unreadable_changes(raw_changes: DataFrame) -> DataFrame:
    """Return the raw changes with a null or unparseable start date, adding a rejection ``reason``."""
    reason = when(col(START).isNull(), "null_date").otherwise("bad_date")
    return raw_changes.filter(parse_iso_date(START).isNull()).withColumn(
        "reason", reason
    )


def filter_effective_schedule(changes: DataFrame, as_of: date | Column) -> DataFrame:
    """Return the changes that start on or before ``as_of``."""
    return changes.filter(col(START) <= as_of)


def schedule_anchor(
    changes: DataFrame, as_of: date, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest start date on or before ``as_of`` as ``anchor``, for each schedule that has one."""
    return (
        filter_effective_schedule(changes, as_of)
        .groupBy(*keys)
        .agg(F.max(START).alias("anchor"))
    )


def change_points(
    changes: DataFrame, keys: Sequence[str] = (), order_by: str | None = None
) -> DataFrame:
    """Deduplicate to one row per schedule and start date, keeping each column's last non-null value by ``order_by``.

    Without ``order_by``, multiple changes on the same date have no defined order and raise an error.
    """
    if order_by is None:
        duplicate_error = raise_error(
            concat(
                lit("Pass order_by: several changes start on "),
                col(START).cast("string"),
            )
        )
        aggregates = {
            name: when(count("*") > 1, duplicate_error).otherwise(F.max(name))
            for name in HOURS_COLUMNS
        }
    else:
        aggregates = {
            name: max_by(name, when(col(name).isNotNull(), col(order_by)))
            for name in HOURS_COLUMNS
        }
    return changes.groupBy(*keys, START).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def prune_superseded_changes(
    changes: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Drop changes that are superseded regardless of later arrivals, leaving at most four per schedule and start date.

    Among changes with the same start date and the same non-null columns, only the latest by ``order_by`` is kept.
    """
    non_null_flags = [col(name).isNotNull() for name in HOURS_COLUMNS]
    latest_values = (
        max_by(name, order_by).alias(name) for name in (order_by, *HOURS_COLUMNS)
    )
    return (
        changes.groupBy(*keys, START, *non_null_flags)
        .agg(*latest_values)
        .select(*keys, START, order_by, *HOURS_COLUMNS)
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    order_by: str = "date",
) -> DataFrame:
    """Fill nulls in each column with its last preceding non-null value. Expects at most one row per key and day."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(running_window) for name in columns}
    )


def join_schedule_changes(
    days: DataFrame, points: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join change points to ``days`` on their start date. Days without a change get null hours."""
    return join_null_safe(
        days, points.withColumnRenamed(START, "date"), [*keys, "date"], "left"
    )


def schedule_timeline(
    changes: DataFrame, keys: Sequence[str] = (), order_by: str | None = None
) -> DataFrame:
    """Build a timeline of forward-filled change points that can be clipped to any fiscal year.

    Adds ``first_start``, ``next_start`` and, per hours column, ``{name}_ended``: the start date of the change after the
    one that set the value. If that is on or before a year's first day, the value predates that year's anchor.
    """
    schedule_window = Window.partitionBy(*keys).orderBy(START)
    points = spread(change_points(changes, keys, order_by), *keys).withColumns(
        {
            "first_start": first(START).over(schedule_window),
            "next_start": lead(START).over(schedule_window),
        }
    )
    next_start = coalesce("next_start", lit(date.max))
    ended_cols = {
        f"{name}_ended": when(col(name).isNotNull(), next_start)
        for name in HOURS_COLUMNS
    }
    return forward_fill(
        points.withColumns(ended_cols), [*HOURS_COLUMNS, *ended_cols], keys, START
    )


def clip_timeline_to_year(
    timeline: DataFrame,
    start_date: Column,
    end_date: Column,
    keep_cols: Sequence[str],
    on_missing_anchor: OnMissingAnchor = "error",
) -> DataFrame:
    """Return intervals covering ``start_date`` through ``end_date`` exactly once. The bounds may vary by schedule."""
    if on_missing_anchor not in ("error", "drop"):
        raise ValueError(
            f"on_missing_anchor must be 'error' or 'drop', not {on_missing_anchor!r}"
        )
    valid_from = greatest(START, start_date)
    valid_to = least(date_sub("next_start", 1), end_date)
    missing_anchor_error = raise_error(
        concat(lit("A schedule has no change on or before "), start_date.cast("string"))
    )
    missing_anchor_fallback = (
        missing_anchor_error if on_missing_anchor == "error" else lit(False)
    )
    return timeline.filter(
        when(col("first_start") <= start_date, valid_from <= valid_to).otherwise(
            missing_anchor_fallback
        )
    ).select(
        *keep_cols,
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        *_effective_columns(start_date),
    )


def schedule_intervals(
    changes: DataFrame,
    year: Period,
    keys: Sequence[str] = (),
    order_by: str | None = None,
    on_missing_anchor: OnMissingAnchor = "error",
) -> DataFrame:
    """Return gap-free ``valid_from`` to ``valid_to`` intervals over ``year``, one per start date from the anchor on."""
    timeline = schedule_timeline(changes, keys, order_by)
    return clip_timeline_to_year(
        timeline, lit(year.first), lit(year.last), keys, on_missing_anchor
    )


def intervals_from_first_change(
    changes: DataFrame, year: Period, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Like :func:`schedule_intervals`, but a schedule that begins during the year is planned from that day on."""
    start_date = greatest("first_start", lit(year.first))
    return clip_timeline_to_year(
        schedule_timeline(changes, keys, order_by), start_date, lit(year.last), keys
    )


def intervals_from_anchor(
    changes: DataFrame, year: Period, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return intervals from each schedule's anchor, even if before ``year``, to year end. Nulls are not filled."""
    points = spread(
        change_points(filter_effective_schedule(changes, year.last), keys, order_by),
        *keys,
    )
    first_start = (
        F.min("valid_from")
        .over(Window.partitionBy(*keys).orderBy("valid_from"))
        .alias("first_start")
    )
    intervals = points.withColumnRenamed(START, "valid_from").select(
        "*", interval_end_date(keys, year), first_start
    )
    return intervals.filter(
        (col("first_start") <= year.first) & (col("valid_to") >= year.first)
    ).drop("first_start")


def interval_end_date(keys: Sequence[str], year: Period) -> Column:
    """Compute ``valid_to`` as the day before the next ``valid_from`` with the same keys, or the last day of ``year``."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return coalesce(date_sub(next_valid_from, 1), lit(year.last)).alias("valid_to")


def pick_daily_hours(is_holiday: ColumnOrName = "is_holiday") -> Column:
    return when(as_column(is_holiday), col("holiday_time")).otherwise(
        col("weekday_time")
    )


def expand_intervals(intervals: DataFrame, days: DataFrame) -> DataFrame:
    """Explode intervals into daily rows and join them to ``days``, which has one row per date and is broadcast."""
    return date_spine(intervals, "valid_from", "valid_to").join(broadcast(days), "date")


def planned_days(intervals: DataFrame, days: DataFrame) -> DataFrame:
    """Expand schedule intervals over the date dimension ``days`` and add each day's planned ``hours``."""
    return expand_intervals(intervals, days).withColumn("hours", pick_daily_hours())


def select_calendar_columns(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return days.select(*keys, *CALENDAR_COLUMNS)


def trim_to_fiscal_year(
    days: DataFrame, fiscal_year: int, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Filter a date spine that starts at the anchor to the fiscal year.

    Forward-fill first, or the year's initial values are lost.
    """
    return filter_date_range(days, Period.fiscal_year(fiscal_year, start_month))


def plan_calendar(
    changes: DataFrame,
    holidays: DataFrame,
    year: Period,
    keys: Sequence[str] = (),
    order_by: str | None = None,
    on_missing_anchor: OnMissingAnchor = "error",
    weekend_days: Sequence[int] = WEEKEND_DAYS,
) -> DataFrame:
    """Return planned hours for every schedule and day of ``year``, with the weekday name and holiday columns."""
    intervals = schedule_intervals(changes, year, keys, order_by, on_missing_anchor)
    return select_calendar_columns(
        planned_days(intervals, business_days(year, holidays, weekend_days)), keys
    )


def learner_calendars(
    raw_changes: DataFrame, holidays: DataFrame, year: Period
) -> DataFrame:
    """Build a plan calendar from raw schedule changes for every learner with an anchor."""
    return plan_calendar(
        valid_changes(raw_changes), holidays, year, ["learner_id"], "change_id", "drop"
    )


def asof_schedule(
    dated_rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] = (),
    order_by: str | None = None,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """As-of join each row to the schedule in effect on its date. Rows whose fiscal year has no anchor get nulls."""
    timeline = schedule_timeline(changes, keys, order_by).withColumn(
        "last_day", date_sub("next_start", 1)
    )
    segments = split_by_active_months(timeline, START, "last_day", dated_rows, keys)
    year_start, _ = fiscal_year_bounds(
        fiscal_year_of("month", start_month), start_month
    )
    effective_segments = segments.select(
        *keys, "month", "piece_first", "piece_last", *_effective_columns(year_start)
    )
    return join_segments(dated_rows, effective_segments, keys, "left").select(
        *dated_rows.columns, START, *HOURS_COLUMNS
    )


def _effective_columns(year_start: Column) -> list[Column]:
    """Return the start date and hours columns, null where they do not apply to the year starting on ``year_start``."""
    has_anchor = col("first_start") <= year_start
    conditions = {
        START: has_anchor,
        **{
            name: has_anchor & (col(f"{name}_ended") > year_start)
            for name in HOURS_COLUMNS
        },
    }
    return [
        when(condition, col(name)).alias(name) for name, condition in conditions.items()
    ]
