"""Year-end job that archives past schedule changes and carries the last effective hours into the new fiscal year.

A year inherits no values from before its anchor, the last change starting on or before its first day. Without this
job, a learner whose last change set only holiday hours would start the new year with null weekday hours.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from studypace.frames import join_null_safe, union_all
from studypace.functions.dates import parse_iso_date
from studypace.functions.measures import total
from studypace.jobs.calendars import require_holiday_responses
from studypace.operators.business_days import business_days
from studypace.operators.holidays import holiday_dimension
from studypace.operators.schedules import (
    HOURS_COLUMNS,
    START,
    valid_changes,
    schedule_intervals,
    unreadable_changes,
)
from studypace.periods import Period
from studypace.sources.storage import Table
from studypace.sources.tables import load_table, table_path
from studypace.sources.workspace import drafts, stored_copy

SCOPES = {"overall": "schedule_changes", "subject": "subject_schedules"}

_SCHEDULE = ("scope", "learner_id", "category")


class ChangeReconciliationError(RuntimeError):
    """Raised when a change was not archived, retained or quarantined exactly once. Nothing is published."""


def roll_over_fiscal_year(
    spark: SparkSession,
    fiscal_year: int,
    data_dir: str,
    output: str,
    strict_holidays: bool = False,
) -> DataFrame:
    """Roll the schedules in ``data_dir`` over to ``fiscal_year`` and return a summary per schedule.

    The folder ``output/NUMBER-YEAR`` is published atomically and replaces only that year's output. It contains:

    - ``archive``: the changes starting on or before the year's first day, unmodified, with their ``scope``.
    - ``schedule_changes.parquet`` and ``subject_schedules.parquet``: the inputs to the calendar jobs. Each schedule has
      an opening change on the first day, with a negative ID so that any other change overrides it, plus later changes.
    - ``quarantine``: the changes without a parseable start date.
    - ``summary``: each schedule's ``archived`` and ``upcoming`` change counts, its opening hours, the hours ``planned``
      for the year and its ``unplanned_days``.

    Rows are deduplicated. Nothing is written if the holiday feed has no response for one of the calendar years.
    """
    year = Period.fiscal_year(fiscal_year)
    holiday_responses = load_table(spark, data_dir, "holiday_payloads")
    require_holiday_responses(holiday_responses, year, strict_holidays)
    output_table = Table(spark, output)
    folder = output_table.next_folder(str(fiscal_year))
    with drafts(spark) as materialize:
        distinct_changes = _load_all_schedule_changes(spark, data_dir).distinct()
        changes = materialize(
            distinct_changes.withColumn("start", parse_iso_date(START)), "changes"
        )
        schedules = materialize(
            _summarize_carryover(changes, Period.fiscal_year(fiscal_year - 1), year),
            "schedules",
        )
        past, upcoming = (
            changes.filter(condition).drop("start")
            for condition in (_starts_by_year_start(year), ~_starts_by_year_start(year))
        )
        archive = stored_copy(past, f"{folder}/archive")
        invalid_changes = unreadable_changes(
            changes.filter("start IS NULL").drop("start")
        )
        quarantine = stored_copy(
            invalid_changes.hint("rebalance"), f"{folder}/quarantine"
        )
        new_year_changes = upcoming.union(
            schedules.withColumn(START, lit(year.first.isoformat())).select(
                upcoming.columns
            )
        )
        for scope, name in SCOPES.items():
            columns = load_table(spark, data_dir, name).columns
            new_year_changes.filter(col("scope") == scope).select(
                columns
            ).write.parquet(table_path(folder, name))

        written = _load_all_schedule_changes(spark, folder)
        written_upcoming = written.filter(parse_iso_date(START) > year.first)
        _reconcile_changes(
            changes.drop("start"),
            union_all(archive, written_upcoming, quarantine.drop("reason")),
        )
        intervals = schedule_intervals(
            valid_changes(written), year, _SCHEDULE, "change_id"
        )
        planned_totals = _planned_totals(
            intervals, business_days(year, holiday_dimension(holiday_responses))
        )
        summary = join_null_safe(
            schedules.drop("change_id", "recorded_at"), planned_totals, _SCHEDULE
        )
        summary = stored_copy(summary, f"{folder}/summary")
    output_table.finish(folder)
    return summary


def _load_all_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        load_table(spark, data_dir, name).withColumn("scope", lit(scope))
        for scope, name in SCOPES.items()
    )
    return union_all(*tables)


def _starts_by_year_start(year: Period) -> Column:
    return col("start") <= year.first


def _summarize_carryover(
    changes: DataFrame, previous_year: Period, new_year: Period
) -> DataFrame:
    """Return each schedule's change counts and last effective hours since the previous year's anchor, if it has one."""

    def get_carryover_hours(column: str) -> Column:
        candidate = struct("start", "change_id", col(column).alias("hours"))
        latest = F.max(
            when(_starts_by_year_start(new_year) & col(column).isNotNull(), candidate)
        )
        return when(
            latest["start"]
            < F.max(when(_starts_by_year_start(previous_year), col("start"))),
            None,
        ).otherwise(latest["hours"])

    min_change_id = F.min("change_id")
    return (
        changes.dropna(subset="start")
        .groupBy(*_SCHEDULE)
        .agg(
            count_if(_starts_by_year_start(new_year)).alias("archived"),
            count_if(~_starts_by_year_start(new_year)).alias("upcoming"),
            *(get_carryover_hours(name).alias(name) for name in HOURS_COLUMNS),
            least(min_change_id, bitwise_not(min_change_id)).alias("change_id"),
            F.max("recorded_at").alias("recorded_at"),
        )
    )


def _reconcile_changes(changes: DataFrame, written: DataFrame) -> None:
    """Compare full-row hashes of the input and output to detect modified, missing or duplicated changes."""
    hash_inputs = *changes.columns, *map(isnull, changes.columns)
    row_hashes = [
        xxhash64(lit(seed), *hash_inputs).alias(f"digest{seed}") for seed in range(2)
    ]
    signed_counts = changes.select(*row_hashes, lit(1).alias("sign")).union(
        written.select(*row_hashes, lit(-1))
    )
    if (
        not signed_counts.groupBy("digest0", "digest1")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
        .isEmpty()
    ):
        raise ChangeReconciliationError(
            "The archive, the new schedules and the quarantine do not add up to the changes"
        )


def _planned_totals(intervals: DataFrame, days: DataFrame) -> DataFrame:
    """Sum planned hours and unplanned days per schedule.

    An interval's days off are the difference of two cumulative counts, which avoids exploding it into daily rows.
    """
    is_day_off = col("is_holiday").cast("int")
    cumulative_days_off = F.sum(is_day_off).over(Window.orderBy("date"))
    start_counts = days.select(
        col("date").alias("valid_from"),
        (cumulative_days_off - is_day_off).alias("off_before"),
    )
    end_counts = days.select(
        col("date").alias("valid_to"), cumulative_days_off.alias("off_through")
    )
    days_off = (col("off_through") - col("off_before")).cast("int")
    day_counts = dict(
        zip(
            HOURS_COLUMNS, (datediff("valid_to", "valid_from") + 1 - days_off, days_off)
        )
    )
    planned_hours = sum(
        total(col(name) * count).cast("decimal(28,4)")
        for name, count in day_counts.items()
    )
    unplanned_days = sum(
        total(when(col(name).isNull(), count)) for name, count in day_counts.items()
    )
    joined = intervals.join(broadcast(start_counts), "valid_from").join(
        broadcast(end_counts), "valid_to"
    )
    return joined.groupBy(*_SCHEDULE).agg(
        planned_hours.alias("planned"),
        unplanned_days.cast("int").alias("unplanned_days"),
    )
