"""Jobs that publish plan calendars."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from studypace.frames import cached, union_all
from studypace.functions.dates import WEEKEND_DAYS, month_start
from studypace.functions.labels import format_hours
from studypace.functions.measures import total
from studypace.operators.business_days import business_days
from studypace.operators.holidays import (
    USABLE_STATUSES,
    holiday_coverage,
    holiday_dimension,
    year_statuses,
)
from studypace.operators.schedules import (
    START,
    learner_calendars,
    plan_calendar,
    schedule_anchor,
)
from studypace.operators.sheets import log_sheets
from studypace.operators.uploads import latest_file_ids, latest_files
from studypace.periods import FISCAL_START_MONTH, Period
from studypace.sources.holiday_feed import read_holiday_responses
from studypace.sources.storage import CsvTable, DocumentTable, Quarantine, Table
from studypace.sources.uploads import (
    SCHEDULE_LAYOUT,
    filter_valid_lines,
    parse_lines,
    read_uploads,
    build_quarantine_rows,
)
from studypace.sources.workspace import materialize

_LOG = logging.getLogger(__name__)


def check_holidays(
    responses: DataFrame, period: Period, strict: bool = False
) -> dict[int, str]:
    """Log a warning for each calendar year in ``period`` without usable holiday data, or raise if ``strict``.

    Holidays in those years would be planned as working days. Returns a mapping of each such year to its status.
    """
    years = range(period.first.year, period.last.year + 1)
    status_df = year_statuses(responses.filter(col("source_year").isin(*years)))
    statuses = dict.fromkeys(years, "not_requested") | dict(
        status_df.select("source_year", "status").collect()
    )
    unusable_years = {
        year: status
        for year, status in statuses.items()
        if status not in USABLE_STATUSES
    }
    for year, status in unusable_years.items():
        message = f"The holidays of {year} are not usable ({status}) for the plan from {period.first}"
        if strict:
            raise ValueError(message)
        _LOG.warning(message)
    return unusable_years


def require_holiday_responses(
    responses: DataFrame, period: Period, strict: bool = False
) -> None:
    """Like :func:`check_holidays`, but always raise if the feed has no successful response for a year."""
    for source_year, status in check_holidays(responses, period, strict).items():
        if status != "broken":
            raise ValueError(
                f"The holiday feed has no successful response for {source_year}"
            )


def check_holiday_coverage(
    responses: DataFrame, changes: DataFrame, required_year: int | None = None
) -> DataFrame:
    """Return holiday coverage per fiscal year. Warn on years that cannot be planned; raise for ``required_year``."""
    if required_year is not None:
        check_holidays(responses, Period.fiscal_year(required_year), strict=True)
    first_starts = changes.groupBy("learner_id").agg(F.min(START).alias("first_start"))
    coverage = materialize(
        holiday_coverage(responses, first_starts), "holiday-coverage"
    )
    for row in coverage.filter(~col("status").isin(*USABLE_STATUSES)).collect():
        _LOG.warning(
            "Fiscal year %s cannot be planned: %s is %s",
            row.fiscal_year,
            row.source_year,
            row.status,
        )
    return coverage


def run_fiscal_calendar(
    spark: SparkSession,
    fiscal_year: int,
    schedules: str,
    holidays: str,
    output: str,
    start_month: int = FISCAL_START_MONTH,
    weekend_days: Sequence[int] = WEEKEND_DAYS,
    strict_holidays: bool = False,
) -> DataFrame:
    """Plan a fiscal year from each learner's latest schedule file and publish it as CSV in ``output/calendar``.

    Unreadable files, invalid lines in the selected files and learners without a schedule anchor go to
    ``output/quarantine``. Nothing is written if the holiday feed has no successful response for an overlapping
    calendar year or, with ``strict_holidays``, if that response is malformed. Returns the data read back from
    ``output/calendar/current``.
    """
    responses = read_holiday_responses(spark, holidays)
    year = Period.fiscal_year(fiscal_year, start_month)
    keys = ["learner_id"]
    require_holiday_responses(responses, year, strict_holidays)
    files = read_uploads(spark, schedules, SCHEDULE_LAYOUT)
    with cached(
        parse_lines(latest_files(files, SCHEDULE_LAYOUT), SCHEDULE_LAYOUT)
    ) as lines:
        changes = filter_valid_lines(lines)
        anchors = schedule_anchor(changes, year.first, keys)
        files_without_anchor = latest_file_ids(files, SCHEDULE_LAYOUT).join(
            anchors, keys, "left_anti"
        )
        rejected = union_all(
            build_quarantine_rows(files, lines, SCHEDULE_LAYOUT),
            files_without_anchor.select(
                "file_id", "learner_id", lit("no_anchor").alias("reason")
            ),
        )
        Quarantine(spark, output).write(rejected)
        calendar = plan_calendar(
            changes,
            holiday_dimension(responses),
            year,
            keys,
            "line_no",
            "drop",
            weekend_days,
        )
        return write_calendar_csv(calendar, f"{output}/calendar", keys)


def write_calendar_csv(
    calendar: DataFrame, path: str, keys: Sequence[str] = (), single_file: bool = False
) -> DataFrame:
    """Publish a plan calendar as CSV, sorted by date within each schedule, and return the data read back.

    Each schedule is already in a single partition, so sorting needs no shuffle. Use ``single_file`` only for
    calendars with one or a few learners.
    """
    sorted_calendar = (
        calendar.coalesce(1) if single_file else calendar
    ).sortWithinPartitions(*keys, "date")
    table = CsvTable(calendar.sparkSession, path, calendar.schema)
    return table.write(sorted_calendar.withColumn("hours", format_hours("hours")))


def backfill_plan_years(
    raw_changes: DataFrame,
    holidays: DataFrame,
    years: Iterable[int],
    path: str,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill daily plans into a table with one part per fiscal year, and return the full table.

    Existing years are skipped, so a restart resumes where the last run stopped. ``rebuild`` overwrites them instead.
    """
    table = Table(raw_changes.sparkSession, path)
    holidays = materialize(holidays, "holidays")
    for year in years:
        if rebuild or str(year) not in table.parts():
            calendar = learner_calendars(
                raw_changes, holidays, Period.fiscal_year(year)
            )
            table.write(calendar.withColumn("fiscal_year", lit(year)), str(year))
    return table.read()


def monthly_budgets(daily_plans: DataFrame) -> DataFrame:
    """Aggregate backfilled daily plans into day counts and planned hours per learner and calendar month."""
    conditions = {
        "working_days": ~col("is_holiday"),
        "holiday_days": col("is_holiday"),
        "unplanned_days": col("hours").isNull(),
    }
    return daily_plans.groupBy(
        "learner_id", month_start("date").alias("month_start"), "fiscal_year"
    ).agg(
        *(count_if(cond).cast("int").alias(name) for name, cond in conditions.items()),
        total("hours").alias("planned"),
    )


def export_log_sheets(
    subject_intervals: DataFrame, holidays: DataFrame, year: Period, path: str
) -> DataFrame:
    """Export a study log template per learner for the year, prefilled with the core subjects' targets."""
    sheets = log_sheets(subject_intervals, business_days(year, holidays), year)
    return DocumentTable(sheets.sparkSession, path).write(sheets)
