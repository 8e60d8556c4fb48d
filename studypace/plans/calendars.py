"""Queries that derive planned hours from schedules and audit them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from studypace.jobs import calendars as jobs
from studypace.operators import balancing, plan_audits, schedules, schools, sheets
from studypace.operators.activity import deduplicate_entries
from studypace.operators.business_days import business_days, date_spine
from studypace.operators.holidays import holiday_dimension
from studypace.periods import Period
from studypace.plans import inputs
from studypace.plans.inputs import FISCAL_YEAR, LEARNER_KEYS, query
from studypace.sources.tables import load_table, table_path
from studypace.sources.workspace import new_scratch_path


@query
def plan_calendar(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return each learner's planned hours for each day of the fiscal year."""
    period = Period.fiscal_year(fiscal_year)
    changes = load_table(spark, data_dir, "schedule_changes")
    return schedules.learner_calendars(
        changes, inputs.holidays(spark, data_dir), period
    )


@query
def subject_plan_calendar(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return each learner's planned hours per subject for each day of the fiscal year."""
    days = inputs.subject_days(spark, data_dir, fiscal_year)
    return days.select("learner_id", "category", "date", "is_holiday", "hours")


@query
def school_plan_calendar(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Build each learner's plan calendar using their school's fiscal year and weekend days."""
    return schools.school_plan_calendar(
        inputs.changes(spark, data_dir),
        inputs.holidays(spark, data_dir),
        load_table(spark, data_dir, "learners"),
        load_table(spark, data_dir, "schools"),
        fiscal_year,
    )


@query
def fiscal_calendar_job(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Run the calendar job on uploaded schedule files and read back its CSV output."""
    schedule_path = table_path(data_dir, "schedule_files")
    holiday_path = table_path(data_dir, "holiday_payloads")
    return jobs.run_fiscal_calendar(
        spark,
        fiscal_year,
        schedule_path,
        holiday_path,
        new_scratch_path(spark, "calendar"),
    )


@query
def write_calendar_csv(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Export the plan calendar for the ingested schedule changes as CSV and read the files back."""
    calendar = schedules.select_calendar_columns(
        inputs.learner_days(spark, data_dir, fiscal_year), LEARNER_KEYS
    )
    return jobs.write_calendar_csv(
        calendar, new_scratch_path(spark, "calendar"), LEARNER_KEYS
    )


@query
def backfill_plan_years(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Backfill plans for the previous, given and next fiscal years, and return each learner's monthly budget."""
    years = range(fiscal_year - 1, fiscal_year + 2)
    changes = load_table(spark, data_dir, "schedule_changes")
    holidays = inputs.holidays(spark, data_dir)
    return jobs.monthly_budgets(
        jobs.backfill_plan_years(
            changes, holidays, years, new_scratch_path(spark, "plan-years")
        )
    )


@query
def log_sheet_export(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Export a study log sheet per learner with prefilled targets, and return the lines excluding headers."""
    period = Period.fiscal_year(fiscal_year)
    intervals = inputs.subject_intervals(spark, data_dir, fiscal_year)
    holidays = inputs.holidays(spark, data_dir)
    return sheets.sheet_lines(
        jobs.export_log_sheets(
            intervals, holidays, period, new_scratch_path(spark, "sheets")
        )
    )


@query
def schedule_intervals(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Split each learner's fiscal year into contiguous intervals of constant planned hours."""
    return inputs.intervals(spark, data_dir, fiscal_year)


@query
def asof_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each log entry to the learner's schedule as of the entry date."""
    entries = deduplicate_entries(
        inputs.activity(spark, data_dir), "learner_id", "date"
    )
    return schedules.asof_schedule(
        entries, inputs.changes(spark, data_dir), LEARNER_KEYS, "change_id"
    )


@query
def schedule_audit(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Report each learner's anchor date and any issues that would leave their fiscal year unplanned."""
    period = Period.fiscal_year(fiscal_year)
    changes = load_table(spark, data_dir, "schedule_changes")
    learners = load_table(spark, data_dir, "learners")
    return plan_audits.schedule_audit(changes, learners, period)


@query
def holiday_revision_impact(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return the planned days to reissue because holidays were revised after they were first announced."""
    period = Period.fiscal_year(fiscal_year)
    original_holidays = holiday_dimension(
        load_table(spark, data_dir, "holiday_payloads"), earliest=True
    )
    old_days = business_days(period, original_holidays)
    new_days = inputs.year_days(spark, data_dir, fiscal_year)
    return plan_audits.holiday_revision_impact(
        inputs.intervals(spark, data_dir, fiscal_year), old_days, new_days
    )


@query
def plan_restatement(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return the days whose planned hours were changed retroactively."""
    days = inputs.year_days(spark, data_dir, fiscal_year)
    return plan_audits.plan_restatement(
        inputs.changes(spark, data_dir), days, Period.fiscal_year(fiscal_year)
    )


@query
def target_reconciliation(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return the fiscal year's entries whose logged target is missing or differs from the subject schedule."""
    intervals = inputs.subject_intervals(spark, data_dir, fiscal_year)
    holidays = inputs.holidays(spark, data_dir)
    return plan_audits.target_reconciliation(
        inputs.year_activity(spark, data_dir, fiscal_year), intervals, holidays
    )


@query
def infer_schedule_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer subject schedules from logged targets, for use when a learner has no schedule."""
    return plan_audits.infer_schedule_from_log(
        inputs.activity(spark, data_dir), inputs.holidays(spark, data_dir)
    )


@query
def balance_subject_plan(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Rescale monthly subject hours to fit each learner's overall plan."""
    subject_calendar = inputs.subject_days(spark, data_dir, fiscal_year)
    return balancing.balance_subject_plan(
        subject_calendar, inputs.learner_days(spark, data_dir, fiscal_year)
    )


@query
def filter_effective_schedule(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return the ingested schedule changes that take effect on or before the first day of the fiscal year."""
    period = Period.fiscal_year(fiscal_year)
    return schedules.filter_effective_schedule(
        inputs.changes(spark, data_dir), period.first
    )


@query
def holiday_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fiscal years lack usable holiday responses and how many learners' calendars depend on them."""
    return jobs.check_holiday_coverage(
        load_table(spark, data_dir, "holiday_payloads"), inputs.changes(spark, data_dir)
    )


@query
def schedule_anchor(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return each learner's anchor date, the schedule start date from which their fiscal year is planned."""
    period = Period.fiscal_year(fiscal_year)
    return schedules.schedule_anchor(
        inputs.changes(spark, data_dir), period.first, LEARNER_KEYS
    )


@query
def join_schedule_changes(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Build each learner's date spine from anchor date to year end, with hours only on change start dates."""
    days = date_spine(
        _load_intervals_from_anchor(spark, data_dir, fiscal_year),
        "valid_from",
        "valid_to",
    )
    is_start = col("date") == col("valid_from")
    return days.select(
        *LEARNER_KEYS,
        "date",
        *(when(is_start, col(name)).alias(name) for name in schedules.HOURS_COLUMNS)
    )


@query
def forward_fill(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Forward-fill weekday and holiday hours across each learner's days, starting from their anchor date."""
    return _forward_fill_days(
        _load_intervals_from_anchor(spark, data_dir, fiscal_year), col("valid_from")
    )


@query
def trim_to_fiscal_year(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return forward-filled weekday and holiday hours per day, excluding days before the fiscal year starts."""
    first_day = greatest("valid_from", lit(Period.fiscal_year(fiscal_year).first))
    return _forward_fill_days(
        _load_intervals_from_anchor(spark, data_dir, fiscal_year), first_day
    )


@query
def pick_daily_hours(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return each day's planned hours along with the weekday and holiday hours they were selected from."""
    days = inputs.learner_days(spark, data_dir, fiscal_year)
    return days.select(
        "learner_id", "date", "is_holiday", *schedules.HOURS_COLUMNS, "hours"
    )


@query
def select_calendar_columns(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return the subject plans in the published calendar schema, including weekday and holiday names."""
    return schedules.select_calendar_columns(
        inputs.subject_days(spark, data_dir, fiscal_year), [*LEARNER_KEYS, "category"]
    )


def _load_intervals_from_anchor(
    spark: SparkSession, data_dir: str, fiscal_year: int
) -> DataFrame:
    period = Period.fiscal_year(fiscal_year)
    return schedules.intervals_from_anchor(
        inputs.changes(spark, data_dir), period, LEARNER_KEYS, "change_id"
    )


def _forward_fill_days(intervals: DataFrame, first_day: Column) -> DataFrame:
    filled = schedules.forward_fill(
        intervals, schedules.HOURS_COLUMNS, LEARNER_KEYS, "valid_from"
    )
    return date_spine(filled, first_day, "valid_to").select(
        *LEARNER_KEYS, "date", *schedules.HOURS_COLUMNS
    )
