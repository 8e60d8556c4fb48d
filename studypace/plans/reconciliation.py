"""Queries that reconcile sources or propose corrections for records that reports would drop or double-count."""

from pyspark.sql import DataFrame, SparkSession

from studypace.operators import date_recovery, reconciliation
from studypace.operators.quality import category_spellings
from studypace.operators.schedules import schedule_intervals
from studypace.operators.uploads import latest_files, linked_accounts
from studypace.periods import Period
from studypace.plans.inputs import (
    FISCAL_YEAR,
    LEARNER_KEYS,
    YEAR,
    activity,
    intervals,
    query,
)
from studypace.sources.tables import load_table
from studypace.sources.uploads import (
    SCHEDULE_LAYOUT,
    STUDY_LAYOUT,
    CsvLayout,
    filter_valid_lines,
    parse_lines,
)


@query
def recover_log_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely date for each entry with an unparseable date or a mistyped year."""
    return date_recovery.recover_log_dates(load_table(spark, data_dir, "study_log"))


@query
def upload_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches by date and category between each learner's latest study file and their log entries."""
    lines = _load_latest_valid_lines(spark, data_dir, STUDY_LAYOUT)
    return reconciliation.upload_log_reconciliation(lines, activity(spark, data_dir))


@query
def schedule_file_drift(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Find date ranges where the hours in a learner's latest schedule file differ from their recorded changes."""
    year = Period.fiscal_year(fiscal_year)
    uploaded_intervals = schedule_intervals(
        _load_latest_valid_lines(spark, data_dir, SCHEDULE_LAYOUT),
        year,
        LEARNER_KEYS,
        "line_no",
        "drop",
    )
    return reconciliation.schedule_file_drift(
        intervals(spark, data_dir, fiscal_year), uploaded_intervals, year
    )


@query
def consolidated_totals(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Sum the period's actual and target hours per person and subject, merging linked accounts and spellings."""
    account_groups = linked_accounts(load_table(spark, data_dir, "study_files"))
    spellings = category_spellings(load_table(spark, data_dir, "study_log"))
    return reconciliation.consolidated_totals(
        activity(spark, data_dir, period), account_groups, spellings
    )


def _load_latest_valid_lines(
    spark: SparkSession, data_dir: str, layout: CsvLayout
) -> DataFrame:
    return filter_valid_lines(
        parse_lines(
            latest_files(load_table(spark, data_dir, layout.table), layout), layout
        )
    )
