"""Default reporting periods and shared input DataFrames for the named queries."""

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from studypace.frames import cast_decimals_to_double
from studypace.operators.activity import dated_activity
from studypace.operators.business_days import business_days
from studypace.operators.holidays import holiday_dimension
from studypace.operators.progress import daily_ledger
from studypace.operators.schedules import (
    planned_days,
    valid_changes,
    schedule_intervals,
)
from studypace.periods import Period
from studypace.sources.tables import load_table

FISCAL_YEAR = 2024
YEAR = Period.fiscal_year(FISCAL_YEAR)
FULL_WEEKS = Period(date(2024, 4, 1), date(2025, 3, 30))
FIRST_WEEK = Period(date(2024, 4, 1), date(2024, 4, 7))
LAST_QUARTER = Period(date(2025, 1, 1), YEAR.last)

LEARNER_KEYS = ("learner_id",)

Query = Callable[..., DataFrame]


def query(build: Query) -> Query:
    """Decorate a named query so that hours, which are aggregated as decimals, are returned as doubles."""

    @wraps(build)
    def wrapper(
        spark: SparkSession, data_dir: str, *args: object, **kwargs: object
    ) -> DataFrame:
        return cast_decimals_to_double(build(spark, data_dir, *args, **kwargs))

    return wrapper


def activity(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Load all ingested log rows with a parseable date, optionally filtered to ``period``."""
    return dated_activity(load_table(spark, data_dir, "study_log"), period)


def year_activity(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    return activity(spark, data_dir, Period.fiscal_year(fiscal_year))


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return holiday_dimension(load_table(spark, data_dir, "holiday_payloads"))


def year_days(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    return business_days(Period.fiscal_year(fiscal_year), holidays(spark, data_dir))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_changes(load_table(spark, data_dir, "schedule_changes"))


def intervals(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    return schedule_intervals(
        changes(spark, data_dir),
        Period.fiscal_year(fiscal_year),
        LEARNER_KEYS,
        "change_id",
        "drop",
    )


def subject_intervals(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    subject_changes = valid_changes(load_table(spark, data_dir, "subject_schedules"))
    return schedule_intervals(
        subject_changes,
        Period.fiscal_year(fiscal_year),
        [*LEARNER_KEYS, "category"],
        "change_id",
        "drop",
    )


def learner_days(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    return planned_days(
        intervals(spark, data_dir, fiscal_year), year_days(spark, data_dir, fiscal_year)
    )


def subject_days(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    return planned_days(
        subject_intervals(spark, data_dir, fiscal_year),
        year_days(spark, data_dir, fiscal_year),
    )


def ledger(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    return daily_ledger(
        intervals(spark, data_dir, fiscal_year),
        year_days(spark, data_dir, fiscal_year),
        year_activity(spark, data_dir, fiscal_year),
    )
