"""Queries that compare logged hours with the generated plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studypace.operators import progress
from studypace.periods import Period
from studypace.plans import inputs
from studypace.plans.inputs import FISCAL_YEAR, LAST_QUARTER, query


@query
def plan_vs_actual_weekly(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Compare each learner's actual and planned hours for every week of the fiscal year."""
    intervals = inputs.intervals(spark, data_dir, fiscal_year)
    days = inputs.year_days(spark, data_dir, fiscal_year)
    return progress.plan_vs_actual_weekly(
        intervals, days, inputs.year_activity(spark, data_dir, fiscal_year)
    )


@query
def fiscal_year_progress(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Compare each learner's cumulative actual and planned hours for every day of the fiscal year."""
    return progress.fiscal_year_progress(inputs.ledger(spark, data_dir, fiscal_year))


@query
def catch_up_plan(
    spark: SparkSession, data_dir: str, as_of: date = LAST_QUARTER.first
) -> DataFrame:
    """Redistribute each learner's shortfall to date over the remaining planned days of the fiscal year."""
    return progress.catch_up_plan(*_load_year_containing(spark, data_dir, as_of), as_of)


@query
def carryover_backlog(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Compute each learner's backlog of missed hours for every day of the fiscal year."""
    return progress.carryover_backlog(inputs.ledger(spark, data_dir, fiscal_year))


@query
def missed_plan_spells(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Find streaks of three or more consecutive planned days on which a learner did not study."""
    return progress.missed_plan_spells(inputs.ledger(spark, data_dir, fiscal_year))


@query
def schedule_change_effect(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Compare planned and actual hours in the four weeks before and the four weeks after each schedule change."""
    year = Period.fiscal_year(fiscal_year)
    return progress.schedule_change_effect(
        inputs.ledger(spark, data_dir, fiscal_year), year
    )


@query
def subject_plan_vs_actual(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Compare actual and planned hours per learner, subject and month, including subjects with no log entries."""
    intervals = inputs.subject_intervals(spark, data_dir, fiscal_year)
    days = inputs.year_days(spark, data_dir, fiscal_year)
    return progress.subject_plan_vs_actual(
        intervals, days, inputs.year_activity(spark, data_dir, fiscal_year)
    )


@query
def year_end_outlook(
    spark: SparkSession, data_dir: str, as_of: date = LAST_QUARTER.first
) -> DataFrame:
    """Project each learner's year-end hours at their recent rate, and compute the rate needed to meet the plan."""
    return progress.year_end_outlook(
        *_load_year_containing(spark, data_dir, as_of), as_of
    )


def _load_year_containing(
    spark: SparkSession, data_dir: str, day: date
) -> tuple[DataFrame, DataFrame]:
    """Load the daily plan and logged activity for the fiscal year containing ``day``."""
    fiscal_year = Period.fiscal_year_around(day).first.year
    return inputs.learner_days(spark, data_dir, fiscal_year), inputs.year_activity(
        spark, data_dir, fiscal_year
    )
