"""Queries that fit a model. Predictive queries score a period and train only on data from before it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from studypace.models import forecasts, imputation, peers, recommendations, rhythms
from studypace.operators.business_days import business_days
from studypace.operators.progress import daily_ledger
from studypace.operators.schedules import intervals_from_first_change
from studypace.periods import Period
from studypace.plans.inputs import (
    FISCAL_YEAR,
    LAST_QUARTER,
    LEARNER_KEYS,
    activity,
    changes,
    holidays,
    query,
)
from studypace.sources.tables import load_table

SCORED_WEEKS = Period(date(2025, 1, 6), date(2025, 3, 30))


@query
def forecast_weekly_hours(
    spark: SparkSession, data_dir: str, period: Period = SCORED_WEEKS
) -> DataFrame:
    """Forecast each active learner's study hours for the next week, alongside the actual hours."""
    return forecasts.forecast_weekly_hours(activity(spark, data_dir), period)


@query
def predict_target_miss(
    spark: SparkSession, data_dir: str, period: Period = SCORED_WEEKS
) -> DataFrame:
    """Predict the probability, as of Wednesday night, that a learner misses the weekly target, with the outcome."""
    return forecasts.predict_target_miss(activity(spark, data_dir), period)


@query
def dropout_risk(
    spark: SparkSession, data_dir: str, period: Period = LAST_QUARTER
) -> DataFrame:
    """Predict the risk, as of the start of each month, that an active learner stops logging, with the outcome."""
    return forecasts.dropout_risk(
        activity(spark, data_dir), load_table(spark, data_dir, "learners"), period
    )


@query
def estimate_blank_actuals(
    spark: SparkSession, data_dir: str, as_of: date = LAST_QUARTER.first
) -> DataFrame:
    """Impute missing actual hours, and score all entries on or after the cutoff date for validation."""
    return imputation.impute_missing_actuals(activity(spark, data_dir), as_of)


@query
def study_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster learners into four weekly study patterns, such as weekend or working-day study."""
    return rhythms.study_rhythm_clusters(activity(spark, data_dir))


@query
def similar_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each learner's five most similar peers by subjects studied and day of the week."""
    return peers.similar_learners(peers.study_profiles(activity(spark, data_dir)))


@query
def recommend_schedule(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Recommend weekday and holiday hours for each learner's next fiscal year."""
    year = Period.fiscal_year(fiscal_year)
    # The service sets received_at, so unlike a user-entered date its minimum reliably marks the start of the log.
    log_start = (
        load_table(spark, data_dir, "study_log")
        .agg(F.min(to_date("received_at")))
        .first()[0]
    )
    history = Period(min(log_start or year.first, year.first), year.last)
    days = business_days(history, holidays(spark, data_dir))
    learners = load_table(spark, data_dir, "learners")
    intervals = intervals_from_first_change(
        changes(spark, data_dir), history, LEARNER_KEYS, "change_id"
    )
    ledger = daily_ledger(intervals, days, activity(spark, data_dir, history))
    return recommendations.recommend_schedule(ledger, days, learners, history)
