"""Analytics queries for study habits, schools and log data quality."""

from pyspark.sql import DataFrame, SparkSession

from studypace.operators import habits, quality, schools, sketches, trends
from studypace.periods import Period
from studypace.plans.inputs import FULL_WEEKS, YEAR, activity, holidays, query
from studypace.sources.storage import Table
from studypace.sources.tables import load_table
from studypace.sources.workspace import new_scratch_path


@query
def target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each learner's streaks of consecutive days on target and identify the longest."""
    return habits.target_streaks(activity(spark, data_dir))


@query
def rolling_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learner's hours and achievement rate over trailing 7-day and 28-day windows."""
    return habits.rolling_achievement(activity(spark, data_dir))


@query
def weekly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each learner's weekly hours per category week over week and year over year."""
    return habits.weekly_comparison(activity(spark, data_dir))


@query
def weakest_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core subject furthest below target for each learner and month."""
    return habits.weakest_subject(activity(spark, data_dir))


@query
def unusual_study_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose logged hours are outliers for the learner."""
    return habits.unusual_study_days(activity(spark, data_dir))


@query
def day_type_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute achievement on business days, weekends and named holidays, per fiscal year and category."""
    return habits.day_type_achievement(
        activity(spark, data_dir), holidays(spark, data_dir)
    )


@query
def achievement_trend(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Compute each learner's trend against target over the period, per category."""
    return trends.achievement_trend(activity(spark, data_dir, period), period.first)


@query
def smoothed_weekly_hours(
    spark: SparkSession, data_dir: str, period: Period = FULL_WEEKS
) -> DataFrame:
    """Estimate the current level and trend of weekly hours per learner and category, and forecast four weeks ahead."""
    return trends.smoothed_weekly_hours(activity(spark, data_dir, period), period)


@query
def subject_correlation(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Compute pairwise correlations between the core subjects' deviations from target."""
    return trends.subject_correlation(activity(spark, data_dir, period))


@query
def adjusted_weekly_effort(
    spark: SparkSession, data_dir: str, period: Period = FULL_WEEKS
) -> DataFrame:
    """Estimate study effort for each week of the period, controlling for which learners were active."""
    return trends.adjusted_weekly_effort(activity(spark, data_dir, period), period)


@query
def school_rollup(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Roll up the period's actual and target hours by grade, school and district, with a grand total."""
    schools_df = load_table(spark, data_dir, "schools")
    return schools.school_rollup(
        activity(spark, data_dir, period), _learners(spark, data_dir), schools_df
    )


@query
def school_leaderboard(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Return the top ten learners by achievement for each school and week."""
    return schools.school_leaderboard(
        activity(spark, data_dir, period), _learners(spark, data_dir)
    )


@query
def order_categories(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """List the categories logged by each school's learners in the period, in that school's display order."""
    schools_df = load_table(spark, data_dir, "schools")
    return schools.school_categories(
        activity(spark, data_dir, period), _learners(spark, data_dir), schools_df
    )


@query
def achievement_percentiles(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Compute each learner's achievement percentile among all learners, per category, for the period."""
    return schools.achievement_percentiles(activity(spark, data_dir, period))


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate of learner cohorts, grouped by signup month."""
    return schools.cohort_retention(
        activity(spark, data_dir), _learners(spark, data_dir)
    )


@query
def approx_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active learner counts per week and category, per week, and per category."""
    return sketches.approx_active_learners(activity(spark, data_dir))


@query
def approx_rolling_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per school and day, then estimate daily, 7-day and 28-day active learners from those alone."""
    daily_sketches = sketches.daily_school_sketches(
        activity(spark, data_dir), _learners(spark, data_dir)
    )
    return sketches.rolling_active_learners(
        Table(spark, new_scratch_path(spark, "daily-sketches")).write(daily_sketches)
    )


@query
def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily study hours per grade and category, as a guide for setting targets."""
    return sketches.approx_hours_quantiles(
        activity(spark, data_dir), _learners(spark, data_dir)
    )


@query
def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the log per arrival month."""
    return quality.log_quality_report(
        load_table(spark, data_dir, "study_log"), _learners(spark, data_dir)
    )


@query
def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that submit at least 1% of a month's log rows, a sign of shared or malfunctioning accounts."""
    return quality.heavy_accounts(load_table(spark, data_dir, "study_log"))


@query
def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that are spelling variants of the same subject and suggest a canonical spelling for each."""
    return quality.category_spellings(load_table(spark, data_dir, "study_log"))


def _learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "learners")
