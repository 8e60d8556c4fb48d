"""Queries that aggregate actual and target hours into report tables and chart data."""

from pyspark.sql import DataFrame, SparkSession

from studypace.functions import labels, measures
from studypace.jobs import activity_table
from studypace.jobs import reports as jobs
from studypace.operators import activity, pivots, requests, schools, series, summaries
from studypace.periods import Period
from studypace.plans import inputs
from studypace.plans.inputs import FIRST_WEEK, LEARNER_KEYS, YEAR, query
from studypace.sources.storage import Table
from studypace.sources.tables import load_table
from studypace.sources.workspace import new_scratch_path
from studypace.vocabulary import HOURS_UNIT, PERIOD_LABELS, SUBJECT_COLUMNS


@query
def prepare_activity(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Load the period's log rows into the typed activity table, quarantining unparseable rows."""
    study_log = load_table(spark, data_dir, "study_log")
    return activity_table.prepare_activity(
        study_log, period, new_scratch_path(spark, "activity")
    )


@query
def filter_date_range(
    spark: SparkSession, data_dir: str, period: Period = FIRST_WEEK
) -> DataFrame:
    """Return the log rows dated within the period."""
    return inputs.activity(spark, data_dir, period).select(*activity.ACTIVITY_COLUMNS)


@query
def distinct_categories(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Return the distinct categories that each learner logged in the period."""
    return summaries.distinct_categories(
        inputs.activity(spark, data_dir, period), LEARNER_KEYS
    )


@query
def period_total(
    spark: SparkSession, data_dir: str, period: Period = FIRST_WEEK
) -> DataFrame:
    """Compare the period's actual and target hours per category, across all learners."""
    return summaries.period_total(inputs.activity(spark, data_dir, period))


@query
def weekly_detail(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Compare the period's actual and target hours per learner, week and category."""
    return summaries.weekly_detail(
        inputs.activity(spark, data_dir, period), LEARNER_KEYS
    )


@query
def weekly_total(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Compare the period's actual and target hours per learner and week."""
    return summaries.weekly_total(
        inputs.activity(spark, data_dir, period), LEARNER_KEYS
    )


@query
def all_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each learner's actual and target hours over the full log by week and category, by week and by category."""
    return summaries.all_summaries(inputs.activity(spark, data_dir), LEARNER_KEYS)


@query
def sum_actual_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actual and target hours per learner and logged date."""
    return summaries.sum_actual_target(
        inputs.activity(spark, data_dir), ["learner_id", "date"]
    )


@query
def achievement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of the fiscal year's target achieved per learner and category."""
    return _year_sums(spark, data_dir).withColumn(
        "achievement_rate", measures.achievement_rate()
    )


@query
def over_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fiscal year's actual minus target hours per learner and category."""
    return _year_sums(spark, data_dir).withColumn("over_target", measures.over_target())


@query
def signed_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the fiscal year's actual minus target hours per learner and category as a signed chart label."""
    return _year_sums(spark, data_dir).withColumn(
        "label", labels.format_signed_hours(measures.over_target(), HOURS_UNIT)
    )


@query
def tag_total(spark: SparkSession, data_dir: str, period: Period = YEAR) -> DataFrame:
    """Aggregate each learner's hours across all categories and tag the result as their total row."""
    return summaries.tag_total(
        summaries.summarise(inputs.activity(spark, data_dir, period), LEARNER_KEYS)
    )


@query
def relabel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fiscal year totals per learner and category, with the report's Japanese column headers."""
    return summaries.relabel_columns(
        summaries.with_achievement(_year_sums(spark, data_dir)), PERIOD_LABELS
    )


@query
def sort_by_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the weekly detail in report order: by learner, week and category."""
    return summaries.sort_by_group_keys(weekly_detail(spark, data_dir))


@query
def labelled_summary_export(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Export the weekly detail as sorted CSV with Japanese headers, and return it with row numbers."""
    detail = summaries.weekly_detail(
        inputs.activity(spark, data_dir, period), LEARNER_KEYS
    )
    return jobs.export_labelled_summary(
        detail, new_scratch_path(spark, "weekly-detail")
    )


@query
def pivot_weekly(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Pivot to one row per learner and week, with actual, target and rate columns for each core subject."""
    return pivots.pivot_weekly(
        inputs.activity(spark, data_dir, period), SUBJECT_COLUMNS, LEARNER_KEYS
    )


@query
def interleave_actual_target(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Return an actual row and a target row per learner and week, with hours and rate for each core subject."""
    return pivots.interleave_actual_target(
        inputs.activity(spark, data_dir, period), SUBJECT_COLUMNS, LEARNER_KEYS
    )


@query
def pivot_all_categories(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Return actual and target rows per learner and week, with hours and rate for every category logged that week."""
    return pivots.pivot_all_categories(
        inputs.activity(spark, data_dir, period), LEARNER_KEYS, page_cells=4096
    )


@query
def weekly_stacked_series(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Publish the segments of each learner's weekly stacked chart."""
    segments = series.weekly_stacked_series(
        inputs.activity(spark, data_dir, period), period, LEARNER_KEYS
    )
    return (
        Table(spark, new_scratch_path(spark, "weekly-stacked"))
        .write(segments)
        .drop("caption")
    )


@query
def weekly_total_series(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Publish the bars of each learner's weekly total chart."""
    bars = series.weekly_total_series(
        inputs.activity(spark, data_dir, period), period, LEARNER_KEYS
    )
    return Table(spark, new_scratch_path(spark, "weekly-total")).write(bars)


@query
def period_total_series(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Return the bars of each learner's actual-versus-target chart for the period, in display order."""
    bars = series.period_total_series(
        inputs.activity(spark, data_dir, period), period, LEARNER_KEYS
    )
    return series.order_categories(bars, keys=LEARNER_KEYS)


@query
def period_label(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Return the axis labels for each learner's weekly stacked chart."""
    weeks = (
        inputs.activity(spark, data_dir, period).select("learner_id", "week").distinct()
    )
    return series.weekly_periods(weeks).select("learner_id", "week", "kind", "period")


@query
def measure_series(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Unpivot actual, target and their difference into three chart series per grade and category."""
    totals = schools.grade_totals(
        inputs.activity(spark, data_dir, period),
        load_table(spark, data_dir, "learners"),
    )
    measure_labels = {
        name: PERIOD_LABELS[name] for name in ("actual", "target", "over_target")
    }
    bars = series.measure_series(
        totals, measure_labels, ["grade", "category", "achievement_rate"]
    )
    return bars.select("grade", "category", "kind", "hours", "achievement_rate")


@query
def requested_period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish category totals for each report request, quarantining invalid requests."""
    report_requests = load_table(spark, data_dir, "report_requests")
    return jobs.answer_report_requests(
        report_requests,
        inputs.activity(spark, data_dir),
        new_scratch_path(spark, "requests"),
    )


@query
def requested_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily actual hours, target hours and running balance for each valid report request."""
    valid_requests = requests.valid_requests(
        load_table(spark, data_dir, "report_requests")
    )
    return requests.daily_series(valid_requests, inputs.activity(spark, data_dir))


def _year_sums(spark: SparkSession, data_dir: str, period: Period = YEAR) -> DataFrame:
    return summaries.sum_actual_target(
        inputs.activity(spark, data_dir, period), ["learner_id", "category"]
    )
