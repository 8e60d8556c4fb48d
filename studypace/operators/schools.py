"""Learner aggregates and rankings by school, grade and cohort.

The learner table grows with the service, so it is joined after the log is aggregated per learner, and Spark picks the
join strategy based on its size. Rows with an unknown learner or school are kept unless a function says otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    when,
)

from studypace.frames import join_null_safe
from studypace.functions.dates import (
    WEEKEND_DAYS,
    fiscal_year_bounds,
    month_index,
    month_start,
)
from studypace.functions.labels import category_rank
from studypace.functions.measures import achievement_rate, total
from studypace.operators.business_days import date_spine, describe_days
from studypace.operators.large_groups import with_row_number
from studypace.operators.schedules import (
    clip_timeline_to_year,
    pick_daily_hours,
    schedule_timeline,
    select_calendar_columns,
)
from studypace.operators.summaries import (
    MEASURES,
    sum_actual_target,
    summarise,
    with_achievement,
)
from studypace.periods import FISCAL_START_MONTH
from studypace.vocabulary import SUBJECTS

_ROLLUP_COLUMNS = ("district", "school_id", "grade")
_ROLLUP_LEVELS = ("grade", "school", "district", "all")


def with_learner_columns(
    df: DataFrame, learners: DataFrame, *columns: str
) -> DataFrame:
    return df.join(learners.select("learner_id", *columns), "learner_id", "left")


def school_plan_calendar(
    changes: DataFrame,
    holidays: DataFrame,
    learners: DataFrame,
    schools: DataFrame,
    fiscal_year: int,
) -> DataFrame:
    """Build each learner's plan calendar using their school's fiscal start month and weekend days.

    Missing or invalid settings fall back to the defaults.
    """
    settings = learners.join(schools, "school_id")
    timeline = schedule_timeline(changes, ["learner_id"], "change_id")
    timeline = with_learner_columns(
        timeline, settings, "fiscal_start_month", "weekend_days"
    ).withColumn(
        "weekend_days", coalesce(array_compact("weekend_days"), lit(list(WEEKEND_DAYS)))
    )
    configured_month = col("fiscal_start_month")
    start_month = when(configured_month.between(1, 12), configured_month).otherwise(
        FISCAL_START_MONTH
    )
    year_start, year_end = fiscal_year_bounds(lit(fiscal_year), start_month)
    intervals = clip_timeline_to_year(
        timeline, year_start, year_end, ["learner_id", "weekend_days"], "drop"
    )
    days = describe_days(
        date_spine(intervals, "valid_from", "valid_to"), holidays, col("weekend_days")
    )
    return select_calendar_columns(
        days.withColumn("hours", pick_daily_hours()), ["learner_id"]
    )


def school_rollup(
    activity: DataFrame, learners: DataFrame, schools: DataFrame
) -> DataFrame:
    """Roll up active learners and hours at four levels: ``grade``, ``school``, ``district`` and ``all``."""
    learner_totals = with_learner_columns(
        sum_actual_target(activity, ["learner_id"]), learners, "school_id", "grade"
    )
    rollup_totals = (
        learner_totals.join(
            schools.select("school_id", "district"), "school_id", "left"
        )
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            get(lit(list(_ROLLUP_LEVELS)), bit_count(grouping_id())).alias("level"),
            count("*").alias("active_learners"),
            total("actual").alias("actual"),
            total("target").alias("target"),
        )
    )
    return with_achievement(rollup_totals).select(
        "level", *_ROLLUP_COLUMNS, "active_learners", *MEASURES
    )


def grade_totals(activity: DataFrame, learners: DataFrame) -> DataFrame:
    """Summarise actual and target hours per grade and category."""
    learner_totals = sum_actual_target(activity, ["learner_id", "category"])
    return summarise(
        with_learner_columns(learner_totals, learners, "grade"), ["grade", "category"]
    )


def school_leaderboard(
    activity: DataFrame, learners: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` learners per school and week, ranked by achievement rate, then hours, then id.

    Spark applies the limit within each partition before the shuffle, so no single task receives all of a large school.
    """
    weekly_totals = sum_actual_target(activity, ["learner_id", "week"]).filter(
        col("target") > 0
    )
    sort_keys = desc("achievement_rate"), desc("actual"), "learner_id"
    rank_window = Window.partitionBy("school_id", "week").orderBy(*sort_keys)
    return (
        with_learner_columns(weekly_totals, learners, "school_id")
        .filter(col("school_id").isNotNull())
        .withColumn("achievement_rate", achievement_rate())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "school_id",
            "week",
            "place",
            "learner_id",
            "actual",
            "target",
            "achievement_rate",
        )
    )


def school_categories(
    activity: DataFrame, learners: DataFrame, schools: DataFrame
) -> DataFrame:
    """Number the categories logged at each known school in its display order. Unlisted ones sort last by code point."""
    counts = (
        with_learner_columns(
            activity.groupBy("learner_id", "category").count(), learners, "school_id"
        )
        .groupBy("school_id", "category")
        .agg(F.sum("count").alias("log_rows"))
    )
    rank = category_rank(order=coalesce("subject_order", lit(list(SUBJECTS))))
    ranked = counts.join(schools, "school_id").select(
        *counts.columns, rank.alias("category_rank")
    )
    display_order = [asc_nulls_last("category_rank"), asc_nulls_last("category")]
    numbered = with_row_number(ranked, "display_no", ["school_id"], display_order)
    return numbered.withColumn("display_no", col("display_no").cast("int"))


def achievement_percentiles(activity: DataFrame) -> DataFrame:
    """Compute each learner's exact rank and percentile among those with a positive target in the same category.

    Rates have one decimal place, so ranking runs over a category's histogram of rates rather than over its learners.
    """
    rates = (
        sum_actual_target(activity, ["category", "learner_id"])
        .filter(col("target") > 0)
        .select("category", "learner_id", achievement_rate().alias("achievement_rate"))
    )
    rate_window = Window.partitionBy("category").orderBy("achievement_rate")
    cumulative_count = F.sum("count").over(rate_window)
    peer_count = F.sum("count").over(
        rate_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    histogram = rates.groupBy("category", "achievement_rate").count()
    ranked_rates = histogram.withColumns(
        {
            "peers": peer_count,
            "standing": peer_count - cumulative_count + 1,
            "percentile": 100 * cumulative_count / peer_count,
        }
    )
    return join_null_safe(
        rates, ranked_rates.drop("count"), ["category", "achievement_rate"]
    )


def cohort_retention(activity: DataFrame, learners: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort that studied in the signup month and in each later month."""
    cohort_members = learners.select(
        "learner_id", month_start("joined_on").alias("cohort_month")
    ).dropna()
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = (
        activity.filter(col("actual") > 0)
        .select("learner_id", month_index("date").alias("month"))
        .distinct()
    )
    retained = (
        active_months.join(cohort_members, "learner_id")
        .withColumn("months_since", col("month") - month_index("cohort_month"))
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_learners"))
    )
    retention = (col("active_learners") / col("cohort_size")).alias("retention")
    return retained.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_learners", retention
    )
