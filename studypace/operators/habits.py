"""Learner study patterns over time: streaks, rolling sums, weakest subjects and outlier days.

The log is aggregated by day, week or month before any window function runs, so window partition size is bounded by the
calendar rather than by an account's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    date_add,
    date_sub,
    dayofmonth,
    expr,
    first,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from studypace.functions.dates import (
    day_bitmask,
    fiscal_year_of,
    month_index,
    month_start,
    week_start,
)
from studypace.functions.labels import category_rank
from studypace.functions.measures import (
    achievement_rate,
    coalesce_zero,
    over_target,
    safe_divide,
    total,
)
from studypace.operators.business_days import describe_days
from studypace.operators.summaries import sum_actual_target
from studypace.vocabulary import SUBJECTS


def target_streaks(activity: DataFrame) -> DataFrame:
    """Summarize each learner's streaks of days meeting a positive target. Ties for longest go to the earliest."""
    met_days = sum_actual_target(activity, ["learner_id", "date"]).filter(
        (col("target") > 0) & (over_target() >= 0)
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = date_sub(
        "date", row_number().over(Window.partitionBy("learner_id").orderBy("date"))
    )
    streaks = (
        met_days.withColumn("run", streak_id)
        .groupBy("learner_id", "run")
        .agg(count("*").cast("int").alias("days"), F.min("date").alias("start"))
    )
    return (
        streaks.groupBy("learner_id")
        .agg(
            F.sum("days").cast("int").alias("met_days"),
            count("*").cast("int").alias("streaks"),
            F.max("days").alias("longest_days"),
            min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        )
        .withColumn("longest_end", date_add("longest_start", col("longest_days") - 1))
    )


def rolling_achievement(
    activity: DataFrame, spans: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute ``actual_N``, ``target_N`` and ``rate_N`` over the N calendar days ending on each logged day.

    Each rolling sum is the difference of two cumulative sums, since a sliding frame would re-aggregate N days per row.
    """
    daily = sum_actual_target(activity, ["learner_id", "date"]).withColumn(
        "day", unix_date("date")
    )
    day_window = Window.partitionBy("learner_id").orderBy("day")

    def cumulative_sum(name: str, days_ago: int) -> Column:
        return coalesce_zero(
            F.sum(name).over(
                day_window.rangeBetween(Window.unboundedPreceding, -days_ago)
            )
        )

    measures = ("actual", "target")
    sums = daily.withColumns(
        {f"{name}_to_date": cumulative_sum(name, 0) for name in measures}
    ).withColumns(
        {
            f"{name}_{span}": col(f"{name}_to_date") - cumulative_sum(name, span)
            for span in spans
            for name in measures
        }
    )
    columns = []
    for span in spans:
        actual = f"actual_{span}"
        target = f"target_{span}"
        columns += [
            actual,
            target,
            achievement_rate(actual, target).alias(f"rate_{span}"),
        ]
    return sums.select("learner_id", "date", *columns)


def weekly_comparison(activity: DataFrame) -> DataFrame:
    """Compare weekly (Monday to Sunday) hours per category with those exactly 1 and 52 weeks earlier, if logged."""
    weekly = (
        activity.groupBy(
            "learner_id", "category", week_start("date").alias("week_start")
        )
        .agg(total("actual").alias("actual"))
        .withColumn("day", unix_date("week_start"))
    )
    day_window = Window.partitionBy("learner_id", "category").orderBy("day")
    lag_days = {"previous_actual": 7, "year_ago_actual": 364}
    lag_cols = {
        name: first("actual").over(day_window.rangeBetween(-days, -days))
        for name, days in lag_days.items()
    }
    change_cols = {
        "week_change": col("actual") - col("previous_actual"),
        "year_change": col("actual") - col("year_ago_actual"),
    }
    return weekly.withColumns(lag_cols).withColumns(change_cols).drop("day")


def weakest_subject(
    activity: DataFrame, subjects: Sequence[str] = SUBJECTS
) -> DataFrame:
    """Return the subject furthest below target per learner and month, with its consecutive months as the weakest."""
    core_activity = activity.filter(col("category").isin(*subjects))
    monthly = sum_actual_target(
        core_activity,
        ["learner_id", month_start("date").alias("month_start"), "category"],
    )
    sort_key = struct(
        over_target().alias("over_target"),
        category_rank(order=subjects).alias("rank"),
        "category",
    )
    weakest = (
        monthly.filter(over_target() < 0)
        .repartition("learner_id")
        .groupBy("learner_id", "month_start")
        .agg(F.min(sort_key).alias("weakest"))
        .select("learner_id", "month_start", "weakest.category", "weakest.over_target")
    )

    def month_row_number(*extra_keys: str) -> Column:
        return row_number().over(
            Window.partitionBy("learner_id", "category", *extra_keys).orderBy(
                "month_start"
            )
        )

    streaks = weakest.withColumn("run", month_index("month_start") - month_row_number())
    return streaks.withColumn("months_running", month_row_number("run")).drop("run")


def unusual_study_days(
    activity: DataFrame, min_days: int = 14, threshold: int = 5
) -> DataFrame:
    """Return days more than ``threshold`` median absolute deviations from the learner's median.

    Medians are used because the outliers, such as minutes entered as hours, would distort a mean or standard deviation.
    """
    logged = activity.filter(col("actual").isNotNull())
    daily = logged.groupBy("learner_id", "date").agg(total("actual").alias("actual"))
    eligible_days = _with_median(daily, "actual", "median_actual").filter(
        col("days") >= min_days
    )
    deviation = col("actual") - col("median_actual")
    return (
        _with_median(
            eligible_days.withColumn("distance", F.abs(deviation)), "distance", "spread"
        )
        .filter((col("spread") > 0) & (col("distance") > col("spread") * threshold))
        .select(
            "learner_id",
            "date",
            "actual",
            "median_actual",
            "spread",
            safe_divide(deviation, "spread").alias("score"),
        )
    )


def day_type_achievement(activity: DataFrame, holidays: DataFrame) -> DataFrame:
    """Aggregate achievement across all learners by day type: ``working``, ``weekend`` or named ``holiday``."""
    day_type = (
        when(col("is_weekend"), "weekend")
        .when(col("is_holiday"), "holiday")
        .otherwise("working")
    )
    monthly = sum_actual_target(
        describe_days(activity, holidays),
        [
            "learner_id",
            month_start("date").alias("month"),
            day_type.alias("day_type"),
            "category",
        ],
        bit_count(day_bitmask(dayofmonth("date"))).alias("days"),
    )
    group_cols = [fiscal_year_of("month").alias("fiscal_year"), "day_type", "category"]
    return sum_actual_target(
        monthly, group_cols, F.sum("days").alias("learner_days")
    ).withColumns(
        {
            "achievement_rate": achievement_rate(),
            "hours_per_day": safe_divide("actual", "learner_days"),
        }
    )


def _with_median(daily: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each learner's ``days`` count and median. Uses decimal arithmetic, as the built-in median uses doubles."""
    value_window = Window.partitionBy("learner_id").orderBy(value_col)
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = daily.withColumns(
        {"place": row_number().over(value_window), "days": count("*").over(full_window)}
    )
    middle = when(F.abs(col("place") * 2 - col("days") - 1) <= 1, col(value_col))
    return ranked.withColumn(
        output_col,
        (F.min(middle).over(full_window) + F.max(middle).over(full_window))
        * expr("0.5BD"),
    )
