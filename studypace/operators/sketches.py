"""Approximate distinct learner counts and study-hour quantiles using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    dayofmonth,
    explode,
    getbit,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    lit,
    percentile_approx,
    sequence,
    when,
)

from studypace.frames import spread
from studypace.functions.dates import day_bitmask, month_start
from studypace.functions.measures import total
from studypace.operators.business_days import date_spine
from studypace.operators.schools import with_learner_columns
from studypace.vocabulary import TOTAL

# 2**13 HyperLogLog registers give a standard error of about 1.2%, and small sets are counted almost exactly.
SKETCH_BITS = 13


def approx_active_learners(activity: DataFrame) -> DataFrame:
    """Estimate active learners per week and category, per week and per category.

    Totals are computed by merging the detail-level sketches.
    """
    detail = (
        activity.filter(col("actual") > 0)
        .groupBy("week", "category")
        .agg(
            count("*").alias("log_rows"),
            hll_sketch_agg("learner_id", SKETCH_BITS).alias("sketch"),
        )
    )
    grain = (
        when(grouping("category") == 1, "weekly_total")
        .when(grouping("week") == 1, "period_total")
        .otherwise("weekly_detail")
    )
    all_grains = detail.groupingSets(
        [["week", "category"], ["week"], ["category"]], "week", "category"
    ).agg(
        grain.alias("grain"),
        F.sum("log_rows").alias("log_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_learners"),
    )
    category = when(col("grain") == "weekly_total", TOTAL).otherwise(col("category"))
    return all_grains.select(
        "grain", "week", category.alias("category"), "log_rows", "active_learners"
    )


def daily_school_sketches(activity: DataFrame, learners: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of active learners per school and day. Each sketch is a few kilobytes."""
    monthly_bitmasks = (
        activity.filter(col("actual") > 0)
        .groupBy("learner_id", month_start("date").alias("month"))
        .agg(day_bitmask(dayofmonth("date")).alias("studied"))
    )
    with_school = spread(
        with_learner_columns(monthly_bitmasks, learners, "school_id"), "learner_id"
    )
    return (
        date_spine(with_school, "month", last_day("month"))
        .filter(getbit("studied", dayofmonth("date")) == 1)
        .groupBy("school_id", "date")
        .agg(hll_sketch_agg("learner_id", SKETCH_BITS).alias("sketch"))
    )


def rolling_active_learners(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate ``active_N``, a school's distinct learners in the N-day window ending on each day with a sketch."""
    by_month = spread(sketches, "school_id", month_start("date"))
    by_day = by_month.select(
        "*", explode(sequence(lit(0), lit(max(window_sizes) - 1))).alias("age")
    )
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        ).alias(f"active_{days}")
        for days in window_sizes
    )
    return (
        by_day.groupBy("school_id", date_add("date", "age").alias("date"))
        .agg(F.min("age").alias("newest"), *estimates)
        .filter(col("newest") == 0)
        .drop("newest")
    )


def approx_hours_quantiles(
    activity: DataFrame,
    learners: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate percentiles ``pN`` of learners' daily hours in a category, per grade and category."""
    daily = (
        activity.filter(col("actual").isNotNull())
        .groupBy("learner_id", "date", "category")
        .agg(total("actual").cast("double").alias("hours"))
    )
    quantiles = percentile_approx(
        "hours", [percentile / 100 for percentile in percentiles]
    )
    return (
        with_learner_columns(daily, learners, "grade")
        .groupBy("grade", "category")
        .agg(
            count("*").alias("learner_days"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
