"""Actual versus target hours, aggregated by week and category.

``keys`` lists the columns that identify a learner or other entity. Without keys, the input is treated as a single log.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, when

from studypace.frames import ColumnOrName
from studypace.functions.measures import (
    achievement_rate,
    coalesce_zero,
    over_target,
    total,
)
from studypace.vocabulary import TOTAL

WEEKLY_GROUP_KEYS = ("learner_id", "week", "category")
MEASURES = ("actual", "target", "achievement_rate", "over_target")


def sum_actual_target(
    df: DataFrame, group_cols: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Compute exact sums of ``actual`` and ``target`` per group, placed after any ``extra_aggs`` columns."""
    return df.groupBy(*group_cols).agg(
        *extra_aggs, total("actual").alias("actual"), total("target").alias("target")
    )


def with_achievement(sums: DataFrame) -> DataFrame:
    """Add ``achievement_rate`` and ``over_target`` to summed hours."""
    return sums.withColumns(
        {"achievement_rate": achievement_rate(), "over_target": over_target()}
    )


def summarise(
    df: DataFrame, group_cols: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Compute all four measures per group. ``df`` may be activity or a finer-grained summary."""
    return with_achievement(sum_actual_target(df, group_cols, *extra_aggs))


def weekly_detail(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return summarise(activity, [*keys, "week", "category"])


def weekly_total(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return tag_total(summarise(activity, [*keys, "week"]))


def period_total(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return summarise(activity, [*keys, "category"])


def all_summaries(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the weekly detail, weekly totals and period totals in one table, labelled by ``grain``.

    The log is scanned and shuffled once, for the detail. The two totals are grouping sets over that much smaller table.
    """
    detail = sum_actual_target(activity, [*keys, "week", "category"])
    is_weekly_total = grouping("category") == 1
    totals = (
        detail.groupingSets(
            [[*keys, "week"], [*keys, "category"]], *keys, "week", "category"
        )
        .agg(
            when(is_weekly_total, "weekly_total")
            .otherwise("period_total")
            .alias("grain"),
            total("actual").alias("actual"),
            total("target").alias("target"),
        )
        .withColumn(
            "category",
            when(col("grain") == "weekly_total", TOTAL).otherwise(col("category")),
        )
    )
    all_grains = detail.withColumn("grain", lit("weekly_detail")).unionByName(totals)
    return with_achievement(all_grains).select(
        *keys, "grain", "week", "category", *MEASURES
    )


def tag_total(summary: DataFrame, label: str = TOTAL) -> DataFrame:
    """Add a constant ``category`` to cross-category totals so they can be unioned with the detail rows."""
    return summary.withColumn("category", lit(label))


def distinct_categories(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return activity.select(*keys, "category").distinct()


def relabel_columns(summary: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Rename summary columns using a label mapping such as ``WEEKLY_LABELS`` or ``PERIOD_LABELS``."""
    return summary.toDF(*(labels.get(name, name) for name in summary.columns))


def sort_by_group_keys(summary: DataFrame) -> DataFrame:
    """Sort a summary by its grouping columns, with strings in code point order and nulls first."""
    return summary.orderBy(*(name for name in summary.columns if name not in MEASURES))


def compare_hours(
    df: DataFrame, group_cols: Sequence[ColumnOrName], is_new: Column
) -> DataFrame:
    """Return the groups whose sums differ between old and new rows, using a single aggregation.

    ``change_kind`` is ``added``, ``removed`` or ``changed``. Sums are null for a side with no rows.
    """
    sums = (
        F.sum(when(condition, coalesce_zero(name))).alias(f"{side}_{name}")
        for side, condition in (("old", ~is_new), ("new", is_new))
        for name in ("actual", "target")
    )
    return (
        df.groupBy(*group_cols)
        .agg(*sums)
        .select("*", change_kind())
        .filter(col("change_kind").isNotNull())
    )


def change_kind() -> Column:
    """Classify the change between a row's ``old_`` and ``new_`` sums, or return null if they are equal."""
    return (
        when(col("old_actual").isNull(), "added")
        .when(col("new_actual").isNull(), "removed")
        .when(
            (col("old_actual") != col("new_actual"))
            | (col("old_target") != col("new_target")),
            "changed",
        )
    ).alias("change_kind")


def counted_detail(amounts: DataFrame) -> DataFrame:
    """Sum ``entries``, ``actual`` and ``target`` into weekly detail, with types stable across incremental updates."""
    sums = sum_actual_target(
        amounts, WEEKLY_GROUP_KEYS, total("entries").alias("entries")
    )
    return with_achievement(
        sums.withColumns(
            {name: col(name).cast("decimal(28,4)") for name in MEASURES[:2]}
        )
    )
