"""Chart data series, with one row per bar or bar segment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, posexplode, when

from studypace.functions.labels import (
    category_rank,
    chart_caption,
    period_label,
    format_signed_hours,
)
from studypace.operators.summaries import period_total, weekly_detail, weekly_total
from studypace.periods import Period
from studypace.vocabulary import (
    ACTUAL,
    HOURS_UNIT,
    PERIOD_TOTAL_TITLE,
    SUBJECTS,
    TARGET,
    WEEKLY_LABELS,
    WEEKLY_STACKED_TITLE,
    WEEKLY_TOTAL_TITLE,
)

_ACTUAL_AND_TARGET = {"actual": ACTUAL, "target": TARGET}


def measure_series(
    summary: DataFrame, measures: Mapping[str, str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` to long format, with ``id_cols``, the measure's label as ``kind``, and ``hours``."""
    return summary.unpivot(
        list(id_cols),
        [col(name).alias(label) for name, label in measures.items()],
        "kind",
        "hours",
    )


def weekly_periods(weeks: DataFrame) -> DataFrame:
    """Explode each week into actual (``side`` 0) and target (``side`` 1) rows, with ``kind`` and ``period`` labels."""
    exploded = weeks.select(
        "*", posexplode(lit([ACTUAL, TARGET])).alias("side", "kind")
    )
    return exploded.withColumn("period", period_label("week", "kind"))


def weekly_stacked_series(
    activity: DataFrame, period: Period, keys: Sequence[str] = ()
) -> DataFrame:
    """Build chart data with an actual and a target bar per week, each stacked by category."""
    id_cols = [*keys, "week", "category", "achievement_rate"]
    return measure_series(
        weekly_detail(activity, keys), _ACTUAL_AND_TARGET, id_cols
    ).select(
        *keys,
        period_label("week", "kind").alias("period"),
        *("category", "week", "kind", "hours", "achievement_rate"),
        chart_caption(period, WEEKLY_STACKED_TITLE).alias("caption"),
    )


def weekly_total_series(
    activity: DataFrame,
    period: Period,
    keys: Sequence[str] = (),
    labels: Mapping[str, str] = WEEKLY_LABELS,
) -> DataFrame:
    """Build grouped bar chart data of weekly actual and target hours, summed over all categories."""
    measures = {name: labels[name] for name in ("actual", "target")}
    return measure_series(
        weekly_total(activity, keys), measures, [*keys, "week", "achievement_rate"]
    ).select(
        *keys,
        "week",
        "kind",
        "hours",
        "achievement_rate",
        chart_caption(period, WEEKLY_TOTAL_TITLE).alias("caption"),
    )


def period_total_series(
    activity: DataFrame,
    period: Period,
    keys: Sequence[str] = (),
    order: Sequence[str] = SUBJECTS,
) -> DataFrame:
    """Build actual and target bars per category. The actual bar is labelled with its signed difference from target."""
    return measure_series(
        period_total(activity, keys),
        _ACTUAL_AND_TARGET,
        [*keys, "category", "over_target"],
    ).select(
        *keys,
        "category",
        "kind",
        category_rank(order=order).alias("category_rank"),
        "hours",
        "over_target",
        when(
            col("kind") == ACTUAL, format_signed_hours("over_target", HOURS_UNIT)
        ).alias("label"),
        chart_caption(period, PERIOD_TOTAL_TITLE).alias("caption"),
    )


def order_categories(
    df: DataFrame, order: Sequence[str] = SUBJECTS, keys: Sequence[str] = ()
) -> DataFrame:
    """Sort for display: the categories in ``order`` first, then the others by code point, with nulls last."""
    return df.orderBy(
        *keys, category_rank(order=order).asc_nulls_last(), asc_nulls_last("category")
    )
