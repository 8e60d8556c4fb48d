"""Date range joins, binned by month to avoid comparing each of a learner's ranges with each of their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    last_day,
    least,
    sequence,
)

from studypace.frames import join_null_safe
from studypace.functions.dates import month_start

SEGMENT_COLUMNS = ("month", "piece_first", "piece_last")


def split_by_month(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each range into one segment per calendar month. Intended for short ranges, such as within a year."""
    months = sequence(
        month_start(start_col), month_start(end_col), expr("interval 1 month")
    )
    return _clip_to_month(
        ranges.withColumn("month", explode(months)), start_col, end_col
    )


def split_by_active_months(
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    dated_rows: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Split each range into monthly segments, only for months in which ``dated_rows`` has a row with the same keys.

    The cost is bounded by the data, even if a range is open-ended (null ``end_col``) or has a mistyped far-future end.
    """
    active_months = dated_rows.select(
        *keys, month_start("date").alias("month")
    ).distinct()
    overlaps = (col("month") >= month_start(start_col)) & (
        col(end_col).isNull() | (col("month") <= col(end_col))
    )
    return _clip_to_month(
        join_null_safe(ranges, active_months, keys, condition=overlaps),
        start_col,
        end_col,
    )


def join_segments(
    dated_rows: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | bool = True,
) -> DataFrame:
    """Join rows to the segments containing their date. The month in the join key reduces skew from heavy accounts."""
    join_condition = (
        col("date").between(col("piece_first"), col("piece_last")) & condition
    )
    return join_null_safe(
        dated_rows.withColumn("month", month_start("date")),
        segments,
        [*keys, "month"],
        how,
        join_condition,
    )


def _clip_to_month(segments: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return segments.withColumns(
        {
            "piece_first": greatest(start_col, "month"),
            "piece_last": least(end_col, last_day("month")),
        }
    )
