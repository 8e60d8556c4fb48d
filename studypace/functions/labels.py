"""Labels and text formatting for reports and exported files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    date_format,
    lit,
    nullif,
    rtrim,
    when,
)

from studypace.frames import ColumnOrName, as_column
from studypace.functions.dates import date_literal, weekday_name
from studypace.periods import Period
from studypace.vocabulary import SUBJECTS, WEEKDAY_ABBREVIATIONS


def period_label(week: ColumnOrName, kind: ColumnOrName) -> Column:
    """Build the label for one bar of a weekly chart, like ``24年14週 実績``."""
    return concat_ws(" ", week, kind)


def format_signed_hours(hours: ColumnOrName, unit: str = "") -> Column:
    """Format hours to one decimal place with the sign of the unrounded value: ``+0.3``, ``0.0``, ``-0.0``."""
    hours = as_column(hours)
    sign = when(hours > 0, "+").when(hours < 0, "-").otherwise("")
    return concat(sign, F.abs(hours).cast("decimal(38,1)").cast("string"), lit(unit))


def format_hours(hours: ColumnOrName) -> Column:
    """Format hours without trailing zeros or scientific notation: ``2``, ``0.75``, ``120``."""
    decimal_str = as_column(hours).cast("decimal(38,4)").cast("string")
    return rtrim(rtrim(decimal_str, lit("0")), lit("."))


def format_log_date(day: ColumnOrName) -> Column:
    """A day as a study log writes it, like ``2024/07/09 (火)``."""
    return concat(
        date_format(day, "yyyy/MM/dd"),
        lit(" ("),
        weekday_name(day, WEEKDAY_ABBREVIATIONS),
        lit(")"),
    )


def format_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format a date range, like ``24/04/01(Mon) ~ 24/04/07(Sun)``."""
    return concat(
        date_format(start, "yy/MM/dd(EEE)"),
        lit(" ~ "),
        date_format(end, "yy/MM/dd(EEE)"),
    )


def chart_caption(period: Period, title: str) -> Column:
    """Build a chart caption: the date range followed by the title."""
    return concat_ws(
        " ",
        format_date_range(date_literal(period.first), date_literal(period.last)),
        lit(title),
    )


def category_rank(
    category: ColumnOrName = "category", order: Sequence[str] | Column = SUBJECTS
) -> Column:
    """Return the 1-based position of the category's first occurrence in ``order``, or null if blank or not listed."""
    order_array = (
        order if isinstance(order, Column) else lit(list(order)).cast("array<string>")
    )
    return nullif(array_position(order_array, as_column(category)), lit(0)).cast("int")
