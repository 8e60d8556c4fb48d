"""Column expressions for parsing dates and deriving weeks, months and fiscal years."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    bit_or,
    call_function,
    coalesce,
    concat,
    date_sub,
    dayofyear,
    elt,
    greatest,
    lit,
    lpad,
    make_date,
    month,
    raise_error,
    replace,
    substring,
    trunc,
    weekday,
    when,
)

from studypace.frames import ColumnOrName, as_column
from studypace.periods import FISCAL_START_MONTH, Period
from studypace.vocabulary import WEEKDAY_NAMES

WEEKEND_DAYS = (6, 7)


def _parse_date(text: Column, separator: str, strict: bool) -> Column:
    # A cast rejects nonexistent dates but accepts padding and trailing text, so validate the format first.
    pattern = rf"\A(?!0000)[0-9]{{4}}{separator}[0-9]{{1,2}}{separator}[0-9]{{1,2}}\z"
    parsed = when(
        text.rlike(pattern), replace(text, lit(separator), lit("-")).try_cast("date")
    )
    if not strict:
        return parsed
    return when(
        text.isNotNull(),
        coalesce(parsed, raise_error(concat(lit("Unreadable date: "), text))),
    )


def parse_iso_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a ``YYYY-MM-DD`` date, zero padding optional. Invalid text returns null, or raises if ``strict``."""
    return _parse_date(as_column(text), "-", strict)


def parse_slashed_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Like :func:`parse_iso_date`, for ``YYYY/MM/DD``."""
    return _parse_date(as_column(text), "/", strict)


def parse_log_date(text: ColumnOrName, strict: bool = False) -> Column:
    """The day of a log entry such as ``2024/07/09 (火)``: the date takes ten characters and the rest is a remark."""
    return parse_slashed_date(substring(text, 1, 10), strict)


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000, where an open-ended range may start."""
    return lit(day.isoformat()).cast("date")


def is_in_period(date_or_timestamp: ColumnOrName, period: Period) -> Column:
    """Return whether a date or timestamp falls within the period, inclusive."""
    return (
        as_column(date_or_timestamp)
        .cast("date")
        .between(date_literal(period.first), date_literal(period.last))
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds. A cast would apply the session time zone's DST offset."""
    since_epoch = as_column(timestamp) - lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday number: 1 for Monday through 7 for Sunday."""
    return weekday(day) + 1


def weekday_name(day: ColumnOrName, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Look up the weekday name in ``names``, which starts with Monday."""
    return elt(iso_weekday(day), *map(lit, names))


def is_weekend(
    day: ColumnOrName, weekend_days: Sequence[int] | Column = WEEKEND_DAYS
) -> Column:
    """Return whether the date's ISO weekday is in ``weekend_days``, a sequence or an array column without nulls."""
    if isinstance(weekend_days, Column):
        return array_contains(weekend_days, iso_weekday(day))
    return iso_weekday(day).isin(list(weekend_days))


def week_label(day: ColumnOrName) -> Column:
    """Format the two-digit year and week number as a label like ``24年05週``.

    Weeks start on Monday, and days before the year's first Monday are in week 00. Unlike an ISO week, a week that
    spans New Year is split between two labels.
    """
    week_number = ((dayofyear(day) + 6 - weekday(day)) / 7).cast("int")
    year, week = (
        lpad(part.cast("string"), 2, "0") for part in (F.year(day) % 100, week_number)
    )
    return concat(year, lit("年"), week, lit("週"))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, weekday(day))


def labelled_week_start(day: ColumnOrName) -> Column:
    """Return the start of the :func:`week_label` week. Unlike the label, it sorts chronologically across centuries."""
    return greatest(week_start(day), trunc(day, "year"))


def month_start(date_or_timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(date_or_timestamp).cast("date"), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index in which consecutive calendar months differ by one."""
    return F.year(day) * 12 + month(day)


def fiscal_year_of(
    day: ColumnOrName, start_month: int | Column = FISCAL_START_MONTH
) -> Column:
    """Return the calendar year in which the date's fiscal year starts."""
    return F.year(day) - (month(day) < start_month).cast("int")


def fiscal_year_bounds(
    year: ColumnOrName, start_month: int | Column = FISCAL_START_MONTH
) -> tuple[Column, Column]:
    """Return the first and last day of a fiscal year."""
    first_day = make_date(year, lit(start_month), lit(1))
    return first_day, date_sub(add_months(first_day, 12), 1)


def day_bitmask(day_number: Column) -> Column:
    """Aggregate integers from 0 to 63, such as days of the month, into a 64-bit bitmask.

    Distinct days can then be counted or listed by shuffling one row per month instead of one per day.
    """
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), day_number))
