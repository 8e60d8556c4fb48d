"""Date spines and business calendars with weekend and holiday flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_add, explode, lit, sequence, when

from studypace.frames import ColumnOrName, as_column
from studypace.functions.dates import (
    WEEKEND_DAYS,
    fiscal_year_bounds,
    is_weekend,
    iso_weekday,
    weekday_name,
)
from studypace.operators.activity import with_week
from studypace.operators.holidays import holiday_dimension
from studypace.periods import Period
from studypace.sources.holiday_feed import filter_successful_responses
from studypace.vocabulary import WEEKEND

WeekendDays = Sequence[int] | Column


def date_spine(ranges: DataFrame, start: ColumnOrName, end: ColumnOrName) -> DataFrame:
    """Explode each row into one per ``date`` from ``start`` through ``end``. Reversed or null bounds yield no rows."""
    start, end = as_column(start), as_column(end)
    return ranges.withColumn("date", explode(when(start <= end, sequence(start, end))))


def join_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``holiday_name``. The lookup has at most one row per calendar day, so it is broadcast."""
    return days.join(broadcast(holidays.select("date", "holiday_name")), "date", "left")


def flag_weekend(
    days: DataFrame, weekend_days: WeekendDays = WEEKEND_DAYS
) -> DataFrame:
    return days.withColumn("is_weekend", is_weekend("date", weekend_days))


def flag_holiday(days: DataFrame) -> DataFrame:
    """Add ``is_holiday``: true on a weekend or a named holiday."""
    return days.withColumn(
        "is_holiday", col("is_weekend") | col("holiday_name").isNotNull()
    )


def label_holiday(days: DataFrame, weekend_label: str = WEEKEND) -> DataFrame:
    """Set ``holiday_name`` to ``weekend_label`` on weekends, overwriting any existing holiday name."""
    return days.withColumn(
        "holiday_name",
        when(col("is_weekend"), weekend_label).otherwise(col("holiday_name")),
    )


def describe_days(
    days: DataFrame, holidays: DataFrame, weekend_days: WeekendDays = WEEKEND_DAYS
) -> DataFrame:
    """Add ``weekday``, ``weekday_name``, ``is_weekend``, ``holiday_name`` and ``is_holiday`` to rows with a date."""
    enriched = days.withColumns(
        {"weekday": iso_weekday("date"), "weekday_name": weekday_name("date")}
    )
    return label_holiday(
        flag_holiday(join_holidays(flag_weekend(enriched, weekend_days), holidays))
    )


def business_days(
    period: Period, holidays: DataFrame, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> DataFrame:
    """Return one row per day of the period, with weekday, weekend and holiday attributes."""
    offsets = holidays.sparkSession.range(0, period.days, numPartitions=1)
    days = offsets.select(
        date_add(lit(period.first), col("id").cast("int")).alias("date")
    )
    return describe_days(days, holidays, weekend_days)


def business_calendar(responses: DataFrame) -> DataFrame:
    """Build a date dimension for the fiscal years between the holiday feed's first and last successful years."""
    min_year = F.min("source_year")
    max_year = F.max("source_year")
    years = filter_successful_responses(responses).agg(
        when(min_year < max_year, sequence(min_year, max_year - 1)).alias("years")
    )
    days = date_spine(
        years.select(explode("years").alias("fiscal_year")),
        *fiscal_year_bounds("fiscal_year")
    )
    return describe_days(with_week(days), holiday_dimension(responses))
