"""Build the holiday dimension from feed responses that may overlap or supersede each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from studypace.frames import with_column_evaluated_once
from studypace.functions.dates import fiscal_year_of
from studypace.sources.holiday_feed import (
    body_status,
    parse_holiday_entries,
    filter_successful_responses,
)

USABLE_STATUSES = ("ok", "empty")


def select_yearly_responses(responses: DataFrame, earliest: bool = False) -> DataFrame:
    """Return the latest successful response per calendar year, or the ``earliest`` for the original announcement."""
    agg_func = min_by if earliest else max_by
    return (
        filter_successful_responses(responses)
        .groupBy("source_year")
        .agg(
            *(
                agg_func(name, "fetch_id").alias(name)
                for name in ("fetch_id", "status_code", "json_text")
            )
        )
    )


def union_holiday_years(entries: DataFrame) -> DataFrame:
    """Add each entry's ``fiscal_year``, keeping only entries from that calendar year's response or the next year's."""
    with_fiscal_year = with_column_evaluated_once(
        entries, "fiscal_year", fiscal_year_of("date")
    )
    return with_fiscal_year.filter((col("source_year") - col("fiscal_year")).isin(0, 1))


def dedupe_holidays(entries: DataFrame) -> DataFrame:
    """Deduplicate by date, keeping the last name (possibly null) by ``source_year`` and position in the response."""
    latest_name = max_by("holiday_name", struct("source_year", "entry_no"))
    return entries.groupBy("date", "fiscal_year").agg(latest_name.alias("holiday_name"))


def holiday_dimension(responses: DataFrame, earliest: bool = False) -> DataFrame:
    """Return one row per named holiday, with ``date``, ``fiscal_year`` and ``holiday_name``."""
    entries = union_holiday_years(
        parse_holiday_entries(select_yearly_responses(responses, earliest))
    )
    return dedupe_holidays(entries).filter(col("holiday_name").isNotNull())


def year_statuses(responses: DataFrame) -> DataFrame:
    """Return the latest successful ``fetch_id`` and its response body ``status`` for each requested ``source_year``."""
    latest = select_yearly_responses(responses).select(
        "source_year", "fetch_id", body_status().alias("status")
    )
    return (
        responses.select("source_year")
        .distinct()
        .join(latest, "source_year", "left")
        .fillna({"status": "failed"})
    )


def holiday_coverage(responses: DataFrame, first_starts: DataFrame) -> DataFrame:
    """For each fiscal year in the feed's range, report the status of its two calendar years and a ``can_plan`` flag.

    ``first_starts`` holds each learner's earliest ``first_start`` and is used to count ``planned_learners``.
    """
    min_year, max_year = responses.agg(
        F.min("source_year"), F.max("source_year")
    ).first()
    min_year, max_year = (0, -1) if min_year is None else (min_year, max_year)
    year = col("fiscal_year")
    fiscal_years = responses.sparkSession.range(min_year, max_year + 1).select(
        col("id").cast("int").alias("fiscal_year")
    )
    source_years = fiscal_years.withColumn(
        "source_year", explode(array(year, year + 1))
    )
    holidays_by_year = holiday_dimension(responses).groupBy(
        "fiscal_year", F.year("date").alias("source_year")
    )

    first_planned_year = greatest(
        fiscal_year_of(date_sub("first_start", 1)) + 1, lit(min_year)
    )
    cohort_sizes = (
        first_starts.groupBy(first_planned_year.alias("fiscal_year"))
        .count()
        .filter(year <= max_year)
    )
    cohorts_by_year = cohort_sizes.select(
        explode(sequence(year, lit(max_year))).alias("fiscal_year"), "count"
    ).groupBy(year)
    can_plan = (
        bool_and(col("status").isin(*USABLE_STATUSES))
        .over(Window.partitionBy(year))
        .alias("can_plan")
    )
    return (
        source_years.join(year_statuses(responses), "source_year", "left")
        .join(
            holidays_by_year.agg(count("*").alias("holidays")),
            ["fiscal_year", "source_year"],
            "left",
        )
        .join(
            cohorts_by_year.agg(F.sum("count").alias("planned_learners")),
            "fiscal_year",
            "left",
        )
        .fillna({"status": "not_requested", "holidays": 0, "planned_learners": 0})
        .select(
            "fiscal_year",
            "source_year",
            "fetch_id",
            "status",
            can_plan,
            "holidays",
            "planned_learners",
        )
    )
