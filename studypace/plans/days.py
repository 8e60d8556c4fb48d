"""Calendar queries: date parsing, weeks, weekends and holidays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, to_date

from studypace.frames import spread
from studypace.functions import dates, labels
from studypace.operators import business_days, holidays
from studypace.operators.activity import with_log_date
from studypace.operators.requests import valid_requests
from studypace.plans import inputs
from studypace.plans.inputs import query
from studypace.sources.holiday_feed import parse_holiday_entries, read_holiday_responses
from studypace.sources.tables import load_table, table_path


@query
def scan_holiday_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful holiday responses into one row per entry, with its position in the response."""
    return parse_holiday_entries(
        read_holiday_responses(spark, table_path(data_dir, "holiday_payloads"))
    )


@query
def union_holiday_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each fiscal year's entries from the latest responses for its two calendar years, keeping duplicates."""
    latest_responses = holidays.select_yearly_responses(
        load_table(spark, data_dir, "holiday_payloads")
    )
    entries = holidays.union_holiday_years(parse_holiday_entries(latest_responses))
    return entries.select(
        "fiscal_year", "source_year", "entry_no", "date", "holiday_name"
    )


@query
def dedupe_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last entry for each date, including entries whose null name cancels the holiday."""
    return holidays.dedupe_holidays(union_holiday_years(spark, data_dir))


@query
def holiday_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday dimension shared by all plans, with one name per date."""
    return inputs.holidays(spark, data_dir)


@query
def business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shared date dimension for all fiscal years covered by the holiday feed."""
    return business_days.business_calendar(
        load_table(spark, data_dir, "holiday_payloads")
    ).select(
        "date",
        "fiscal_year",
        "week",
        "weekday",
        "weekday_name",
        "is_weekend",
        "holiday_name",
        "is_holiday",
    )


@query
def parse_log_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's raw date string and parsed date (null if invalid)."""
    return with_log_date(load_table(spark, data_dir, "study_log")).select(
        "entry_id", "date_text", "date"
    )


@query
def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule change's raw start date string and parsed date (null if invalid)."""
    changes = load_table(spark, data_dir, "schedule_changes")
    return changes.select(
        "change_id",
        "apply_start_dt",
        dates.parse_iso_date("apply_start_dt").alias("date"),
    )


@query
def week_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting week's label and start date for each dated log row."""
    first_day = dates.labelled_week_start("date").alias("week_first_day")
    return inputs.activity(spark, data_dir).select(
        "entry_id", "date", "week", first_day
    )


@query
def iso_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO weekday number (Monday = 1) for each dated log row."""
    return _load_entry_dates(spark, data_dir).withColumn(
        "weekday", dates.iso_weekday("date")
    )


@query
def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English weekday name for each dated log row."""
    return _load_entry_dates(spark, data_dir).withColumn(
        "weekday_name", dates.weekday_name("date")
    )


@query
def fiscal_year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fiscal year in which each learner joined, with its start and end dates."""
    learners = load_table(spark, data_dir, "learners")
    learner_years = learners.select(
        "learner_id", dates.fiscal_year_of("joined_on").alias("fiscal_year")
    )
    first_day, last_day = dates.fiscal_year_bounds("fiscal_year")
    return learner_years.withColumns({"first_day": first_day, "last_day": last_day})


@query
def flag_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dated log rows that fall on a Saturday or Sunday."""
    return business_days.flag_weekend(_load_entry_dates(spark, data_dir))


@query
def join_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the holiday name, if any, for each dated log row."""
    joined = business_days.join_holidays(
        _load_entry_dates(spark, data_dir), inputs.holidays(spark, data_dir)
    )
    return joined.select("entry_id", "date", "holiday_name")


@query
def flag_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dated log rows that fall on a weekend or a named holiday."""
    return business_days.flag_holiday(
        business_days.flag_weekend(join_holidays(spark, data_dir))
    )


@query
def label_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar's holiday label to each dated log row. The weekend label takes precedence."""
    return business_days.label_holiday(
        business_days.flag_weekend(join_holidays(spark, data_dir))
    )


@query
def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid report request's date range to one row per day, capped at the request date."""
    requests = spread(
        valid_requests(load_table(spark, data_dir, "report_requests")), "request_id"
    )
    days = business_days.date_spine(
        requests, "first", least("last", to_date("requested_at"))
    )
    return days.select("request_id", "date")


@query
def date_caption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid report request's date range as a chart caption."""
    requests = valid_requests(load_table(spark, data_dir, "report_requests"))
    return requests.select(
        "request_id", labels.format_date_range("first", "last").alias("caption")
    )


def _load_entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.activity(spark, data_dir).select("entry_id", "date")
