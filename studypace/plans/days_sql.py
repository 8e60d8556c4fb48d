"""DuckDB SQL equivalents of the calendar queries."""

from studypace.plans.inputs_sql import (
    ACTIVITY,
    FISCAL_YEAR,
    HOLIDAY_ENTRIES,
    HOLIDAYS,
    LOG_DATE,
    MONDAY,
    REQUESTS,
    START_DATE,
    WEEK,
    caption,
    explode_dates,
    fiscal_holiday_entries,
    last_holiday_names,
)

SCAN_HOLIDAY_JSON = f"SELECT * FROM {HOLIDAY_ENTRIES}"

UNION_HOLIDAY_YEARS = f"SELECT * FROM {fiscal_holiday_entries()}"

DEDUPE_HOLIDAYS = f"SELECT * FROM {last_holiday_names()}"

HOLIDAY_DIMENSION = f"SELECT * FROM {HOLIDAYS}"

BUSINESS_CALENDAR = f"""
    SELECT date, {FISCAL_YEAR} AS fiscal_year, {WEEK} AS week, isodow(date)::INT AS weekday,
           dayname(date) AS weekday_name, isodow(date) > 5 AS is_weekend,
           if(is_weekend, '週末', h.holiday_name) AS holiday_name, is_weekend OR h.holiday_name NOTNULL AS is_holiday
    FROM (SELECT {explode_dates("make_date(min(source_year), 4, 1)", "make_date(max(source_year), 3, 31)")}
          FROM holiday_payloads WHERE status_code = 200)
    LEFT JOIN {HOLIDAYS} h USING (date)"""

PARSE_LOG_DATE = f"SELECT entry_id, date_text, {LOG_DATE} AS date FROM study_log"

PARSE_ISO_DATE = (
    f"SELECT change_id, apply_start_dt, {START_DATE} AS date FROM schedule_changes"
)

WEEK_LABEL = f"""
    SELECT entry_id, date, week, greatest({MONDAY}, make_date(year(date), 1, 1)) AS week_first_day FROM {ACTIVITY}"""

ISO_WEEKDAY = f"SELECT entry_id, date, isodow(date)::INT AS weekday FROM {ACTIVITY}"

WEEKDAY_NAME = f"SELECT entry_id, date, dayname(date) AS weekday_name FROM {ACTIVITY}"

FISCAL_YEAR_BOUNDS = f"""
    SELECT learner_id, {FISCAL_YEAR} AS fiscal_year, make_date(fiscal_year, 4, 1) AS first_day,
           make_date(fiscal_year + 1, 3, 31) AS last_day
    FROM (SELECT learner_id, joined_on AS date FROM learners)"""

FLAG_WEEKEND = f"SELECT entry_id, date, isodow(date) > 5 AS is_weekend FROM {ACTIVITY}"

JOIN_HOLIDAYS = f"SELECT entry_id, date, holiday_name FROM {ACTIVITY} LEFT JOIN {HOLIDAYS} USING (date)"

FLAG_HOLIDAY = f"""
    SELECT *, isodow(date) > 5 AS is_weekend, is_weekend OR holiday_name NOTNULL AS is_holiday FROM ({JOIN_HOLIDAYS})"""

LABEL_HOLIDAY = f"""
    SELECT entry_id, date, if(isodow(date) > 5, '週末', holiday_name) AS holiday_name, isodow(date) > 5 AS is_weekend
    FROM ({JOIN_HOLIDAYS})"""

DATE_SPINE = f"SELECT request_id, {explode_dates('first_day', 'least(last_day, requested_at::DATE)')} FROM {REQUESTS}"

DATE_CAPTION = (
    f"SELECT request_id, {caption('first_day', 'last_day')} AS caption FROM {REQUESTS}"
)
