"""DuckDB SQL for the shared query inputs. It favours clarity over speed and shares no logic with the Spark code."""

YEAR_START = "DATE '2024-04-01'"
YEAR_END = "DATE '2025-03-31'"
IN_YEAR = f"date BETWEEN {YEAR_START} AND {YEAR_END}"
SUBJECTS = "['国語', '数学', '英語', '理科', '社会']"
WEEK = "strftime(date, '%y年%W週')"
MONDAY = "date_trunc('week', date)::DATE"
MONTH = "date_trunc('month', date)::DATE"
FISCAL_YEAR = "(year(date) - (month(date) < 4)::INT)::INT"
SUMS = "coalesce(sum(actual), 0) AS actual, coalesce(sum(target), 0) AS target"


def typed_date(text: str, separator: str) -> str:
    pattern = f"[0-9]{{4}}{separator}[0-9]{{1,2}}{separator}[0-9]{{1,2}}"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000') "
        f"THEN try_cast(replace({text}, '{separator}', '-') AS DATE) END"
    )


def rate(actual: str = "actual", target: str = "target") -> str:
    """Build the achievement percentage expression, scaling hours by 10,000 to integers so that rounding is exact."""
    numerator, denominator = (
        f"abs(({hours}) * 10000)::HUGEINT" for hours in (actual, target)
    )
    return f"(sign({actual}) * sign({target}) * ((2000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)))::DOUBLE / 10"


def cast_doubles(*columns: str) -> str:
    return ", ".join(f"{column}::DOUBLE AS {column}" for column in columns)


def explode_dates(start_date: str, end_date: str) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE AS date"


def caption(start_date: str, end_date: str) -> str:
    return f"strftime({start_date}, '%y/%m/%d(%a)') || ' ~ ' || strftime({end_date}, '%y/%m/%d(%a)')"


HOURS = cast_doubles("actual", "target")
HOURS_WITH_RATE = f"{HOURS}, {rate()} AS achievement_rate"
MEASURES = f"{HOURS_WITH_RATE}, (actual - target)::DOUBLE AS over_target"

LOG_DATE = typed_date("date_text[:10]", "/")
START_DATE = typed_date("apply_start_dt", "-")

ACTIVITY = f"(SELECT *, {WEEK} AS week FROM (SELECT *, {LOG_DATE} AS date FROM study_log) WHERE date IS NOT NULL)"
YEAR_ACTIVITY = f"(FROM {ACTIVITY} WHERE {IN_YEAR})"
ENTRIES = f"(SELECT DISTINCT * FROM {ACTIVITY})"

REQUESTS = f"""(
    FROM (SELECT *, {typed_date("start_date", "/")} AS first_day, {typed_date("end_date", "/")} AS last_day
          FROM report_requests)
    WHERE first_day <= last_day)"""

HOLIDAY_ENTRIES = f"""(
    SELECT fetch_id, entry_no, source_year, {typed_date("(entry ->> 'date')", "-")} AS date,
           entry ->> 'name' AS holiday_name
    FROM (SELECT fetch_id, source_year, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS entry_no
          FROM (SELECT *, CASE WHEN json_valid(json_text) THEN json_extract(json_text, '$.holidays[*]') END AS entries
                FROM holiday_payloads WHERE status_code = 200)))"""


def fiscal_holiday_entries(agg_func: str = "max", seen: str = "true") -> str:
    return f"""(
        SELECT {FISCAL_YEAR} AS fiscal_year, source_year, entry_no, date, holiday_name
        FROM {HOLIDAY_ENTRIES}
        WHERE source_year - fiscal_year IN (0, 1) AND fetch_id IN (
            SELECT {agg_func}(fetch_id) FROM holiday_payloads WHERE status_code = 200 AND {seen} GROUP BY source_year))"""


def last_holiday_names(agg_func: str = "max", seen: str = "true") -> str:
    return f"""(
        SELECT date, fiscal_year, holiday_name FROM {fiscal_holiday_entries(agg_func, seen)}
        QUALIFY row_number() OVER (PARTITION BY date ORDER BY source_year DESC, entry_no DESC) = 1)"""


def valid_changes(table: str) -> str:
    parsed_changes = (
        f"SELECT DISTINCT * REPLACE ({START_DATE} AS apply_start_dt) FROM {table}"
    )
    return f"(FROM ({parsed_changes}) WHERE apply_start_dt NOTNULL)"


HOLIDAYS = f"(FROM {last_holiday_names()} WHERE holiday_name IS NOT NULL)"
CHANGES = valid_changes("schedule_changes")

# Aggregate expressions that take the latest non-null hours among changes from the anchor through a given date.
FORWARD_FILLED_HOURS = """
    last(weekday_time ORDER BY apply_start_dt, change_id) FILTER (weekday_time IS NOT NULL) AS weekday_time,
    last(holiday_time ORDER BY apply_start_dt, change_id) FILTER (holiday_time IS NOT NULL) AS holiday_time"""


def changes_from_anchor(
    changes: str, keys: str = "learner_id", year_start: str = YEAR_START
) -> str:
    return f"""(
        FROM {changes}
        QUALIFY apply_start_dt >= max(apply_start_dt) FILTER (apply_start_dt <= {year_start})
            OVER (PARTITION BY {keys}))"""


def planned_days(
    changes: str = CHANGES, keys: str = "learner_id", holidays: str = HOLIDAYS
) -> str:
    return f"""(
        SELECT {keys}, date, dayname(date) AS weekday_name, isodow(date) > 5 OR h.holiday_name NOTNULL AS is_holiday,
               if(isodow(date) > 5, '週末', h.holiday_name) AS holiday_name, weekday_time, holiday_time,
               if(is_holiday, holiday_time, weekday_time) AS hours
        FROM (SELECT {keys}, date, {FORWARD_FILLED_HOURS}
              FROM (SELECT *, {explode_dates(f"greatest(apply_start_dt, {YEAR_START})", YEAR_END)}
                    FROM {changes_from_anchor(changes, keys)})
              GROUP BY ALL)
        LEFT JOIN {holidays} h USING (date))"""


PLAN = planned_days()
SUBJECT_PLAN = planned_days(valid_changes("subject_schedules"), "learner_id, category")
CALENDAR_COLUMNS = (
    "date, weekday_name, is_holiday, holiday_name, hours::DOUBLE AS hours"
)


def summed(relation: str, select_exprs: str) -> str:
    return f"(SELECT {select_exprs}, {SUMS} FROM {relation} GROUP BY ALL)"


def summarise_all_grains(relation: str) -> str:
    return f"""
        SELECT learner_id, grain, week, category, {MEASURES} FROM (
            FROM {summed(relation, "learner_id, 'weekly_detail' AS grain, week, category")} UNION ALL
            FROM {summed(relation, "learner_id, 'weekly_total', week, '合計'")} UNION ALL
            FROM {summed(relation, "learner_id, 'period_total', NULL, category")})"""


def format_signed_hours(hours: str) -> str:
    return f"['-', '', '+'][sign({hours}) + 2] || round(abs({hours}), 1) || '時間'"


def period_bars(relation: str, start_date: str, end_date: str) -> str:
    return f"""
        SELECT learner_id, category, kind, list_position({SUBJECTS}, category) AS category_rank,
               if(kind = '実績', actual, target)::DOUBLE AS hours, (actual - target)::DOUBLE AS over_target,
               if(kind = '実績', {format_signed_hours("actual - target")}, NULL) AS label,
               {caption(start_date, end_date)} || ' の実績時間と目標時間' AS caption
        FROM (SELECT *, unnest(['実績', '目標']) AS kind
              FROM {summed(f"(FROM {relation} WHERE date BETWEEN {start_date} AND {end_date})", "learner_id, category")})"""
