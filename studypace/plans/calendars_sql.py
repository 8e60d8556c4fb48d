"""DuckDB reference SQL for the schedule and calendar queries."""

from studypace.plans.inputs_sql import (
    ACTIVITY,
    CALENDAR_COLUMNS,
    FORWARD_FILLED_HOURS,
    CHANGES,
    ENTRIES,
    FISCAL_YEAR,
    HOLIDAYS,
    IN_YEAR,
    MONTH,
    PLAN,
    START_DATE,
    SUBJECT_PLAN,
    SUBJECTS,
    YEAR_END,
    YEAR_START,
    cast_doubles,
    explode_dates,
    changes_from_anchor,
    last_holiday_names,
    planned_days,
)
from studypace.plans.uploads_sql import SCHEDULE_LINES

_SCHEDULE_HOURS = cast_doubles("weekday_time", "holiday_time")
UPLOADED_CHANGES = f"(SELECT *, line_no AS change_id FROM {SCHEDULE_LINES} WHERE recency = 1 AND status = 'ok')"

PLAN_CALENDAR = f"SELECT learner_id, {CALENDAR_COLUMNS} FROM {PLAN}"

WRITE_CALENDAR_CSV = PLAN_CALENDAR

FISCAL_CALENDAR_JOB = (
    f"SELECT learner_id, {CALENDAR_COLUMNS} FROM {planned_days(UPLOADED_CHANGES)}"
)

SUBJECT_PLAN_CALENDAR = f"SELECT learner_id, category, date, is_holiday, hours::DOUBLE AS hours FROM {SUBJECT_PLAN}"

SELECT_CALENDAR_COLUMNS = (
    f"SELECT learner_id, category, {CALENDAR_COLUMNS} FROM {SUBJECT_PLAN}"
)

PICK_DAILY_HOURS = f"SELECT learner_id, date, is_holiday, {_SCHEDULE_HOURS}, hours::DOUBLE AS hours FROM {PLAN}"

SCHOOL_PLAN_CALENDAR = f"""
    WITH changes AS (
        SELECT c.*, coalesce(weekend_days, [6, 7]) AS days_off,
               make_date(2024, if(fiscal_start_month BETWEEN 1 AND 12, fiscal_start_month, 4), 1) AS opens
        FROM {CHANGES} c LEFT JOIN learners USING (learner_id) LEFT JOIN schools USING (school_id)),
    days AS (
        SELECT learner_id, date, list_contains(days_off, isodow(date)) AS is_weekend, {FORWARD_FILLED_HOURS}
        FROM (SELECT *, {explode_dates("greatest(apply_start_dt, opens)", "opens + INTERVAL 1 YEAR - INTERVAL 1 DAY")}
              FROM {changes_from_anchor("changes", year_start="opens")})
        GROUP BY ALL)
    SELECT learner_id, date, dayname(date) AS weekday_name, is_weekend OR h.holiday_name NOTNULL AS is_holiday,
           if(is_weekend, '週末', h.holiday_name) AS holiday_name,
           if(is_holiday, holiday_time, weekday_time)::DOUBLE AS hours
    FROM days LEFT JOIN {HOLIDAYS} h USING (date)"""

BACKFILL_PLAN_YEARS = f"""
    WITH changes AS (SELECT *, make_date(unnest([2023, 2024, 2025]), 4, 1) AS opens FROM {CHANGES}),
    days AS (
        SELECT learner_id, date, {FORWARD_FILLED_HOURS}
        FROM (SELECT *, {explode_dates("greatest(apply_start_dt, opens)", "opens + INTERVAL 1 YEAR - INTERVAL 1 DAY")}
              FROM {changes_from_anchor("changes", "learner_id, opens", "opens")})
        GROUP BY ALL),
    planned AS (
        SELECT learner_id, date, isodow(date) > 5 OR holiday_name NOTNULL AS is_holiday,
               if(is_holiday, holiday_time, weekday_time) AS hours
        FROM days LEFT JOIN {HOLIDAYS} USING (date))
    SELECT learner_id, {MONTH} AS month_start, {FISCAL_YEAR} AS fiscal_year,
           count_if(NOT is_holiday)::INT AS working_days,
           count_if(is_holiday)::INT AS holiday_days, count_if(hours IS NULL)::INT AS unplanned_days,
           coalesce(sum(hours), 0)::DOUBLE AS planned
    FROM planned GROUP BY ALL"""

LOG_SHEET_EXPORT = rf"""
    SELECT learner_id,
           (1 + row_number() OVER (PARTITION BY learner_id ORDER BY date, list_position({SUBJECTS}, category)))::INT
               AS line_no,
           concat(strftime(date, '%Y/%m/%d ('), substr('月火水木金土日', isodow(date), 1), '),', category, ',,',
                  regexp_replace(hours::VARCHAR, '\.?0*$', '')) AS line
    FROM {SUBJECT_PLAN} WHERE list_contains({SUBJECTS}, category)"""

SCHEDULE_INTERVALS = f"""
    WITH changes AS (FROM {changes_from_anchor(CHANGES)} WHERE apply_start_dt <= {YEAR_END}),
    points AS (
        SELECT learner_id, begins, {FORWARD_FILLED_HOURS}
        FROM (SELECT DISTINCT learner_id, apply_start_dt AS begins FROM changes) JOIN changes USING (learner_id)
        WHERE apply_start_dt <= begins GROUP BY ALL)
    SELECT learner_id, greatest(begins, {YEAR_START}) AS valid_from,
           coalesce(lead(begins) OVER (PARTITION BY learner_id ORDER BY begins) - 1, {YEAR_END}) AS valid_to,
           begins AS apply_start_dt, {_SCHEDULE_HOURS}
    FROM points"""

ASOF_SCHEDULE = f"""
    WITH days AS (SELECT DISTINCT learner_id, date FROM {ENTRIES}),
    history AS (FROM days JOIN {CHANGES} USING (learner_id) WHERE apply_start_dt <= date),
    in_force AS (
        SELECT learner_id, date, max(apply_start_dt) AS latest, {FORWARD_FILLED_HOURS}
        FROM {changes_from_anchor("history", "learner_id, date", f"make_date({FISCAL_YEAR}, 4, 1)")} GROUP BY ALL)
    SELECT entry_id, learner_id, date, latest AS apply_start_dt, {_SCHEDULE_HOURS}
    FROM {ENTRIES} LEFT JOIN in_force USING (learner_id, date)"""

SCHEDULE_AUDIT = f"""
    WITH changes AS (
        SELECT *, max(begins) FILTER (begins <= {YEAR_START}) OVER (PARTITION BY learner_id) AS anchor
        FROM (SELECT DISTINCT *, {START_DATE} AS begins FROM schedule_changes))
    SELECT learner_id, count(change_id) AS changes, count(change_id) - count(begins) AS bad_dates,
           count(begins) - count(DISTINCT begins) AS superseded,
           count(begins) FILTER (weekday_time NOT BETWEEN 0 AND 24 OR holiday_time NOT BETWEEN 0 AND 24) AS odd_hours,
           anchor,
           CASE WHEN count(change_id) = 0 THEN 'no_schedule' WHEN anchor IS NULL THEN 'no_anchor'
                WHEN count(weekday_time) FILTER (begins = anchor) = 0
                    OR count(holiday_time) FILTER (begins = anchor) = 0
                     THEN 'blank_start'
                ELSE 'ok' END AS status
    FROM changes FULL JOIN learners USING (learner_id) GROUP BY learner_id, anchor"""

HOLIDAY_REVISION_IMPACT = f"""
    SELECT learner_id, date,
           CASE WHEN o.holiday_name ISNULL THEN 'added' WHEN n.holiday_name ISNULL THEN 'removed' ELSE 'renamed' END
               AS revision,
           o.holiday_name AS old_name, n.holiday_name AS new_name,
           o.hours::DOUBLE AS old_hours, n.hours::DOUBLE AS new_hours
    FROM {planned_days(holidays=last_holiday_names("min"))} o JOIN {PLAN} n USING (learner_id, date)
    WHERE o.holiday_name IS DISTINCT FROM n.holiday_name"""

PLAN_RESTATEMENT = f"""
    WITH seen AS (
        FROM (SELECT *, {explode_dates(YEAR_START, YEAR_END)} FROM {CHANGES})
        WHERE apply_start_dt <= date AND recorded_at < date),
    known AS (SELECT learner_id, date, {FORWARD_FILLED_HOURS} FROM {changes_from_anchor("seen", "learner_id, date")} GROUP BY ALL)
    SELECT learner_id, date, if(is_holiday, known.holiday_time, known.weekday_time)::DOUBLE AS known_hours,
           hours::DOUBLE AS final_hours
    FROM {PLAN} LEFT JOIN known USING (learner_id, date) WHERE known_hours IS DISTINCT FROM final_hours"""

TARGET_RECONCILIATION = f"""
    SELECT entry_id, e.learner_id, e.date, e.category, target::DOUBLE AS target, hours::DOUBLE AS planned,
           CASE WHEN target ISNULL THEN 'blank' WHEN target > hours THEN 'above' ELSE 'below' END AS finding,
           (target - hours)::DOUBLE AS difference
    FROM {ENTRIES} e JOIN {SUBJECT_PLAN} p
        ON e.learner_id = p.learner_id AND e.date = p.date AND e.category IS NOT DISTINCT FROM p.category
    WHERE hours IS NOT NULL AND target IS DISTINCT FROM hours"""

INFER_SCHEDULE_FROM_LOG = f"""
    WITH daily AS (
        SELECT learner_id, category, date, isodow(date) > 5 OR holiday_name NOTNULL AS is_holiday,
               last(target ORDER BY received_at, entry_id)::DOUBLE AS hours
        FROM {ACTIVITY} LEFT JOIN {HOLIDAYS} USING (date) WHERE target IS NOT NULL GROUP BY ALL)
    SELECT learner_id, category, date AS apply_start_dt, if(is_holiday, NULL, hours) AS weekday_time,
           if(is_holiday, hours, NULL) AS holiday_time
    FROM daily
    QUALIFY hours IS DISTINCT FROM lag(hours) OVER (PARTITION BY learner_id, category, is_holiday ORDER BY date)"""

FILTER_EFFECTIVE_SCHEDULE = f"""
    SELECT change_id, learner_id, begins AS apply_start_dt, {_SCHEDULE_HOURS}, recorded_at
    FROM (SELECT *, {START_DATE} AS begins FROM schedule_changes) WHERE begins <= {YEAR_START}"""

SCHEDULE_ANCHOR = f"SELECT learner_id, min(apply_start_dt) AS anchor FROM {changes_from_anchor(CHANGES)} GROUP BY ALL"

JOIN_SCHEDULE_CHANGES = f"""
    SELECT learner_id, date, {_SCHEDULE_HOURS}
    FROM (SELECT learner_id, {explode_dates("anchor", YEAR_END)} FROM ({SCHEDULE_ANCHOR}))
    LEFT JOIN (SELECT learner_id, apply_start_dt AS date, {FORWARD_FILLED_HOURS} FROM {CHANGES} GROUP BY ALL)
        USING (learner_id, date)"""

FORWARD_FILL = f"""
    SELECT learner_id, date, {_SCHEDULE_HOURS} FROM (
        SELECT learner_id, date, {FORWARD_FILLED_HOURS}
        FROM (SELECT *, {explode_dates("apply_start_dt", YEAR_END)} FROM {changes_from_anchor(CHANGES)}) GROUP BY ALL)"""

TRIM_TO_FISCAL_YEAR = f"SELECT * FROM ({FORWARD_FILL}) WHERE {IN_YEAR}"

BALANCE_SUBJECT_PLAN = f"""
    WITH RECURSIVE cells AS MATERIALIZED (
        FROM (SELECT learner_id, {MONTH} AS month_start, category, sum(hours)::DOUBLE AS original
              FROM {SUBJECT_PLAN} GROUP BY ALL)
        JOIN (SELECT learner_id, {MONTH} AS month_start, sum(hours)::DOUBLE AS budget FROM {PLAN} GROUP BY ALL)
            USING (learner_id, month_start)
        WHERE original > 0 AND budget > 0),
    years AS (
        SELECT learner_id, sum(budget) AS year_budget
        FROM (SELECT DISTINCT learner_id, month_start, budget FROM cells) GROUP BY ALL),
    steps AS (
        SELECT cells.*, 0 AS step, original AS balanced,
               year_budget * sum(original) OVER (PARTITION BY learner_id, category)
                   / sum(original) OVER (PARTITION BY learner_id) AS quota
        FROM cells JOIN years USING (learner_id)
        UNION ALL
        SELECT * REPLACE (step + 1 AS step, balanced * if(step % 2 = 0,
                   quota / sum(balanced) OVER (PARTITION BY learner_id, category),
                   budget / sum(balanced) OVER (PARTITION BY learner_id, month_start)) AS balanced)
        FROM steps WHERE step < 40)
    SELECT learner_id, month_start, category, original, balanced FROM steps WHERE step = 40"""
