"""DuckDB SQL for the reconciliation queries."""

from studypace.plans.calendars_sql import UPLOADED_CHANGES
from studypace.plans.inputs_sql import (
    CHANGES,
    ENTRIES,
    LOG_DATE,
    YEAR_START,
    explode_dates,
    planned_days,
    summed,
)
from studypace.plans.uploads_sql import LATEST_STUDY_LINES

_CANDIDATE_DATES = explode_dates("arrival - 334", "arrival + 30")

RECOVER_LOG_DATES = rf"""
    WITH lost AS (
        SELECT DISTINCT entry_id, learner_id, date_text, received_at::DATE AS arrival,
               translate(date_text, '０１２３４５６７８９／－．（）', '0123456789/-.()') AS plain
        FROM study_log WHERE (received_at::DATE - ({LOG_DATE}) BETWEEN -30 AND 334) IS NOT TRUE),
    candidates AS (
        SELECT *, {_CANDIDATE_DATES},
               regexp_extract(plain, '^ *(?:(\d{{4}})[/.年-])?(\d\d?)[/.月-](\d\d?)(?:[^\d/.-]|$)', ['y', 'm', 'd']) AS t,
               list_position(split('月火水木金土日', ''), regexp_extract(plain, '\(([月火水木金土日])\)', 1)) AS mark
        FROM lost),
    rated AS (
        SELECT *, CASE WHEN try_cast(t.m AS INT) = month(date) AND try_cast(t.d AS INT) = day(date)
                           THEN if(try_cast(t.y AS INT) = year(date), 1, 2)
                       WHEN date <= arrival THEN if(mark = isodow(date), 3, 4) END AS evidence
        FROM candidates)
    SELECT entry_id, learner_id, date_text, date AS proposed_date,
           ['typed_date', 'month_and_day', 'weekday_mark', 'arrival'][evidence] AS basis,
           mark = isodow(date) AS mark_agrees
    FROM rated QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY evidence NULLS LAST, date DESC) = 1"""

UPLOAD_LOG_RECONCILIATION = f"""
    WITH f AS MATERIALIZED {summed(LATEST_STUDY_LINES, "learner_id, file_id, date, category")},
    spans AS (SELECT learner_id, file_id, min(date) AS first_day, max(date) AS last_day FROM f GROUP BY ALL),
    covered AS (FROM {ENTRIES} JOIN spans USING (learner_id) WHERE date BETWEEN first_day AND last_day),
    l AS {summed("covered", "learner_id, file_id, date, category")}
    SELECT coalesce(l.learner_id, f.learner_id) AS learner_id, coalesce(l.file_id, f.file_id) AS file_id,
           coalesce(l.date, f.date) AS date, coalesce(l.category, f.category) AS category,
           l.actual::DOUBLE AS log_actual, l.target::DOUBLE AS log_target,
           f.actual::DOUBLE AS file_actual, f.target::DOUBLE AS file_target,
           CASE WHEN l.date IS NULL THEN 'only_in_file' WHEN f.date IS NULL THEN 'only_in_log'
                ELSE 'hours_differ' END AS finding
    FROM l FULL JOIN f ON l.file_id = f.file_id AND l.date = f.date AND l.category IS NOT DISTINCT FROM f.category
    WHERE l.actual IS DISTINCT FROM f.actual OR l.target IS DISTINCT FROM f.target"""

SCHEDULE_FILE_DRIFT = f"""
    WITH starts AS (
        SELECT DISTINCT learner_id, greatest(apply_start_dt, {YEAR_START}) AS valid_from
        FROM (FROM {CHANGES} UNION ALL BY NAME FROM {UPLOADED_CHANGES})),
    days AS (
        SELECT learner_id, date,
               r.weekday_time::DOUBLE AS recorded_weekday_time, r.holiday_time::DOUBLE AS recorded_holiday_time,
               u.weekday_time::DOUBLE AS uploaded_weekday_time, u.holiday_time::DOUBLE AS uploaded_holiday_time
        FROM {planned_days(CHANGES)} r JOIN {planned_days(UPLOADED_CHANGES)} u USING (learner_id, date)
        WHERE r.weekday_time IS DISTINCT FROM u.weekday_time OR r.holiday_time IS DISTINCT FROM u.holiday_time)
    SELECT days.learner_id, valid_from, max(date) AS valid_to, days.* EXCLUDE (learner_id, date)
    FROM days ASOF JOIN starts ON days.learner_id = starts.learner_id AND date >= valid_from GROUP BY ALL"""
