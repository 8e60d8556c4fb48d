"""DuckDB SQL that computes the final state of each incrementally maintained table from the full input in one batch."""

from studypace.jobs.erasure import PERSONAL_TABLES
from studypace.plans.calendars_sql import PLAN_CALENDAR
from studypace.plans.inputs_sql import (
    FORWARD_FILLED_HOURS,
    CHANGES,
    ENTRIES,
    HOLIDAYS,
    HOURS,
    LOG_DATE,
    MEASURES,
    MONDAY,
    MONTH,
    PLAN,
    HOURS_WITH_RATE,
    REQUESTS,
    SUMS,
    WEEK,
    YEAR_START,
    cast_doubles,
    explode_dates,
    last_holiday_names,
    planned_days,
    valid_changes,
    summed,
)
from studypace.plans.uploads_sql import LATEST_STUDY_LINES

_RUN_DATE = "DATE '2025-02-01'"


def _current_log(cutoff: str = "TIMESTAMP 'infinity'") -> str:
    return f"""(
        SELECT *, {LOG_DATE} AS date, {WEEK} AS week FROM (
            SELECT *, 'upsert' AS edit_kind FROM study_log WHERE received_at < {cutoff}
            UNION ALL BY NAME FROM log_edits WHERE edit_kind IN ('upsert', 'delete') AND edited_at < {cutoff})
        QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
            AND edit_kind = 'upsert')"""


def _weekly_detail(entries: str) -> str:
    return f"""
        SELECT learner_id, week, category, entries, {MEASURES}
        FROM {summed(entries, "learner_id, week, category, count(*) AS entries")} WHERE week IS NOT NULL"""


APPLY_LOG_EDITS = f"""
    SELECT entry_id, learner_id, date_text, date, category, {HOURS}, edit_id AS last_edit_id FROM {_current_log()}"""

REFRESH_WEEKLY_DETAIL = _weekly_detail(_current_log())

_PLAN_AT_RUN = planned_days(
    valid_changes(f"(FROM schedule_changes WHERE recorded_at < {_RUN_DATE})"),
    holidays=last_holiday_names(seen=f"fetched_at < {_RUN_DATE}"),
)

NIGHTLY_PROGRESS_JOB = f"""
    SELECT learner_id, {HOURS_WITH_RATE}, planned::DOUBLE AS planned, (actual - planned)::DOUBLE AS over_plan, last_studied FROM (
        SELECT learner_id, {SUMS}, sum(hours) AS planned, max(date) FILTER (actual > 0) AS last_studied
        FROM (FROM {_current_log(_RUN_DATE)}
              UNION ALL BY NAME SELECT learner_id, date, coalesce(hours, 0) AS hours FROM {_PLAN_AT_RUN})
        WHERE date >= {YEAR_START} AND date < {_RUN_DATE} GROUP BY ALL)"""

STREAM_LOG_INGEST = f"SELECT entry_id, learner_id, date, week, category, {HOURS}, received_at FROM {ENTRIES}"

STREAM_WEEKLY_DETAIL = _weekly_detail(ENTRIES)

_REPORT_GROUPS = (
    "learner_id, category, file_id, min(date) AS first_date, max(date) AS last_date"
)

STREAM_UPLOAD_REPORTS = f"""
    SELECT learner_id, category, file_id, first_date, last_date, {MEASURES}
    FROM {summed(LATEST_STUDY_LINES, _REPORT_GROUPS)}"""

STREAM_PLAN_REFRESH = PLAN_CALENDAR

STREAM_WEEK_CLOSE = f"""
    SELECT learner_id, week_start, entries, {HOURS_WITH_RATE} FROM (
        SELECT learner_id, {MONDAY} AS week_start, count(*) AS entries, {SUMS} FROM {ENTRIES}
        WHERE received_at < week_start + 10 AND week_start + 10 <= (SELECT max(received_at) FROM study_log)
        GROUP BY ALL)"""

STREAM_PLAN_REACHED = f"""
    WITH plans AS (SELECT learner_id, {WEEK} AS week, sum(hours) AS planned FROM {PLAN} GROUP BY ALL),
    running AS (
        SELECT learner_id, week, entry_id, received_at,
               sum(coalesce(actual, 0)) OVER (PARTITION BY learner_id, week ORDER BY received_at, entry_id) AS actual
        FROM {ENTRIES} WHERE date BETWEEN {YEAR_START} AND DATE '2025-03-31')
    SELECT learner_id, week, entry_id, received_at AS reached_at, {cast_doubles("actual", "planned")}
    FROM running JOIN plans USING (learner_id, week) WHERE planned > 0 AND actual >= planned
    QUALIFY row_number() OVER (PARTITION BY learner_id, week ORDER BY received_at, entry_id) = 1"""

STREAM_INACTIVITY_ALERTS = """
    SELECT learner_id, received_at AS last_seen_at, received_at + INTERVAL 168 HOUR AS alert_at
    FROM (SELECT DISTINCT learner_id, received_at FROM study_log)
    QUALIFY coalesce(lead(received_at) OVER (PARTITION BY learner_id ORDER BY received_at), max(received_at) OVER ())
        > alert_at"""

STREAM_SCHOOL_ACTIVITY = f"""
    SELECT school_id, period_start, entries, active_learners, {HOURS} FROM (
        SELECT school_id, period_start, count(*) AS entries, count(DISTINCT learner_id) AS active_learners, {SUMS}
        FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
              FROM (SELECT DISTINCT * FROM study_log))
        LEFT JOIN learners USING (learner_id) GROUP BY ALL)"""

STREAM_EDIT_MATCHING = """
    SELECT DISTINCT edit_id, e.entry_id, edit_kind, l.entry_id NOTNULL AS matched, l.actual::DOUBLE AS old_actual,
           if(edit_kind = 'upsert', e.actual, NULL)::DOUBLE AS new_actual,
           if(matched, if(edit_kind = 'upsert', coalesce(e.actual, 0), 0) - coalesce(l.actual, 0), NULL)::DOUBLE
               AS actual_change
    FROM log_edits e LEFT JOIN study_log l
        ON l.entry_id = e.entry_id AND received_at BETWEEN edited_at - INTERVAL 14 DAY AND edited_at + INTERVAL 1 HOUR
    WHERE edit_kind IN ('upsert', 'delete')"""

_EVENTS = f"""(
    SELECT DISTINCT *, coalesce(edited_at, received_at) AS moment, {LOG_DATE} AS date FROM (
        SELECT *, 'upsert' AS edit_kind FROM study_log
        UNION ALL BY NAME FROM log_edits WHERE edit_kind IN ('upsert', 'delete')))"""


def _states_as_of(snapshot_times: str, partition_keys: str) -> str:
    return f"""(
        FROM {snapshot_times} JOIN {_EVENTS} USING (entry_id) WHERE moment <= instant
        QUALIFY row_number() OVER (
            PARTITION BY {partition_keys}, instant ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1)"""


LOG_ENTRY_HISTORY = f"""
    SELECT entry_id, (row_number() OVER (PARTITION BY entry_id ORDER BY instant))::INT AS version,
           instant AS valid_from, valid_to, learner_id, date_text, category, {HOURS}
    FROM (SELECT *, lead(instant) OVER (PARTITION BY entry_id ORDER BY instant) AS valid_to FROM (
        SELECT *, if(edit_kind = 'upsert', to_json((learner_id, date_text, category, actual::TEXT, target::TEXT)), NULL)
                      AS said
        FROM {_states_as_of(f"(SELECT DISTINCT entry_id, moment AS instant FROM {_EVENTS})", "entry_id")}
        QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY entry_id ORDER BY instant)))
    WHERE said IS NOT NULL"""

_REPORT_INSTANTS = f"""(
    SELECT request_id, learner_id AS asker, first_day, last_day, entry_id, unnest([false, true]) AS is_new,
           unnest([requested_at, TIMESTAMP 'infinity']) AS instant
    FROM {REQUESTS} JOIN (SELECT DISTINCT learner_id, entry_id FROM {_EVENTS}) USING (learner_id))"""

REPORT_REISSUE_JOB = f"""
    SELECT request_id, category, learner_id,
           CASE WHEN old_actual IS NULL THEN 'added' WHEN new_actual IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           {cast_doubles("old_actual", "old_target", "new_actual", "new_target")}
    FROM (SELECT request_id, category, learner_id,
                 sum(coalesce(actual, 0)) FILTER (NOT is_new) AS old_actual,
                 sum(coalesce(target, 0)) FILTER (NOT is_new) AS old_target,
                 sum(coalesce(actual, 0)) FILTER (is_new) AS new_actual,
                 sum(coalesce(target, 0)) FILTER (is_new) AS new_target
          FROM {_states_as_of(_REPORT_INSTANTS, "request_id, entry_id")}
          WHERE edit_kind = 'upsert' AND learner_id = asker AND date BETWEEN first_day AND last_day GROUP BY ALL)
    WHERE old_actual IS DISTINCT FROM new_actual OR old_target IS DISTINCT FROM new_target"""

ACCOUNT_ERASURE_JOB = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (closed) AS rows_erased,
           count(DISTINCT learner_id) FILTER (closed) AS accounts_erased, count(*) FILTER (NOT closed) AS rows_kept,
           count(DISTINCT learner_id) FILTER (NOT closed) AS accounts_kept
    FROM (SELECT learner_id, learner_id NOT IN (SELECT learner_id FROM learners) AS closed FROM {name})"""
    for name in PERSONAL_TABLES
)

FISCAL_YEAR_ROLLOVER_JOB = f"""
    WITH changes AS (
        SELECT *, apply_start_dt <= DATE '2025-04-01' AS is_past,
               max(apply_start_dt) FILTER (apply_start_dt <= {YEAR_START})
                   OVER (PARTITION BY scope, learner_id, category) AS anchor
        FROM (SELECT 'overall' AS scope, * FROM {CHANGES} UNION ALL BY NAME
              SELECT 'subject' AS scope, * FROM {valid_changes("subject_schedules")})),
    days AS (
        SELECT scope, learner_id, category, date, count(*) FILTER (is_past) AS archived,
               count(*) FILTER (NOT is_past) AS upcoming, {FORWARD_FILLED_HOURS}
        FROM (SELECT * REPLACE (if(applies, weekday_time, NULL) AS weekday_time,
                                if(applies, holiday_time, NULL) AS holiday_time)
              FROM (SELECT *, apply_start_dt BETWEEN coalesce(anchor, apply_start_dt) AND date AS applies
                    FROM (SELECT *, {explode_dates("DATE '2025-04-01'", "DATE '2026-03-31'")} FROM changes)))
        GROUP BY ALL)
    SELECT scope, learner_id, category, archived, upcoming,
           first(days.weekday_time ORDER BY date)::DOUBLE AS weekday_time,
           first(days.holiday_time ORDER BY date)::DOUBLE AS holiday_time,
           coalesce(sum(hours), 0)::DOUBLE AS planned, (count(*) - count(hours))::INT AS unplanned_days
    FROM (SELECT *, if(isodow(date) > 5 OR holiday_name NOTNULL, holiday_time, weekday_time) AS hours
          FROM days LEFT JOIN {HOLIDAYS} USING (date)) days
    GROUP BY ALL"""

# The compaction summary, excluding file counts.
ACTIVITY_BY_MONTH = f"""
    SELECT month_start, log_rows, entries, arrival_weeks, {HOURS} FROM (
        SELECT {MONTH} AS month_start, count(*) AS log_rows, count(DISTINCT entry_id) AS entries,
               count(DISTINCT date_trunc('week', received_at)) AS arrival_weeks, {SUMS}
        FROM (SELECT *, {LOG_DATE} AS date FROM study_log) GROUP BY ALL)"""
