"""DuckDB SQL for the queries on uploaded files."""

from studypace.plans.inputs_sql import (
    HOURS,
    IN_YEAR,
    WEEK,
    YEAR_START,
    cast_doubles,
    period_bars,
    summed,
    summarise_all_grains,
    typed_date,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _valid_files_sql(table: str, header: str) -> str:
    return rf"""(
        SELECT *, row_number() OVER (PARTITION BY learner_id ORDER BY uploaded_at DESC, file_id DESC) AS recency
        FROM (SELECT file_id, learner_id, uploaded_at, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM {table})
        WHERE lines[1] IN ('{header}', chr(65279) || '{header}'))"""


def _parsed_lines_sql(files_sql: str, num_fields: int, date_expr: str) -> str:
    """Build SQL that parses each line into ``status``, ``day`` and ``fields``. The last two fields are hours."""
    return rf"""(
        SELECT *, {date_expr} AS day,
               CASE WHEN NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}') THEN 'bad_shape'
                    WHEN day IS NULL THEN 'bad_date'
                    WHEN NOT list_bool_and([regexp_full_match(f, '-?[0-9]{{1,14}}(\.[0-9]{{1,4}})?')
                                            FOR f IN fields[-2:]])
                         THEN 'bad_hours'
                    ELSE 'ok' END AS status
        FROM (SELECT *, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                         FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
              FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
                    FROM {files_sql})
              WHERE line_no > 1 AND line <> ''))"""


def _hours(field_index: int) -> str:
    return f"if(status = 'ok', fields[{field_index}], NULL)::DECIMAL(18, 4)"


STUDY_FILES = _valid_files_sql("study_files", "日付,科目,実績時間,目標時間")
SCHEDULE_FILES = _valid_files_sql(
    "schedule_files", "apply_start_dt,weekday_time,holiday_time"
)

STUDY_LINES = f"""(
    SELECT file_id, line_no, learner_id, recency, status, if(status = 'ok', day, NULL) AS date, {WEEK} AS week,
           if(status = 'ok', fields[2], NULL) AS category, {_hours(3)} AS actual, {_hours(4)} AS target
    FROM {_parsed_lines_sql(STUDY_FILES, 4, typed_date("fields[1][:10]", "/"))})"""
SCHEDULE_LINES = f"""(
    SELECT file_id, line_no, learner_id, recency, status, if(status = 'ok', day, NULL) AS apply_start_dt,
           {_hours(2)} AS weekday_time, {_hours(3)} AS holiday_time
    FROM {_parsed_lines_sql(SCHEDULE_FILES, 3, typed_date("fields[1]", "-"))})"""

LATEST_STUDY_LINES = f"(FROM {STUDY_LINES} WHERE recency = 1 AND status = 'ok')"
_FILE_TOTALS = summed(
    f"(FROM {STUDY_LINES} WHERE status = 'ok')",
    "learner_id, file_id, recency, date, category",
)

SCAN_ACTIVITY_CSV = f"SELECT file_id, line_no, learner_id, status, date, category, {HOURS} FROM {STUDY_LINES}"

SCAN_SCHEDULE_CSV = f"""
    SELECT file_id, line_no, learner_id, status, apply_start_dt, {cast_doubles("weekday_time", "holiday_time")}
    FROM {SCHEDULE_LINES}"""


def _validation_report_sql(file_kind: str, files_sql: str, lines_sql: str) -> str:
    return f"""
        SELECT '{file_kind}' AS file_kind, file_id, learner_id,
               CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
                    WHEN file_id NOT IN (SELECT file_id FROM {files_sql}) THEN 'bad_header'
                    WHEN bad IS NULL THEN 'no_lines' WHEN bad > 0 THEN 'has_bad_lines' ELSE 'ok' END AS verdict,
               coalesce(good, 0) AS ok_lines, coalesce(bad, 0) AS bad_lines, first_bad_line,
               csv_text NOTNULL
                   AND row_number() OVER (PARTITION BY learner_id, csv_text ORDER BY uploaded_at, file_id) > 1
                   AS is_resent
        FROM {file_kind}_files LEFT JOIN (
            SELECT file_id, count(*) FILTER (status = 'ok') AS good, count(*) FILTER (status <> 'ok') AS bad,
                   min(line_no) FILTER (status <> 'ok') AS first_bad_line
            FROM {lines_sql} GROUP BY ALL) USING (file_id)"""


UPLOAD_VALIDATION_REPORT = f"""
    {_validation_report_sql("study", STUDY_FILES, STUDY_LINES)}
    UNION ALL {_validation_report_sql("schedule", SCHEDULE_FILES, SCHEDULE_LINES)}"""

PERIOD_REPORT_JOB = period_bars(LATEST_STUDY_LINES, YEAR_START, "DATE '2024-04-07'")

STUDY_SUMMARIES_JOB = f"""
    WITH chosen AS MATERIALIZED (FROM {LATEST_STUDY_LINES} WHERE {IN_YEAR}) {summarise_all_grains("chosen")}"""

MERGE_STUDY_UPLOADS = f"""
    WITH sums AS MATERIALIZED {_FILE_TOTALS},
    spans AS (SELECT learner_id, recency, min(date) AS first_day, max(date) AS last_day FROM sums GROUP BY ALL)
    SELECT learner_id, date, category, file_id, {HOURS}
    FROM sums ANTI JOIN spans
        ON spans.learner_id = sums.learner_id AND spans.recency < sums.recency
            AND date BETWEEN first_day AND last_day"""

UPLOAD_CHANGES = f"""
    WITH sums AS MATERIALIZED {_FILE_TOTALS},
    pairs AS (
        SELECT file_id AS newer, learner_id AS uploader,
               lead(file_id) OVER (PARTITION BY learner_id ORDER BY recency) AS older
        FROM {STUDY_FILES} QUALIFY older IS NOT NULL),
    o AS (FROM pairs JOIN sums ON file_id = older),
    n AS (FROM pairs JOIN sums ON file_id = newer)
    SELECT coalesce(n.newer, o.newer) AS file_id, coalesce(n.date, o.date) AS date,
           coalesce(n.category, o.category) AS category, coalesce(n.uploader, o.uploader) AS learner_id,
           coalesce(n.older, o.older) AS previous_file_id,
           CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           o.actual::DOUBLE AS old_actual, o.target::DOUBLE AS old_target,
           n.actual::DOUBLE AS new_actual, n.target::DOUBLE AS new_target
    FROM o FULL JOIN n ON o.newer = n.newer AND o.date = n.date AND o.category IS NOT DISTINCT FROM n.category
    WHERE o.actual IS DISTINCT FROM n.actual OR o.target IS DISTINCT FROM n.target"""

LINKED_ACCOUNTS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.learner_id AS one, b.learner_id AS other
        FROM study_files a JOIN study_files b USING (csv_text) WHERE length(csv_text) >= 200),
    reach(learner_id, reached) AS (
        SELECT learner_id, learner_id FROM study_files
        UNION SELECT learner_id, other FROM reach JOIN links ON reached = one)
    SELECT learner_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
