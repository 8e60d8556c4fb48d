"""Schemas and readers for the Parquet tables delivered by the study service."""

from pyspark.sql import DataFrame, SparkSession

_ENTRY_SCHEMA = "learner_id bigint, date_text string, category string, actual decimal(18,4), target decimal(18,4)"
_SCHEDULE_CHANGE_SCHEMA = "apply_start_dt string, weekday_time decimal(18,4), holiday_time decimal(18,4), recorded_at timestamp_ntz"
_UPLOAD_SCHEMA = (
    "file_id bigint, learner_id bigint, uploaded_at timestamp_ntz, csv_text string"
)

SCHEMAS = {
    "study_log": f"entry_id bigint, {_ENTRY_SCHEMA}, received_at timestamp_ntz",
    "log_edits": f"edit_id bigint, entry_id bigint, edit_kind string, {_ENTRY_SCHEMA}, edited_at timestamp_ntz",
    "study_files": _UPLOAD_SCHEMA,
    "schedule_files": _UPLOAD_SCHEMA,
    "schedule_changes": f"change_id bigint, learner_id bigint, {_SCHEDULE_CHANGE_SCHEMA}",
    "subject_schedules": f"change_id bigint, learner_id bigint, category string, {_SCHEDULE_CHANGE_SCHEMA}",
    "holiday_payloads": "fetch_id bigint, source_year int, status_code int, fetched_at timestamp_ntz, json_text string",
    "report_requests": (
        "request_id bigint, learner_id bigint, start_date string, end_date string, requested_at timestamp_ntz"
    ),
    "learners": "learner_id bigint, school_id bigint, grade int, joined_on date",
    "schools": (
        "school_id bigint, school_name string, district string, fiscal_start_month int, "
        "weekend_days array<int>, subject_order array<string>"
    ),
}

# Each table's ingestion timestamp column, set by the service when it receives a row.
ARRIVAL_COLUMNS = {
    "study_log": "received_at",
    "log_edits": "edited_at",
    "study_files": "uploaded_at",
    "schedule_changes": "recorded_at",
    "holiday_payloads": "fetched_at",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder that holds each table as ``NAME.parquet``."""
    return read_table(spark, table_path(data_dir, name), name)


def is_parquet_table(location: str) -> bool:
    """Return whether an input location is a Parquet table rather than a folder of raw files."""
    return location.rstrip("/").endswith(".parquet")
