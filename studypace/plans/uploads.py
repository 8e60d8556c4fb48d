"""Queries on uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studypace.frames import union_all
from studypace.jobs.merged_uploads import MergedUploads
from studypace.jobs.reports import run_period_report, run_study_summaries
from studypace.operators import uploads
from studypace.periods import Period
from studypace.plans.inputs import FIRST_WEEK, YEAR, query
from studypace.sources.tables import load_table, table_path
from studypace.sources.uploads import (
    SCHEDULE_LAYOUT,
    STUDY_LAYOUT,
    CsvLayout,
    parse_lines,
    read_uploads,
)
from studypace.sources.workspace import new_scratch_path
from studypace.streaming.replay import split_by_arrival_time


@query
def scan_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the uploaded study files into typed columns with a validation status."""
    return _scan_uploads(spark, data_dir, STUDY_LAYOUT)


@query
def scan_schedule_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the uploaded schedule files into typed columns with a validation status."""
    return _scan_uploads(spark, data_dir, SCHEDULE_LAYOUT)


@query
def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded study or schedule file parses in full, and where its first error occurs."""
    reports = []
    for kind, layout in (("study", STUDY_LAYOUT), ("schedule", SCHEDULE_LAYOUT)):
        validation_results = uploads.validate_uploads(
            load_table(spark, data_dir, layout.table), layout
        )
        reports.append(validation_results.select(lit(kind).alias("file_kind"), "*"))
    return union_all(*reports)


@query
def period_report_job(
    spark: SparkSession, data_dir: str, period: Period = FIRST_WEEK
) -> DataFrame:
    """Run the report job on uploaded study files to build each learner's chart for the period."""
    input_path = table_path(data_dir, "study_files")
    return run_period_report(
        spark, *period.typed_bounds, input_path, new_scratch_path(spark, "report")
    )


@query
def study_summaries_job(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Run the summary job on uploaded study files for the period, and read back its three summaries."""
    input_path = table_path(data_dir, "study_files")
    return run_study_summaries(
        spark, *period.typed_bounds, input_path, new_scratch_path(spark, "summaries")
    )


@query
def merge_study_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all study files into one table, with newer files overwriting the dates they cover."""
    merged_uploads = MergedUploads(spark, new_scratch_path(spark, "merged-uploads"))
    for batch_index, batch in enumerate(
        split_by_arrival_time(spark, data_dir, ["study_files"])
    ):
        merged_uploads.merge(batch["study_files"], f"uploads{batch_index}")
    return merged_uploads.read()


@query
def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each study file against the learner's previous upload to find added, removed and changed records."""
    return uploads.upload_changes(load_table(spark, data_dir, "study_files"))


@query
def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share study files, to avoid double-counting one person's hours."""
    return uploads.linked_accounts(load_table(spark, data_dir, "study_files"))


def _scan_uploads(spark: SparkSession, data_dir: str, layout: CsvLayout) -> DataFrame:
    lines = parse_lines(
        read_uploads(spark, table_path(data_dir, layout.table), layout), layout
    )
    return lines.select("file_id", "line_no", "learner_id", "status", *layout.columns)
