"""Queries that rebuild an incrementally maintained table by replaying historical data and return its final state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from studypace.jobs.compaction import MonthlyActivity, compact_activity
from studypace.jobs.current_log import CurrentLog, WeeklyDetail
from studypace.jobs.erasure import PERSONAL_TABLES, erase_closed_accounts
from studypace.jobs.history import EntryHistory, reissue_reports
from studypace.jobs.nightly import run_nightly_progress
from studypace.jobs.rollover import roll_over_fiscal_year
from studypace.operators.activity import with_log_date
from studypace.periods import Period
from studypace.plans.inputs import (
    FISCAL_YEAR,
    LAST_QUARTER,
    holidays,
    learner_days,
    query,
)
from studypace.sources.tables import load_table
from studypace.sources.workspace import ScratchFolder, new_scratch_path
from studypace.streaming.edit_trail import EditTrail
from studypace.streaming.log_tables import LiveWeeklyDetail, LogIngest
from studypace.streaming.notices import (
    InactivityAlerts,
    PlanReachedNotices,
    WeeklyStatements,
)
from studypace.streaming.refreshers import PlanRefresh, UploadReports
from studypace.streaming.replay import split_by_arrival_time, replay
from studypace.streaming.runtime import StreamingJob
from studypace.streaming.school_activity import SchoolActivity

RUN_DATE = date(2025, 2, 1)


@query
def apply_log_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edits into the ingested entries batch by batch and return the current log."""
    current_log = CurrentLog(spark, new_scratch_path(spark, "current-log"))
    current_log.add_entries(load_table(spark, data_dir, "study_log"), "deliveries")
    for batch_index, batch in enumerate(
        split_by_arrival_time(spark, data_dir, ["log_edits"])
    ):
        current_log.merge_edits(batch["log_edits"], f"edits{batch_index}")
    return with_log_date(current_log.read()).select(
        "entry_id",
        "learner_id",
        "date_text",
        "date",
        "category",
        "actual",
        "target",
        "last_edit_id",
    )


@query
def log_entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 entry history batch by batch, with a validity interval for each version."""
    history = EntryHistory(spark, new_scratch_path(spark, "history"))
    for batch_index, batch in enumerate(
        split_by_arrival_time(spark, data_dir, ["study_log", "log_edits"])
    ):
        history.merge(batch["study_log"], batch["log_edits"], f"batch{batch_index}")
    return history.read()


@query
def report_reissue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish corrected totals for previously issued reports affected by late-arriving entries and edits."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("report_requests", "study_log", "log_edits")
    )
    return reissue_reports(*tables, new_scratch_path(spark, "reissue"))


@query
def account_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the personal data tables, delete closed accounts' rows, and return an audit summary per table."""
    tables = {name: load_table(spark, data_dir, name) for name in PERSONAL_TABLES}
    return erase_closed_accounts(
        tables,
        load_table(spark, data_dir, "learners"),
        new_scratch_path(spark, "erasure"),
    )


@query
def activity_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as files per arrival week, compact them by study month, and return the compaction summary."""
    location = new_scratch_path(spark, "activity")
    MonthlyActivity(spark, location).append(
        load_table(spark, data_dir, "study_log"), "deliveries"
    )
    return compact_activity(spark, location)


@query
def fiscal_year_rollover_job(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR + 1
) -> DataFrame:
    """Archive past schedule changes, carry the effective hours into the new fiscal year, and summarise each plan."""
    return roll_over_fiscal_year(
        spark, fiscal_year, data_dir, new_scratch_path(spark, "rollover")
    )


@query
def refresh_weekly_detail(
    spark: SparkSession, data_dir: str, as_of: date = LAST_QUARTER.first
) -> DataFrame:
    """Build the weekly detail from data received before ``as_of``, then refresh it with later entries and edits."""
    log = load_table(spark, data_dir, "study_log")
    edits = load_table(spark, data_dir, "log_edits")
    cutoff = lit(as_of).cast("timestamp_ntz")
    received_before_cutoff = col("received_at") < cutoff
    edited_before_cutoff = col("edited_at") < cutoff
    detail = WeeklyDetail(spark, new_scratch_path(spark, "weekly-detail"))
    detail.refresh(
        log.filter(received_before_cutoff), edits.filter(edited_before_cutoff), "first"
    )
    detail.refresh(
        log.filter(~received_before_cutoff),
        edits.filter(~edited_before_cutoff),
        "later",
    )
    return detail.read()


@query
def nightly_progress_job(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the nightly job for ``as_of`` and return each learner's year-to-date progress."""
    return run_nightly_progress(
        spark, as_of, data_dir, new_scratch_path(spark, "nightly")
    ).drop("run_date")


@query
def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log stream into the typed activity table, appending each entry exactly once."""
    return _replay_job(spark, data_dir, LogIngest)


@query
def stream_weekly_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each learner's weekly actual and target hours, accepting arbitrarily late entries."""
    return _replay_job(spark, data_dir, LiveWeeklyDetail)


@query
def stream_upload_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each learner's totals per category whenever they upload a study file."""
    return _replay_job(spark, data_dir, UploadReports)


@query
def stream_plan_refresh(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Refresh the plan calendar as schedule changes arrive."""
    period = Period.fiscal_year(fiscal_year)
    return _replay_job(spark, data_dir, PlanRefresh, holidays(spark, data_dir), period)


@query
def stream_week_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each learner's final weekly statement after a three-day grace period."""
    return _replay_job(spark, data_dir, WeeklyStatements)


@query
def stream_plan_reached(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Emit a notification for the first entry that brings a learner up to their planned hours for the week."""
    period = Period.fiscal_year(fiscal_year)
    calendar = learner_days(spark, data_dir, fiscal_year)
    return _replay_job(spark, data_dir, PlanReachedNotices, calendar, period)


@query
def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a learner submits no entries for more than a week."""
    return _replay_job(spark, data_dir, InactivityAlerts)


@query
def stream_school_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entries, learners and hours per school over 24-hour arrival-time windows sliding every six hours."""
    return _replay_job(
        spark, data_dir, SchoolActivity, load_table(spark, data_dir, "learners")
    )


@query
def stream_edit_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail by joining each edit to the entry whose hours it changes."""
    return _replay_job(spark, data_dir, EditTrail)


def _replay_job(
    spark: SparkSession, data_dir: str, kind: type[StreamingJob], *side_inputs: object
) -> DataFrame:
    with ScratchFolder(spark) as input_dir:
        job = kind(spark, input_dir, new_scratch_path(spark, "stream"), *side_inputs)
        replay(job, split_by_arrival_time(spark, data_dir, list(job.inputs)))
        job.close()
    return job.read()
