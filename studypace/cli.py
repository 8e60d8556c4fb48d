"""Command-line interface for running batch jobs, streaming jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from studypace.functions.dates import WEEKEND_DAYS
from studypace.jobs.activity_table import prepare_activity
from studypace.jobs.calendars import (
    backfill_plan_years,
    check_holidays,
    run_fiscal_calendar,
)
from studypace.jobs.compaction import (
    TARGET_FILE_BYTES,
    MonthlyActivity,
    compact_activity,
)
from studypace.jobs.current_log import WeeklyDetail
from studypace.jobs.erasure import PERSONAL_TABLES, erase_closed_accounts
from studypace.jobs.history import EntryHistory
from studypace.jobs.merged_uploads import MergedUploads
from studypace.jobs.nightly import run_nightly_progress
from studypace.jobs.reports import (
    run_log_report,
    run_period_report,
    run_study_summaries,
)
from studypace.jobs.rollover import roll_over_fiscal_year
from studypace.operators.holidays import holiday_dimension
from studypace.periods import FISCAL_START_MONTH, Period
from studypace.plans import inputs
from studypace.plans.catalog import named_queries
from studypace.session import create_job_session
from studypace.sources.holiday_feed import read_holiday_responses
from studypace.sources.storage import Table
from studypace.sources.tables import load_table, read_table
from studypace.sources.uploads import STUDY_LAYOUT, read_uploads
from studypace.streaming.edit_trail import EditTrail
from studypace.streaming.log_tables import LiveWeeklyDetail, LogIngest
from studypace.streaming.notices import (
    InactivityAlerts,
    PlanReachedNotices,
    WeeklyStatements,
)
from studypace.streaming.refreshers import PlanRefresh, UploadReports
from studypace.streaming.school_activity import SchoolActivity

STREAMS = {
    "log-ingest": LogIngest,
    "weekly-detail": LiveWeeklyDetail,
    "week-close": WeeklyStatements,
    "inactivity-alerts": InactivityAlerts,
    "upload-reports": UploadReports,
    "edit-trail": EditTrail,
    "school-activity": SchoolActivity,
    "plan-refresh": PlanRefresh,
    "plan-reached": PlanReachedNotices,
}

_CLI_OPTIONS = {
    "fiscal-year": {"type": int, "help": "the year in which the fiscal year starts"},
    "start-month": {
        "type": int,
        "choices": range(1, 13),
        "default": FISCAL_START_MONTH,
        "help": "April if not given",
    },
    "weekend-days": {
        "type": int,
        "nargs": "*",
        "default": WEEKEND_DAYS,
        "help": "Monday is 1; default 6 7",
    },
    "years": {"type": int, "nargs": "+", "help": "the fiscal years to store"},
    "run-date": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "as-of": {"type": date.fromisoformat, "help": "the cut-off day, YYYY-MM-DD"},
    "start": {"help": "first day, YYYY/MM/DD"},
    "end": {"help": "last day, YYYY/MM/DD"},
    "period": {
        "nargs": 2,
        "metavar": ("START", "END"),
        "help": "first and last day, YYYY/MM/DD",
    },
    "schedules": {
        "help": "schedule files: a .parquet table, a folder of LEARNER_ID/FILE_ID.csv, or one .csv"
    },
    "uploads": {
        "help": "study files: a .parquet table, a folder of LEARNER_ID/FILE_ID.csv, or one .csv"
    },
    "holidays": {
        "help": "holiday responses: a .parquet table, or a folder of YEAR.json"
    },
    "changes": {"help": "the Parquet table of schedule changes"},
    "log": {"help": "the Parquet table of log deliveries"},
    "edits": {"help": "the Parquet table of log edits"},
    "batch": {
        "help": "a name for this batch; give the same one to finish it after a stop"
    },
    "data-dir": {"help": "the folder that holds the input tables as NAME.parquet"},
    "inbox": {"help": "the folder into which deliveries are moved"},
    "output": {"help": "the folder to write under"},
    "rebuild": {"action": "store_true", "help": "recompute what is already stored"},
    "strict-holidays": {
        "action": "store_true",
        "help": "fail instead of warning if a year's holidays are unusable",
    },
    "target-file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size of a file; default 128 MiB",
    },
    "log-csv": {"help": "one study log in CSV, of any size"},
    "follow": {
        "action": "store_true",
        "help": "keep running instead of stopping when the inbox is read",
    },
    "close": {
        "action": "store_true",
        "help": "the feeds have ended: read the inbox, then settle what still waits",
    },
}


class UsageError(Exception):
    """Raised when the options are invalid for the selected stream or query."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("studypace").setLevel(logging.INFO)
    try:
        options.pop("run")(create_job_session(), **options)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studypace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, handler: Callable, help_text: str, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option in (*required.split(), "output"):
            subparser.add_argument(f"--{option}", required=True, **_CLI_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
        return subparser

    calendar_options = "start-month weekend-days strict-holidays"
    add(
        "calendar",
        run_fiscal_calendar,
        "plan a year",
        "fiscal-year schedules holidays",
        calendar_options,
    )
    add(
        "summaries",
        run_study_summaries,
        "write the summaries of a date range",
        "start end uploads",
    )
    add(
        "report",
        run_period_report,
        "write the chart bars of a date range",
        "start end uploads",
    )
    add(
        "log-report",
        run_log_report,
        "export the three charts of one large log file",
        "start end log-csv",
    )
    add(
        "activity",
        _load_activity,
        "load a date range into the typed activity table",
        "start end log",
    )
    add(
        "backfill",
        _backfill,
        "store the plans of several years",
        "years changes holidays",
        "rebuild strict-holidays",
    )
    add(
        "merge-uploads",
        _merge_uploads,
        "merge study files into the current activity table",
        "uploads batch",
    )
    add(
        "refresh",
        _refresh_weekly_detail,
        "merge deliveries and edits into the log and its weekly detail",
        "log edits batch",
    )
    add(
        "history",
        _merge_history,
        "merge deliveries and edits into the history of entries",
        "log edits batch",
    )
    add(
        "append",
        _append,
        "append deliveries to the activity table that is kept by month",
        "log batch",
    )
    add(
        "compact",
        _compact,
        "rewrite the months of that table that were appended to",
        "",
        "target-file-bytes",
    )
    add(
        "rollover",
        roll_over_fiscal_year,
        "open a fiscal year's schedules",
        "fiscal-year data-dir",
        "strict-holidays",
    )
    add(
        "erase",
        _erase_accounts,
        "erase closed accounts from stored copies of the personal tables",
        "data-dir",
    )
    add(
        "nightly",
        run_nightly_progress,
        "publish learners' status",
        "run-date data-dir",
        "rebuild strict-holidays",
    )
    stream_options = "data-dir fiscal-year strict-holidays follow close"
    stream_parser = add(
        "stream", _run_stream, "run or resume a streaming job", "inbox", stream_options
    )
    stream_parser.add_argument("name", choices=STREAMS)
    query_parser = add(
        "query",
        _run_query,
        "store the result of a named query",
        "data-dir",
        "fiscal-year period as-of",
    )
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def _load_activity(
    spark: SparkSession, start: str, end: str, log: str, output: str
) -> None:
    prepare_activity(
        read_table(spark, log, "study_log"), Period.parse(start, end), output
    )


def _backfill(
    spark: SparkSession,
    years: list[int],
    changes: str,
    holidays: str,
    strict_holidays: bool,
    output: str,
    **options,
) -> None:
    responses = read_holiday_responses(spark, holidays)
    raw_changes = read_table(spark, changes, "schedule_changes")
    for year in years:
        check_holidays(responses, Period.fiscal_year(year), strict_holidays)
    backfill_plan_years(
        raw_changes, holiday_dimension(responses), years, output, **options
    )


def _merge_uploads(spark: SparkSession, uploads: str, batch: str, output: str) -> None:
    MergedUploads(spark, output).merge(
        read_uploads(spark, uploads, STUDY_LAYOUT), batch
    )


def _refresh_weekly_detail(
    spark: SparkSession, log: str, edits: str, batch: str, output: str
) -> None:
    detail = WeeklyDetail(spark, output)
    detail.refresh(
        read_table(spark, log, "study_log"),
        read_table(spark, edits, "log_edits"),
        batch,
    )


def _merge_history(
    spark: SparkSession, log: str, edits: str, batch: str, output: str
) -> None:
    history = EntryHistory(spark, output)
    history.merge(
        read_table(spark, log, "study_log"),
        read_table(spark, edits, "log_edits"),
        batch,
    )


def _append(spark: SparkSession, log: str, batch: str, output: str) -> None:
    MonthlyActivity(spark, output).append(read_table(spark, log, "study_log"), batch)


def _compact(spark: SparkSession, output: str, target_file_bytes: int) -> None:
    compact_activity(spark, output, target_file_bytes)


def _erase_accounts(spark: SparkSession, data_dir: str, output: str) -> None:
    tables = {name: load_table(spark, data_dir, name) for name in PERSONAL_TABLES}
    erase_closed_accounts(tables, load_table(spark, data_dir, "learners"), output)


def _run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    output: str,
    follow: bool,
    close: bool,
    **sources,
) -> None:
    job = STREAMS[name](
        spark, inbox, output, **_load_side_inputs(spark, name, **sources)
    )
    trigger = {"processingTime": "1 minute"} if follow else {"availableNow": True}
    job.start(**trigger).awaitTermination()
    if close:
        job.close()


def _load_side_inputs(
    spark: SparkSession,
    name: str,
    data_dir: str | None,
    fiscal_year: int | None,
    strict_holidays: bool,
) -> dict[str, object]:
    """Load the static inputs that a streaming job needs in addition to its inbox."""
    job_class = STREAMS[name]
    if job_class not in (SchoolActivity, PlanRefresh, PlanReachedNotices):
        return {}
    if data_dir is None:
        raise UsageError(f"{name} needs --data-dir")
    if job_class is SchoolActivity:
        return {"learners": load_table(spark, data_dir, "learners")}
    if fiscal_year is None:
        raise UsageError(f"{name} needs --fiscal-year")
    year = Period.fiscal_year(fiscal_year)
    check_holidays(
        load_table(spark, data_dir, "holiday_payloads"), year, strict_holidays
    )
    if job_class is PlanRefresh:
        return {"holidays": inputs.holidays(spark, data_dir), "year": year}
    return {"calendar": inputs.learner_days(spark, data_dir, fiscal_year), "year": year}


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    period: list[str] | None,
    **scope,
) -> None:
    build_query = named_queries()[name]
    scope["period"] = period and Period.parse(*period)
    query_kwargs = {
        option: value for option, value in scope.items() if value is not None
    }
    for option in (
        query_kwargs.keys() - inspect.signature(build_query).parameters.keys()
    ):
        raise UsageError(f"{name} takes no --{option.replace('_', '-')}")
    Table(spark, output).write(build_query(spark, data_dir, **query_kwargs))
