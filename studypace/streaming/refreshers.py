"""Jobs that recompute a learner's results whenever new data arrives for them, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypace.frames import cached, union_all
from studypace.operators.schedules import (
    HOURS_COLUMNS,
    START,
    prune_superseded_changes,
    filter_effective_schedule,
    plan_calendar,
    valid_changes,
    unreadable_changes,
)
from studypace.operators.summaries import summarise
from studypace.operators.uploads import upload_order
from studypace.periods import Period
from studypace.sources.storage import KeyedTable, Quarantine, MergeOnReadTable
from studypace.sources.uploads import (
    STUDY_LAYOUT,
    filter_valid_lines,
    has_header,
    parse_lines,
    build_quarantine_rows,
)
from studypace.sources.workspace import materialize
from studypace.streaming.runtime import StreamingJob


class UploadReports(StreamingJob):
    """Maintains each learner's totals per category from their latest study file with a valid header.

    Each batch appends the totals of its own latest files without a lookup; the latest file per learner is selected on
    read. A file with no valid lines writes a tombstone row with null dates, so it still supersedes older files.
    """

    inputs = {"study_files": ("file_id", "learner_id", "uploaded_at", "csv_text")}

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        super().__init__(spark, inbox, output)
        self._reports = MergeOnReadTable(
            spark,
            f"{output}/reports",
            ["learner_id"],
            _filter_to_latest_files,
            ranged=False,
        )
        self.quarantine = Quarantine(spark, output)

    def handle(self, df: DataFrame, batch: str) -> None:
        latest_files = _get_latest_files(df.filter(has_header(STUDY_LAYOUT)))
        with cached(parse_lines(df, STUDY_LAYOUT)) as lines:
            self.quarantine.append(
                build_quarantine_rows(df, lines, STUDY_LAYOUT), batch
            )
            reports = summarise(
                filter_valid_lines(lines),
                ["learner_id", "category", "file_id"],
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
            latest_reports = latest_files.join(
                reports, ["learner_id", "file_id"], "left"
            )
            self._reports.append(
                latest_reports.select(*reports.columns, "uploaded_at"), batch
            )

    def read(self) -> DataFrame:
        return self._reports.resolved().dropna(subset="first_date").drop("uploaded_at")


class PlanRefresh(StreamingJob):
    """Incrementally maintains a year's plan calendar so it matches a full rebuild from all schedule changes.

    A backdated change can move a learner's anchor date, so each learner in a batch is recomputed from full history.
    """

    inputs = {
        "schedule_changes": (
            "change_id",
            "learner_id",
            START,
            *HOURS_COLUMNS,
            "recorded_at",
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        holidays: DataFrame,
        year: Period,
    ):
        super().__init__(spark, inbox, output)
        self._holidays = materialize(holidays, "holidays")
        self._year = year
        self._history = KeyedTable(spark, f"{output}/changes", ["learner_id"])
        self._calendar = KeyedTable(
            spark, f"{output}/plan_calendar", ["learner_id"], ranged=False
        )
        self.quarantine = Quarantine(spark, output)

    def handle(self, df: DataFrame, batch: str) -> None:
        self.quarantine.append(unreadable_changes(df), batch)
        changes = filter_effective_schedule(valid_changes(df), self._year.last)
        if self._history.exists():
            changes = union_all(
                changes, self._history.read(matching=changes.select("learner_id"))
            )
        histories = self._history.merge(
            prune_superseded_changes(changes, ["learner_id"], "change_id"), batch
        )
        updated_calendar = plan_calendar(
            histories, self._holidays, self._year, ["learner_id"], "change_id", "drop"
        )
        self._calendar.merge(updated_calendar, batch)

    def read(self) -> DataFrame:
        return self._calendar.read()


def _get_latest_files(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("learner_id")
        .agg(F.max(upload_order()).alias("file"))
        .select("learner_id", "file.*")
    )


def _filter_to_latest_files(reports: DataFrame) -> DataFrame:
    """Return the rows of each learner's latest file, dropping exact duplicates from redelivery in other batches."""
    return (
        reports.join(_get_latest_files(reports), "file_id", "left_semi")
        .select(reports.columns)
        .distinct()
    )
