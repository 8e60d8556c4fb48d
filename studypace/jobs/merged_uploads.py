"""Merge overlapping study files into one activity table, where a newer file overwrites the days it covers."""

from pyspark.sql import DataFrame, SparkSession

from studypace.operators.summaries import sum_actual_target
from studypace.operators.uploads import file_coverage, superseded_rows, current_rows
from studypace.sources.storage import KeyedTable, Quarantine, SortedTable
from studypace.sources.uploads import (
    STUDY_LAYOUT,
    filter_valid_lines,
    parse_lines,
    build_quarantine_rows,
)
from studypace.sources.workspace import ScratchFolder, stored_copy

_DAY_KEYS = ("learner_id", "date")


class MergedUploads:
    """Hours per learner, day and category from the latest file covering that day, stored under ``output``.

    The date range of every merged file is retained, because a file supersedes older ones even on days in its range
    for which it has no rows. This makes merges idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._activity = KeyedTable(spark, f"{output}/activity", _DAY_KEYS)
        self._coverage = SortedTable(spark, f"{output}/coverage", ["learner_id"])
        self.quarantine = Quarantine(spark, output)

    def merge(self, files: DataFrame, batch: str) -> None:
        """Merge ``files`` as the batch named ``batch``, writing only the days not covered by a newer file."""
        with ScratchFolder(files.sparkSession) as scratch_dir:
            lines = stored_copy(
                parse_lines(files, STUDY_LAYOUT), f"{scratch_dir}/lines"
            )
            self.quarantine.write(
                build_quarantine_rows(files, lines, STUDY_LAYOUT), batch
            )
            self._merge_lines(filter_valid_lines(lines), batch)

    def read(self) -> DataFrame:
        return self._activity.read().drop("uploaded_at")

    def _merge_lines(self, valid_lines: DataFrame, batch: str) -> None:
        date_ranges = self._coverage.write(file_coverage(valid_lines), batch)
        current_lines = current_rows(
            valid_lines, self._coverage.read().filter(self._coverage.near(date_ranges))
        )
        superseded = None
        if self._activity.exists():
            superseded = superseded_rows(
                self._activity.read(matching=date_ranges.select("learner_id")),
                date_ranges,
            )
        self._activity.merge(
            sum_actual_target(
                current_lines, [*_DAY_KEYS, "category", "file_id", "uploaded_at"]
            ),
            batch,
            superseded,
        )
