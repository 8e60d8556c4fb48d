"""Tables built from the study log stream, accepting out-of-order and arbitrarily late entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studypace.operators.activity import (
    ACTIVITY_COLUMNS,
    ENTRY_VALUE_COLUMNS,
    dated_activity,
    undated_entries,
)
from studypace.operators.summaries import WEEKLY_GROUP_KEYS, counted_detail
from studypace.sources.storage import MergeOnReadTable
from studypace.streaming.deduplication import AppendOnceTable, BatchBounds
from studypace.streaming.runtime import StreamingJob


class LogIngest(StreamingJob):
    """Appends each entry exactly once to ``activity``, or to ``quarantine`` if its date cannot be parsed."""

    inputs = {"study_log": ("entry_id", *ENTRY_VALUE_COLUMNS, "received_at")}

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        super().__init__(spark, inbox, output)
        self._activity = AppendOnceTable(spark, f"{output}/activity")
        self.quarantine = AppendOnceTable(spark, f"{output}/quarantine")

    def handle(self, df: DataFrame, batch: str) -> None:
        bounds = BatchBounds.of(df)
        self.quarantine.append_new(undated_entries(df), bounds, batch)
        self._activity.append_new(
            dated_activity(df).select(*ACTIVITY_COLUMNS, "received_at"), bounds, batch
        )

    def read(self) -> DataFrame:
        return self._activity.read()


class LiveWeeklyDetail(StreamingJob):
    """Maintains actual and target hours per learner, week and category, writing only the groups a batch changes.

    Any week can still be updated, so there is no watermark or streaming state. Each batch is deduplicated against the
    stored entries and appends a delta per group without reading the existing totals.
    """

    inputs = {"study_log": ("entry_id", *ENTRY_VALUE_COLUMNS, "received_at")}

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        super().__init__(spark, inbox, output)
        self._entries = AppendOnceTable(spark, f"{output}/entries")
        self._detail = MergeOnReadTable(
            spark,
            f"{output}/weekly_detail",
            WEEKLY_GROUP_KEYS,
            counted_detail,
            ranged=False,
        )

    def handle(self, df: DataFrame, batch: str) -> None:
        activity = dated_activity(df).drop("date_text", "date")
        new_entries = self._entries.append_new(
            activity, BatchBounds.of(df), batch
        ).withColumn("entries", lit(1))
        self._detail.append(counted_detail(new_entries), batch)

    def read(self) -> DataFrame:
        return self._detail.resolved()
