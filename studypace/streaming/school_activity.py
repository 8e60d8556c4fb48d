"""Live sliding-window activity metrics per school."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, window

from studypace.functions.measures import total
from studypace.operators.activity import filter_date_range
from studypace.operators.schools import with_learner_columns
from studypace.operators.summaries import sum_actual_target
from studypace.sources.storage import DatePartitionedTable, KeyedTable
from studypace.streaming.deduplication import AppendOnceTable, BatchBounds
from studypace.streaming.runtime import StreamingJob

_SLIDE_DURATION = "6 hours"
_WINDOW_KEYS = ("school_id", "period_start")


class SchoolActivity(StreamingJob):
    """Maintains entry counts, distinct learners and hours per school over 24-hour windows sliding every six hours.

    An exact streaming distinct count would hold all of a school's learners in one state row. Instead, each batch
    appends partial aggregates per learner and six-hour slot, and the affected windows are recomputed from those slots.
    """

    inputs = {
        "study_log": ("entry_id", "learner_id", "actual", "target", "received_at")
    }

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, learners: DataFrame
    ):
        super().__init__(spark, inbox, output)
        self._learners = learners
        self._entries = AppendOnceTable(spark, f"{output}/entries")
        self._slots = DatePartitionedTable(spark, f"{output}/learner_slots")
        self._periods = KeyedTable(
            spark, f"{output}/school_periods", _WINDOW_KEYS, ranged=False
        )

    def handle(self, df: DataFrame, batch: str) -> None:
        bounds = BatchBounds.of(df)
        entries = self._entries.append_new(df, bounds, batch)
        slot = window("received_at", _SLIDE_DURATION).start.alias("slot")
        slot_totals = sum_actual_target(
            entries, ["learner_id", slot], count("*").alias("entries")
        )
        self._slots.append_days(
            with_learner_columns(slot_totals, self._learners, "school_id"),
            bounds.days,
            batch,
        )
        # An affected window may start the day before the batch's date range or end the day after it.
        start_dates = bounds.days.widened(before=1)
        scan_period = bounds.days.widened(before=1, after=1)
        slots = self._slots.read_days(scan_period, "slot")
        windows = slots.withColumn(
            "period_start", window("slot", "24 hours", _SLIDE_DURATION).start
        )
        affected_windows = filter_date_range(windows, start_dates, "period_start")
        count_aggs = total("entries").alias("entries"), count_distinct(
            "learner_id"
        ).alias("active_learners")
        self._periods.merge(
            sum_actual_target(affected_windows, _WINDOW_KEYS, *count_aggs), batch
        )

    def read(self) -> DataFrame:
        return self._periods.read()
