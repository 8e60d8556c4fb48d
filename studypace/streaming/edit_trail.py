"""An audit trail of changes to logged hours, built from the edit and entry streams."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, to_date, when

from studypace.frames import cached, join_null_safe, union_all
from studypace.functions.dates import date_literal
from studypace.functions.measures import HOURS_TYPE, coalesce_zero
from studypace.operators.activity import is_known_edit
from studypace.periods import ALL_DAYS, Period
from studypace.sources.storage import DatePartitionedTable, KeyedTable
from studypace.streaming.deduplication import AppendOnceTable, BatchBounds
from studypace.streaming.runtime import StreamingJob

_JOIN_LOOKBACK_DAYS = 14
_JOIN_LOOKAHEAD = timedelta(hours=1)
_EDIT_COLUMNS = ("edit_id", "entry_id", "edit_kind", "actual", "edited_at")
_ENTRY_COLUMNS = ("entry_id", "actual", "received_at")


class EditTrail(StreamingJob):
    """Records each edit once, joined to its entry if that arrived up to 14 days before or one hour after the edit.

    Matched edits are written immediately. Unmatched edits stay pending until the log, which may be out of order by up
    to ``max_disorder_days``, has advanced past their join window. Edits may arrive in any order and arbitrarily late.

    Few entries are ever edited. A stream-stream join would shuffle every entry into a state store and scan that store
    in each batch. Instead, entries are appended to a narrow table and looked up by the date range of a batch's edits.
    """

    inputs = {"study_log": _ENTRY_COLUMNS, "log_edits": _EDIT_COLUMNS}

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, max_disorder_days: int = 1
    ):
        super().__init__(spark, inbox, output)
        self._max_disorder_days = max_disorder_days
        self._entries = DatePartitionedTable(spark, f"{output}/entries")
        self._waiting = KeyedTable(
            spark, f"{output}/waiting_edits", ["edit_id"], ranged=False
        )
        self._trail = AppendOnceTable(spark, f"{output}/edit_trail", "edit_id")

    def stream(self) -> DataFrame:
        return union_all(
            self.deliveries("study_log"),
            self.deliveries("log_edits").filter(is_known_edit()),
        )

    def handle(self, df: DataFrame, batch: str) -> None:
        if batch == self._waiting.last_batch():
            return
        entries = df.filter(col("edit_id").isNull()).select(*_ENTRY_COLUMNS)
        self._entries.append_days(entries, BatchBounds.of(entries).days, batch)
        edits = df.filter(col("edit_id").isNotNull()).select(*_EDIT_COLUMNS)
        pending_edits = (
            self._waiting.read() if self._waiting.exists() else edits.limit(0)
        )
        edits = union_all(edits, pending_edits)
        bounds = BatchBounds.of(edits, "edit_id", "edited_at")
        match_deadline = date_add(
            to_date(col("edited_at") + _JOIN_LOOKAHEAD), self._max_disorder_days
        )
        is_final = col("matched") | (match_deadline < date_literal(self._clock()))
        with cached(self._beside_entries(edits, bounds.days)) as joined:
            self._trail.append_new(
                _build_audit_rows(joined.filter(is_final)), bounds, batch
            )
            self._waiting.merge(
                joined.filter(~is_final).select(*_EDIT_COLUMNS),
                batch,
                removed=pending_edits,
            )

    def close(self) -> None:
        """Flush pending edits to the audit trail as unmatched."""
        pending_edits = self._waiting.read()
        bounds = BatchBounds.of(pending_edits, "edit_id", "edited_at")
        unmatched = pending_edits.withColumns(
            {"matched": lit(False), "old_actual": lit(None).cast(HOURS_TYPE)}
        )
        self._trail.append_new(
            _build_audit_rows(unmatched), bounds, f"closing{self._trail.next_number()}"
        )

    def read(self) -> DataFrame:
        return self._trail.read().drop("edited_at")

    def _clock(self) -> date:
        """Return the latest arrival date of any stored entry."""
        return max(
            (period.last for period in self._entries.parts_within(ALL_DAYS).values()),
            default=date.min,
        )

    def _beside_entries(self, edits: DataFrame, edit_period: Period) -> DataFrame:
        """Left-join edits to their entries within the join window, returning one row per edit.

        Entries are deduplicated before the left join, and both joins allow skewed partitions to be split.
        """
        scan_period = edit_period.widened(before=_JOIN_LOOKBACK_DAYS, after=1)
        entries = self._entries.read_days(scan_period, "received_at")
        edited_entries = join_null_safe(
            entries, edits.select("entry_id").distinct(), ["entry_id"], "left_semi"
        )
        candidates = edited_entries.distinct().withColumnRenamed("actual", "old_actual")
        edited_at = col("edited_at")
        in_range = col("received_at").between(
            edited_at - timedelta(_JOIN_LOOKBACK_DAYS), edited_at + _JOIN_LOOKAHEAD
        )
        joined = join_null_safe(edits, candidates, ["entry_id"], "left", in_range)
        return joined.withColumn("matched", col("received_at").isNotNull()).distinct()


def _build_audit_rows(joined: DataFrame) -> DataFrame:
    new_actual = when(col("edit_kind") == "upsert", col("actual"))
    return joined.select(
        "edit_id",
        "entry_id",
        "edit_kind",
        "matched",
        "old_actual",
        new_actual.alias("new_actual"),
        when(
            col("matched"), coalesce_zero(new_actual) - coalesce_zero("old_actual")
        ).alias("actual_change"),
        "edited_at",
    )
