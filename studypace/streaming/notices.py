"""Statements, notices and alerts, emitted once and never retracted, from a log delivered in ``received_at`` order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    greatest,
    lit,
    session_window,
    struct,
    timestamp_micros,
    to_date,
    when,
)

from studypace.frames import cached, split_by_key_bitmap, union_all
from studypace.functions.dates import date_literal, epoch_micros, week_start
from studypace.functions.measures import achievement_rate, total
from studypace.operators.activity import ENTRY_VALUE_COLUMNS, dated_activity
from studypace.operators.large_groups import with_running_total
from studypace.operators.progress import weekly_plan
from studypace.operators.summaries import sum_actual_target
from studypace.periods import Period
from studypace.sources.storage import KeyedTable, Quarantine, SortedTable, Table
from studypace.sources.workspace import drafts, new_scratch_path
from studypace.streaming.deduplication import AppendOnceTable, BatchBounds
from studypace.streaming.runtime import STATE_SETTINGS, StreamingJob

_SUM_DECIMAL_TYPE = "decimal(38,4)"


class WeeklyStatements(StreamingJob):
    """Emits one final statement per learner and Monday-to-Sunday week after the grace period ends.

    The watermark is the latest ``received_at``. Entries that miss the deadline go to ``late_entries``. Weeks are
    grouped by study date but closed by arrival time, which Spark's watermarked windows cannot express, so the totals
    for open weeks are stored in a table.
    """

    inputs = {"study_log": ("entry_id", *ENTRY_VALUE_COLUMNS, "received_at")}
    _WEEK = ("learner_id", "week_start")

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, grace_days: int = 3
    ):
        super().__init__(spark, inbox, output)
        self._grace_days = grace_days
        self._entries = AppendOnceTable(spark, f"{output}/entries")
        self._open_weeks = KeyedTable(
            spark, f"{output}/open_weeks", self._WEEK, ranged=False
        )
        self._statements = Table(spark, f"{output}/statements")
        self.late_entries = Quarantine(spark, output, "late_entries")

    def handle(self, df: DataFrame, batch: str) -> None:
        last_batch, previous_watermark = self._position()
        if batch == last_batch:
            return
        bounds = BatchBounds.of(df)
        entries = self._entries.append_new(
            dated_activity(df).drop("date_text", "week"), bounds, batch
        )
        watermark = max(previous_watermark, bounds.days.last)
        deadline = date_add("week_start", 7 + self._grace_days)
        # An out-of-order entry that arrives after its week was closed is late regardless of its timestamp.
        is_late = (
            greatest(to_date("received_at"), date_literal(previous_watermark))
            >= deadline
        )
        entries_with_week = entries.withColumn("week_start", week_start("date"))
        self.late_entries.append(entries_with_week.filter(is_late), batch)
        amounts = entries_with_week.filter(~is_late).withColumns(
            {"entries": lit(1), "is_new": lit(True)}
        )
        if last_batch is not None:
            amounts = union_all(amounts, self._open_weeks.read())
        extra_aggs = total("entries").alias("entries"), bool_or("is_new").alias(
            "is_new"
        )
        with cached(
            sum_actual_target(amounts, self._WEEK, *extra_aggs)
        ) as weekly_totals:
            sum_columns = [
                col(name).cast(_SUM_DECIMAL_TYPE) for name in ("actual", "target")
            ]
            is_due = deadline <= date_literal(watermark)
            closed_weeks = weekly_totals.filter(is_due).select(
                *self._WEEK, "entries", *sum_columns
            )
            self._statements.append(
                closed_weeks.withColumn("achievement_rate", achievement_rate()), batch
            )
            updated_weeks = weekly_totals.filter(~is_due & col("is_new")).select(
                *self._WEEK, "entries", *sum_columns
            )
            self._open_weeks.merge(
                updated_weeks, f"{batch}_{watermark}", removed=closed_weeks
            )

    def read(self) -> DataFrame:
        return self._statements.read()

    def _position(self) -> tuple[str | None, date]:
        """Return the last committed batch and the watermark date after it.

        Both are encoded in the merge name, so they commit atomically with the merge.
        """
        merge_name = self._open_weeks.last_batch()
        if merge_name is None:
            return None, date.min
        batch, watermark = merge_name.split("_")
        return batch, date.fromisoformat(watermark)


class PlanReachedNotices(StreamingJob):
    """Emits one notice per learner and week, for the first entry at which cumulative hours reach the weekly plan.

    ``calendar`` is the plan calendar for ``year``. Each week's balance (actual minus planned) is stored in a table and
    seeds the running total of the next batch that updates the week. A stateful function would send a shared account's
    entire week to one task; here the running total of a skewed key is split across tasks.

    Each batch is pre-aggregated by week, so entries are sorted only for weeks that could reach their plan.
    """

    inputs = {
        "study_log": ("entry_id", "learner_id", "date_text", "actual", "received_at")
    }
    _WEEK = ("learner_id", "week")
    _ARRIVAL = ("received_at", "entry_id")

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        calendar: DataFrame,
        year: Period,
    ):
        super().__init__(spark, inbox, output)
        self._plan = SortedTable(
            spark, new_scratch_path(spark, "weekly-plan"), self._WEEK
        )
        # Materialize first: a range-partitioned write scans its input twice, which would regenerate the whole calendar.
        with drafts(calendar.sparkSession) as materialize:
            self._plan.write(
                materialize(
                    weekly_plan(calendar).filter(col("planned") > 0), "weekly-plan"
                )
            )
        self._year = year
        self._entries = AppendOnceTable(spark, f"{output}/entries")
        self._balances = KeyedTable(spark, f"{output}/week_balances", self._WEEK)
        self._notices = Table(spark, f"{output}/notices")

    def handle(self, df: DataFrame, batch: str) -> None:
        if batch == self._balances.last_batch():
            return
        activity = dated_activity(df, self._year).select(
            *self._WEEK, *self._ARRIVAL, "actual"
        )
        entries = self._entries.append_new(activity, BatchBounds.of(df), batch)
        with drafts(self.spark) as materialize:
            gained = F.sum(greatest("actual", lit(0))).alias("gained")
            deltas = materialize(
                entries.groupBy(*self._WEEK).agg(
                    total("actual").alias("added"), gained
                ),
                "week-sums",
            )
            opening = materialize(self._openings(deltas), "openings")
            may_reach = col("actual") + col("gained") >= 0
            unmet = opening.filter(~may_reach).select(
                *self._WEEK, (col("actual") + col("added")).alias("balance")
            )
            progress = materialize(
                self._progress(
                    opening.filter(may_reach).drop("added", "gained"), entries
                ),
                "progress",
            )
            is_reached = col("first").isNotNull()
            notices = progress.filter(is_reached).select(
                *self._WEEK,
                "first.entry_id",
                col("first.received_at").alias("reached_at"),
                (col("first.balance") + col("planned")).alias("actual"),
                "planned",
            )
            self._notices.append(notices, batch)
            balances = union_all(progress, unmet).select(
                *self._WEEK, "balance", is_reached.alias("is_reached")
            )
            self._balances.merge(balances, batch)

    def read(self) -> DataFrame:
        return self._notices.read()

    def _openings(self, deltas: DataFrame) -> DataFrame:
        """Return the weeks in ``deltas`` that have a plan but no notice yet, with the opening balance as ``actual``."""
        week_keys = deltas.select(*self._WEEK)
        weeks = (
            self._plan.read()
            .filter(self._plan.near(week_keys))
            .join(deltas, list(self._WEEK))
        )
        balance = -col("planned")
        if self._balances.exists():
            weeks = weeks.join(
                self._balances.read(matching=week_keys), list(self._WEEK), "left"
            )
            weeks = weeks.filter(~col("is_reached").eqNullSafe(True))
            balance = coalesce("balance", balance)
        return weeks.select(
            *self._WEEK,
            "planned",
            "added",
            "gained",
            balance.cast(_SUM_DECIMAL_TYPE).alias("actual"),
        )

    def _progress(self, opening_balances: DataFrame, entries: DataFrame) -> DataFrame:
        """Return each week's updated ``balance`` and the ``first`` entry at which it became non-negative.

        The opening balance row sorts before the week's entries.
        """
        entries, _ = split_by_key_bitmap(entries, opening_balances, self._WEEK)
        amounts = union_all(opening_balances, entries)
        running = with_running_total(
            amounts,
            "balance",
            col("actual"),
            self._WEEK,
            self._ARRIVAL,
            sized_by=entries,
        )
        candidate = when(col("balance") >= 0, struct(*self._ARRIVAL, "balance"))
        weeks = running.groupBy(*self._WEEK).agg(
            F.max("planned").alias("planned"),
            F.sum("actual").alias("balance"),
            F.min(candidate).alias("first"),
        )
        return weeks.filter(col("planned").isNotNull())


class InactivityAlerts(StreamingJob):
    """Emits an alert once the watermark is more than ``timeout`` past a learner's last entry.

    Each alert is a session window closed by the watermark. Watermarks have millisecond precision while the log uses
    microseconds, so event times are scaled by 1000. The session gap includes one extra microsecond on that scale, so
    inactivity of exactly ``timeout`` does not trigger an alert.
    """

    inputs = {"study_log": ("learner_id", "received_at")}
    state_settings = STATE_SETTINGS
    _STRETCH = 1000

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        timeout: timedelta = timedelta(hours=168),
    ):
        super().__init__(spark, inbox, output)
        self._silence = timeout
        self._alerts = Table(spark, f"{output}/alerts")

    def stream(self) -> DataFrame:
        session_gap = self._silence // timedelta(microseconds=1) * self._STRETCH + 1
        return (
            self.deliveries("study_log")
            .withColumn(
                "tick", timestamp_micros(epoch_micros("received_at") * self._STRETCH)
            )
            .withWatermark("tick", "0 seconds")
            .groupBy(
                "learner_id", session_window("tick", f"{session_gap} microseconds")
            )
            .agg(F.max("received_at").alias("last_seen_at"))
            .select(
                "learner_id",
                "last_seen_at",
                (col("last_seen_at") + lit(self._silence)).alias("alert_at"),
            )
        )

    def handle(self, df: DataFrame, batch: str) -> None:
        self._alerts.append(df, batch)

    def read(self) -> DataFrame:
        return self._alerts.read()
