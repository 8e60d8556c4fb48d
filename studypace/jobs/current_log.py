"""Incrementally maintained tables for the log with edits applied and for its weekly summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from studypace.frames import union_all
from studypace.operators.activity import (
    ENTRY_VALUE_COLUMNS,
    dated_activity,
    latest_edits,
    deduplicate_entries,
    is_known_edit,
    unknown_edits,
)
from studypace.operators.summaries import WEEKLY_GROUP_KEYS, counted_detail
from studypace.session import limit_task_size
from studypace.sources.storage import KeyedTable, Quarantine, MergeOnReadTable, Table
from studypace.sources.workspace import Materializer, drafts


class CurrentLog:
    """A merge-on-read table of the latest state of each entry, stored under ``output``.

    Deleted entries are kept as tombstones. Each row records the edit that produced it, and reads select the row with
    the latest edit per entry, so a merge only appends and never reads the table. Merging entries and edits is
    idempotent and order-independent. Each merge returns the states it appended, as stored.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._entries = MergeOnReadTable(
            spark, f"{output}/current_log", ["entry_id"], _get_latest_states
        )
        self.quarantine = Quarantine(spark, output)

    def add_entries(self, log: DataFrame, batch: str) -> DataFrame:
        """Insert log entries. An edit always takes precedence over the original entry, regardless of merge order."""
        entries = deduplicate_entries(log, *ENTRY_VALUE_COLUMNS).withColumns(
            {
                "last_edit_id": lit(None).cast("bigint"),
                "edited_at": lit(None).cast("timestamp_ntz"),
                "is_deleted": lit(False),
            }
        )
        return self._append(entries, batch)

    def merge_edits(self, edits: DataFrame, batch: str) -> DataFrame:
        """Apply edits that are newer than their entry's current state, and quarantine unknown edits."""
        self.quarantine.write(unknown_edits(edits).distinct(), batch)
        return self._append(latest_edits(edits), batch)

    def read(
        self, matching: DataFrame | None = None, by_sieve: bool = False
    ) -> DataFrame:
        """Return the non-deleted entries. See :meth:`MergeOnReadTable.resolved` for the arguments."""
        return _drop_deleted(self._entries.resolved(matching, by_sieve))

    def states(self, matching: DataFrame) -> DataFrame:
        """Return the latest states of the given entries, including tombstones."""
        return self._entries.resolved(matching)

    def entries_from(self, *states: DataFrame) -> DataFrame:
        """Resolve entries like :meth:`read`, without a table lookup. All of each entry's states must be passed in."""
        return _drop_deleted(self._entries.combined(*states))

    def _append(self, states: DataFrame, batch: str) -> DataFrame:
        return self._entries.append(
            states, f"merge{self._entries.next_number()}.{batch}"
        )


class WeeklyDetail:
    """Entry counts and hours per learner, week and category of a :class:`CurrentLog`, stored alongside it."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._log = CurrentLog(spark, output)
        self._touched = Table(spark, f"{output}/touched_groups")
        self._detail = KeyedTable(spark, f"{output}/weekly_detail", WEEKLY_GROUP_KEYS)

    def refresh(self, log: DataFrame, edits: DataFrame, batch: str) -> None:
        """Merge new entries and edits. The first call builds the table; later calls rewrite the affected groups.

        Only the batch's entries and groups are read. Before the log changes, a write-ahead journal records those
        entries and their groups' totals excluding them. If a refresh is interrupted, the next one replays it first.
        """
        with limit_task_size(self._spark), drafts(self._spark) as materialize:
            if self._detail.exists():
                self._settle_stopped(batch)
                self._update(log, edits, batch, materialize)
            else:
                self._log.add_entries(log, batch)
                self._log.merge_edits(edits, batch)
                self._detail.merge(
                    counted_detail(
                        _weighted_contributions(self._log.read(by_sieve=True), 1)
                    ),
                    batch,
                )

    def read(self) -> DataFrame:
        return self._detail.read()

    def _note(self) -> str:
        """Return the journal name. A journal is valid for only one version of the detail table."""
        return f"version{self._detail.version()}"

    def _update(
        self, log: DataFrame, edits: DataFrame, batch: str, materialize: Materializer
    ) -> None:
        """Apply a batch with a single entry lookup, deriving the new states from the previous and appended ones."""
        incoming = materialize(union_all(log, edits.filter(is_known_edit())), "arrived")
        entry_ids = incoming.select("entry_id")
        previous_states = materialize(self._log.states(entry_ids), "earlier-states")
        base_totals = self._without_batch(
            _drop_deleted(previous_states), incoming, materialize
        )
        journal = self._touched.write(
            union_all(base_totals, entry_ids.distinct()), self._note()
        )
        inserted = self._log.add_entries(
            incoming.filter(col("edit_kind").isNull()), batch
        )
        edited = self._log.merge_edits(edits, batch)
        self._settle(
            journal,
            self._log.entries_from(previous_states, inserted, edited).dropna(
                subset="entry_id"
            ),
            batch,
        )

    def _without_batch(
        self,
        previous_entries: DataFrame,
        incoming: DataFrame,
        materialize: Materializer,
    ) -> DataFrame:
        """Return the totals, excluding the batch's entries, of every group those entries leave or may enter."""
        retractions = materialize(
            counted_detail(
                union_all(
                    _weighted_contributions(previous_entries, -1),
                    _weighted_contributions(incoming, 0),
                )
            ),
            "withdrawn",
        )
        stored_totals = self._detail.read(
            matching=retractions.select(*WEEKLY_GROUP_KEYS)
        )
        return counted_detail(union_all(stored_totals, retractions))

    def _settle_stopped(self, batch: str) -> None:
        """Replay the journal of an interrupted refresh. Rereads the log, the only record of which writes completed."""
        if self._note() in self._touched.parts():
            journal = self._touched.read(self._note())
            self._settle(
                journal,
                self._log.read(matching=journal.select("entry_id").dropna()),
                batch,
            )

    def _settle(self, journal: DataFrame, entries: DataFrame, batch: str) -> None:
        """Add the current state of the journaled ``entries`` to the journal's base totals and merge the result."""
        base_totals = journal.filter(col("entry_id").isNull())
        updated_totals = counted_detail(
            union_all(base_totals, _weighted_contributions(entries, 1))
        )
        self._detail.merge(
            updated_totals.filter("entries > 0"), batch, removed=base_totals
        )


def _drop_deleted(states: DataFrame) -> DataFrame:
    return states.filter(~col("is_deleted")).drop("edited_at", "is_deleted")


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_state = max_by(
        struct(*states.drop("entry_id").columns), struct("edited_at", "last_edit_id")
    )
    return (
        states.groupBy("entry_id")
        .agg(latest_state.alias("last"))
        .select("entry_id", "last.*")
    )


def _weighted_contributions(entries: DataFrame, weight: int) -> DataFrame:
    """Return each dated entry's contribution to its group's count and hours, multiplied by ``weight``."""
    hours = ((col(name) * weight).alias(name) for name in ("actual", "target"))
    return dated_activity(entries).select(
        *WEEKLY_GROUP_KEYS, lit(weight).alias("entries"), *hours
    )
