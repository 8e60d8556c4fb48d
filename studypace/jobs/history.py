"""Incrementally maintained version history of log entries, and corrections to previously issued reports."""

from pyspark.sql import DataFrame, SparkSession

from studypace.operators.history import (
    deduplicate_events,
    entry_events,
    entry_versions,
    report_corrections,
)
from studypace.operators.requests import valid_requests
from studypace.session import limit_task_size
from studypace.sources.storage import AppendMostlyTable, KeyedTable, Table
from studypace.sources.workspace import drafts


class EntryHistory:
    """The versions of each entry with their validity intervals (SCD Type 2), stored under ``output``.

    A no-op edit can become significant when an earlier edit arrives late, so the deduplicated events are also stored
    and the versions of each batch's entries are rebuilt from them. Merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._events = KeyedTable(spark, f"{output}/entry_events", ["entry_id"])
        self._versions = AppendMostlyTable(
            spark, f"{output}/entry_history", ["entry_id"], ranged=False
        )

    def merge(self, log: DataFrame, edits: DataFrame, batch: str) -> None:
        with limit_task_size(log.sparkSession), drafts(log.sparkSession) as materialize:
            events, replaced_ids = (
                materialize(entry_events(log, edits), "arrived-events"),
                None,
            )
            if self._events.exists():
                existing_events = materialize(
                    self._events.read(matching=events.select("entry_id")).drop(
                        "is_lone"
                    ),
                    "earlier-events",
                )
                events, replaced_ids = (
                    events.unionByName(existing_events),
                    existing_events.select("entry_id").distinct(),
                )
            events = deduplicate_events(events, materialize)
            sorted_events = self._events.merge(events, batch)
            self._versions.merge(
                entry_versions(events, materialize, sorted_events),
                batch,
                removed=replaced_ids,
            )

    def read(self) -> DataFrame:
        return self._versions.read()


def reissue_reports(
    requests: DataFrame, log: DataFrame, edits: DataFrame, output: str
) -> DataFrame:
    """Publish to ``output/corrections`` the report figures changed by late-arriving entries or edits."""
    with limit_task_size(log.sparkSession), drafts(log.sparkSession) as materialize:
        versions = entry_versions(
            deduplicate_events(entry_events(log, edits), materialize), materialize
        )
        corrections = report_corrections(
            valid_requests(requests), versions, materialize
        )
        return Table(log.sparkSession, f"{output}/corrections").write(corrections)
