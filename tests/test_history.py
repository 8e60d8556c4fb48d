"""Test that versioning and report corrections do little work for unchanged entries and unrequested timestamps."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from studypace import frames
from studypace.jobs.history import EntryHistory, reissue_reports
from studypace.operators import history
from studypace.operators.history import (
    deduplicate_events,
    entry_events,
    entry_versions,
    report_corrections,
)
from studypace.operators.requests import valid_requests
from studypace.sources import workspace
from studypace.sources.workspace import materialize
from tests.support import (
    edit,
    entry,
    create_df,
    moment,
    rows_of,
    table,
    with_read_count,
)

NUM_ENTRIES = 2000


class CountingMaterializer:
    def __init__(self):
        self.rows = 0

    def __call__(self, df: DataFrame, purpose: str) -> DataFrame:
        materialized = materialize(df, purpose)
        self.rows += materialized.count()
        return materialized


@pytest.fixture(scope="module")
def events(spark) -> DataFrame:
    log = table(
        spark,
        "study_log",
        *(entry(n, at=f"2024-04-01 20:00:00.{n:06d}") for n in range(NUM_ENTRIES)),
    )
    edits = table(spark, "log_edits", edit(1, 7, actual=3), edit(2, -1, "delete"))
    return materialize(deduplicate_events(entry_events(log, edits)), "events")


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_only_entries_with_multiple_events_are_sorted(events, monkeypatch, words):
    monkeypatch.setattr(frames, "SIEVE_WORDS", words)
    materializer = CountingMaterializer()
    versions = entry_versions(events, materializer)
    counts = versions.groupBy("version", col("valid_to").isNull(), "actual").count()
    assert rows_of(counts) == [
        (1, False, 1, 1),
        (1, True, 1, NUM_ENTRIES - 1),
        (2, True, 3, 1),
    ]
    assert materializer.rows < 10


def test_entry_versions_plan_has_one_shuffle_one_sort_and_no_join(events):
    plan = (
        entry_versions(events, materialize)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Join ")) == (
        1,
        1,
        0,
    )


def test_merge_reads_batch_once(spark, tmp_path):
    entry_history = EntryHistory(spark, str(tmp_path))
    for batch_id in (1, 2):
        log, log_reads = with_read_count(
            table(spark, "study_log", entry(batch_id), entry(3))
        )
        edits, edit_reads = with_read_count(
            table(spark, "log_edits", edit(batch_id, 1, actual=batch_id + 1))
        )
        entry_history.merge(log, edits, f"batch{batch_id}")
        assert (log_reads.value, edit_reads.value) == (2, 1)
    assert rows_of(entry_history.read(), "entry_id", "version", "actual") == [
        (1, 1, 1),
        (1, 2, 3),
        (2, 1, 1),
        (3, 1, 1),
    ]


@pytest.mark.parametrize(
    "max_rows_in_window",
    [1, 3, 100_000],
    ids=["all flooded", "one flooded", "none flooded"],
)
def test_entry_versions_handles_duplicates_late_events_and_nulls(
    spark, monkeypatch, max_rows_in_window
):
    monkeypatch.setattr(history, "MAX_ROWS_IN_WINDOW", max_rows_in_window)
    log = [
        entry(1),
        entry(1),
        entry(2, at="2024-04-09"),
        (*entry(3)[:-1], None),
        entry(4),
        entry(5),
        entry(5),
    ]
    edits = [
        edit(1, 1),
        edit(2, 1, "delete", "2024-04-03"),
        edit(3, 1, at="2024-04-04", actual=8),
        edit(4, 1, at="2024-04-04", actual=None, category=None),
        edit(5, 2, actual=2),
        edit(6, 3, actual=2),
        (*edit(7, 4, actual=2)[:-1], None),
        edit(8, None),
        edit(9, None, at="2024-04-03"),
        edit(10, None, "delete", "2024-04-04"),
    ]
    deduped = deduplicate_events(
        entry_events(
            table(spark, "study_log", *log), table(spark, "log_edits", *edits, *edits)
        )
    )
    versions = entry_versions(deduped, materialize)
    assert rows_of(
        versions.select(
            "entry_id", "version", F.day("valid_from"), F.day("valid_to"), "actual"
        )
    ) == [
        (None, 1, 2, None, 1),
        (None, 2, 3, None, 1),
        (1, 1, 1, 3, 1),
        (1, 2, 4, None, None),
        (2, 1, 2, None, 2),
        (3, 1, None, 2, 1),
        (3, 2, 2, None, 2),
        (4, 1, None, 1, 2),
        (4, 2, 1, None, 1),
        (5, 1, 1, None, 1),
    ]


@pytest.mark.parametrize(
    "max_rows_in_window", [50, 100_000], ids=["one sliced", "none sliced"]
)
def test_overlapping_ranges_do_not_materialize_entries_per_request(
    spark, events, monkeypatch, max_rows_in_window
):
    monkeypatch.setattr(history, "MAX_ROWS_IN_WINDOW", max_rows_in_window)
    requests = [
        (day, 1, "2024/4/1", f"2024/4/{day}", moment("2024-04-02"))
        for day in range(1, 21)
    ]
    requests.append(
        (0, 1, "2024/4/1", "2024/4/1", moment("2024-04-01 20:00:00.001899"))
    )
    versions = entry_versions(events, materialize)
    materializer = CountingMaterializer()
    corrections = report_corrections(
        valid_requests(table(spark, "report_requests", *requests)),
        versions,
        materializer,
    )
    expected = [
        (0, 1900, NUM_ENTRIES + 2),
        *((day, NUM_ENTRIES, NUM_ENTRIES + 2) for day in range(1, 21)),
    ]
    assert rows_of(corrections, "request_id", "old_actual", "new_actual") == expected
    assert materializer.rows < 1.5 * NUM_ENTRIES


def test_reissue_does_not_materialize_unrequested_entries(spark, tmp_path, monkeypatch):
    original_stored_copy = workspace.stored_copy
    row_counts = []

    def spy_stored_copy(*args) -> DataFrame:
        materialized = original_stored_copy(*args)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(workspace, "stored_copy", spy_stored_copy)
    log = table(
        spark, "study_log", *(entry(i, learner_id=i) for i in range(NUM_ENTRIES))
    )
    requests = table(
        spark, "report_requests", (1, 1, "2024/4/1", "2024/4/7", moment("2024-04-02"))
    )
    corrections = reissue_reports(
        requests, log, table(spark, "log_edits", edit(1, 1, actual=3)), str(tmp_path)
    )
    assert rows_of(corrections) == [(1, "数学", 1, "changed", 1, 1, 3, 1)]
    assert sum(row_counts) < 20


@pytest.mark.parametrize(
    "max_rows_in_window", [2, 100_000], ids=["sliced", "not sliced"]
)
def test_corrections_handle_duplicates_and_nulls(
    spark, tmp_path, monkeypatch, max_rows_in_window
):
    monkeypatch.setattr(history, "MAX_ROWS_IN_WINDOW", max_rows_in_window)
    week = ("2024/4/1", "2024/4/7")
    day = moment("2024-04-02")
    requests = table(
        spark,
        "report_requests",
        (1, 1, *week, day),
        (2, 1, *week, None),
        (3, None, *week, day),
    )
    log = table(
        spark,
        "study_log",
        entry(1),
        entry(1),
        entry(2, learner_id=None),
        entry(3, date_text=None),
    )
    edits = table(
        spark,
        "log_edits",
        edit(1, 1, actual=None),
        edit(1, 1, actual=None),
        edit(2, 2, "delete"),
    )
    assert rows_of(reissue_reports(requests, log, edits, str(tmp_path))) == [
        (1, "数学", 1, "changed", 1, 1, 0, 1),
        (2, "数学", 1, "added", None, None, 0, 1),
        (3, "数学", None, "removed", 1, 1, None, None),
    ]


def test_key_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    df = create_df(spark, "id long", [(None,), *((i,) for i in range(-500, 500))])
    matched, unmatched = map(
        rows_of,
        frames.split_by_key_bitmap(
            df, create_df(spark, "id int", [(None,), (-3,), (8,), (8,)]), ["id"]
        ),
    )
    assert {(None,), (-3,), (8,)} <= set(matched) and len(matched) < 10
    assert len(matched + unmatched) == len(set(matched + unmatched)) == 1001
