"""Tests that merging a small batch scans only a small fraction of a large target table."""

import random
from collections.abc import Callable
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, sha2

from studypace.jobs.current_log import CurrentLog, WeeklyDetail
from studypace.jobs.history import EntryHistory
from studypace.jobs.merged_uploads import MergedUploads
from studypace.operators.holidays import holiday_dimension
from studypace.periods import Period
from studypace.sources.key_filters import MAX_IN_FILTER_KEYS, build_key_filter
from studypace.sources.storage import KeyedTable, MergeOnReadTable, SortedTable
from studypace.streaming.log_tables import LiveWeeklyDetail
from studypace.streaming.notices import PlanReachedNotices
from studypace.streaming.refreshers import PlanRefresh, UploadReports
from studypace.vocabulary import STUDY_HEADER
from tests.support import (
    make_schedule_change,
    edit,
    entry,
    create_df,
    rows_of,
    settings,
    measure_shuffle_bytes,
    table,
    make_upload,
    with_read_count,
)

NUM_STORED_ROWS = 120_000


def replicate_per_learner(template_df: DataFrame, key_col: str) -> DataFrame:
    """Replicate a row for ``NUM_STORED_ROWS`` learners, using each learner ID as ``key_col``."""
    replicated_df = template_df.withColumn(
        key_col, explode(sequence(lit(1).cast("long"), lit(NUM_STORED_ROWS)))
    )
    return replicated_df.withColumn("learner_id", col(key_col))


def rows_read_per_lookup(spark, merge: Callable[[], None]) -> list[int]:
    """Run a merge, then rerun each of its lookups to count the rows returned by its Parquet scans."""
    original_near, lookups = SortedTable.near, []

    def record_lookup(sorted_table: SortedTable, batch: DataFrame) -> Column:
        predicate = original_near(sorted_table, batch)
        lookups.append(sorted_table.read().filter(predicate))
        return predicate

    def count_scanned_rows(lookup_df: DataFrame) -> int:
        lookup_df.collect()
        leaves = lookup_df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if "parquet" in leaf.nodeName()
        ]
        return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)

    with mock.patch.object(SortedTable, "near", record_lookup):
        merge()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        return [count_scanned_rows(lookup_df.select("*")) for lookup_df in lookups]


def test_refresh_with_one_entry_and_edit_scans_few_rows(spark, tmp_path):
    detail = WeeklyDetail(spark, str(tmp_path))
    detail.refresh(
        replicate_per_learner(table(spark, "study_log", entry(1)), "entry_id"),
        table(spark, "log_edits"),
        "all",
    )
    batch = table(spark, "study_log", entry(0, 500)), table(
        spark, "log_edits", edit(1, 501, learner_id=500, actual=4)
    )
    scanned_row_counts = rows_read_per_lookup(
        spark, lambda: detail.refresh(*batch, "small")
    )
    assert 0 < max(scanned_row_counts) < NUM_STORED_ROWS / 10
    assert rows_of(
        detail.read().filter("learner_id IN (500, 501)"),
        "learner_id",
        "entries",
        "actual",
    ) == [(500, 3, 6)]


def test_refresh_reads_input_once_and_runs_one_lookup_per_table(spark, tmp_path):
    detail = WeeklyDetail(spark, str(tmp_path))
    detail.refresh(
        table(spark, "study_log", entry(1)), table(spark, "log_edits"), "first"
    )
    log_df, read_count = with_read_count(table(spark, "study_log", entry(2)))
    with mock.patch.object(
        SortedTable, "near", autospec=True, side_effect=SortedTable.near
    ) as near_spy:
        detail.refresh(log_df, table(spark, "log_edits", edit(1, 1, actual=4)), "later")
    assert (read_count.value, near_spy.call_count) == (1, 2)
    assert rows_of(detail.read(), "entries", "actual") == [(2, 5)]


def test_refresh_handles_duplicates_null_keys_and_rows_overridden_by_stored_edits(
    spark, tmp_path
):
    detail = WeeklyDetail(spark, str(tmp_path))
    entries = (
        entry(1),
        entry(1),
        entry(2, category=None),
        entry(3, learner_id=None),
        entry(4, date_text=None),
    )
    edits = edit(1, 5, "delete"), edit(2, 1, actual=3, at="2024-04-09")
    detail.refresh(
        table(spark, "study_log", *entries), table(spark, "log_edits", *edits), "first"
    )
    entries = (
        entry(1),
        entry(5),
        entry(6, learner_id=None),
        entry(6, learner_id=None),
        entry(None),
    )
    edits = (
        edit(3, 1, actual=9),
        edit(4, 2, "delete"),
        edit(5, 4, actual=None),
        edit(6, 7, None),
        edit(7, None),
    )
    for batch, (batch_entries, batch_edits) in {
        "later": (entries, edits * 2),
        "empty": ((), ()),
    }.items():
        detail.refresh(
            table(spark, "study_log", *batch_entries),
            table(spark, "log_edits", *batch_edits),
            batch,
        )
        groups = rows_of(detail.read(), "learner_id", "category", "entries", "actual")
        assert groups == [(None, "数学", 2, 2), (1, "数学", 2, 3)]


def test_merging_one_upload_scans_few_rows(spark, tmp_path):
    uploads = MergedUploads(spark, str(tmp_path))
    text = f"{STUDY_HEADER}\n2024/04/01,数学,1,1"
    uploads.merge(
        replicate_per_learner(
            table(spark, "study_files", make_upload(1, text)), "file_id"
        ),
        "all",
    )
    new_upload_df = table(
        spark, "study_files", make_upload(0, text, learner_id=500, at="2024-06-01")
    )
    assert (
        0
        < max(
            rows_read_per_lookup(spark, lambda: uploads.merge(new_upload_df, "small"))
        )
        < NUM_STORED_ROWS / 10
    )
    assert rows_of(uploads.read().filter("learner_id = 500"), "file_id") == [(0,)]


def test_lookup_of_mostly_recent_keys_scans_few_rows(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.merge(spark.range(-10, NUM_STORED_ROWS), "all")
    keys = [
        -7,
        NUM_STORED_ROWS // 2,
        *range(NUM_STORED_ROWS - MAX_IN_FILTER_KEYS, NUM_STORED_ROWS),
    ]
    keys_df = create_df(
        spark, "id long", [(key,) for key in (*keys, NUM_STORED_ROWS + 5, None)]
    )
    assert (
        0
        < max(rows_read_per_lookup(spark, lambda: keyed_table.read(keys_df)))
        < NUM_STORED_ROWS / 10
    )
    assert rows_of(keyed_table.read(keys_df)) == [(key,) for key in keys]


def test_sparse_key_lookup_does_not_shuffle_unmatched_rows(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keys_df = spark.range(0, NUM_STORED_ROWS, 20)
    keyed_table.merge(
        spark.range(NUM_STORED_ROWS).withColumn(
            "text", sha2(col("id").cast("string"), 512)
        ),
        "all",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0 < measure_shuffle_bytes(keyed_table.read(keys_df)) < 16 * NUM_STORED_ROWS
        )
    assert keyed_table.read(keys_df).count() == NUM_STORED_ROWS // 20


def test_history_read_does_not_shuffle_entries_merged_once(spark, tmp_path):
    history = EntryHistory(spark, str(tmp_path))
    log_df = table(spark, "study_log", *map(entry, range(10_000)))
    history.merge(log_df.filter("entry_id < 5000"), table(spark, "log_edits"), "first")
    history.merge(
        log_df.filter("entry_id >= 4999"),
        table(spark, "log_edits", edit(1, 7, actual=2)),
        "second",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < measure_shuffle_bytes(history.read()) < 10_000
    assert rows_of(history.read().groupBy("version").count()) == [(1, 10_000), (2, 1)]


def scattered(spark, column: str, num_rows: int) -> DataFrame:
    return create_df(
        spark,
        f"{column} long",
        [(key,) for key in random.Random(num_rows).sample(range(1, num_rows), 1000)],
    )


def test_sparse_key_lookup_scans_smaller_fraction_as_table_grows(spark, tmp_path):
    def measure_scan_fraction(num_rows: int) -> float:
        keyed_table = KeyedTable(spark, f"{tmp_path}/{num_rows}", ["id"])
        keys_df = scattered(spark, "id", num_rows)
        keyed_table.merge(
            spark.range(num_rows).select((col("id") * 7919 % num_rows).alias("id")),
            "all",
        )
        assert rows_of(keyed_table.read(keys_df)) == rows_of(keys_df)
        return (
            max(rows_read_per_lookup(spark, lambda: keyed_table.read(keys_df)))
            / num_rows
        )

    assert (
        measure_scan_fraction(1_000_000) < 0.45
        and measure_scan_fraction(5_000_000) < 0.11
    )


@pytest.mark.parametrize(
    "job",
    ["refresh", "history", "uploads", "live detail", "plan refresh", "plan reached"],
)
def test_job_scans_about_one_page_per_sparse_key(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(SortedTable, "PAGE_ROWS", 16)
    output_dir = str(tmp_path)
    empty_edits_df = table(spark, "log_edits")
    period = Period.parse("2024/04/01", "2024/04/01")
    source_df = replicate_per_learner(table(spark, "study_log", entry(1)), "entry_id")
    match job:
        case "refresh":
            merge = partial(
                WeeklyDetail(spark, output_dir).refresh, edits=empty_edits_df
            )
        case "history":
            merge = partial(EntryHistory(spark, output_dir).merge, edits=empty_edits_df)
        case "uploads":
            text = f"{STUDY_HEADER}\n2024/04/01,数学,1,1"
            source_df = replicate_per_learner(
                table(spark, "study_files", make_upload(1, text)), "file_id"
            )
            merge = MergedUploads(spark, output_dir).merge
        case "live detail":
            merge = LiveWeeklyDetail(spark, "unused", output_dir).handle
        case "plan refresh":
            source_df = replicate_per_learner(
                table(
                    spark,
                    "schedule_changes",
                    make_schedule_change(1, "2024-04-01", 1, 1),
                ),
                "change_id",
            )
            holidays_df = holiday_dimension(table(spark, "holiday_payloads"))
            merge = PlanRefresh(spark, "unused", output_dir, holidays_df, period).handle
        case "plan reached":
            calendar_df = source_df.select(
                "learner_id",
                lit(period.first).alias("date"),
                col("target").alias("hours"),
            )
            merge = PlanReachedNotices(
                spark, "unused", output_dir, calendar_df, period
            ).handle
    merge(source_df, batch="all")
    # Half of the batch duplicates stored rows; the other half adds new rows for existing learners.
    key_col, batch_df = col(source_df.columns[0]), source_df.join(
        scattered(spark, "learner_id", NUM_STORED_ROWS), "learner_id"
    )
    batch_df = (
        batch_df.withColumn(
            source_df.columns[0], key_col + key_col % 2 * NUM_STORED_ROWS
        )
        .select(source_df.columns)
        .cache()
    )
    assert (
        0
        < max(rows_read_per_lookup(spark, lambda: merge(batch_df, batch="scattered")))
        < NUM_STORED_ROWS / 5
    )


def test_sums_and_latest_state_are_written_without_reading_target_table(
    spark, tmp_path
):
    log = CurrentLog(spark, f"{tmp_path}/log")
    detail = LiveWeeklyDetail(spark, "unused", f"{tmp_path}/detail")
    reports = UploadReports(spark, "unused", f"{tmp_path}/reports")
    with mock.patch.object(MergeOnReadTable, "read", side_effect=AssertionError):
        for hours in (2, 1):
            batch, text = f"batch{hours}", f"{STUDY_HEADER}\n2024/04/01,数学,{hours},1"
            log.merge_edits(
                table(spark, "log_edits", edit(hours, 1, actual=hours)), batch
            )
            detail.handle(table(spark, "study_log", entry(hours, actual=hours)), batch)
            reports.handle(table(spark, "study_files", make_upload(hours, text)), batch)
    assert [rows_of(job.read(), "actual") for job in (log, detail, reports)] == [
        [(2,)],
        [(3,)],
        [(2,)],
    ]


def test_compaction_merges_appended_rows_and_batch_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MergeOnReadTable, "PARTS_PER_FOLD", 2)
    sums = MergeOnReadTable(
        spark,
        str(tmp_path),
        ["id"],
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        sums.append(
            create_df(spark, "id long, n long", [(None, 1), (batch_id % 3, 10)]),
            f"batch{batch_id}",
        )
    assert (
        rows_of(sums.resolved()) == [(None, 5), (0, 20), (1, 20), (2, 10)]
        and sums.read().count() == 6
    )
    assert rows_of(
        sums.resolved(create_df(spark, "id long", [(None,), (1,), (7,)]))
    ) == [(None, 5), (1, 20)]


@pytest.mark.parametrize("count", [200, MAX_IN_FILTER_KEYS])
def test_key_filter_has_no_false_negatives_for_sparse_keys(spark, count):
    keys = [
        None,
        -(1 << 63),
        (1 << 63) - 1,
        *(i * (1 << 62) // count for i in range(-count, count)),
    ]
    keys_df = create_df(spark, "id long", [(key,) for key in keys])
    assert keys_df.filter(build_key_filter(keys_df, "id")).count() == len(keys)
