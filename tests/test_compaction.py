"""Tests that compaction preserves all rows, writes few files per month, and is safe to interrupt and rerun."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import coalesce, expr

from studypace.cli import main
from studypace.jobs import compaction
from studypace.jobs.compaction import (
    MonthlyActivity,
    CompactionMismatchError,
    compact_activity,
)
from studypace.periods import Period
from studypace.plans import incremental, incremental_sql
from studypace.sources.storage import Table
from studypace.sources.tables import table_path
from tests.awkward import write_tables
from tests.support import assert_matches_sql, entry, sort_rows, rows_of, table

DELIVERIES = [
    *(entry(week, at=f"2024-04-{1 + 7 * week:02d}") for week in range(3)),
    entry(0, at="2024-04-01"),
    entry(5, date_text="2024/5/2", actual=None),
    entry(6, date_text="0001/01/01"),
    entry(7, date_text="2024/02/30", category=None),
]
MAY = Period.parse("2024/05/01", "2024/05/31")


@pytest.fixture
def activity(spark, tmp_path) -> MonthlyActivity:
    activity_table = MonthlyActivity(spark, str(tmp_path))
    activity_table.append(table(spark, "study_log", *DELIVERIES), "first")
    return activity_table


def test_receipt_matches_reference_sql(spark, awkward_dir):
    receipt = incremental.activity_compaction_job(spark, awkward_dir)
    assert_matches_sql(
        receipt.drop("files_before", "files_after"),
        awkward_dir,
        incremental_sql.ACTIVITY_BY_MONTH,
    )
    assert all(
        row.files_after == 1 <= row.arrival_weeks <= row.files_before
        for row in receipt.collect()
    )


def test_rerun_rewrites_only_months_with_new_data(spark, tmp_path, activity):
    receipt = compact_activity(spark, str(tmp_path))
    counts = rows_of(receipt, "log_rows", "entries", "files_before", "files_after")
    assert counts == [(1, 1, 1, 1)] * 3 + [(4, 3, 3, 1)]
    files, (may_file,) = (
        set(activity.read().inputFiles()),
        activity.read(MAY).inputFiles(),
    )
    assert rows_of(compact_activity(spark, str(tmp_path))) == rows_of(receipt)

    late_entry = entry(8, date_text="2024/05/31", at="2024-07-01")
    log_path = table_path(
        write_tables(tmp_path, {"study_log": [late_entry]}), "study_log"
    )
    for _ in range(2):
        main(
            ["append", "--log", log_path, "--batch", "late", "--output", str(tmp_path)]
        )
        assert rows_of(activity.read(MAY), "entry_id") == [(5,), (8,)]
        main(["compact", "--output", str(tmp_path)])
    assert (
        files - set(activity.read().inputFiles()) == {may_file}
        and len(activity.read().inputFiles()) == 4
    )
    assert rows_of(activity.read().drop("date")) == sort_rows([*DELIVERIES, late_entry])
    assert rows_of(activity.receipt(), "files_before") == [(1,), (1,), (2,), (3,)]


def test_interruption_or_row_mismatch_leaves_table_unchanged(activity):
    files = sorted(activity.read().inputFiles())
    original_write = compaction._write_months

    def write_corrupted(df, *args):
        original_write(df.withColumn("actual", coalesce("actual", "target")), *args)

    with mock.patch.object(compaction, "_write_months", write_corrupted), pytest.raises(
        CompactionMismatchError
    ):
        activity.compact()
    with mock.patch.object(
        Table, "finish", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        activity.compact()
    assert sorted(activity.read().inputFiles()) == files
    activity.compact()
    assert (
        rows_of(activity.read().drop("date")) == sort_rows(DELIVERIES)
        and len(activity.read().inputFiles()) == 4
    )


def test_splits_large_month_into_files_near_target_size(spark, tmp_path):
    large_df = table(spark, "study_log", entry(0)).withColumn(
        "entry_id", expr("explode(sequence(0L, 19999L))")
    )
    activity = MonthlyActivity(spark, str(tmp_path))
    activity.append(
        large_df.withColumn(
            "received_at", expr("timestampadd(WEEK, entry_id % 100, received_at)")
        ),
        "all",
    )
    activity.compact(target_file_bytes=30_000)
    sizes = [
        Path(file.removeprefix("file:")).stat().st_size
        for file in activity.read().inputFiles()
    ]
    assert len(sizes) > 1 and all(15_000 < size < 45_000 for size in sizes)
    assert Counter(row.entry_id for row in activity.read().collect()) == Counter(
        range(20_000)
    )
