"""Tests that erasure deletes closed accounts from every file of the stored tables and preserves all other rows."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from studypace.cli import main
from studypace.jobs.erasure import (
    PERSONAL_TABLES,
    StaleVersionsError,
    erase_closed_accounts,
)
from studypace.sources.storage import SelfCleaningTable, Table
from studypace.sources.workspace import NewFolder
from tests.awkward import write_tables
from tests.support import edit, entry, sort_rows, rows_of, stopped_at_write, table

RETAINED_ENTRIES = [
    entry(1),
    entry(1),
    entry(2, learner_id=2, date_text=None, category=None),
    entry(3, learner_id=None),
]
INPUT_ROWS = {
    "study_log": [
        *RETAINED_ENTRIES,
        entry(4, learner_id=8),
        entry(4, learner_id=8),
        entry(5, learner_id=9),
    ],
    # Edits are erased based on their own learner_id, not that of the entry they reference.
    "log_edits": [edit(1, 4, learner_id=1), edit(2, 1, learner_id=9)],
    "study_files": [],
}
EXPECTED_RECEIPT = [
    ("log_edits", 2, 1, 1, 1, 1),
    ("study_files", 0, 0, 0, 0, 0),
    ("study_log", 7, 3, 2, 4, 2),
]


def erase(spark, output: Path, open_accounts=(1, 2)) -> list[tuple]:
    learners = table(
        spark,
        "learners",
        *((learner_id, None, None, None) for learner_id in open_accounts),
    )
    tables = {name: table(spark, name, *rows) for name, rows in INPUT_ROWS.items()}
    return rows_of(erase_closed_accounts(tables, learners, str(output)))


def list_parquet_files(output: Path) -> set[Path]:
    return {file for name in INPUT_ROWS for file in (output / name).rglob("*.parquet")}


def read_stored_learner_ids(output: Path) -> set[int | None]:
    return {
        learner_id
        for file in list_parquet_files(output)
        for learner_id in pq.read_table(file)["learner_id"].to_pylist()
    }


def read_output_rows(spark, output: Path, name: str) -> list[tuple]:
    output_table = Table(spark, f"{output}/{name}")
    return rows_of(output_table.read()) if output_table.parts() else []


def test_erases_closed_accounts_from_all_files_and_is_idempotent(spark, tmp_path):
    assert erase(spark, tmp_path) == EXPECTED_RECEIPT
    assert read_stored_learner_ids(tmp_path) == {1, 2, None}
    assert rows_of(Table(spark, f"{tmp_path}/study_log").read()) == sort_rows(
        RETAINED_ENTRIES
    )

    files = list_parquet_files(tmp_path)
    assert erase(spark, tmp_path) == EXPECTED_RECEIPT
    assert (
        list_parquet_files(tmp_path) == files
        and read_output_rows(spark, tmp_path, "pending") == []
    )


@pytest.mark.parametrize("write", [4, 6, 11])
def test_rerun_completes_interrupted_erasure(spark, tmp_path, write):
    with stopped_at_write(write):
        erase(spark, tmp_path)
    assert erase(spark, tmp_path) == EXPECTED_RECEIPT
    assert read_stored_learner_ids(tmp_path) == {1, 2, None}


def test_stale_version_from_another_run_is_reported_not_deleted_and_blocks_receipt(
    spark, tmp_path
):
    erase(spark, tmp_path)
    log_table = Table(spark, f"{tmp_path}/study_log")
    files = list_parquet_files(tmp_path)
    version = log_table.parts()["all"]
    with pytest.raises(StaleVersionsError) as exc_info:
        erase(spark, tmp_path, open_accounts=[1])
    assert exc_info.value.folders == [version] and files < list_parquet_files(tmp_path)
    assert rows_of(log_table.read(), "learner_id") == [(None,), (1,), (1,)]
    assert read_output_rows(spark, tmp_path, "receipt") == []
    assert read_output_rows(spark, tmp_path, "pending") == [("study_log", version)]

    with mock.patch.object(Table, "obsolete_folders", return_value=[]):
        assert erase(spark, tmp_path, open_accounts=[1]) == [
            *EXPECTED_RECEIPT[:2],
            ("study_log", 4, 1, 1, 3, 1),
        ]
    assert read_output_rows(spark, tmp_path, "pending") == []


def test_killed_run_records_leftover_version_as_pending(spark, tmp_path):
    # Disable __exit__ to simulate a killed process, which never runs its cleanup.
    with mock.patch.object(
        SelfCleaningTable, "__exit__", return_value=None
    ), stopped_at_write(4):
        erase(spark, tmp_path)
    pending_row = "study_log", Table(spark, f"{tmp_path}/study_log").parts()["all"]
    assert 8 in read_stored_learner_ids(tmp_path) and pending_row in read_output_rows(
        spark, tmp_path, "pending"
    )

    with pytest.raises(StaleVersionsError):
        erase(spark, tmp_path)
    assert (
        read_output_rows(spark, tmp_path, "pending") == [pending_row]
        and read_output_rows(spark, tmp_path, "receipt") == []
    )


def test_new_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_erase_command_writes_receipt_for_every_personal_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"study_log": INPUT_ROWS["study_log"], "learners": [(1, None, None, None)]},
    )
    main(["erase", "--data-dir", data_dir, "--output", f"{tmp_path}/out"])
    erased_counts = dict(
        rows_of(
            Table(spark, f"{tmp_path}/out/receipt").read(), "table_name", "rows_erased"
        )
    )
    assert erased_counts == dict.fromkeys(PERSONAL_TABLES, 0) | {"study_log": 4}
