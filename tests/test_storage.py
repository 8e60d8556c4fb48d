from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from studypace.sources.storage import CsvTable, KeyedTable, Table
from studypace.sources.workspace import (
    ScratchFolder,
    IterationState,
    drafts,
    materialize,
    get_checkpoint_dir,
    stored_copy,
)
from tests.support import create_df, sort_rows, rows_of


def test_overwriting_part_leaves_other_parts_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "not" / "there" / "yet"))
    table.write(spark.range(0, 2), "a")
    table.write(spark.range(5, 6), "b")
    table.write(spark.range(9, 10), "a")
    assert rows_of(table.read()) == [(5,), (9,)]
    assert [Path(folder).name for folder in table.obsolete_folders()] == ["000001-a"]
    with pytest.raises(FileNotFoundError):
        table.read("c")
    with pytest.raises(ValueError):
        table.write(spark.range(1), "../elsewhere")


def test_failed_write_preserves_existing_data(spark, tmp_path):
    Table(spark, str(tmp_path)).write(spark.range(2))
    failing_df = spark.range(100).withColumn(
        "id", when(col("id") < 99, col("id")).otherwise(raise_error("lost"))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        Table(spark, str(tmp_path)).write(failing_df)
    assert rows_of(Table(spark, str(tmp_path)).read()) == [(0,), (1,)]
    assert rows_of(Table(spark, str(tmp_path)).write(spark.range(1))) == [(0,)]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    rows = list(
        enumerate(
            [
                None,
                "",
                " padded ",
                'a "b", c',
                "two\nlines",
                "back\\slash",
                "#hash",
                "null",
                "📘",
            ]
        )
    )
    assert (
        rows_of(
            CsvTable(spark, str(tmp_path)).write(
                create_df(spark, "id int, text string", rows)
            )
        )
        == rows
    )


def test_keyed_table_matches_reference_dict_across_merges_and_compactions(
    spark, tmp_path
):
    merges = [
        ({"a": [1, 2], None: [3], "b": [4]}, []),
        ({"a": [5]}, ["a", "b"]),
        ({"b": [6]}, [None]),
        ({}, []),
        ({None: [7]}, ["a"]),
        ({"a": [8]}, ["c"]),
    ]
    expected = {}
    for i, (upserts, deleted_keys) in enumerate(merges):
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
        table.merge(
            create_df(
                spark,
                "key string, value int",
                [(key, value) for key in upserts for value in upserts[key]],
            ),
            f"batch{i // 2}",
            create_df(spark, "key string", [(key,) for key in deleted_keys]),
        )
        expected |= dict.fromkeys(deleted_keys, []) | upserts
        assert rows_of(table.read()) == sort_rows(
            (key, value) for key in expected for value in expected[key]
        )
        matched_df = table.read(
            matching=create_df(spark, "key string", [(None,), ("b",), ("b",)])
        )
        assert rows_of(matched_df) == sort_rows(
            (key, value) for key in (None, "b") for value in expected[key]
        )
        assert table.last_batch() == f"batch{i // 2}"
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    obsolete_dirs = {Path(folder).name for folder in table.obsolete_folders()}
    assert (
        obsolete_dirs
        and obsolete_dirs
        == {folder.name for folder in tmp_path.iterdir()} - active_dirs
    )


def test_small_merges_are_compacted_without_rewriting_base_data(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    table.merge(spark.range(100).withColumn("value", lit(0)), "base")
    for step in range(1, 6):
        table.merge(
            spark.range(1).withColumn("value", lit(step)),
            "small",
            removed=spark.range(step, step + 1),
        )
    assert rows_of(table.read()) == [(0, 5), *((key, 0) for key in range(6, 100))]
    active_dirs = sorted({Path(file).parent.name for file in table.read().inputFiles()})
    assert (
        active_dirs[0] == "000001-base.1"
        and active_dirs[1].endswith("-folded")
        and len(active_dirs) == 3
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_folder_deletes_only_its_own_directory(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    with ScratchFolder(spark) as scratch_dir:
        assert (
            stored_copy(materialized_df, f"{scratch_dir}/copy").count() == 3
            and Path(scratch_dir).exists()
        )
    assert not Path(scratch_dir).exists() and materialized_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    cluster_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=cluster_sc, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_sc, conf={}))


def test_external_readers_see_each_exported_row_once_after_failure_and_rerun(
    spark, tmp_path
):
    def read_exported_rows() -> list[tuple]:
        rows = rows_of(spark.read.csv(f"{tmp_path}/current", header=True))
        assert rows == rows_of(
            spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True)
        )
        return rows

    CsvTable(spark, str(tmp_path)).write(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        CsvTable(spark, str(tmp_path)).write(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id")
        )
    assert read_exported_rows() == [("0",), ("1",)]
    for start in (5, 6):
        CsvTable(spark, str(tmp_path)).write(spark.range(start, start + 1))
        assert read_exported_rows() == [(str(start),)]


def test_export_splits_large_partition_into_ordered_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(CsvTable, "ROWS_PER_FILE", 2)
    CsvTable(spark, str(tmp_path)).write(spark.range(5, numPartitions=1))
    file_lines = [
        file.read_text().split() for file in sorted(tmp_path.glob("current/*.csv"))
    ]
    assert file_lines == [["id", "0", "1"], ["id", "2", "3"], ["id", "4"]]


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        CsvTable(spark, str(tmp_path)).write(spark.range(1))


def test_appended_parts_are_compacted_without_duplicating_retried_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "PARTS_PER_FOLD", 3)
    for batch_id in [0, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 9, 10]:
        table = Table(spark, str(tmp_path), "id long")
        table.append(spark.range(batch_id, batch_id + 1), f"batch{batch_id}")
        assert len(table.parts()) <= 5
    assert (
        rows_of(table.read()) == [(batch_id,) for batch_id in range(11)]
        and len(table.parts()) == 3
    )


def test_iteration_state_and_drafts_clean_up_intermediate_files(spark):
    def input_files_exist(df) -> bool:
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    state = IterationState("numbers")
    with drafts(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3), "numbers")
        first_df = state.replace(temp_df)
    second_df = state.replace(first_df.filter("id > 0"))
    assert (
        not input_files_exist(temp_df)
        and not input_files_exist(first_df)
        and second_df.count() == 2
    )
