"""Tests that per-task memory usage stays bounded as stored tables grow."""

from unittest import mock

from pyspark.sql.functions import col, explode, lit, sequence, sha2

from studypace import frames, session
from studypace.jobs.current_log import CurrentLog, WeeklyDetail
from studypace.sources.storage import Table
from studypace.sources.workspace import materialize
from tests.support import edit, entry, rows_of, settings, measure_shuffle_bytes, table

NUM_ENTRIES = 20_000


def incompressible_log(spark):
    """Build a study log whose categories are 64-character hashes that compress poorly."""
    entry_ids = explode(sequence(lit(1).cast("long"), lit(NUM_ENTRIES)))
    entries_df = table(spark, "study_log", entry(1)).withColumn("entry_id", entry_ids)
    return materialize(
        entries_df.withColumn("category", sha2(col("entry_id").cast("string"), 256)),
        "log",
    )


def test_refresh_limits_input_split_size_and_restores_session_conf(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "TASK_INPUT_BYTES", 64 << 10)
    log_df = incompressible_log(spark)
    partition_counts = []
    original_write = Table.write

    def get_size_conf() -> dict[str, str]:
        return {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.endswith(("Bytes", "Threshold"))
        }

    def write_spy(*args):
        partition_counts.append(log_df.select("*").rdd.getNumPartitions())
        return original_write(*args)

    detail = WeeklyDetail(spark, str(tmp_path))
    original_conf = get_size_conf()
    with mock.patch.object(Table, "write", write_spy):
        detail.refresh(log_df, table(spark, "log_edits"), "all")
    assert min(partition_counts) > 15 and get_size_conf() == original_conf
    assert detail.read().count() == NUM_ENTRIES


def test_current_log_read_does_not_shuffle_unedited_entries(spark, tmp_path):
    current_log = CurrentLog(spark, str(tmp_path))
    current_log.add_entries(incompressible_log(spark), "all")
    current_log.merge_edits(
        table(spark, "log_edits", edit(1, 5, actual=2), edit(2, 6, "delete")), "edits"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < measure_shuffle_bytes(current_log.read()) < NUM_ENTRIES
    assert rows_of(current_log.read().groupBy("actual").count()) == [
        (1, NUM_ENTRIES - 2),
        (2, 1),
    ]


def test_prefiltered_read_avoids_sort_merge_join_and_retains_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", 1)
    current_log = CurrentLog(spark, str(tmp_path))
    current_log.add_entries(
        table(spark, "study_log", *map(entry, [None, *range(500)])), "all"
    )
    current_log.merge_edits(
        table(
            spark,
            "log_edits",
            edit(1, 5, actual=2),
            edit(2, 6, "delete"),
            edit(3, None),
        ),
        "edits",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "SortMergeJoin"
            not in current_log.read(by_sieve=True)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert rows_of(current_log.read(by_sieve=True)) == rows_of(current_log.read())
