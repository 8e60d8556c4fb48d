"""Tests that streaming jobs exactly match their reference SQL after a mid-batch failure and restart."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64

from studypace.cli import main
from studypace.frames import cast_decimals_to_double
from studypace.operators.large_groups import with_running_total
from studypace.operators.schedules import learner_calendars
from studypace.plans import incremental_sql, inputs
from studypace.sources.storage import Table
from studypace.sources.tables import load_table
from studypace.streaming.edit_trail import EditTrail
from studypace.streaming.log_tables import LiveWeeklyDetail, LogIngest
from studypace.streaming.notices import (
    InactivityAlerts,
    PlanReachedNotices,
    WeeklyStatements,
)
from studypace.streaming.refreshers import PlanRefresh, UploadReports
from studypace.streaming.replay import split_by_arrival_time, deliver_batch, replay
from studypace.streaming.school_activity import SchoolActivity
from tests.support import (
    assert_matches_sql,
    edit,
    entry,
    create_df,
    hours,
    moment,
    rows_of,
    stopped_at_write,
    table,
)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "inbox"), str(tmp_path / "output")


def run_available_now(job) -> None:
    job.start(availableNow=True).awaitTermination()


def run_with_restarts(make_job, batches, writes_per_batch):
    """Process two batches, interrupting the second before its last write and again before Spark commits it."""
    deliver_batch(make_job(), batches[0], "first")
    run_available_now(make_job())
    deliver_batch(make_job(), batches[1], "second")
    with stopped_at_write(writes_per_batch):
        run_available_now(make_job())
    failing_job = make_job()
    original_handle = failing_job.handle

    def handle_then_fail(df, batch):
        original_handle(df, batch)
        raise InterruptedError("stopped by the test")

    failing_job.handle = handle_then_fail
    with pytest.raises(Exception, match="stopped by the test"):
        run_available_now(failing_job)
    job = make_job()
    run_available_now(job)
    return job


def make_ordered_batches(spark, data_dir, *table_names):
    return split_by_arrival_time(spark, data_dir, table_names, 2)


def make_out_of_order_batches(spark, data_dir, table_name):
    """Return two overlapping batches: a sample from across the time range, then the full table."""
    df = load_table(spark, data_dir, table_name)
    return [{table_name: df.filter(xxhash64(df.columns[0]) > 0)}, {table_name: df}]


def assert_job_matches_sql(job, data_dir, sql):
    assert_matches_sql(cast_decimals_to_double(job.read()), data_dir, sql)


def test_log_ingest(spark, awkward_dir, folders):
    job = run_with_restarts(
        lambda: LogIngest(spark, *folders),
        make_out_of_order_batches(spark, awkward_dir, "study_log"),
        2,
    )
    assert_job_matches_sql(job, awkward_dir, incremental_sql.STREAM_LOG_INGEST)
    input_ids_df = (
        load_table(spark, awkward_dir, "study_log").select("entry_id").distinct()
    )
    assert sorted(
        rows_of(job.read(), "entry_id") + rows_of(job.quarantine.read(), "entry_id")
    ) == rows_of(input_ids_df)


def test_weekly_detail(spark, awkward_dir, folders):
    job = run_with_restarts(
        lambda: LiveWeeklyDetail(spark, *folders),
        make_out_of_order_batches(spark, awkward_dir, "study_log"),
        2,
    )
    assert_job_matches_sql(job, awkward_dir, incremental_sql.STREAM_WEEKLY_DETAIL)


def test_upload_reports(spark, awkward_dir, folders):
    reversed_batches = make_ordered_batches(spark, awkward_dir, "study_files")[::-1]
    job = run_with_restarts(lambda: UploadReports(spark, *folders), reversed_batches, 2)
    assert_job_matches_sql(job, awkward_dir, incremental_sql.STREAM_UPLOAD_REPORTS)
    reasons = {reason for (reason,) in rows_of(job.quarantine.read(), "reason")}
    assert reasons == {"empty", "bad_header", "bad_shape", "bad_date", "bad_hours"}


def test_plan_refresh(spark, awkward_dir, folders):
    holidays_df = inputs.holidays(spark, awkward_dir)
    batches = make_out_of_order_batches(spark, awkward_dir, "schedule_changes")
    job = run_with_restarts(
        lambda: PlanRefresh(spark, *folders, holidays_df, inputs.YEAR), batches, 3
    )
    assert_job_matches_sql(job, awkward_dir, incremental_sql.STREAM_PLAN_REFRESH)
    assert not job.quarantine.read().isEmpty()


def test_week_close(spark, awkward_dir, folders):
    job = run_with_restarts(
        lambda: WeeklyStatements(spark, *folders),
        make_ordered_batches(spark, awkward_dir, "study_log"),
        4,
    )
    assert_job_matches_sql(job, awkward_dir, incremental_sql.STREAM_WEEK_CLOSE)


def test_plan_reached(spark, awkward_dir, folders):
    changes_df = load_table(spark, awkward_dir, "schedule_changes")
    calendar_df = learner_calendars(
        changes_df, inputs.holidays(spark, awkward_dir), inputs.YEAR
    )
    batches = make_ordered_batches(spark, awkward_dir, "study_log")
    job = run_with_restarts(
        lambda: PlanReachedNotices(spark, *folders, calendar_df, inputs.YEAR),
        batches,
        3,
    )
    assert_job_matches_sql(job, awkward_dir, incremental_sql.STREAM_PLAN_REACHED)


def test_running_total_is_computed_only_for_weeks_that_can_reach_plan(
    spark, folders, monkeypatch
):
    calendar_rows = [(learner_id, inputs.YEAR.first, hours(5)) for learner_id in (1, 2)]
    calendar_df = create_df(
        spark, "learner_id long, date date, hours decimal(18,4)", calendar_rows
    )
    job = PlanReachedNotices(spark, *folders, calendar_df, inputs.YEAR)
    briefly_above_plan_entries = (
        entry(1, actual=6),
        entry(2, actual=-4),
        entry(3, actual=None),
    )
    below_plan_entries = [
        entry(entry_id, learner_id=2, actual=0.01) for entry_id in range(100, 400)
    ]
    input_row_counts = []

    def running_total_spy(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return with_running_total(df, *args, **kwargs)

    monkeypatch.setattr(
        "studypace.streaming.notices.with_running_total", running_total_spy
    )
    job.handle(
        table(spark, "study_log", *briefly_above_plan_entries, *below_plan_entries),
        "batch0",
    )
    job.handle(
        table(
            spark, "study_log", entry(500, learner_id=2, actual=2), entry(501, actual=9)
        ),
        "batch1",
    )
    assert rows_of(job.read(), "learner_id", "entry_id", "actual") == [
        (1, 1, 6),
        (2, 500, 5),
    ]
    assert input_row_counts == [4, 2]


def test_school_activity(spark, awkward_dir, folders):
    learners_df = load_table(spark, awkward_dir, "learners")
    batches = make_out_of_order_batches(spark, awkward_dir, "study_log")
    job = run_with_restarts(
        lambda: SchoolActivity(spark, *folders, learners_df), batches, 3
    )
    assert_job_matches_sql(job, awkward_dir, incremental_sql.STREAM_SCHOOL_ACTIVITY)


def test_inactivity_alerts(spark, awkward_dir, folders):
    job = run_with_restarts(
        lambda: InactivityAlerts(spark, *folders),
        make_ordered_batches(spark, awkward_dir, "study_log"),
        1,
    )
    assert_job_matches_sql(job, awkward_dir, incremental_sql.STREAM_INACTIVITY_ALERTS)


def test_edit_trail(spark, awkward_dir, folders):
    job = run_with_restarts(
        lambda: EditTrail(spark, *folders),
        make_ordered_batches(spark, awkward_dir, "study_log", "log_edits"),
        3,
    )
    job.close()
    job.close()
    assert_job_matches_sql(job, awkward_dir, incremental_sql.STREAM_EDIT_MATCHING)
    initial_count = job.read().count()
    next_batch = {
        "study_log": table(spark, "study_log", entry(10**6, at="2030-01-01")),
        "log_edits": table(spark, "log_edits", edit(10**6, 10**6, at="2030-01-01")),
    }
    deliver_batch(job, next_batch, "after-closing")
    run_available_now(job)
    assert job.read().count() == initial_count + 1


def test_early_edits_are_buffered_and_late_edits_still_match(spark, folders):
    job = EditTrail(spark, *folders)
    batches = [
        ([], [edit(1, 1, at="2024-04-01 19:00"), edit(2, 9)], []),
        ([entry(1)], [], [(1, True)]),
        ([entry(2, at="2024-09-01")], [], [(1, True), (2, False)]),
        ([], [edit(3, 1), edit(2, 9)], [(1, True), (2, False), (3, True)]),
    ]
    for batch_id, (entries, edits, expected) in enumerate(batches):
        tables = {
            "study_log": table(spark, "study_log", *entries),
            "log_edits": table(spark, "log_edits", *edits),
        }
        deliver_batch(job, tables, f"delivery{batch_id}")
        run_available_now(job)
        assert rows_of(job.read(), "edit_id", "matched") == expected


def test_inactivity_alert_requires_strictly_more_than_one_week(spark, folders):
    job = InactivityAlerts(spark, *folders)
    last_seen = moment("2024-03-05 12:00:00.000001")
    for extra_micros, expected in ((0, []), (1, [(1, last_seen)])):
        event_time = last_seen + timedelta(hours=168, microseconds=extra_micros)
        rows = entry(1, at=str(last_seen)), entry(
            2 + extra_micros, learner_id=2, at=str(event_time)
        )
        deliver_batch(
            job, {"study_log": table(spark, "study_log", *rows)}, f"tick{extra_micros}"
        )
        main(
            [
                "stream",
                "inactivity-alerts",
                f"--inbox={job.inbox}",
                f"--output={job.output}",
            ]
        )
        assert rows_of(job.read(), "learner_id", "last_seen_at") == expected


def test_late_entries_do_not_update_finalized_weekly_statement(spark, folders):
    job = WeeklyStatements(spark, *folders)
    arrival_times = {
        1: "2024-04-10 23:59:59.999999",
        2: "2024-04-11 00:00",
        3: "2024-04-02 00:00",
    }
    for entry_id, arrival_time in arrival_times.items():
        deliver_batch(
            job,
            {"study_log": table(spark, "study_log", entry(entry_id, at=arrival_time))},
            f"entry{entry_id}",
        )
        run_available_now(job)
        assert rows_of(job.read(), "entries") == ([] if entry_id == 1 else [(1,)])
    assert rows_of(job.late_entries.read(), "entry_id") == [(2,), (3,)]


def test_small_replay_uses_one_state_store_per_core_and_preserves_session_conf(
    spark, folders
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    original_conf = session.conf.getAll
    job = InactivityAlerts(session, *folders)
    replay(
        job,
        [
            {
                "study_log": table(
                    session, "study_log", entry(1), entry(2, at="2024-06-01")
                )
            }
        ],
    )
    state_store_dirs = [
        path
        for path in Path(job.output, "checkpoint/state/0").iterdir()
        if path.name.isdigit()
    ]
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
    assert (
        rows_of(job.read(), "learner_id") == [(1,)]
        and session.conf.getAll == original_conf
    )


def test_small_batches_are_compacted_and_late_duplicates_are_dropped(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(Table, "PARTS_PER_FOLD", 2)
    job = LiveWeeklyDetail(spark, *folders)
    months = [1, 2, 3, 4, 1]
    for batch_id, month in enumerate(months):
        job.handle(
            table(spark, "study_log", entry(month, at=f"2024-0{month}-01")),
            f"batch{batch_id}",
        )
    assert rows_of(job.read(), "entries", "actual") == [(4, 4)]
    assert len(Table(spark, f"{job.output}/entries").parts()) == 2
