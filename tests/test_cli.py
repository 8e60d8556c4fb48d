"""Tests for CLI commands not already covered by the job and streaming tests."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from studypace.cli import main
from studypace.jobs.activity_table import read_activity
from studypace.jobs.current_log import WeeklyDetail
from studypace.jobs.merged_uploads import MergedUploads
from studypace.sources.storage import CsvTable, KeyedTable, Table
from studypace.sources.tables import load_table, table_path
from studypace.streaming.edit_trail import EditTrail
from studypace.streaming.replay import deliver_batch
from studypace.vocabulary import SCHEDULE_HEADER, STUDY_HEADER
from tests.awkward import write_tables
from tests.support import (
    make_schedule_change,
    edit,
    entry,
    make_response,
    rows_of,
    settings,
    table,
    make_upload,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tables = {
        "study_log": [entry(1, actual=2), entry(2, date_text="2023/05/01", actual=7)],
        "log_edits": [edit(1, 2, "delete")],
        "study_files": [make_upload(1, f"{STUDY_HEADER}\n2024/04/01,数学,3,1")],
        "schedule_changes": [
            make_schedule_change(1, "2023-04-01", 1, 1),
            make_schedule_change(2, "2024-04-01", 2, 2),
        ],
        "holiday_payloads": [
            make_response(1, 2024, "{}"),
            make_response(2, 2025, "{}"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def run(tmp_path):
    return lambda *arguments: main([*arguments, f"--output={tmp_path}"])


@pytest.mark.parametrize(
    ("arguments", "measure", "expected"),
    [
        (["period_total"], "actual", 2),
        (["period_total", "--period", "2023/05/01", "2023/05/31"], "actual", 7),
        (["plan_calendar", "--fiscal-year=2023"], "hours", 366),
        (["year_end_outlook", "--as-of=2023-05-02"], "shortfall", 31 - 7),
    ],
)
def test_query_applies_scope_options(
    spark, run, data_dir, tmp_path, arguments, measure, expected
):
    run("query", *arguments, f"--data-dir={data_dir}")
    assert rows_of(Table(spark, str(tmp_path)).read().agg(F.sum(measure))) == [
        (expected,)
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["query", "all_summaries", "--fiscal-year=2023", "--data-dir=tables"],
            "all_summaries takes no --fiscal-year",
        ),
        (
            ["stream", "school-activity", "--inbox=inbox"],
            "school-activity needs --data-dir",
        ),
        (
            ["stream", "plan-reached", "--inbox=inbox", "--data-dir=tables"],
            "plan-reached needs --fiscal-year",
        ),
    ],
)
def test_rejects_unsupported_or_missing_options(
    spark, run, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert complaint in capsys.readouterr().err


def test_report_from_single_learner_csv(spark, run, tmp_path):
    (tmp_path / "my_log.csv").write_text(
        f"{STUDY_HEADER}\n2024/04/01 (月),数学,3,1.5", encoding="utf-8-sig"
    )
    run(
        "report",
        "--start=2024/04/01",
        "--end=2024/04/07",
        f"--uploads={tmp_path}/my_log.csv",
    )
    bars = Table(spark, f"{tmp_path}/period_bars").read()
    assert rows_of(bars, "learner_id", "hours", "label") == [
        (0, 1.5, None),
        (0, 3, "+1.5時間"),
    ]


def test_calendar_with_custom_start_month_and_weekend(spark, run, data_dir, tmp_path):
    (tmp_path / "schedule.csv").write_text(f"{SCHEDULE_HEADER}\n2024-01-01,1,5")
    source_args = (
        f"--schedules={tmp_path}/schedule.csv",
        f"--holidays={table_path(data_dir, 'holiday_payloads')}",
    )
    run(
        "calendar",
        "--fiscal-year=2025",
        "--start-month=1",
        "--weekend-days=5",
        *source_args,
    )
    calendar = CsvTable(spark, f"{tmp_path}/calendar").read()
    assert rows_of(calendar.agg(F.min("date"), F.max("date"))) == [
        ("2025-01-01", "2025-12-31")
    ]
    assert rows_of(calendar.filter("hours = '5'").groupBy("weekday_name").count()) == [
        ("Friday", 52)
    ]


def test_activity(spark, run, data_dir, tmp_path):
    run(
        "activity",
        "--start=2023/04/01",
        "--end=2024/03/31",
        f"--log={table_path(data_dir, 'study_log')}",
    )
    assert rows_of(read_activity(spark, str(tmp_path)), "date") == [(date(2023, 5, 1),)]


def test_backfill(spark, run, data_dir, tmp_path, caplog):
    changes = table_path(data_dir, "schedule_changes")
    holidays = table_path(data_dir, "holiday_payloads")
    run(
        "backfill",
        "--years",
        "2023",
        "2024",
        f"--changes={changes}",
        f"--holidays={holidays}",
    )
    assert rows_of(
        Table(spark, str(tmp_path)).read().groupBy("fiscal_year").sum("hours")
    ) == [(2023, 366), (2024, 730)]
    assert "The holidays of 2023 are not usable (not_requested)" in caplog.text


def test_merge_uploads(spark, run, data_dir, tmp_path):
    run(
        "merge-uploads",
        f"--uploads={table_path(data_dir, 'study_files')}",
        "--batch=monday",
    )
    assert rows_of(MergedUploads(spark, str(tmp_path)).read(), "file_id", "actual") == [
        (1, 3)
    ]


def test_refresh(spark, run, data_dir, tmp_path):
    log = table_path(data_dir, "study_log")
    edits = table_path(data_dir, "log_edits")
    run("refresh", f"--log={log}", f"--edits={edits}", "--batch=monday")
    assert rows_of(WeeklyDetail(spark, str(tmp_path)).read(), "week", "actual") == [
        ("24年14週", 2)
    ]


def test_stream_with_side_inputs(spark, run, data_dir, tmp_path):
    load_table(spark, data_dir, "schedule_changes").write.parquet(
        f"{tmp_path}/inbox/schedule_changes/first"
    )
    run(
        "stream",
        "plan-refresh",
        f"--inbox={tmp_path}/inbox",
        f"--data-dir={data_dir}",
        "--fiscal-year=2024",
    )
    calendar = KeyedTable(spark, f"{tmp_path}/plan_calendar", ["learner_id"]).read()
    assert rows_of(calendar.agg(F.sum("hours"))) == [(730,)]


def test_closing_stream_flushes_pending_rows(spark, run, data_dir, tmp_path):
    trail = EditTrail(spark, f"{tmp_path}/inbox", str(tmp_path))
    orphan_edit = table(spark, "log_edits", edit(1, 99))
    deliver_batch(
        trail,
        {
            "study_log": load_table(spark, data_dir, "study_log"),
            "log_edits": orphan_edit,
        },
        "first",
    )
    for flags, expected in (([], []), (["--close"], [(1, False)])):
        run("stream", "edit-trail", f"--inbox={trail.inbox}", *flags)
        assert rows_of(trail.read(), "edit_id", "matched") == expected


@pytest.mark.parametrize(
    "command",
    [
        "backfill --years 2023 --changes={0}/schedule_changes.parquet --holidays={0}/holiday_payloads.parquet",
        "nightly --run-date=2024-02-01 --data-dir={0}",
        "stream plan-refresh --inbox=inbox --data-dir={0} --fiscal-year=2023",
        "stream plan-reached --inbox=inbox --data-dir={0} --fiscal-year=2023",
    ],
)
def test_strict_holidays_rejects_year_without_holiday_data(
    spark, run, data_dir, tmp_path, command
):
    with pytest.raises(ValueError, match="holidays of 2023 are not usable"):
        run(*command.format(data_dir).split(), "--strict-holidays")
    assert not list(tmp_path.iterdir())


def test_log_report_builds_charts_from_csv_with_multiple_input_splits(
    spark, run, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        STUDY_HEADER,
        *['2024/04/01 (月),"a,b",1.5,1'] * 400,
        "2024/05/01,数学,1,1",
        "",
        "x",
        STUDY_HEADER,
    ]
    arguments = (
        "log-report",
        "--start=2024/04/01",
        "--end=2024/04/07",
        f"--log-csv={tmp_path}/log.csv",
    )
    (tmp_path / "log.csv").write_text("\r\n".join(lines[1:]), encoding="utf-8")
    with pytest.raises(ValueError, match="does not begin with"):
        run(*arguments)
    (tmp_path / "log.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        run(*arguments)
    expected = {
        "weekly_stacked": (
            "期間,週,科目,種別,時間,達成率(%),目標超過",
            '24年14週 実績,24年14週,"a,b",実績,600,150.0,200',
        ),
        "weekly_total": (
            "週,科目,種別,時間,達成率(%),目標超過",
            "24年14週,合計,週間実績計,600,150.0,200",
        ),
        "period_total": (
            "科目,種別,時間,達成率(%),目標超過",
            '"a,b",実績,600,150.0,200',
        ),
    }
    for chart, first_lines in expected.items():
        (file,) = tmp_path.glob(f"{chart}/current/*.csv")
        assert tuple(file.read_text(encoding="utf-8").splitlines()[:-1]) == first_lines
    assert rows_of(Table(spark, f"{tmp_path}/quarantine").read()) == [
        ("bad_date", STUDY_HEADER),
        ("bad_shape", "x"),
    ]
