"""Test batch job outputs, quarantining, failure recovery and reruns. Malformed input files are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit, sequence

from studypace.cli import main
from studypace.jobs.activity_table import prepare_activity, read_activity
from studypace.jobs.calendars import (
    backfill_plan_years,
    export_log_sheets,
    run_fiscal_calendar,
)
from studypace.jobs.current_log import CurrentLog, WeeklyDetail
from studypace.jobs.history import EntryHistory, reissue_reports
from studypace.jobs.merged_uploads import MergedUploads
from studypace.jobs.nightly import run_nightly_progress
from studypace.jobs.reports import (
    answer_report_requests,
    export_labelled_summary,
    run_period_report,
    run_study_summaries,
)
from studypace.operators.activity import dated_activity
from studypace.operators.summaries import weekly_detail
from studypace.periods import Period
from studypace.plans import inputs
from studypace.sources.storage import CsvTable, Table
from studypace.sources.uploads import STUDY_LAYOUT, parse_lines
from studypace.vocabulary import BYTE_ORDER_MARK, SCHEDULE_HEADER, STUDY_HEADER
from tests.awkward import write_tables
from tests.support import (
    make_schedule_change,
    edit,
    entry,
    create_df,
    moment,
    rows_of,
    stopped_at_write,
    table,
    make_upload,
)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_csv_files(spark, path: Path) -> list[list[list[str]]]:
    files = sorted(Path(CsvTable(spark, str(path)).folder).glob("*.csv"))
    return [
        list(csv.reader(file.read_text(encoding="utf-8").splitlines(keepends=True)))
        for file in files
    ]


def read_output_rows(spark, path: Path, *columns: str) -> list[tuple]:
    return rows_of(Table(spark, str(path)).read(), *columns)


@pytest.fixture
def study_folder(tmp_path) -> str:
    contents = {
        "1/10.csv": f"{STUDY_HEADER}\n2024/04/01,数学,9,9",
        "1/11.csv": f'{BYTE_ORDER_MARK}{STUDY_HEADER}\r\n2024/04/01 (月),"a,b",2,1\r\n\r\n2024/04/09,数学,1,2\r\nx,y,1,1',
        "1/12.csv": "date;subject",
        "2/13.csv": f'{STUDY_HEADER}\n2024/04/02,国語,2h,1\n2024/04/02,"国語,1,1',
    }
    return write_files(tmp_path / "uploads", contents)


def test_calendar_job_from_raw_folders(spark, tmp_path):
    schedules = {
        "1/1.csv": f"{SCHEDULE_HEADER}\n2024-06-01,3,\n2024-04-01,1.5,2\n2024-02-30,1,1",
        "2/2.csv": f"{SCHEDULE_HEADER}\n2024-04-02,1,1",
        "3/3.csv": "start,hours",
    }
    body = json.dumps({"holidays": [{"date": "2024-04-02", "name": "a, b"}]})
    input_dirs = write_files(tmp_path / "schedules", schedules), write_files(
        tmp_path / "holidays", {"2024.json": body}
    )
    output = tmp_path / "new" / "output"
    with pytest.raises(ValueError, match="no successful response for 2025"):
        run_fiscal_calendar(spark, 2024, *input_dirs, str(output))
    assert not output.exists()

    write_files(tmp_path / "holidays", {"2025-7.json": "{}"})
    with stopped_at_write(2):
        run_fiscal_calendar(spark, 2024, *input_dirs, str(output))
    source_args = f"--schedules={input_dirs[0]}", f"--holidays={input_dirs[1]}"
    main(["calendar", "--fiscal-year=2024", *source_args, f"--output={output}"])
    lines = [
        line for file in read_csv_files(spark, output / "calendar") for line in file[1:]
    ]
    assert lines[0] == ["1", "2024-04-01", "Monday", "false", "", "1.5"]
    assert lines[1] == ["1", "2024-04-02", "Tuesday", "true", "a, b", "2"]
    assert len(lines) == 365 and lines == sorted(lines)
    rejected = read_output_rows(
        spark, output / "quarantine", "learner_id", "line_no", "reason"
    )
    assert rejected == [
        (1, 4, "bad_date"),
        (2, None, "no_anchor"),
        (3, None, "bad_header"),
    ]


def test_report_job(spark, study_folder, tmp_path):
    output = tmp_path / "results"
    with pytest.raises(ValueError, match="not a real day"):
        run_period_report(spark, "2024/04/01", "2024/04/31", study_folder, str(output))
    assert not output.exists()
    run_period_report(spark, "2024/04/01", "2024/04/30", study_folder, str(output))
    main(
        [
            "report",
            "--start=2024/4/1",
            "--end=2024/4/7",
            f"--uploads={study_folder}",
            f"--output={output}",
        ]
    )
    bars = read_output_rows(
        spark, output / "period_bars", "category", "kind", "hours", "label"
    )
    assert bars == [("a,b", "実績", 2, "+1.0時間"), ("a,b", "目標", 1, None)]
    rejected = read_output_rows(
        spark, output / "quarantine", "file_id", "line_no", "reason"
    )
    assert rejected == [
        (11, 5, "bad_date"),
        (12, None, "bad_header"),
        (13, 2, "bad_hours"),
        (13, 3, "bad_shape"),
    ]


def test_summaries_job_overwrites_all_four_tables_after_interruption(
    spark, study_folder, tmp_path
):
    run_study_summaries(spark, "2024/04/01", "2024/04/30", study_folder, str(tmp_path))
    with stopped_at_write(3):
        run_study_summaries(
            spark, "2024/04/08", "2024/04/14", study_folder, str(tmp_path)
        )
    run_study_summaries(spark, "2024/04/08", "2024/04/14", study_folder, str(tmp_path))
    for name in ("weekly_detail", "weekly_total", "period_total"):
        assert read_output_rows(spark, tmp_path / name, "actual", "target") == [(1, 2)]
    pivot = read_output_rows(
        spark, tmp_path / "weekly_pivot", "period", "japanese", "maths", "maths_rate"
    )
    assert pivot == [("24年15週 実績", None, 1, 50), ("24年15週 目標", None, 2, 50)]


def test_labelled_export_preserves_row_order(spark, awkward_dir, tmp_path):
    detail = weekly_detail(inputs.activity(spark, awkward_dir), ["learner_id"])
    export_labelled_summary(
        detail.filter("learner_id = 1"), str(tmp_path), {"week": "Week"}
    )
    assert read_csv_files(spark, tmp_path)[0][0][:3] == [
        "learner_id",
        "Week",
        "category",
    ]
    rows = export_labelled_summary(detail, str(tmp_path)).orderBy("row_no").collect()
    files = read_csv_files(spark, tmp_path)
    assert {",".join(file[0]) for file in files} == {
        "learner_id,週,科目,週間実績計,週間目標計,達成率(%),目標超過"
    }
    written = [
        (int(line[0]), line[1], line[2], float(line[3]))
        for file in files
        for line in file[1:]
    ]
    assert written == [
        (row.learner_id, row.week, row.category or "", float(row.actual))
        for row in rows
    ]


def test_exported_sheets_are_valid_uploads(spark, awkward_dir, tmp_path):
    intervals = inputs.subject_intervals(spark, awkward_dir)
    holidays = inputs.holidays(spark, awkward_dir)
    sheets = export_log_sheets(intervals, holidays, inputs.YEAR, str(tmp_path))
    assert all(
        text.startswith(f"{BYTE_ORDER_MARK}{STUDY_HEADER}\n")
        for (text,) in rows_of(sheets, "csv_text")
    )
    assert rows_of(
        parse_lines(sheets, STUDY_LAYOUT).select("status", "actual").distinct()
    ) == [("ok", None)]


def test_invalid_requests_are_quarantined_with_reason(spark, tmp_path):
    bounds = [
        ("2024/4/1", "2024/4/1"),
        (None, "x"),
        ("2024/04/01", "2024-04-07"),
        ("2024/04/02", "2024/04/01"),
    ]
    request_rows = [
        (request_id, 1, *pair, moment("2024-05-01"))
        for request_id, pair in enumerate(bounds)
    ]
    requests = table(spark, "report_requests", *request_rows)
    reports = answer_report_requests(
        requests, dated_activity(table(spark, "study_log", entry(1))), str(tmp_path)
    )
    assert rows_of(reports, "request_id", "actual") == [(0, 1)]
    reasons = read_output_rows(spark, tmp_path / "quarantine", "request_id", "reason")
    assert reasons == [(1, "bad_start_date"), (2, "bad_end_date"), (3, "reversed")]


def test_load_overwrites_only_dates_in_range(spark, tmp_path):
    def load(first, last, actual):
        entries = [
            entry(day, date_text=f"2024/04/0{day}", actual=actual)
            for day in range(1, 6)
            if day != actual
        ]
        log = table(spark, "study_log", *entries, entry(9, date_text="4月1日"))
        prepare_activity(log, Period.parse(first, last), str(tmp_path))

    load("2024/04/01", "2024/04/04", 7)
    load("2024/04/03", "2024/04/05", 8)
    load("2024/04/03", "2024/04/05", 4)
    assert rows_of(read_activity(spark, str(tmp_path)), "entry_id", "actual") == [
        (1, 7),
        (2, 7),
        (3, 4),
        (5, 4),
    ]
    assert read_output_rows(spark, tmp_path / "quarantine", "date_text", "reason") == [
        ("4月1日", "bad_date")
    ]
    one_day = read_activity(
        spark, str(tmp_path), Period.parse("2024/04/02", "2024/04/02")
    )
    assert rows_of(one_day, "entry_id") == [(2,)]
    assert len({Path(file).parent for file in one_day.inputFiles()}) == 1
    assert read_activity(spark, str(tmp_path), Period.fiscal_year(2020)).isEmpty()


def test_load_reads_log_once_and_quarantines_undated_rows_unchanged(spark, tmp_path):
    undated = [
        entry(3, date_text=None),
        entry(4, date_text="2024/02/30", at="2024-04-01 20:00:00.000001"),
    ]
    log = table(
        spark,
        "study_log",
        entry(1),
        entry(1),
        entry(2, date_text="2023/04/01"),
        *undated,
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    loaded = prepare_activity(
        log.mapInArrow(count_rows, log.schema), inputs.YEAR, str(tmp_path)
    )
    assert (
        rows_of(loaded, "entry_id", "week") == [(1, "24年14週")] * 2
        and rows_read.value == 5
    )
    assert rows_of(read_activity(spark, str(tmp_path))) == rows_of(loaded)
    quarantined = Table(spark, str(tmp_path / "quarantine")).read()
    assert rows_of(quarantined) == [
        (*undated[0], "null_date"),
        (*undated[1], "bad_date"),
    ]


def test_load_starts_writing_before_input_is_exhausted(spark, tmp_path):
    ids = explode(sequence(lit(1).cast("long"), lit(500_000)))
    log = table(spark, "study_log", entry(1)).coalesce(1).withColumn("entry_id", ids)
    files_created = spark.sparkContext.accumulator(0)

    def count_files(batches):
        yield from batches
        files_created.add(len(list(tmp_path.rglob("*.parquet"))))

    assert (
        prepare_activity(
            log.mapInArrow(count_files, log.schema), inputs.YEAR, str(tmp_path)
        ).count()
        == 500_000
    )
    assert files_created.value == 1


def test_interrupted_load_preserves_data_and_empty_load_clears_range(spark, tmp_path):
    prepare_activity(table(spark, "study_log", entry(1)), inputs.YEAR, str(tmp_path))
    with stopped_at_write(1):
        prepare_activity(
            table(spark, "study_log", entry(2)), inputs.YEAR, str(tmp_path)
        )
    assert rows_of(read_activity(spark, str(tmp_path)), "entry_id") == [(1,)]
    assert prepare_activity(
        table(spark, "study_log"), inputs.YEAR, str(tmp_path)
    ).isEmpty()
    assert read_activity(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("activity/_loading*")
    )


def test_backfill_resumes_and_rebuilds_individual_years(spark, tmp_path):
    holidays = create_df(spark, "date date, holiday_name string", [])

    def backfill(planned_hours, years, **options):
        changes = table(
            spark,
            "schedule_changes",
            make_schedule_change(1, "2020-01-01", planned_hours, planned_hours),
        )
        return backfill_plan_years(changes, holidays, years, str(tmp_path), **options)

    with stopped_at_write(2):
        backfill(1, [2023, 2024, 2025])
    backfill(2, [2023, 2024, 2025])
    days = backfill(3, [2024], rebuild=True)
    assert rows_of(days.groupBy("fiscal_year", "hours").count()) == [
        (2023, 1, 366),
        (2024, 3, 365),
        (2025, 2, 365),
    ]


def test_current_log_merge_is_order_independent_and_idempotent(spark, tmp_path):
    later = [
        edit(3, 1, actual=5, at="2024-04-09"),
        edit(4, 2, "delete", at="2024-04-09"),
        edit(5, 3, "DELETE"),
    ]
    earlier = [edit(1, 1, "delete"), edit(2, 2, actual=7), edit(6, 4, actual=None)]
    current = CurrentLog(spark, str(tmp_path))
    current.merge_edits(table(spark, "log_edits", *later), "later")
    current.add_entries(
        table(spark, "study_log", entry(1), entry(2), entry(3), entry(3)), "log"
    )
    with stopped_at_write(2):
        current.merge_edits(table(spark, "log_edits", *earlier), "earlier")
    assert rows_of(current.read(), "entry_id") == [(1,), (3,)]
    for batch_id, edits in (("earlier", earlier), ("later", later)):
        current.merge_edits(table(spark, "log_edits", *edits), batch_id)
        assert rows_of(current.read(), "entry_id", "actual", "last_edit_id") == [
            (1, 5, 3),
            (3, 1, None),
            (4, None, 6),
        ]
    assert rows_of(current.quarantine.read(), "edit_id", "reason") == [
        (5, "unknown_edit_kind")
    ]


def test_retried_refresh_removes_group_emptied_by_edit(spark, tmp_path):
    entries = entry(1), entry(2, category=None), entry(3, learner_id=2)
    first_batch = table(spark, "study_log", *entries), table(spark, "log_edits")
    later_batch = table(spark, "study_log", entry(1), entry(4)), table(
        spark, "log_edits", edit(1, 2, category="国語")
    )
    WeeklyDetail(spark, str(tmp_path)).refresh(*first_batch, "first")
    with stopped_at_write(5):
        WeeklyDetail(spark, str(tmp_path)).refresh(*later_batch, "later")
    detail = WeeklyDetail(spark, str(tmp_path))
    for _ in range(2):
        detail.refresh(*later_batch, "later")
        assert rows_of(detail.read(), "learner_id", "category", "entries") == [
            (1, "国語", 1),
            (1, "数学", 2),
            (2, "数学", 1),
        ]
    detail_table = Table(spark, str(tmp_path / "weekly_detail"))
    assert (
        detail_table.read(*list(detail_table.parts())[1:])
        .filter("learner_id = 2")
        .isEmpty()
    )


def test_newer_upload_supersedes_overlapping_dates_of_late_older_upload(
    spark, tmp_path
):
    def make_study_file(file_id, *days):
        lines = [f"2024/04/0{day},数学,{file_id},1" for day in days]
        return table(
            spark,
            "study_files",
            make_upload(file_id, "\n".join([STUDY_HEADER, *lines, "junk"])),
        )

    merged = MergedUploads(spark, str(tmp_path))
    merged.merge(make_study_file(2, 2, 4), "second")
    with stopped_at_write(3):
        merged.merge(make_study_file(3, 4), "third")
    assert rows_of(merged.read(), "file_id") == [(2,), (2,)]
    merged.merge(make_study_file(1, 1, 2, 3, 5), "first")
    merged.merge(make_study_file(3, 4), "third")
    merged.merge(make_study_file(2, 2, 4), "second")
    daily_actuals = [
        (day.day, actual) for day, actual in rows_of(merged.read(), "date", "actual")
    ]
    assert daily_actuals == [(1, 1), (2, 2), (4, 3), (5, 1)]
    assert rows_of(merged.quarantine.read(), "file_id", "text") == [
        (1, "junk"),
        (2, "junk"),
        (3, "junk"),
    ]


def test_nightly_run_skips_completed_stages_and_preserves_other_run_dates(
    spark, tmp_path
):
    tables = {
        "study_log": [
            entry(1),
            entry(2, at="2024-04-03 00:00"),
            entry(3, date_text="?"),
        ],
        "log_edits": [edit(1, 1, "draft")],
        "schedule_changes": [
            make_schedule_change(1, "2024-04-01", 2, 3),
            make_schedule_change(2, None, 9, 9),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    output = tmp_path / "output"
    with stopped_at_write(4):
        run_nightly_progress(spark, date(2024, 4, 3), data_dir, str(output))
    assert not (output / "status").exists()
    for day in (3, 4, 3):
        main(
            [
                "nightly",
                f"--run-date=2024-04-0{day}",
                f"--data-dir={data_dir}",
                f"--output={output}",
            ]
        )
    assert len(list((output / "current_log").iterdir())) == 2
    status = read_output_rows(spark, output / "status", "run_date", "actual", "planned")
    assert status == [(date(2024, 4, 3), 1, 4), (date(2024, 4, 4), 2, 6)]
    rejected = rows_of(
        Table(spark, str(output / "quarantine")).read("2024-04-03"), "kind", "reason"
    )
    assert rejected == [
        ("edit", "unknown_edit_kind"),
        ("entry", "bad_date"),
        ("schedule_change", "null_date"),
    ]


def test_noop_edit_creates_version_after_earlier_edit_arrives_late(spark, tmp_path):
    history = EntryHistory(spark, str(tmp_path))
    log = table(spark, "study_log", entry(1), entry(2))
    history.merge(log, table(spark, "log_edits", edit(5, 1, at="2024-04-05")), "first")
    deletions = table(
        spark,
        "log_edits",
        edit(1, 1, "delete", "2024-04-03"),
        edit(2, 2, "delete", "2024-03-01"),
    )
    with stopped_at_write(2):
        history.merge(log, deletions, "second")
    assert rows_of(history.read(), "entry_id", "version", "valid_to") == [
        (1, 1, None),
        (2, 1, None),
    ]
    history.merge(log, deletions, "second")
    assert rows_of(history.read(), "entry_id", "version", "valid_to") == [
        (1, 1, moment("2024-04-03")),
        (1, 2, None),
    ]


def test_report_is_corrected_only_for_changes_after_request_time(spark, tmp_path):
    requests = [
        (n, 1, "2024/4/1", "2024/4/7", moment(ts))
        for n, ts in ((1, "2024-04-01 20:00"), (2, "2024-05-01"))
    ]
    log = table(spark, "study_log", entry(1))
    edits = table(spark, "log_edits", edit(1, 1, category=None, actual=None))
    corrections = reissue_reports(
        table(spark, "report_requests", *requests), log, edits, str(tmp_path)
    )
    assert rows_of(corrections) == [
        (1, None, 1, "added", None, None, 0, 1),
        (1, "数学", 1, "removed", 1, 1, None, None),
    ]
