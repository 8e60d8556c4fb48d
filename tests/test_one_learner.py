"""Test single-learner CSV files, which have no key columns, against hand-calculated results."""

import json
from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from studypace.jobs.calendars import write_calendar_csv
from studypace.operators import pivots, series, summaries
from studypace.operators.activity import filter_date_range, with_week
from studypace.operators.holidays import holiday_dimension
from studypace.operators.schedules import plan_calendar
from studypace.periods import Period
from studypace.sources.holiday_feed import read_holiday_responses
from studypace.sources.uploads import SCHEDULE_LAYOUT, STUDY_LAYOUT, read_csv
from studypace.vocabulary import (
    PERIOD_LABELS,
    SCHEDULE_HEADER,
    STUDY_HEADER,
    SUBJECTS,
    WEEKDAY_ABBREVIATIONS,
)
from tests.support import create_df, hours, rows_of

FIRST_WEEK = Period.parse("2024/04/01", "2024/04/07")

# Subject -> (weekday target, two weeks of daily actual hours starting on a Monday). Targets double on weekends.
STUDY_HOURS = {
    "国語": (1, "2121243 1212354"),
    "数学": (1.5, "1233154 2131245"),
    "英語": (1, "3112335 3223163"),
    "理科": (2, "0221242 1312234"),
    "社会": (1.5, "1012124 2121345"),
}


@pytest.fixture(scope="module")
def activity(spark, tmp_path_factory):
    lines = [STUDY_HEADER]
    for subject, (target, daily_hours) in STUDY_HOURS.items():
        for offset, actual in enumerate(daily_hours.replace(" ", "")):
            day = FIRST_WEEK.first + timedelta(offset)
            daily_target = target * 2 if day.weekday() > 4 else target
            lines.append(
                f"{day:%Y/%m/%d} ({WEEKDAY_ABBREVIATIONS[day.weekday()]}),{subject},{actual},{daily_target}"
            )
    path = tmp_path_factory.mktemp("log") / "log.csv"
    path.write_text("\n".join(lines), encoding="utf-8-sig")
    return with_week(read_csv(spark, str(path), STUDY_LAYOUT))


@pytest.fixture(scope="module")
def schedule(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("schedule") / "schedule.csv"
    path.write_text(
        f"{SCHEDULE_HEADER}\n2023-04-01,1,2\n2024-09-01,3,6\n2024-11-09,4,7"
    )
    return read_csv(spark, str(path), SCHEDULE_LAYOUT)


@pytest.fixture(scope="module")
def holidays(spark, tmp_path_factory):
    # Synthetic test data, not a real national calendar.
    holidays_by_year = {
        2024: {"01-01": "H0", "04-29": "H1", "05-03": "H2", "05-04": "H3"},
        2025: {"01-01": "H4", "04-29": "H5"},
    }
    holiday_dir = tmp_path_factory.mktemp("holidays")
    for year, names_by_day in holidays_by_year.items():
        records = [
            {"date": f"{year}-{day}", "name": name}
            for day, name in names_by_day.items()
        ]
        (holiday_dir / f"{year}.json").write_text(
            json.dumps({"holidays": records}, indent=2)
        )
    return holiday_dimension(read_holiday_responses(spark, str(holiday_dir)))


def test_period_total_in_report_order(activity):
    totals = summaries.sort_by_group_keys(
        summaries.period_total(filter_date_range(activity, FIRST_WEEK))
    )
    assert totals.collect() == [
        ("国語", 15, 9, 166.7, 6),
        ("数学", 19, 13.5, 140.7, 5.5),
        ("理科", 13, 18, 72.2, -5),
        ("社会", 11, 13.5, 81.5, -2.5),
        ("英語", 18, 9, 200.0, 9),
    ]
    assert summaries.relabel_columns(totals, PERIOD_LABELS).columns == [
        "科目",
        "実績計",
        "目標計",
        "達成率(%)",
        "目標超過",
    ]


def test_weekly_total(activity):
    expected = [
        ("24年14週", 76, 63, 120.6, 13, "合計"),
        ("24年15週", 90, 63, 142.9, 27, "合計"),
    ]
    assert rows_of(summaries.weekly_total(activity)) == expected


def test_all_grains_have_the_same_totals(activity):
    totals_by_grain = (
        summaries.all_summaries(activity)
        .groupBy("grain")
        .agg(count("*"), F.sum("actual"), F.sum("target"))
    )
    expected = [
        ("period_total", 5, 166, 126),
        ("weekly_detail", 10, 166, 126),
        ("weekly_total", 2, 166, 126),
    ]
    assert rows_of(totals_by_grain) == expected


def test_pivot_repeats_rates_on_actual_and_target_rows(activity):
    rows = pivots.interleave_actual_target(activity).orderBy("row_no").collect()
    rates = (166.7, 140.7, 200.0, 72.2, 81.5)
    assert rows[0] == ("24年14週 実績", "24年14週", 1, 15, 19, 18, 13, 11, *rates)
    assert rows[1] == ("24年14週 目標", "24年14週", 2, 9, 13.5, 9, 18, 13.5, *rates)
    assert [row.period for row in rows[2:]] == ["24年15週 実績", "24年15週 目標"]
    assert pivots.pivot_weekly(activity, SUBJECTS).columns[:3] == [
        "week",
        "actual_国語",
        "actual_数学",
    ]


def test_pivot_sanitizes_categories_into_unique_parquet_column_names(spark, tmp_path):
    categories = [
        "数学",
        "",
        "MATH",
        "`x`",
        "a.b",
        "a_b",
        "math",
        "math_rate",
        "week",
        None,
    ]
    rows = [
        ("24年14週", category, hours(index), hours(10))
        for index, category in enumerate(categories)
    ]
    schema = "week string, category string, actual decimal(18,4), target decimal(18,4)"
    wide = pivots.interleave_actual_target(create_df(spark, schema, rows))
    wide.select(*wide.columns).write.parquet(str(tmp_path / "wide"))
    expected_columns = [
        "数学",
        "(empty)",
        "MATH",
        "_x_",
        "a_b",
        "a_b (2)",
        "math (2)",
        "math_rate (2)",
        "week (2)",
        "(blank)",
    ]
    assert wide.columns[3:13] == expected_columns
    assert wide.filter("row_no = 1").first()[3:] == (*range(10), *range(0, 100, 10))


def test_pivot_raises_when_categories_exceed_pivot_max_values(spark, activity):
    spark.conf.set("spark.sql.pivotMaxValues", "4")
    try:
        with pytest.raises(ValueError, match="More than 4 categories"):
            pivots.pivot_weekly(activity)
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")


def test_chart_bars_in_display_order(activity):
    bars = series.period_total_series(
        filter_date_range(activity, FIRST_WEEK), FIRST_WEEK
    )
    labelled_bars = series.order_categories(bars.filter("label IS NOT NULL")).collect()
    assert [bar.label for bar in labelled_bars] == [
        "+6.0時間",
        "+5.5時間",
        "+9.0時間",
        "-5.0時間",
        "-2.5時間",
    ]
    assert {(bar.kind, bar.caption) for bar in labelled_bars} == {
        ("実績", "24/04/01(Mon) ~ 24/04/07(Sun) の実績時間と目標時間")
    }


def test_calendar(schedule, holidays):
    days = {
        row.date: row[1:]
        for row in plan_calendar(schedule, holidays, Period.fiscal_year(2024)).collect()
    }
    assert (
        len(days),
        sum(day[1] for day in days.values()),
        sum(day[3] for day in days.values()),
    ) == (365, 107, 1163)
    assert days[date(2024, 4, 1)] == ("Monday", False, None, 1)
    assert days[date(2024, 4, 29)] == ("Monday", True, "H1", 2)
    assert days[date(2024, 5, 4)] == ("Saturday", True, "週末", 2)
    assert days[date(2024, 9, 1)] == ("Sunday", True, "週末", 6)
    assert days[date(2025, 1, 1)] == ("Wednesday", True, "H4", 7)
    assert days[date(2025, 3, 31)] == ("Monday", False, None, 4)
    assert plan_calendar(schedule, holidays, Period.fiscal_year(2023)).count() == 366


def test_writing_calendar_twice_produces_one_sorted_file(
    spark, schedule, holidays, tmp_path
):
    for _ in range(2):
        write_calendar_csv(
            plan_calendar(schedule, holidays, Period.fiscal_year(2024)),
            str(tmp_path),
            single_file=True,
        )
    (file,) = tmp_path.glob("current/*.csv")
    header, *lines = file.read_text(encoding="utf-8").splitlines()
    assert header == "date,weekday_name,is_holiday,holiday_name,hours"
    assert (lines[0], lines[5]) == (
        "2024-04-01,Monday,false,,1",
        "2024-04-06,Saturday,true,週末,2",
    )
    assert lines == sorted(set(lines)) and len(lines) == 365


# Synthetic, deliberately malformed CSV files.
@pytest.mark.parametrize(
    "text",
    [
        "a,b,c,d\n2024/04/01,x,1,1",
        f"{STUDY_HEADER}\n2024/02/30,x,1,1",
        f"{STUDY_HEADER}\n2024/04/01,x,2h,1",
    ],
)
def test_read_csv_raises_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "log.csv").write_text(text, encoding="utf-8")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), STUDY_LAYOUT).collect()


def test_per_subject_calendar_matches_five_weeks_of_targets(spark, holidays):
    changes = [
        (subject, start, hours(target * factor), hours(2 * target * factor))
        for subject, (target, _) in STUDY_HOURS.items()
        for start, factor in ((date(2024, 4, 1), 1), (date(2024, 4, 15), 2))
    ]
    schema = "category string, apply_start_dt date, weekday_time decimal(18,4), holiday_time decimal(18,4)"
    plan = plan_calendar(
        create_df(spark, schema, changes),
        holidays,
        Period.fiscal_year(2024),
        ["category"],
    )
    factors = "1111122 1111122 2222244 2222244 4222444".replace(" ", "")
    expected = [
        (subject, FIRST_WEEK.first + timedelta(offset), target * int(factor))
        for subject, (target, _) in STUDY_HOURS.items()
        for offset, factor in enumerate(factors)
    ]
    assert len(expected) == 175
    assert rows_of(
        plan.filter("date <= '2024-05-05'"), "category", "date", "hours"
    ) == sorted(expected)
