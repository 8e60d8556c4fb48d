from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from studypace.frames import cast_decimals_to_double
from studypace.operators import schedules
from studypace.operators.business_days import date_spine
from studypace.operators.holidays import holiday_dimension
from studypace.periods import Period
from studypace.plans import calendars, inputs
from tests.awkward import write_tables
from tests.support import make_schedule_change, create_df, make_response, rows_of, table

YEAR = Period.fiscal_year(2024)


def create_changes_df(spark, *rows):
    return schedules.valid_changes(table(spark, "schedule_changes", *rows))


def collect_intervals(spark, *rows, **options):
    intervals = schedules.schedule_intervals(
        create_changes_df(spark, *rows), YEAR, ["learner_id"], **options
    )
    return rows_of(intervals, "valid_from", "valid_to", "weekday_time", "holiday_time")


def test_forward_fill_ignores_changes_before_the_anchor(spark):
    rows = (
        make_schedule_change(1, "2023-01-01", 9, 9),
        make_schedule_change(2, "2024-03-01", 1, None),
        make_schedule_change(3, "2024-06-01", None, 4),
    )
    assert collect_intervals(spark, *rows) == [
        (YEAR.first, date(2024, 5, 31), 1, None),
        (date(2024, 6, 1), YEAR.last, 1, 4),
    ]


def test_duplicate_start_dates_use_last_non_null_values_and_require_order_by(spark):
    rows = make_schedule_change(2, "2024-4-1", 3, None), make_schedule_change(
        1, "2024-04-01", 1, 2
    )
    assert collect_intervals(spark, *rows, order_by="change_id") == [
        (YEAR.first, YEAR.last, 3, 2)
    ]
    with pytest.raises(PySparkException, match="several changes start on 2024-04-01"):
        collect_intervals(spark, *rows)


def test_missing_anchor_handling(spark):
    late_change = make_schedule_change(1, "2024-04-02", 1, 2)
    assert collect_intervals(spark, late_change, on_missing_anchor="drop") == []
    with pytest.raises(PySparkException, match="no change on or before 2024-04-01"):
        collect_intervals(spark, late_change)
    intervals = schedules.intervals_from_first_change(
        create_changes_df(spark, late_change), YEAR, ["learner_id"], "change_id"
    )
    assert rows_of(intervals, "valid_from", "valid_to", "weekday_time") == [
        (date(2024, 4, 2), YEAR.last, 1)
    ]


def test_custom_fiscal_year_start_and_weekend_without_named_holidays(spark):
    holidays = holiday_dimension(
        table(spark, "holiday_payloads", make_response(1, 2024, "{}"))
    )
    changes = create_changes_df(spark, make_schedule_change(1, "2024-01-01", 1, 5))
    calendar = schedules.plan_calendar(
        changes, holidays, Period.fiscal_year(2024, 1), weekend_days=[5, 6]
    )
    assert rows_of(calendar.agg(F.min("date"), F.max("date"))) == [
        (date(2024, 1, 1), date(2024, 12, 31))
    ]
    days_off = (
        calendar.filter("is_holiday")
        .select("weekday_name", "holiday_name", "hours")
        .distinct()
    )
    assert rows_of(days_off) == [("Friday", "週末", 5), ("Saturday", "週末", 5)]


def test_asof_schedule_resets_anchor_each_fiscal_year(spark):
    changes = create_changes_df(
        spark,
        make_schedule_change(1, "2023-02-01", 1, 2),
        make_schedule_change(2, "2023-10-01", 3, None),
    )
    days = [
        date(2023, 3, 31),
        date(2023, 4, 1),
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(9999, 1, 1),
    ]
    effective_schedule = schedules.asof_schedule(
        create_df(spark, "date date", [(day,) for day in days]), changes
    )
    assert [row[2:] for row in rows_of(effective_schedule)] == [
        (None, None),
        (1, 2),
        (3, 2),
        (3, None),
        (3, None),
    ]


def test_intervals_match_date_spine_join_forward_fill_and_trim(spark, awkward_dir):
    keys = ["learner_id"]
    changes = inputs.changes(spark, awkward_dir)
    spine = date_spine(
        schedules.schedule_anchor(changes, YEAR.first, keys), "anchor", lit(YEAR.last)
    ).drop("anchor")
    change_points = cast_decimals_to_double(
        schedules.change_points(changes, keys, "change_id")
    )
    joined = schedules.join_schedule_changes(spine, change_points, keys)
    filled = schedules.forward_fill(joined, schedules.HOURS_COLUMNS, keys)
    trimmed = rows_of(schedules.trim_to_fiscal_year(filled, 2024))
    assert rows_of(calendars.join_schedule_changes(spark, awkward_dir)) == rows_of(
        joined
    )
    assert rows_of(calendars.forward_fill(spark, awkward_dir)) == rows_of(filled)
    assert rows_of(calendars.trim_to_fiscal_year(spark, awkward_dir)) == trimmed
    expanded = date_spine(
        calendars.schedule_intervals(spark, awkward_dir), "valid_from", "valid_to"
    )
    assert rows_of(expanded, *filled.columns) == trimmed


def test_mistyped_anchor_does_not_generate_dates_before_fiscal_year(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path, {"schedule_changes": [make_schedule_change(1, "0024-04-01", 1, 2)]}
    )
    days = calendars.trim_to_fiscal_year(spark, data_dir)
    days.explain()
    plan_above_generate = capsys.readouterr().out.partition("Generate")[0]
    assert (
        days.count() == 365
        and "Filter" not in plan_above_generate
        and "Exchange" not in plan_above_generate
    )


def test_pruning_superseded_changes_preserves_intervals(spark):
    hour_pairs = [
        (None, None),
        (1, None),
        (None, 2),
        (3, 4),
        (None, None),
        (5, None),
    ] * 20
    rows = [
        make_schedule_change(change_id, "2024-04-01", *pair)
        for change_id, pair in enumerate(hour_pairs)
    ]
    changes = create_changes_df(
        spark, *rows, make_schedule_change(-1, "2024-05-01", None, None)
    )
    pruned_changes = schedules.prune_superseded_changes(
        changes, ["learner_id"], "change_id"
    )
    pruned_intervals, full_intervals = (
        schedules.schedule_intervals(df, YEAR, order_by="change_id")
        for df in (pruned_changes, changes)
    )
    assert pruned_changes.count() == 5 and rows_of(pruned_intervals) == rows_of(
        full_intervals
    )
    assert rows_of(pruned_intervals, "weekday_time", "holiday_time") == [(5, 4), (5, 4)]
