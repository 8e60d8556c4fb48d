import math
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import struct

from studypace.functions import dates, labels, measures
from studypace.operators.activity import dated_activity, filter_date_range
from studypace.operators.business_days import date_spine
from studypace.periods import Period
from tests.support import entry, create_df, hours, moment, rows_of, table


def evaluate_column(spark, schema, inputs, column):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in create_df(spark, schema, rows).select(column).collect()]


def test_parse_log_date_requires_first_ten_characters_to_be_a_valid_date(spark):
    cases = {
        "2024/07/09 (火)": date(2024, 7, 9),
        "2024/07/09 (月)": date(2024, 7, 9),
        "2024/7/9": date(2024, 7, 9),
        "0001/01/01": date(1, 1, 1),
        "1582/10/10": date(1582, 10, 10),
    }
    invalid = [
        "2024/7/9 (火)",
        "2024/7/19 (金)",
        "2024/02/30",
        "0000/01/01",
        "2024-07-09",
        "2024/7/9\n",
    ]
    invalid += ["２０２４/07/09", ""]
    cases.update(dict.fromkeys([*invalid, None]))
    assert evaluate_column(
        spark, "text string", cases, dates.parse_log_date("text")
    ) == list(cases.values())


def test_strict_parsing_error_includes_invalid_value(spark):
    parsed_date = dates.parse_iso_date("text", strict=True)
    assert evaluate_column(spark, "text string", ["2024-4-1", None], parsed_date) == [
        date(2024, 4, 1),
        None,
    ]
    with pytest.raises(PySparkException, match="Unreadable date: 2024-02-30"):
        evaluate_column(spark, "text string", ["2024-02-30"], parsed_date)


def test_weeks_and_weekdays_match_python_over_fifty_years(spark):
    days = [date(1990, 1, 1) + timedelta(offset) for offset in range(18_628)]
    date_parts = struct(
        dates.week_label("day"), dates.iso_weekday("day"), dates.weekday_name("day")
    )
    expected = [
        (day.strftime("%y年%W週"), day.isoweekday(), day.strftime("%A")) for day in days
    ]
    assert evaluate_column(spark, "day date", [*days, None], date_parts) == [
        *expected,
        (None, None, None),
    ]


def test_labelled_week_start_sorts_chronologically_across_centuries(spark):
    days = [date(1999, 12, 31), date(2000, 1, 1)]
    assert evaluate_column(spark, "day date", days, dates.week_label("day")) == [
        "99年52週",
        "00年00週",
    ]
    assert evaluate_column(
        spark, "day date", days, dates.labelled_week_start("day")
    ) == [date(1999, 12, 27), date(2000, 1, 1)]


def test_fiscal_years(spark):
    boundary_dates = [date(2024, 3, 31), date(2024, 4, 1)]
    assert evaluate_column(
        spark, "day date", boundary_dates, dates.fiscal_year_of("day")
    ) == [2023, 2024]
    for month in (1, 3, 4):
        year = Period.fiscal_year(2023, month)
        bounds = struct(*dates.fiscal_year_bounds("year", month))
        assert evaluate_column(spark, "year int", [2023], bounds) == [
            (year.first, year.last)
        ]
    assert Period.fiscal_year_around(date(2024, 3, 31)) == Period(
        date(2023, 4, 1), date(2024, 3, 31)
    )


def test_epoch_micros_ignores_daylight_saving(spark):
    timestamps = [
        moment(text)
        for text in (
            "2024-03-10 02:30:00.000001",
            "2024-11-03 01:30",
            "1969-12-31 23:59:59.5",
        )
    ]
    expected = [
        (value - moment("1970-01-01")) // timedelta(microseconds=1)
        for value in timestamps
    ]
    assert (
        evaluate_column(spark, "at timestamp_ntz", timestamps, dates.epoch_micros("at"))
        == expected
    )


def test_achievement_rate_rounds_the_exact_quotient(spark):
    randint = random.Random(0).randint
    pairs = [
        (23, 80),
        (-23, 80),
        (1, 16),
        ("287499999.9999", 10**9),
        ("99999999999999.9999", "0.0001"),
    ]
    pairs += [
        (randint(-400, 400) / 4, randint(1, 400) / 4 * (-1) ** randint(0, 1))
        for _ in range(5000)
    ]
    pairs = [(hours(actual), hours(target)) for actual, target in pairs]
    tenths = [1000 * Fraction(actual) / Fraction(target) for actual, target in pairs]
    expected = [
        math.copysign(math.floor(abs(value) + Fraction(1, 2)) / 10, value)
        for value in tenths
    ]
    rates = evaluate_column(
        spark,
        "actual decimal(38,4), target decimal(38,4)",
        pairs,
        measures.achievement_rate(),
    )
    assert rates == expected
    assert rates[:4] == [28.8, -28.8, 6.3, 28.7]


def test_achievement_rate_with_zero_target(spark):
    schema = "actual decimal(18,4), target decimal(18,4)"
    pairs = [(hours(value), hours(0)) for value in (3, -3, 0)]
    assert (
        evaluate_column(spark, schema, pairs, measures.achievement_rate()) == [None] * 3
    )
    rates = evaluate_column(
        spark, schema, pairs, measures.achievement_rate(zero_target="ieee")
    )
    assert list(map(str, rates)) == ["inf", "-inf", "nan"]


def test_hours_formatting(spark):
    values = [hours(value) for value in (0, 0.25, -0.04, 0.35, 120, None)]
    signed = evaluate_column(
        spark, "hours decimal(18,4)", values, labels.format_signed_hours("hours")
    )
    assert signed == ["0.0", "+0.3", "-0.0", "+0.4", "+120.0", None]
    plain = evaluate_column(
        spark, "hours decimal(18,4)", values, labels.format_hours("hours")
    )
    assert plain == ["0", "0.25", "-0.04", "0.35", "120", None]


def test_date_range_includes_entire_end_date(spark):
    timestamps = [
        (moment(text),)
        for text in ("2024-03-31 23:59", "2024-04-07 23:59", "2024-04-08 00:00")
    ]
    df = filter_date_range(
        create_df(spark, "date timestamp_ntz", timestamps),
        Period.parse("2024/4/1", "2024/04/07"),
    )
    assert rows_of(df) == timestamps[1:2]


def test_date_range_handles_unpadded_dates_and_unbounded_periods(spark):
    texts = [
        "2024/4/7",
        "2024/4/8",
        "2024/04/07 (日)",
        "2024/10/1",
        "0001/01/01",
        "9999/12/31",
    ]
    log = table(
        spark,
        "study_log",
        *(entry(entry_id, date_text=text) for entry_id, text in enumerate(texts)),
    )
    assert rows_of(
        dated_activity(log, Period.parse("2024/04/01", "2024/04/07")), "entry_id"
    ) == [(0,), (2,)]
    assert dated_activity(log, Period(date.min, date.max)).count() == len(texts)
    assert dated_activity(log, Period.parse("2024/04/08", "2024/04/07")).isEmpty()


def test_date_spine_is_empty_for_reversed_or_open_range(spark):
    first, last = date(2024, 2, 28), date(2024, 3, 1)
    ranges = create_df(
        spark, "first date, last date", [(first, last), (last, first), (first, None)]
    )
    assert rows_of(date_spine(ranges, "first", "last"), "date") == [
        (first,),
        (date(2024, 2, 29),),
        (last,),
    ]


@pytest.mark.parametrize(
    "text", ["2024/02/30", "2024-04-01", " 2024/04/01", "0000/01/01", "２０２４/04/01"]
)
def test_period_parse_rejects_invalid_date(text):
    with pytest.raises(ValueError, match="is not a"):
        Period.parse("2024/01/01", text)
