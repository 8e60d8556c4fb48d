"""Compare sketches and numerical methods with exact, brute-force results."""

import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from studypace.operators import pivots
from studypace.operators.activity import dated_activity
from studypace.plans import insights, reports
from studypace.plans.inputs_sql import ACTIVITY, MONDAY, YEAR_ACTIVITY, summed
from studypace.plans.reports_sql import WEEKLY_STACKED_SERIES
from tests.support import entry, sort_rows, rows_of, fetch_sql_rows, table

SEGMENTS_SQL = f"SELECT learner_id, period, hours, achievement_rate, category FROM ({WEEKLY_STACKED_SERIES})"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates: list[int], exact_counts: list[int]) -> None:
    errors = np.abs(np.subtract(estimates, exact_counts))
    exact_counts = np.array(exact_counts)
    assert np.mean(errors <= np.maximum(0.05 * exact_counts, 1)) >= 0.95
    assert np.all(errors <= np.maximum(0.15 * exact_counts, 2))


def test_active_learners(spark, data_dir):
    members = defaultdict(list)
    sql = f"SELECT week, category, learner_id FROM {ACTIVITY} WHERE actual > 0"
    for week, category, learner in fetch_sql_rows(data_dir, sql):
        members["weekly_detail", week, category].append(learner)
        members["weekly_total", week, "合計"].append(learner)
        members["period_total", None, category].append(learner)
    rows = rows_of(insights.approx_active_learners(spark, data_dir))
    assert [row[:4] for row in rows] == sort_rows(
        (*group, len(learners)) for group, learners in members.items()
    )
    assert_close_counts(
        [row[4] for row in rows], [len(set(members[row[:3]])) for row in rows]
    )


def test_rolling_active_learners(spark, data_dir):
    sql = f"SELECT school_id, date, list(learner_id) FROM {ACTIVITY} LEFT JOIN learners USING (learner_id)"
    sql += " WHERE actual > 0 GROUP BY ALL"
    active = {
        (school, day): learners
        for school, day, learners in fetch_sql_rows(data_dir, sql)
    }
    by_ordinal = {
        (school, day.toordinal()): learners
        for (school, day), learners in active.items()
    }
    rows = rows_of(insights.approx_rolling_active_learners(spark, data_dir))
    assert [row[:2] for row in rows] == sort_rows(active)
    for column, window in enumerate((1, 7, 28), start=2):
        exact_counts = [
            len(
                {
                    learner
                    for lag in range(window)
                    for learner in by_ordinal.get((school, day.toordinal() - lag), [])
                }
            )
            for school, day, *_ in rows
        ]
        assert_close_counts([row[column] for row in rows], exact_counts)


def test_hours_quantiles(spark, data_dir):
    daily_sql = summed(
        f"(FROM {ACTIVITY} WHERE actual NOTNULL)", "learner_id, date, category"
    )
    with_grade_sql = f"{daily_sql} LEFT JOIN learners USING (learner_id)"
    sql = f"SELECT grade, category, list(actual::DOUBLE) FROM {with_grade_sql} GROUP BY ALL"
    groups = {
        (grade, category): np.array(values)
        for grade, category, values in fetch_sql_rows(data_dir, sql)
    }
    rows = rows_of(insights.approx_hours_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sort_rows(
        (*group, len(values)) for group, values in groups.items()
    )
    for row in rows:
        values = groups[row[:2]]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert (
                np.mean(values < estimate) <= quantile + 0.005
                and np.mean(values <= estimate) >= quantile - 0.005
            )


def test_week_effects_match_closed_form_ridge_solution(spark, data_dir):
    weekly_sql = summed(YEAR_ACTIVITY, f"learner_id, {MONDAY} AS monday")
    is_observed = "actual BETWEEN 0 AND 168 AND monday < '2025-03-31'"
    sql = f"SELECT learner_id, monday, actual::DOUBLE FROM {weekly_sql} WHERE {is_observed}"
    learners, mondays, values = map(np.array, zip(*fetch_sql_rows(data_dir, sql)))
    weeks = np.unique(mondays)
    design = np.hstack(
        [mondays[:, None] == weeks, learners[:, None] == np.unique(learners)]
    ).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (values - values.mean()),
    )
    expected = [
        (
            week,
            len(observed),
            pytest.approx(observed.mean()),
            pytest.approx(values.mean() + effect),
        )
        for week, observed, effect in zip(
            weeks, (values[mondays == week] for week in weeks), effects
        )
    ]
    assert rows_of(insights.adjusted_weekly_effort(spark, data_dir)) == expected
    assert weeks[-1] - weeks[0] == timedelta(weeks=51)


def test_category_spellings(spark, data_dir):
    sql = "SELECT category, count(*), count(DISTINCT learner_id) FROM study_log WHERE category NOTNULL GROUP BY ALL"
    groups = defaultdict(list)
    for category, row_count, learner_count in fetch_sql_rows(data_dir, sql):
        normalized = (
            unicodedata.normalize("NFKC", category)
            .strip(" \t\r\n")
            .encode()
            .lower()
            .decode()
        )
        groups[normalized].append((-row_count, category, learner_count))
    expected = [
        (category, -neg_row_count, learner_count, normalized, min(group)[1], len(group))
        for normalized, group in groups.items()
        for neg_row_count, category, learner_count in group
    ]
    assert rows_of(insights.category_spellings(spark, data_dir)) == sorted(expected)


def test_pivot_all_categories_matches_long_format(spark, data_dir):
    rows = reports.pivot_all_categories(spark, data_dir).collect()
    cells = [
        (*row[:2], hours, rate, category)
        for row in rows
        for category, hours, rate in row.cells
    ]
    assert Counter(cells) == Counter(fetch_sql_rows(data_dir, SEGMENTS_SQL))


@pytest.mark.parametrize("count", [5, 251, 5000])
def test_pivot_returns_two_rows_per_week_for_any_category_count(spark, count):
    categories = [
        "数学",
        "英語",
        *(f"elective {i:04d}" for i in range(count - 3)),
        None,
    ]
    log = table(
        spark,
        "study_log",
        *(
            entry(1, category=category, actual=3, target=2)
            for category in categories[::-1]
        ),
    )
    assert rows_of(
        pivots.pivot_all_categories(dated_activity(log), ["learner_id"])
    ) == [
        (
            1,
            "24年14週 実績",
            "24年14週",
            1,
            [(category, 3, 150) for category in categories],
        ),
        (
            1,
            "24年14週 目標",
            "24年14週",
            2,
            [(category, 2, 150) for category in categories],
        ),
    ]


def test_pivot_pagination_preserves_category_order(spark):
    categories = ["数学", "英語", *(f"elective {i}" for i in range(4)), None]
    entries = [entry(1, category=category) for category in categories[::-1]]
    log = table(
        spark,
        "study_log",
        *entries,
        entry(2, date_text="2024/04/08"),
        entry(3, learner_id=None),
    )
    activity = dated_activity(log)
    unpaged, paged = (
        rows_of(pivots.pivot_all_categories(activity, ["learner_id"], size))
        for size in (None, 3)
    )
    assert paged == [
        (*row, start // 3 + 1, cells[start : start + 3])
        for *row, cells in unpaged
        for start in range(0, len(cells), 3)
    ]
    assert len(paged) == len(unpaged) + 4
