"""Tests for named queries on small synthetic datasets with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from studypace.plans.catalog import named_queries
from studypace.vocabulary import SCHEDULE_HEADER, STUDY_HEADER
from tests.awkward import write_tables
from tests.support import (
    make_schedule_change,
    entry,
    hours,
    moment,
    make_response,
    rows_of,
    make_upload,
)

MATHS = "数学"
JAPANESE = "国語"
WEEK = "24年14週"
YEAR_END = date(2025, 3, 31)


def day(month: int, day_of_month: int) -> date:
    return date(2024, month, day_of_month)


def holidays(**dates_by_name: str) -> str:
    entries = ", ".join(
        f'{{"date": "2024-{month_day}", "name": "{name}"}}'
        for name, month_day in dates_by_name.items()
    )
    return f'{{"holidays": [{entries}]}}'


def make_monday_entries(learner_id: int, actuals: list[int]) -> list[tuple]:
    date_texts = (
        f"{day(4, 1) + timedelta(weeks=week):%Y/%m/%d}" for week in range(len(actuals))
    )
    return [
        entry(0, learner_id, date_text, actual=actual)
        for date_text, actual in zip(date_texts, actuals)
    ]


# Learner 1 plans 2 hours per day for April's 21 working days and 4 for the other 238, and studies 18 hours in total.
PLAN_TABLES = {
    "holiday_payloads": [
        make_response(1, 2024, holidays(A="04-29", B="05-03")),
        make_response(2, 2024, holidays(A2="04-29", C="05-02")),
        make_response(3, 2024, "{}", status=500),
        make_response(4, 2025, "{}"),
        make_response(5, 2022, '{"holidays": ['),
        make_response(6, 2023, None, status=404),
    ],
    "schedule_changes": [
        make_schedule_change(1, "2024-04-01", 2, 0),
        make_schedule_change(2, "2024-05-01", 4, None, at="2024-05-01 00:00"),
        make_schedule_change(3, "2024-04-02", 1, 1, learner_id=2),
        make_schedule_change(4, "2024/04/01", 1, 1, learner_id=2),
        make_schedule_change(5, "2024-4-2", 25, None, learner_id=2),
    ],
    "subject_schedules": [
        (1, 1, MATHS, "2024-04-01", hours(2), hours(0), moment("2024-03-01"))
    ],
    "study_log": [
        entry(1, date_text="2024/04/01", actual=3, target=2),
        entry(2, date_text="2024/04/02", actual=2, target=2),
        entry(3, date_text="2024/04/03", actual=0, target=None),
        entry(4, date_text="2024/04/08", actual=1, target=3),
        entry(5, date_text="2024/05/01", actual=12, target=1),
    ],
    "learners": [(3, None, None, None)],
    "report_requests": [(1, 1, "2024/4/1", "2024/04/30", moment("2024-04-04 00:00"))],
}
SCHOOL_TABLES = {
    "schools": [(1, "N", "North", 1, [5], None), (2, "S", None, 13, None, None)],
    "learners": [
        (1, 1, 7, day(3, 31)),
        (2, 1, 7, day(3, 1)),
        (3, 2, None, None),
        (4, 1, 8, day(3, 15)),
    ],
    "study_log": [
        *(
            entry(n, n, actual=actual, target=target)
            for n, actual, target in ((1, 2, 1), (2, 4, 2), (3, 1, 2))
        ),
        *(
            entry(3 + n, n, "2024/04/01", JAPANESE, *pair)
            for n, pair in enumerate(((1, 1), (0, 1), (2, 0)), 1)
        ),
        entry(9, 9, category=None, target=0),
    ],
    "schedule_changes": [
        make_schedule_change(learner_id, "2024-01-01", 1, 5, learner_id)
        for learner_id in (1, 3)
    ],
    "study_files": [
        make_upload(1, f"{STUDY_HEADER}\n2024/04/01,数学,1,1\n2024/04/01,,1,1"),
        make_upload(
            2, f"{STUDY_HEADER}\n2024/04/01,数学,3,1\njunk\n2024/04/01,英語,1,"
        ),
        *(make_upload(file_id, "", learner_id=2) for file_id in (3, 4)),
    ],
    "schedule_files": [
        make_upload(1, f"{SCHEDULE_HEADER}\n2024-04-01,1,5\n2024-06-01,2,")
    ],
}
SERIES_TABLES = {
    "study_log": [
        *make_monday_entries(1, [8] + [1] * 5 + [2] * 5 + [3] * 4),
        *make_monday_entries(2, [7] + [1] * 5 + [2] * 5 + [3] * 4),
        *make_monday_entries(3, list(range(1, 20, 2))),
        entry(0, 4, "2025/03/17", actual=10),
    ]
}
DATASETS = {"planned": PLAN_TABLES, "schools": SCHOOL_TABLES, "series": SERIES_TABLES}

# Query name -> (dataset name, filter predicate, expected values of the leading columns).
EXAMPLES = {
    "schedule_audit": (
        "planned",
        "true",
        [
            (1, 2, 0, 0, 0, day(4, 1), "ok"),
            (2, 3, 1, 1, 1, None, "no_anchor"),
            (3, 0, 0, 0, 0, None, "no_schedule"),
        ],
    ),
    "holiday_coverage_check": (
        "planned",
        "true",
        [
            *(
                (2022, 2022, 5, "broken", False, 0, 0),
                (2022, 2023, None, "failed", False, 0, 0),
            ),
            *(
                (2023, 2023, None, "failed", False, 0, 0),
                (2023, 2024, 2, "ok", False, 0, 0),
            ),
            *((2024, 2024, 2, "ok", True, 2, 1), (2024, 2025, 4, "empty", True, 0, 1)),
            *(
                (2025, 2025, 4, "empty", False, 0, 2),
                (2025, 2026, None, "not_requested", False, 0, 2),
            ),
        ],
    ),
    "holiday_revision_impact": (
        "planned",
        "true",
        [
            (1, day(4, 29), "renamed", "A", "A2", 0, 0),
            (1, day(5, 2), "added", None, "C", 4, 0),
            (1, day(5, 3), "removed", "B", None, 0, 4),
        ],
    ),
    "plan_restatement": ("planned", "true", [(1, day(5, 1), 2, 4)]),
    "target_reconciliation": (
        "planned",
        "true",
        [
            (3, 1, day(4, 3), MATHS, None, 2, "blank", None),
            (4, 1, day(4, 8), MATHS, 3, 2, "above", 1),
            (5, 1, day(5, 1), MATHS, 1, 2, "below", -1),
        ],
    ),
    "infer_schedule_from_log": (
        "planned",
        "true",
        [
            (1, MATHS, day(4, 1), 2, None),
            (1, MATHS, day(4, 8), 3, None),
            (1, MATHS, day(5, 1), 1, None),
        ],
    ),
    "plan_vs_actual_weekly": (
        "planned",
        "week IN ('24年14週', '24年16週', '24年53週')",
        [
            (1, WEEK, 10, 5, 50, -5),
            (1, "24年16週", 10, 0, 0, -10),
            (1, "24年53週", 8, 0, 0, -8),
        ],
    ),
    "subject_plan_vs_actual": (
        "planned",
        "month_start = '2024-04-01'",
        [(1, MATHS, day(4, 1), 42, 6)],
    ),
    "fiscal_year_progress": (
        "planned",
        "date IN ('2024-04-02', '2025-03-31')",
        [(1, day(4, 2), 4, 5, 1, 0.5), (1, YEAR_END, 994, 18, -976, 1.8)],
    ),
    "catch_up_plan": (
        "planned",
        "date < '2025-01-02'",
        [(1, date(2025, 1, 1), 720, 4, 11.25, 15.25)],
    ),
    "year_end_outlook": ("planned", "true", [(1, 738, 18, 720, 256, 0, 381.3, 18)]),
    "carryover_backlog": (
        "planned",
        "date <= '2024-04-04'",
        [
            (1, day(4, n), 2, *rest)
            for n, rest in enumerate([(3, 0, 0), (2, 0, 0), (0, 2, 1), (0, 4, 2)], 1)
        ],
    ),
    "missed_plan_spells": (
        "planned",
        "true",
        [
            (1, day(4, 3), day(4, 5), 3, 6),
            (1, day(4, 9), day(4, 30), 15, 30),
            (1, day(5, 3), YEAR_END, 237, 948),
        ],
    ),
    "schedule_change_effect": (
        "planned",
        "true",
        [(1, day(5, 1), 38, 76, 1, 12, 11 / 38)],
    ),
    "target_streaks": ("planned", "true", [(1, 3, 2, 2, day(4, 1), day(4, 2))]),
    "rolling_achievement": (
        "planned",
        "date > '2024-04-03'",
        [(1, day(4, 8), 3, 5, 60, 6, 7, 85.7), (1, day(5, 1), 12, 1, 1200, 13, 4, 325)],
    ),
    "weekly_comparison": (
        "planned",
        "week_start > '2024-04-01'",
        [
            (1, MATHS, day(4, 8), 1, 5, None, -4, None),
            (1, MATHS, day(4, 29), 12, None, None, None, None),
        ],
    ),
    "weakest_subject": ("planned", "true", [(1, day(4, 1), MATHS, -1, 1)]),
    "day_type_achievement": (
        "planned",
        "true",
        [(2024, "working", MATHS, 5, 18, 8, 225, 3.6)],
    ),
    "requested_daily_series": (
        "planned",
        "true",
        [
            (1, day(4, 1), 3, 2, 1),
            (1, day(4, 2), 2, 2, 1),
            (1, day(4, 3), 0, 0, 1),
            (1, day(4, 4), 0, 0, 1),
        ],
    ),
    "school_plan_calendar": (
        "schools",
        "date IN ('2024-01-05', '2024-01-06', '2025-03-29')",
        [
            (1, day(1, 5), "Friday", True, "週末", 5),
            (1, day(1, 6), "Saturday", False, None, 1),
            (3, date(2025, 3, 29), "Saturday", True, "週末", 5),
        ],
    ),
    "school_rollup": (
        "schools",
        "level IN ('all', 'district')",
        [
            ("all", None, None, None, 4, 11, 7, 157.1, 4),
            ("district", None, None, None, 2, 4, 2, 200, 2),
            ("district", "North", None, None, 2, 7, 5, 140, 2),
        ],
    ),
    "school_leaderboard": (
        "schools",
        "true",
        [
            (1, WEEK, 1, 1, 3, 2, 150),
            (1, WEEK, 2, 2, 4, 3, 133.3),
            (2, WEEK, 1, 3, 3, 2, 150),
        ],
    ),
    "achievement_percentiles": (
        "schools",
        "category = '数学'",
        [
            (MATHS, 1, 200, 3, 1, 100),
            (MATHS, 2, 200, 3, 1, 100),
            (MATHS, 3, 50, 3, 3, 100 / 3),
        ],
    ),
    "cohort_retention": ("schools", "true", [(day(3, 1), 1, 3, 2, 2 / 3)]),
    "subject_correlation": ("schools", "true", [(JAPANESE, MATHS, 3, -1)]),
    "weekly_stacked_series": (
        "schools",
        "learner_id = 9",
        [
            (9, f"{WEEK} 実績", None, WEEK, "実績", 1, None),
            (9, f"{WEEK} 目標", None, WEEK, "目標", 0, None),
        ],
    ),
    "weekly_total_series": (
        "schools",
        "learner_id = 1",
        [(1, WEEK, "週間実績計", 3, 150), (1, WEEK, "週間目標計", 2, 150)],
    ),
    "upload_changes": (
        "schools",
        "true",
        [
            (2, day(4, 1), None, 1, 1, "removed", 1, 1, None, None),
            (2, day(4, 1), MATHS, 1, 1, "changed", 1, 1, 3, 1),
            (2, day(4, 1), "英語", 1, 1, "added", None, None, 1, 0),
        ],
    ),
    "upload_validation_report": (
        "schools",
        "file_id > 1",
        [
            ("study", 2, 1, "has_bad_lines", 2, 1, 3, False),
            ("study", 3, 2, "empty", 0, 0, None, False),
            ("study", 4, 2, "empty", 0, 0, None, True),
        ],
    ),
    "upload_log_reconciliation": (
        "schools",
        "true",
        [
            (1, 2, day(4, 1), JAPANESE, 1, 1, None, None, "only_in_log"),
            (1, 2, day(4, 1), MATHS, 2, 1, 3, 1, "hours_differ"),
            (1, 2, day(4, 1), "英語", None, None, 1, 0, "only_in_file"),
        ],
    ),
    "schedule_file_drift": ("schools", "true", [(1, day(6, 1), YEAR_END, 1, 5, 2, 5)]),
    "unusual_study_days": ("series", "true", [(1, day(4, 1), 8, 2, 1, 6)]),
    "achievement_trend": ("series", "learner_id > 2", [(3, MATHS, 10, 2, 0, 1)]),
    "smoothed_weekly_hours": (
        "series",
        "learner_id = 4",
        [(4, MATHS, 2, 7, -0.3, 5.8)],
    ),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    return {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in DATASETS.items()
    }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, folders, name):
    dataset, predicate, expected = EXAMPLES[name]
    rows = rows_of(named_queries()[name](spark, folders[dataset]).filter(predicate))
    assert [row[: len(expected[0])] for row in rows] == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]
