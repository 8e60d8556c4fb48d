"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest

from studypace.operators.requests import (
    period_reports,
    sum_requester_activity,
    valid_requests,
)
from studypace.operators.uploads import latest_file_ids
from studypace.plans import inputs
from studypace.plans.catalog import named_queries
from studypace.sources.tables import load_table
from studypace.sources.uploads import SCHEDULE_LAYOUT
from tests.support import rows_of, settings

QUERIES = named_queries()
CORE_QUERIES = [
    "all_summaries",
    "interleave_actual_target",
    "scan_activity_csv",
    "plan_calendar",
    "asof_schedule",
    "plan_restatement",
    "schedule_file_drift",
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_core_queries_avoid_python_udfs_single_partitions_and_cross_joins(
    plan_of, name
):
    assert not re.search(
        "Python|InPandas|SinglePartition|Cartesian|NestedLoop", plan_of(name)
    )


def test_period_total_prunes_columns_and_pushes_down_year_filter(plan_of):
    plan = plan_of("period_total")
    assert (
        "ReadSchema: struct<date_text:string,category:string,actual:decimal(18,4),target:decimal(18,4)>"
        in plan
    )
    assert "GreaterThanOrEqual(date_text,2024/)" in plan
    assert plan.count("RLIKE") == 1 and len(shuffled_columns(plan)) == 1


def test_core_subject_pivot_shuffles_once(plan_of):
    assert len(shuffled_columns(plan_of("pivot_weekly"))) == 1


def test_parsing_uploads_does_not_shuffle(plan_of):
    assert shuffled_columns(plan_of("scan_activity_csv")) == []


@pytest.mark.parametrize(
    "name",
    [
        "plan_calendar",
        "school_plan_calendar",
        "carryover_backlog",
        "plan_vs_actual_weekly",
        "catch_up_plan",
    ],
)
def test_planned_days_are_never_shuffled(plan_of, name):
    shuffles = shuffled_columns(plan_of(name))
    assert shuffles and not any(
        columns & {"hours", "planned", "is_holiday"} for columns in shuffles
    )


def test_leaderboard_applies_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("school_leaderboard")


@pytest.mark.parametrize(
    "name", ["join_schedule_changes", "forward_fill", "trim_to_fiscal_year"]
)
def test_schedules_are_forward_filled_before_date_expansion(plan_of, name):
    shuffles = shuffled_columns(plan_of(name))
    assert shuffles and not any("date" in columns for columns in shuffles)


def test_period_reports_do_not_rescan_log_after_daily_aggregation(spark, small_dir):
    requests = valid_requests(load_table(spark, small_dir, "report_requests"))
    reports = period_reports(requests, inputs.activity(spark, small_dir))
    assert not any("study_log" in file for file in reports.inputFiles())


def test_requester_semi_join_precedes_aggregation_only_within_broadcast_limit(
    spark, small_dir, capsys, monkeypatch
):
    def collect_totals_and_operators() -> tuple[list[tuple], list[str]]:
        requests = load_table(spark, small_dir, "report_requests").where(
            "learner_id % 2 = 1"
        )
        totals = sum_requester_activity(
            requests, inputs.activity(spark, small_dir), ["date"]
        )
        totals.explain()
        return (
            rows_of(totals),
            re.findall("LeftSemi|Generate|HashAggregate", capsys.readouterr().out)[
                ::-1
            ],
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        totals, operators = collect_totals_and_operators()
        assert totals and operators == [
            "Generate",
            "LeftSemi",
            "HashAggregate",
            "HashAggregate",
        ]
        monkeypatch.setattr("studypace.operators.requests.MAX_BROADCAST_LEARNERS", 0)
        assert collect_totals_and_operators() == (
            totals,
            ["Generate", "HashAggregate", "HashAggregate", "LeftSemi"],
        )


def test_latest_file_ids_does_not_shuffle_csv_text(spark, small_dir, capsys):
    latest_file_ids(
        load_table(spark, small_dir, "schedule_files"), SCHEDULE_LAYOUT
    ).explain("formatted")
    plan_above_filter = (
        capsys.readouterr().out.partition(") Project")[2].split("\n\n", 1)[1]
    )
    assert "Exchange" in plan_above_filter and "csv_text" not in plan_above_filter
