"""Test that fiscal year rollover carries over the latest effective hours and publishes atomically."""

from unittest import mock

import pytest

from studypace.cli import main
from studypace.jobs import rollover
from studypace.jobs.rollover import ChangeReconciliationError, roll_over_fiscal_year
from studypace.operators.schedules import learner_calendars
from studypace.periods import Period
from studypace.plans import inputs
from studypace.sources.storage import Table
from studypace.sources.tables import load_table
from tests.awkward import write_tables
from tests.support import make_schedule_change, sort_rows, make_response, rows_of

ARCHIVED_CHANGES = [
    make_schedule_change(1, "2024-4-1", 2, 4),
    make_schedule_change(2, "2024-10-01", None, 5),
    # Change 3 predates the closing year's anchor (change 4), so its weekday hours are not carried over.
    make_schedule_change(3, "2023-04-01", 9, 9, learner_id=2),
    make_schedule_change(4, "2024-01-01", None, 1, learner_id=2),
]
UPCOMING_CHANGES = [make_schedule_change(5, "2026-03-30", 3, None, learner_id=3)]
UNPARSEABLE_CHANGES = [make_schedule_change(6, "2025/04/01", 8, 8)]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    holiday_responses = [
        make_response(year, year, '{"holidays": []}') for year in (2024, 2025, 2026)
    ]
    changes = [
        *ARCHIVED_CHANGES,
        *UPCOMING_CHANGES,
        *UNPARSEABLE_CHANGES,
        ARCHIVED_CHANGES[0],
    ]
    return write_tables(
        tmp_path, {"schedule_changes": changes, "holiday_payloads": holiday_responses}
    )


def test_rollover_carries_over_hours_without_losing_changes(spark, data_dir):
    summary = roll_over_fiscal_year(spark, 2025, data_dir, f"{data_dir}/out")
    assert rows_of(summary.drop("scope", "category")) == [
        (1, 2, 0, 2, 5, 261 * 2 + 104 * 5, 0),
        (2, 2, 0, None, 1, 104, 261),
        (3, 0, 1, None, None, 6, 363),
    ]
    partition_dir = Table(spark, f"{data_dir}/out").parts()["2025"]
    new_year_changes = load_table(spark, partition_dir, "schedule_changes")
    assert rows_of(
        spark.read.parquet(f"{partition_dir}/archive"), *new_year_changes.columns
    ) == sort_rows(ARCHIVED_CHANGES)
    assert (
        rows_of(
            spark.read.parquet(f"{partition_dir}/quarantine"), *new_year_changes.columns
        )
        == UNPARSEABLE_CHANGES
    )
    assert rows_of(new_year_changes.filter("change_id >= 0")) == UPCOMING_CHANGES
    calendar = learner_calendars(
        new_year_changes, inputs.holidays(spark, data_dir), Period.fiscal_year(2025)
    )
    assert rows_of(calendar.groupBy("learner_id").sum("hours")) == rows_of(
        summary, "learner_id", "planned"
    )


def test_failed_run_publishes_nothing_and_rerun_overwrites_only_its_partition(
    spark, data_dir
):
    def run_rollover(year: int) -> None:
        main(
            [
                "rollover",
                "--fiscal-year",
                str(year),
                "--data-dir",
                data_dir,
                "--output",
                f"{data_dir}/out",
            ]
        )

    output_table = Table(spark, f"{data_dir}/out")
    with pytest.raises(ValueError, match="no successful response for 2027"):
        run_rollover(2026)
    assert output_table.folders() == []

    run_rollover(2024)
    run_rollover(2025)
    partitions_before = output_table.parts()
    with mock.patch.object(rollover, "unreadable_changes", lambda df: df.limit(0)):
        with pytest.raises(ChangeReconciliationError):
            run_rollover(2025)
    assert output_table.parts() == partitions_before
    run_rollover(2025)
    assert (
        output_table.parts()["2024"] == partitions_before["2024"]
        and output_table.parts()["2025"] != partitions_before["2025"]
    )
