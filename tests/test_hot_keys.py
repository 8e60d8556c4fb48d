"""Test that a hot key's partition is split across tasks when neither side of a join can be broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from studypace.models.imputation import impute_missing_actuals
from studypace.operators.activity import dated_activity
from studypace.operators.plan_audits import target_reconciliation
from studypace.operators.requests import daily_series, period_reports, valid_requests
from studypace.operators.schedules import asof_schedule
from studypace.plans import inputs
from tests.support import entry, moment, table

# Scale Spark's skew thresholds down to the test data, without relying on this package's session settings.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    for key, value in SKEW_JOIN_SETTINGS.items():
        isolated_session.conf.set(key, value)
    return isolated_session


def make_skewed_df(df: DataFrame, id_col: str) -> DataFrame:
    """Replicate a single row with unique IDs across multiple partitions."""
    return df.withColumn(id_col, explode(sequence(lit(1), lit(20_000)))).repartition(8)


def has_skew_join(df: DataFrame, capsys) -> bool:
    assert df.collect()
    df.explain()
    return "skew=true" in capsys.readouterr().out


@pytest.fixture
def hot_activity(session) -> DataFrame:
    return dated_activity(
        make_skewed_df(
            table(session, "study_log", entry(1, date_text="2025/03/31", target=7)),
            "entry_id",
        )
    )


def test_asof_schedule_uses_skew_join(session, awkward_dir, hot_activity, capsys):
    changes = inputs.changes(session, awkward_dir)
    assert has_skew_join(
        asof_schedule(hot_activity, changes, ["learner_id"], "change_id"), capsys
    )


def test_target_reconciliation_uses_skew_join(
    session, awkward_dir, hot_activity, capsys
):
    intervals = inputs.subject_intervals(session, awkward_dir)
    holidays = inputs.holidays(session, awkward_dir)
    assert has_skew_join(
        target_reconciliation(hot_activity, intervals, holidays), capsys
    )


@pytest.mark.parametrize("answer", [period_reports, daily_series])
def test_skewed_report_requests_use_skew_join(session, capsys, answer):
    request = table(
        session,
        "report_requests",
        (1, 1, "2024/04/01", "2024/04/01", moment("2024-05-01")),
    )
    activity = dated_activity(table(session, "study_log", entry(1)))
    assert has_skew_join(
        answer(valid_requests(make_skewed_df(request, "request_id")), activity), capsys
    )


def test_imputation_uses_skew_join(session, hot_activity, capsys):
    # Disable coalescing so the materialized entries span multiple files, as they would for a large log.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert has_skew_join(
        impute_missing_actuals(hot_activity, inputs.YEAR.first), capsys
    )
