"""Test the models against held-out outcomes and brute-force results, and check for future data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, xxhash64

from studypace.frames import cast_decimals_to_double
from studypace.models import forecasts, imputation, peers, recommendations, rhythms
from studypace.operators.activity import dated_activity
from studypace.operators.schools import with_learner_columns
from studypace.periods import Period
from studypace.plans import inputs, predictions
from studypace.plans.inputs_sql import ACTIVITY, ENTRIES, HOURS, MONDAY, summed
from studypace.sources.tables import load_table
from tests.awkward import write_tables
from tests.support import (
    assert_matches_sql,
    make_schedule_change,
    entry,
    create_df,
    rows_of,
    table,
)

WEEKLY_TOTALS_SQL = summed(
    ACTIVITY, f"learner_id, {MONDAY} AS monday, min(isodow(date)) AS first_weekday"
)
IS_SCORED = "week_start BETWEEN DATE '2025-01-06' AND DATE '2025-03-24'"


def roc_auc(outcomes: pd.Series, scores: pd.Series) -> float:
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    return (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def mean_absolute_error(estimates: pd.Series, actuals: pd.Series) -> float:
    return (estimates - actuals).abs().mean()


def test_forecast_beats_previous_week_baseline(spark, medium_dir):
    result = predictions.forecast_weekly_hours(spark, medium_dir)
    expected_sql = f"""
        SELECT p.learner_id, p.monday + 7 AS week_start, p.actual::DOUBLE AS previous_actual,
               coalesce(w.actual, 0)::DOUBLE AS actual
        FROM {WEEKLY_TOTALS_SQL} p LEFT JOIN {WEEKLY_TOTALS_SQL} w ON w.learner_id = p.learner_id AND w.monday = p.monday + 7
        WHERE {IS_SCORED}"""
    assert_matches_sql(result.drop("predicted_actual"), medium_dir, expected_sql)
    rows = result.toPandas()
    assert np.isfinite(rows.predicted_actual).all() and rows.predicted_actual.min() >= 0
    assert mean_absolute_error(
        rows.predicted_actual, rows.actual
    ) < 0.97 * mean_absolute_error(rows.previous_actual, rows.actual)


def test_forecast_beats_baseline_when_one_learner_has_half_of_the_rows(
    spark, large_dir
):
    skewed_learner_id = when(xxhash64("entry_id") > 0, -1).otherwise(col("learner_id"))
    activity = inputs.activity(spark, large_dir).withColumn(
        "learner_id", skewed_learner_id
    )
    rows = cast_decimals_to_double(
        forecasts.forecast_weekly_hours(activity, predictions.SCORED_WEEKS)
    ).toPandas()
    assert mean_absolute_error(
        rows.predicted_actual, rows.actual
    ) < 0.97 * mean_absolute_error(rows.previous_actual, rows.actual)


def test_target_miss_meets_auc_and_brier_score_thresholds(spark, medium_dir):
    result = predictions.predict_target_miss(spark, medium_dir)
    expected_sql = f"SELECT learner_id, monday AS week_start, actual < target AS missed FROM {WEEKLY_TOTALS_SQL} WHERE first_weekday <= 3"
    assert_matches_sql(
        result.drop("probability"), medium_dir, f"{expected_sql} AND {IS_SCORED}"
    )
    rows = result.toPandas()
    assert rows.probability.between(0, 1).all()
    assert roc_auc(rows.missed, rows.probability) >= 0.85
    assert ((rows.probability - rows.missed) ** 2).mean() < rows.missed.var(ddof=0)


def test_dropout_risk_meets_auc_threshold(spark, large_dir):
    result = predictions.dropout_risk(spark, large_dir)
    expected_sql = f"""
        SELECT learner_id, as_of, NOT bool_or(date - as_of BETWEEN 0 AND 27) AS dropped
        FROM (SELECT *, make_date(2025, unnest([1, 2, 3]), 1) AS as_of FROM {ACTIVITY})
        GROUP BY ALL HAVING bool_or(as_of - date BETWEEN 1 AND 28)"""
    assert_matches_sql(result.drop("risk"), large_dir, expected_sql)
    rows = result.toPandas()
    assert rows.risk.between(0, 1).all()
    assert roc_auc(rows.dropped, rows.risk) >= 0.8


def test_imputation_beats_target_hours_baseline(spark, medium_dir):
    result = predictions.estimate_blank_actuals(spark, medium_dir)
    expected_sql = f"SELECT entry_id, learner_id, date, {HOURS} FROM {ENTRIES} WHERE actual IS NULL OR year(date) >= 2025"
    assert_matches_sql(
        result.select("entry_id", "learner_id", "date", "actual", "target"),
        medium_dir,
        expected_sql,
    )
    rows = result.toPandas()
    assert np.isfinite(rows.estimate).all() and rows.estimate.min() >= 0
    assert mean_absolute_error(rows.estimate, rows.actual) < 0.95 * mean_absolute_error(
        rows.target.fillna(0), rows.actual
    )


@pytest.mark.parametrize(
    ("predict", "highest"),
    [
        (predictions.forecast_weekly_hours, np.finfo(float).max),
        (predictions.estimate_blank_actuals, np.finfo(float).max),
        (predictions.predict_target_miss, 1),
        (predictions.dropout_risk, 1),
    ],
)
def test_predictions_stay_in_range_with_nulls_duplicates_and_outliers(
    spark, awkward_dir, predict, highest
):
    rows = predict(spark, awkward_dir).collect()
    assert rows and len({row[:2] for row in rows}) == len(rows)
    assert all(0 <= row[-1] <= highest for row in rows)


def test_predictions_have_no_future_data_leakage(spark, small_dir):
    activity = inputs.activity(spark, small_dir)
    learners = load_table(spark, small_dir, "learners")
    new_year = date(2025, 1, 1)
    monday = date(2025, 1, 6)
    models_by_cutoff = {
        monday: lambda df: forecasts.forecast_weekly_hours(df, Period(monday, monday)),
        monday
        + timedelta(3): lambda df: forecasts.predict_target_miss(
            df, Period(monday, monday)
        ),
        new_year: lambda df: forecasts.dropout_risk(
            df, learners, Period(new_year, new_year)
        ),
    }
    for cutoff, predict in models_by_cutoff.items():
        with_future, without_future = (
            rows_of(predict(df))
            for df in (activity, activity.where(col("date") < cutoff))
        )
        assert with_future and [row[-1] for row in without_future] == pytest.approx(
            [row[-1] for row in with_future], abs=1e-6
        )
    masked_activity = activity.withColumn(
        "actual", when(col("date") < new_year, col("actual"))
    )
    with_future, without_future = (
        rows_of(imputation.impute_missing_actuals(df, new_year))
        for df in (activity, masked_activity)
    )
    assert [row[-1] for row in without_future] == pytest.approx(
        [row[-1] for row in with_future], abs=1e-6
    )


def test_cluster_inertia_is_close_to_best_of_kmeans_restarts(spark, medium_dir):
    rows = predictions.study_rhythm_clusters(spark, medium_dir).toPandas()
    shares = np.stack(rows.shares)

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [
            shares[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return np.stack(
            [np.linalg.norm(shares - centroid, axis=1) for centroid in centroids]
        )

    assert shares.sum(axis=1) == pytest.approx(1) and set(rows.cluster) == {0, 1, 2, 3}
    assert rows.distance.to_numpy() == pytest.approx(
        compute_centroid_distances(rows.cluster)[rows.cluster, rows.index]
    )
    assert (
        np.mean(compute_centroid_distances(rows.cluster).argmin(axis=0) == rows.cluster)
        >= 0.98
    )
    for labels in np.random.default_rng(0).integers(4, size=(30, len(rows))):
        for _ in range(30):
            labels = compute_centroid_distances(labels).argmin(axis=0)
        assert (rows.distance**2).sum() <= 1.2 * (
            compute_centroid_distances(labels).min(axis=0) ** 2
        ).sum()


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    mondays = [
        f"{date(2024, 4, 1) + timedelta(weeks=week):%Y/%m/%d}" for week in range(14)
    ]
    log = table(
        spark,
        "study_log",
        *(entry(0, learner, day) for learner in (1, 2) for day in mondays),
        entry(0, 3),
    )
    monday_only_shares = [1, 0, 0, 0, 0, 0, 0]
    clusters = rhythms.study_rhythm_clusters(dated_activity(log))
    assert rows_of(clusters) == [
        (1, monday_only_shares, 0, 0),
        (2, monday_only_shares, 0, 0),
    ]


def test_four_distinct_profiles_get_four_clusters_despite_near_duplicates(spark):
    mondays = [
        f"{date(2024, 4, 1) + timedelta(weeks=week):%Y/%m/%d}" for week in range(14)
    ]
    tuesday_hours = [0] * 40 + ["0.0001", "0.05", 20]
    log = [
        entry(0, learner, day)
        for learner in range(len(tuesday_hours))
        for day in mondays
    ]
    log += [
        entry(0, learner, "2024/04/02", actual=actual)
        for learner, actual in enumerate(tuesday_hours)
    ]
    clusters = rhythms.study_rhythm_clusters(
        dated_activity(table(spark, "study_log", *log))
    )
    assert rows_of(clusters.groupBy("cluster").count(), "count") == [
        (1,),
        (1,),
        (1,),
        (40,),
    ]


def test_weekday_shares_count_each_study_day_once(spark, awkward_dir):
    expected_sql = f"""
        SELECT learner_id, coalesce(sum(actual) FILTER (isodow(date) = 3), 0)::DOUBLE / sum(actual) AS wednesday
        FROM {ACTIVITY} WHERE actual > 0 AND actual <= 24 GROUP BY ALL HAVING count(DISTINCT date) >= 90"""
    shares = rhythms.weekday_shares(inputs.activity(spark, awkward_dir), min_days=90)
    assert 0 < shares.count() < 7
    assert_matches_sql(
        shares.selectExpr("learner_id", "shares[2] AS wednesday"),
        awkward_dir,
        expected_sql,
    )


def test_similar_learners_approximate_exact_nearest_neighbors(spark, large_dir):
    profiles = (
        peers.study_profiles(inputs.activity(spark, large_dir))
        .toPandas()
        .set_index("learner_id")
        .profile
    )
    cosine_similarities = np.stack(profiles) @ np.stack(profiles).T
    assert np.diag(cosine_similarities) == pytest.approx(1)
    np.fill_diagonal(cosine_similarities, -1)
    rows = (
        predictions.similar_learners(spark, large_dir)
        .toPandas()
        .sort_values(["learner_id", "place"])
    )
    learner_idx, peer_idx = (
        profiles.index.get_indexer(ids) for ids in (rows.learner_id, rows.peer_id)
    )
    assert list(rows.place) == [1, 2, 3, 4, 5] * len(profiles)
    assert not rows.duplicated(["learner_id", "peer_id"]).any()
    assert rows.similarity.to_numpy() == pytest.approx(
        cosine_similarities[learner_idx, peer_idx]
    )
    assert (
        np.mean(
            rows.similarity >= np.sort(cosine_similarities)[learner_idx, -5] - 0.005
        )
        >= 0.9
    )


@pytest.mark.parametrize("count", [1, 3, 3000])
def test_identical_profiles_get_all_available_peers_up_to_the_limit(spark, count):
    profile = [1.0] + [0.0] * (peers.DIMENSIONS - 1)
    rows = [(learner, profile) for learner in range(count)]
    profiles = create_df(spark, "learner_id bigint, profile array<double>", rows)
    matches = peers.similar_learners(profiles).where(
        "learner_id <> peer_id AND similarity = 1"
    )
    assert matches.count() == count * min(5, count - 1)


def test_response_model_beats_no_change_baseline_on_held_out_learners(spark, large_dir):
    ledger = inputs.ledger(spark, large_dir)
    days = inputs.year_days(spark, large_dir)
    responses = recommendations.measure_change_responses(ledger, days, inputs.YEAR)
    responses = with_learner_columns(
        responses, load_table(spark, large_dir, "learners"), "grade"
    )
    is_held_out = xxhash64("learner_id") > 0
    prediction = recommendations.fit_response(responses.where(~is_held_out))
    rows = (
        responses.where(is_held_out & (col("actual_before") > 0))
        .withColumn("expected", prediction)
        .toPandas()
    )
    assert mean_absolute_error(rows.expected, rows.actual_after) < mean_absolute_error(
        rows.actual_before, rows.actual_after
    )


def test_recommendations_raise_hours_for_high_adherence_and_reduce_them_for_low(spark):
    year, change_day = inputs.YEAR, date(2024, 10, 1)
    days = [year.first + timedelta(offset) for offset in range(year.days)]
    adherence_by_learner = {learner: 0.1 * learner for learner in range(13)}
    ledger = [
        (
            learner,
            day,
            planned,
            planned * adherence,
            year.first if day < change_day else change_day,
        )
        for learner, adherence in adherence_by_learner.items()
        for day in days
        for planned in [2.0 if day >= change_day else (1.25, 1.5, 2.5)[learner % 3]]
    ]
    proposals = recommendations.recommend_schedule(
        create_df(
            spark,
            "learner_id bigint, date date, planned double, actual double, apply_start_dt date",
            ledger,
        ),
        create_df(
            spark,
            "date date, is_holiday boolean",
            [(day, day.weekday() > 4) for day in days],
        ),
        table(spark, "learners", (12, 1, 9, None), (20, 1, 9, None), (21, 1, 7, None)),
        year,
    )
    by_learner = {row.learner_id: row for row in proposals.collect()}
    assert {row.apply_start_dt for row in by_learner.values()} == {date(2025, 4, 1)}
    assert by_learner[0].weekday_time == by_learner[0].holiday_time == 2
    assert by_learner[12].weekday_time > 2 and by_learner[12].holiday_time > 2
    assert by_learner[4].weekday_time < 2 and by_learner[4].holiday_time < 2
    assert (
        by_learner[20].weekday_time
        == by_learner[12].weekday_time
        > by_learner[21].weekday_time
        > 0
    )
    assert [by_learner[learner].basis for learner in (0, 12, 20)] == [
        "unchanged",
        "own_study",
        "peers",
    ]


@pytest.mark.parametrize(
    ("hours_after_raise", "is_raised"),
    [(3, True), (0, False)],
    ids=["followed", "gave up"],
)
def test_recommendations_learn_from_prior_year_schedule_increases(
    spark, tmp_path, hours_after_raise, is_raised
):
    def make_daily_entries(learner, start_date, num_days, hours):
        return [
            entry(
                0,
                learner,
                f"{start_date + timedelta(n):%Y/%m/%d}",
                actual=hours,
                at=str(start_date),
            )
            for n in range(num_days)
        ]

    log = [
        *make_daily_entries(100, date(2025, 3, 1), 31, 3),
        *make_daily_entries(101, date(2025, 3, 1), 31, 1),
    ]
    changes = [
        make_schedule_change(learner, "2023-04-01", 2, 2, learner)
        for learner in (*range(8), 100, 101)
    ]
    for learner in range(8):
        changes.append(make_schedule_change(10 + learner, "2023-06-01", 3, 3, learner))
        log += make_daily_entries(
            learner, date(2023, 5, 1), 31, 2
        ) + make_daily_entries(learner, date(2023, 6, 1), 28, hours_after_raise)
    data_dir = write_tables(tmp_path, {"study_log": log, "schedule_changes": changes})
    above_plan_learner = (
        predictions.recommend_schedule(spark, data_dir)
        .where("learner_id = 100")
        .first()
    )
    assert (
        above_plan_learner.weekday_time > above_plan_learner.current_weekday_time
    ) == is_raised
