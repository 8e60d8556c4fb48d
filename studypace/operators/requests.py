"""Batch processing of report requests, each with its own learner and date range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, to_date, when

from studypace.frames import join_null_safe, spread, with_column_evaluated_once
from studypace.functions.dates import parse_slashed_date
from studypace.functions.labels import format_date_range
from studypace.functions.measures import coalesce_zero, over_target
from studypace.operators.business_days import date_spine
from studypace.operators.ranges import (
    SEGMENT_COLUMNS,
    join_segments,
    split_by_active_months,
)
from studypace.operators.summaries import sum_actual_target, summarise
from studypace.sources.workspace import materialize

# A broadcast hash table with this many ids takes about 50 MB.
MAX_BROADCAST_LEARNERS = 1 << 19


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with parseable, correctly ordered bounds, adding them as ``first`` and ``last`` dates."""
    parsed = with_column_evaluated_once(
        requests, "first", parse_slashed_date("start_date")
    )
    return with_column_evaluated_once(
        parsed, "last", parse_slashed_date("end_date")
    ).filter(col("first") <= col("last"))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the raw requests with unparseable or reversed bounds, adding a rejection ``reason``."""
    start_date = parse_slashed_date("start_date")
    end_date = parse_slashed_date("end_date")
    reason = (
        when(start_date.isNull(), "bad_start_date")
        .when(end_date.isNull(), "bad_end_date")
        .when(start_date > end_date, "reversed")
    )
    return requests.withColumn("reason", reason).filter(col("reason").isNotNull())


def sum_requester_activity(
    requests: DataFrame, activity: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Sum actual and target hours by learner and ``group_keys``, for the learners who made a request.

    If there are few enough requesters to broadcast, the log is filtered before any aggregation or shuffle. Otherwise
    it is aggregated first, so that only the totals are shuffled for the semi join.
    """
    requesters = materialize(requests.select("learner_id").distinct(), "requesters")
    if requesters.count() <= MAX_BROADCAST_LEARNERS:
        requester_activity = join_null_safe(
            activity, broadcast(requesters), ["learner_id"], "left_semi"
        )
        return sum_actual_target(requester_activity, ["learner_id", *group_keys])
    return join_null_safe(
        sum_actual_target(activity, ["learner_id", *group_keys]),
        requesters,
        ["learner_id"],
        "left_semi",
    )


def period_reports(requests: DataFrame, activity: DataFrame) -> DataFrame:
    """Summarise actual and target hours per category for each valid request.

    Ranges are split at month boundaries. Each distinct segment is aggregated once and reused by all requests that
    contain it, so the work per learner and month is bounded regardless of the number of requests.
    """
    daily_totals = materialize(
        sum_requester_activity(requests, activity, ["date", "category"]),
        "requested-days",
    )
    segments = split_by_active_months(
        requests, "first", "last", daily_totals, ["learner_id"]
    )
    segment_keys = ["learner_id", *SEGMENT_COLUMNS]
    matched = join_segments(
        daily_totals, segments.select(*segment_keys).distinct(), ["learner_id"]
    )
    segment_totals = sum_actual_target(matched, [*segment_keys, "category"])
    return summarise(
        segments.join(segment_totals, segment_keys),
        ["request_id", "category", "learner_id"],
    )


def daily_series(requests: DataFrame, activity: DataFrame) -> DataFrame:
    """Build a gap-free daily series with a running ``balance`` for each valid request, up to the request date."""
    captioned = spread(requests, "request_id").withColumn(
        "caption", format_date_range("first", "last")
    )
    days = date_spine(captioned, "first", least("last", to_date("requested_at")))
    joined = join_null_safe(
        days,
        sum_actual_target(activity, ["learner_id", "date"]),
        ["learner_id", "date"],
        "left",
    )
    filled = joined.withColumns(
        {name: coalesce_zero(name) for name in ("actual", "target")}
    )
    running_window = (
        Window.partitionBy("request_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balance = F.sum(over_target()).over(running_window).alias("balance")
    return filled.select("request_id", "date", "actual", "target", balance, "caption")
