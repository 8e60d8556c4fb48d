"""Reconcile overlapping data sources, and consolidate totals across linked accounts and category spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from studypace.frames import spread, union_all
from studypace.operators.activity import deduplicate_entries
from studypace.operators.ranges import join_segments, split_by_active_months
from studypace.operators.schedules import HOURS_COLUMNS, forward_fill, interval_end_date
from studypace.operators.summaries import compare_hours, sum_actual_target, summarise
from studypace.operators.uploads import file_coverage
from studypace.periods import Period
from studypace.sources.workspace import materialize

_FINDING_BY_CHANGE_KIND = {
    "added": "only_in_file",
    "removed": "only_in_log",
    "changed": "hours_differ",
}


def upload_log_reconciliation(
    latest_lines: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the dates and categories where a learner's latest study file differs from their log entries.

    Reports are built from either source, so these are the rows on which two reports can differ. Only the days that the
    file covers are compared. ``finding`` is ``only_in_file``, ``only_in_log`` or ``hours_differ``.
    """
    group_keys = ["learner_id", "file_id", "date", "category"]
    file_lines = materialize(latest_lines, "lines")
    segments = split_by_active_months(
        file_coverage(file_lines), "first_date", "last_date", activity, ["learner_id"]
    )
    log_entries = deduplicate_entries(
        join_segments(activity, segments, ["learner_id"]),
        *group_keys,
        "actual",
        "target",
    )
    differences = compare_hours(
        union_all(log_entries, file_lines), group_keys, is_new=col("entry_id").isNull()
    )
    total_cols = "log_actual", "log_target", "file_actual", "file_target"
    return differences.toDF(*group_keys, *total_cols, "finding").replace(
        _FINDING_BY_CHANGE_KIND, subset="finding"
    )


def schedule_file_drift(
    recorded: DataFrame, uploaded: DataFrame, year: Period
) -> DataFrame:
    """Return the intervals in which a learner's ``uploaded`` and ``recorded`` schedules plan different hours.

    Learners present in only one source are excluded. The comparison uses change points, so no daily rows are generated.
    """
    sources = {"recorded": recorded, "uploaded": uploaded}
    hours = struct(*HOURS_COLUMNS)
    interval_starts = union_all(
        *(
            df.select("learner_id", "valid_from", hours.alias(name))
            for name, df in sources.items()
        )
    )
    grouped_starts = spread(interval_starts, "learner_id").groupBy(
        "learner_id", "valid_from"
    )
    hours_by_source = grouped_starts.agg(*(F.max(name).alias(name) for name in sources))
    return (
        forward_fill(hours_by_source, list(sources), ["learner_id"], "valid_from")
        .withColumn("valid_to", interval_end_date(["learner_id"], year))
        .filter(col("recorded") != col("uploaded"))
        .select(
            "learner_id",
            "valid_from",
            "valid_to",
            *(
                col(source)[name].alias(f"{source}_{name}")
                for source in sources
                for name in HOURS_COLUMNS
            ),
        )
    )


def consolidated_totals(
    activity: DataFrame, account_groups: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Summarise actual and target hours per person and subject, merging linked accounts and using proposed spellings.

    ``person_id`` is the account's ``group_id``, or its ``learner_id`` if it has none. Entries are deduplicated first.
    """
    entries = deduplicate_entries(
        activity, "learner_id", "category", "actual", "target"
    )
    spelling_corrections = spellings.filter(col("category") != col("proposed"))
    resolved = (
        sum_actual_target(entries, ["learner_id", "category"])
        .join(account_groups.select("learner_id", "group_id"), "learner_id", "left")
        .join(spelling_corrections.select("category", "proposed"), "category", "left")
    )
    person_id = coalesce("group_id", "learner_id")
    subject = coalesce("proposed", "category")
    return summarise(
        resolved, [person_id.alias("person_id"), subject.alias("category")]
    )
