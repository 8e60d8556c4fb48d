"""Transformations from raw logs to typed activity: date parsing, week labels, deduplication and edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    substring,
    when,
)

from studypace.frames import union_all, with_column_evaluated_once
from studypace.functions.dates import is_in_period, parse_log_date, week_label
from studypace.periods import Period

ENTRY_VALUE_COLUMNS = ("learner_id", "date_text", "category", "actual", "target")
ACTIVITY_COLUMNS = (
    "entry_id",
    "learner_id",
    "date",
    "week",
    "category",
    "actual",
    "target",
)
EDIT_KINDS = ("upsert", "delete")


def with_log_date(log: DataFrame) -> DataFrame:
    """Add ``date``, which is null where ``date_text`` cannot be parsed."""
    return with_column_evaluated_once(log, "date", parse_log_date("date_text"))


def with_week(df: DataFrame) -> DataFrame:
    return df.withColumn("week", week_label("date"))


def filter_date_range(df: DataFrame, period: Period, column: str = "date") -> DataFrame:
    """Keep the rows whose date or timestamp falls on a day of the period."""
    return df.filter(is_in_period(column, period))


def dated_activity(log: DataFrame, period: Period | None = None) -> DataFrame:
    """Return log rows with a parseable date, optionally filtered to ``period``, with ``date`` and ``week`` added."""
    if period is None:
        return with_week(with_log_date(log).filter(col("date").isNotNull()))
    return with_week(
        filter_date_range(
            with_log_date(log.filter(_date_text_prefilter(period))), period
        )
    )


def undated_entries(log: DataFrame) -> DataFrame:
    """Return the raw log rows whose date is null or unparseable, with a rejection ``reason``."""
    reason = when(col("date_text").isNull(), "null_date").otherwise("bad_date")
    return log.filter(parse_log_date("date_text").isNull()).withColumn("reason", reason)


def deduplicate_entries(log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``entry_id``, keeping only the key and the given columns. Rows sharing a key are exact duplicates.

    Duplicates are dropped map-side before the shuffle, and a subsequent join on ``entry_id`` reuses the partitioning.
    """
    return log.select("entry_id", *columns).dropDuplicates(["entry_id"])


def is_known_edit() -> Column:
    return coalesce(col("edit_kind").isin(*EDIT_KINDS), lit(False))


def unknown_edits(edits: DataFrame) -> DataFrame:
    """Return the raw edits that are neither upserts nor deletes, with a rejection ``reason``."""
    return edits.filter(~is_known_edit()).withColumn("reason", lit("unknown_edit_kind"))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest state of each edited entry, ordering edits by ``edited_at`` and then ``edit_id``."""
    entry_state = struct(
        *ENTRY_VALUE_COLUMNS,
        col("edit_id").alias("last_edit_id"),
        "edited_at",
        (col("edit_kind") == "delete").alias("is_deleted"),
    )
    return (
        edits.filter(is_known_edit())
        .groupBy("entry_id")
        .agg(max_by(entry_state, struct("edited_at", "edit_id")).alias("outcome"))
        .select("entry_id", "outcome.*")
    )


def apply_edits(log: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per entry in its latest state. An upsert replaces the whole entry, or inserts it if missing."""
    latest = latest_edits(edits)
    unedited = deduplicate_entries(log, *ENTRY_VALUE_COLUMNS).join(
        latest, "entry_id", "left_anti"
    )
    return union_all(
        unedited, latest.filter(~col("is_deleted")).drop("edited_at", "is_deleted")
    )


def _date_text_prefilter(period: Period) -> Column:
    """Build a cheap predicate on ``date_text`` that filters out most rows outside the period before parsing.

    Zero-padded dates sort lexicographically, and unpadded dates only parse when the text is shorter than ten
    characters. The year bounds apply to both formats and are pushed down to the scan.
    """
    text = col("date_text")
    in_year_range = (text >= f"{period.first.year:04d}/") & (
        text < f"{period.last.year:04d}0"
    )
    return in_year_range & (
        substring(text, 1, 10).between(*period.typed_bounds) | (octet_length(text) < 10)
    )
