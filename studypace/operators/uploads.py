"""Operators across uploaded files: latest-file selection, validation, change detection and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    when,
)

from studypace.functions.measures import coalesce_zero
from studypace.operators.components import connected_components
from studypace.operators.large_groups import with_group_aggregate, with_row_number
from studypace.operators.ranges import (
    SEGMENT_COLUMNS,
    join_segments,
    split_by_active_months,
)
from studypace.operators.summaries import compare_hours
from studypace.sources.uploads import (
    STUDY_LAYOUT,
    CsvLayout,
    file_rejection_reason,
    filter_valid_lines,
    has_header,
    parse_lines,
)
from studypace.sources.workspace import materialize


def upload_order() -> Column:
    """Return a sort key that orders files by upload time, with ``file_id`` as the tie-breaker."""
    return struct("uploaded_at", "file_id")


def latest_files(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each learner's latest upload with a valid header."""
    latest_file = max_by(
        struct("file_id", "uploaded_at", "csv_text"), upload_order()
    ).alias("file")
    return (
        files.filter(has_header(layout))
        .groupBy("learner_id")
        .agg(latest_file)
        .select("learner_id", "file.*")
    )


def latest_file_ids(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the ``learner_id`` and ``file_id`` of :func:`latest_files` without shuffling file contents."""
    readable_files = files.filter(has_header(layout))
    return readable_files.groupBy("learner_id").agg(
        F.max(upload_order())["file_id"].alias("file_id")
    )


def validate_uploads(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's ``verdict``, valid and invalid line counts, first invalid line and duplicate upload flag."""
    is_invalid = col("status") != "ok"
    line_counts = (
        parse_lines(files, layout)
        .groupBy("file_id")
        .agg(
            count_if(~is_invalid).alias("ok_lines"),
            count_if(is_invalid).alias("bad_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        )
    )
    hashed_files = files.withColumns(
        {"defect": file_rejection_reason(layout), "digest": _content_hash()}
    )
    file_metadata = materialize(hashed_files.drop("csv_text"), "digests")
    originals = file_metadata.groupBy("learner_id", "digest").agg(
        min_by("file_id", upload_order()).alias("file_id")
    )
    bad_lines = col("bad_lines")
    verdict = (
        when(bad_lines.isNull(), "no_lines")
        .when(bad_lines > 0, "has_bad_lines")
        .otherwise("ok")
    )
    return (
        file_metadata.join(line_counts, "file_id", "left")
        .join(
            originals.select("file_id", lit(True).alias("is_original")),
            "file_id",
            "left",
        )
        .select(
            "file_id",
            "learner_id",
            coalesce("defect", verdict).alias("verdict"),
            *(coalesce_zero(name).alias(name) for name in ("ok_lines", "bad_lines")),
            "first_bad_line",
            (col("digest").isNotNull() & col("is_original").isNull()).alias(
                "is_resent"
            ),
        )
    )


def upload_changes(files: DataFrame) -> DataFrame:
    """Diff each study file against the learner's previous upload, by date and category.

    Differences are labelled ``added``, ``removed`` or ``changed``. Each file is parsed once and used in up to two
    comparisons, as the new side and as the old side. A single aggregation then aligns the two sides.
    """
    readable_files = files.filter(has_header(STUDY_LAYOUT)).drop("csv_text")
    numbered = with_row_number(
        readable_files, "upload_no", ["learner_id"], ["uploaded_at", "file_id"]
    )
    previous_uploads = numbered.select(
        "learner_id",
        (col("upload_no") + 1).alias("upload_no"),
        col("file_id").alias("previous_file_id"),
    )
    sides = numbered.join(previous_uploads, ["learner_id", "upload_no"]).select(
        struct("file_id", "previous_file_id").alias("comparison"),
        explode(array("file_id", "previous_file_id")).alias("side"),
    )
    comparisons = sides.groupBy(col("side").alias("file_id")).agg(
        collect_list("comparison").alias("comparisons")
    )
    lines = filter_valid_lines(
        parse_lines(files.join(comparisons, "file_id"), STUDY_LAYOUT)
    )
    changes = compare_hours(
        lines.withColumn("comparison", explode("comparisons")),
        [
            "comparison.file_id",
            "date",
            "category",
            "learner_id",
            "comparison.previous_file_id",
        ],
        is_new=col("file_id") == col("comparison.file_id"),
    )
    sum_cols = "old_actual", "old_target", "new_actual", "new_target"
    return changes.select(
        "file_id",
        "date",
        "category",
        "learner_id",
        "previous_file_id",
        "change_kind",
        *sum_cols,
    )


def file_coverage(lines: DataFrame) -> DataFrame:
    """Return the date range each file covers, from the earliest through the latest date in its valid lines."""
    by_file = lines.groupBy("learner_id", "file_id", "uploaded_at")
    return by_file.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def current_rows(df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return rows whose date is not in the ``coverage`` of any later upload from the same learner."""
    return _join_later_files(df, coverage, "left_anti")


def superseded_rows(df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return rows superseded by a later upload, the complement of :func:`current_rows`."""
    return _join_later_files(df, coverage, "left_semi")


def linked_accounts(files: DataFrame, min_characters: int = 200) -> DataFrame:
    """Assign each uploader to a group of accounts transitively linked by identical files.

    Files shorter than ``min_characters`` can match by chance, so they create no links. Each uploader of the same
    content is linked only to the lowest ``learner_id``, giving the same connected components as linking every pair.
    """
    digest = when(length("csv_text") >= min_characters, _content_hash())
    digests = materialize(
        files.select("learner_id", digest.alias("digest")).distinct(), "digests"
    )
    edges = with_group_aggregate(
        digests.dropna(),
        "first",
        F.min,
        col("learner_id"),
        "digest",
        salt_by="learner_id",
    )
    components = connected_components(edges, "learner_id", "first").withColumnRenamed(
        "node", "learner_id"
    )
    uploaders = (
        digests.select("learner_id").distinct().join(components, "learner_id", "left")
    )
    grouped = uploaders.select(
        "learner_id", coalesce("root", "learner_id").alias("group_id")
    )
    return with_group_aggregate(
        grouped, "group_size", F.sum, lit(1), "group_id", salt_by="learner_id"
    )


def _join_later_files(df: DataFrame, coverage: DataFrame, how: str) -> DataFrame:
    """Join rows to the learner's later uploads that cover their date.

    Date ranges are split at month boundaries and only the latest file per distinct segment is kept, so each row is
    compared with fewer than 500 segments regardless of how many files an account uploads.
    """
    segments = (
        split_by_active_months(coverage, "first_date", "last_date", df, ["learner_id"])
        .groupBy("learner_id", *SEGMENT_COLUMNS)
        .agg(F.max(upload_order()).alias("latest"))
    )
    return join_segments(
        df, segments, ["learner_id"], how, col("latest") > upload_order()
    ).select(df.columns)


def _content_hash() -> Column:
    """Return the SHA-256 hash of ``csv_text``, used to compare files without shuffling their contents."""
    return sha2("csv_text", 256)
