"""Jobs that publish summaries and chart data."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from studypace.frames import cached, union_all
from studypace.functions.dates import is_in_period
from studypace.functions.labels import period_label, format_hours
from studypace.operators.activity import with_week
from studypace.operators.large_groups import number_sorted_rows
from studypace.operators.pivots import interleave_actual_target
from studypace.operators.requests import (
    invalid_requests,
    period_reports,
    valid_requests,
)
from studypace.operators.series import measure_series, period_total_series
from studypace.operators.summaries import (
    MEASURES,
    period_total,
    relabel_columns,
    sort_by_group_keys,
    weekly_detail,
    weekly_total,
)
from studypace.operators.uploads import latest_files
from studypace.periods import Period
from studypace.sources.storage import CsvTable, Quarantine, Table
from studypace.sources.uploads import (
    STUDY_LAYOUT,
    filter_valid_lines,
    parse_large_file,
    parse_lines,
    read_uploads,
    build_quarantine_rows,
)
from studypace.sources.workspace import materialize
from studypace.vocabulary import ACTUAL, SUBJECT_COLUMNS, TARGET, WEEKLY_LABELS

_KEYS = ("learner_id",)


def run_period_report(
    spark: SparkSession, start: str, end: str, uploads: str, output: str
) -> DataFrame:
    """Publish in ``output/period_bars`` each learner's actual-versus-target chart for a ``YYYY/MM/DD`` range."""
    period = Period.parse(start, end)
    with _load_uploaded_activity(spark, uploads, period, output) as activity:
        return Table(spark, f"{output}/period_bars").write(
            period_total_series(activity, period, _KEYS)
        )


def run_study_summaries(
    spark: SparkSession, start: str, end: str, uploads: str, output: str
) -> DataFrame:
    """Publish ``weekly_detail``, ``weekly_total``, ``period_total`` and ``weekly_pivot`` for a ``YYYY/MM/DD`` range.

    Only the detail table is aggregated from the uploads; the others are derived from its stored output. Returns the
    union of the three summaries, identified by the ``grain`` column.
    """
    with _load_uploaded_activity(
        spark, uploads, Period.parse(start, end), output
    ) as activity:
        detail = Table(spark, f"{output}/weekly_detail").write(
            weekly_detail(activity, _KEYS)
        )
    summaries = {
        "weekly_detail": detail,
        "weekly_total": Table(spark, f"{output}/weekly_total").write(
            weekly_total(detail, _KEYS)
        ),
        "period_total": Table(spark, f"{output}/period_total").write(
            period_total(detail, _KEYS)
        ),
    }
    Table(spark, f"{output}/weekly_pivot").write(
        interleave_actual_target(detail, SUBJECT_COLUMNS, _KEYS)
    )
    combined = union_all(
        *(
            summary.withColumn("grain", lit(grain))
            for grain, summary in summaries.items()
        )
    )
    return combined.select(*_KEYS, "grain", "week", "category", *MEASURES)


def run_log_report(
    spark: SparkSession, start: str, end: str, log_csv: str, output: str
) -> DataFrame:
    """Export the data for all three charts from a single log file of any size, for a ``YYYY/MM/DD`` range.

    ``weekly_stacked``, ``weekly_total`` and ``period_total`` are each written to ``output/NAME/current`` as CSV with
    the report's headers, and invalid lines go to ``output/quarantine``. Returns the union of the exports as read back,
    identified by the ``chart`` column.
    """
    period = Period.parse(start, end)
    lines = parse_large_file(spark, log_csv, STUDY_LAYOUT)
    rejected = (
        lines.filter(col("status") != "ok")
        .select("status", "bad_text")
        .toDF("reason", "text")
    )
    Quarantine(spark, output).write(rejected)
    detail = materialize(
        weekly_detail(
            with_week(filter_valid_lines(lines).filter(is_in_period("date", period)))
        ),
        "weekly-detail",
    )
    stacked = _unpivot_actual_and_target(detail, ["week", "category"], ACTUAL, TARGET)
    charts = {
        "weekly_stacked": stacked.select(
            period_label("week", "kind").alias("period"), "*"
        ),
        "weekly_total": _unpivot_actual_and_target(
            weekly_total(detail),
            ["week", "category"],
            *map(WEEKLY_LABELS.get, MEASURES[:2]),
        ),
        "period_total": _unpivot_actual_and_target(
            period_total(detail), ["category"], ACTUAL, TARGET
        ),
    }
    exported = []
    for chart_name, chart_df in charts.items():
        table = CsvTable(
            spark,
            f"{output}/{chart_name}",
            relabel_columns(chart_df, WEEKLY_LABELS).schema,
        )
        stored = table.write(
            relabel_columns(
                _format_measures(chart_df, "hours", "over_target"), WEEKLY_LABELS
            )
        )
        exported.append(
            stored.toDF(*chart_df.columns).withColumn("chart", lit(chart_name))
        )
    return union_all(*exported).select(
        "chart", "week", "category", "kind", "period", "hours", *MEASURES[2:]
    )


def export_labelled_summary(
    summary: DataFrame, path: str, labels: Mapping[str, str] = WEEKLY_LABELS
) -> DataFrame:
    """Export a summary as CSV with headers from ``labels``, globally sorted across the files in filename order.

    Returns the rows with a ``row_no`` column giving their position in the export.
    """
    group_keys = [name for name in summary.columns if name not in MEASURES]
    numbered = number_sorted_rows(sort_by_group_keys(summary), "row_no")
    formatted = _format_measures(
        numbered.drop("row_no"), "actual", "target", "over_target"
    )
    CsvTable(summary.sparkSession, path).write(relabel_columns(formatted, labels))
    return numbered.select(*group_keys, "row_no", *MEASURES)


def answer_report_requests(
    requests: DataFrame, activity: DataFrame, output: str
) -> DataFrame:
    """Publish a report for each valid request to ``output/reports``; invalid requests go to ``output/quarantine``."""
    spark = requests.sparkSession
    Quarantine(spark, output).write(invalid_requests(requests))
    return Table(spark, f"{output}/reports").write(
        period_reports(valid_requests(requests), activity)
    )


def _unpivot_actual_and_target(
    summary: DataFrame, group_keys: list[str], actual_label: str, target_label: str
) -> DataFrame:
    """Unpivot a summary into an actual row and a target row per group, with ``kind`` set to the matching label."""
    unpivoted = measure_series(
        summary,
        {"actual": actual_label, "target": target_label},
        [*group_keys, *MEASURES[2:]],
    )
    return unpivoted.select(*group_keys, "kind", "hours", *MEASURES[2:])


def _format_measures(df: DataFrame, *hours_columns: str) -> DataFrame:
    """Format measures for display: hours without trailing zeros and the rate without scientific notation."""
    rate = col("achievement_rate").cast("decimal(38,1)")
    return df.withColumns(
        {
            **{name: format_hours(name) for name in hours_columns},
            "achievement_rate": rate,
        }
    )


@contextmanager
def _load_uploaded_activity(
    spark: SparkSession, uploads: str, period: Period, output: str
) -> Iterator[DataFrame]:
    """Yield the valid lines in ``period`` from each learner's latest study file, and quarantine unparseable input."""
    files = read_uploads(spark, uploads, STUDY_LAYOUT)
    parsed = parse_lines(latest_files(files, STUDY_LAYOUT), STUDY_LAYOUT)
    with cached(
        parsed.filter((col("status") != "ok") | is_in_period("date", period))
    ) as lines:
        Quarantine(spark, output).write(
            build_quarantine_rows(files, lines, STUDY_LAYOUT)
        )
        yield with_week(filter_valid_lines(lines))
