"""Blank study logs for learners to fill in, with the targets taken from their subject schedules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    posexplode,
    replace,
    sort_array,
    split,
    when,
)

from studypace.frames import spread
from studypace.functions.labels import format_log_date, format_hours
from studypace.operators.schedules import (
    HOURS_COLUMNS,
    forward_fill,
    planned_days,
    interval_end_date,
)
from studypace.periods import Period
from studypace.vocabulary import BYTE_ORDER_MARK, STUDY_HEADER, SUBJECTS

_DATE_PLACEHOLDER = "@"


def log_sheets(
    subject_intervals: DataFrame, days: DataFrame, year: Period
) -> DataFrame:
    """Build one ``csv_text`` per learner in the upload format, with a line per day of ``year`` and core subject."""
    daily_templates = planned_days(
        _day_templates(subject_intervals, year),
        days.withColumn("date_text", format_log_date("date")),
    )
    # Each day's lines begin with its zero-padded date, so a lexicographic sort is also chronological.
    sorted_lines = sort_array(
        collect_list(replace("hours", lit(_DATE_PLACEHOLDER), "date_text"))
    )
    csv_text = concat_ws("\n", lit(BYTE_ORDER_MARK + STUDY_HEADER), sorted_lines)
    return daily_templates.groupBy("learner_id").agg(csv_text.alias("csv_text"))


def sheet_lines(sheets: DataFrame) -> DataFrame:
    """Explode each sheet into numbered lines, skipping the header (line 1)."""
    lines = sheets.select(
        "learner_id", posexplode(split("csv_text", "\n")).alias("position", "line")
    )
    return lines.filter(col("position") > 0).select(
        "learner_id", (col("position") + 1).alias("line_no"), "line"
    )


def _day_templates(subject_intervals: DataFrame, year: Period) -> DataFrame:
    """Build daily CSV templates for each interval in which none of a learner's subject schedules changes.

    The hours columns hold one day's lines with a date placeholder. The text is built once per change, so each day only
    needs its date substituted.
    """
    line_exprs = {
        f"{name}_{index}": when(
            col("category") == subject,
            concat_ws("", lit(f"{_DATE_PLACEHOLDER},{subject},,"), format_hours(name)),
        )
        for name in HOURS_COLUMNS
        for index, subject in enumerate(SUBJECTS)
    }
    changes = (
        spread(subject_intervals.filter(col("category").isin(*SUBJECTS)), "learner_id")
        .groupBy("learner_id", "valid_from")
        .agg(*(F.max(expr).alias(name) for name, expr in line_exprs.items()))
    )
    effective_lines = forward_fill(
        changes, list(line_exprs), ["learner_id"], "valid_from"
    )
    templates = (
        concat_ws("\n", *(f"{name}_{index}" for index in range(len(SUBJECTS)))).alias(
            name
        )
        for name in HOURS_COLUMNS
    )
    return effective_lines.select(
        "learner_id", "valid_from", interval_end_date(["learner_id"], year), *templates
    )
