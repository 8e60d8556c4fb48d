"""Nightly job that publishes every learner's year-to-date status."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from studypace.frames import union_all
from studypace.functions.measures import (
    achievement_rate,
    coalesce_zero,
    over_target,
    total,
)
from studypace.jobs.calendars import check_holidays
from studypace.operators.activity import (
    apply_edits,
    dated_activity,
    filter_date_range,
    undated_entries,
    unknown_edits,
)
from studypace.operators.holidays import holiday_dimension
from studypace.operators.schedules import START, learner_calendars, unreadable_changes
from studypace.operators.summaries import sum_actual_target
from studypace.periods import Period
from studypace.sources.storage import Table
from studypace.sources.tables import ARRIVAL_COLUMNS, load_table


def run_nightly_progress(
    spark: SparkSession,
    run_date: date,
    data_dir: str,
    output: str,
    rebuild: bool = False,
    strict_holidays: bool = False,
) -> DataFrame:
    """Publish fiscal year-to-date progress through the day before ``run_date`` to ``output/status``.

    Only data that arrived before the start of ``run_date`` is read, so reruns give the same result. Each stage is a
    table partitioned by run date. Stages already stored for the date are skipped unless ``rebuild`` is set; the status
    is always republished, and other dates are unaffected. Missing holidays trigger a warning or, with
    ``strict_holidays``, an error before anything is written.
    """
    previous_day = run_date - timedelta(days=1)
    year = Period.fiscal_year_around(previous_day)
    partition = run_date.isoformat()

    def load_before_cutoff(name: str) -> DataFrame:
        cutoff = lit(run_date).cast("timestamp_ntz")
        return load_table(spark, data_dir, name).filter(
            col(ARRIVAL_COLUMNS[name]) < cutoff
        )

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = Table(spark, f"{output}/{name}")
        return (
            table.write(build(), partition)
            if rebuild or partition not in table.parts()
            else table.read(partition)
        )

    log, edits, changes, holiday_responses = map(
        load_before_cutoff,
        ("study_log", "log_edits", "schedule_changes", "holiday_payloads"),
    )
    check_holidays(holiday_responses, year, strict_holidays)
    entries = run_stage("current_log", lambda: apply_edits(log, edits))
    run_stage("quarantine", lambda: _rejected_rows(entries, edits, changes))
    calendar = run_stage(
        "plan_calendar",
        lambda: learner_calendars(changes, holiday_dimension(holiday_responses), year),
    )
    status = progress_status(
        entries, calendar, Period(year.first, previous_day)
    ).withColumn("run_date", lit(run_date))
    return Table(spark, f"{output}/status").write(status, partition)


def progress_status(
    entries: DataFrame, calendar: DataFrame, period: Period
) -> DataFrame:
    """Compare actual hours with entered targets and planned hours for learners with entries or a plan in the period."""
    last_studied = F.max(when(col("actual") > 0, col("date"))).alias("last_studied")
    logged = sum_actual_target(
        dated_activity(entries, period), ["learner_id"], last_studied
    )
    planned = (
        filter_date_range(calendar, period)
        .groupBy("learner_id")
        .agg(total("hours").alias("planned"))
    )
    return (
        logged.join(planned, "learner_id", "full")
        .withColumns({name: coalesce_zero(name) for name in ("actual", "target")})
        .withColumns(
            {
                "achievement_rate": achievement_rate(),
                "over_plan": over_target("actual", "planned"),
            }
        )
        .select(
            "learner_id",
            "actual",
            "target",
            "achievement_rate",
            "planned",
            "over_plan",
            "last_studied",
        )
    )


def _rejected_rows(
    entries: DataFrame, edits: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the rejected rows with their kind, ID, learner, invalid text and rejection reason."""
    rejected_by_kind = {
        "entry": (undated_entries(entries), "entry_id", "date_text"),
        "edit": (unknown_edits(edits), "edit_id", "edit_kind"),
        "schedule_change": (unreadable_changes(changes), "change_id", START),
    }
    normalized = (
        rows.select(lit(kind), id_col, "learner_id", text_col, "reason").toDF(
            "kind", "id", "learner_id", "text", "reason"
        )
        for kind, (rows, id_col, text_col) in rejected_by_kind.items()
    )
    return union_all(*normalized).distinct()
