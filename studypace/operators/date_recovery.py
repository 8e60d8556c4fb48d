"""Date inference for entries excluded from reports because of an unparseable date or a mistyped year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    date_sub,
    datediff,
    greatest,
    lit,
    nullif,
    pmod,
    regexp_extract,
    to_date,
    translate,
    when,
)

from studypace.functions.dates import iso_weekday
from studypace.operators.activity import deduplicate_entries, with_log_date
from studypace.vocabulary import WEEKDAY_ABBREVIATIONS

# Full-width digits and punctuation, and their ASCII equivalents.
_FULL_WIDTH = "０１２３４５６７８９／－．（）"
_PLAIN = "0123456789/-.()"
# Matches an optional year, a month and a day with various separators: 2024-7-9, 2024年7月9日, 7月9日.
_LENIENT_DATE_PATTERN = (
    r"\A *(?:([0-9]{4})[/.年-])?([0-9]{1,2})[/.月-]([0-9]{1,2})(?![0-9/.-])"
)
_MARK = rf"\(([{''.join(WEEKDAY_ABBREVIATIONS)}])\)"


def recover_log_dates(
    log: DataFrame, max_days_late: int = 334, max_days_early: int = 30
) -> DataFrame:
    """Infer a ``proposed_date`` for each entry whose date is missing or implausibly far from its arrival date.

    ``basis`` names the first strategy that succeeded: ``typed_date`` (lenient parsing), ``month_and_day`` (year
    inferred from arrival), ``weekday_mark`` (latest matching weekday on or before arrival) or ``arrival`` (the arrival
    date). ``mark_agrees`` indicates whether the proposal matches the entered weekday, if any. The log is not modified.
    """
    arrival_date = to_date("received_at")

    def null_if_implausible(day: Column) -> Column:
        return when(
            datediff(arrival_date, day).between(-max_days_early, max_days_late), day
        )

    def build_candidate_date(year: Column) -> Column:
        return null_if_implausible(
            concat(year, lit("-"), "month", lit("-"), "day").try_cast("date")
        )

    invalid_entries = with_log_date(log).filter(
        null_if_implausible(col("date")).isNull()
    )
    entries = _with_date_parts(
        deduplicate_entries(invalid_entries, "learner_id", "date_text", "received_at")
    )
    candidates = {
        "typed_date": build_candidate_date(col("year")),
        "month_and_day": greatest(
            *(
                build_candidate_date(F.year(arrival_date) + offset)
                for offset in (-1, 0, 1)
            )
        ),
        "weekday_mark": date_sub(
            arrival_date, pmod(iso_weekday(arrival_date) - col("weekday"), lit(7))
        ),
        "arrival": arrival_date,
    }
    proposed_date = coalesce(*candidates)
    return entries.withColumns(candidates).select(
        "entry_id",
        "learner_id",
        "date_text",
        proposed_date.alias("proposed_date"),
        coalesce(*(when(col(basis).isNotNull(), basis) for basis in candidates)).alias(
            "basis"
        ),
        (iso_weekday(proposed_date) == col("weekday")).alias("mark_agrees"),
    )


def _with_date_parts(entries: DataFrame) -> DataFrame:
    """Extract integer ``year``, ``month``, ``day`` and ``weekday`` from ``date_text``. Missing parts are null."""
    text = translate("date_text", _FULL_WIDTH, _PLAIN)
    parts = {
        name: nullif(regexp_extract(text, _LENIENT_DATE_PATTERN, group), lit("")).cast(
            "int"
        )
        for group, name in enumerate(("year", "month", "day"), start=1)
    }
    weekday = array_position(
        lit(list(WEEKDAY_ABBREVIATIONS)), regexp_extract(text, _MARK, 1)
    )
    return entries.withColumns(
        {**parts, "weekday": nullif(weekday, lit(0)).cast("int")}
    )
