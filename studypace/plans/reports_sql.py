"""DuckDB SQL for the summary and chart queries."""

from studypace.plans.inputs_sql import (
    ACTIVITY,
    HOURS,
    MEASURES,
    HOURS_WITH_RATE,
    REQUESTS,
    YEAR_ACTIVITY,
    YEAR_END,
    YEAR_START,
    caption,
    explode_dates,
    period_bars,
    rate,
    format_signed_hours,
    summed,
    summarise_all_grains,
)

_FIRST_WEEK = f"(FROM {YEAR_ACTIVITY} WHERE date <= DATE '2024-04-07')"
_YEAR_SUMS = summed(YEAR_ACTIVITY, "learner_id, category")
_SUBJECT_COLUMNS = {
    "japanese": "国語",
    "maths": "数学",
    "english": "英語",
    "science": "理科",
    "social": "社会",
}


def _pivot_by_subject(value_column: str, alias_template: str) -> str:
    return ", ".join(
        f"max({value_column}) FILTER (category = '{subject}') AS {alias_template.format(subject_key)}"
        for subject_key, subject in _SUBJECT_COLUMNS.items()
    )


PREPARE_ACTIVITY = (
    f"SELECT entry_id, learner_id, date, week, category, {HOURS} FROM {YEAR_ACTIVITY}"
)

FILTER_DATE_RANGE = (
    f"SELECT entry_id, learner_id, date, week, category, {HOURS} FROM {_FIRST_WEEK}"
)

DISTINCT_CATEGORIES = f"SELECT DISTINCT learner_id, category FROM {YEAR_ACTIVITY}"

PERIOD_TOTAL = f"SELECT category, {MEASURES} FROM {summed(_FIRST_WEEK, 'category')}"

WEEKLY_DETAIL = f"""
    SELECT learner_id, week, category, {MEASURES} FROM {summed(YEAR_ACTIVITY, "learner_id, week, category")}"""

WEEKLY_TOTAL = f"SELECT learner_id, week, {MEASURES}, '合計' AS category FROM {summed(YEAR_ACTIVITY, 'learner_id, week')}"

ALL_SUMMARIES = summarise_all_grains(ACTIVITY)

SUM_ACTUAL_TARGET = (
    f"SELECT learner_id, date, {HOURS} FROM {summed(ACTIVITY, 'learner_id, date')}"
)

ACHIEVEMENT_RATE = f"SELECT learner_id, category, {HOURS_WITH_RATE} FROM {_YEAR_SUMS}"

OVER_TARGET = f"SELECT learner_id, category, {HOURS}, (actual - target)::DOUBLE AS over_target FROM {_YEAR_SUMS}"

SIGNED_LABEL = f"SELECT learner_id, category, {HOURS}, {format_signed_hours('actual - target')} AS label FROM {_YEAR_SUMS}"

TAG_TOTAL = f"SELECT learner_id, {MEASURES}, '合計' AS category FROM {summed(YEAR_ACTIVITY, 'learner_id')}"

RELABEL_COLUMNS = f"""
    SELECT * FROM (SELECT learner_id, category, {MEASURES} FROM {_YEAR_SUMS})
        AS labelled(learner_id, "科目", "実績計", "目標計", "達成率(%)", "目標超過")"""

SORT_BY_GROUP_KEYS = f"{WEEKLY_DETAIL} ORDER BY learner_id, week, category NULLS FIRST"

LABELLED_SUMMARY_EXPORT = f"""
    SELECT learner_id, week, category, row_number() OVER (ORDER BY learner_id, week, category NULLS FIRST) AS row_no,
           actual, target, achievement_rate, over_target
    FROM ({WEEKLY_DETAIL})"""

PIVOT_WEEKLY = f"""
    SELECT learner_id, week, {_pivot_by_subject("actual", "actual_{}")}, {_pivot_by_subject("target", "target_{}")},
           {_pivot_by_subject("achievement_rate", "rate_{}")}
    FROM ({WEEKLY_DETAIL}) GROUP BY ALL"""

WEEKLY_STACKED_SERIES = f"""
    SELECT learner_id, week || ' ' || kind AS period, category, week, kind, hours, achievement_rate
    FROM (SELECT *, unnest(['実績', '目標']) AS kind, unnest([actual, target]) AS hours FROM ({WEEKLY_DETAIL}))"""

INTERLEAVE_ACTUAL_TARGET = f"""
    SELECT learner_id, period, week,
           row_number() OVER (PARTITION BY learner_id ORDER BY week, kind = '目標')::INT AS row_no,
           {_pivot_by_subject("hours", "{}")}, {_pivot_by_subject("achievement_rate", "{}_rate")}
    FROM ({WEEKLY_STACKED_SERIES}) GROUP BY learner_id, period, week, kind"""

PERIOD_LABEL = (
    f"SELECT DISTINCT learner_id, week, kind, period FROM ({WEEKLY_STACKED_SERIES})"
)

WEEKLY_TOTAL_SERIES = f"""
    SELECT learner_id, week, unnest(['週間実績計', '週間目標計']) AS kind, unnest([actual, target]) AS hours, achievement_rate,
           '24/04/01(Mon) ~ 25/03/31(Mon) 週ごとの総計実績時間と目標時間' AS caption
    FROM ({WEEKLY_TOTAL})"""

PERIOD_TOTAL_SERIES = period_bars(ACTIVITY, YEAR_START, YEAR_END)

MEASURE_SERIES = f"""
    SELECT grade, category, unnest(['実績計', '目標計', '目標超過']) AS kind,
           unnest([actual, target, actual - target])::DOUBLE AS hours, {rate()} AS achievement_rate
    FROM {summed(f"{YEAR_ACTIVITY} LEFT JOIN learners USING (learner_id)", "grade, category")}"""

_REQUESTED_ACTIVITY = f"(FROM {REQUESTS} JOIN {ACTIVITY} USING (learner_id) WHERE date BETWEEN first_day AND last_day)"

REQUESTED_PERIOD_REPORTS = f"""
    SELECT request_id, category, learner_id, {MEASURES}
    FROM {summed(_REQUESTED_ACTIVITY, "request_id, category, learner_id")}"""

_REQUESTED_DAYS = f"""
    (SELECT *, {explode_dates("first_day", "least(last_day, requested_at::DATE)")} FROM {REQUESTS})
    LEFT JOIN {ACTIVITY} USING (learner_id, date)"""

REQUESTED_DAILY_SERIES = f"""
    SELECT request_id, date, {HOURS},
           (sum(actual - target) OVER (PARTITION BY request_id ORDER BY date))::DOUBLE AS balance,
           {caption("first_day", "last_day")} AS caption
    FROM {summed(_REQUESTED_DAYS, "request_id, first_day, last_day, date")}"""
