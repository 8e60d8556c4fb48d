"""User-facing string constants for learners' files and reports."""

# The five core subjects in display order, mapped to their base column names in wide tables.
SUBJECT_COLUMNS = {
    "国語": "japanese",
    "数学": "maths",
    "英語": "english",
    "理科": "science",
    "社会": "social",
}
SUBJECTS = tuple(SUBJECT_COLUMNS)

# Days of the week, Monday first: English names and the Japanese abbreviations that follow dates in study logs.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKDAY_ABBREVIATIONS = ("月", "火", "水", "木", "金", "土", "日")

# Header lines for the two CSV upload formats.
STUDY_HEADER = "日付,科目,実績時間,目標時間"
SCHEDULE_HEADER = "apply_start_dt,weekday_time,holiday_time"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Values that appear in report rows: "weekend", "total", "actual", "target" and "hours".
WEEKEND = "週末"
TOTAL = "合計"
ACTUAL = "実績"
TARGET = "目標"
HOURS_UNIT = "時間"

# Column labels for the weekly and full-period summaries.
WEEKLY_LABELS = {
    "period": "期間",
    "week": "週",
    "kind": "種別",
    "hours": "時間",
    "category": "科目",
    "actual": "週間実績計",
    "target": "週間目標計",
    "achievement_rate": "達成率(%)",
    "over_target": "目標超過",
}
PERIOD_LABELS = {**WEEKLY_LABELS, "actual": "実績計", "target": "目標計"}

# Chart titles, appended to the date range in captions.
WEEKLY_STACKED_TITLE = "週別の実績時間と目標時間"
WEEKLY_TOTAL_TITLE = "週ごとの総計実績時間と目標時間"
PERIOD_TOTAL_TITLE = "の実績時間と目標時間"
