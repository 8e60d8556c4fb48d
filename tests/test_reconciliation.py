"""Test date recovery, account merging and category normalization. The malformed inputs are synthetic."""

from datetime import date

from pyspark.sql.functions import lit, right

from studypace.functions.labels import format_log_date
from studypace.operators.date_recovery import recover_log_dates
from studypace.plans import inputs, reconciliation
from tests.awkward import write_tables
from tests.support import entry, rows_of, table, make_upload


def test_unparseable_dates_are_recovered_from_best_available_source(spark):
    expected_by_text = {
        "2024-12-30": (date(2024, 12, 30), "typed_date", None),
        "２０２４／１２／３０（月）": (date(2024, 12, 30), "typed_date", True),
        "2025/1/1 (火)": (date(2025, 1, 1), "typed_date", False),
        "1924/12/31 (火)": (date(2024, 12, 31), "month_and_day", True),
        "12月29日": (date(2024, 12, 29), "month_and_day", None),
        "2024/02/31 (土)": (date(2024, 12, 28), "weekday_mark", True),
        "24/12/30": (date(2025, 1, 2), "arrival", None),
        None: (date(2025, 1, 2), "arrival", None),
    }
    date_texts = [*expected_by_text, "2024/12/30 (月)"]
    entries = [
        entry(entry_id, date_text=text, at="2025-01-02 20:00")
        for entry_id, text in enumerate(date_texts)
    ]
    recovered = recover_log_dates(table(spark, "study_log", *entries, *entries))
    assert [(row[2], row[3:]) for row in rows_of(recovered)] == list(
        expected_by_text.items()
    )


def test_weekday_suffix_alone_recovers_most_masked_dates(spark, medium_dir):
    ground_truth = inputs.year_activity(spark, medium_dir)
    masked_activity = ground_truth.withColumn(
        "date_text", right(format_log_date("date"), lit(3))
    ).drop("date")
    comparison = recover_log_dates(masked_activity).join(
        ground_truth.select("entry_id", "date"), "entry_id"
    )
    assert (
        comparison.filter("proposed_date = date").count() > 0.9 * ground_truth.count()
    )


def test_consolidated_totals_merge_linked_accounts_and_category_variants(
    spark, tmp_path
):
    tables = {
        "study_files": [
            make_upload(1, "x" * 200, learner_id=7),
            make_upload(2, "x" * 200, learner_id=3),
        ],
        "study_log": [
            *[entry(1, 7, category="math", actual=2)] * 2,
            entry(2, 3, category="ＭＡＴＨ ", actual=None, target=3),
            entry(3, 3, category=None),
            entry(4, 9, category="Math", target=0),
            entry(5, 9, date_text="2023/04/01", category="math"),
        ],
    }
    totals = reconciliation.consolidated_totals(spark, write_tables(tmp_path, tables))
    assert rows_of(totals) == [
        (3, None, 1, 1, 100, 0),
        (3, "math", 2, 4, 50, -2),
        (9, "math", 1, 0, None, 1),
    ]
