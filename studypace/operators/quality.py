"""Data quality checks for log issues that would break or distort a report."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    count,
    count_if,
    datediff,
    lit,
    min_by,
    pandas_udf,
    struct,
    to_date,
    translate,
    when,
)

from studypace.frames import join_null_safe
from studypace.functions.dates import month_start
from studypace.functions.measures import is_invalid_daily_hours, total
from studypace.operators.activity import with_log_date
from studypace.vocabulary import SUBJECTS


def log_quality_report(
    log: DataFrame, learners: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Count entries, duplicate deliveries and entries failing each quality check, per month received."""
    delay_days = datediff(to_date("received_at"), "date")
    defect_checks = {
        "bad_dates": col("date").isNull(),
        "future_dates": delay_days < 0,
        "late_entries": delay_days > late_after_days,
        "other_categories": col("category").isNull() | ~col("category").isin(*SUBJECTS),
        "blank_hours": col("actual").isNull() | col("target").isNull(),
        "odd_hours": is_invalid_daily_hours("actual")
        | is_invalid_daily_hours("target"),
    }
    entries = (
        with_log_date(log)
        .withColumns({"month_start": month_start("received_at"), **defect_checks})
        .groupBy("entry_id", "learner_id", "month_start", *defect_checks)
        .count()
    )
    account_counts = entries.groupBy("month_start", "learner_id").agg(
        count("*").alias("entries"),
        F.sum(col("count") - 1).alias("repeats"),
        *(count_if(name).alias(name) for name in defect_checks),
    )
    return (
        account_counts.join(
            learners.select("learner_id", lit(True).alias("is_known")),
            "learner_id",
            "left",
        )
        .groupBy("month_start")
        .agg(
            *(
                total(name).alias(name)
                for name in ("entries", "repeats", *defect_checks)
            ),
            total(when(col("is_known").isNull(), col("entries"))).alias(
                "unknown_learners"
            ),
        )
    )


def heavy_accounts(log: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the accounts that sent at least ``min_percent`` of a month's rows.

    Partial aggregation before the shuffle makes counting per account and month as cheap as a heavy-hitters sketch, so
    ``estimated_rows`` is in fact exact.
    """
    account_counts = log.groupBy(
        month_start("received_at").alias("month_start"), "learner_id"
    ).count()
    # Small enough to broadcast: one row per calendar month.
    monthly_counts = broadcast(
        account_counts.groupBy("month_start").agg(F.sum("count").alias("month_rows"))
    )
    return (
        account_counts.join(monthly_counts, "month_start")
        .where(col("count") * 100 >= col("month_rows") * min_percent)
        .select(
            "month_start",
            "learner_id",
            "month_rows",
            col("count").alias("estimated_rows"),
        )
    )


def category_spellings(log: DataFrame) -> DataFrame:
    """Map each category to its most frequent spelling, matching variants in character width, padding or case."""
    spellings = (
        log.where(col("category").isNotNull())
        .groupBy("category", "learner_id")
        .count()
        .groupBy("category")
        .agg(F.sum("count").alias("log_rows"), count("*").alias("learners_using"))
        .withColumn("folded", _normalize_category(col("category")))
    )
    canonical_spellings = spellings.groupBy("folded").agg(
        min_by("category", struct(-col("log_rows"), "category")).alias("proposed"),
        count("*").cast("int").alias("spellings"),
    )
    return join_null_safe(spellings, canonical_spellings, ["folded"])


def _normalize_category(category: Column) -> Column:
    """Apply Unicode NFKC normalization, trim whitespace and lowercase A-Z.

    Spark has no built-in NFKC function, so each distinct category goes through a pandas UDF.
    """

    @pandas_udf("string")
    def normalize_nfkc(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: unicodedata.normalize("NFKC", text), na_action="ignore"
        )

    return translate(
        btrim(normalize_nfkc(category), lit(" \t\r\n")),
        ascii_uppercase,
        ascii_lowercase,
    )
