"""Fitting subject plans to a learner's overall monthly plan by iterative proportional fitting."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from studypace.frames import join_null_safe
from studypace.functions.dates import month_start
from studypace.functions.measures import total
from studypace.sources.workspace import IterationState, materialize

_OUTPUT_COLUMNS = ("learner_id", "month_start", "category", "original", "balanced")


def balance_subject_plan(
    subject_calendar: DataFrame,
    calendar: DataFrame,
    passes: int = 20,
    max_cells_in_task: int = 20_000,
) -> DataFrame:
    """Rescale monthly subject hours so that each month meets its budget and each subject keeps its share of the year.

    A cell is a learner, month and category with hours in both plans. Each pass scales the categories to their quotas
    and then the months to their budgets. Learners are independent, so one with up to ``max_cells_in_task`` cells is
    fitted in a single task. Free-text categories make the cell count unbounded, so above that limit the same passes
    run as distributed joins.
    """
    subject_hours = _monthly_hours(subject_calendar, ["category"], "original")
    budgets = _monthly_hours(calendar, [], "budget")
    cells = materialize(
        subject_hours.join(budgets, ["learner_id", "month_start"]), "plan-cells"
    )
    oversized = (
        cells.groupBy("learner_id").count().where(col("count") > max_cells_in_task)
    )
    if oversized.isEmpty():
        return _fit_in_partitions(cells, passes)
    return _fit_in_partitions(
        cells.join(oversized, "learner_id", "left_anti"), passes
    ).unionByName(
        _fit_with_joins(cells.join(oversized, "learner_id", "left_semi"), passes)
    )


def _monthly_hours(calendar: DataFrame, by: list[str], output_col: str) -> DataFrame:
    months = calendar.groupBy(
        "learner_id", month_start("date").alias("month_start"), *by
    )
    return months.agg(total("hours").cast("double").alias(output_col)).where(
        col(output_col) > 0
    )


def _fit_in_partitions(cells: DataFrame, passes: int) -> DataFrame:
    def fit_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        learner, month, category = (
            pdf.groupby(["learner_id", *by], dropna=False, sort=False)
            .ngroup()
            .to_numpy()
            for by in ([], ["month_start"], ["category"])
        )

        def sum_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(group_ids, values)[group_ids]

        balanced = pdf["original"].to_numpy()
        budget = pdf["budget"].to_numpy()
        is_first_in_month = ~pd.Series(month).duplicated().to_numpy()
        quota = (
            sum_by(category, balanced)
            / sum_by(learner, balanced)
            * sum_by(learner, budget * is_first_in_month)
        )
        for _ in range(passes):
            balanced = balanced * quota / sum_by(category, balanced)
            balanced = balanced * budget / sum_by(month, balanced)
        return pdf.assign(balanced=balanced)

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            pdf = pd.concat([buffer, batch], ignore_index=True)
            is_last_learner = pdf["learner_id"] == pdf["learner_id"].iloc[-1]
            buffer = pdf[is_last_learner]
            if not is_last_learner.all():
                yield fit_batch(pdf[~is_last_learner])
        if buffer is not None:
            yield fit_batch(buffer)

    schema = cells.withColumn("balanced", col("original")).schema
    sorted_cells = cells.repartition("learner_id").sortWithinPartitions("learner_id")
    return sorted_cells.mapInPandas(fit_partition, schema).select(*_OUTPUT_COLUMNS)


def _fit_with_joins(cells: DataFrame, passes: int) -> DataFrame:
    def with_group_sum(df: DataFrame, output_col: str, *by: str) -> DataFrame:
        join_keys = ["learner_id", *by]
        return join_null_safe(
            df,
            df.groupBy(*join_keys).agg(F.sum("balanced").alias(output_col)),
            join_keys,
        )

    def scale_to_target(df: DataFrame, by: str, target_col: str) -> DataFrame:
        scaled = col("balanced") * col(target_col) / col("current")
        return (
            with_group_sum(df, "current", by)
            .withColumn("balanced", scaled)
            .drop("current")
        )

    month_budgets = cells.select("learner_id", "month_start", "budget").distinct()
    year_budgets = month_budgets.groupBy("learner_id").agg(
        F.sum("budget").alias("year_budget")
    )
    initial_cells = cells.withColumn("balanced", col("original")).join(
        year_budgets, "learner_id"
    )
    quota = col("category_hours") / col("all_hours") * col("year_budget")
    fitted = with_group_sum(
        with_group_sum(initial_cells, "category_hours", "category"), "all_hours"
    )
    fitted = fitted.select(*_OUTPUT_COLUMNS, "budget", quota.alias("quota"))
    state = IterationState("plan-cells")
    for _ in range(passes):
        fitted = scale_to_target(
            scale_to_target(state.replace(fitted), "category", "quota"),
            "month_start",
            "budget",
        )
    return fitted.select(*_OUTPUT_COLUMNS)
