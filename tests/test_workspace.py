"""Tests for intermediate DataFrames materialized in the shared checkpoint directory."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame

from studypace.sources.workspace import (
    IterationState,
    drafts,
    materialize,
    temporary_copies,
)
from tests.support import rows_of


def is_on_disk(df: DataFrame) -> bool:
    return any(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_bucketed_table_aggregates_without_shuffle_and_is_dropped_from_catalog(spark):
    with drafts(spark) as materialize_temp:
        counts_df = (
            materialize_temp(
                spark.range(6).selectExpr("id % 2 AS key"), "halves", bucketed_by="key"
            )
            .groupBy("key")
            .count()
        )
        assert rows_of(counts_df) == [(0, 3), (1, 3)]
        assert (
            "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
        )
    assert spark.catalog.listTables(pattern="studypace*") == []


def test_temporary_copies_deletes_only_data_materialized_in_scope(spark):
    before_df = materialize(spark.range(3), "earlier")
    state = IterationState("result")
    with temporary_copies(spark):
        temp_df = materialize(before_df.filter("id > 0"), "step")
        result_df = state.replace(temp_df.filter("id > 1"))
    after_df = materialize(result_df, "later")
    assert (
        not is_on_disk(temp_df)
        and is_on_disk(before_df)
        and rows_of(after_df) == [(2,)]
    )
