"""Test that operators that split a group across tasks match the single-task result."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from studypace.operators.balancing import balance_subject_plan
from studypace.operators.components import connected_components
from studypace.operators.large_groups import (
    SkewedKeys,
    number_sorted_rows,
    with_group_aggregate,
    with_row_number,
    with_running_total,
)
from studypace.plans import calendars
from studypace.sources.workspace import materialize
from tests.support import assert_same_rows, create_df, sort_rows, rows_of, settings


@pytest.fixture
def small_tasks(spark):
    """Keep small inputs in multiple partitions and Arrow batches to simulate large inputs."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "max_rows_in_window",
    [0, 500, 2000],
    ids=["all sliced", "one sliced", "none sliced"],
)
def test_running_total_continues_across_partitions(
    spark, small_tasks, max_rows_in_window
):
    choice = random.Random(0).choice
    rows = [
        (choice([None] * 6 + ["a", "b", "c"]), step, choice([None, -2, 1, 5]))
        for step in range(2000)
    ]
    df = create_df(spark, "name string, step int, value int", rows)
    expected = []
    for _, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        group = list(group)
        expected += [
            (*row, total)
            for row, total in zip(group, accumulate(row[2] or 0 for row in group))
        ]
    running_totals = with_running_total(
        df, "so_far", col("value"), ["name"], ["step"], max_rows_in_window
    )
    assert rows_of(running_totals) == expected
    numbered = with_row_number(df, "number", [], [desc("step")])
    assert rows_of(numbered, "step", "number") == [
        (step, 2000 - step) for step in range(2000)
    ]


def test_row_numbers_are_consecutive_for_group_exceeding_window_limit(
    spark, small_tasks
):
    df = spark.range(150_000).withColumn("account", lit(1))
    numbered = with_row_number(df, "number", ["account"], [desc("id")])
    assert numbered.where(col("number") == 150_000 - col("id")).count() == 150_000
    assert largest_task_share(numbered) < 0.6


def test_number_sorted_rows_preserves_order_across_partitions(spark, small_tasks):
    numbered = number_sorted_rows(
        spark.range(1000).repartition(3).orderBy(desc("id")), "number"
    )
    assert numbered.collect() == [
        (1000 - row_number, row_number) for row_number in range(1, 1001)
    ]
    assert largest_task_share(numbered) < 0.5


def test_group_aggregate_salts_skewed_group_across_partitions(spark, small_tasks):
    df = spark.range(1000).withColumn("name", least("id", lit(50)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with_group_size = with_group_aggregate(
            df, "size", F.sum, lit(1), "name", salt_by="id"
        )
        assert rows_of(with_group_size, "id", "size") == [
            (i, 1 if i < 50 else 950) for i in range(1000)
        ]
        assert largest_task_share(with_group_size) < 0.5


def test_connected_components_on_long_chains_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(100)),
        *pairwise(shuffled),
        *((5999, leaf) for leaf in range(5000, 5999)),
        (-1, -1),
    ]
    roots = connected_components(
        create_df(spark, "one bigint, other bigint", edges), "one", "other"
    )
    components = range(100), range(1000, 1200), range(5000, 6000)
    assert rows_of(roots) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def test_join_based_balancing_matches_single_task_balancing(
    spark, awkward_dir, small_tasks
):
    queries = calendars.subject_plan_calendar, calendars.plan_calendar
    plans = [materialize(query(spark, awkward_dir), "plan") for query in queries]
    expected = balance_subject_plan(*plans, passes=3)
    sizes = [
        size for (size,) in rows_of(expected.groupBy("learner_id").count(), "count")
    ]
    assert sizes[0] < sizes[-1]
    assert_same_rows(
        balance_subject_plan(*plans, passes=3, max_cells_in_task=sizes[0]).collect(),
        expected.collect(),
    )


def test_skewed_key_is_split_across_tasks_without_adaptive_execution(
    spark, monkeypatch
):
    monkeypatch.setattr(SkewedKeys, "MIN_SHARE", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts = session.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 500, 1)) AS key", "id % 3 AS kind"
    )
    lookup = session.range(800).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id % 2 AS kind", "id AS value"
    )
    skewed = SkewedKeys(facts, "key")

    joined = skewed.join(facts, lookup.drop("kind"), ["id"])
    assert rows_of(joined) == rows_of(facts.join(lookup.drop("kind"), "key"))
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5
    assert rows_of(skewed.join(facts, lookup, ["id"], and_on=["kind"])) == rows_of(
        facts.join(lookup, ["key", "kind"])
    )
    assert (
        SkewedKeys(facts.limit(0), "key").join(facts.limit(0), lookup, ["id"]).isEmpty()
    )
