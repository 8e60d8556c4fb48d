"""Skew-tolerant joins, aggregates, running totals and row numbers for groups that may be too large for one task."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from studypace.frames import ColumnOrName, join_null_safe, get_shuffle_partitions
from studypace.sources.workspace import checkpoint_rows, materialize

MAX_ROWS_IN_WINDOW = 100_000


class SkewedKeys:
    """Detect ``key`` values with more than one task's share of a materialized table's rows, and salt joins on them.

    There are fewer skewed keys than shuffle partitions regardless of table size, so they are safe to broadcast.
    """

    # Minimum rows per task. One task handles this many easily, even if they make up the whole table.
    MIN_SHARE = 10_000

    def __init__(self, materialized_df: DataFrame, key: str):
        self._key = key
        total_rows = materialized_df.count()
        rows_per_task = max(
            self.MIN_SHARE, total_rows // get_shuffle_partitions(materialized_df) + 1
        )
        skewed_keys = (
            materialized_df.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(ceil(count("*") / rows_per_task).alias("_salts"))
        )
        skewed_keys = skewed_keys.filter(col("_salts") > 1)
        self._salts = (
            None
            if total_rows <= rows_per_task or skewed_keys.isEmpty()
            else materialize(skewed_keys, "crowded-keys")
        )

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        salt_by: Sequence[str],
        and_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner join on the key and the ``and_on`` columns, where ``skewed_df`` derives from the profiled table.

        A skewed key gets one salt value per task's worth of rows. Its rows in ``skewed_df`` are salted by hashing
        ``salt_by``, columns that vary within the key, and its rows in ``other_df`` are replicated for every salt.
        Rows of other keys are not replicated.
        """
        join_keys = [self._key, *and_on]
        if self._salts is None:
            return skewed_df.join(other_df, join_keys)
        skewed_df, other_df = (
            df.join(broadcast(self._salts), self._key, "left")
            for df in (skewed_df, other_df)
        )
        num_salts = coalesce("_salts", lit(1))
        skewed_df = skewed_df.withColumn(
            "_salt", pmod(xxhash64(*salt_by), num_salts)
        ).drop("_salts")
        other_df = other_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        ).drop("_salts")
        return skewed_df.join(other_df, [*join_keys, "_salt"]).drop("_salt")


def with_group_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    group_col: str,
    salt_by: str,
) -> DataFrame:
    """Add ``agg_func`` (``min``, ``max`` or ``sum``) of ``value`` to each row, grouped by the non-null ``group_col``.

    Rows are salted by ``salt_by``, a column that varies within a group. The aggregate is computed per salt, combined
    across salts and joined back on group and salt. This spreads a large group over all tasks without replicating rows.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(4 * get_shuffle_partitions(df)))
    )
    partial_aggs = salted.groupBy(group_col, "_salt").agg(agg_func(value).alias(name))
    final_aggs = partial_aggs.withColumn(
        name, agg_func(col(name)).over(Window.partitionBy(group_col))
    )
    return salted.join(final_aggs, [group_col, "_salt"]).select(*df.columns, name)


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    max_rows_in_window: int = MAX_ROWS_IN_WINDOW,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row. ``order`` must have no ties.

    A window sorts each group in a single task, so it is used for groups of up to ``max_rows_in_window`` rows and larger
    groups are range-partitioned. Group sizes are counted first; pass ``sized_by`` if it is cheaper to scan than ``df``.
    """
    group_sizes = (df if sized_by is None else sized_by).groupBy(*group_cols).count()
    skewed_keys = group_sizes.filter(col("count") > max_rows_in_window).drop("count")
    if skewed_keys.isEmpty():
        return df.withColumn(name, _cumulative_sum(value, group_cols, order))
    non_skewed, skewed = (
        join_null_safe(df, skewed_keys, group_cols, how)
        for how in ("left_anti", "left_semi")
    )
    windowed = non_skewed.withColumn(name, _cumulative_sum(value, group_cols, order))
    return windowed.unionByName(
        with_partitioned_running_total(skewed, name, value, group_cols, order)
    )


def with_row_number(
    df: DataFrame, name: str, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, regardless of group size."""
    return with_running_total(
        materialize(df, "unnumbered"), name, lit(1), group_cols, order
    )


def number_sorted_rows(sorted_df: DataFrame, name: str) -> DataFrame:
    """Add global 1-based row numbers to a sorted DataFrame, preserving its order without another shuffle.

    Row positions within a partition are offset by the sizes of the preceding partitions, which collects one row per
    partition to the driver. A sort samples its partition boundaries, so the input is checkpointed to keep them stable.
    """
    indexed = checkpoint_rows(sorted_df).withColumns(
        {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    partition_stats = sorted(
        indexed.groupBy("_slice").agg(count("*"), F.max("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    cumulative_rows = 0
    for partition_id, row_count, max_row_id in partition_stats:
        cumulative_rows += row_count
        offsets[partition_id] = cumulative_rows - max_row_id
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    return indexed.withColumn(name, col("_place") + offset).drop("_slice", "_place")


def with_partitioned_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Compute running totals within each range partition, then add each group's total from the preceding partitions."""
    partitioned = df.repartitionByRange(*group_cols, *order).withColumn(
        "_slice", spark_partition_id()
    )
    materialized_df = materialize(partitioned, "slices")
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    offsets = (
        materialized_df.groupBy("_slice", *group_cols)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            "_slice",
            *group_cols,
            F.sum("_subtotal").over(preceding_window).alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )
    local_totals = materialized_df.withColumn(
        name, _cumulative_sum(value, ["_slice", *group_cols], order)
    )
    return (
        join_null_safe(
            local_totals, broadcast(offsets), ["_slice", *group_cols], "left"
        )
        .withColumn(name, col(name) + coalesce("_carry", lit(0)))
        .drop("_slice", "_carry")
    )


def _cumulative_sum(
    value: Column, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> Column:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return coalesce(F.sum(value).over(running_window), lit(0))
