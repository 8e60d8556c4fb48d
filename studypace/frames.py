"""Small DataFrame helpers shared by every layer."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

# Number of 64-bit words in the key bitmap. A hash table of this many words takes about 25 MB.
SIEVE_WORDS = 1 << 19


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, so a parsed date with a null check
    and two bounds checks is parsed four times. Wrapping the expression in a generator prevents the inlining.
    """
    return rows.withColumn(name, explode(array(expr)))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by ``keys`` into the full shuffle partition count, ahead of a step that multiplies the rows.

    Adaptive query execution (AQE) coalesces partitions by input size. It would put a year's schedules in one task just
    before each row explodes into hundreds of days, but it does not override an explicit partition count.
    """
    if not keys:
        return rows
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def repartition_by_index(
    rows: DataFrame, index_col: str, num_indices: int
) -> DataFrame:
    """Repartition by an integer column in ``[0, num_indices)``. Unlike hash partitioning, this loads tasks evenly."""
    return rows.repartitionById(
        max(1, min(num_indices, get_shuffle_partitions(rows))), index_col
    )


def broadcast_if_small(materialized_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most ``max_rows`` rows; leave larger ones as is."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as needed for a null category. The left key columns are kept.

    Also useful for skewed keys. AQE does not split a skewed join that shares its partitioning with an upstream or
    downstream aggregation. A plain join on the grouping columns shares that partitioning; this join never does.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    join_conditions.append(lit(True) if condition is None else condition)
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def split_by_key_bitmap(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``lookup_df`` and definite non-matches, without shuffling ``rows``.

    The lookup keys are hashed into a bounded-size bitmap, which is broadcast. As with a Bloom filter, false positives
    increase with the number of keys, so an exact match must follow. Keys are compared null-safely.
    """
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Hours stay decimal until this final step so that sums are exact."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns({name: col(name).cast("double") for name in decimal_cols})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for several writes and unpersist on exit. Lineage is kept, so executor loss is recoverable."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
