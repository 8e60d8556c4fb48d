"""Pushdown filters on a batch's keys that let Parquet scans skip pages using min/max statistics."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit
from pyspark.sql.types import IntegralType

MAX_IN_FILTER_KEYS = 4096

_PROBE_ROWS = 4 * MAX_IN_FILTER_KEYS
_KEYS_PER_IN_LIST = 64
_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_KEY_RANGES = 100
_NUM_KEY_BUCKETS = 4096


def enable_in_filter_pushdown(spark: SparkSession) -> None:
    """Make scans push down each key from :func:`build_key_filter`, not just the min/max range of each IN list.

    The setting is read at execution time, so it must stay set on the session. It never affects query results.
    """
    if 0 < int(spark.conf.get(_IN_FILTER_THRESHOLD_CONF)) < _KEYS_PER_IN_LIST:
        spark.conf.set(_IN_FILTER_THRESHOLD_CONF, str(_KEYS_PER_IN_LIST))


def build_key_filter(batch: DataFrame, column: str) -> Column:
    """Build a filter that matches all of the batch's values in ``column``, possibly with false positives.

    Up to ``MAX_IN_FILTER_KEYS`` integer keys use IN lists, so each costs one page read regardless of key distribution
    or table size. Larger key sets use range predicates, and non-integer keys use a single min/max range.
    """
    key = col(column)
    if not isinstance(batch.schema[column].dataType, IntegralType):
        bounds = batch.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
        return key.isNull() | key.between(
            *(lit(bound).cast(batch.schema[column].dataType) for bound in bounds)
        )
    keys = _probe_distinct_keys(batch.select(key).dropna())
    if len(keys) <= MAX_IN_FILTER_KEYS:
        return key.isNull() | expr(_binary_search_sql(f"`{column}`", keys))
    return reduce(
        or_,
        (key.between(*bounds) for bounds in _find_key_ranges(batch, key)),
        key.isNull(),
    )


def _probe_distinct_keys(keys_df: DataFrame) -> list[int]:
    """Collect sorted distinct keys. The result may be incomplete if it has more than ``MAX_IN_FILTER_KEYS``.

    The first rows of a large batch usually exceed that limit, which avoids shuffling all of its keys.
    """
    rows = keys_df.take(_PROBE_ROWS)
    if len(rows) == _PROBE_ROWS and len(set(rows)) <= MAX_IN_FILTER_KEYS:
        rows = keys_df.distinct().take(MAX_IN_FILTER_KEYS + 1)
    return sorted({value for (value,) in rows})


def _binary_search_sql(column: str, keys: list[int]) -> str:
    """Build a SQL predicate that binary-searches sorted keys, so each row is checked against one short IN list."""
    if len(keys) <= _KEYS_PER_IN_LIST:
        return (
            f"{column} IN ({', '.join(f'{key}L' for key in keys)})" if keys else "false"
        )
    middle = len(keys) // 2
    lower = _binary_search_sql(column, keys[:middle])
    upper = _binary_search_sql(column, keys[middle:])
    return f"({column} < {keys[middle]}L AND {lower} OR {column} >= {keys[middle]}L AND {upper})"


def _find_key_ranges(batch: DataFrame, key: Column) -> list[tuple[int, int]]:
    """Split an integer key's range at its widest gaps, so an outlier key costs only one extra page read.

    Gaps are measured between ``_NUM_KEY_BUCKETS`` equal-width buckets, which bounds the data collected to the driver
    regardless of batch size.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    bucket_width = (max_key - min_key) // _NUM_KEY_BUCKETS + 1
    buckets = batch.filter(key.isNotNull()).groupBy(
        call_function("div", key, lit(bucket_width))
    )
    bounds = sorted(
        (lower, upper)
        for _, lower, upper in buckets.agg(F.min(key), F.max(key)).collect()
    )
    gaps = {i: bounds[i][0] - bounds[i - 1][1] for i in range(1, len(bounds))}
    widest_gap_indices = sorted(
        (i for i, gap in gaps.items() if gap > 4 * bucket_width),
        key=gaps.get,
        reverse=True,
    )
    split_points = [0, *sorted(widest_gap_indices[: _MAX_KEY_RANGES - 1]), len(bounds)]
    return [
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]
