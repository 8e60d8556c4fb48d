"""Helpers for building small test inputs and comparing results."""

import importlib.util
import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studypace.sources.storage import Table
from studypace.sources.tables import SCHEMAS, table_path


def hours(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text)


def entry(
    entry_id,
    learner_id=1,
    date_text="2024/04/01",
    category="数学",
    actual=1,
    target=1,
    at="2024-04-01 20:00",
):
    return (
        entry_id,
        learner_id,
        date_text,
        category,
        hours(actual),
        hours(target),
        moment(at),
    )


def edit(edit_id, entry_id, kind="upsert", at="2024-04-02 20:00", **values):
    return edit_id, entry_id, kind, *entry(entry_id, at=at, **values)[1:]


def make_schedule_change(
    change_id, start, weekday_time, holiday_time, learner_id=1, at="2024-03-01 09:00"
):
    return (
        change_id,
        learner_id,
        start,
        hours(weekday_time),
        hours(holiday_time),
        moment(at),
    )


def make_upload(file_id, text, learner_id=1, at="2024-05-01 09:00"):
    return file_id, learner_id, moment(at), text


def make_response(fetch_id, year, body, status=200):
    return fetch_id, year, status, moment("2024-01-01 09:00"), body


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, *rows: tuple) -> DataFrame:
    return create_df(spark, SCHEMAS[name], rows)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(
        map(tuple, (frame.select(*columns) if columns else frame).collect())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values.

    The keys are unset on exit, so use this only for settings that the test session leaves at their defaults.
    """
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def measure_shuffle_bytes(frame: DataFrame) -> int:
    """Run a query and return the total shuffle bytes written."""

    def sum_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    frame.collect()
    return sum_bytes(frame._jdf.queryExecution().executedPlan())


def with_read_count(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that is incremented each time a row is read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read_count.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), read_count


def get_reference_sql(query) -> str | None:
    """Return a query's reference SQL from its sibling ``_sql`` module, or None if there is none."""
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert frame.columns == columns
    result = frame.toArrow()
    assert_same_rows(zip(*(column.to_pylist() for column in result.columns)), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
            for value in floats_last
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted


@contextmanager
def stopped_at_write(number: int) -> Iterator[None]:
    """Inject a failure just before the ``number``-th table write (1-based) and assert that the block raises it."""
    original_write = Table.write
    call_counter = itertools.count(1)

    def failing_write(*args, **kwargs):
        if next(call_counter) >= number:
            raise InterruptedError("stopped by the test")
        return original_write(*args, **kwargs)

    with mock.patch.object(Table, "write", failing_write), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
