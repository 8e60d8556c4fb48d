"""Check that each named query with reference SQL returns exactly the same result as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from studypace.plans.catalog import named_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
STREAMING_QUERIES = [name for name in QUERIES_WITH_SQL if name.startswith("stream_")]
DATA_DIR_FIXTURES = ["small_dir", "awkward_dir"]


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(QUERIES[name])
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected batch query comparisons concurrently, since a single query on small tables leaves cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_matches_its_sql
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["tables"]))
        for params in selected_params
    ]
    executor = ThreadPoolExecutor(4)
    yield {case: executor.submit(compare, spark, *case) for case in cases}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in STREAMING_QUERIES]
)
def test_matches_its_sql(comparisons, request, name, tables):
    comparisons[name, request.getfixturevalue(tables)].result()


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streaming_query_matches_reference_sql(spark, request, name, tables):
    compare(spark, name, request.getfixturevalue(tables))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_approximate_query_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_docs_list_all_queries():
    query_docs = (
        Path(__file__).resolve().parents[1] / "docs" / "queries.md"
    ).read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)` ", query_docs, re.MULTILINE) == list(QUERIES)
