"""Test that task-local edge merging yields the same connected components regardless of partitioning."""

import random

import pytest

from studypace.llm.components import components_of
from tests.llm.corpora import connected_component_ids
from tests.support import create_df, rows_of


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_components_are_independent_of_partition_size(spark, links_per_task):
    rng = random.Random(0)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)] + [
        (999, n) for n in range(900, 999)
    ]
    roots_df = components_of(
        create_df(spark, "node long, other long", edges), links_per_task
    )
    expected = enumerate(connected_component_ids(list(range(1000)), edges))
    assert rows_of(roots_df) == [
        (node, root) for node, root in expected if node != root
    ]
