from __future__ import annotations

import random

import pytest

from tablewright.llm import graphs
from tablewright.session import scoped_settings
from tests.llm.support import make_df, reference_connected_components
from tests.support import collect_multiset


@pytest.mark.parametrize("links_at_once", [10**6, 7])
def test_connected_components_are_independent_of_edge_batch_size(
    spark, monkeypatch, links_at_once
):
    monkeypatch.setattr(graphs, "LINKS_AT_ONCE", links_at_once)
    rng = random.Random(1)
    edges = [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(130)]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = graphs.find_connected_components(
            make_df(spark, [*edges, (5, 5), (None, 1)], "a int, b int")
        )
    components = reference_connected_components(range(-100, 100), edges)
    assert collect_multiset(result_df) == {
        (node, root): 1 for node, root in components.items() if node != root
    }
