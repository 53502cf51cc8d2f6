"""Connected components for link graphs that consist mostly of small, dense clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.llm.batches import store
from tablewright.operators.components import connected_components

LINKS_AT_ONCE = 500_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``item`` with the smallest id in its connected component as ``cluster``.

    Each task first contracts its own edges into star graphs. The iterative ``connected_components`` runs
    only if those stars still share nodes, and then on a much smaller graph.
    """
    edges = (
        links.toDF("one", "other")
        .selectExpr("bigint(one)", "bigint(other)")
        .filter("one != other")
    )
    stored_edges = store(edges.hint("rebalance"))
    stars = store(stored_edges.mapInArrow(_contract, "item bigint, cluster bigint"))
    node_roles = stars.selectExpr(
        "stack(2, item, 1, cluster, 0) AS (node, follows)"
    ).groupBy("node")
    shared_nodes = node_roles.agg(
        expr("sum(follows) > 0 AND count(*) > 1 AS touches")
    ).filter("touches")
    return (
        connected_components(stars).toDF("item", "cluster")
        if shared_nodes.count()
        else stars
    )


def union_edges(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to ``parents`` in place, leaving every node pointing at the smallest node in its tree."""
    while len(left):
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents[:] = grandparents


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(
            np.stack([column.to_numpy() for column in batch.columns], axis=1)
        )
        if sum(map(len, edge_buffer)) >= LINKS_AT_ONCE:
            yield _contract_to_stars(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _contract_to_stars(np.concatenate(edge_buffer))


def _contract_to_stars(links: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(links.ravel(), return_inverse=True)
    parents = np.arange(len(nodes))
    union_edges(parents, node_indices[0::2], node_indices[1::2])
    is_leaf = nodes[parents] != nodes
    return pa.record_batch({"item": nodes[is_leaf], "cluster": nodes[parents][is_leaf]})
