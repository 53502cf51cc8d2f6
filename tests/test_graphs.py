"""Compare hierarchy, connected-component and shortest-path results with brute force on random and worst-case graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tablewright.operators.components import connected_components
from tablewright.operators.hierarchy import find_roots
from tablewright.operators.paths import shortest_path_lengths
from tablewright.operators.rollup import descendant_totals
from tablewright.plans import lineage
from tablewright.sources.records import from_rows
from tests.support import collect_multiset


def random_parents(seed: int, size: int = 300) -> dict[int, int | None]:
    """Generate a random node-to-parent mapping.

    Most parents are nearby nodes, which produces long chains, cycles of varying length and missing parents.
    """
    rng = random.Random(seed)
    offsets = rng.choices(
        [1, 2, 0, -1, -9, -40, size, None], [70, 15, 1, 1, 2, 1, 1, 1], k=size
    )
    node_ids = rng.sample(range(10 * size), 3 * size)
    return {
        node_ids[node]: None if offset is None else node_ids[node + offset]
        for node, offset in enumerate(offsets)
    }


HIERARCHIES = {
    "random": random_parents(1),
    "other random": random_parents(2),
    "chain": {node: node + 1 if node < 256 else None for node in range(257)},
    "broken chain": {node: node + 1 for node in range(64)},
    "loops": {node: (node + 1) % 64 for node in range(64)}
    | {100 + node: 100 + (node + 1) % 37 for node in range(37)},
}
parametrize_hierarchies = pytest.mark.parametrize(
    "parents", HIERARCHIES.values(), ids=HIERARCHIES
)


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def hop_counts_from(edges: list[tuple], source: int) -> dict[int, int]:
    hops, frontier = {source: 0}, [source]
    for node in frontier:
        for target in {dst for src, dst in edges if src == node and dst not in hops}:
            hops[target] = hops[node] + 1
            frontier.append(target)
    return hops


@pytest.fixture
def stored_passes(monkeypatch):
    """Record the label of each materialized intermediate result."""
    labels, work_folder = [], lineage.work_folder
    monkeypatch.setattr(
        lineage,
        "work_folder",
        lambda spark, label: labels.append(label) or work_folder(spark, label),
    )
    return labels


@parametrize_hierarchies
def test_roots_and_depths(spark, parents, stored_passes):
    expected = []
    for node in parents:
        path = get_ancestor_path(parents, node)
        parent = parents[path[-1]]
        if parent in parents:
            expected.append((node, "cycle", None, None))
        else:
            expected.append(
                (
                    node,
                    *(("root", path[-1]) if parent is None else ("missing", parent)),
                    len(path) - 1,
                )
            )
    assert collect_multiset(
        find_roots(from_rows(spark, parents.items(), "node int, parent int"))
    ) == Counter(expected)
    assert len(stored_passes) <= 7


@parametrize_hierarchies
def test_descendant_totals(spark, parents, stored_passes):
    descendants = defaultdict(list)
    for node in parents:
        for ancestor in get_ancestor_path(parents, node)[1:]:
            descendants[ancestor].append(node)
    nodes_df = from_rows(
        spark, parents.items(), "node bigint, parent bigint"
    ).selectExpr("*", "node AS amount")
    assert collect_multiset(descendant_totals(nodes_df)) == Counter(
        (node, len(descendants[node]), sum(descendants[node])) for node in parents
    )
    assert len(stored_passes) <= 7


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(120), 120)
    edges = (
        list(zip(path, path[1:], strict=False))
        + [(299, leaf) for leaf in range(200, 230)]
        + [(300, 300)]
    )
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    expected_labels = {
        node: min(hop_counts_from(undirected_edges, node))
        for node, _ in undirected_edges
    }
    labels_df = connected_components(
        from_rows(spark, [*edges, *edges, (1, None)], "a int, b int")
    )
    assert collect_multiset(labels_df) == Counter(
        (node, label) for node, label in expected_labels.items() if node != label
    )


def test_shortest_path_lengths_on_chain_with_shortcuts_and_cycles(spark, stored_passes):
    edges = [(node, node + 1) for node in range(60)] + [
        (5, 12),
        (30, 20),
        (7, 7),
        (41, 43),
        (99, 0),
    ]
    expected = [
        (source, target, hops)
        for source in {src for src, _ in edges}
        for target, hops in hop_counts_from(edges, source).items()
        if hops
    ]
    assert collect_multiset(
        shortest_path_lengths(from_rows(spark, edges * 2, "a int, b int"))
    ) == Counter(expected)
    assert len(stored_passes) <= 12
