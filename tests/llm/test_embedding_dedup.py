from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import embedding_dedup
from tablewright.llm.embedding_dedup import cluster_embeddings, find_similar_pairs
from tests.llm.support import make_df, reference_connected_components
from tests.support import collect_multiset

COLUMNS = "vec_id bigint, embedding array<double>, label int"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def make_clustered_vectors(count: int, dim: int) -> np.ndarray:
    """Generate clustered vectors with cosine similarities above and below 0.93 and decreasing variance by dimension."""
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(12, dim))[rng.integers(12, size=count)] + rng.normal(
        0, 0.3, (count, dim)
    )
    return vectors * np.linspace(2, 0.5, dim) * rng.uniform(0.1, 9, (count, 1))


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_pruning_preserves_all_similar_pairs_in_any_basis(size):
    vectors = make_clustered_vectors(700, size)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(size, size))).Q
    pairs = [
        pair
        for block in find_similar_pairs(vectors, None, basis, 0.93)
        for pair in zip(*block, strict=True)
    ]
    assert sorted(pairs) == sorted(
        zip(
            *np.nonzero(np.triu(cosine_similarity_matrix(vectors) >= 0.93, 1)),
            strict=True,
        )
    )


@pytest.mark.parametrize("size, tile_rows", [(24, 4096), (24, 37), (3, 9)])
def test_neighbor_counts_and_components_match_brute_force(
    spark, monkeypatch, size, tile_rows
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    vectors = make_clustered_vectors(300, size)[
        np.minimum(np.random.default_rng(1).permutation(400), 299)
    ]
    labels = np.arange(400) % 5 // 3
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    components = reference_connected_components(
        range(400), zip(*np.nonzero(adjacency), strict=True)
    )
    result_df = cluster_embeddings(
        make_df(
            spark,
            zip(range(400), vectors.tolist(), labels.tolist(), strict=True),
            COLUMNS,
        )
    )
    assert collect_multiset(result_df) == Counter(
        (node, adjacency[node].sum(), root, node == root)
        for node, root in components.items()
    )


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_clustered(
    spark, either_join
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (None, [1.0, 1.0], 1),
    ]
    singletons = Counter((vec_id, 0, vec_id, True) for vec_id, _, _ in rows)
    rows += [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (30, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    rows += [(41, [1.0, 1.0, 0.0], 1), (40, [1.0, 1.0, 0.1], 1)]
    vectors_df = make_df(
        spark, [(*row, "x", 2) for row in rows], f"{COLUMNS}, kept string, node int"
    )
    clustered = [
        (30, 3, 30, True),
        *[(31, 3, 30, False)] * 2,
        (32, 3, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert collect_multiset(cluster_embeddings(vectors_df)) == singletons + Counter(
        clustered
    )


def test_threshold_is_inclusive_and_empty_input_returns_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1.0, 0.0], 1), (2, [3.0, 4.0], 1)], COLUMNS)
    assert collect_multiset(cluster_embeddings(vectors_df, threshold=0.6)) == {
        (1, 1, 1, True): 1,
        (2, 1, 1, False): 1,
    }
    assert cluster_embeddings(vectors_df.limit(0)).count() == 0


def test_high_dimensional_vectors_are_compared_without_truncation(spark):
    vectors_df = spark.range(3).selectExpr(
        "id", "array_append(array_repeat(1D + id % 2, 700000), 900D * (id DIV 2))"
    )
    result_df = cluster_embeddings(
        vectors_df.toDF("vec_id", "embedding").selectExpr("*", "1 AS label")
    )
    assert collect_multiset(result_df) == Counter(
        [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    )
