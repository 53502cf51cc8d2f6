from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import near_dedup
from tablewright.llm.arrays import mix_hashes
from tablewright.llm.dart_minhash import WeightedSets, compute_dart_signatures
from tablewright.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    apply_random_edits,
    make_df,
    reference_split_words,
    random_text,
    reference_connected_components,
)
from tests.support import collect_multiset, collect_tuples


def reference_near_duplicates(rows: list[tuple]) -> Counter:
    shingles = {}
    for doc_id, text in rows:
        words = reference_split_words(text)
        shingles[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    pairs = combinations(shingles.items(), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if (left & right).total() / (left | right).total() >= 0.8
    ]
    return Counter(
        (doc_id, root_id, doc_id == root_id)
        for doc_id, root_id in reference_connected_components(shingles, edges).items()
    )


def compute_signatures(weights: np.ndarray, signature_length: int) -> np.ndarray:
    set_ids, elements = np.nonzero(weights)
    sets = WeightedSets(
        len(weights),
        set_ids,
        mix_hashes(elements.astype(np.uint64)),
        weights[set_ids, elements],
    )
    return compute_dart_signatures(sets, signature_length)


@pytest.mark.parametrize("elements, scale", [(3, 0.5), (40, 6), (30_000, 1)])
def test_signatures_estimate_weighted_jaccard_similarity(elements, scale):
    weights = np.random.default_rng(1).random((2, elements)) * scale
    left, right = compute_signatures(weights, 4000)
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_fully_populated_and_independent_of_other_sets():
    weights = np.array([[1.0, 0, 2], [0, 0, 0], [900, 5, 0]])
    signatures = compute_signatures(weights, 64)
    assert signatures[0].all() and not signatures[1].any()
    assert np.array_equal(signatures[0], compute_signatures(weights[:1], 64)[0])


@pytest.mark.parametrize("tile_rows", [512, 3])
def test_clusters_match_connected_components_of_similar_pairs(
    spark, monkeypatch, request, tile_rows
):
    if tile_rows == 3:
        request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr(near_dedup, "TILE_ROWS", tile_rows)
    rng = random.Random(tile_rows)
    texts = ["Two words", "two, WORDS!", "two more", "la " * 50, "la " * 56, "la " * 99]
    for size in (30, 60, 100, 200):
        base = edited = random_text(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, size // 25 + 1))
            for _ in range(25)
        ]
        texts += [edited := apply_random_edits(rng, edited, 1) for _ in range(15)]
        texts += [f"{base} {random_text(rng, size // 2)}" for _ in range(5)]
    rng.shuffle(texts)
    assert collect_multiset(
        cluster_near_duplicates(make_df(spark, enumerate(texts)))
    ) == reference_near_duplicates([*enumerate(texts)])


def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = near_dedup.verify_pairs

    def verify_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "verify_pairs", verify_pairs_spy)
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 100)
    base = random_text(random.Random(1), 60)
    clusters_df = cluster_near_duplicates(
        make_df(spark, [(doc_id, f"{base} n{doc_id // 2}") for doc_id in range(3000)])
    )
    assert collect_multiset(clusters_df.select("class_id", "kept")) == {
        (0, True): 1,
        (0, False): 2999,
    }
    assert sum(pair_counts) < 3 * 1500


def test_handles_nulls_texts_without_words_and_duplicate_ids(spark):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "!!")]
    rows += [(6, "a b"), (6, "a b"), (6, "c"), (None, "A b"), (None, "d")]
    docs_df = make_df(
        spark,
        [(*row, "x", 1) for row in rows],
        "doc_id bigint, text string, kept string, doc int",
    )
    representatives = [(doc_id, doc_id, True) for doc_id in (1, 2, 3, 5, 6, 6, None)]
    assert collect_multiset(cluster_near_duplicates(docs_df)) == Counter(
        [*representatives, (4, 3, False), (None, 6, False)]
    )
    assert collect_multiset(drop_near_duplicates(docs_df)) == {
        (*row, "x", 1): 1 for row in rows if row not in ((4, ""), (None, "A b"))
    }


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(1)
    prefix = random_text(rng, 150_000)
    suffix = random_text(rng, 150_000)
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {random_text(rng, 150_000)}"),
        (3, f"{random_text(rng, 5000)} {prefix} {suffix}"),
    ]
    assert sorted(
        collect_tuples(drop_near_duplicates(make_df(spark, rows)).select("doc_id"))
    ) == [(1,), (2,)]


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).count() == 0
