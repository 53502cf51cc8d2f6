"""Tests for toxicity scoring. The insults are made-up words."""

from __future__ import annotations

import dataclasses
import random

import numpy as np
import pytest

from tablewright.llm import text_cnn, toxicity
from tablewright.llm.arrays import mix_hashes
from tablewright.llm.text_cnn import sigmoid, train_cnn
from tablewright.llm.toxicity import (
    apply_thresholds,
    calibrate_thresholds,
    score_toxicity,
)
from tests.llm.support import make_df, random_text
from tests.support import collect_multiset, collect_tuples

DOC_COLUMNS = "doc_id bigint, text string, lang string"
LABEL_COLUMNS = "doc_id bigint, toxic int"
INSULTS = {"en": ["blorf", "snarg"], "de": ["quaxl", "wumpf"]}
HASHES = mix_hashes(np.arange(60, dtype=np.uint64))


def make_bigram_samples(
    num_samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate texts that all contain words 0 and 1, labelled positive only when the two are adjacent."""
    rng = np.random.default_rng(seed)
    codes = rng.integers(2, 60, (num_samples, 12))
    labels = rng.integers(2, size=num_samples)
    positions = rng.integers(5, size=num_samples)
    codes[np.arange(num_samples), positions] = 0
    codes[np.arange(num_samples), positions + np.where(labels, 1, 5)] = 1
    return codes.ravel(), np.full(num_samples, 12), labels


def test_cnn_learns_bigram_features():
    codes, sizes, labels = make_bigram_samples(600, seed=1)
    model = train_cnn(HASHES[codes], sizes, labels)
    codes, sizes, labels = make_bigram_samples(300, seed=2)
    assert np.mean((model.log_odds(HASHES, codes, sizes) > 0) == labels) > 0.97


def test_gradients_match_finite_differences():
    codes, sizes, labels = make_bigram_samples(6, seed=1)
    model = train_cnn(HASHES[codes], sizes, labels, steps=2)
    active_indices, gradients = model.gradients(
        text_cnn._embedding_indices(HASHES[codes]), sizes, labels
    )
    for name, gradient in vars(gradients).items():
        direction = np.zeros_like(getattr(model, name))
        direction[active_indices if name == "tables" else slice(None)] = (
            gradient / np.linalg.norm(gradient)
        )
        losses = []
        for step in (-1e-3, 1e-3):
            perturbed = dataclasses.replace(
                model, **{name: getattr(model, name) + step * direction}
            )
            losses.append(
                np.logaddexp(
                    0, perturbed.log_odds(HASHES, codes, sizes) * (1 - 2 * labels)
                ).sum()
            )
        assert (losses[1] - losses[0]) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.05
        )


def test_scores_are_independent_of_batching_and_chunking(monkeypatch):
    codes, sizes, labels = make_bigram_samples(20, seed=1)
    model = train_cnn(HASHES[codes], sizes, labels, steps=5)
    unbatched_scores = [
        model.log_odds(HASHES, text_codes, sizes[:1])[0]
        for text_codes in codes.reshape(20, -1)
    ]
    monkeypatch.setattr(text_cnn, "WINDOWS_AT_ONCE", 5)
    assert model.log_odds(HASHES, codes, sizes) == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_scores_unlabelled_and_edge_case_documents_with_bounded_training_sample(
    spark, monkeypatch
):
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        language = rng.choice(list(INSULTS))
        insult = rng.choice(INSULTS[language]) if doc_id % 4 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{random_text(rng, 20, language)} {insult} {random_text(rng, 20, language)}",
                language,
            )
        )
    rows += [
        (1001, None, None),
        (1002, "", "en"),
        (None, "BLORF!", None),
        (None, "BLORF!", "de"),
    ]
    rows += [(1004, "th er on " * 300_000 + "snarg", "en")]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(450)),
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    sample_sizes = []
    original_fit = toxicity.fit_toxicity_model
    monkeypatch.setattr(
        toxicity,
        "fit_toxicity_model",
        lambda sample: sample_sizes.append(sample.count()) or original_fit(sample),
    )

    docs_df = make_df(
        spark,
        [(*row, 1, "x") for row in rows],
        f"{DOC_COLUMNS}, toxic int, score string",
    )
    scored_df = score_toxicity(
        docs_df, make_df(spark, labels, LABEL_COLUMNS), sample_rows=300
    )
    unlabelled = collect_tuples(
        scored_df.filter("doc_id BETWEEN 450 AND 599").select("doc_id", "predicted")
    )
    assert (
        sample_sizes == [300]
        and np.mean(
            [predicted == (doc_id % 4 == 0) for doc_id, predicted in unlabelled]
        )
        > 0.97
    )
    edge_case_df = scored_df.filter("doc_id > 1000 OR doc_id IS NULL")
    assert collect_multiset(edge_case_df.select("doc_id", "predicted")) == {
        (1001, 0): 1,
        (1002, 0): 1,
        (None, 1): 2,
        (1004, 1): 1,
    }
    assert edge_case_df.selectExpr("round(score, 6)").distinct().count() <= 3


def test_thresholds_are_calibrated_to_even_odds_per_language(spark):
    rng = np.random.default_rng(1)
    rows = [
        (language, float(log_odds), int(rng.random() < sigmoid(log_odds - threshold)))
        for language, threshold in {"en": 2, "de": -1.5}.items()
        for log_odds in rng.uniform(-6, 6, 3000)
    ]
    thresholds = calibrate_thresholds(
        make_df(spark, rows, "lang_pred string, log_odds double, toxic int")
    )
    assert thresholds == pytest.approx({"en": 2, "de": -1.5}, abs=0.2)
    scores_df = make_df(
        spark,
        [("en", 0.0), ("de", 0.0), ("und", 0.0)],
        "lang_pred string, log_odds double",
    )
    predictions_df = apply_thresholds(scores_df, thresholds).select(
        "lang_pred", "predicted"
    )
    assert dict(collect_tuples(predictions_df)) == {"en": 0, "de": 1, "und": 1}


def test_empty_tables_return_no_rows_or_constant_score(spark):
    docs_df = make_df(spark, [(1, "a b", "en")], DOC_COLUMNS)
    labels_df = make_df(spark, [(1, 1)], LABEL_COLUMNS)
    assert score_toxicity(docs_df.limit(0), labels_df).count() == 0
    assert collect_tuples(score_toxicity(docs_df, labels_df.limit(0))) == [
        (1, "und", pytest.approx(1 / 3), 0)
    ]
