from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tablewright.llm.language import (
    UNSEEN_PENALTY,
    filter_by_language,
    fit_language_model,
    identify_language,
)
from tablewright.plans.summary import PlanSummary
from tests.llm.support import SYLLABLES, make_df, reference_split_words, random_text
from tests.support import collect_multiset, collect_tuples

RNG = random.Random(1)
TRAINING_SAMPLES = [
    (random_text(RNG, 60, language), language)
    for language in SYLLABLES
    for _ in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [(None, "xx"), ("some text", None), ("123", "yy")]
    return fit_language_model(
        make_df(spark, TRAINING_SAMPLES + invalid_samples, "text string, lang string")
    )


def features(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return (
        [padded[start : start + n] for start in range(len(padded) - n + 1)]
        if n
        else [word]
    )


def reference_identify_language(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for sample, language in TRAINING_SAMPLES:
        for n in range(5):
            counts[language, n].update(
                feature
                for word in reference_split_words(sample)
                for feature in features(word, n)
            )
    scores = dict.fromkeys(sorted(SYLLABLES), 0.0)
    for word in reference_split_words(text):
        for n in (0, 4, 3, 2, 1):
            seen = [
                feature
                for feature in features(word, n)
                if any(feature in counts[lang, n] for lang in scores)
            ]
            for lang in scores:
                frequencies = [
                    counts[lang, n][feature] / counts[lang, n].total()
                    for feature in seen
                ]
                scores[lang] += sum(
                    math.log(freq * UNSEEN_PENALTY / 1e-5) / len(seen)
                    for freq in frequencies
                    if freq
                )
            if seen:
                break
    best_lang = max(scores, key=scores.get)
    temperature = math.sqrt(len(reference_split_words(text)))
    return best_lang, 1 / sum(
        math.exp((score - scores[best_lang]) / temperature) for score in scores.values()
    )


def test_scores_back_off_from_words_to_shorter_ngrams(spark, model):
    rng = random.Random(2)
    texts = [
        "qqü",
        "jschj",
        "Keitpfungberge",
        "zzz ни",
        "THING ung",
        *(random_text(rng, 3, lang) for lang in SYLLABLES),
    ]
    for _, text, language, score in collect_tuples(
        identify_language(make_df(spark, enumerate(texts)), model)
    ):
        expected_language, expected_score = reference_identify_language(text)
        assert (language, score) == (expected_language, pytest.approx(expected_score))


def test_texts_without_letters_are_undetermined_and_unknown_scripts_tie(spark, model):
    rows = [(1, None), (1, None), (None, ""), (3, "12 !? ١٢ 😀"), (4, "漢字")]
    predictions_df = identify_language(make_df(spark, rows), model).select(
        "lang_pred", "score"
    )
    assert model.languages == ["de", "en", "ru"]
    assert collect_multiset(predictions_df) == {("und", 0.0): 4, ("de", 1 / 3): 1}


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(3)
    text = random_text(rng, 2000, "de") * 50 + random_text(rng, 2000, "en") * 200
    assert (
        identify_language(make_df(spark, [(1, text)]), model).first().lang_pred == "en"
    )


def test_filter_keeps_requested_languages_and_conflicting_columns_without_shuffle(
    spark, model
):
    df = spark.sql(
        "VALUES ('thing tion', 7), ('keitung', 8), ('漢', 9), (NULL, 0) AS (text, score)"
    )
    df = df.selectExpr("*", "'mine' AS row", "'own' AS lang_pred")
    assert sorted(row.score for row in filter_by_language(df, model).collect()) == [
        7,
        8,
    ]
    english_df = filter_by_language(df, model, wanted=["en"])
    assert (
        collect_tuples(english_df) == [("thing tion", 7, "mine", "own")]
        and PlanSummary.of(english_df).shuffles == 0
    )


def test_model_fit_on_empty_table_predicts_undetermined(spark, model):
    empty_df = make_df(spark, [], "text string, lang string")
    assert identify_language(empty_df, model).count() == 0
    assert collect_tuples(
        identify_language(make_df(spark, [(1, "word")]), fit_language_model(empty_df))
    ) == [(1, "word", "und", 0)]
