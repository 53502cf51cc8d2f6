from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import batches
from tablewright.llm.rarity import build_word_frequency_table
from tablewright.llm.words import (
    Words,
    hash_texts,
    split_words,
    split_unicode_words,
    hash_words,
)
from tablewright.plans.summary import PlanSummary
from tests.llm.support import ascii_words, make_df
from tests.support import collect_multiset


def as_lists(words: Words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:stop] for start, stop in pairwise(words.bounds)]


@settings(max_examples=300)
@given(st.lists(st.none() | st.text(), max_size=6))
def test_split_words_matches_regex_on_sliced_array(texts):
    assert as_lists(
        split_words(pa.array(["skipped", *texts], pa.string())[1:])
    ) == list(map(ascii_words, texts))


@settings(max_examples=300)
@given(st.lists(st.text("a\0é", max_size=20), max_size=30))
def test_hashes_are_batch_independent_and_differ_for_distinct_texts(texts):
    hashes = hash_texts(pa.array(texts, pa.string())).tolist()
    assert hashes == [hash_texts(pa.array([text]))[0] for text in texts] and len(
        set(hashes)
    ) == len(set(texts))


def test_split_unicode_words_ignores_case_and_punctuation_in_any_script():
    assert as_lists(split_unicode_words(pa.array(["«ÉLAN»\u00a0Мир。R2"]))) == [
        ["élan", "мир", "r2"]
    ]


@settings(max_examples=300)
@given(st.lists(st.none() | st.text() | st.text("aBÉж字 ", min_size=30), max_size=6))
def test_word_hashes_match_with_and_without_vocabulary(texts):
    sliced_texts = pa.array(["skipped", *texts], pa.string())[1:]
    words, (hashes, counts) = split_unicode_words(sliced_texts), hash_words(
        sliced_texts
    )
    assert hashes.tolist() == hash_texts(words.vocabulary)[words.codes].tolist()
    assert counts.tolist() == words.sizes.tolist()


def test_slices_respect_byte_limit_except_for_single_oversized_text(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    df = spark.sql(
        "SELECT explode(array('aaaa', 'bbbb', repeat('c', 50), 'dd', NULL)) AS text"
    )
    slice_sizes_df = batches.add_computed_columns(
        df, ["text"], lambda texts: [[len(texts)] * len(texts)], "together int"
    )
    assert [row.together for row in slice_sizes_df.collect()] == [2, 2, 1, 2, 2]


def test_filter_on_computed_columns_does_not_reevaluate_udf(spark):
    df = make_df(
        spark,
        [(1, "a", "old"), (2, None, "old")],
        "doc_id bigint, text string, Missing string",
    )
    filtered_df = batches.add_computed_columns(
        df, ["text"], lambda texts: [texts.is_null()], "missing boolean"
    ).filter("missing")
    assert PlanSummary.of(filtered_df).operators.count("ArrowEvalPython") == 1
    assert collect_multiset(filtered_df) == {(2, None, True): 1}


def test_invalid_utf8_bytes_are_replaced(spark):
    # The malformed string is synthetic test data.
    df = spark.sql("SELECT explode(array(string(X'61FF62'), 'é', NULL)) AS text")
    repaired_df = batches.add_computed_columns(
        df, ["text"], lambda texts: [texts.to_pylist()], "text string"
    )
    assert [row.text for row in repaired_df.collect()] == ["a\ufffdb", "é", None]


def test_word_frequency_table_aggregates_across_partitions(spark):
    frequencies = build_word_frequency_table(
        make_df(
            spark, enumerate(["often Often some once", None, "often some", "often"])
        )
    )
    assert frequencies[
        hash_texts(pa.array(["never", "once", "some", "often"])) % len(frequencies)
    ].tolist() == [0, 0, 5, 10]
