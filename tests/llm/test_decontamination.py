from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import decontamination
from tablewright.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from tablewright.llm.suffix_automaton import SuffixAutomaton
from tablewright.plans.summary import PlanSummary
from tests.llm.support import EDGE_CASE_TEXTS, ascii_words, make_df, random_text
from tests.support import collect_multiset, collect_tuples

ITEM_COLUMNS = "item_id bigint, text string"


def find_window_ends(item: list, ngram_size: int, tokens: list) -> set[int]:
    """Return the exclusive end offsets of the item's n-grams in ``tokens``."""
    ngrams = {
        tuple(item[start : start + ngram_size])
        for start in range(len(item) - ngram_size + 1)
    }
    return {
        end
        for end in range(ngram_size, len(tokens) + 1)
        if tuple(tokens[end - ngram_size : end]) in ngrams
    }


def reference_leaks(
    text: str | None, items: list[tuple], thresholds: ContaminationThresholds
) -> tuple:
    tokens = ascii_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngram_size = thresholds.window(len(ascii_words(item_text)))
        for end in find_window_ends(ascii_words(item_text), ngram_size, tokens):
            matched_positions.update(range(end - ngram_size, end))
            matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 5)),
        max_size=5,
    ),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_suffix_automaton_matches_brute_force(items, tokens):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [ngram_size for _, ngram_size in items]
    )
    actual = {
        (end, index)
        for end, ngram in automaton.find(tokens)
        for index in automaton.holders[ngram]
    }
    assert actual == {
        (end, index)
        for index, item in enumerate(items)
        for end in find_window_ends(*item, tokens)
    }


@pytest.mark.parametrize(
    "limits, bytes_per_pass",
    [
        (ContaminationThresholds(), 10**6),
        (ContaminationThresholds(6, 0.6), 10**6),
        (ContaminationThresholds(), 300),
    ],
)
def test_contamination_matches_brute_force_in_one_or_more_passes(
    spark, monkeypatch, limits, bytes_per_pass
):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    rng = random.Random(1)
    items = [
        (item_id, " ".join(rng.choices("aBé", k=rng.randint(4, 25))))
        for item_id in range(15)
    ]
    items += [
        (100, items[2][1]),
        items[3],
        (None, "no id"),
        (30, None),
        (31, ""),
        (32, "--"),
        (33, "élan"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "NO, id!",
        *(", ".join(rng.choices("AbéAbéq", k=rng.randint(1, 90))) for _ in range(60)),
    ]
    rows = [
        *enumerate(texts + [text for _, text in items]),
        (None, items[2][1]),
        (None, items[2][1]),
    ]
    docs_df = make_df(
        spark,
        [(*row, 1, "x") for row in rows],
        "doc_id bigint, text string, spans int, n_hit string",
    )
    result_df = find_contamination(
        docs_df, make_df(spark, items, ITEM_COLUMNS), limits
    ).select("doc_id", "n_words", "n_hit", "item_ids")
    expected = Counter(
        (doc_id, *reference_leaks(text, items, limits)) for doc_id, text in rows
    )
    assert (
        Counter((*row[:3], tuple(row[3])) for row in collect_tuples(result_df))
        == expected
    )


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    rng = random.Random(2)
    item = random_text(rng, 14)
    before = random_text(rng, 30)
    after = random_text(rng, 30)
    head = " ".join(item.split()[:7])
    tail = " ".join(item.split()[7:])
    rows = [
        (1, f"{before}.\n{item.upper()}! {after}", 0, "a"),
        (2, f"so: {item}", 0, "b"),
        (3, f"{before} {head}", 0, "c"),
        (4, None, None, None),
        (5, f"{before} {head} {item} {tail}", 0, "e"),
    ]
    docs_df = make_df(
        spark, rows, "doc_id bigint, text string, n_chars bigint, clean_text string"
    )
    benchmark_df = make_df(spark, [(1, item)], ITEM_COLUMNS)
    cleaned_df = decontaminate(docs_df, benchmark_df)
    first = f"{before}.\n…! {after}"
    last = f"{before} {head} … {tail}"
    assert collect_multiset(cleaned_df) == Counter(
        [(1, first, len(first), "a"), rows[2], rows[3], (5, last, len(last), "e")]
    )
    assert find_contamination(cleaned_df, benchmark_df).filter("n_hit > 0").count() == 0


def test_finds_match_at_end_of_long_document_without_shuffle(spark):
    docs_df = spark.sql(
        "SELECT repeat(id || ' ', 500000) || 'one two three' AS text FROM range(1)"
    )
    result_df = find_contamination(
        docs_df, make_df(spark, [(7, "One two, three")], ITEM_COLUMNS)
    ).select("n_hit", "spans")
    assert collect_tuples(result_df) == [
        (3, [{"first_word": 500_000, "end_word": 500_003}])
    ]
    assert PlanSummary.of(result_df).shuffles == 0


def test_decontaminate_handles_empty_inputs(spark):
    docs_df = make_df(spark, [(1, "a b")])
    benchmark_df = make_df(spark, [(1, "a b")], ITEM_COLUMNS)
    assert collect_tuples(decontaminate(docs_df, benchmark_df.limit(0))) == [(1, "a b")]
    assert decontaminate(docs_df.limit(0), benchmark_df).count() == 0
