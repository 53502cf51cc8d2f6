from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tablewright.llm.inputs import BENCHMARK, DOCUMENTS
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text, words
from tests.support import write_dataset

parametrize_stages = pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)


def wrap_lines(tokens: list[str], words_per_line: int) -> str:
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, len(tokens), words_per_line)
    )


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    footer = random_text(rng, 12)
    benchmark_text = random_text(rng, 15)
    body = random_text(rng, 60)
    original = words(rng, 300)
    clean_texts = {doc_id: random_text(rng, 50) for doc_id in range(10)}
    clean_texts |= {
        10: f"{random_text(rng, 40)}\n{footer}",
        11: wrap_lines(original, 100),
    }
    dirty_texts = {
        20: "404 -- 500",
        21: f"{body}\n{footer.upper()} 2024",
        22: clean_texts[3],
        23: wrap_lines([*original[:150], "changed", *original[151:]], 30),
        24: f"{body[::-1]} {benchmark_text}",
    }
    texts = clean_texts | dirty_texts
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "n_chars": len(text)}
        for doc_id, text in texts.items()
    ]
    write_dataset(tmp_path, DOCUMENTS, rows)
    write_dataset(tmp_path, BENCHMARK, [{"item_id": 1, "text": benchmark_text}])
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in result} == clean_texts | {
        21: body,
        24: f"{body[::-1]} …",
    }
    assert all(
        row.round_trip and row.n_tokens and row.n_chars == len(row.text)
        for row in result
    )


@parametrize_stages
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, odd_corpus_dir, stage
):
    long_text = random_text(random.Random(2), 100_000)
    texts = [
        *enumerate([long_text, *EDGE_CASE_TEXTS]),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    extra_columns = [
        "row",
        "doc",
        "score",
        "kept",
        "spans",
        "n_removed",
        "_salt",
        "`a.b`",
    ]
    rows = [
        (doc_id, text, None if doc_id else "en", None, None, *range(len(extra_columns)))
        for doc_id, text in texts
    ]
    docs_df = make_df(
        spark,
        rows,
        ", ".join([DOCUMENTS.columns, *(f"{name} int" for name in extra_columns)]),
    )
    result_df = stage(spark, docs_df, odd_corpus_dir)
    output_rows = [tuple(row)[: len(docs_df.columns)] for row in result_df.collect()]
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert (
        rows[0] in output_rows and rows[-1] in output_rows and rows[-2] in output_rows
    )


@parametrize_stages
def test_stage_handles_empty_table(spark, odd_corpus_dir, stage):
    assert (
        stage(spark, make_df(spark, [], DOCUMENTS.columns), odd_corpus_dir).collect()
        == []
    )
