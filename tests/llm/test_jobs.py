"""End-to-end tests for the corpus jobs."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
import sentencepiece

from tablewright.llm import duckdb_sql, jobs
from tablewright.llm.bpe import BytePairTokenizer
from tablewright.llm.inputs import (
    BYTE_PAIR_FILE,
    DOCUMENTS,
    LABELS,
    PAGES,
    SENTENCEPIECE_FILE,
    resolve_tokenizer_path,
)
from tablewright.plans.summary import PlanSummary
from tests.llm.test_tokenizers import to_tiktoken_encoding
from tests.support import assert_matches_sql, collect_multiset, collect_tuples

SQL_BY_JOB = {
    jobs.embedding_duplicates: duckdb_sql.EMBEDDING_COMPONENTS,
    jobs.benchmark_leaks: duckdb_sql.CONTAMINATED_WORDS,
    jobs.archived_pages: duckdb_sql.ARCHIVE_RECORDS,
}

INPUT_BY_JOB = {
    jobs.document_languages: DOCUMENTS,
    jobs.document_duplicates: DOCUMENTS,
    jobs.documents_without_repeated_lines: DOCUMENTS,
    jobs.document_toxicity: DOCUMENTS,
    jobs.page_verdicts: PAGES,
}


@pytest.fixture(params=["generated", "odd_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def read_document_texts(spark, data_dir: str) -> list[tuple[int, str]]:
    return collect_tuples(
        DOCUMENTS.read(spark, data_dir).selectExpr("doc_id", "coalesce(text, '')")
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_matches_sql(job(spark, corpus_dir), corpus_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", INPUT_BY_JOB, ids=lambda job: job.__name__)
def test_job_returns_one_row_per_edge_case_row(spark, odd_corpus_dir, job):
    result_df = job(spark, odd_corpus_dir)
    input_df = INPUT_BY_JOB[job].read(spark, odd_corpus_dir)
    assert sorted(row[0] for row in collect_tuples(result_df)) == sorted(
        row[0] for row in collect_tuples(input_df)
    )
    assert not PlanSummary.of(result_df).pairs_all_rows


def test_round_trip_digests_match_tiktoken_ids_and_source_text(spark, corpus_dir):
    encoding = to_tiktoken_encoding(
        BytePairTokenizer.load(resolve_tokenizer_path(BYTE_PAIR_FILE))
    )
    expected = {}
    for doc_id, text in read_document_texts(spark, corpus_dir):
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected[
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        ] = 1
    assert collect_multiset(jobs.byte_pair_round_trip(spark, corpus_dir)) == expected


def test_token_counts_match_sentencepiece(spark, corpus_dir):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    )
    counts = [
        (doc_id, len(text.encode()), len(processor.encode(text)))
        for doc_id, text in read_document_texts(spark, corpus_dir)
    ]
    assert collect_multiset(jobs.document_token_counts(spark, corpus_dir)) == {
        (*row, row[2] > 4096): 1 for row in counts
    }


@pytest.fixture(scope="module")
def misleading_dir(spark, generated_dir, tmp_path_factory):
    """Copy the generated documents, giving held-out rows a fake language and a flipped label to expose leakage."""
    data_dir = str(tmp_path_factory.mktemp("misleading"))
    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    docs_df = DOCUMENTS.read(spark, generated_dir).selectExpr(
        "doc_id", "text", f"IF({is_held_out}, 'xx', lang) AS lang"
    )
    labels_df = LABELS.read(spark, generated_dir).selectExpr(
        "doc_id", f"IF({is_held_out}, 1 - toxic, toxic) AS toxic"
    )
    docs_df.write.parquet(DOCUMENTS.path(data_dir))
    labels_df.write.parquet(LABELS.path(data_dir))
    return data_dir


def test_identifies_held_out_languages_without_label_leakage(
    spark, generated_dir, misleading_dir
):
    rows = (
        jobs.document_languages(spark, misleading_dir)
        .join(DOCUMENTS.read(spark, generated_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99


def test_predicts_held_out_toxicity_without_label_leakage(
    spark, generated_dir, misleading_dir
):
    scored_df = jobs.document_toxicity(spark, misleading_dir).filter("held_out")
    confusion = collect_multiset(
        scored_df.join(LABELS.read(spark, generated_dir), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert (
        confusion[1, 1] > confusion[1, 0]
        and confusion[0, 0] + confusion[1, 1] > 0.95 * confusion.total()
    )
