"""Jobs that run each corpus operator on its full dataset in a data directory and return one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from tablewright.llm import inputs
from tablewright.llm.bpe import BytePairTokenizer, encode_and_decode
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.embedding_dedup import cluster_embeddings
from tablewright.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    is_held_out,
    resolve_tokenizer_path,
)
from tablewright.llm.language import fit_language_model, identify_language
from tablewright.llm.line_dedup import deduplicate_lines
from tablewright.llm.near_dedup import cluster_near_duplicates
from tablewright.llm.token_counts import PieceCounter, count_tokens
from tablewright.llm.toxicity import score_toxicity
from tablewright.llm.url_filter import classify_pages, build_rule_table
from tablewright.llm.warc import read_archives, resolve_revisits, write_archives
from tablewright.storage import work_folder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the 80% training split and predict the language of every document."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_language(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded bytes."""
    tokenizer = BytePairTokenizer.load(
        resolve_tokenizer_path(inputs.BYTE_PAIR_FILE, tokenizer_dir)
    )
    return encode_and_decode(DOCUMENTS.read(spark, data_dir), tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings of each label that are linked by a cosine similarity of at least 0.93."""
    return cluster_embeddings(EMBEDDINGS.read(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark n-gram, and report the matching benchmark items."""
    return find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(DOCUMENTS.read(spark, data_dir))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text without the lines that are near-duplicates of an earlier line in the corpus."""
    return deduplicate_lines(DOCUMENTS.read(spark, data_dir).select("doc_id", "text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back, and resolve the revisit records."""
    pages = PAGES.read(spark, data_dir).select(
        "page_id", "url", col("html").cast("binary").alias("payload")
    )
    archive_dir = work_folder(spark, "pages")
    archive_dir.remove_at_exit_if_own()
    records = read_archives(spark, write_archives(pages, archive_dir.uri))
    resolved = resolve_revisits(
        records, payload_bytes=octet_length("payload"), sha256=sha2("payload", 256)
    )
    return resolved.selectExpr(
        "page_id",
        "bigint(payload_bytes) AS payload_bytes",
        "sha256 AS payload_digest",
        "record_type",
        "refers_to",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the URL rules, falling back to its host's trust score in the link graph."""
    classified = classify_pages(
        PAGES.read(spark, data_dir), build_rule_table(spark, inputs.URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Count every document's SentencePiece tokens and flag documents that exceed the context length."""
    counter = PieceCounter.load(
        resolve_tokenizer_path(inputs.SENTENCEPIECE_FILE, tokenizer_dir)
    )
    token_counts = count_tokens(DOCUMENTS.read(spark, data_dir), counter)
    return token_counts.withColumn(
        "over_limit", col("n_tokens") > inputs.CONTEXT_TOKENS
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels of the 80% training split and score every document."""
    scored = score_toxicity(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).filter(~is_held_out()),
    )
    return scored.select("doc_id", is_held_out(), "score", "predicted", "lang_pred")
