"""Turn raw documents into token ids for training: filter by language, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is
materialized as Parquet and read back, so losing an executor never recomputes an earlier stage.

All stages preserve their input columns, regardless of name, and accept nulls in any of them. They process text of
any length without truncation and return empty output for empty input. ``n_chars`` is updated when the text changes.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright import build_session
from tablewright.llm.batches import materialize_with_cleanup
from tablewright.llm.bpe import BytePairTokenizer, encode_and_decode
from tablewright.llm.decontamination import decontaminate
from tablewright.llm.inputs import (
    BENCHMARK,
    BYTE_PAIR_FILE,
    DOCUMENTS,
    resolve_tokenizer_path,
)
from tablewright.llm.language import filter_by_language, fit_language_model
from tablewright.llm.line_dedup import drop_duplicate_lines
from tablewright.llm.near_dedup import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents it cannot classify confidently.

    Documents whose text is null, empty or has no letters are dropped. Classification uses the text, even if ``lang``
    is null. Duplicate rows are kept or dropped together. If no row has a ``lang`` label, all rows are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    Null and empty texts are kept. Rows with the same id and text get the same result, and null ids sort last.
    """
    return drop_duplicate_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster of exact and near-duplicates.

    Identical rows collapse to one, and null ids sort last. Empty texts match each other; null texts never match.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that consist mostly of such passages.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Null text is encoded as an empty string. Input columns with these names are overwritten; ``decoded`` is dropped.
    """
    encoded = encode_and_decode(
        docs, BytePairTokenizer.load(resolve_tokenizer_path(BYTE_PAIR_FILE))
    )
    return encoded.withColumn(
        "round_trip", expr("decoded = binary(coalesce(text, ''))")
    ).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("byte_pair_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's files are deleted once the next stage finishes."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return DOCUMENTS.read(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER")
    run(build_session("corpus_pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
