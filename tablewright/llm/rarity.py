"""Approximate corpus word frequencies in a fixed-size table that fits in each task's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.arrays import pack_lists, unpack_lists
from tablewright.llm.batches import limit_arrow_batch_size, iter_text_slices
from tablewright.llm.words import hash_words

# Must be a power of two. Hash collisions cause word frequencies to be overestimated.
NUM_COUNTERS = 1 << 22
NUM_SEGMENTS = 1 << 10


def build_word_frequency_table(docs: DataFrame) -> np.ndarray:
    """Return a table where ``table[hash % len(table)]`` is a word's log-scaled frequency across all texts.

    Each task counts into a local array, and the partial counts are summed by segment.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "segment bigint, counters array<int>, uses array<bigint>"
    )
    table = np.zeros((NUM_SEGMENTS, NUM_COUNTERS // NUM_SEGMENTS), np.uint8)
    with limit_arrow_batch_size(docs.sparkSession):
        for row in (
            partial_counts.repartition("segment")
            .mapInArrow(_merge_counts, "segment bigint, levels binary")
            .collect()
        ):
            table[row.segment] = np.frombuffer(row.levels, np.uint8)
    return table.ravel()


def quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    return np.minimum(5 * np.log2(counts), 255).astype(np.uint8)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_COUNTERS, np.int64)
    for batch in batches:
        for (texts,) in iter_text_slices(batch.columns):
            np.add.at(
                counts, hash_words(texts)[0].view(np.int64) & (NUM_COUNTERS - 1), 1
            )
    nonzero_indices = np.flatnonzero(counts > 0)
    segments, sizes = np.unique(
        nonzero_indices // (NUM_COUNTERS // NUM_SEGMENTS), return_counts=True
    )
    list_columns = [
        pack_lists(values, sizes)
        for values in (nonzero_indices.astype(np.int32), counts[nonzero_indices])
    ]
    yield pa.record_batch(
        [segments, *list_columns], names=["segment", "counters", "uses"]
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_COUNTERS, np.int64)
    segments = set()
    for batch in batches:
        np.add.at(
            counts, unpack_lists(batch["counters"])[0], unpack_lists(batch["uses"])[0]
        )
        segments.update(batch["segment"].to_pylist())
    levels = [
        quantize_counts(
            np.maximum(counts.reshape(NUM_SEGMENTS, -1)[segment], 1)
        ).tobytes()
        for segment in segments
    ]
    yield pa.record_batch(
        {
            "segment": pa.array(segments, pa.int64()),
            "levels": pa.array(levels, pa.binary()),
        }
    )
