"""Detect and remove benchmark contamination in training texts, using a suffix automaton of the benchmark items.

Texts are compared word by word: A-Z is lowercased, and non-alphanumeric ASCII characters are delimiters.
A span matching an item counts as contamination once it reaches the length or coverage threshold, whichever is lower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tablewright.llm.arrays import slice_by_weight
from tablewright.llm.batches import add_computed_columns, store
from tablewright.llm.documents import Corpus, unpack_rows, pack_rows
from tablewright.llm.suffix_automaton import SuffixAutomaton
from tablewright.llm.words import Words, split_words, word_offsets

SPANS_TYPE = "array<struct<first_word: int, end_word: int>>"

# In each task, the automaton uses on the order of 100x the size of its items in memory.
ITEM_BYTES_PER_PASS = 2 << 20
_ITEM_GROUPS = 1 << 16

# The ellipsis counts as a word, so the words on either side of a redacted span cannot form a new match.
REDACTION_MARKER = "…"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Minimum match size: ``length`` consecutive words of an item, or the fraction ``coverage`` of its words."""

    length: int = 10
    coverage: float = 1.0

    def window(self, word_count: int) -> int:
        return max(min(self.length, math.ceil(round(self.coverage * word_count, 9))), 1)


DEFAULT_THRESHOLDS = ContaminationThresholds()


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Scan each row's full ``text`` for matches against the benchmark ``items`` (``item_id``, ``text``).

    Adds ``n_words``; ``n_hit``, the number of contaminated words; ``spans``, the maximal runs of those words as
    zero-based, end-exclusive ranges; ``item_ids``, the matched item IDs as sorted strings; and ``clean_text``,
    the text with each span replaced by an ellipsis.

    Null and empty texts have no words, and such items never match. All items sharing a matched window are listed,
    with IDs deduplicated. Null IDs are omitted, but their matches still count. Duplicate rows get the same result.
    Existing columns with the output names are overwritten. An empty benchmark produces no matches, and empty
    input gives empty output.

    Items are sent to tasks in chunks of ``ITEM_BYTES_PER_PASS``, and documents are not shuffled if one chunk is
    enough. Larger benchmarks take multiple passes: earlier passes store only their matches, which the last one joins.
    """
    scanner, match_dfs = None, []
    get_corpus = cache(lambda: Corpus.of(docs))
    for chunk in _collect_item_chunks(items):
        if scanner:
            scanned_df = _scan(_with_empty_matches(get_corpus().texts), scanner)
            match_dfs.append(
                store(
                    scanned_df.filter("n_hit > 0")
                    .select("doc", "spans", "item_ids")
                    .distinct()
                )
            )
        scanner = _ContaminationScanner(
            chunk["item_id"].to_pylist(),
            split_words(chunk["text"].combine_chunks()),
            thresholds,
        )
    if not match_dfs:
        return _scan(_with_empty_matches(docs), scanner)
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    return _scan(
        get_corpus().attach(
            reduce(DataFrame.union, match_dfs).groupBy("doc").agg(*agg_exprs)
        ),
        scanner,
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = DEFAULT_THRESHOLDS,
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Redact contaminated spans from ``text`` and drop rows whose contaminated word ratio exceeds ``max_hit_ratio``.

    The input columns are preserved. Uncontaminated texts, including nulls, are unchanged.
    """
    scanned_df = find_contamination(pack_rows(docs), items, thresholds)
    return unpack_rows(
        scanned_df.filter(col("n_hit") <= max_hit_ratio * col("n_words")),
        "clean_text",
        "n_hit > 0",
    )


def _with_empty_matches(docs: DataFrame) -> DataFrame:
    null_columns = {
        "spans": lit(None).cast(SPANS_TYPE),
        "item_ids": lit(None).cast("array<string>"),
    }
    return docs.drop(*null_columns).withColumns(null_columns)


def _scan(rows: DataFrame, scanner: _ContaminationScanner) -> DataFrame:
    columns = f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>, clean_text string"
    scanned_df = add_computed_columns(
        rows, ["text", "spans", "item_ids"], scanner.scan, columns
    )
    return scanned_df.withColumn("clean_text", coalesce("clean_text", "text"))


def _collect_item_chunks(items: DataFrame) -> Iterator[pa.Table]:
    """Collect items to the driver in chunks that are sized before fetching. Always yields at least one chunk."""
    distinct_df = (
        items.select(col("item_id").cast("string"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    bucketed_df = distinct_df.withColumn(
        "group", pmod(xxhash64("item_id", "text"), _ITEM_GROUPS)
    )
    bucket_sizes = (
        bucketed_df.groupBy("group")
        .agg(F.sum(octet_length("text")))
        .toArrow()
        .sort_by("group")
    )
    bucket_ids = bucket_sizes["group"].to_pylist()
    if not bucket_ids:
        yield distinct_df.limit(0).toArrow()
    for chunk in slice_by_weight(bucket_sizes[1].to_numpy(), ITEM_BYTES_PER_PASS):
        yield bucketed_df.filter(
            col("group").between(bucket_ids[chunk.start], bucket_ids[chunk.stop - 1])
        ).toArrow()


class _ContaminationScanner:
    """Matches texts against one chunk of benchmark items. Each task builds the automaton lazily."""

    def __init__(
        self,
        item_ids: list[str | None],
        items: Words,
        thresholds: ContaminationThresholds,
    ) -> None:
        self._item_ids, self._items = item_ids, items
        self._windows = [thresholds.window(size) for size in items.sizes.tolist()]
        self._shortest = min(
            (thresholds.window(size) for size in items.sizes.tolist() if size),
            default=1,
        )

    def scan(
        self, texts: pa.Array, previous_spans: pa.Array, previous_ids: pa.Array
    ) -> tuple:
        words = split_words(texts)
        raw_spans = [
            [tuple(span.values()) for span in text_spans or ()]
            for text_spans in previous_spans.to_pylist()
        ]
        matched_ids = [set(ids or ()) for ids in previous_ids.to_pylist()]
        matched_windows = set()
        for text_idx, offset, run in self._runs_of_item_words(words):
            for end, window in self._automaton.find(run):
                raw_spans[text_idx].append((offset + end - window[1], offset + end))
                matched_windows.add((text_idx, window))
        for text_idx, window in matched_windows:
            matched_ids[text_idx].update(
                self._item_ids[item_idx] for item_idx in self._automaton.holders[window]
            )

        spans = list(map(_merge_spans, raw_spans))
        item_ids = [sorted(ids - {None}) for ids in matched_ids]
        hit_counts = [
            sum(end - start for start, end in text_spans) for text_spans in spans
        ]
        clean_texts = [
            _redact_spans(texts[text_idx].as_py(), text_spans) if text_spans else None
            for text_idx, text_spans in enumerate(spans)
        ]
        return words.sizes, hit_counts, spans, item_ids, clean_texts

    def _runs_of_item_words(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield runs of benchmark-vocabulary words that are long enough to match. Any other word resets the automaton."""
        codes = (
            pc.index_in(words.vocabulary, self._items.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        is_boundary = np.diff(codes >= 0, prepend=False, append=False)
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = (np.diff(boundaries) >= self._shortest) & (
            codes[boundaries[:-1]] >= 0
        )
        starts = boundaries[:-1][is_candidate]
        stops = boundaries[1:][is_candidate]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for text_idx, start, stop in zip(
            text_indices.tolist(), starts.tolist(), stops.tolist(), strict=True
        ):
            yield text_idx, start - int(words.bounds[text_idx]), codes[
                start:stop
            ].tolist()

    @cached_property
    def _automaton(self) -> SuffixAutomaton:
        sequences = [
            item.tolist()
            for item in np.split(self._items.codes, self._items.bounds[1:])[:-1]
        ]
        return SuffixAutomaton(sequences, self._windows)


def _merge_spans(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _redact_spans(text: str, spans: list[tuple[int, int]]) -> str:
    text_bytes = text.encode()
    offsets = word_offsets(text_bytes)
    starts = [0, *(offsets[end_word - 1, 1] for _, end_word in spans)]
    stops = [*(offsets[first_word, 0] for first_word, _ in spans), len(text_bytes)]
    return REDACTION_MARKER.join(
        text_bytes[start:stop].decode()
        for start, stop in zip(starts, stops, strict=True)
    )
