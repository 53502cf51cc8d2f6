"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

Each line is represented as its set of lowercased words, sorted by ascending frequency. Two sets with a high Jaccard
similarity share one of their first few words, so lines are shuffled by those words only (the prefix filter). Within
a task, the length and positional filters (Xiao et al., 2008) and a bitmap bound prune pairs that cannot meet the
threshold. The few remaining candidates are verified on their words. None of the filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tablewright.llm.arrays import (
    sizes_to_offsets,
    mix_hashes,
    parent_indices,
    pack_bytes,
    pack_lists,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from tablewright.llm.batches import (
    add_computed_columns,
    map_slices,
    store,
    materialize_with_cleanup,
)
from tablewright.llm.bitmaps import EPSILON, Bitmaps, max_symmetric_difference
from tablewright.llm.candidates import (
    iter_pair_batches,
    assign_item_ids,
    generate_candidates,
    find_remaining_pairs,
    verify_pairs,
)
from tablewright.llm.documents import KEY_TYPE, Corpus, unpack_rows, pack_rows
from tablewright.llm.rarity import quantize_counts, build_word_frequency_table
from tablewright.llm.words import split_unicode_words, hash_words
from tablewright.plans.lineage import with_column_no_inline
from tablewright.storage import unique_name

TILE_ROWS = 4096
PAIRS_PER_BATCH = 1 << 16

# Bitmap bits per word by which matching lines may differ. The coarse bitmap is copied to every prefix word of every
# line, so it is only large enough to prune unrelated lines. The fine one is for the few lines that need a second pass.
COARSE_BITS, FINE_BITS = 4, 20
MAX_BITMAP_PARTS = 128

_SKETCH_COLUMNS = "size int, rare_words int, rare_keys binary, prefix array<int>, bitmap binary, high bigint, low bigint"


def deduplicate_lines(
    docs: DataFrame, threshold: float = 0.8, min_words: int = 1
) -> DataFrame:
    """Remove lines from ``text`` whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on ``\\n`` and ordered by ``doc_id``, nulls last, then by position. The earlier line may
    be in the same document, and counts even if it is itself removed. Lines with fewer than ``min_words``
    distinct words, such as empty lines, are always kept and never match.

    Returns every row with ``n_lines`` and ``n_removed`` added. A null text stays null and has no lines. Rows with
    the same id and text are one document and get the same result; ``Corpus`` orders other rows that share an id.
    An empty text is one empty line, and lines are compared without truncation. Existing columns with the output
    names are overwritten, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    corpus = Corpus.of(docs)
    retained_col = unique_name("kept")
    lines_col = unique_name("lines")
    filters = _LineFilters(
        build_word_frequency_table(docs), threshold, max(min_words, 1)
    )
    retained_df = materialize_with_cleanup(
        lambda: _get_retained_line_numbers(corpus, filters)
    )
    joined = corpus.attach(retained_df.toDF("doc", retained_col))
    retained_lines = transform(
        coalesce(retained_col, array().cast("array<int>")),
        lambda line_no: get(lines_col, line_no),
    )
    output_cols = {
        "text": when(col("text").isNotNull(), array_join(retained_lines, "\n")),
        "n_lines": _size_or_zero(lines_col),
        "n_removed": _size_or_zero(lines_col) - _size_or_zero(retained_col),
    }
    with_lines = with_column_no_inline(
        joined.drop("n_lines", "n_removed"), lines_col, split("text", "\n")
    )
    return with_lines.withColumns(output_cols).drop(retained_col, lines_col)


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, min_words: int = 1
) -> DataFrame:
    """Like ``deduplicate_lines``, but return only the input columns and drop rows whose words were all removed."""
    deduplicated = deduplicate_lines(pack_rows(docs, "doc_id"), threshold, min_words)
    retained_df = deduplicated.where(
        (col("n_removed") == 0) | col("text").rlike(r"[\p{L}\p{N}]")
    )
    return unpack_rows(retained_df, changed="n_removed > 0")


def word_set_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the word-set Jaccard similarity of each pair of texts, or 0 if neither has any words."""
    words = split_unicode_words(pa.concat_arrays([left, right]))
    text_word_keys = _sorted_unique(words.owners << 32 | words.codes)
    pair_indices = (text_word_keys >> 32) % len(left)
    total_sizes = np.bincount(pair_indices, minlength=len(left))
    union_sizes = np.bincount(
        _sorted_unique(pair_indices << 32 | text_word_keys & 0xFFFFFFFF) >> 32,
        minlength=len(left),
    )
    return (total_sizes - union_sizes) / np.maximum(union_sizes, 1)


@dataclass(frozen=True)
class _LineFilters:
    """The word frequencies and thresholds that tasks use to sketch lines and prune candidate pairs."""

    rarity: np.ndarray
    threshold: float
    least_words: int

    def sketch_lines_of(self, doc_keys: pa.Array, texts: pa.Array) -> tuple:
        lines = pc.split_pattern(texts, "\n")
        line_counts = pc.list_value_length(lines).fill_null(0).to_numpy()
        sketches = self.sketch(
            lines.flatten(), COARSE_BITS, rare_below=quantize_counts(TILE_ROWS)
        )
        return (
            doc_keys.take(parent_indices(line_counts)),
            concat_ranges(line_counts),
            *sketches,
        )

    def sketch(
        self, lines: pa.Array, bits: int = FINE_BITS, rare_below: int = 0
    ) -> tuple:
        """Return each line's distinct word count, prefix, bitmap and 128-bit fingerprint.

        Leading prefix words with a frequency level below ``rare_below`` are counted and returned separately.
        """
        words, word_counts = hash_words(lines)
        codes, hashes = pd.factorize(words, size_hint=len(words) // 3)
        levels = self.rarity[hashes % np.uint64(len(self.rarity))]
        hash_order = np.argsort(hashes)
        frequency_order = hash_order[np.argsort(levels[hash_order], kind="stable")]
        ranks = np.empty_like(hash_order)
        hashes, ranks[frequency_order] = hashes[frequency_order], np.arange(len(ranks))
        line_keys = np.arange(len(lines) + 1) << 32
        line_word_keys = _sorted_unique(
            np.repeat(line_keys[:-1], word_counts) | ranks[codes]
        )
        line_indices = line_word_keys >> 32
        codes = line_word_keys & 0xFFFFFFFF
        offsets = np.searchsorted(line_word_keys, line_keys)

        starts = offsets[:-1]
        sizes = np.diff(offsets)
        tokens = hashes[codes]
        rehashed = mix_hashes(hashes)[codes]
        min_overlap = np.ceil(self.threshold * sizes - EPSILON).astype(np.int64)
        prefix_lengths = np.where(sizes < self.least_words, 0, sizes - min_overlap + 1)
        first_common = np.searchsorted(
            line_word_keys, line_keys[:-1] | np.count_nonzero(levels < rare_below)
        )
        n_rare = np.minimum(first_common - starts, prefix_lengths)
        bitmap_widths = bits * max_symmetric_difference(2 * sizes, self.threshold)
        return (
            sizes,
            n_rare,
            pack_bytes(
                tokens[concat_ranges(n_rare, starts)].astype(np.int32),
                sizes_to_offsets(n_rare),
            ),
            pack_lists(
                tokens[concat_ranges(prefix_lengths - n_rare, starts + n_rare)].astype(
                    np.int32
                ),
                prefix_lengths - n_rare,
            ),
            Bitmaps.of_sets(
                rehashed, line_indices, bitmap_widths, MAX_BITMAP_PARTS
            ).to_arrow(),
            *(
                reduce_lists(np.add, token_hashes, offsets).view(np.int64)
                for token_hashes in (tokens, rehashed)
            ),
        )

    def possible_pairs(
        self, entries: pa.RecordBatch, blocks: np.ndarray
    ) -> Iterator[tuple]:
        """Yield candidate pairs that can meet the threshold, assuming the blocking key is their first shared word."""
        sizes = entries["size"].to_numpy().astype(np.int64)
        suffix_lengths = sizes - entries["position"].to_numpy()
        bitmaps = Bitmaps.from_arrow(entries["bitmap"])
        order = np.argsort(blocks << 32 | sizes)
        blocks = blocks[order]
        sizes = sizes[order]
        suffix_lengths = suffix_lengths[order]
        folded = bitmaps.folded()[order]

        # The overlap cannot exceed the suffix starting at this word, which also bounds the size of a matching line.
        max_sizes = np.clip(
            suffix_lengths * (1 + 1 / self.threshold) - sizes + EPSILON, 0, 1 << 31
        ).astype(np.int64)
        stops = np.searchsorted(blocks << 32 | sizes, blocks << 32 | max_sizes, "right")
        for left, right in iter_pair_batches(
            np.maximum(stops - np.arange(len(order)) - 1, 0), PAIRS_PER_BATCH
        ):
            total_sizes = sizes[left] + sizes[right]
            max_diffs = max_symmetric_difference(total_sizes, self.threshold)
            mask = (total_sizes - 2 * suffix_lengths[right] <= max_diffs) & (
                np.bitwise_count(folded[left] ^ folded[right]) <= max_diffs
            )
            left = order[left[mask]]
            right = order[right[mask]]
            total_sizes = total_sizes[mask]
            max_diffs = max_diffs[mask]
            bitmap_diffs = bitmaps.differences(left, right)
            mask = bitmap_diffs <= max_diffs
            yield left[mask], right[mask], 1 - bitmap_diffs[mask] / total_sizes[mask]


def _get_retained_line_numbers(corpus: Corpus, filters: _LineFilters) -> DataFrame:
    lines = _sketch_distinct_lines(corpus, filters)
    retained_lines = lines.join(
        _find_near_duplicate_lines(corpus, lines, filters), "item", "left_anti"
    )
    return retained_lines.groupBy("doc").agg(
        sort_array(collect_list("line_no")).alias("line_numbers")
    )


def _sketch_distinct_lines(corpus: Corpus, filters: _LineFilters) -> DataFrame:
    """Return sketches for the first occurrence of each word set and for every line too short to compare."""
    lines = map_slices(
        corpus.texts,
        filters.sketch_lines_of,
        f"doc {KEY_TYPE}, line_no int, {_SKETCH_COLUMNS}",
    )
    short_line_key = when(col("size") < filters.least_words, struct("doc", "line_no"))
    first_line = F.min(struct(*lines.drop("high", "low").columns)).alias("first")
    # Leading with the id does not change the order, but Spark sorts faster on a numeric key than on a struct.
    sort_keys = [asc_nulls_last("doc.doc_id"), "doc", "line_no"]
    return assign_item_ids(
        lines.groupBy("high", "low", short_line_key).agg(first_line).select("first.*"),
        sort_keys,
    )


def _find_near_duplicate_lines(
    corpus: Corpus, lines: DataFrame, filters: _LineFilters
) -> DataFrame:
    """Return the ``item`` id of each line that is a near-duplicate of an earlier line."""
    rare_entries = lines.selectExpr("item", "size", "bitmap", "rare_keys AS keys")
    candidates = generate_candidates(
        _build_prefix_entries(lines), filters.possible_pairs, TILE_ROWS, rare_entries
    )
    texts = store(
        _fetch_line_texts(corpus, lines.join(candidates, "item", "left_semi"))
    )
    candidate_pairs = candidates.select("item", explode("partners").alias("partner"))
    matched = store(
        verify_pairs(candidate_pairs, texts, word_set_similarity, filters.threshold)
        .select("item")
        .distinct()
    )

    unresolved = candidates.where("split OR size(partners) > 0").join(
        matched, "item", "left_anti"
    )
    sketches = add_computed_columns(
        texts, ["text"], filters.sketch, _SKETCH_COLUMNS
    ).drop("text", "rare_keys", "high", "low")
    flagged = store(
        sketches.join(
            unresolved.select("item", lit(True).alias("open")), "item", "left"
        ).fillna(False)
    )
    entries = _build_prefix_entries(flagged, col("open"), col("item").alias("cluster"))
    remaining_pairs = find_remaining_pairs(
        entries, filters.possible_pairs, TILE_ROWS, later_partners=False
    )
    return store(
        matched.union(
            verify_pairs(
                remaining_pairs, texts, word_set_similarity, filters.threshold
            ).select("item")
        )
    )


def _build_prefix_entries(lines: DataFrame, *extra_cols: Column) -> DataFrame:
    entries = lines.select(
        "item",
        "size",
        "bitmap",
        *extra_cols,
        "rare_words",
        posexplode("prefix").alias("position", "key"),
    )
    return entries.withColumn("position", col("rare_words") + col("position")).drop(
        "rare_words"
    )


def _fetch_line_texts(corpus: Corpus, lines: DataFrame) -> DataFrame:
    """Fetch the ``text`` of each line's ``item``, splitting each document once."""
    lines_by_doc = lines.groupBy("doc").agg(
        collect_list(struct("item", "line_no")).alias("wanted")
    )
    with_lines = with_column_no_inline(
        corpus.with_texts(lines_by_doc), "lines", split("text", "\n")
    )
    return with_lines.selectExpr(
        "inline(transform(wanted, line -> (line.item, lines[line.line_no] AS text)))"
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def _size_or_zero(array_col: str) -> Column:
    return coalesce(array_size(array_col), lit(0)).cast("bigint")
