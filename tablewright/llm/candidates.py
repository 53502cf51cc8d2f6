"""Candidate pair generation for items that share a blocking key, designed for heavily skewed keys.

``entries`` have a ``key``, an ``item`` ID (lower is earlier) and any columns the pair filter needs. Each key's
entries are salted into size-bounded tiles, and pairs are filtered locally within tasks. There are two steps:

1. ``generate_candidates`` searches within each tile and selects at most two partners per item. Verifying these
   resolves almost all of a near-duplicate group, at a cost linear in its size.
2. ``find_remaining_pairs`` compares the unresolved items with every tile of their keys, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    ceil,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_weight,
)
from tablewright.llm.batches import add_computed_columns, to_record_batch, store
from tablewright.llm.bundles import bundle_entries, unbundle_entries
from tablewright.operators.joins import lookup_join
from tablewright.schema import runtime_schema

# Takes entries and their block IDs. For potentially similar pairs within a block, yields the row indices of
# both entries and a similarity score from 0 to 1.
PairFilter = Callable[
    [pa.RecordBatch, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]

BYTES_PER_CALL = 2 << 20


def assign_item_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Materialize ``df`` with an ``item`` ID that increases with ``order_by``, which must not have ties."""
    return store(
        df.orderBy(*order_by).withColumn("item", monotonically_increasing_id())
    )


def iter_pair_batches(
    pair_counts: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index ``i`` with the next ``pair_counts[i]`` indices, yielding the pairs in size-bounded batches."""
    for chunk in slice_by_weight(pair_counts, batch_size):
        yield parent_indices(pair_counts[chunk]) + chunk.start, concat_ranges(
            pair_counts[chunk], np.arange(chunk.start, chunk.stop) + 1
        )


def generate_candidates(
    entries: DataFrame,
    pair_filter: PairFilter,
    rows_per_tile: int,
    rare_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return each ``item`` that may have a match, with its earliest and its most similar earlier ``partners``.

    An omitted item is guaranteed to have no match: none of its keys was ``split``, and no pair passed the filter.
    Keys known to fit in one tile don't need counting. Callers can omit them from ``entries`` and pass them as
    ``rare_keys_df``, in the input format of ``bundle_entries``. The filter receives those entries in arbitrary order.
    """
    key_counts = entries.groupBy("key").count()
    hot_keys = store(
        key_counts.select(
            "key", _tile_count(col("count"), rows_per_tile).alias("tiles")
        ).where("tiles > 1")
    )
    tiled_df = lookup_join(entries, hot_keys, ["key"], "left")
    block_id = when(col("tiles").isNull(), col("key")).otherwise(
        xxhash64("key", _tile_id("tiles"))
    )
    salted_df = tiled_df.withColumns(
        {"block": block_id, "split": col("tiles").isNotNull()}
    ).drop("key", "tiles")
    columns = (
        "item bigint, split boolean, earliest bigint, closest bigint, closeness double"
    )
    candidates_df = _map_blocks(
        salted_df, partial(_generate_block_candidates, pair_filter=pair_filter), columns
    )
    if rare_keys_df is not None:
        process_bundles = partial(_generate_bundle_candidates, pair_filter=pair_filter)
        candidates_df = candidates_df.union(
            _map_blocks(bundle_entries(rare_keys_df), process_bundles, columns)
        )
    partners = array_distinct(
        array_compact(array(F.min("earliest"), max_by("closest", "closeness")))
    )
    partners_df = candidates_df.groupBy("item").agg(
        partners.alias("partners"), bool_or("split").alias("split")
    )
    return store(partners_df, rows_per_batch=rows_per_tile)


def find_remaining_pairs(
    entries: DataFrame,
    pair_filter: PairFilter,
    rows_per_tile: int,
    *,
    later_partners: bool,
) -> DataFrame:
    """Return distinct pairs of an unresolved (``open``) ``item`` and a ``partner`` from another ``cluster``.

    Partners are earlier items with the same key, plus later ones if ``later_partners`` is set. Each tile of
    unresolved entries is compared with each tile of all entries, so if few are unresolved, only those are replicated.
    """
    key_counts = entries.groupBy("key").agg(
        count_if("open").alias("opened"), count("*").alias("size")
    )
    grid_sizes = key_counts.where("opened > 0 AND size > 1").select(
        "key",
        _tile_count(col("opened"), rows_per_tile).alias("height"),
        _tile_count(col("size"), rows_per_tile).alias("width"),
    )
    tiled_df = lookup_join(entries, store(grid_sizes), ["key"])

    def build_cell(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            xxhash64("key", row, column).alias("block"), lit(is_probe).alias("asks")
        )

    partner_cells = transform(
        _all_tile_ids("height"), lambda row: build_cell(row, _tile_id("width"), False)
    )
    probe_cells = transform(
        _all_tile_ids("width"),
        lambda column: build_cell(_tile_id("height"), column, True),
    )
    cells = when(col("open"), concat(partner_cells, probe_cells)).otherwise(
        partner_cells
    )
    replicated_df = tiled_df.select("*", inline(cells)).drop(
        "key", "open", "height", "width"
    )
    find_pairs = partial(
        _find_remaining_block_pairs,
        pair_filter=pair_filter,
        later_partners=later_partners,
    )
    return store(
        _map_blocks(
            replicated_df, find_pairs, "item bigint, partner bigint"
        ).distinct(),
        rows_per_batch=rows_per_tile,
    )


def verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    similarity: Callable[[pa.Array, pa.Array], np.ndarray],
    threshold: float,
) -> DataFrame:
    """Keep the (``item``, ``partner``) pairs whose ``texts`` (``item``, ``text``) meet the similarity threshold."""
    partner_text_df = lookup_join(
        pairs, texts.selectExpr("item AS partner", "text AS partner_text"), ["partner"]
    )
    text_pairs_df = lookup_join(partner_text_df, texts.select("item", "text"), ["item"])
    scored_df = add_computed_columns(
        text_pairs_df,
        ["text", "partner_text"],
        lambda *arrays: [similarity(*arrays)],
        "similarity double",
    )
    return scored_df.where(col("similarity") >= threshold).select("item", "partner")


def _tile_count(row_count: Column, rows_per_tile: int) -> Column:
    return ceil(row_count / rows_per_tile)


def _tile_id(tile_count_col: str) -> Column:
    return pmod(xxhash64("key", "item"), col(tile_count_col))


def _all_tile_ids(tile_count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(tile_count_col) - 1)


def _map_blocks(entries: DataFrame, function: Callable, columns: str) -> DataFrame:
    """Apply ``function`` to batches of complete blocks. Most blocks are small, so batching amortizes call overhead."""
    schema = runtime_schema(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_block(batches):
            for result in function(
                batch, parent_indices(np.diff(run_offsets(batch["block"].to_numpy())))
            ):
                yield to_record_batch(result, arrow_schema)

    return (
        entries.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(process_batches, schema)
    )


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= BYTES_PER_CALL:
            combined = pa.concat_batches(buffer)
            last_block_start = run_offsets(combined["block"].to_numpy())[-2]
            buffer = [combined[last_block_start:]]
            if last_block_start:
                yield combined[:last_block_start]
    if buffer:
        yield pa.concat_batches(buffer)


def _generate_block_candidates(
    entries: pa.RecordBatch, blocks: np.ndarray, pair_filter: PairFilter
) -> Iterator[tuple]:
    items = entries["item"].to_numpy()
    is_split = entries["split"].to_numpy(zero_copy_only=False)
    is_candidate = is_split.copy()
    earliest = items.copy()
    closest = items.copy()
    best_scores = np.full(len(items), -1.0)
    for left, right, scores in pair_filter(entries, blocks):
        items_differ = items[left] != items[right]
        left = left[items_differ]
        right = right[items_differ]
        scores = scores[items_differ]
        is_candidate[left] = is_candidate[right] = True
        later_indices = np.where(items[left] > items[right], left, right)
        partners = np.minimum(items[left], items[right])
        np.minimum.at(earliest, later_indices, partners)
        np.maximum.at(best_scores, later_indices, scores)
        is_best = scores == best_scores[later_indices]
        closest[later_indices[is_best]] = partners[is_best]
    partner_columns = (
        pa.array(values[is_candidate], mask=best_scores[is_candidate] < 0)
        for values in (earliest, closest, best_scores)
    )
    yield items[is_candidate], is_split[is_candidate], *partner_columns


def _generate_bundle_candidates(
    bundles: pa.RecordBatch, _: np.ndarray, pair_filter: PairFilter
) -> Iterator[tuple]:
    entries = unbundle_entries(bundles)
    unsplit_entries = entries.append_column("split", pa.repeat(False, len(entries)))
    return _generate_block_candidates(
        unsplit_entries, entries["key"].to_numpy().astype(np.int64), pair_filter
    )


def _find_remaining_block_pairs(
    entries: pa.RecordBatch,
    blocks: np.ndarray,
    pair_filter: PairFilter,
    later_partners: bool,
) -> Iterator[tuple]:
    items = entries["item"].to_numpy()
    clusters = entries["cluster"].to_numpy()
    is_probe = entries["asks"].to_numpy(zero_copy_only=False)
    for left, right, _ in pair_filter(entries, blocks):
        probe_indices = np.where(is_probe[left], left, right)
        partner_indices = np.where(is_probe[left], right, left)
        is_eligible = (is_probe[left] != is_probe[right]) & (
            clusters[left] != clusters[right]
        )
        is_eligible &= later_partners | (items[partner_indices] < items[probe_indices])
        yield items[probe_indices[is_eligible]], items[partner_indices[is_eligible]]
