"""Pack the entries of rare keys into fewer rows for shuffling, since per-row overhead dominates for narrow rows.

Keys are hash-partitioned into size-bounded blocks, and the block count grows with the data. A bundle is a row
holding entries from one block. Each column other than ``block`` concatenates one field of those entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pack_bytes,
    concat_ranges,
    run_offsets,
    slice_by_weight,
)
from tablewright.llm.batches import to_record_batch
from tablewright.llm.words import get_text_buffers
from tablewright.schema import runtime_schema

# A task unpacks one block at a time, and packs up to PACKED_AT_ONCE bytes of entries at a time.
BLOCK_BYTES = 4 << 20
PACKED_AT_ONCE = 8 << 20
BUNDLE_BYTES = 4 << 10

# With fewer blocks, hash partitioning would skew the load across tasks.
LEAST_BLOCKS_PER_TASK = 16

_FIELDS = {
    "item": "<i8",
    "size": "<i4",
    "position": "<i4",
    "key": "<i4",
    "width": "<u2",
}
_ENTRY_BYTES = sum(np.dtype(dtype).itemsize for dtype in _FIELDS.values())


def bundle_entries(items: DataFrame) -> DataFrame:
    """Create one entry per key of each ``item``, with its ``size`` and ``bitmap``, and pack the entries into bundles.

    ``keys`` holds packed 32-bit integers. All entries of a key go to the same ``block``, so hot keys must be excluded.
    """
    total_bytes = (
        items.agg(
            F.sum(expr("length(keys) DIV 4") * (length("bitmap") + _ENTRY_BYTES))
        ).first()[0]
        or 0
    )
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(
        LEAST_BLOCKS_PER_TASK * num_partitions, total_bytes // BLOCK_BYTES + 1
    )
    schema = runtime_schema(
        ", ".join(
            ["block bigint", *(f"{name} binary" for name in [*_FIELDS, "bitmap"])]
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(_pack_bundles(batch, num_blocks), arrow_schema)
            for batch in _rebatch_by_bytes(batches)
        )

    return items.mapInArrow(process_batches, schema)


def unbundle_entries(bundles: pa.RecordBatch) -> pa.RecordBatch:
    """Unpack bundles into one row per entry, with its ``key`` and that key's ``position`` in the item's keys."""
    fields = {
        name: get_text_buffers(bundles[name])[0].view(dtype)
        for name, dtype in _FIELDS.items()
    }
    bitmaps = pack_bytes(
        get_text_buffers(bundles["bitmap"])[0],
        sizes_to_offsets(fields.pop("width").astype(np.int64)),
    )
    return pa.record_batch({**fields, "bitmap": bitmaps})


def _rebatch_by_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch items by the byte size of their entries. Larger batches produce fuller bundles."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        key_counts = pc.binary_length(batch["keys"]).to_numpy().astype(np.int64) // 4
        item_bytes = key_counts * (
            pc.binary_length(batch["bitmap"]).to_numpy() + _ENTRY_BYTES
        )
        batch = batch.filter(key_counts > 0)
        item_bytes = item_bytes[key_counts > 0]
        for chunk in slice_by_weight(item_bytes, PACKED_AT_ONCE):
            if buffer and buffered_bytes + item_bytes[chunk].sum() > PACKED_AT_ONCE:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[chunk])
            buffered_bytes += item_bytes[chunk].sum()
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_bundles(items: pa.RecordBatch, num_blocks: int) -> tuple:
    key_bytes, key_offsets = get_text_buffers(items["keys"])
    keys = key_bytes.view(np.int32)
    key_counts = np.diff(key_offsets) // 4
    sort_keys = np.sort(
        (keys.view(np.uint32) % num_blocks).astype(np.int64) << 32
        | np.arange(len(keys))
    )
    block_ids = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    entries = items.select(["item", "size", "bitmap"]).take(
        parent_indices(key_counts)[order]
    )
    bitmaps, bitmap_offsets = get_text_buffers(entries["bitmap"])
    fields = (
        entries["item"],
        entries["size"],
        concat_ranges(key_counts)[order],
        keys[order],
        np.diff(bitmap_offsets),
    )

    bundle_offsets = run_offsets(
        block_ids << 32
        | (bitmap_offsets[:-1] + _ENTRY_BYTES * np.arange(len(keys))) // BUNDLE_BYTES
    )
    packed_fields = [
        pack_bytes(values, bundle_offsets)
        for values in map(np.asarray, fields, _FIELDS.values())
    ]
    return (
        block_ids[bundle_offsets[:-1]],
        *packed_fields,
        pack_bytes(bitmaps, bitmap_offsets[bundle_offsets]),
    )
