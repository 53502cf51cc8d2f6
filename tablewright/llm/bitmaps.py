"""Bitmap filter that bounds the size of the symmetric difference of two sets (Sandes, Teodoro and Melo, 2020).

Each element toggles one bit, selected by its hash. The Hamming distance between two bitmaps is therefore a lower
bound on the size of the symmetric difference, and a tight one when that size is small relative to the bitmap width.
The number of 64-bit words per bitmap is a power of two, so a wider bitmap can be XOR-folded onto a narrower one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    slice_by_weight,
)
from tablewright.llm.words import get_text_buffers

PARTS_PER_BATCH = 1 << 16

# Tolerance that prevents floating-point rounding from filtering out a valid pair.
EPSILON = 1e-6


def max_symmetric_difference(total_size: np.ndarray, threshold: float) -> np.ndarray:
    """Return the largest symmetric difference at which two sets of this combined size meet a Jaccard threshold."""
    return total_size - 2 * np.ceil(
        total_size * (threshold / (1 + threshold)) - EPSILON
    )


@dataclass(frozen=True)
class Bitmaps:
    """Variable-width bitmaps in a flat array of 64-bit words. Bitmap ``i`` is ``parts[bounds[i]:bounds[i + 1]]``."""

    parts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sets(
        cls,
        hashes: np.ndarray,
        set_indices: np.ndarray,
        min_bits: np.ndarray,
        max_words: int,
    ) -> Bitmaps:
        widths = 1 << np.ceil(np.log2(np.clip(min_bits / 64, 1, max_words))).astype(
            np.int64
        )
        offsets = sizes_to_offsets(widths)
        word_indices = offsets[set_indices] + (
            (hashes >> np.uint64(6)).view(np.int64) & (widths[set_indices] - 1)
        )
        words = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(words, word_indices, np.uint64(1) << (hashes & np.uint64(63)))
        return cls(words, offsets)

    @classmethod
    def from_arrow(cls, packed: pa.Array) -> Bitmaps:
        data, offsets = get_text_buffers(packed)
        return cls(data.view(np.uint64), offsets // 8)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds * 8), pa.py_buffer(self.parts)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def folded(self) -> np.ndarray:
        """XOR-fold each bitmap into one 64-bit word, giving a looser bound that is much faster to check."""
        return reduce_lists(np.bitwise_xor, self.parts, self.bounds)

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distance for each pair of bitmaps."""
        widths = np.diff(self.bounds)
        distances = np.zeros(len(left), np.int64)
        narrow, wide = np.where(
            widths[left] <= widths[right], [left, right], [right, left]
        )
        for chunk in slice_by_weight(widths[wide], PARTS_PER_BATCH):
            min_widths = widths[narrow[chunk]]
            max_widths = widths[wide[chunk]]
            offsets = sizes_to_offsets(min_widths)
            pair_indices = parent_indices(max_widths)
            xor_words = self.parts[
                concat_ranges(min_widths, self.bounds[narrow[chunk]])
            ]
            word_indices = offsets[pair_indices] + (
                concat_ranges(max_widths) & (min_widths[pair_indices] - 1)
            )
            np.bitwise_xor.at(
                xor_words,
                word_indices,
                self.parts[concat_ranges(max_widths, self.bounds[wide[chunk]])],
            )
            distances[chunk] = reduce_lists(
                np.add, np.bitwise_count(xor_words).astype(np.int64), offsets
            )
        return distances
