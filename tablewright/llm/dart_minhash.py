"""DartMinHash (Christiani, 2020): MinHash signatures for sparse weighted sets.

Each element defines a unit-rate Poisson process over a weight-by-rank plane, whose points the paper calls darts.
A cell's darts are derived from its hash, so they are the same for every set. A dart hits a set if it lies below the
element's weight in that set. Each dart maps to one coordinate, and the signature stores the lowest-ranked hit per
coordinate. Two sets collide in a coordinate with probability equal to their weighted Jaccard similarity.

Cells are visited only up to the rank at which all coordinates are filled. This takes about ``n + k log k`` steps
for ``n`` units of weight and ``k`` coordinates, versus ``n * k`` for classic MinHash. Cells have unit height, which
suits count weights; the paper uses regions of doubling size to support weights of any magnitude.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tablewright.llm.arrays import (
    mix_hashes,
    parent_indices,
    concat_ranges,
    slice_by_weight,
)

CELLS_PER_BATCH = 1 << 16

# Poisson(1) CDF scaled to the 64-bit hash range. A cell whose hash exceeds entry n has more than n darts.
_DART_COUNT_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


@dataclass(frozen=True)
class WeightedSets:
    """A batch of ``count`` sets, stored as the set index, 64-bit hash and positive weight of each distinct element."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.count)

    def strips(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split elements into unit-weight strips. Return each strip's hash, set index and weight remaining at its start."""
        strip_counts = np.ceil(self.weights).astype(np.int64)
        element_indices = parent_indices(strip_counts)
        levels = concat_ranges(strip_counts)
        return (
            mix_hashes(self.elements[element_indices], levels),
            self.owners[element_indices],
            self.weights[element_indices] - levels,
        )


def compute_dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return the hash of the lowest-ranked dart per set and coordinate. Empty sets get an all-zero signature."""
    min_ranks = np.full((sets.count, num_hashes), np.inf)
    signatures = np.zeros((sets.count, num_hashes), np.uint64)
    strip_hashes, set_indices, remaining_weights = sets.strips()
    total_weights = sets.totals
    unfilled = total_weights > 0
    rank_offsets = np.zeros(sets.count, np.int64)
    num_darts = num_hashes * (math.log(num_hashes) + 1)
    while unfilled.any():
        steps = np.ceil(
            np.divide(
                num_darts, total_weights, out=np.zeros(sets.count), where=unfilled
            )
        ).astype(np.int64)
        for chunk in slice_by_weight(steps[set_indices], CELLS_PER_BATCH):
            chunk_sets = set_indices[chunk]
            strip_indices = parent_indices(steps[chunk_sets])
            start_ranks = concat_ranges(steps[chunk_sets], rank_offsets[chunk_sets])
            cell_hashes = mix_hashes(strip_hashes[chunk][strip_indices], start_ranks)
            _throw_darts(
                cell_hashes,
                start_ranks,
                remaining_weights[chunk][strip_indices],
                chunk_sets[strip_indices],
                min_ranks,
                signatures,
            )
        rank_offsets = rank_offsets + steps
        num_darts = 2 * num_hashes
        unfilled &= np.isinf(min_ranks).any(axis=1)
        active = unfilled[set_indices]
        strip_hashes = strip_hashes[active]
        set_indices = set_indices[active]
        remaining_weights = remaining_weights[active]
    return signatures


def _throw_darts(
    cell_hashes: np.ndarray,
    start_ranks: np.ndarray,
    remaining_weights: np.ndarray,
    set_indices: np.ndarray,
    min_ranks: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Generate darts for the given cells and record each coordinate's lowest-ranked hit so far, in place."""
    dart_counts = sum(
        (cell_hashes > threshold).view(np.uint8) for threshold in _DART_COUNT_CDF
    )
    cell_indices = parent_indices(dart_counts)
    darts = mix_hashes(cell_hashes[cell_indices], concat_ranges(dart_counts))
    if remaining_weights.min() < 1:
        is_hit = mix_hashes(darts) / 2.0**64 < remaining_weights[cell_indices]
        darts = darts[is_hit]
        cell_indices = cell_indices[is_hit]
    num_hashes = min_ranks.shape[1]
    ranks = (
        start_ranks[cell_indices] + (darts >> np.uint64(32)).view(np.int64) / 2.0**32
    )
    slots = set_indices[cell_indices] * num_hashes + (
        (darts & np.uint64(0xFFFFFFFF)).view(np.int64) * num_hashes >> 32
    )
    np.minimum.at(min_ranks.ravel(), slots, ranks)
    is_min = ranks == min_ranks.ravel()[slots]
    signatures.ravel()[slots[is_min]] = mix_hashes(darts[is_min], 1)
