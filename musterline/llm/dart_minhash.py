"""Weighted MinHash signatures, based on Christiani, "DartMinHash: fast sketching for weighted sets".

Each element's hash seeds a Poisson process of points ("darts") on a weight-by-rank plane, averaging
one per unit area. A dart hits a set if it falls below the element's weight in that set. Each dart
maps to one signature coordinate, which keeps the lowest-ranked hit, so the probability that two
sets agree on a coordinate equals their weighted Jaccard similarity. Only about k log k darts are
generated per set, whereas classic MinHash hashes every element k times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from musterline.llm.arrays import GOLDEN_GAMMA, expand_counts, mix64

# Lookup table from 16 random bits to the number of darts in a unit-area cell (Poisson with mean 1).
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """A batch of sets, stored as parallel arrays of each element's ``row``, hash and positive weight."""

    row: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    rows: int

    def where(self, mask: np.ndarray) -> WeightedSets:
        """Return the elements selected by ``mask``."""
        return WeightedSets(
            self.row[mask], self.element[mask], self.weight[mask], self.rows
        )

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.row, self.weight, self.rows)


def _hits_in_region(
    sets: WeightedSets, limits: np.ndarray, weight_exp: int, rank_exp: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row, rank and random bits of the dart hits in one region of each element's plane.

    The region is 2**weight_exp wide and 2**rank_exp high. It is split into unit-area cells, shaped
    so that few are needed to cover the area below an element's weight and its set's rank limit.
    """
    left = 2.0**weight_exp - 1
    bottom = 2.0**rank_exp - 1
    width = 2.0 ** (weight_exp - rank_exp)
    height = 2.0 ** (rank_exp - weight_exp)
    column_span = (sets.weight - left) / width
    num_columns = np.minimum(np.ceil(column_span), 2**rank_exp).astype(np.int64)
    num_levels = np.minimum(
        np.ceil((limits[sets.row] - bottom) / height), 2**weight_exp
    ).astype(np.int64)
    element_idx, cell_idx = expand_counts(num_columns * num_levels)
    level, column = np.divmod(cell_idx, num_columns[element_idx])
    salt = mix64(
        np.array([(seed << 16 | weight_exp << 8 | rank_exp) % 2**64], np.uint64)
    )
    cell_hashes = mix64(
        (sets.element ^ salt)[element_idx]
        + (level << 32 | column).view(np.uint64) * GOLDEN_GAMMA
    )
    dart_counts = _POISSON_DART_COUNTS[cell_hashes.astype(np.uint16)]
    row = sets.row[element_idx]
    weight_cutoff = (column_span[element_idx] - column) * (1 << 16)

    active = np.flatnonzero(dart_counts)
    for dart_idx in range(int(dart_counts.max(initial=0))):
        active = active[dart_counts[active] > dart_idx]
        bits = mix64(cell_hashes[active] + np.uint64(dart_idx))
        rank = bottom + (level[active] + (bits >> 32) * 2.0**-32) * height
        is_hit = ((bits >> 16).astype(np.uint16) < weight_cutoff[active]) & (
            rank < limits[row[active]]
        )
        yield row[active[is_hit]], rank[is_hit], bits[is_hit]


def _generate_hits(
    sets: WeightedSets, limits: np.ndarray, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all dart hits below each set's rank limit, scanning regions that double in size."""
    weight_exp = 0
    while len(sets.row):
        active_sets, rank_exp = sets, 0
        while len(active_sets.row):
            yield from _hits_in_region(active_sets, limits, weight_exp, rank_exp, seed)
            rank_exp += 1
            active_sets = active_sets.where(limits[active_sets.row] > 2**rank_exp - 1)
        weight_exp += 1
        sets = sets.where(sets.weight > 2**weight_exp - 1)


def compute_signatures(sets: WeightedSets, size: int, seed: int = 0) -> np.ndarray:
    """Return each set's minimum dart rank in each of ``size`` coordinates; infinity for empty sets."""
    min_ranks = np.full((sets.rows, size), np.inf)
    total_weights = sets.totals()
    expected_darts = size * (math.log(size) + 2)
    while len(sets.row):
        limits = expected_darts / np.where(total_weights > 0, total_weights, 1)
        for row, rank, bits in _generate_hits(sets, limits, seed):
            coordinate = bits.astype(np.uint16).astype(np.int64) * size >> 16
            np.minimum.at(min_ranks.reshape(-1), row * size + coordinate, rank)
        # Retry with a higher rank limit for the few sets that still have an unfilled coordinate.
        sets = sets.where(np.isinf(min_ranks).any(axis=1)[sets.row])
        expected_darts = expected_darts * 1.5
    return min_ranks


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeded with the band index so keys differ across bands."""
    banded = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = mix64(np.arange(num_bands))[None, :]
    for values in banded.transpose(2, 0, 1):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)
