"""Bin packing on a length histogram, whose size depends on bin capacity rather than corpus size.

Uses the reduction from Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990), applied to all items of the same length at once.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A layout of (item length, item count) runs shared by ``times`` identical bins."""

    runs: tuple[tuple[int, int], ...]
    times: int


def _largest_partners(
    sizes: np.ndarray, counts: np.ndarray, free_space: int
) -> np.ndarray:
    """For each size, return the largest other item of at most that size that fits with it, or 0."""
    limit = np.minimum(free_space - sizes, sizes - (counts[sizes] < 2))
    return np.concatenate([[0], sizes])[np.searchsorted(sizes, limit, side="right")]


def find_dominant_set(length: int, counts: np.ndarray) -> list[int] | None:
    """Return up to three items, one of ``length``, that share a bin in an optimal packing, or None.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of a separate
    item of A. A set that dominates all sets with the given item can be fixed without losing optimality.
    """
    free_space = len(counts) - 1 - length
    other_counts = counts.copy()
    other_counts[length] -= 1
    sizes = np.flatnonzero(other_counts[: free_space + 1])
    if not len(sizes):
        return [length]
    largest = int(sizes[-1])
    if largest == free_space:
        return [length, largest]
    smallest = np.repeat(sizes[:3], np.minimum(other_counts[sizes[:3]], 3))[:3]
    if len(smallest) == 3 and smallest.sum() <= free_space:
        return None
    # No three items fit in the remaining space, so only pairs need to be checked.
    partners = _largest_partners(sizes, other_counts, free_space)
    second = int(partners[-1])
    if np.all((partners <= second) | (sizes + partners <= largest)):
        return [length, largest, second] if second else [length, largest]
    return None


def reduce_by_dominance(histogram: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Pack dominant sets until none remain. Return their bin patterns and the remaining histogram.

    ``histogram[n]`` is the number of items of length n, up to the bin capacity. A set stays dominant
    when other items are removed, so it is packed as many times as the item counts allow.
    """
    counts, patterns = histogram.copy(), []
    while True:
        previous_count = len(patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (items := find_dominant_set(length, counts)):
                runs = tuple(sorted(Counter(items).items(), reverse=True))
                num_bins = min(int(counts[size]) // per_bin for size, per_bin in runs)
                for size, per_bin in runs:
                    counts[size] -= per_bin * num_bins
                patterns.append(BinPattern(runs, num_bins))
        if len(patterns) == previous_count:
            return patterns, counts


def best_fit_decreasing(histogram: np.ndarray) -> list[BinPattern]:
    """Pack items longest first, placing each in the bin where it leaves the least free space."""
    capacity = len(histogram) - 1
    by_space: dict[int, list[BinPattern]] = {
        capacity: [BinPattern((), int(histogram.sum()))]
    }
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            space = min(free for free in by_space if free >= length)
            runs, num_bins = by_space[space].pop()
            # A bin that just received an item remains the best fit for as long as another one fits.
            per_bin = min(space // length, remaining)
            used = min(num_bins, remaining // per_bin)
            remaining -= used * per_bin
            if used < num_bins:
                by_space[space].append(BinPattern(runs, num_bins - used))
            if not by_space[space]:
                del by_space[space]
            by_space.setdefault(space - per_bin * length, []).append(
                BinPattern((*runs, (length, per_bin)), used)
            )
    return [
        pattern
        for space in sorted(by_space)
        for pattern in by_space[space]
        if pattern.runs
    ]
