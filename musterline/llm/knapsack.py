"""Choose how many documents of each length to select so that the total length meets a budget."""

from __future__ import annotations

import numpy as np

# Budget reserved for the dynamic programming solver on each successive attempt.
RESERVES = (1 << 12, 1 << 15, 1 << 18, 1 << 21)


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select roughly the same fraction of documents of each length without exceeding the budget.

    Lengths are processed in descending order so shorter documents can absorb the rounding error
    from longer ones.
    """
    selected = np.zeros_like(counts)
    remaining_length = int(lengths @ counts)
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        selected[index] = min(
            int(count * budget / remaining_length + rng.random()),
            count,
            budget // length,
        )
        budget -= length * int(selected[index])
        remaining_length -= length * count
    return selected


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to the budget; ties go to the lower total."""
    max_total = budget + min(budget, int(lengths.max()))
    # Binary splitting: bundles of 1, 2, 4, ... documents can represent any count of a given length.
    bundles = []
    for index, remaining in enumerate(
        np.minimum(counts, max_total // lengths).tolist()
    ):
        size = 1
        while remaining:
            bundles.append((index, min(size, remaining)))
            remaining -= bundles[-1][1]
            size *= 2

    reachable = np.zeros(max_total + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(max_total + 1, np.int32)
    for bundle_index in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        index, size = bundles[bundle_index]
        weight = size * lengths[index]
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], last_bundle[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros_like(counts)
    while total:
        index, size = bundles[last_bundle[total]]
        selected[index] += size
        total -= size * lengths[index]
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length document counts whose total length equals or approximates the budget.

    ``lengths`` must be positive and distinct. Most of the budget is allocated proportionally to
    avoid bias towards long or short documents. The knapsack solver fills the remainder and is
    retried with a larger reserve if it misses the target.
    """
    length_gcd = int(np.gcd.reduce(lengths))
    attempts = []
    for reserve in RESERVES:
        base_counts = _allocate_proportionally(
            lengths, counts, max(budget - reserve, 0), rng
        )
        selected = base_counts + solve_bounded_knapsack(
            lengths, counts - base_counts, budget - int(lengths @ base_counts), rng
        )
        error = abs(budget - int(lengths @ selected))
        attempts.append((error, reserve, selected))
        if 2 * error <= length_gcd or reserve >= budget:
            break
    return min(attempts)[2]
