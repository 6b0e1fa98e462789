"""Bounded subset sum: choose how many items of each length to select to meet a length budget."""

import numpy as np

# Minimum budget reserved for dynamic programming, so it has enough slack to find an exact sum.
_MIN_REMAINDER = 1 << 14


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many of the ``counts`` items of each length to select to total about ``budget``.

    Most of the budget is allocated in proportion to the counts, which preserves the length
    distribution. Only the remainder is solved exactly, so the cost depends on the maximum length
    rather than the budget. Lengths must be positive and should be shuffled, since earlier ones
    are preferred.
    """
    total_length = int(lengths @ counts)
    if budget >= total_length:
        return counts.copy()
    bulk_budget = max(0, budget - max(_MIN_REMAINDER, 2 * int(lengths.max())))
    selected = np.floor(counts * (bulk_budget / total_length)).astype(np.int64)
    # Carry fractional counts forward, since rounding down alone would undersample rare lengths.
    round_up = (
        np.diff(
            np.floor(np.cumsum(counts * (bulk_budget / total_length) - selected)),
            prepend=0,
        )
        > 0
    )
    selected += round_up & (
        np.cumsum(lengths * round_up) <= bulk_budget - lengths @ selected
    )
    return selected + closest_sum(
        lengths, counts - selected, budget - int(lengths @ selected)
    )


def closest_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the item counts whose total is closest to ``budget``, preferring the lower on ties.

    Solves the bounded knapsack by splitting each count into bundles of 1, 2, 4 and so on, which can
    form any smaller count. Each total stores a backpointer to the bundle that first reached it.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    bundles = _binary_split_counts(counts)
    for bundle_idx, (length_idx, n_items) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = int(lengths[length_idx]) * n_items
        totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[totals], backpointers[totals] = True, bundle_idx
    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        length_idx, n_items = bundles[backpointers[total]]
        selected[length_idx] += n_items
        total -= lengths[length_idx] * n_items
    return selected


def _binary_split_counts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split counts into (length index, item count) bundles, in rounds of doubling bundle size."""
    bundles = []
    remaining = counts.copy()
    bundle_size = 1
    while remaining.any():
        n_items = np.minimum(remaining, bundle_size)
        bundles += zip(np.flatnonzero(n_items).tolist(), n_items[n_items > 0].tolist())
        remaining = remaining - n_items
        bundle_size = 2 * bundle_size
    return bundles
