"""Vectorized SuperMinHash signatures (Ertl, 2017).

Standard MinHash draws an independent value per element and slot. Here each element draws a random
permutation of the slots and generates a candidate value in [j, j + 1) for the j-th one. The slot
collision probability of two sets is still their Jaccard similarity, but the variance is lower.
A set can also stop early once all its slots are below j, since later values cannot lower them.
"""

import numpy as np

from stockpot.llm.batches import Ragged
from stockpot.llm.hashing import GOLDEN_GAMMA, mix64

FRACTION_BITS = 40
_ELEMENTS_AT_ONCE = 1 << 16


def compute_signatures(sets: Ragged, n_slots: int) -> np.ndarray:
    """Return a signature of ``n_slots`` fixed-point values per set of distinct 64-bit hashes."""
    signatures = np.full((len(sets), n_slots), n_slots << FRACTION_BITS, np.int64)
    set_ids = sets.owners
    for start in range(0, len(set_ids), _ELEMENTS_AT_ONCE):
        batch = slice(start, start + _ELEMENTS_AT_ONCE)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            sets.values[batch], set_ids[batch] - first, signatures[first : last + 1]
        )
    return signatures


def draw_slot_values(
    elements: np.ndarray, step: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index in ``[step, n_slots)`` and candidate value."""
    bits = mix64(elements + np.uint64((step + 1) * int(GOLDEN_GAMMA) % (1 << 64)))
    swap_offsets = (bits >> FRACTION_BITS).view(np.int64) * (n_slots - step) >> (
        64 - FRACTION_BITS
    )
    fractions = bits.view(np.int64) & ((1 << FRACTION_BITS) - 1)
    return step + swap_offsets, (step << FRACTION_BITS) + fractions


def band_keys(values: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band. Keys match when all slots in the band match."""
    slot_numbers = np.arange(1, values.shape[1] + 1, dtype=np.uint64)
    slot_hashes = mix64(values.view(np.uint64) + slot_numbers * GOLDEN_GAMMA)
    return slot_hashes.reshape(len(values), n_bands, -1).sum(axis=2).view(np.int64)


def _update_signatures(
    elements: np.ndarray, set_ids: np.ndarray, values: np.ndarray
) -> None:
    """Update the slot minimums in ``values`` in place, vectorizing each step over ``elements``."""
    n_slots = values.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * n_slots
    is_set_active = np.bincount(set_ids, minlength=len(values)) > 0
    for step in range(n_slots):
        swap_idx, candidates = draw_slot_values(elements, step, n_slots)
        target_slots = permutations[offsets + swap_idx]
        permutations[offsets + swap_idx] = permutations[offsets + step]
        np.minimum.at(values.reshape(-1), set_ids * n_slots + target_slots, candidates)
        is_set_active[is_set_active] = (
            values[is_set_active].max(axis=1) >> FRACTION_BITS > step
        )
        active = is_set_active[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        offsets = offsets[active]
        if not len(elements):
            return
