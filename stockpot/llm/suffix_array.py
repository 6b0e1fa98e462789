"""Linear-time, non-recursive suffix array construction by Lyndon grouping (Baier, 2016)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARE_BATCH_SIZE = 1 << 13


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    return np.array(_sort_within_groups(*_build_lyndon_groups(data)), np.int64)[1:] - 1


def mark_repeated_windows(
    data: np.ndarray, is_valid_start: np.ndarray, width: int
) -> np.ndarray:
    """Flag each valid start whose window of ``width`` bytes also occurs at an earlier valid start.

    Suffixes that share a prefix of that length are adjacent in the suffix array.
    """
    suffixes = build_suffix_array(data)
    suffixes = suffixes[is_valid_start[suffixes]]
    windows = sliding_window_view(data, width)
    is_run_start = np.ones(len(suffixes), bool)
    for start in range(1, len(suffixes), _COMPARE_BATCH_SIZE):
        batch = windows[suffixes[start - 1 : start + _COMPARE_BATCH_SIZE]]
        is_run_start[start : start + _COMPARE_BATCH_SIZE] = (
            batch[1:] != batch[:-1]
        ).any(axis=1)
    is_repeated = is_valid_start.copy()
    is_repeated[np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start))] = False
    return is_repeated


def _build_lyndon_groups(
    data: np.ndarray,
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Group the suffixes by their longest Lyndon prefix.

    Groups are initialized by first byte and processed in descending order. Each processed suffix
    appends its prefix to that of its previous smaller suffix, which then moves to a group directly
    above its old one. Positions are 1-based, with 0 as a sentinel before the text.

    Returns each position's group, previous smaller suffix and prefix end, and each group's first
    slot in the suffix array.
    """
    size = len(data)
    positions = list(range(size + 2))
    prev_smaller = [0, *positions[:-1]]
    prefix_ends = positions[1:]
    group_ids = [0, *data.tolist()]
    positions_by_byte = np.argsort(data, kind="stable") + 1
    bucket_ends = np.cumsum(np.bincount(data, minlength=256))
    members = [group.tolist() for group in np.split(positions_by_byte, bucket_ends)]
    # The groups form a doubly linked list in ascending order, ending in an empty sentinel group.
    prev_group = list(range(-1, 256))
    next_group = list(range(1, 258))
    first_slot = [0] * 257

    group, slot = 255, size + 1
    while group >= 0:
        split_groups = {}
        for position in members[group]:
            if group_ids[position] != group:
                continue
            slot -= 1
            smaller_pos = prev_smaller[position]
            prefix_end = prefix_ends[position]
            prev_smaller[prefix_end] = smaller_pos
            if not smaller_pos:
                continue
            prefix_ends[smaller_pos] = prefix_end
            old_group = group_ids[smaller_pos]
            if old_group in split_groups:
                group_ids[smaller_pos] = new_group = split_groups[old_group]
                members[new_group].append(smaller_pos)
            else:
                group_ids[smaller_pos] = split_groups[old_group] = new_group = len(
                    members
                )
                members.append([smaller_pos])
                first_slot.append(0)
                prev_group.append(old_group)
                next_group.append(next_group[old_group])
                prev_group[next_group[old_group]] = new_group
                next_group[old_group] = new_group
        first_slot[group], members[group] = slot, None
        group = prev_group[group]
    return group_ids, prev_smaller, prefix_ends, first_slot


def _sort_within_groups(
    group_ids: list[int],
    prev_smaller: list[int],
    prefix_ends: list[int],
    free_slot: list[int],
) -> list[int]:
    """Sort each group by the suffix after its Lyndon prefix, which is smaller and already placed.

    The prefixes that end at a suffix are found by following previous-smaller pointers from the
    preceding position. Slot 0 holds the empty suffix.
    """
    suffixes = [len(group_ids)] * len(group_ids)
    for suffix in suffixes:
        position = suffix - 1
        while position and prefix_ends[position] == suffix:
            group = group_ids[position]
            suffixes[free_slot[group]] = position
            free_slot[group] += 1
            position = prev_smaller[position]
    return suffixes
