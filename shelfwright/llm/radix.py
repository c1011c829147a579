"""Depth-limited most-significant-digit (MSD) radix sort of suffixes, using eight-byte digits."""

import numpy as np

from shelfwright.llm.arrays import run_start_mask

DIGIT_BYTES = 8


def to_radix_digits(data: np.ndarray) -> np.ndarray:
    """Return the digit starting at each byte offset, as a view of a zero-padded copy."""
    padded = np.concatenate([data.ravel(), np.zeros(DIGIT_BYTES, np.uint8)])
    return np.ndarray(data.size, ">u8", padded, strides=(1,))


def find_first_prefix_match(
    digits: np.ndarray, starts: np.ndarray, bins: np.ndarray, depth: int
) -> np.ndarray:
    """For each suffix, find the first suffix in its bin with the same `depth`-byte prefix.

    Suffixes are identified by their index in `starts`. Each pass sorts the groups that are still
    tied by their next digit and drops singleton groups. The groups left after the last pass are
    exactly the repeated strings: matching compares bytes, not hashes.
    """
    order = np.argsort(bins)
    order, is_group_start = _drop_singleton_groups(order, run_start_mask(bins[order]))
    for offset in range(0, depth, DIGIT_BYTES):
        sort_keys = digits[starts[order] + offset] >> 8 * max(
            0, offset + DIGIT_BYTES - depth
        )
        _sort_within_groups(order, sort_keys, is_group_start)
        order, is_group_start = _drop_singleton_groups(
            order, is_group_start | run_start_mask(sort_keys)
        )
    first_match = np.arange(len(starts))
    first_match[order] = np.minimum.reduceat(order, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return first_match


def _drop_singleton_groups(
    order: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~is_group_start
    is_tied[:-1] |= ~is_group_start[1:]
    indices = np.flatnonzero(is_tied)
    return order[indices], is_group_start[indices]


def _sort_within_groups(
    order: np.ndarray, sort_keys: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort each group in place by `sort_keys`, skipping groups whose keys are all equal."""
    group_ids = np.cumsum(is_group_start)
    needs_sort = np.zeros(len(order) + 1, bool)
    needs_sort[
        group_ids[np.flatnonzero(run_start_mask(sort_keys) & ~is_group_start)]
    ] = True
    indices = np.flatnonzero(needs_sort[group_ids])
    key_order = indices[np.argsort(sort_keys[indices])]
    # Packing group id and position into one integer keeps ties in order and is much faster than a
    # stable sort.
    sorted_indices = key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
    ]
    order[indices], sort_keys[indices] = (
        order[sorted_indices],
        sort_keys[sorted_indices],
    )
