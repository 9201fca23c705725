"""Depth-limited suffix sorting using most-significant-digit (MSD) radix sort."""

from __future__ import annotations

import numpy as np

from limnoflow.llm.tasks import sliding_uint64


def group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at the given positions by their first ``depth`` bytes.

    Each pass reads the next eight-byte digit, sorts only the groups that differ on it, and drops
    singleton groups. The remaining suffixes are exactly the windows of ``depth`` bytes that occur
    more than once.

    Returns:
        The positions of those windows in sorted order, and the start index of each group of
        equal windows.
    """
    digit_at = sliding_uint64(data).byteswap()
    order = suffixes.copy()
    is_boundary = np.zeros(len(order) + 1, bool)
    is_boundary[[0, -1]] = True
    for offset in range(0, depth, 8):
        digits = digit_at[offset:].take(order)
        if depth - offset < 8:
            digits >>= np.uint64(8 * (offset + 8 - depth))
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_boundary[1:-1])
        if len(mismatches):
            rows, sorted_rows = _sort_groups(
                digits, np.flatnonzero(is_boundary), mismatches
            )
            order[rows], digits[rows] = order[sorted_rows], digits[sorted_rows]
            is_boundary[1:-1] |= digits[1:] != digits[:-1]
        has_match = ~(is_boundary[:-1] & is_boundary[1:])
        if not has_match.all():
            order = order[has_match]
            is_boundary = np.append(is_boundary[:-1][has_match], True)
    return order, np.flatnonzero(is_boundary[:-1])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _sort_groups(
    digits: np.ndarray, bounds: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of groups containing ``members``, unsorted and sorted by group and digit."""
    groups = np.searchsorted(bounds, members, "right") - 1
    groups = groups[np.diff(groups, prepend=-1) > 0]
    sizes = bounds[groups + 1] - bounds[groups]
    rows = concat_ranges(bounds[groups], sizes)
    digit_order = digits[rows].argsort()
    # Pack the group into the high bits and the digit rank into the low bits for a fast stable sort.
    packed_keys = np.sort(
        np.repeat(groups, sizes)[digit_order] << 32 | np.arange(len(rows))
    )
    return rows, rows[digit_order[packed_keys & 0xFFFFFFFF]]
