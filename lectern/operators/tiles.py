"""Pairwise intersection sizes between two bounded blocks of sets, computed within one task."""

from __future__ import annotations

import numpy as np

# Number of members encoded as incidence matrix columns per chunk.
_COLUMNS = 4096


def shared_counts(
    members: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the members each ``left`` set shares with each ``right`` set, using a matrix product.

    ``members`` holds the concatenated sets, and ``sizes`` holds the length of each.
    """
    order = np.argsort(members)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order]
    sorted_members = members[order]
    repeats_previous = np.r_[False, sorted_members[1:] == sorted_members[:-1]]
    is_shared = repeats_previous | np.r_[repeats_previous[1:], False]
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~repeats_previous[is_shared]) - 1

    counts = np.zeros((len(left), len(right)))
    for start in range(0, col_idx.max(initial=-1) + 1, _COLUMNS):
        lo, hi = np.searchsorted(col_idx, [start, start + _COLUMNS])
        incidence = np.zeros((len(sizes), col_idx[hi - 1] + 1 - start), np.float32)
        incidence[set_idx[lo:hi], col_idx[lo:hi] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts
