"""Suffix array utilities for a single shard of text, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np

from cartmood.llm.arrays import uint64_windows, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 2**_POSITION_BITS - 2

_INITIAL_DEPTH = 5


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes that share their first ``depth`` bytes form a group, ranked by its position in the
    array. Each pass sorts only the groups with multiple suffixes, by the rank ``depth`` bytes
    ahead, which doubles the depth.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard may hold at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.arange(size)
    unsorted = np.arange(size)
    # The empty suffix has rank 0. Keys include the length to distinguish padding from zero bytes.
    rank = np.zeros(size + 1, np.int64)
    prefixes = (uint64_windows(data, ">") >> np.uint64(64 - 8 * _INITIAL_DEPTH)).astype(
        np.int64
    )
    keys = (
        prefixes << 3 | np.minimum(size - suffix_array, _INITIAL_DEPTH)
    ) << _POSITION_BITS | suffix_array
    depth = _INITIAL_DEPTH
    while len(unsorted):
        keys.view(np.uint64).sort()
        starts = keys & 2**_POSITION_BITS - 1
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        suffix_array[unsorted] = starts
        rank[starts] = np.maximum.accumulate((unsorted + 1) * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted, starts = unsorted[tied], starts[tied]
        keys = (
            rank[starts] << _POSITION_BITS | rank[starts + depth]
        ) << _POSITION_BITS | starts
        depth *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Uses the algorithm of Kasai et al.: in text order, the match end position never decreases. If
    a suffix and its predecessor are preceded by the same byte, the previous match end is reused.
    Only the remaining suffixes are compared, in vectorized steps of eight bytes.
    """
    size = len(data)
    if not size:
        return suffix_array
    starts = np.arange(size)
    chunks = np.append(uint64_windows(data), np.uint64(0))
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size, suffix_array[:-1])
    is_reducible = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == data[predecessor[1:] - 1]
    )

    match_end = starts.copy()
    active = np.flatnonzero(np.append(True, ~is_reducible))
    suffix_pos = active
    predecessor_pos = predecessor[active]
    while len(active):
        diff_bits = chunks[suffix_pos] ^ chunks[predecessor_pos]
        n_matched = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        n_matched = np.minimum(
            n_matched, size - np.maximum(suffix_pos, predecessor_pos)
        )
        match_end[active] = suffix_pos + n_matched
        full_matches = np.flatnonzero(n_matched == 8)
        active = active[full_matches]
        suffix_pos = suffix_pos[full_matches] + 8
        predecessor_pos = predecessor_pos[full_matches] + 8
    return (np.maximum.accumulate(match_end) - starts)[suffix_array]


def find_first_occurrences(
    data: np.ndarray, is_valid_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the first valid start of each distinct ``length``-byte substring, sorted by substring."""
    suffix_array = build_suffix_array(data)
    substring_ids = np.cumsum(build_lcp_array(data, suffix_array) < length)
    valid_indices = np.flatnonzero(is_valid_start[suffix_array])
    return np.minimum.reduceat(
        suffix_array[valid_indices],
        np.flatnonzero(run_start_mask(substring_ids[valid_indices])),
    )


class SortedStrings:
    """A sorted set of fixed-length strings seen in earlier shards, updated by binary search."""

    def __init__(self, length: int):
        self._strings = np.empty(0, f"S{length}")

    def merge(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Insert the strings at ``starts`` and return a mask of those not already present.

        The strings must be distinct and sorted.
        """
        dtype = self._strings.dtype
        strings = np.ndarray(len(data) - dtype.itemsize + 1, dtype, data, strides=(1,))[
            starts
        ]
        insertion_points = np.searchsorted(self._strings, strings)
        is_new = insertion_points == len(self._strings)
        is_new[~is_new] = self._strings[insertion_points[~is_new]] != strings[~is_new]
        self._strings = np.insert(
            self._strings, insertion_points[is_new], strings[is_new]
        )
        return is_new
