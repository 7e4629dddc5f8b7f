"""Shingling, circulant MinHash, LSH banding and exact intersection sizes, for use in Spark tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cartmood.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_words,
    mix64,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    run_start_mask,
)

# Number of hash buckets for shingles, and the domain of both permutations.
UNIVERSE_SIZE = 2**20

_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the text offsets.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than
    ``words_per_shingle`` words produces one shingle, and a text without words produces none.
    """
    words, offsets = hash_words(
        pc.ascii_lower(texts),
        lambda data: (data != 0x20) & ((data < 0x09) | (data > 0x0D)),
    )
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(
        word_counts - words_per_shingle + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = np.repeat(offsets[1:], shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(words_per_shingle):
        shingles += words.take(starts + step, mode="clip") * (starts + step < ends)
        shingles = mix64(shingles)

    shingle_offsets = counts_to_offsets(shingle_counts)
    for start, end in zip(shingle_offsets[:-1].tolist(), shingle_offsets[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[shingle_offsets[:-1][shingle_counts > 0]] = True
    distinct_idx = np.flatnonzero(is_run_start)
    return shingles[distinct_idx], np.searchsorted(distinct_idx, shingle_offsets)


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """Compute a C-MinHash signature (Li and Li, 2022) of length ``size`` for each set.

    The first permutation randomizes the shingle positions. Element ``k`` of the signature is their
    minimum under the second permutation, circularly shifted by ``k``. A shingle's values for all
    elements are therefore contiguous in that permutation and can be read as one row.
    """
    initial_perm, shifted_perms = _permutations(size, seed)
    positions = initial_perm.take((shingles % np.uint64(UNIVERSE_SIZE)).view(np.int64))
    minhashes = np.full((len(offsets) - 1, size), UNIVERSE_SIZE, np.int32)
    for row, start, end in zip(minhashes, offsets[:-1].tolist(), offsets[1:].tolist()):
        for i in range(start, end, _SHINGLE_BATCH_SIZE):
            values = shifted_perms[positions[i : min(i + _SHINGLE_BATCH_SIZE, end)]]
            np.minimum(row, values.min(axis=0), out=row)
    return minhashes


def band_keys(minhashes: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key."""
    keys = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64,
        (len(minhashes), 1),
    )
    for values in minhashes.reshape(len(minhashes), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + values.astype(np.uint64))
    return keys.view(np.int64)


def intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of every left set with every right set other than itself.

    The sets are encoded as binary indicator vectors over the shingles common to both sides, so a
    matrix product computes all pairs at once.
    """
    order = np.argsort(shingles, kind="stable")
    set_idx = group_indices(np.diff(offsets))[order]
    run_starts = np.flatnonzero(run_start_mask(shingles[order]))
    set_counts = np.diff(run_starts, append=len(order))
    is_shared = set_counts > 1
    for side_mask in (is_left, is_right):
        is_shared &= np.logical_or.reduceat(side_mask[set_idx], run_starts)
    set_idx = set_idx[np.repeat(is_shared, set_counts)]
    set_counts = set_counts[is_shared]

    sizes = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    column_offsets = counts_to_offsets(set_counts)
    for i in range(0, len(set_counts), _COLUMN_BATCH_SIZE):
        column_idx = group_indices(set_counts[i : i + _COLUMN_BATCH_SIZE])
        indicators = np.zeros((len(is_left), column_idx[-1] + 1), np.float32)
        indicators[
            set_idx[column_offsets[i] : column_offsets[i] + len(column_idx)], column_idx
        ] = 1
        sizes += (indicators[is_left] @ indicators[is_right].T).astype(np.int64)
    return sizes


@lru_cache(2)
def _permutations(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    initial_perm = rng.permutation(UNIVERSE_SIZE)
    circulant_perm = rng.permutation(UNIVERSE_SIZE).astype(np.int32)
    return initial_perm, sliding_window_view(
        np.concatenate([circulant_perm, circulant_perm[: size - 1]]), size
    )
