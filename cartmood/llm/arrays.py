"""Vectorised byte-level operations on batches of texts, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in blocks of about this size so intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 2**18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def unpack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets followed by the end offset."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``block_bytes`` bytes; a longer text gets its own block."""
    _, offsets = unpack(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offsets into the hash array.

    ``is_word_byte`` returns a mask of the bytes that belong to words. It must exclude spaces.
    """
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    data, offsets = unpack(pc.binary_join_element_wise(texts, empty, space))
    starts, ends = find_true_runs(is_word_byte(data))
    lengths = ends - starts
    chunks = uint64_windows(data)
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    chunk_idx = concat_ranges(1, tail_counts)
    tails = (
        chunks[starts[word_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
    )
    tails = mix64(tails + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_word_idx] += np.add.reduceat(tails, counts_to_offsets(tail_counts)[:-1])
    return hashes, np.searchsorted(starts, offsets)


class CharacterClassifier:
    """Maps each byte of valid UTF-8 to its character's class, caching the class per code point."""

    _UNKNOWN = 255

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._table = np.full(0x110000, self._UNKNOWN, np.uint8)
        self._learn(np.arange(128))

    def __call__(self, data: np.ndarray) -> np.ndarray:
        translated = bytearray(data).translate(self._table[:256].tobytes())
        classes = np.frombuffer(translated, np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._learn(codepoints)
        classes[non_ascii] = np.repeat(
            self._table[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
        return classes

    def _learn(self, codepoints: np.ndarray) -> None:
        for codepoint in np.unique(
            codepoints[self._table[codepoints] == self._UNKNOWN]
        ).tolist():
            self._table[codepoint] = self._classify(chr(codepoint))
