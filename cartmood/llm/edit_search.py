"""An index for approximate passage search under word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current word, and advances if a random bit for that step and word is set. Two walks
misaligned by an edit drift randomly until they realign, and then stay aligned. A small edit
distance therefore maps to a small Hamming distance, and a few sampled steps of the walk form a
locality-sensitive hash (LSH).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cartmood.llm.arrays import GOLDEN_RATIO_64, concat_ranges

# Maximum passage length in words. Each length takes one bit of a 64-bit mask.
PASSAGE_WORDS = 64

_SAMPLED_STEPS = 3
_WALK_COUNTS = (8, 16, 32, 48, 64, 96, 128, 192, 256, 384, 512, 1024)
_TRIALS = 400
_WINDOW_BATCH_SIZE = 512
_TRIGRAM_TABLE_BITS = 21


class Match(NamedTuple):
    """A passage found in a text, with its minimum edit distance."""

    text: int
    passage: int
    edits: int


@dataclass(frozen=True)
class RandomWalks:
    """Independent CGK embeddings, defined by per-step random multipliers and sampled steps."""

    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, num_walks: int, seed: int) -> RandomWalks:
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(
            0, 2**64, (2 * PASSAGE_WORDS, num_walks), np.uint64
        ) | np.uint64(1)
        return cls(multipliers, rng.random((num_walks, _SAMPLED_STEPS)))

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return one hash per window and walk. Zero is padding; a walk never advances past it."""
        num_windows, length = windows.shape
        words = np.pad(windows, ((0, 0), (0, 1))).ravel()
        # A walk takes two steps per word on average.
        sampled_steps = (self.sampled * 2 * length).astype(int)
        positions = np.repeat(
            np.arange(num_windows)[:, None] * (length + 1), len(sampled_steps), axis=1
        )
        hashes = np.tile(self.coins[0] * np.uint64(length), (num_windows, 1))
        for step, multipliers in enumerate(self.coins[: 2 * length]):
            current = words.take(positions)
            walk_idx = np.flatnonzero((sampled_steps == step).any(axis=1))
            hashes[:, walk_idx] = (
                hashes[:, walk_idx] + current[:, walk_idx]
            ) * GOLDEN_RATIO_64
            current *= multipliers
            current >>= np.uint64(63)
            positions += current.view(np.int64)
        return hashes


class PassageIndex:
    """An LSH index of passages, each an array of 3 to 64 word hashes."""

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        edit_rate: float,
        target_recall: float,
        seed: int = 0,
    ):
        self._edit_rate = edit_rate
        self.lengths = np.array([len(words) for words in passages])
        self._words = np.zeros((len(passages), PASSAGE_WORDS), np.uint64)
        self._lengths_by_triple = np.zeros(2**_TRIGRAM_TABLE_BITS, np.uint64)
        for row, words in zip(self._words, passages):
            row[: len(words)] = words
            self._lengths_by_triple[_trigram_buckets(words)] |= np.uint64(
                1 << len(words) - 1
            )

        self.walks = self._enough_walks(target_recall, seed)
        signatures = np.zeros((len(passages), len(self.walks.sampled)), np.uint64)
        for length in np.unique(self.lengths):
            row_mask = self.lengths == length
            signatures[row_mask] = self.walks.signatures(self._words[row_mask, :length])
        order = np.argsort(signatures, axis=None)
        self._signatures = signatures.ravel()[order]
        self._passages = (order // signatures.shape[1]).astype(np.int32)

    def allowed_edits(self, length: int) -> int:
        """Return the edits allowed by the edit rate, capped so that one trigram stays intact."""
        return min(int(self._edit_rate * length + 1e-9), (length - 3) // 3)

    def search(self, words: np.ndarray, offsets: np.ndarray) -> list[Match]:
        """Return the verified matches in texts given as word hashes delimited by ``offsets``."""
        min_edits: dict[tuple[int, int], int] = {}
        for text_idx, passage_idx, segment_idx in set(self._candidates(words, offsets)):
            if min_edits.get((text_idx, passage_idx)) == 0:
                continue
            length = int(self.lengths[passage_idx])
            text_words = words[offsets[text_idx] : offsets[text_idx + 1]]
            context = text_words[
                max(segment_idx - 1, 0) * length : (segment_idx + 3) * length
            ]
            edits = min_edit_distance(
                self._words[passage_idx, :length].tolist(), context.tolist()
            )
            if edits <= min_edits.get(
                (text_idx, passage_idx), self.allowed_edits(length)
            ):
                min_edits[text_idx, passage_idx] = edits
        return [Match(*pair, edits) for pair, edits in sorted(min_edits.items())]

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the text, passage and passage-length segment indices of each signature match."""
        for length, starts, text_idx in self._windows(words, offsets):
            positions = starts[:, None] + np.arange(length)
            windows = words.take(positions, mode="clip") * (
                positions < offsets[text_idx + 1, None]
            )
            signatures = self.walks.signatures(windows)
            left = np.searchsorted(self._signatures, signatures)
            window_idx, walk_idx = np.nonzero(
                self._signatures.take(left, mode="clip") == signatures
            )
            left = left[window_idx, walk_idx]
            counts = (
                np.searchsorted(
                    self._signatures, signatures[window_idx, walk_idx], "right"
                )
                - left
            )
            window_idx = np.repeat(window_idx, counts)
            passage_idx = self._passages[concat_ranges(left, counts)]
            segment_idx = (starts - offsets[text_idx]) // length
            yield from zip(
                text_idx[window_idx].tolist(),
                passage_idx.tolist(),
                segment_idx[window_idx].tolist(),
            )

    def _windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of (length, starts, text indices) for all windows that could start a match.

        An edit changes at most three trigrams. A window that shares too few trigrams with the
        passages of its length cannot pass verification, so it is pruned before embedding.
        """
        masks = self._lengths_by_triple.take(_trigram_buckets(words))
        hit_positions = np.flatnonzero(masks)
        hit_text_idx = np.searchsorted(offsets, hit_positions, "right") - 1
        in_bounds = hit_positions + 3 <= offsets[hit_text_idx + 1]
        hit_positions = hit_positions[in_bounds]
        hit_text_idx = hit_text_idx[in_bounds]
        masks = masks[hit_positions]
        for length in np.unique(self.lengths).tolist():
            max_edits = self.allowed_edits(length)
            min_extra_hits = length - 3 - 3 * max_edits
            hit_idx = np.flatnonzero(masks & np.uint64(1 << length - 1))
            first = hit_idx[: max(len(hit_idx) - min_extra_hits, 0)]
            last = hit_idx[min_extra_hits:]
            min_starts = hit_positions[last] + 3 - (length + max_edits)
            is_candidate = (min_starts <= hit_positions[first]) & (
                hit_text_idx[first] == hit_text_idx[last]
            )
            if not is_candidate.any():
                continue
            max_starts = hit_positions[first[is_candidate]]
            text_idx = hit_text_idx[first[is_candidate]]
            min_starts = np.maximum(min_starts[is_candidate], offsets[text_idx])
            min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
            counts = max_starts - min_starts + 1
            starts = concat_ranges(min_starts, counts)
            text_idx = np.repeat(text_idx, counts)
            for i in range(0, len(starts), _WINDOW_BATCH_SIZE):
                yield length, starts[i : i + _WINDOW_BATCH_SIZE], text_idx[
                    i : i + _WINDOW_BATCH_SIZE
                ]

    def _enough_walks(self, target_recall: float, seed: int) -> RandomWalks:
        """Return the fewest walks reaching ``target_recall`` on simulated copies at the edit limit."""
        lengths = np.unique(self.lengths).tolist()
        length = max(lengths, key=lambda n: (self.allowed_edits(n) / n, n))
        max_edits = self.allowed_edits(length)
        rng = np.random.default_rng([seed, length])
        originals = rng.integers(1, 2**64, (_TRIALS, length), np.uint64)
        texts = rng.integers(1, 2**64, (_TRIALS, length + max_edits + 2), np.uint64)
        for text, original in zip(texts, originals):
            edited = _apply_random_edits(original.tolist(), max_edits, rng)
            text[1 : 1 + len(edited)] = edited
        for num_walks in _WALK_COUNTS:
            walks = RandomWalks.draw(num_walks, seed)
            expected = walks.signatures(originals)
            missed = np.arange(_TRIALS)
            for start in (1, 0, 2):
                is_match = (
                    walks.signatures(texts[missed, start : start + length])
                    == expected[missed]
                )
                missed = missed[~is_match.any(axis=1)]
            if len(missed) <= (1 - target_recall) * _TRIALS:
                return walks
        raise ValueError(
            f"a recall of {target_recall} is out of reach at this edit rate"
        )


def min_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between the pattern and any contiguous span of the text.

    Uses Myers' bit-vector algorithm (1999), which encodes a column of the distance matrix as
    bitmasks of its positive and negative vertical deltas.
    """
    pattern_masks: dict[int, int] = {}
    for i, word in enumerate(pattern):
        pattern_masks[word] = pattern_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        eq_mask = pattern_masks.get(word, 0) | vert_neg
        diag_zero = ((eq_mask & vert_pos) + vert_pos ^ vert_pos) | eq_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _trigram_buckets(words: np.ndarray) -> np.ndarray:
    hashes = (
        (words[:-2] * GOLDEN_RATIO_64 + words[1:-1]) * GOLDEN_RATIO_64 + words[2:]
    ) * GOLDEN_RATIO_64
    return (hashes >> np.uint64(64 - _TRIGRAM_TABLE_BITS)).view(np.int64)


def _apply_random_edits(
    words: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions to ``words`` in place and return it."""
    for new_word in rng.integers(1, 2**63, num_edits).tolist():
        position, edit_type = divmod(new_word % (3 * len(words)), 3)
        words[position : position + (edit_type != 1)] = [new_word] * (edit_type != 2)
    return words
