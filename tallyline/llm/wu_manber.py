"""Wu-Manber (1994) multi-pattern search over words rather than characters."""

import numpy as np

from tallyline.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges
from tallyline.llm.words import Words

_MAX_BLOCK_WORDS = 3
_LANE_WORDS = 64
_TABLE_BITS = 16, 25


class WuManber:
    """Matcher for the ``length``-word patterns that begin at word indices ``starts`` in ``source``.

    The last block of words in the search window indexes a shift table that gives the safe skip distance.
    On a zero shift, the block's hash selects the bucket of patterns with that suffix, the prefix hash
    narrows it, and the remaining candidates are verified byte by byte. Skipped words are never hashed.
    """

    def __init__(self, source: Words, starts: np.ndarray, length: int):
        self.length = length
        self._source, self._starts = source, starts
        self._block = min(_MAX_BLOCK_WORDS, (length + 1) // 2)
        self._last_block = length - self._block
        self._bits = int(np.clip((len(starts) * length * 4).bit_length(), *_TABLE_BITS))

        self._shifts = np.full(
            1 << self._bits, self._last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(source, starts + offset)] = (
                self._last_block - offset
            )
        keys = self._bucket_keys(source, starts)
        self._patterns = np.argsort(keys)
        self._keys = keys[self._patterns]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern index of every match contained in a single text."""
        candidates = self.stops(words)
        candidates = candidates[
            words.text_of(candidates) == words.text_of(candidates + self.length - 1)
        ]
        keys = self._bucket_keys(words, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        positions = np.repeat(candidates, counts)
        patterns = self._patterns[concat_ranges(bucket_starts, counts)]
        for offset in range(self.length):
            is_match = words.equal(
                positions + offset, self._source, self._starts[patterns] + offset
            )
            positions = positions[is_match]
            patterns = patterns[is_match]
        return positions, patterns

    def stops(self, words: Words) -> np.ndarray:
        """Return the start indices of candidate windows that the shift table cannot rule out.

        The scan is vectorised: each iteration advances one cursor per lane.
        """
        num_windows = len(words) - self.length + 1
        cursors = np.arange(0, num_windows, _LANE_WORDS)
        ends = np.minimum(cursors + _LANE_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors + self._last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidates)

    def _block_hashes(self, words: Words, starts: np.ndarray) -> np.ndarray:
        word_indices = np.arange(self._block)[:, None] + starts
        hashes, *remaining_hashes = words.hashes(word_indices.ravel()).reshape(
            word_indices.shape
        )
        for word_hashes in remaining_hashes:
            hashes = hashes * GOLDEN_RATIO_64 + word_hashes
        return mix64(hashes)

    def _slots(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, starts) >> np.uint64(64 - self._bits)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Pack the slot of each window's last block into the high bits and its first block's hash into the low bits."""
        suffixes = self._slots(words, starts + self._last_block) << np.uint64(
            64 - self._bits
        )
        return suffixes | (self._block_hashes(words, starts) >> np.uint64(self._bits))
