"""Vectorised tokenisation that stores words as offsets into one buffer, avoiding a Python object per word."""

import numpy as np
import pyarrow as pa

from tallyline.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


class Words:
    """A batch of texts split into words on the bytes in ``separators``, which must include a space.

    Word ``i`` is the ``lengths[i]`` bytes of ``data`` starting at ``starts[i]``. Text ``t`` has ``counts[t]``
    words, starting at word ``offsets[t]``. If ``lower`` is set, only the ASCII letters A to Z are lowercased.
    """

    def __init__(self, texts: pa.Array, separators: bytes, lower: bool = True):
        raw_texts = texts.to_pylist()
        joined = b" ".join([b"", *raw_texts, b" " * _CHUNK_BYTES])
        is_word_byte = np.frombuffer(
            joined.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.text_starts = (
            counts_to_offsets(np.array([len(text) + 1 for text in raw_texts], np.int64))
            + 1
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each given word, computed over all of its bytes."""
        starts = self.starts[word_indices]
        lengths = self.lengths[word_indices]
        hashes = self._chunk_hashes(starts, lengths)
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        if len(long_words):
            extra_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
            parents = np.repeat(long_words, extra_chunks)
            offsets = (
                concat_ranges(np.ones_like(extra_chunks), extra_chunks) * _CHUNK_BYTES
            )
            np.add.at(
                hashes,
                parents,
                self._chunk_hashes(
                    starts[parents] + offsets, lengths[parents] - offsets
                ),
            )
        return hashes

    def _chunk_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        chunks = chunk_view[starts] & _CHUNK_MASKS[np.minimum(remaining, _CHUNK_BYTES)]
        return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    def shingles(self, tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``size``-word shingle, given one well-mixed hash per word.

        A text with fewer than ``size`` words yields one shingle of all its words, or none if it has no words.
        """
        text_indices = counts_to_parent_indices(self.counts)
        hashes = tokens.copy()
        is_valid = np.ones(len(tokens), bool)
        for step in range(1, size):
            is_valid[-step:] = False
            is_valid[:-step] = text_indices[step:] == text_indices[:-step]
            np.copyto(
                hashes[:-step],
                hashes[:-step] * GOLDEN_RATIO_64 + tokens[step:],
                where=is_valid[:-step],
            )
        is_valid[self.offsets[:-1][self.counts > 0]] = True
        return text_indices[is_valid], mix64(hashes[is_valid])

    def equal(
        self, word_indices: np.ndarray, other: "Words", other_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each given word is byte-for-byte equal to the corresponding word in ``other``."""
        is_equal = self.lengths[word_indices] == other.lengths[other_indices]
        lengths = self.lengths[word_indices] * is_equal
        word_bytes = self.data[concat_ranges(self.starts[word_indices], lengths)]
        other_bytes = other.data[concat_ranges(other.starts[other_indices], lengths)]
        is_equal[counts_to_parent_indices(lengths)[word_bytes != other_bytes]] = False
        return is_equal
