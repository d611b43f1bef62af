"""Executor-side logic for near-duplicate detection: shingling, sketching and set comparison."""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    exists,
    least,
    lit,
    substring,
    xxhash64,
)

from tallyline.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    list_lengths,
    counts_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from tallyline.llm.setsketch import (
    REGISTER_TYPE,
    REGISTERS,
    estimate_jaccard,
    compute_sketches,
)
from tallyline.llm.words import WHITE_SPACE, Words

MISS_RATE = 1e-6

_ESTIMATE_DEVIATIONS = 6
_INITIAL_BATCH_SIZE = 4

_Count = TypeVar("_Count", np.ndarray, Column)


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each shingle spans ``shingle_words``
    words and is stored as a 64-bit hash.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the similarity lies between 10 and 100 percent"
            )

    @property
    def band_registers(self) -> int:
        """The largest LSH band width whose false negative rate at the threshold is at most `MISS_RATE`."""
        threshold = self.percent / 100
        widths = range(1, REGISTERS + 1)
        return max(
            width
            for width in widths
            if (1 - threshold**width) ** (REGISTERS // width) <= MISS_RATE
        )

    def summary(self, text: Column) -> Column:
        """Return the ``size``, 128-bit ``digest`` and sketch ``registers`` of a text's shingle set."""

        def compute(texts: pa.Array) -> pa.Array:
            sets, sizes, registers = self._sketched_sets(texts)
            digests = pa.array(
                [hashlib.sha256(members).digest()[:16] for members in sets], pa.binary()
            )
            return pa.StructArray.from_arrays(
                [sizes, digests, registers], ["size", "digest", "registers"]
            )

        return apply_text_udf(
            compute, "struct<size: bigint, digest: binary, registers: binary>", text
        )

    def full_set(self, text: Column) -> Column:
        """Return a text's distinct ``shingles`` and its sketch ``registers``."""

        def compute(texts: pa.Array) -> pa.Array:
            sets, _, registers = self._sketched_sets(texts)
            shingles = pa.array(
                [members.view(np.int64) for members in sets], pa.list_(pa.int64())
            )
            return pa.StructArray.from_arrays(
                [shingles, registers], ["shingles", "registers"]
            )

        return apply_text_udf(
            compute, "struct<shingles: array<bigint>, registers: binary>", text
        )

    def buckets(self, registers: Column) -> Column:
        """Return one LSH bucket hash per band of registers."""
        width = self.band_registers * REGISTER_TYPE.itemsize
        bands = range(REGISTERS // self.band_registers)
        return array(
            *(
                xxhash64(lit(band), substring(registers, band * width + 1, width))
                for band in bands
            )
        )

    def is_linked(self, a: Column, b: Column) -> Column:
        """Return whether two `full_set` results meet the similarity threshold."""

        def compute(left: pa.Array, right: pa.Array) -> pa.Array:
            left_sets, right_sets = _Sets(left), _Sets(right)
            estimates = estimate_jaccard(
                left_sets.registers,
                right_sets.registers,
                left_sets.sizes,
                right_sets.sizes,
            )
            is_match = estimates >= self._least_estimate
            for row in np.flatnonzero(is_match):
                overlap = len(
                    np.intersect1d(
                        left_sets.members(row),
                        right_sets.members(row),
                        assume_unique=True,
                    )
                )
                is_match[row] = self._reaches(
                    overlap, left_sets.sizes[row] + right_sets.sizes[row]
                )
            return pa.array(is_match)

        # Mark the UDF nondeterministic so Spark does not push it into the condition of the join that pairs the sets.
        return arrow_udf(compute, "boolean").asNondeterministic()(a, b)

    def could_link(
        self, size: Column, max_overlap: Column, other_sizes: Column
    ) -> Column:
        """Return whether a set sharing at most ``max_overlap`` shingles could match a set of any given size."""
        return exists(
            other_sizes,
            lambda other: self._reaches(least(max_overlap, other), size + other),
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges ``a``, ``b`` of a spanning forest over the tile's similar pairs (fewer edges than rows).

        Each ``is_probing`` row is compared with the non-probing rows and, in an ``is_diagonal`` tile, with
        the other probing rows too. Pairs already connected by ``home`` or by earlier edges are skipped.
        """
        tile = tile.sort_by([("is_probing", "descending")])
        num_probes = int(tile["is_probing"].to_numpy().sum())
        is_diagonal = tile["is_diagonal"][0].as_py()
        sets = _Sets(tile["set"].combine_chunks())
        components = tile["home"].to_numpy().copy()
        bands = self._band_hashes(sets.registers)
        overlaps = _IntersectionCounter(sets)
        edges = []
        for row in range(num_probes):
            start = row + 1 if is_diagonal else num_probes
            is_candidate = (bands[start:] == bands[row]).any(axis=1) & (
                components[start:] != components[row]
            )
            candidates = self._likeliest_first(
                sets, row, start + np.flatnonzero(is_candidate)
            )
            batch_size = _INITIAL_BATCH_SIZE
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                for other in batch[
                    self._reaches(
                        overlaps.shared(row, batch), sets.sizes[row] + sets.sizes[batch]
                    )
                ]:
                    if components[other] != components[row]:
                        components[components == components[other]] = components[row]
                        edges.append((row, other))
                candidates = candidates[components[candidates] != components[row]]
                batch_size = batch_size * _INITIAL_BATCH_SIZE
        a, b = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    @property
    def _least_estimate(self) -> float:
        """The Jaccard estimate cutoff. A true match falls below it with probability less than `MISS_RATE`."""
        threshold = self.percent / 100
        return threshold - _ESTIMATE_DEVIATIONS * math.sqrt(
            (threshold * (1 - threshold) + 2 / REGISTERS) / REGISTERS
        )

    def _reaches(self, overlap: _Count, size_sum: _Count) -> _Count:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def _likeliest_first(
        self, sets: "_Sets", row: int, candidates: np.ndarray
    ) -> np.ndarray:
        estimates = estimate_jaccard(
            sets.registers[row],
            sets.registers[candidates],
            sets.sizes[row],
            sets.sizes[candidates],
        )
        order = np.argsort(-estimates)
        return candidates[order[estimates[order] >= self._least_estimate]]

    def _band_hashes(self, registers: np.ndarray) -> np.ndarray:
        width = self.band_registers
        bands = registers[:, : REGISTERS // width * width].reshape(
            len(registers), -1, width
        )
        return bands @ np.cumprod(np.full(width, GOLDEN_RATIO_64))

    def _sketched_sets(
        self, texts: pa.Array
    ) -> tuple[list[np.ndarray], np.ndarray, pa.Array]:
        words = Words(texts, WHITE_SPACE)
        text_indices, shingles = words.shingles(words.hashes(), self.shingle_words)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        sets = [distinct(shingles[start:end]) for start, end in pairwise(bounds)]
        sizes = np.array([len(members) for members in sets], np.int64)
        registers = compute_sketches(np.concatenate([shingles[:0], *sets]), sizes)
        return sets, sizes, pa.array([row.tobytes() for row in registers], pa.binary())


class _Sets:
    """A batch of `Similarity.full_set` results unpacked into NumPy arrays."""

    def __init__(self, packed: pa.StructArray):
        self.shingles = packed.field("shingles").flatten().to_numpy()
        self.sizes = list_lengths(packed.field("shingles"))
        self.offsets = counts_to_offsets(self.sizes)
        registers = b"".join(packed.field("registers").to_pylist())
        self.registers = np.frombuffer(registers, REGISTER_TYPE).reshape(-1, REGISTERS)

    def members(self, row: int) -> np.ndarray:
        return self.shingles[self.offsets[row] : self.offsets[row + 1]]


class _IntersectionCounter:
    """Computes exact one-to-many intersection sizes using a boolean mask over dictionary-encoded shingles."""

    def __init__(self, sets: _Sets):
        encoded = pa.array(sets.shingles).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._sizes = sets.sizes
        self._offsets = sets.offsets

    def shared(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        sizes = self._sizes[candidates]
        self._marks[row_codes] = True
        is_shared = self._marks.take(
            self._codes.take(concat_ranges(self._offsets[candidates], sizes))
        )
        self._marks[row_codes] = False
        return np.add.reduceat(is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64)
