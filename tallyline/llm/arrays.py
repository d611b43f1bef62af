"""Helpers for running numpy code over a text column in chunks of bounded size."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF, passing whole texts as UTF-8 bytes and nulls as empty bytes.

    Only the argument columns are serialized to Python. ``func`` receives about `CHUNK_BYTES` per call, so a
    task's working memory depends on its longest text rather than the batch size. If the session has no Arrow
    batch size configured, a small one is set, because a task holds several copies of each batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in split_into_chunks(columns[0])
            ]
        )

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    return udf(encode_utf8(text), *extra_cols)


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def split_into_chunks(texts: pa.Array) -> list[slice]:
    """Split rows into contiguous slices, each holding at most `CHUNK_BYTES` plus one text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
        // CHUNK_BYTES
    )
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(is_nonempty))
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first_occurrence = np.ones(len(sorted_values), bool)
    is_first_occurrence[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first_occurrence]


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the number of values in each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)
