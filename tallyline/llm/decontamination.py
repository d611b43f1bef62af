"""Detect benchmark contamination in a corpus with a shuffle-free Wu-Manber multi-pattern search."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    zeroifnull,
)

from tallyline.llm.arrays import (
    to_list_array,
    distinct,
    list_lengths,
    apply_text_udf,
    counts_to_parent_indices,
    concat_ranges,
    encode_utf8,
)
from tallyline.llm.frames import SaltedLookup
from tallyline.llm.words import ASCII_NON_ALPHANUMERIC, Words
from tallyline.llm.wu_manber import WuManber
from tallyline.operators.ranking import with_running_totals
from tallyline.sources.scratch import materialize

ADDED_COLUMNS = ("n_words", "n_hit", "spans", "item_ids")
PASS_BYTES = 8 << 20

_ITEM_BYTES = 16
_CHUNKS_PER_PASS = 8
_SPAN_FIELDS = ("first_word", "words", "start", "end")
_SPANS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
)
_MATCH_RESULT_SCHEMA = (
    f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    pass_bytes: int = PASS_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Annotate ``docs`` with the spans that match ``window`` consecutive words of a ``benchmark`` item.

    The benchmark must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. An item shorter than ``window`` is matched as a single n-gram.

    The added columns are:

    - ``n_words``: the number of words in the document.
    - ``n_hit``: the number of words covered by any match.
    - ``spans``: the contiguous runs of matched words. Each has a ``first_word`` index, a ``words`` count and
      character offsets ``start`` and ``end`` (exclusive). All positions are zero-based.
    - ``item_ids``: the ids of the matched items, sorted as strings.

    Each task holds the search tables for about ``pass_bytes`` of the benchmark. A larger benchmark takes
    multiple passes over the corpus, and only their matches are materialized. Long items are split across
    passes in overlapping chunks so that no n-gram is lost.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate item ids
    are listed once, and an item with a null id still matches but is not listed. The output has one row per
    input row. Input columns named in `ADDED_COLUMNS` are replaced. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    rows = docs.drop(*ADDED_COLUMNS).select(struct("*").alias("row"))
    text = col("row")[text_column]
    *earlier_parts, last_part = _split_benchmark(benchmark, window, pass_bytes)
    result = _match_benchmark_part(
        _with_matches(rows, text, earlier_parts, window), text, last_part, window
    )
    return result.select(
        "row.*",
        "n_words",
        _array_sum(col("spans.words")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` in which `find_contamination` finds no match, preserving all columns."""
    wrapped = docs.select(struct("*").alias("document"), col(text_column).alias("text"))
    return (
        find_contamination(wrapped, benchmark, window)
        .filter(col("n_hit") == 0)
        .select("document.*")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)


def _match_benchmark_part(
    rows: DataFrame, text: Column, part: DataFrame, window: int
) -> DataFrame:
    """Count each row's words and merge the matches for one benchmark part into ``spans`` and ``item_ids``."""
    matches = apply_text_udf(
        _BenchmarkMatcher(part.toArrow(), window).findings,
        _MATCH_RESULT_SCHEMA,
        text,
        col("spans"),
    )
    item_ids = sort_array(array_union("item_ids", "new.item_ids"))
    return rows.withColumn("new", matches).select(
        "row", "new.n_words", "new.spans", item_ids.alias("item_ids")
    )


def _with_matches(
    rows: DataFrame, text: Column, parts: list[DataFrame], window: int
) -> DataFrame:
    """Add ``spans`` and ``item_ids`` using one pass per part. Spans may still overlap and ids may repeat."""
    defaults = {
        "spans": array().cast(_SPANS_SCHEMA),
        "item_ids": array().cast("array<string>"),
    }
    initial_rows = rows.withColumns(defaults)
    digest = unhex(sha2(encode_utf8(text), 256))
    if not parts:
        return initial_rows

    def find_matches(part: DataFrame) -> DataFrame:
        matched = _match_benchmark_part(initial_rows, text, part, window).filter(
            size("spans") > 0
        )
        return materialize(
            matched.select(digest.alias("digest"), *defaults).dropDuplicates(["digest"])
        )

    aggs = (flatten(collect_list(name)).alias(name) for name in defaults)
    matches = SaltedLookup(
        reduce(DataFrame.union, map(find_matches, parts)).groupBy("digest").agg(*aggs),
        "digest",
    )
    joined = matches.join(rows.withColumn("digest", digest), "left")
    return joined.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def _split_benchmark(
    benchmark: DataFrame, window: int, pass_bytes: int
) -> list[DataFrame]:
    """Split the benchmark into parts that exceed ``pass_bytes`` by at most one item chunk."""
    item_id = col("item_id").cast("string").alias("item_id")
    items = benchmark.select(item_id, encode_utf8(col("text")).alias("text"))
    row_bytes = F.length("text") + zeroifnull(octet_length("item_id")) + _ITEM_BYTES
    if (items.agg(F.sum(row_bytes)).first()[0] or 0) <= pass_bytes:
        return [items]
    chunk_fn = partial(
        _split_overlapping_chunks,
        window=window,
        piece_bytes=max(pass_bytes // _CHUNKS_PER_PASS, 1),
    )
    chunked = benchmark.select(
        item_id, apply_text_udf(chunk_fn, "array<binary>", col("text")).alias("pieces")
    )
    chunks = chunked.select("item_id", explode("pieces").alias("text")).distinct()
    with_offsets = with_running_totals(chunks, ["item_id", "text"], {"end": row_bytes})
    part = ceil(col("end") / pass_bytes)
    part_ids = sorted(
        part_id for part_id, in with_offsets.select(part).distinct().collect()
    )
    return [
        with_offsets.filter(part == part_id).drop("end") for part_id in part_ids or [1]
    ]


def _split_overlapping_chunks(
    texts: pa.Array, window: int, piece_bytes: int
) -> pa.ListArray:
    """Split each text into overlapping chunks that preserve its n-grams.

    The n-grams of a chunk all start within a range of ``piece_bytes`` bytes.
    """
    words = Words(texts, ASCII_NON_ALPHANUMERIC)
    lengths = np.clip(words.counts, 1, window)
    starts = concat_ranges(words.offsets[:-1], words.counts - lengths + 1)
    text_idx = words.text_of(starts)
    chunk_idx = (words.starts[starts] - words.text_starts[text_idx]) // piece_bytes
    is_first = (np.diff(chunk_idx, prepend=-1) != 0) | (
        np.diff(text_idx, prepend=-1) != 0
    )
    first = starts[is_first]
    last = (starts + lengths[text_idx] - 1)[np.roll(is_first, -1)]
    bounds = zip(words.starts[first], words.starts[last] + words.lengths[last])
    chunks = pa.array(
        [words.data[start:end].tobytes() for start, end in bounds], pa.binary()
    )
    return to_list_array(chunks, text_idx[is_first], len(texts))


class _BenchmarkMatcher:
    """Match texts against the word n-grams of a set of benchmark items.

    Each n-gram length has its own search tables, so a short item does not slow down the other searches.
    """

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        word_ids = _encode_word_ids(words)
        lengths = np.minimum(words.counts, window)
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        has_id = self._item_ids.is_valid().to_numpy(zero_copy_only=False)
        self._tables = []
        for length in distinct(lengths[lengths > 0]).tolist():
            selected = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.offsets[selected], words.counts[selected] - length + 1
            )
            first_idx, pattern_ids = _distinct_windows(word_ids, starts, length)
            item_idx = words.text_of(starts)
            pattern_items = np.divmod(
                distinct((pattern_ids * len(items) + item_idx)[has_id[item_idx]]),
                len(items),
            )
            self._tables.append(
                (WuManber(words, starts[first_idx], length), *pattern_items)
            )

    def findings(self, texts: pa.Array, prior_spans: pa.ListArray) -> pa.StructArray:
        """Return each text's word count, spans merged with ``prior_spans``, and item ids matched in this pass."""
        words = Words(texts, ASCII_NON_ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        first_word, word_count = (
            prior_spans.flatten().field(name).to_numpy() for name in _SPAN_FIELDS[:2]
        )
        is_hit[
            concat_ranges(
                words.offsets[counts_to_parent_indices(list_lengths(prior_spans))]
                + first_word,
                word_count,
            )
        ] = True

        text_item_keys = [np.zeros(0, np.int64)]
        item_count = max(len(self._item_ids), 1)
        for matcher, table_patterns, table_items in self._tables:
            positions, pattern_ids = matcher.search(words)
            is_hit[positions[:, None] + np.arange(matcher.length)] = True
            pattern_ids, text_idx = np.divmod(
                distinct(pattern_ids * len(texts) + words.text_of(positions)),
                len(texts),
            )
            first = np.searchsorted(table_patterns, pattern_ids)
            counts = np.searchsorted(table_patterns, pattern_ids, side="right") - first
            text_item_keys.append(
                np.repeat(text_idx, counts) * item_count
                + table_items[concat_ranges(first, counts)]
            )
        text_idx, item_idx = np.divmod(
            distinct(np.concatenate(text_item_keys)), item_count
        )
        fields = [
            words.counts,
            _build_match_spans(words, is_hit),
            to_list_array(self._item_ids.take(item_idx), text_idx, len(texts)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])


def _encode_word_ids(words: Words) -> np.ndarray:
    """Dictionary-encode the words. Two words share an id if and only if their bytes are equal."""
    data, vocabulary = words.data.tobytes(), {}
    tokens = (
        data[start : start + length]
        for start, length in zip(words.starts, words.lengths)
    )
    return np.fromiter(
        (vocabulary.setdefault(token, len(vocabulary)) for token in tokens), np.int64
    )


def _distinct_windows(
    word_ids: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate n-grams, returning each pattern's first index in ``starts`` and each n-gram's pattern id."""
    first_idx = pattern_ids = np.zeros(len(starts), np.int64)
    for offset in range(length):
        prefix_keys = pattern_ids * len(word_ids) + word_ids[starts + offset]
        _, first_idx, pattern_ids = np.unique(
            prefix_keys, return_index=True, return_inverse=True
        )
    return first_idx, pattern_ids


def _build_match_spans(words: Words, is_hit: np.ndarray) -> pa.ListArray:
    hits = np.flatnonzero(is_hit)
    # Adding the text index leaves a gap between consecutive texts, so a span cannot cross a text boundary.
    gapped = hits + words.text_of(hits)
    first = hits[np.diff(gapped, prepend=-2) != 1]
    last = hits[np.diff(gapped, append=-2) != 1]
    text_idx = words.text_of(first)
    continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_start = to_char_offsets(words.text_starts[text_idx])
    start = to_char_offsets(words.starts[first])
    end = to_char_offsets(words.starts[last] + words.lengths[last])
    fields = [
        first - words.offsets[text_idx],
        last - first + 1,
        start - text_start,
        end - text_start,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), text_idx, len(words.counts)
    )
