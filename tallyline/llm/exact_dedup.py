"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass adds every text's digest to a blocked counting Bloom filter and keeps the cells with a count
of at least two. The second pass probes those cells. A text that misses any of them is guaranteed to be unique
and skips the shuffle. Only the remaining candidates (true duplicates, plus about 1% of unique texts as false
positives) are shuffled and compared by their full digests.

The counters grow with the corpus and stay partitioned. The retained cells are OR-ed into at most
``filter_blocks`` bigints, which are broadcast. Allow one block for every five texts that have duplicates. An
undersized filter lets more unique rows into the shuffle but never changes the result.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    struct,
    try_sum,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyline.llm.frames import SaltedLookup
from tallyline.sources.scratch import materialize

FILTER_BLOCKS = 1 << 20

_ROWS_PER_BLOCK = 3

# A block has four lanes, each a bigint of fifteen 4-bit counters. A digest increments one counter per lane.
_LANES = 4
_CELLS = 15
_COUNTER_BITS = 4
_COUNTER_LOW_BITS_MASK = sum(1 << _COUNTER_BITS * cell for cell in range(_CELLS))


def exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    filter_blocks: int = FILTER_BLOCKS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are duplicates if they are identical after the optional ``normalize`` step. The row with the largest
    id in each group is kept. Texts are read once, regardless of length, and are never shuffled.

    Null text is treated as the empty string, and a null id sorts before any other. Identical rows are counted
    separately, and exactly one row is kept when several tie for the largest id. Other columns are ignored,
    and empty input returns no rows.
    """
    row_id = monotonically_increasing_id().alias("serial")
    rows = materialize(
        docs.select(col(id_column).alias("id"), _digest(text_column, normalize), row_id)
    )
    candidates, unique = DuplicateBloomFilter(rows, filter_blocks).split(rows)

    groups = candidates.groupBy("digest").agg(
        F.max(struct("id", "serial")).alias("last"), count("*").alias("count")
    )
    keep_columns = col("last.id").alias("keep_id"), col("last.serial").alias(
        "keep_serial"
    )
    lookup = SaltedLookup(groups.select("digest", *keep_columns, "count"), "digest")
    group_size = col("count").alias("group_size")
    is_kept = (col("serial") == col("keep_serial")).alias("kept")
    resolved = lookup.join(candidates, counts=lookup.table).select(
        "id", "keep_id", group_size, is_kept, "digest"
    )
    singletons = unique.select("id", "id", lit(1).cast("bigint"), lit(True), "digest")
    return resolved.union(singletons).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    filter_blocks: int = FILTER_BLOCKS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all columns. Only candidate duplicates are shuffled."""
    rows = docs.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        _digest(text_column, normalize),
    )
    candidates, unique = DuplicateBloomFilter(
        materialize(rows.select("digest")), filter_blocks
    ).split(rows)
    deduplicated = candidates.groupBy("digest").agg(
        max_by("row", struct("id")).alias("row")
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


class DuplicateBloomFilter:
    """A Bloom filter of the ``digest`` values that may occur more than once in the materialized ``rows``."""

    def __init__(self, rows: DataFrame, filter_blocks: int = FILTER_BLOCKS):
        block = pmod(xxhash64("digest"), lit(rows.count() // _ROWS_PER_BLOCK + 1))
        increments = [_counter_increment(lane) for lane in range(_LANES)]
        self._slot = block % filter_blocks
        self._probe = _pack_lanes(increments)

        lanes = [_at_least_two(try_sum(increment)) for increment in increments]
        # A counter may overflow if the block has more rows than it can count, so keep every cell that was hit.
        may_overflow = count("*") >= 1 << _COUNTER_BITS
        cells = when(may_overflow, bit_or(self._probe)).when(
            least(*lanes) > 0, _pack_lanes(lanes)
        )
        candidate_blocks = (
            rows.groupBy(block.alias("block")).agg(cells.alias("cells")).dropna()
        )
        by_slot = candidate_blocks.groupBy((col("block") % filter_blocks).alias("slot"))
        self._cells = materialize(by_slot.agg(bit_or("cells").alias("cells")))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into candidate duplicates and rows known to be unique, without a shuffle."""
        probed = rows.withColumn("slot", self._slot).join(
            broadcast(self._cells), "slot", "left"
        )
        is_candidate = zeroifnull("cells").bitwiseAND(self._probe) == self._probe
        return probed.filter(is_candidate).select(rows.columns), probed.filter(
            ~is_candidate
        ).select(rows.columns)


def _digest(text_column: str, normalize: Callable[[Column], Column] | None) -> Column:
    text = coalesce(col(text_column), lit(""))
    return unhex(
        sha2(coalesce(normalize(text), lit("")) if normalize else text, 256)
    ).alias("digest")


def _counter_increment(lane: int) -> Column:
    """Return a lane with 1 in the counter that the digest hashes to."""
    cell = pmod(xxhash64("digest", lit(lane)), lit(_CELLS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), cell * _COUNTER_BITS)


def _at_least_two(counters: Column) -> Column:
    """Return a lane with 1 in each counter whose value is at least 2."""
    upper_bits = [shiftright(counters, bit) for bit in range(1, _COUNTER_BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), upper_bits).bitwiseAND(
        _COUNTER_LOW_BITS_MASK
    )


def _pack_lanes(lanes: list[Column]) -> Column:
    """Pack lanes whose counters are 0 or 1 into one bigint."""
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (shiftleft(lane, index) for index, lane in enumerate(lanes)),
    )
