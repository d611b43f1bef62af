"""Size-aware lookup joins and running aggregates that handle key skew, using only DataFrame operations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, BooleanType, NumericType, StructField

from tallyline.operators import skew
from tallyline.operators.reshape import as_column_names
from tallyline.sources.scratch import materialize, materialize_with_metric

BROADCAST_BYTES = 16 << 20
_ROW_BYTES = 16
_FIELD_BYTES = 8


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint if it fits in `BROADCAST_BYTES`.

    A larger table uses a regular shuffle join. Use `SaltedLookup` if the other side may have a hot key.
    """
    materialized, can_broadcast = _materialize_and_check_size(df)
    return broadcast(materialized) if can_broadcast else materialized


class SaltedLookup:
    """A variant of `materialize_lookup` for joining a table with few rows per ``key`` to arbitrarily skewed data.

    If the materialized ``table`` is too large to broadcast, hot keys are salted. Adaptive query execution is not
    enough: by default, it sees only average block sizes in a shuffle with more than 2,000 partitions.
    """

    def __init__(self, df: DataFrame, key: str | Sequence[str]):
        self.table, self._is_small = _materialize_and_check_size(df)
        self._keys = as_column_names(key)

    def join(
        self, rows: DataFrame, how: str = "inner", counts: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to the lookup table with an inner, left, semi or anti join.

        ``counts`` optionally provides the frequent keys and their row ``count`` to avoid recomputing them.
        It is read only for a shuffle join, and affects partitioning but never the result.
        """
        if self._is_small:
            return rows.join(broadcast(self.table), self._keys, how)
        counts = rows.groupBy(self._keys).count() if counts is None else counts
        return _CountedHotKeys(counts, self._keys).join(rows, self.table, how)


class _CountedHotKeys(skew.HotKeys):
    """Hot keys derived from precomputed key counts. Only the `skew.MAX_HOT_KEYS` most frequent are broadcast."""

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt rows by input partition id, which distributes even identical rows and is stable across retries."""
        return self._with_salt(rows, spark_partition_id() % col("_slices"))

    def _measure(self, counts: DataFrame) -> DataFrame | None:
        num_slices = (
            ceil(F.max("count") / skew.ROWS_PER_SLICE).cast("int").alias("_slices")
        )
        frequent = counts.filter(col("count") > skew.ROWS_PER_SLICE).groupBy(
            xxhash64(*self._keys).alias("_key")
        )
        top_keys = (
            frequent.agg(num_slices)
            .orderBy(desc("_slices"), "_key")
            .limit(skew.MAX_HOT_KEYS)
        )
        hot_keys, hot_key_count = materialize_with_metric(top_keys, count("*"))
        return hot_keys if hot_key_count else None


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized ``df`` and whether it is small enough to broadcast."""
    row_bytes = sum(map(_field_bytes, df.schema), lit(_ROW_BYTES))
    materialized, total_bytes = materialize_with_metric(df, F.sum(row_bytes))
    return materialized, (total_bytes or 0) <= BROADCAST_BYTES


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return lit(_FIELD_BYTES)
    value = (
        col(field.name)
        if isinstance(field.dataType, BinaryType)
        else col(field.name).cast("string")
    )
    return coalesce(octet_length(value), lit(0)) + _FIELD_BYTES


def with_row_numbers(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive, zero-based ``row_number`` in the given order, and its row count."""
    rows = _range_partition_and_sort(df, order)
    # This unpartitioned window processes only one row per range partition.
    prior_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").count()
    offsets = materialize_lookup(
        sizes.select(
            "_range",
            coalesce(F.sum("count").over(prior_ranges), lit(0)).alias("_start"),
        )
    )
    row_number = (col("_start") + col("_place")).alias("row_number")
    return rows.join(offsets, "_range").select(*df.columns, row_number), rows.count()


def with_preceding_sum(
    df: DataFrame, group: str, order: Sequence[str], value: str
) -> DataFrame:
    """Add ``preceding``: the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
    return _with_preceding_aggregate(
        df, group, order, value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def with_preceding_max(
    df: DataFrame, group: str, order: Sequence[str], value: str
) -> DataFrame:
    """Add ``preceding``: the maximum ``value`` over the group's preceding rows, or null if there is none."""
    return _with_preceding_aggregate(df, group, order, value, F.max, greatest)


def _with_preceding_aggregate(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    value: str,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate a group's preceding rows within each range partition, then combine with its earlier partitions."""
    rows = _range_partition_and_sort(df, [group, *order])
    keys = [group, "_range"]
    prior_ranges = (
        Window.partitionBy(group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy(*keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs = rows.groupBy(keys).agg(agg_fn(value).alias(value))
    prefix_aggs = materialize_lookup(
        partial_aggs.select(
            *keys, agg_fn(value).over(prior_ranges).alias("_carried")
        ).dropna()
    )
    preceding = combine_fn(agg_fn(value).over(prior_rows), col("_carried"))
    return rows.join(prefix_aggs, keys, "left").select(
        *df.columns, preceding.alias("preceding")
    )


def _range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ``df``, adding ``_range`` (the partition id) and ``_place`` (the zero-based index in that partition).

    Ties are distributed across ranges by input partition id. Range boundaries come from sampling, so the
    result is materialized: every consumer and every retry must see the same partitioning.
    """
    partitioned = df.withColumn("_range", spark_partition_id()).repartitionByRange(
        *order, "_range"
    )
    # The lower 33 bits of the id are the row index within the partition.
    row_idx = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    indexed = partitioned.sortWithinPartitions(*order).withColumns(
        {"_range": spark_partition_id(), "_place": row_idx}
    )
    return materialize(indexed)
