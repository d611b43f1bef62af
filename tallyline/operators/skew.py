"""Salted joins for skewed keys.

Adaptive query execution cannot split a skewed join when one side comes directly from an aggregate, as is
typical when joining a table to its own group totals. These joins salt only the hot keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyline.operators.reshape import as_column_names
from tallyline.sources.scratch import checkpoint

ROWS_PER_SLICE = 250_000
MAX_HOT_KEYS = 100_000
_SAMPLES_PER_SALT = 400


class HotKeys:
    """The keys of ``rows`` that are too frequent for one task, and the number of salt buckets (slices) for each.

    Key counts are estimated by sampling, like range partition boundaries; they affect partitioning, never
    results. A key is hot only if it accounts for more than 1 / `MAX_HOT_KEYS` of the sampled rows, so there
    are fewer than `MAX_HOT_KEYS` hot keys. At 12 bytes each, they can be broadcast at any scale. ``rows`` is
    scanned here and again by the join, so pass a materialized DataFrame. The scan here is skipped if
    ``at_most``, an upper bound on the row count, is small enough for a single task.
    """

    def __init__(
        self, rows: DataFrame, key: str | Sequence[str], at_most: float = math.inf
    ):
        self._keys = as_column_names(key)
        self._slices = self._measure(rows) if at_most > ROWS_PER_SLICE else None

    @property
    def join_columns(self) -> list[str]:
        """The join keys for the outputs of `spread` and `replicate`."""
        return self._keys if self._slices is None else [*self._keys, "_salt"]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt the rows of each hot key by a hash of their content, so retries are deterministic."""
        return self._with_salt(
            rows, pmod(xxhash64(*rows.columns), col("_slices")).cast("int")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key to all of its salt buckets."""
        return self._with_salt(lookup, explode(sequence(lit(0), col("_slices") - 1)))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join the skewed ``rows`` with a ``lookup`` that has few rows per key."""
        return (
            self.spread(rows)
            .join(self.replicate(lookup), self.join_columns, how)
            .drop("_salt")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame | None, DataFrame]:
        """Split ``rows`` into hot-key rows (None if no key is hot) and the remaining rows."""
        if self._slices is None:
            return None, rows
        annotated = self._with_slices(rows)
        is_hot = col("_slices") > 1
        return annotated.filter(is_hot).select(rows.columns), annotated.filter(
            ~is_hot
        ).select(rows.columns)

    def _measure(self, rows: DataFrame) -> DataFrame | None:
        num_rows = rows.count()
        if num_rows <= ROWS_PER_SLICE:
            return None
        rows_per_slice = max(ROWS_PER_SLICE, num_rows / MAX_HOT_KEYS)
        fraction = min(_SAMPLES_PER_SALT / rows_per_slice, 1.0)
        sample = checkpoint(
            rows.select(xxhash64(*self._keys).alias("_key")).sample(fraction, seed=0)
        )
        threshold = greatest(
            lit(rows_per_slice * fraction),
            sample.agg(count("*")).scalar() / MAX_HOT_KEYS,
        )
        slices = (
            sample.groupBy("_key")
            .count()
            .withColumn("_slices", ceil(col("count") / threshold).cast("int"))
        )
        hot_keys = checkpoint(slices.filter(col("_slices") > 1).drop("count"))
        return None if hot_keys.isEmpty() else hot_keys

    def _with_slices(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key", xxhash64(*self._keys))
        return hashed.join(broadcast(self._slices), "_key", "left").fillna(
            {"_slices": 1}
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df
            if self._slices is None
            else self._with_slices(df).select(*df.columns, salt.alias("_salt"))
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the materialized ``rows`` with ``lookup``, detecting and salting hot keys."""
    return HotKeys(rows, key).join(rows, lookup, how)
