"""Block partitioning for a large table that is repeatedly joined with lookups and aggregated on several keys.

Regular joins would shuffle the table once per key and iteration, including all columns added by earlier
joins. Here it is shuffled once, into blocks. Each lookup row is replicated to the blocks that contain its key,
and partial aggregates are shuffled only for keys that span multiple blocks.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tallyline.operators.skew import HotKeys
from tallyline.sources.scratch import cached

# Larger blocks let more rows share each replicated lookup row.
ROWS_PER_BLOCK = 25_000_000
# A task holds its block's lookup rows in memory, so the block count also scales with the number of distinct keys.
KEYS_PER_BLOCK = 1_000_000

# Lookup column listing the ids of the blocks that contain each key.
POSITIONS_COLUMN = "_places"


@dataclass(frozen=True)
class BlockedFrame:
    """Cached ``rows`` partitioned into ``count`` blocks, for joins and aggregations on each column in ``keys``."""

    rows: DataFrame
    count: int
    keys: tuple[str, ...]

    def locate(self, lookup: DataFrame, key: str) -> DataFrame:
        """Add `POSITIONS_COLUMN` to a lookup with one row per ``key``, dropping keys not found in any block."""
        key_blocks = self.rows.select(key, "_block").distinct().repartition(key)
        return lookup.join(
            key_blocks.groupBy(key).agg(collect_list("_block").alias(POSITIONS_COLUMN)),
            key,
        )

    def join(self, **lookups: DataFrame) -> DataFrame:
        """Inner join the rows with lookups that have `POSITIONS_COLUMN`. Each keyword names the join key."""
        joined = self.rows
        for key, lookup in lookups.items():
            is_shared = (size(POSITIONS_COLUMN) > 1).alias(f"_shared_{key}")
            replicas = lookup.select(
                "*", is_shared, explode(POSITIONS_COLUMN).alias("_block")
            ).drop(POSITIONS_COLUMN)
            # Partitioning by id co-partitions the two sides. Hash partitioning on the block would reshuffle both.
            joined = joined.join(
                replicas.repartitionById(self.count, "_block").hint("shuffle_hash"),
                ["_block", key],
            )
        return joined

    def subtotals(self, joined: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate a `join` on all keys per block, grouping by each key separately with the other keys null."""
        expanded = joined.withColumn("_turn", explode(lit(list(range(len(self.keys))))))
        key_conditions = {
            key: col("_turn") == index for index, key in enumerate(self.keys)
        }
        group_cols = [
            when(condition, col(key)).alias(key)
            for key, condition in key_conditions.items()
        ]
        is_shared = coalesce(
            *(when(cond, col(f"_shared_{key}")) for key, cond in key_conditions.items())
        )
        return expanded.groupBy("_block", *group_cols, is_shared.alias("_shared")).agg(
            *aggregates
        )

    def totals(self, subtotals: DataFrame, *aggregates: Column) -> DataFrame:
        """Merge cached `subtotals` into one row per key, with `POSITIONS_COLUMN`.

        Each aggregate must be aliased to the name of its input column.
        """
        shared = subtotals.filter("_shared").repartition(*self.keys)
        merged = shared.groupBy(*self.keys).agg(
            collect_list("_block").alias(POSITIONS_COLUMN), *aggregates
        )
        single_block = subtotals.filter(~col("_shared")).withColumn(
            POSITIONS_COLUMN, array("_block")
        )
        return merged.union(single_block.select(merged.columns))


@contextmanager
def in_blocks(rows: DataFrame, key: str, *other_keys: str) -> Iterator[BlockedFrame]:
    """Partition the materialized ``rows`` into cached blocks, with the same number of blocks per core.

    Rows with the same ``key`` go to the same block, unless the key is hot.
    """
    keys = (key, *other_keys)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_rows, num_keys = rows.agg(
        F.count("*"), sum(map(approx_count_distinct, keys))
    ).first()
    num_blocks = num_cores * math.ceil(
        max(num_rows / ROWS_PER_BLOCK, num_keys / KEYS_PER_BLOCK, 1) / num_cores
    )
    hot_keys = HotKeys(rows, key, at_most=num_rows)
    block_id = (
        pmod(xxhash64(*hot_keys.join_columns), lit(num_blocks))
        .cast("int")
        .alias("_block")
    )
    with cached(
        hot_keys.spread(rows)
        .select(*rows.columns, block_id)
        .repartitionById(num_blocks, "_block")
    ) as blocks:
        # Materialize the cache so that the planner can rely on its partitioning.
        blocks.count()
        yield BlockedFrame(blocks, num_blocks, keys)
