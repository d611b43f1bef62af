"""Row numbers, running totals and top-N queries that avoid shuffling a whole table or group to one task.

An unpartitioned window runs in a single task. Instead, rows are split into ordered blocks, one per task,
and each block is numbered independently and offset by the total of the preceding blocks. Block boundaries
come from sampling, so the blocks are checkpointed: both steps, and any retry, must see the same ones.
"""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyline.operators.sorting import parse_sort_keys, sort_records
from tallyline.sources.scratch import checkpoint


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``pos``.

    For limits up to 1000, Spark applies the limit in each task before the shuffle, which prunes large groups early.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*parse_sort_keys(sort_keys))
    )
    return df.withColumn("pos", row_number).filter(col("pos") <= n)


def with_global_row_number(
    df: DataFrame, sort_keys: Sequence[str], output_col: str = "pos"
) -> DataFrame:
    """Add a consecutive 1-based row number across all rows, ordered by ``sort_keys``."""
    return number_sorted_rows(sort_records(df, sort_keys), output_col)


def number_sorted_rows(df: DataFrame, output_col: str = "pos") -> DataFrame:
    """Add a 1-based row number to a sorted DataFrame."""
    return number_rows_by_block(
        df.withColumn("_block", spark_partition_id()), ["_block"], output_col
    )


def number_rows_by_block(
    df: DataFrame,
    block_cols: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, ordered by ``block_cols`` and then by input order, and drop ``block_cols``.

    Each block must be a contiguous range of one task's rows, such as a partition or a file split.
    Numbering restarts for each value of the ``within`` columns, which must not be null.
    """
    keys = [*within, *block_cols]
    rows = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
    block_sizes = rows.groupBy(keys).agg(
        F.min("_row").alias("_first"), count("*").alias("_before")
    )
    if within:
        offsets = _compute_grouped_block_offsets(
            block_sizes, within, block_cols, ["_before"]
        ).fillna({"_before": 0})
    else:
        offsets = _compute_block_offsets(block_sizes, block_cols, ["_before"])
    row_number = col("_before") + col("_row") - col("_first") + 1
    return rows.join(offsets, keys).select(
        row_number.alias(output_col), *(c for c in df.columns if c not in block_cols)
    )


def with_running_totals(
    df: DataFrame,
    sort_keys: Sequence[str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum of each integer expression in ``totals``, ordered by ``sort_keys``.

    Sums include the current row and restart for each value of the ``within`` columns, which must not be null.
    Together, ``within`` and ``sort_keys`` must uniquely identify each row. Summing ``lit(1)`` gives a row number.
    """
    partitioned = df.repartitionByRange(*parse_sort_keys([*within, *sort_keys]))
    amounts = {name: coalesce(amount, lit(0)) for name, amount in totals.items()}
    rows = checkpoint(
        partitioned.withColumns({**amounts, "_block": spark_partition_id()})
    )

    keys = [*within, "_block"]
    offset_cols = {name: f"_before_{name}" for name in totals}
    block_sums = rows.groupBy(keys).agg(
        *(F.sum(name).alias(offset_cols[name]) for name in totals)
    )
    if within:
        # Only a block's first group can continue from an earlier block, so at most one row per task remains.
        offsets = _compute_grouped_block_offsets(
            block_sums, within, ["_block"], offset_cols.values()
        ).dropna()
    else:
        offsets = _compute_block_offsets(block_sums, keys, offset_cols.values())

    window = (
        Window.partitionBy(keys)
        .orderBy(*parse_sort_keys(sort_keys))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(name).over(window) + coalesce(offset_cols[name], lit(0))
        for name in totals
    }
    return (
        rows.join(offsets, keys, "left")
        .withColumns(running_totals)
        .select(*df.columns, *totals)
    )


def _compute_block_offsets(
    block_sums: DataFrame, block_cols: Sequence[str], sum_cols: Iterable[str]
) -> DataFrame:
    """Replace each block's ``sum_cols`` with their totals over all preceding blocks.

    There is one row per task or split. Spark knows the row count and broadcasts the result only if it is small.
    """
    table = block_sums.toArrow().sort_by([(name, "ascending") for name in block_cols])
    for name in sum_cols:
        offsets = pc.subtract(pc.cumulative_sum(table[name]), table[name])
        table = table.set_column(table.column_names.index(name), name, offsets)
    return block_sums.sparkSession.createDataFrame(table)


def _compute_grouped_block_offsets(
    block_sums: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    sum_cols: Iterable[str],
) -> DataFrame:
    """Replace each block's ``sum_cols`` with their totals over the group's preceding blocks; null for the first."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return block_sums.withColumns({name: F.sum(name).over(window) for name in sum_cols})
