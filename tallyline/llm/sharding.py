"""Deterministically shuffle rows into evenly sized shards using only DataFrame operations.

Rows are numbered in id order. A keyed Feistel network with cycle walking (Black and Rogaway, CT-RSA 2002)
maps each row number to a position, and position ``p`` is slot ``p // num_shards`` of shard
``p % num_shards``. The mapping can be computed in either direction without a lookup table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)

from tallyline.llm.frames import with_row_numbers

_ROUNDS = 6
_SAFETY_BITS = 128


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of 0 to ``size - 1``, implemented as column expressions.

    The network's domain is the smallest perfect square that is at least ``size``. Out-of-range results
    are fed back in until they are in range (cycle walking), which keeps the mapping bijective.
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""

        def round_fn(
            left: Column, right: Column, round_index: Column
        ) -> tuple[Column, Column]:
            return right, left + self._scramble(right, round_index)

        return self._walk(
            index, lambda value: self._network(value, range(_ROUNDS), round_fn)
        )

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""

        def round_fn(
            left: Column, right: Column, round_index: Column
        ) -> tuple[Column, Column]:
            return right - self._scramble(left, round_index), left

        return self._walk(
            position, lambda value: self._network(value, range(_ROUNDS)[::-1], round_fn)
        )

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def _scramble(self, half: Column, round_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), round_index, half), lit(self._side)
        )

    def _network(
        self,
        value: Column,
        rounds: range,
        round_fn: Callable[..., tuple[Column, Column]],
    ) -> Column:
        modulus = lit(self._side).cast("bigint")

        def apply_round(state: Column, round_index: Column) -> Column:
            left, right = round_fn(
                call_function("div", state, modulus), state % modulus, round_index
            )
            return pmod(left, modulus) * modulus + pmod(right, modulus)

        return aggregate(lit(list(rounds)), value, apply_round)

    def _walk(self, start: Column, network: Callable[[Column], Column]) -> Column:
        """Apply ``network`` repeatedly until the result is in range.

        A walk visits each out-of-range value at most once, and exceeds ``max_steps`` with probability
        at most 2 ** -128.
        """
        domain_size = self._side**2
        excess = domain_size - max(self.size, 1)
        max_steps = excess and min(
            excess, math.ceil(_SAFETY_BITS / math.log2(domain_size / excess))
        )
        return aggregate(
            array_repeat(lit(0), max_steps),
            network(start.cast("bigint")),
            lambda value, _: when(value < self.size, value).otherwise(network(value)),
            lambda value: when(value < self.size, value).otherwise(
                raise_error("the cycle walk did not end")
            ),
        )


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous zero-based ``slot`` within that shard to ``docs``.

    Shard sizes differ by at most one row. The assignment depends only on the rows and the seed, not on
    input partitioning. Every row gets a unique position regardless of its text: null ids are numbered
    first, ties on id are broken by a hash of the other columns, and duplicate rows are numbered
    consecutively. Existing ``shard`` and ``slot`` columns are replaced, and empty input returns no rows.
    All columns go through one shuffle.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    input_df = docs.drop("shard", "slot")
    row = col("row")
    fields = [_to_hashable(row[name], dtype) for name, dtype in input_df.dtypes]
    keyed = input_df.select(struct("*").alias("row")).withColumns(
        {"id": row[id_column], "tie": xxhash64(*fields)}
    )
    numbered, count = with_row_numbers(keyed, ["id", "tie"])

    permuted = numbered.select(
        "row",
        FeistelPermutation(count, seed).forward(col("row_number")).alias("position"),
    )
    shard = col("position") % num_shards
    slot = call_function("div", col("position"), lit(num_shards))
    return permuted.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet partitioned by shard, with a contiguous slot range per file."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _to_hashable(column: Column, dtype: str) -> Column:
    """Cast columns containing maps or variants to string, since Spark cannot hash those types."""
    return column.cast("string") if "map<" in dtype or "variant" in dtype else column
