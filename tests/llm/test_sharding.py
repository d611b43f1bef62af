"""Tests for shard and slot assignment, using synthetic text."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from tallyline.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted = spark.range(size).withColumn("position", permutation.forward(col("id")))
    indices, positions, restored = zip(
        *rows(permuted.withColumn("back", permutation.backward(col("position"))))
    )
    assert sorted(positions) == list(range(size))
    assert restored == indices
    assert size < 1000 or abs(np.corrcoef(indices, positions)[0, 1]) < 0.1


def test_permutation_supports_over_a_trillion_rows(spark):
    permutation = FeistelPermutation(3 * 10**12 + 7)
    permuted = spark.range(0, permutation.size, 10**10).withColumn(
        "position", permutation.forward(col("id"))
    )
    for index, position, restored in rows(
        permuted.withColumn("back", permutation.backward(col("position")))
    ):
        assert 0 <= position < permutation.size and restored == index


def test_shard_assignment_is_determined_by_id_rank_and_seed(spark, as_if_huge):
    docs = spark.range(100).select((col("id") * 7 - 50).alias("doc_id")).repartition(5)
    positions = rows(
        spark.range(100).select("id", FeistelPermutation(100, 1).forward(col("id")))
    )
    expected = [
        (rank * 7 - 50, position % 8, position // 8) for rank, position in positions
    ]
    assert_same_rows(assign_shards(docs, 8, seed=1), expected)
    assert len(set(rows(assign_shards(docs, 8, seed=2))) & set(expected)) < 10


def test_edge_case_rows_get_unique_deterministic_slots(spark, as_if_huge):
    records = [(None, "a"), (None, None), (1, ""), (1, "b"), (2, "x" * 2_000_000)] + [
        (3, "same")
    ] * 30
    docs = with_conflicting_columns(documents(spark, records))
    first, second = (
        assign_shards(docs.repartition(num_partitions), 4) for num_partitions in (1, 7)
    )
    assert first.columns == [
        *(name for name in docs.columns if name not in ("shard", "slot")),
        "shard",
        "slot",
    ]
    assert_same_rows(
        first.select("shard", "slot"), [(n % 4, n // 4) for n in range(len(records))]
    )
    compare_columns = ["doc_id", length("text"), "shard", "slot"]
    assert_same_rows(
        first.select(compare_columns), rows(second.select(compare_columns))
    )


def test_written_shards_are_in_slot_order(spark, as_if_large, tmp_path):
    write_shards(assign_shards(spark.range(90).toDF("doc_id"), 3), f"{tmp_path}/out")
    for shard in range(3):
        part_files = sorted((tmp_path / f"out/shard={shard}").glob("part-*"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(30))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
