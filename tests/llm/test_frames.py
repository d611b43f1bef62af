"""Tests for lookup joins, prefix sums and row numbering."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import least, lit, repeat, spark_partition_id

from tallyline.llm import frames
from tests.llm.corpus import get_executed_plan
from tests.support import assert_same_rows, make_df, rows


def test_lookup_is_broadcast_only_within_size_threshold(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 5000)
    for width, is_broadcast in ((1, True), (1000, False)):
        lookup_df = frames.materialize_lookup(
            spark.range(10).withColumn("note", repeat(lit("x"), width))
        )
        assert (
            "BroadcastHashJoin"
            in get_executed_plan(spark.range(100).join(lookup_df, "id"))
        ) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, how):
    keys = ["hot"] * 300 + [None] * 100 + ["unmatched"] * 50 + ["cold", "rare"]
    skewed_df = make_df(
        spark, [(key, n % 2) for n, key in enumerate(keys)], "k string, n int"
    ).repartition(5)
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
        "k string, x int",
    )
    assert_same_rows(
        frames.SaltedLookup(lookup_df, "k").join(skewed_df, how),
        rows(skewed_df.join(lookup_df, "k", how)),
    )


def test_salted_lookup_distributes_identical_rows_across_partitions(
    spark, as_if_huge, configure
):
    configure("spark.sql.adaptive.skewJoin.enabled", False)
    skewed_df = spark.range(0, 800, 1, 40).select(least("id", lit(1)).alias("id"))
    joined_df = frames.SaltedLookup(spark.range(5), "id").join(skewed_df)
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 800 / 3


def test_preceding_sum_handles_skewed_group_across_partitions(spark, as_if_huge):
    records = [("hot", n, n % 7) for n in range(300)] + [
        ("cold", 0, 5),
        ("cold", 1, 6),
        ("single", 0, 1),
    ]
    skewed_df = make_df(
        spark, records, "key string, step int, amount bigint"
    ).repartition(5)
    preceding_sums = [
        *accumulate((amount for *_, amount in records[:299]), initial=0),
        0,
        5,
        0,
    ]
    expected = [(*record, total) for record, total in zip(records, preceding_sums)]
    assert_same_rows(
        frames.with_preceding_sum(skewed_df, "key", ["step"], "amount"), expected
    )


def test_identical_rows_get_consecutive_row_numbers(spark, as_if_huge):
    numbered_df, row_count = frames.with_row_numbers(
        spark.range(0, 200, 1, 8).select(lit(1).alias("key")), ["key"]
    )
    assert row_count == 200
    assert_same_rows(numbered_df, [(1, row_number) for row_number in range(200)])
