"""Tests for the generic operators, using synthetic input data."""

import math
import random
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from tallyline.functions.dates import (
    parse_compact_date,
    parse_iso_date,
    parse_loose_date,
)
from tallyline.functions.strings import normalized
from tallyline.operators import blocks
from tallyline.operators.aggregate import count_by_key, extremes_by_key, latest_per_key
from tallyline.operators.learning import fit_kmeans, fit_linear, fit_logistic
from tallyline.operators.ranking import (
    top_n_per_group,
    with_global_row_number,
    with_running_totals,
)
from tallyline.operators.reshape import (
    replace_sentinel_with_null,
    unpivot_measures,
    tokenize,
)
from tallyline.operators.skew import HotKeys, salted_join
from tallyline.operators.sorting import sort_by_measure, sort_records
from tests.support import assert_same_rows, make_raw_lines_df, make_df, rows

LEAP_DAY = date(2024, 2, 29)


def applied(spark, column_fn, texts):
    return dict(
        rows(make_raw_lines_df(spark, texts).select("value", column_fn(col("value"))))
    )


@pytest.mark.parametrize(
    ("parse", "readable"),
    [
        (parse_iso_date, {"2024-02-29"}),
        (parse_compact_date, {"20240229"}),
        (
            parse_loose_date,
            {"2024-02-29", "20240229", "2024-2-29", "2024/2/29", "\t2024-02-29 "},
        ),
    ],
)
def test_date_parsers_accept_only_valid_dates_in_supported_formats(
    spark, parse, readable
):
    texts = [
        "2024-02-29",
        "20240229",
        "2024-2-29",
        "2024/2/29",
        "\t2024-02-29 ",
        "2024/02-29",
        "2024-02-29T",
    ]
    texts += [
        "2023-02-29",
        "20230229",
        "1899-12-31",
        "21000101",
        "2024-02",
        "2024-00-10",
        "",
        None,
    ]
    assert applied(spark, parse, texts) == {
        text: LEAP_DAY if text in readable else None for text in texts
    }


def test_normalized_strips_only_leading_and_trailing_symbols(spark):
    expected = {
        "«It's!»": "it's",
        "--": "",
        "ΟΔΟΣ.": "οδος",
        "É,": "é",
        "a B\U0001f600": "a b",
    }
    assert applied(spark, normalized, expected) == expected


def test_tokenize_keeps_other_columns_and_duplicate_tokens(spark):
    texts_df = make_df(
        spark,
        [(1, "a\r\nb a"), (None, "c d"), (3, " \f"), (4, None)],
        "id int, text string",
    )
    assert_same_rows(
        tokenize(texts_df, "text"), [(1, "a"), (1, "a"), (1, "b"), (None, "c d")]
    )


def test_unpivot_and_sentinel_replacement_keep_one_row_per_value(spark):
    daily_df = make_df(
        spark,
        [("a", 999.0, 5.0), ("b", None, 5.0), ("b", 5.0, 5.0)],
        "k string, x double, y double",
    )
    cleaned_df = replace_sentinel_with_null(
        unpivot_measures(daily_df, "k", ["x", "y"]), "reading"
    )
    assert_same_rows(
        cleaned_df, [("a", None), ("a", 5.0), ("b", None), *[("b", 5.0)] * 3]
    )


def test_count_by_key_treats_null_as_a_distinct_key(spark):
    events_df = make_df(
        spark,
        [(None, "a"), (None, "a"), (1, None), (1, "a"), (1, "a ")],
        "user int, kind string",
    )
    expected = [(None, "a", 2), (1, None, 1), (1, "a", 1), (1, "a ", 1)]
    assert_same_rows(count_by_key(events_df, ["user", "kind"]), expected)


def test_extremes_ignore_nan_but_not_infinity(spark):
    readings = [
        (1, math.nan),
        (1, 999.0),
        (1, -math.inf),
        (2, None),
        (2, math.nan),
        (None, -0.0),
    ]
    actual = rows(
        extremes_by_key(make_df(spark, readings, "k int, x double"), "k", "x").orderBy(
            "k"
        )
    )
    assert repr(actual) == repr(
        [(None, 0.0, 0.0), (1, 999.0, -math.inf), (2, None, None)]
    )


def test_latest_per_key_returns_latest_row_even_with_null_values(spark):
    versions_df = make_df(
        spark,
        [(5, "a", 1, 9), (None, "a", 2, 1), (None, "a", 2, 1)],
        "x int, k string, t int, n int",
    )
    assert rows(latest_per_key(versions_df, "k", ["t", "n"])) == [(None, "a", 2, 1)]


def test_sort_by_measure_keeps_ties_and_duplicates(spark):
    counts_df = make_df(
        spark, [("b", 9), ("z", None), ("a", 10), ("a", 9), ("a", 9)], "k string, n int"
    )
    assert rows(sort_by_measure(counts_df, "n", "k")) == [
        ("a", 9),
        ("a", 9),
        ("b", 9),
        ("a", 10),
        ("z", None),
    ]


def test_sort_distributes_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 64_000, 1, 32).select(
        when(col("id") % 4 > 0, 500).otherwise(col("id")).alias("n")
    )
    partitioned_rows = rows(
        sort_records(skewed_df, ["n"]).select("n", spark_partition_id())
    )
    assert partitioned_rows == sorted(partitioned_rows)
    assert (
        max(Counter(partition_id for _, partition_id in partitioned_rows).values())
        < 64_000 / 4
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark, as_if_large):
    values = random.Random(1).choices([None, 7, 7, 7, *range(6)], k=400)
    sorted_values = sorted((n for n in values if n is not None), reverse=True) + [
        None
    ] * values.count(None)
    df = make_df(spark, [(n,) for n in values], "n int")
    assert_same_rows(
        with_global_row_number(df, ["n:desc"]), enumerate(sorted_values, 1)
    )


@pytest.mark.parametrize("within", [[], ["k"]])
def test_running_totals_accumulate_across_partitions(spark, as_if_large, within):
    rng = random.Random(2)
    records = [
        (rng.choice("abbbbbcd"), t, rng.choice([None, -1, 5])) for t in range(300)
    ]
    expected = []
    for group in (
        [[r for r in records if r[0] == k] for k in "abcd"] if within else [records]
    ):
        expected += [
            (*r, total) for r, total in zip(group, accumulate(r[2] or 0 for r in group))
        ]
    df = make_df(spark, records, "k string, t int, x int")
    assert_same_rows(
        with_running_totals(df, ["t"], {"total": col("x")}, within), expected
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("k", when(col("id") > 0, 1))
    top_n_df = top_n_per_group(df, ["k"], ["id:desc"], 2)
    top_n_df.explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]
    assert_same_rows(top_n_df, [(0, None, 1), (99, 1, 1), (98, 1, 2)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = ["hot"] * 300 + [None] * 100 + ["unmatched"] * 50 + ["cold", "rare"]
    df = make_df(spark, [(key, n) for n, key in enumerate(keys)], "k string, n int")
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
        "k string, x int",
    )
    assert_same_rows(
        salted_join(df, lookup_df, "k", how), rows(df.join(lookup_df, "k", how))
    )


def test_only_hot_keys_are_salted(spark, as_if_large):
    df = make_df(
        spark,
        [("hot" if n < 400 else "cold", n) for n in range(410)],
        "k string, n int",
    )
    bucket_sizes = Counter(rows(HotKeys(df, "k").spread(df).select("k", "_salt")))
    assert bucket_sizes["cold", 0] == 10
    assert max(bucket_sizes.values()) <= 40


def test_linear_fit_is_accurate_with_duplicate_feature(spark):
    x, y = col("id") % 7, col("id") % 5
    df = spark.range(200)
    error = fit_linear(df, [x, y, y], 2 * x - 3 * y) - (2 * x - 3 * y)
    assert df.agg(F.max(F.abs(error))).first()[0] < 0.05


def test_models_fall_back_on_degenerate_training_data(spark):
    df, x = spark.range(8), col("id")
    assert df.select(fit_linear(df.limit(0), [x], x)).first()[0] == 0
    assert df.select(fit_linear(df, [lit(0)], x)).first()[0] == 0
    assert math.isfinite(df.select(fit_linear(df, [x], lit(3))).first()[0])
    assert df.select(fit_logistic(df, [x], lit(True))).first()[0] == 0.9


@pytest.mark.parametrize("distinct", [1, 3, 6, 7])
def test_kmeans_cluster_ids_are_contiguous(spark, distinct):
    points_df = spark.range(60).select(
        least("id", lit(distinct - 1)).cast("double").alias("x")
    )
    cluster_ids_df = points_df.select(fit_kmeans(points_df, [col("x")], 6)).distinct()
    assert sorted(rows(cluster_ids_df)) == [
        (cluster_id,) for cluster_id in range(min(distinct, 6))
    ]


def test_block_join_and_aggregation_include_all_rows_with_hot_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 20)
    key_pairs = [(0, b) for b in range(200)] + [
        (a, b) for a in range(1, 20) for b in (0, 1000 + a)
    ]
    by_a, by_b = Counter(), Counter()
    for a, b in key_pairs:
        by_a[a, None] += a + b
        by_b[None, b] += a + b
    with blocks.in_blocks(
        make_df(spark, key_pairs, "a bigint, b bigint"), "a", "b"
    ) as block_table:
        assert block_table.count >= len(key_pairs) / 20
        assert block_table.rows.filter("a = 0").select("_block").distinct().count() > 1
        lookups = {
            key: block_table.locate(
                spark.range(2000).selectExpr(f"id {key}", f"id of_{key}"), key
            )
            for key in "ab"
        }
        subtotals_df = block_table.subtotals(
            block_table.join(**lookups), F.sum(col("of_a") + col("of_b")).alias("value")
        )
        totals_df = block_table.totals(subtotals_df, F.sum("value").alias("value"))
        assert_same_rows(
            totals_df.drop(blocks.POSITIONS_COLUMN),
            [(*key, value) for key, value in {**by_a, **by_b}.items()],
        )
