"""Tests for exact deduplication. All texts are synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, explode, lit, lower, trim

from tallyline.llm.exact_dedup import (
    FILTER_BLOCKS,
    DuplicateBloomFilter,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.corpus import documents, get_executed_plan, with_conflicting_columns
from tests.support import assert_same_rows

LONG_TEXT = "word " * 400_000


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("scale, blocks", [("spark", FILTER_BLOCKS), ("as_if_huge", 1)])
def test_deduplicates_edge_case_rows(spark, request, scale, blocks):
    request.getfixturevalue(scale)
    records = [
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "A"),
        (5, "a "),
        (None, "a"),
        (6, "b"),
        (6, "b"),
        (None, "c"),
    ]
    records += [(7, LONG_TEXT), (8, LONG_TEXT), (9, LONG_TEXT + ".")]
    expected = [
        (1, 2, 2, False, sha256_hex("")),
        (2, 2, 2, True, sha256_hex("")),
        (3, 3, 2, True, sha256_hex("a")),
        (None, 3, 2, False, sha256_hex("a")),
        (4, 4, 1, True, sha256_hex("A")),
        (5, 5, 1, True, sha256_hex("a ")),
        (6, 6, 2, True, sha256_hex("b")),
        (6, 6, 2, False, sha256_hex("b")),
        (None, None, 1, True, sha256_hex("c")),
        (7, 8, 2, False, sha256_hex(LONG_TEXT)),
        (8, 8, 2, True, sha256_hex(LONG_TEXT)),
        (9, 9, 1, True, sha256_hex(LONG_TEXT + ".")),
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    assert_same_rows(exact_duplicates(docs_df, filter_blocks=blocks), expected)
    deduplicated_df = drop_exact_duplicates(docs_df, filter_blocks=blocks)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "digest"),
        [(row[0], "digest") for row in expected if row[3]],
    )


def test_applies_custom_normalisation_before_hashing(spark):
    result_df = exact_duplicates(
        documents(spark, [(1, " A"), (2, "a")]), lambda text: lower(trim(text))
    )
    assert_same_rows(
        result_df, [(1, 2, 2, False, sha256_hex("a")), (2, 2, 2, True, sha256_hex("a"))]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    group_sizes = explode(lit([*range(2, 40), 255, 256, 257, 4096, 4097])).alias("size")
    duplicates_df = (
        spark.range(1)
        .select(group_sizes)
        .select(explode(array_repeat(-col("size"), "size")).alias("digest"))
    )
    digests_df = duplicates_df.union(spark.range(30_000))
    for blocks in (FILTER_BLOCKS, 200):
        _, unique_df = DuplicateBloomFilter(digests_df, blocks).split(digests_df)
        min_digest, unique_count = unique_df.agg(F.min("digest"), count("*")).first()
        assert min_digest >= 0 and unique_count > 0.985 * 30_000
        assert "hashpartitioning" not in get_executed_plan(unique_df)
