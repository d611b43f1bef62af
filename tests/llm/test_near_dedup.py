"""Tests for near-duplicate detection and removal, using synthetic text."""

import random

import pytest

from tallyline.llm import near_dedup
from tallyline.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyline.llm.similarity import Similarity
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    near_duplicates_by_all_pairs,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LONG_TEXT = " ".join(f"w{n}" for n in range(200_000))
EDGE_CASE_RECORDS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Word"),
    (5, "word\t"),
    (None, "WORD"),
    (6, "É"),
    (7, "é"),
    (8, "twice over"),
    (8, "twice over"),
    (8, "another text"),
    (None, "no id"),
    (9, LONG_TEXT),
    (10, f"start {LONG_TEXT}"),
    (
        11,
        LONG_TEXT[: len(LONG_TEXT) // 2]
        + LONG_TEXT[len(LONG_TEXT) // 2 :].replace("w", "v"),
    ),
]


def make_near_duplicate_corpus(shingle_words: int) -> list[tuple]:
    """Build clusters spanning the similarity threshold, a chain of successive edits, and texts sharing boilerplate."""
    rng = random.Random(shingle_words)
    length = 50 * shingle_words
    base = random_text(rng, length)
    boilerplate = random_text(rng, 60)
    chain = [random_text(rng, length)]
    variant = apply_random_edits(rng, base, 9)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts = (
        [base] * 20
        + [
            apply_random_edits(rng, center, n % 9)
            for center in (base, variant)
            for n in range(90)
        ]
        + chain
    )
    texts += [f"{boilerplate} {random_text(rng, n % 30)}" for n in range(60)] + [
        random_text(rng, n) for n in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("shingle_words, scale", [(2, "as_if_huge"), (5, "spark")])
def test_components_match_all_pairs_reference(spark, request, shingle_words, scale):
    request.getfixturevalue(scale)
    records = make_near_duplicate_corpus(shingle_words)
    expected = near_duplicates_by_all_pairs(records, shingle_words)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 200
    assert_same_rows(
        find_near_duplicates(
            documents(spark, records).repartition(4), Similarity(shingle_words)
        ),
        expected,
    )


def test_matches_pairs_at_threshold_but_not_just_below(spark):
    def make_text(pair_id, num_words):
        return " ".join(f"p{pair_id}w{n}" for n in range(num_words))

    records = [
        (2 * n + side, make_text(n, 101 if side else 81 - n % 2))
        for n in range(400)
        for side in (0, 1)
    ]
    expected = [
        (2 * n + side, 2 * n + side * (n % 2)) for n in range(400) for side in (0, 1)
    ]
    result = find_near_duplicates(documents(spark, records), Similarity(2))
    assert_same_rows(result.select("doc_id", "component_id"), expected)


def test_documents_sharing_only_a_template_are_pruned_before_tiling(spark, monkeypatch):
    def make_page(n):
        return " ".join(
            [*(f"common{i}" for i in range(100)), *(f"own{n}.{i}" for i in range(20))]
        )

    original_tiles = near_dedup._tiles
    tile_inputs = []
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda members, sets: tile_inputs.append(members)
        or original_tiles(members, sets),
    )
    records = [(n, make_page(n)) for n in range(2000)] + [
        (2000 + n, f"{make_page(n)} again") for n in range(5)
    ]
    duplicates = (
        find_near_duplicates(documents(spark, records))
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert_same_rows(duplicates, [(2000 + n, n) for n in range(5)])
    assert tile_inputs[0].count() < 20


def test_assigns_edge_case_rows_to_expected_components(spark):
    result = find_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_RECORDS)), Similarity(2)
    )
    empty_rows = [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]
    short_rows = [
        (4, 1, 4, True),
        (5, 1, 4, False),
        (None, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
    ]
    long_rows = [
        (9, 199_999, 9, True),
        (10, 200_000, 9, False),
        (11, 199_999, 11, True),
    ]
    assert_same_rows(
        result,
        [
            *empty_rows,
            *short_rows,
            *[(8, 1, 8, True)] * 3,
            (None, 1, None, True),
            *long_rows,
        ],
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_RECORDS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "node"),
        [(n, "node") for n in (1, 2, 3, 4, 6, 7, 8, 8, None, 9, 11)],
    )


def test_salting_preserves_results_for_skewed_duplicate_and_empty_rows(
    spark, as_if_huge
):
    empty_rows = [(None, None)] * 50 + [(n, "") for n in range(100, 150)]
    records = (
        [(1, "one row over and over")] * 60
        + [(n, "one text under many ids") for n in range(2, 62)]
        + empty_rows
    )
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, records).repartition(4))
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [records[0], records[60], *empty_rows]
    )


@pytest.mark.parametrize(
    "percent, width", [(10, 1), (50, 2), (80, 6), (90, 9), (100, 288)]
)
def test_band_width_increases_with_threshold(percent, width):
    assert Similarity(percent=percent).band_registers == width
