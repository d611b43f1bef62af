"""Tests for source mixing, using synthetic text."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyline.llm.mixing import ADDED_COLUMNS, mix_sources
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, rows

SOURCES = ["web"] * 900 + ["books"] * 90 + ["code"] * 30
RECORDS = [(n, "w " * (1 + n % 9), None, source) for n, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = Counter(
    source for _, text, _, source in RECORDS for _ in text.split()
)


def normalized_entropy(weights) -> float:
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


def test_weights_reach_target_entropy_and_sample_matches_weights(spark, as_if_huge):
    options = {"target_entropy": 0.9, "max_repeats": 20, "block_documents": 8}
    mixture = mix_sources(documents(spark, RECORDS), **options)
    weights = dict(rows(mixture.weights.select("source", "weight")))
    norm = sum(tokens**mixture.exponent for tokens in TOKENS_BY_SOURCE.values())
    assert weights == pytest.approx(
        {
            source: tokens**mixture.exponent / norm
            for source, tokens in TOKENS_BY_SOURCE.items()
        }
    )
    assert normalized_entropy(weights.values()) == pytest.approx(0.9, abs=1e-5)

    sampled_rows = mixture.documents.collect()
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for source, weight in weights.items():
        source_rows, quota = [
            row for row in sampled_rows if row.source == source
        ], weight * TOKENS_BY_SOURCE.total()
        assert sum(len(row.text.split()) for row in source_rows) == pytest.approx(
            quota, abs=5
        )
        assert sum(
            len(row.text.split()) for row in source_rows if row.mix_position < 0.5
        ) == pytest.approx(quota / 2, abs=60)
        doc_counts = Counter(row.doc_id for row in source_rows)
        repeat_counts = {
            doc_counts[doc_id]
            for doc_id, *_, doc_source in RECORDS
            if doc_source == source
        }
        assert repeat_counts == {
            math.floor(quota / TOKENS_BY_SOURCE[source]),
            math.ceil(quota / TOKENS_BY_SOURCE[source]),
        }

    assert_same_rows(
        mix_sources(
            documents(spark, RECORDS[::-1]).repartition(3), **options
        ).documents,
        sampled_rows,
    )


def test_max_repeats_caps_upsampling(spark):
    mixture = mix_sources(
        documents(spark, RECORDS), target_entropy=1, max_repeats=2, budget=3000
    )
    weights = dict(rows(mixture.weights.select("source", "weight")))
    assert weights["code"] * 3000 / TOKENS_BY_SOURCE["code"] == pytest.approx(
        2, abs=1e-4
    )
    assert mixture.documents.agg(F.max("epoch")).first()[0] == 1


def test_edge_case_rows_are_sampled_once_when_target_entropy_is_already_met(spark):
    records = [
        (1, "a b", None, None),
        (None, None, None, None),
        (2, "", None, "s"),
        (3, "w " * 300_000, None, "s"),
    ]
    records += [(4, "a", None, "t")] * 2
    docs = with_conflicting_columns(
        documents(spark, [*records, (5, " ", None, "blank")])
    )
    mixture = mix_sources(docs, target_entropy=0)
    assert mixture.exponent == 1
    assert mixture.documents.columns == [
        *(name for name in docs.columns if name != "epoch"),
        *ADDED_COLUMNS,
    ]
    expected = [(*record, "block", 0) for record in records]
    assert_same_rows(
        mixture.documents.select("doc_id", "text", "lang", "source", "block", "epoch"),
        expected,
    )


@pytest.mark.parametrize(
    "options", [{"budget": 10**6}, {"budget": -1}, {"target_entropy": 1.5}]
)
def test_rejects_infeasible_targets(spark, options):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, RECORDS), **options)
