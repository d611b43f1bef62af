"""Tests for detecting and removing benchmark contamination in documents. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import decontamination
from tallyline.llm.decontamination import drop_contaminated, find_contamination
from tallyline.llm.words import WHITE_SPACE, Words
from tallyline.llm.wu_manber import WuManber
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    to_binary_array,
    ascii_lower,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows

TEN_WORDS = "one two three four five six seven eight nine ten"


def brute_force_contamination(records, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_words = [(item_id, tokenize(text)) for item_id, text in items]
    ngrams = [
        (item_id, words[n : n + window])
        for item_id, words in item_words
        for n in range(max(len(words) - window, 0) + 1)
    ]
    for doc_id, text in records:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start in (
                n
                for n in range(len(words))
                if ngram and words[n : n + len(ngram)] == ngram
            ):
                hit_positions |= set(range(start, start + len(ngram)))
                matched_ids |= {str(item_id)} - {"None"}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=200), max_size=4),
    st.integers(1, 7),
    st.text("abc", min_size=7, max_size=20),
)
def test_search_finds_all_occurrences(texts, length, source):
    starts = np.arange(len(source) - length + 1)
    matcher = WuManber(
        Words(to_binary_array([" ".join(source)]), WHITE_SPACE), starts, length
    )
    words = Words(to_binary_array(" ".join(text) for text in texts), WHITE_SPACE)
    expected = [
        (offset + position, start)
        for offset, text in zip(words.offsets, texts)
        for position in range(len(text))
        for start in starts
        if text.startswith(source[start : start + length], position)
    ]
    assert sorted(zip(*matcher.search(words))) == expected


def test_search_skips_most_words_in_clean_text(monkeypatch):
    rng, hash_counts = random.Random(1), []
    matcher = WuManber(
        Words(to_binary_array([random_text(rng, 500)]), WHITE_SPACE), np.arange(491), 10
    )
    words = Words(to_binary_array([random_text(rng, 50_000)]), WHITE_SPACE)
    monkeypatch.setattr(
        words,
        "hashes",
        lambda indices: hash_counts.append(len(indices))
        or Words.hashes(words, indices),
    )
    assert not len(matcher.search(words)[0])
    assert sum(hash_counts) < 0.5 * len(words)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda _, indices: np.ones(len(indices), np.uint64)
    )
    matcher = WuManber(Words(to_binary_array(["ab cd"]), WHITE_SPACE), np.arange(1), 2)
    assert matcher.search(Words(to_binary_array(["ab ce ab cd"]), WHITE_SPACE))[
        0
    ].tolist() == [2]


@pytest.mark.parametrize("pass_bytes", [10**6, 400])
def test_single_and_multi_pass_results_match_brute_force(spark, pass_bytes):
    rng = random.Random(2)

    def generate_text(num_words):
        return "".join(
            rng.choice("aAbéÉ") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [(n % 13, generate_text(rng.randint(3, 9))) for n in range(25)] + [
        (None, generate_text(4)),
        (50, None),
        (51, "?!"),
    ]
    records = [(n, generate_text(rng.randint(0, 90))) for n in range(60)]
    result_df = find_contamination(
        documents(spark, records),
        make_df(spark, items, BENCHMARK_SCHEMA),
        5,
        pass_bytes,
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(records, items, 5),
    )


def test_spans_report_word_and_character_offsets(spark):
    benchmark_df = make_df(
        spark, [(10, f"{TEN_WORDS} eleven"), (9, "Größe ok")], BENCHMARK_SCHEMA
    )
    text = f"😀 größe-OK! x {TEN_WORDS.upper()}, eleven."
    result = find_contamination(
        documents(spark, [(0, "größe ok"), (1, text)]).coalesce(1), benchmark_df
    ).collect()[1]
    assert [(span.first_word, span.words) for span in result.spans] == [(1, 2), (4, 11)]
    assert [text[span.start : span.end] for span in result.spans] == [
        "größe-OK",
        f"{TEN_WORDS.upper()}, eleven",
    ]
    assert result.item_ids == ["10", "9"]


def test_drops_only_contaminated_rows_without_shuffle(spark):
    clean_records = [
        (1, None),
        (2, ""),
        (None, "one two three four five"),
        (3, "six seven eight nine ten"),
        (4, "a"),
        (4, "a"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*clean_records, (5, "filler " * 300_000 + TEN_WORDS)]
        ).coalesce(1)
    )
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            make_df(spark, [(1, TEN_WORDS)] * 2, BENCHMARK_SCHEMA)
        ),
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        clean_df.select("doc_id", "text", "n_words"),
        [(*record, "n_words") for record in clean_records],
    )


def test_empty_benchmark_produces_no_matches(spark):
    docs_df = with_conflicting_columns(documents(spark, [(1, TEN_WORDS)]))
    result_df = find_contamination(docs_df, make_df(spark, [], BENCHMARK_SCHEMA))
    assert rows(result_df.select("n_words", "n_hit", "spans", "item_ids")) == [
        (10, 0, [], [])
    ]


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_splitting_oversized_item_across_passes_preserves_ngrams(spark, request, scale):
    request.getfixturevalue(scale)
    words = [f"Wörd{n}" for n in range(80)]
    words[40] *= 100
    items = [(1, ", ".join(words)), (2, "two words"), (3, None)]
    texts = [
        " ".join(words[start : start + length])
        for start in range(80)
        for length in (9, 10)
    ]
    records = [
        *enumerate([*texts, " ".join(words), None, ""]),
        *[(None, "just two words")] * 90,
    ]
    docs_df = with_conflicting_columns(documents(spark, records).repartition(4))
    result_df = find_contamination(
        docs_df, make_df(spark, items, BENCHMARK_SCHEMA), pass_bytes=1200
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(records, items, 10),
    )


def test_large_benchmark_without_words_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, [(1, TEN_WORDS)]),
        make_df(spark, [(1, "?" * 99)], BENCHMARK_SCHEMA),
        10,
        50,
    )
    assert rows(result_df.select("n_words", "n_hit", "item_ids")) == [(10, 0, [])]


def test_intermediate_passes_materialize_only_matches(spark, monkeypatch):
    original_materialize = decontamination.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    docs_df = documents(
        spark, [(0, "item 1, item 5"), *((n, f"clean text {n}") for n in range(1, 50))]
    )
    benchmark_df = make_df(
        spark, [(n, f"item {n}") for n in range(6)], BENCHMARK_SCHEMA
    )
    contaminated_df = find_contamination(docs_df, benchmark_df, pass_bytes=50).filter(
        "n_hit > 0"
    )
    assert rows(contaminated_df.select("doc_id", "spans.words", "item_ids")) == [
        (0, [4], ["1", "5"])
    ]
    assert [df.count() for df in materialized_dfs] == [1, 0]
