"""Tests for the quality and language classifiers and their training samples. All texts, including junk, are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyline.llm.language import fit_language_model
from tallyline.llm.quality import dual_coordinate_descent, fit_quality, log_count_ratios
from tallyline.llm.training import SampleLimits, draw_sample, is_held_out
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows

LANGUAGES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ung ei ä ter ne",
    "cc": "жа ло ми ны су",
}


def labelled(spark, examples, label_type="int"):
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = make_df(
        spark,
        [(n, label) for n, (_, label) in enumerate(examples)],
        f"doc_id bigint, label {label_type}",
    )
    return with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)


def applied(spark, column_fn, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(column_fn(col("text")))
        .collect()
    ]


def test_folds_are_assigned_by_id_checksum(spark):
    docs_df = documents(spark, [(n,) for n in (None, *range(-5, 30))])
    result_df = docs_df.select("doc_id", is_held_out(col("doc_id"), 3, 1))
    assert_same_rows(
        result_df,
        [
            (None, False),
            *((n, zlib.crc32(str(n).encode()) % 3 == 1) for n in range(-5, 30)),
        ],
    )


@pytest.mark.parametrize(
    "bound", [SampleLimits(rows=100), SampleLimits(text_bytes=1000)]
)
def test_sample_is_bounded_balanced_and_reproducible(spark, bound):
    docs_df, labels_df = labelled(
        spark, [(f"{n:010d}", int(n % 10 == 0)) for n in range(2000)]
    )
    sample = draw_sample(docs_df, labels_df, bound, "doc_id", "text")
    assert sample.sampled.total() == 100 and 35 <= sample.sampled[1] <= 65
    assert sample.labelled == {0: 1800, 1: 200}
    second_sample = draw_sample(
        docs_df.union(docs_df).repartition(3),
        labels_df.repartition(5),
        bound,
        "doc_id",
        "text",
    )
    assert_same_rows(second_sample.rows, rows(sample.rows))


def test_sample_excludes_nulls_and_duplicates(spark):
    docs_df = documents(
        spark, [(None, "a"), (1, None), (2, "b"), (3, "d"), (3, "c"), (4, "")]
    )
    labels_df = make_df(
        spark,
        [(None, 1), (1, 1), (2, None), (3, 0), (3, 0), (3, 1), (4, 1)],
        "doc_id bigint, label int",
    )
    sample = draw_sample(docs_df, labels_df, SampleLimits(), "doc_id", "text")
    assert_same_rows(sample.rows.select("text", "label"), [("c", 0), ("c", 1), ("", 1)])


def test_log_count_ratios_match_hand_computed_values():
    doc_features = [np.array(buckets) for buckets in ([0, 1], [0, 1, 2], [0], [1])]
    ratios = log_count_ratios(doc_features, np.array([True, True, True, False]))
    assert ratios[:4] == pytest.approx(
        [np.log((4 / 7) / (1 / 3)), np.log((3 / 7) / (2 / 3)), 0, 0]
    )


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 3))
    labels = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=80))

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.1
            * np.maximum(1 - labels * (points @ weights[:3] + weights[3]), 0).sum()
        )

    solution = np.append(
        *dual_coordinate_descent(
            [(np.arange(3), point) for point in points], labels, 3, 0.1
        )
    )
    assert objective(solution) <= 1.005 * min(
        objective(solution + noise) for noise in rng.normal(0, 0.05, (2000, 4))
    )


def test_quality_model_generalises_to_unseen_vocabulary(spark):
    rng = random.Random(3)

    def generate_examples(count, syllables):
        for _ in range(count):
            words = random_text(rng, rng.randint(30, 200), syllables).split()
            yield " ".join(words).capitalize() + ".", 1
            yield " ".join(f"{word.upper()}!!" for word in words), 0
            yield " ".join(word for word in words[:20] for _ in range(6)), 0

    model = fit_quality(
        *labelled(
            spark,
            [*generate_examples(40, LANGUAGES["aa"]), (None, 1), ("", 0), ("odd", 7)],
        )
    )
    texts, labels = zip(*generate_examples(20, "bra fen gol tis wup"))
    assert [int(score >= 0.5) for score in applied(spark, model.score, texts)] == list(
        labels
    )
    null_score, empty_score, long_score = applied(
        spark, model.score, [None, "", "Fine start. " + "JUNK!! MORE!! " * 200_000]
    )
    assert 0 <= null_score == empty_score <= 1 and long_score < 0.5


@pytest.mark.parametrize(
    "examples, is_good", [([], True), ([("a", 1)], True), ([("a", 0)], False)]
)
def test_quality_score_is_constant_without_both_classes(spark, examples, is_good):
    (score,) = set(
        applied(
            spark, fit_quality(*labelled(spark, examples)).score, ["a", "b c", None]
        )
    )
    assert (score >= 0.5) == is_good


def test_identifies_languages_and_rejects_uncertain_predictions(spark):
    rng = random.Random(4)

    def generate_examples(count, num_words):
        return [
            (random_text(rng, num_words, syllables), lang)
            for lang, syllables in LANGUAGES.items()
            for _ in range(count)
        ]

    model = fit_language_model(
        *labelled(
            spark,
            [*generate_examples(30, 60), ("", "aa"), (None, "bb"), ("x", None)],
            "string",
        )
    )
    texts, languages = zip(*generate_examples(30, 6))
    predictions = applied(spark, model.identify, [text.upper() for text in texts])
    assert [(pred.language, pred.rejected) for pred in predictions] == [
        (lang, False) for lang in languages
    ]

    mixed_text = f"{random_text(rng, 3000, LANGUAGES['aa'])} {random_text(rng, 100_000, LANGUAGES['bb'])}"
    *blank_preds, unseen_pred, mixed_pred = applied(
        spark, model.identify, [None, "", "12 + ½ 😀 _", "日本語の文章です", mixed_text]
    )
    assert set(map(tuple, blank_preds)) == {("und", 0.0, True)}
    assert unseen_pred.language in LANGUAGES and unseen_pred.rejected
    assert mixed_pred.language == "bb"


@pytest.mark.parametrize(
    "examples, language",
    [([], "und"), ([("abc", "aa")], "aa"), ([("1", "bb"), ("", "aa")], "aa")],
)
def test_language_model_handles_minimal_training_data(spark, examples, language):
    model = fit_language_model(*labelled(spark, examples, "string"))
    assert [
        pred.language for pred in applied(spark, model.identify, ["text", None])
    ] == [language, "und"]
