"""Tests for toxicity scoring, using synthetic insults and obfuscated spellings."""

import math
import random

import pytest

from tallyline.llm.folding import fold_text
from tallyline.llm.toxicity import INSULTS, Lexicon, fit_lexicon
from tests.llm.corpus import random_text
from tests.llm.test_classifiers import applied, labelled


@pytest.mark.parametrize(
    "disguise, word",
    [
        ("1D10T", "idiot"),
        ("id!ot!!", "idiot"),
        ("@idiot!", "idiot"),
        ("idiot$$$", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\N{ZERO WIDTH SPACE}io\N{SOFT HYPHEN}t", "idiot"),
        ("«$tup1d»", "stupid"),
        ("1o53r", "loser"),
        ("tr@sh", "trash"),
        ("ΜΟRΟΝ", "moron"),
    ],
)
def test_normalizes_obfuscated_words(disguise, word):
    assert fold_text(f"you {disguise}, you") == fold_text(f"you {word} you")


def test_numbers_and_accents_are_not_treated_as_obfuscation():
    assert fold_text("room 455, 7.50") == " room "
    assert fold_text("Été") == " été "


def test_scores_match_hand_computed_values(spark):
    lexicon = Lexicon(
        {"trash": 6, "dolt*": 3, "go away": 2},
        ["trash can", "take out the trash", "doltish act*"],
    )
    weights = {
        None: 0,
        "": 0,
        "TR4SH": 6,
        "trash trash, dolts": 15,
        "go  away\ntrash": 8,
        "trashy adolt": 0,
        "a trash can": 0,
        "trash cannot": 6,
        "take out the trash you trash": 6,
        "doltish actions": 0,
        "word " * 300_000 + "trash": 6,
    }
    expected = [
        1 - math.exp(-weight / math.sqrt(len((text or "").split()) + 25))
        for text, weight in weights.items()
    ]
    assert applied(spark, lexicon.score, list(weights)) == pytest.approx(expected)
    assert applied(spark, Lexicon({}, []).score, ["trash"]) == [0]


def test_learns_new_insults_but_not_cooccurring_words(spark):
    rng = random.Random(5)

    def append_insults(text, suffixes):
        return f"{text} " + " ".join(f"grumb{rng.choice(suffixes)}" for _ in range(3))

    duplicate_text = append_insults("bystander " + random_text(rng, 50), "aeu")
    examples = (
        [(random_text(rng, 80), 0) for _ in range(200)]
        + [(duplicate_text, 1)] * 15
        + [(None, 1), ("", 0), ("x", None)]
    )
    examples += [(append_insults(random_text(rng, 80), "aeu"), 1) for _ in range(30)]
    examples += [(f"{random_text(rng, 80)} wretched", 1) for _ in range(10)]
    lexicon = fit_lexicon(*labelled(spark, examples))
    toxic = [
        append_insults(random_text(rng, 80), "xyz"),
        "what a GRUM8O, grumbo",
        "you idiot",
        "wretched",
    ]
    clean = [*(random_text(rng, 80) for _ in range(50)), "bystander", "wretch", None]
    assert (
        min(applied(spark, lexicon.score, toxic))
        >= 0.5
        > max(applied(spark, lexicon.score, clean))
    )


@pytest.mark.parametrize("examples", [[], [("a", 0)], [("a", 1)], [("a", 0), ("", 1)]])
def test_keeps_seed_lexicon_when_training_data_is_insufficient(spark, examples):
    assert fit_lexicon(*labelled(spark, examples)).weights == pytest.approx(INSULTS)
