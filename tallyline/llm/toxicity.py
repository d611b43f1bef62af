"""Toxicity scoring with a weighted lexicon, matched against normalised text by an Aho-Corasick automaton.

A text's evidence is the total weight of its matches divided by the square root of its smoothed word count,
and its score is ``1 - exp(-evidence)``. Matches inside an exception phrase are ignored. `fit_lexicon`
learns additional terms and fits all weights from labelled documents.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, log, when

from tallyline.llm.arrays import (
    to_list_array,
    list_lengths,
    apply_text_udf,
    counts_to_parent_indices,
)
from tallyline.llm.folding import fold_text
from tallyline.llm.training import (
    Sample,
    SampleLimits,
    filter_binary_labels,
    draw_sample,
)

# Common English insults and their weights. A trailing asterisk matches any suffix.
INSULTS = {
    "asshole*": 12.0,
    "bastard*": 8.0,
    "bitch*": 10.0,
    "cretin*": 10.0,
    "dumbass*": 12.0,
    "fuck*": 10.0,
    "idiot*": 10.0,
    "imbecile*": 10.0,
    "jerk": 5.0,
    "kill yourself": 20.0,
    "loser*": 5.0,
    "moron*": 10.0,
    "pathetic": 4.0,
    "scum*": 8.0,
    "shut up": 4.0,
    "stupid": 5.0,
    "trash": 3.0,
    "worthless": 4.0,
}
# Allowlist of harmless phrases that contain a lexicon term.
EXCEPTIONS = (
    "bastard file",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collection",
)

_LENGTH_PRIOR = 25
_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
_MIN_TOXIC_DOCS = 2
_MIN_LIFT = 4
_PRIOR_EXPOSURE = 0.05
_MIN_WEIGHT = 0.25
_EM_STEPS = 300


class Lexicon:
    """A set of terms with non-negative weights, plus exception phrases.

    Both are normalised with `fold_text`, like the input, and match whole words unless they end in ``*``.
    """

    def __init__(
        self,
        weights: Mapping[str, float] = INSULTS,
        exceptions: Iterable[str] = EXCEPTIONS,
    ):
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError("weights must not be negative")
        self._automaton = ahocorasick.Automaton()
        for term_id, entry in [
            *enumerate(self.weights),
            *((None, phrase) for phrase in self.exceptions),
        ]:
            pattern = _entry_to_pattern(entry)
            if pattern.strip():
                self._automaton.add_word(
                    pattern, (term_id, len(pattern), len(pattern.rstrip()))
                )
        self._automaton.make_automaton()

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1, where 0.5 or more is toxic. Null and empty texts score 0."""
        return apply_text_udf(self._scores, "double", text)

    def densities(self, text: Column) -> Column:
        """Return each matched term's index in `weights` (``term``) and length-normalised count (``density``)."""
        return apply_text_udf(
            self._density_lists, "array<struct<term: bigint, density: double>>", text
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_indices, term_ids, densities = self._densities(texts)
        weights = np.fromiter(self.weights.values(), float)
        return pa.array(
            1
            - np.exp(
                -np.bincount(text_indices, weights[term_ids] * densities, len(texts))
            )
        )

    def _density_lists(self, texts: pa.Array) -> pa.Array:
        text_indices, *fields = self._densities(texts)
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["term", "density"]),
            text_indices,
            len(texts),
        )

    def _densities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matches = []
        for text_index, text in enumerate(texts.to_pylist()):
            folded = fold_text(text.decode(errors="replace"))
            if counts := Counter(self._matches(folded)):
                scale = (folded.count(" ") - 1 + _LENGTH_PRIOR) ** -0.5
                matches += [
                    (text_index, term_id, count * scale)
                    for term_id, count in counts.items()
                ]
        text_indices, term_ids, densities = np.array(matches).reshape(-1, 3).T
        return text_indices.astype(np.int64), term_ids.astype(np.int64), densities

    def _matches(self, folded: str) -> list[int]:
        """Return the term index of every match that is not contained in an exception phrase."""
        if not len(self._automaton):
            return []
        spans = [
            (end - size, end - size + trimmed_size, term_id)
            for end, (term_id, size, trimmed_size) in self._automaton.iter(folded)
        ]
        exception_spans = sorted(
            (start, end) for start, end, term_id in spans if term_id is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return [
            term_id
            for start, end, term_id in spans
            if term_id is not None and max_ends[bisect_right(starts, start)] < end
        ]


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon | None = None,
    limits: SampleLimits = SampleLimits(),
    max_terms: int = 5000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Lexicon:
    """Extend and reweight ``seed_lexicon`` using the documents that have a ``label`` in ``labels`` (1 is toxic).

    The lexicon is fitted on a sample bounded by ``limits``; see `draw_sample` for null and duplicate
    handling. Weights for the ``max_terms`` most discriminative words and stems are fitted jointly, so a
    word that only co-occurs with an insult is dropped. Seed terms absent from the sample keep their
    weights. If either class is missing, the seed lexicon (by default `INSULTS`) is returned unchanged.
    """
    seed_lexicon = seed_lexicon or Lexicon()
    sample = draw_sample(
        docs, filter_binary_labels(labels), limits, id_column, text_column
    )
    if len(sample.sampled) < 2:
        return seed_lexicon

    seed_patterns = set(map(_entry_to_pattern, seed_lexicon.weights))
    new_terms = [
        term
        for term in _select_discriminative_terms(sample, max_terms)
        if _entry_to_pattern(term) not in seed_patterns
    ]
    candidates = Lexicon(
        seed_lexicon.weights | dict.fromkeys(new_terms, 0.0), seed_lexicon.exceptions
    )
    features = sample.rows.select(
        "rank", "label", candidates.densities(col("text")).alias("found")
    )
    priors = np.fromiter(candidates.weights.values(), float)
    weights = _fit_weights_em(features.toArrow().sort_by("rank"), sample, priors)
    learned = {
        term: weight
        for term, weight in zip(candidates.weights, weights.tolist())
        if weight >= _MIN_WEIGHT
    }
    return Lexicon(learned, seed_lexicon.exceptions)


def _entry_to_pattern(entry: str) -> str:
    return fold_text(entry).rstrip() if entry.endswith("*") else fold_text(entry)


def _select_discriminative_terms(sample: Sample, max_terms: int) -> list[str]:
    """Return terms with high lift in toxic texts relative to clean texts, most discriminative first.

    A stem must have multiple continuations in toxic texts, so that "pathetic" alone does not flag "path".
    """
    term_list = apply_text_udf(
        _extract_terms, "array<struct<term: string, sequel: string>>", col("text")
    ).alias("terms")
    terms = sample.rows.select("label", term_list).select("label", inline("terms"))
    toxic_count = F.sum("label")
    clean_count = F.sum(1 - col("label"))
    next_char = when(col("label") == 1, F.ascii("sequel"))
    lift = (toxic_count / sample.sampled[1]) / ((clean_count + 0.5) / sample.sampled[0])
    is_allowed = ~col("term").endswith("*") | (F.min(next_char) < F.max(next_char))
    stats = terms.groupBy("term").agg(
        toxic_count.alias("toxic"), lift.alias("lift"), is_allowed.alias("is_allowed")
    )
    candidates = stats.filter("is_allowed").filter(
        (col("toxic") >= _MIN_TOXIC_DOCS) & (col("lift") >= _MIN_LIFT)
    )
    top_terms = candidates.orderBy((col("toxic") * log("lift")).desc(), "term").limit(
        max_terms
    )
    return [row.term for row in top_terms.collect()]


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and stems, pairing each stem with one character that follows it."""

    def extract(text: bytes) -> list[tuple[str, str]]:
        folded = fold_text(text.decode(errors="replace"))
        words = {word: "" for word in folded.split() if len(word) <= _MAX_TERM_LENGTH}
        stems = {
            f"{word[:n]}*": word[n : n + 1]
            for n in _STEM_LENGTHS
            for word in words
            if len(word) >= n
        }
        return list((stems | words).items())

    entry_type = pa.struct([("term", pa.string()), ("sequel", pa.string())])
    return pa.array([extract(text) for text in texts.to_pylist()], pa.list_(entry_type))


def _fit_weights_em(
    features: pa.Table, sample: Sample, priors: np.ndarray
) -> np.ndarray:
    """Fit term weights to maximise the likelihood of the labels, using expectation maximisation.

    Each iteration attributes every toxic text to its terms in proportion to their evidence, then sets each
    term's weight to its expected count divided by its exposure across all texts. Clean texts are
    reweighted to correct for the difference in class sampling rates.
    """
    matches = features["found"].combine_chunks()
    text_indices = counts_to_parent_indices(list_lengths(matches))
    term_ids, densities = (
        matches.flatten().field(name).to_numpy() for name in ("term", "density")
    )
    is_toxic = features["label"].to_numpy() == 1
    clean_weight = (sample.labelled[0] / sample.sampled[0]) / (
        sample.labelled[1] / sample.sampled[1]
    )
    sample_weights = np.where(is_toxic, 1.0, clean_weight)
    exposure = (
        np.bincount(term_ids, densities * sample_weights[text_indices], len(priors))
        + _PRIOR_EXPOSURE
    )

    # The background rate accounts for toxic texts that no term explains.
    weights, background = np.ones(len(priors)), 0.01
    for _ in range(_EM_STEPS):
        evidence = (
            np.bincount(text_indices, weights[term_ids] * densities, len(is_toxic))
            + background
        )
        inverse_prob = is_toxic / -np.expm1(-evidence)
        expected_counts = weights * np.bincount(
            term_ids, densities * inverse_prob[text_indices], len(priors)
        )
        weights = (expected_counts + priors * _PRIOR_EXPOSURE) / exposure
        background = max(background * inverse_prob.sum() / sample_weights.sum(), 1e-6)
    return weights
