"""Text quality classification using an SVM with naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Each text is represented by binary features for its hashed word and word-shape n-grams. Each feature is scaled
by its log-count ratio between good and bad texts. A linear model with hinge loss is fitted on these
vectors by dual coordinate descent (Hsieh et al., ICML 2008).
"""

import logging
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyline.llm.arrays import (
    to_list_array,
    distinct,
    list_lengths,
    mix64,
    counts_to_offsets,
    apply_text_udf,
)
from tallyline.llm.training import SampleLimits, filter_binary_labels, draw_sample
from tallyline.llm.words import WHITE_SPACE, Words

_log = logging.getLogger(__name__)

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 4)
_MIN_DOC_FREQUENCY = 3
_SCORE_SLOPE = 3.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 200

# Byte-to-shape lookup: uppercase to "A", lowercase and non-ASCII to "a", digits to "0". Other bytes are unchanged.
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """An NBSVM classifier with one log-count ratio and one weight per hash bucket, a fixed 8 MB in total."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return a quality score in [0, 1], where 0.5 or higher means good.

        The score is a sigmoid of the margin, not a calibrated probability. Texts are not truncated. For texts
        with no known n-grams, including null and empty ones, the score depends only on the bias.
        """
        return apply_text_udf(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_indices, buckets = _extract_ngram_features(texts)
        values = self.ratios.take(buckets)
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        dot_products = np.bincount(
            text_indices, values * self.weights.take(buckets), len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return pa.array((1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    cost: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a quality classifier on the documents whose id has a ``label`` in ``labels`` (1 = good, 0 = bad).

    The model is fitted on a sample capped by ``limits``; see `draw_sample` for null and duplicate handling.
    ``cost`` is the SVM C parameter, which weighs hinge loss against L2 regularisation. If all labels are 0,
    every text is classified as bad. If all are 1, or there are no labels, every text is classified as good.
    Other columns are ignored.
    """
    sample = draw_sample(
        docs, filter_binary_labels(labels), limits, id_column, text_column
    )
    if len(sample.sampled) < 2:
        zeros = np.zeros(_BUCKETS, np.float32)
        return QualityModel(
            zeros, zeros, float(np.sign(sample.sampled[1] - sample.sampled[0]))
        )

    ngrams = apply_text_udf(_ngram_feature_lists, "array<int>", col("text")).alias(
        "grams"
    )
    table = sample.rows.select("rank", "label", ngrams).toArrow()
    is_good = table["label"].to_numpy() == 1
    features = [
        buckets
        for chunk in table["grams"].chunks
        for buckets in np.split(
            chunk.flatten().to_numpy(), counts_to_offsets(list_lengths(chunk))
        )[1:-1]
    ]
    ratios = log_count_ratios(features, is_good)
    order = np.argsort(table["rank"].to_numpy())
    vectors = [_unit_vector(features[row], ratios) for row in order]
    weights, bias = dual_coordinate_descent(
        vectors, np.where(is_good[order], 1.0, -1.0), _BUCKETS, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def log_count_ratios(texts: list[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each bucket's smoothed relative frequency in good versus bad texts.

    Buckets below the minimum document frequency get 0, as they would only memorise the training labels.
    """
    counts = np.zeros((2, _BUCKETS), np.int32)
    for buckets, label in zip(texts, is_good):
        counts[int(label), buckets] += 1
    is_frequent = counts.sum(axis=0) >= _MIN_DOC_FREQUENCY
    smoothed = counts[:, is_frequent] + 1.0
    log_freq_bad, log_freq_good = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    ratios = np.zeros(_BUCKETS, np.float32)
    ratios[is_frequent] = log_freq_good - log_freq_bad
    return ratios


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Each sparse vector is a pair of unique indices and their values, and ``labels`` are +1 or -1. Each step
    solves exactly for one example's dual variable.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            (indices, values), label = vectors[row], float(labels[row])
            gradient = label * (float(weights.take(indices) @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if dual != duals[row]:
                step = (dual - duals[row]) * label
                weights[indices] += step * values
                bias, duals[row], max_violation = (
                    bias + step,
                    dual,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < _TOLERANCE:
            return weights, bias
    _log.warning(
        "the quality model is still %.3f from its optimum after %d epochs",
        max_violation,
        _MAX_EPOCHS,
    )
    return weights, bias


def _unit_vector(
    buckets: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = buckets[ratios[buckets] != 0]
    return indices, ratios[indices] / (np.linalg.norm(ratios[indices]) or 1)


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram bucket) pairs as two parallel arrays, ordered by text."""
    words = Words(texts, WHITE_SPACE, lower=False)
    hashes = words.hashes()
    key_type = np.min_scalar_type(max(len(texts), 1) << _BUCKET_BITS)
    keys = []
    for tokens, sizes in (
        (hashes, _WORD_NGRAM_SIZES),
        (_word_shape_tokens(words, hashes), _SHAPE_NGRAM_SIZES),
    ):
        for size in sizes:
            text_indices, ngrams = words.shingles(tokens, size)
            keys.append(
                (
                    text_indices << _BUCKET_BITS
                    | ngrams.view(np.int64) & (_BUCKETS - 1)
                ).astype(key_type)
            )
    pairs = distinct(np.concatenate(keys)).astype(np.int64)
    return pairs >> _BUCKET_BITS, pairs & (_BUCKETS - 1)


def _ngram_feature_lists(texts: pa.Array) -> pa.Array:
    text_indices, buckets = _extract_ngram_features(texts)
    return to_list_array(buckets.astype(np.int32), text_indices, len(texts))


def _word_shape_tokens(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash the shapes of each word's first and last bytes, and whether it repeats the previous word."""
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[words.offsets[:-1][words.counts > 0]] = False
    first = _BYTE_SHAPES[words.data[words.starts]]
    last = _BYTE_SHAPES[words.data[words.starts + words.lengths - 1]]
    return mix64(
        first << np.uint64(16) | last << np.uint64(8) | is_repeat.astype(np.uint64)
    )
