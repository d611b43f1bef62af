"""Language identification from averaged subword embeddings (Joulin et al., EACL 2017).

Each character n-gram of a word, including word boundaries, is hashed to an embedding. A linear softmax
classifier predicts the language from a text's mean embedding. Both are trained with stochastic gradient
descent. A held-out set is then used to calibrate the softmax temperature and the rejection threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyline.llm.arrays import (
    counts_to_offsets,
    apply_text_udf,
    split_into_chunks,
    concat_ranges,
    segment_sums,
    encode_utf8,
)
from tallyline.llm.training import SampleLimits, draw_sample

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")

_FRAGMENT_CHARACTERS = 48
_BATCH_FRAGMENTS = 32
_MIN_STEPS = 1500
_LEARNING_RATE = 2.0
_CALIBRATION_INTERVAL = 8
_TEMPERATURES = np.geomspace(0.25, 8, 41)
_MIN_CONFIDENCE = 0.6


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier. ``embeddings`` has one column per hash bucket and takes at most 8 MB."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    temperature: float = 1.0
    threshold: float = _MIN_CONFIDENCE

    def identify(self, text: Column) -> Column:
        """Return a struct of the predicted ``language``, its ``confidence`` in [0, 1], and a ``rejected`` flag.

        Texts are not truncated, and ties are broken by language name. Null texts and texts without letters
        are `UNDETERMINED` and rejected, with confidence 0. An untrained model returns that for every text.
        """
        return apply_text_udf(
            self._identify,
            "struct<language: string, confidence: double, rejected: boolean>",
            text,
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        code_points, offsets = _normalize_code_points(texts)
        predicted = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            has_letters = np.diff(offsets) > 1
            probs = _softmax(
                self._logits(code_points, offsets)[has_letters] / self.temperature
            )
            predicted[has_letters], confidence[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        fields = [
            pa.array([*self.languages, UNDETERMINED]).take(predicted),
            confidence,
            confidence < self.threshold,
        ]
        return pa.StructArray.from_arrays(
            fields, ["language", "confidence", "rejected"]
        )

    def _logits(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.embeddings), len(offsets) - 1))
        counts = np.zeros(len(offsets) - 1)
        for buckets, ngram_offsets in _hash_subwords(code_points, offsets):
            sums += [
                segment_sums(dimension.take(buckets), ngram_offsets)
                for dimension in self.embeddings
            ]
            counts += np.diff(ngram_offsets)
        return (sums / np.maximum(counts, 1)).T @ self.softmax


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=4000, text_bytes=4 << 20),
    precision: float = 0.99,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train a language classifier on the documents whose id has a language ``label`` in ``labels``.

    The model is fitted on a sample capped by ``limits``; see `draw_sample` for null and duplicate handling.
    Sampled texts are split into short fragments, all of which are used, so the model handles short texts
    as well as long ones. Every eighth text per language is held out for calibration. The threshold is the
    lowest confidence at which accepted held-out fragments reach ``precision`` times the precision of the
    most confident half.
    """
    string_labels = labels.withColumn("label", col("label").cast("string"))
    sample = draw_sample(docs, string_labels, limits, id_column, text_column)
    table = sample.rows.select(
        "label", "rank", encode_utf8(col("text")).alias("text")
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("rank", "ascending")])
    if not len(table):
        return LanguageModel((), np.zeros((0, 0), np.float32), np.zeros((0, 0)))

    languages, class_starts, classes = np.unique(
        table["label"].to_numpy(), return_index=True, return_inverse=True
    )
    is_held_out = (
        np.arange(len(table)) - class_starts[classes]
    ) % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1
    texts = table["text"].combine_chunks()
    embeddings, weights = _train_sgd(
        _Fragments(texts.filter(~is_held_out), classes[~is_held_out]), len(languages)
    )
    # Project onto the span of the softmax weights: only it affects the logits, and it is small for few languages.
    basis, weights = np.linalg.qr(weights)
    model = LanguageModel(
        tuple(languages), np.ascontiguousarray((embeddings @ basis).T), weights
    )
    return _calibrate(
        model, _Fragments(texts.filter(is_held_out), classes[is_held_out]), precision
    )


class _Fragments:
    """Short text fragments, each labelled with the class of its source text."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        normalized = [
            _normalize_code_points(texts[chunk]) for chunk in split_into_chunks(texts)
        ]
        self._characters = np.concatenate(
            [code_points for code_points, _ in normalized]
        )
        lengths = np.concatenate([np.diff(offsets) for _, offsets in normalized])
        counts = -(-(lengths - 1) // _FRAGMENT_CHARACTERS)
        offsets = counts_to_offsets(lengths)
        self._starts = (
            np.repeat(offsets[:-1], counts)
            + concat_ranges(np.zeros_like(counts), counts) * _FRAGMENT_CHARACTERS
        )
        self._lengths = np.minimum(
            np.repeat(offsets[1:], counts) - self._starts, _FRAGMENT_CHARACTERS + 1
        )
        self.classes = np.repeat(classes, counts)

    def __len__(self) -> int:
        return len(self.classes)

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._characters[
            concat_ranges(self._starts[indices], self._lengths[indices])
        ], counts_to_offsets(self._lengths[indices])


def _train_sgd(
    fragments: _Fragments, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and softmax weights with mini-batch SGD and linear learning rate decay.

    Embeddings are initialised to 0, so unseen subwords do not favour any language.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.standard_normal((_EMBEDDING_DIM, n_languages), np.float32)
    if not len(fragments):
        return embeddings, weights
    n_steps = max(_MIN_STEPS, -(-len(fragments) // _BATCH_FRAGMENTS))
    for step, batch in enumerate(
        np.resize(rng.permutation(len(fragments)), (n_steps, _BATCH_FRAGMENTS))
    ):
        buckets, ngram_offsets = zip(*_hash_subwords(*fragments.take(batch)))
        rows = np.concatenate(
            [
                np.repeat(np.arange(len(batch)), np.diff(offsets))
                for offsets in ngram_offsets
            ]
        )
        active_buckets, columns = np.unique(
            np.concatenate(buckets), return_inverse=True
        )
        counts = np.bincount(
            rows * len(active_buckets) + columns,
            minlength=len(batch) * len(active_buckets),
        ).reshape(len(batch), -1)
        frequencies = counts.astype(np.float32) / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        ).astype(np.float32)

        mean_embeddings = frequencies @ embeddings[active_buckets]
        logit_grads = _softmax(mean_embeddings @ weights)
        logit_grads[np.arange(len(batch)), fragments.classes[batch]] -= 1
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        embeddings[active_buckets] -= learning_rate * (
            frequencies.T @ (logit_grads @ weights.T)
        )
        weights -= learning_rate / len(batch) * (mean_embeddings.T @ logit_grads)
    return embeddings, weights


def _calibrate(
    model: LanguageModel, fragments: _Fragments, precision: float
) -> LanguageModel:
    """Return the model with its temperature tuned to minimise log loss and its threshold set for ``precision``."""
    if not len(fragments):
        return model
    rows = np.arange(len(fragments))
    logits = model._logits(*fragments.take(rows))
    temperature = max(
        _TEMPERATURES,
        key=lambda t: np.log(
            _softmax(logits / t)[rows, fragments.classes] + 1e-12
        ).sum(),
    )
    confidence = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-confidence)
    precisions = np.cumsum((logits.argmax(axis=1) == fragments.classes)[order]) / (
        rows + 1
    )
    # Label noise and foreign-language quotes cap precision, so use the most confident half as the baseline.
    cutoff = np.flatnonzero(precisions >= precision * precisions[len(rows) // 2])[-1]
    threshold = (
        max(confidence[order[cutoff]], _MIN_CONFIDENCE)
        if cutoff < rows[-1]
        else _MIN_CONFIDENCE
    )
    return replace(model, temperature=float(temperature), threshold=float(threshold))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with single spaces around each run of letters, and per-text offsets."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(
        np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    ).take(code_points)
    offsets = counts_to_offsets(np.array([len(text) for text in padded], np.int64))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return np.maximum(code_points * is_letter, np.uint32(_SPACE)).take(
        keep_indices
    ), np.searchsorted(keep_indices, offsets)


def _hash_subwords(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each n, the hash buckets and per-text offsets of the n-grams within each space-padded word."""
    is_letter = code_points != _SPACE
    hashes = code_points * _HASH_MULTIPLIER
    is_valid = np.ones(len(code_points), bool)
    for length in range(1, _MAX_SUBWORD_LENGTH + 1):
        if length > 1:
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ np.roll(code_points, 1 - length)
            ) * _HASH_MULTIPLIER
            is_valid[np.maximum(offsets[1:] - length + 1, offsets[:-1])] = False
        if length > 2:
            is_valid &= np.roll(is_letter, 2 - length)
        starts = np.flatnonzero(is_valid if length > 1 else is_letter)
        yield (hashes.take(starts) >> np.uint32(32 - _BUCKET_BITS)).astype(
            np.intp
        ), np.searchsorted(starts, offsets)
