"""Topic modelling with probabilistic latent semantic analysis (Hofmann, 1999).

The model covers the full vocabulary and is stored as a table with one row per word. Words spread evenly over
all files would dominate the topics, and stop word lists are language-specific. Words are therefore weighted by
*burstiness*: how much more often they repeat within a file than expected by chance.

With random initialisation, expectation maximisation (EM) needs dozens of iterations and often merges two
topics, so it is initialised from a k-means clustering of the files.

The file-word counts are much larger than the model, so they stay partitioned in blocks of files. An iteration
shuffles only the model: parameters go to the blocks, and partial sums come back for words that span blocks.
"""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyline.operators.blocks import POSITIONS_COLUMN, BlockedFrame, in_blocks
from tallyline.operators.ranking import top_n_per_group
from tallyline.operators.reshape import with_columns_evaluated_once
from tallyline.sources.scratch import (
    cached,
    checkpoint,
    materialize,
    materialize_with_metric,
)
from tallyline.text.frequency import count_words

_MIN_WEIGHT = 0.01
_PROJECTION_DIMENSIONS = 256

# Additive smoothing, so that no topic has zero probability for a file or a word.
_SMOOTHING = 0.1


class Topics(NamedTuple):
    """Fitted topics: ``words`` holds each topic's top words and ``files`` holds each file's topic distribution."""

    words: DataFrame
    files: DataFrame

    def overview(self) -> DataFrame:
        """Return each file's topic distribution, with each topic's top words joined into one string."""
        sorted_words = sort_array(collect_list(struct("pos", "word")))["word"]
        labels = self.words.groupBy("topic_no").agg(
            array_join(sorted_words, " ").alias("leading_words")
        )
        labels_by_topic = labels.agg(
            map_from_entries(collect_list(struct("topic_no", "leading_words")))
        )
        return self.files.withColumn(
            "leading_words", labels_by_topic.scalar()[col("topic_no")]
        )


def fit_topics(
    lines: DataFrame, num_topics: int = 10, top_n: int = 10, tolerance: float = 0.01
) -> Topics:
    """Fit the topics and the topic distribution of every file with at least one word.

    Fitting stops when an iteration's relative decrease in perplexity is below ``tolerance``.
    """
    if num_topics < 2 or tolerance <= 0:
        raise ValueError("there must be two topics or more, and a tolerance above 0")
    with in_blocks(
        materialize(count_words(lines, "file_id")), "file_id", "word"
    ) as counts:
        file_totals = counts.rows.groupBy("file_id").agg(
            F.sum("word_count").alias("file_words")
        )
        file_totals, corpus_size = materialize_with_metric(
            file_totals, F.sum("file_words")
        )
        files = materialize(counts.locate(file_totals, "file_id"))
        weights = counts.locate(
            _word_weights(counts.join(file_id=files), corpus_size), "word"
        )
        weights, total_weight = materialize_with_metric(
            weights, coalesce(F.sum("weight"), lit(0.0))
        )

        if corpus_size:
            clusters = files.join(
                _cluster_files(counts.join(word=weights), num_topics), "file_id"
            )
        else:
            clusters = files.withColumn("cluster", lit(0))
        initial_scores = [
            (col("cluster") == k).cast("double") + _SMOOTHING / num_topics
            for k in range(num_topics)
        ]
        fit = _Fit.dealt_out(counts, clusters, weights, initial_scores, total_weight)
        scores, prev_likelihood = [
            col("mixture")[k] * col("chances")[k] for k in range(num_topics)
        ], -math.inf
        while corpus_size:
            fit = _Fit.dealt_out(
                counts, fit.mixtures, fit.chances, scores, total_weight
            )
            if fit.likelihood - prev_likelihood < tolerance:
                break
            prev_likelihood = fit.likelihood
        return Topics(
            words=_top_topic_words(
                counts.join(file_id=fit.mixtures), num_topics, top_n
            ),
            files=fit.mixtures.select(
                "file_id", posexplode("mixture").alias("topic_no", "share")
            ),
        )


class _Fit(NamedTuple):
    """Model state after an EM iteration.

    ``mixtures`` holds P(topic | file), ``chances`` holds each word's weight and P(word | topic), and
    ``likelihood`` is the mean log-likelihood of the previous iteration's model.
    """

    mixtures: DataFrame
    chances: DataFrame
    likelihood: float

    @classmethod
    def dealt_out(
        cls,
        counts: BlockedFrame,
        files: DataFrame,
        vocabulary: DataFrame,
        scores: list[Column],
        total_weight: float,
    ) -> "_Fit":
        """Run one EM step: allocate counts to topics in proportion to ``scores``, then sum per file and per word."""
        topic_cols = {f"topic_{k}": score for k, score in enumerate(scores)}
        total = sum(map(col, topic_cols))
        weighted_count = col("word_count") * col("weight")
        is_word = col("word").isNotNull()
        weight = F.max("weight").alias("weight")
        scored = counts.join(word=vocabulary, file_id=files).withColumns(topic_cols)
        scaled = scored.withColumns(
            {"scale": weighted_count / total, "fitness": weighted_count * log(total)}
        )
        expected_counts = [
            F.sum(col(name) * col("scale")).alias(name) for name in topic_cols
        ]
        likelihood_aggs = F.sum("fitness").alias("fitness"), F.sum(
            weighted_count
        ).alias("words")
        with cached(
            counts.subtotals(scaled, weight, *expected_counts, *likelihood_aggs)
        ) as subtotals:
            sums = [F.sum(name).alias(name) for name in topic_cols]
            likelihood, *topic_sizes = (
                subtotals.filter(is_word)
                .agg(F.sum("fitness") / F.sum("words"), *sums)
                .first()
            )
            topic_sizes = [
                (size or 0.0) + total_weight * _SMOOTHING for size in topic_sizes
            ]

            file_topic_counts = [col(name) + _SMOOTHING for name in topic_cols]
            word_topic_counts = [
                col(name) + col("weight") * _SMOOTHING for name in topic_cols
            ]
            mixture = array(*(count / col("whole") for count in file_topic_counts))
            word_probs = array(
                *(
                    (count / size).cast("float")
                    for count, size in zip(word_topic_counts, topic_sizes)
                )
            )
            totals = counts.totals(subtotals, weight, *sums).withColumn(
                "whole", sum(file_topic_counts)
            )
            fitted = totals.withColumns(
                {
                    "mixture": when(~is_word, mixture),
                    "chances": when(is_word, word_probs),
                }
            )
            model = materialize(fitted.drop("whole", *topic_cols))
        mixtures = model.filter(~is_word).select("file_id", "mixture", POSITIONS_COLUMN)
        return cls(
            mixtures,
            model.filter(is_word).select("word", "weight", "chances", POSITIONS_COLUMN),
            likelihood,
        )


def _word_weights(counts: DataFrame, corpus_size: int | None) -> DataFrame:
    """Weight each word by burstiness: the fraction of its within-file repeats not explained by chance.

    Words that occur in few files are down-weighted.
    """
    word_count = col("word_count").cast("double")
    file_count = F.count("*")
    corpus_count = F.sum(word_count)
    observed_repeats = F.sum(word_count * (word_count - 1) / col("file_words"))
    expected_repeats = corpus_count * (corpus_count - 1) / corpus_size
    weight = (
        (1 - try_divide(expected_repeats, observed_repeats))
        * (file_count - 1)
        / (file_count + 1)
    )
    return counts.groupBy("word").agg(
        greatest(weight, lit(_MIN_WEIGHT)).alias("weight")
    )


def _cluster_files(counts: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each file a ``cluster`` using cosine k-means on random projections of the word vectors.

    How well the projection preserves angles does not depend on vocabulary size. Taking the square root of
    the counts prevents one very frequent word from determining the cluster.
    """
    word_hash = xxhash64("word")
    projected = counts.groupBy(
        "file_id",
        pmod(word_hash, lit(_PROJECTION_DIMENSIONS)).cast("int").alias("place"),
    ).agg(F.sum(signum(word_hash) * sqrt("word_count") * col("weight")).alias("value"))
    # Append a tiny sentinel entry so that all vectors have the same dimension and none is zero.
    sentinel = struct(
        lit(_PROJECTION_DIMENSIONS).alias("place"), lit(1e-6).alias("value")
    )
    sparse_vectors = projected.groupBy("file_id").agg(
        collect_list(struct("place", "value")).alias("unordered")
    )
    files = with_columns_evaluated_once(
        sparse_vectors, entries=array_append(sort_array("unordered"), sentinel)
    )

    def pad_with_zeros(entry: Column, index: Column) -> Column:
        gap = entry["place"] - coalesce(get("entries", index - 1)["place"] + 1, lit(0))
        return concat(array_repeat(lit(0.0), gap), array(entry["value"]))

    features = array_to_vector(flatten(transform("entries", pad_with_zeros))).alias(
        "features"
    )
    vectors = materialize(files.select("file_id", features))
    kmeans = KMeans(
        k=num_clusters, distanceMeasure="cosine", predictionCol="cluster", seed=0
    )
    return kmeans.fit(vectors).transform(vectors).select("file_id", "cluster")


def _top_topic_words(counts: DataFrame, num_topics: int, top_n: int) -> DataFrame:
    """Return each topic's top words, ranked by probability in the topic times log lift over the corpus."""
    topic_counts = array(
        *(F.sum(col("word_count") * col("mixture")[k]) for k in range(num_topics))
    )
    words = checkpoint(
        counts.groupBy("word").agg(
            F.sum("word_count").alias("in_corpus"), topic_counts.alias("parts")
        )
    )
    topic_sizes = words.agg(
        array(*(F.sum(col("parts")[k]) for k in range(num_topics)))
    ).scalar()
    probability = col("in_topic") / topic_sizes[col("topic_no")]
    lift = probability * words.agg(F.sum("in_corpus")).scalar() / col("in_corpus")
    scored = words.select(
        "*", posexplode("parts").alias("topic_no", "in_topic")
    ).withColumns({"probability": probability, "relevance": probability * log(lift)})
    ranked = top_n_per_group(scored, ["topic_no"], ["relevance:desc", "word"], top_n)
    return ranked.select("topic_no", "pos", "word", "probability")
