"""Word frequency statistics: overall, per folder, normalised and over time."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    pmod,
    spark_partition_id,
    to_date,
    when,
)

from tallyline.functions.strings import normalized
from tallyline.operators.aggregate import count_by_key
from tallyline.operators.ranking import top_n_per_group, with_running_totals
from tallyline.operators.reshape import with_columns_evaluated_once, tokenize
from tallyline.operators.skew import HotKeys
from tallyline.sources.scratch import checkpoint, materialize

_SKETCH_GROUPS = 1024


def count_words(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``word_count`` of each ``word``, optionally grouped by ``group_cols``."""
    return count_by_key(
        tokenize(lines, "raw_line"), [*group_cols, "word"], "word_count"
    )


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Rank all words by descending frequency, with their cumulative coverage of the corpus."""
    counts = checkpoint(count_words(lines))
    ranked = with_running_totals(
        counts,
        ["word_count:desc", "word"],
        {"pos": lit(1), "cumulative_count": col("word_count")},
    )
    coverage = col("cumulative_count") / counts.agg(F.sum("word_count")).scalar()
    return ranked.select(
        "pos", "word", "word_count", "cumulative_count", coverage.alias("coverage")
    )


def top_words_per_folder(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each folder's most frequent words, with their relative frequency in the folder and the corpus."""
    counts = checkpoint(count_words(lines, "folder"))
    top_words = top_n_per_group(counts, ["folder"], ["word_count:desc", "word"], top_n)
    folder_totals = counts.groupBy(col("folder").alias("_folder")).agg(
        F.sum("word_count").alias("in_folder")
    )
    word_totals = counts.groupBy("word").agg(F.sum("word_count").alias("in_corpus"))
    return (
        top_words.join(folder_totals, col("folder").eqNullSafe(col("_folder")))
        .join(word_totals, "word")
        .select(
            "folder",
            "pos",
            "word",
            "word_count",
            (col("word_count") / col("in_folder")).alias("folder_share"),
            (col("in_corpus") / counts.agg(F.sum("word_count")).scalar()).alias(
                "corpus_share"
            ),
        )
    )


def folder_keywords(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most distinctive words of each non-null folder, ranked by Dunning's log-likelihood ratio."""
    counts = materialize(count_words(lines.filter(col("folder").isNotNull()), "folder"))
    folder_totals = counts.groupBy("folder").agg(F.sum("word_count").alias("in_folder"))
    word_totals = counts.groupBy("word").agg(F.sum("word_count").alias("in_corpus"))
    joined = HotKeys(counts, "word").join(
        HotKeys(counts, "folder").join(counts, folder_totals), word_totals
    )

    observed = col("word_count")
    corpus_count = col("in_corpus")
    expected = col("expected_count")
    other_count = corpus_count - observed
    other_term = when(
        other_count > 0, other_count * log(other_count / (corpus_count - expected))
    ).otherwise(0.0)
    total = counts.agg(F.sum("word_count")).scalar()
    overrepresented = (
        joined.withColumn(
            "expected_count", corpus_count.cast("double") * col("in_folder") / total
        )
        .filter(observed > expected)
        .withColumn("keyness", 2 * (observed * log(observed / expected) + other_term))
    )
    top_words = top_n_per_group(
        overrepresented, ["folder"], ["keyness:desc", "word"], top_n
    )
    return top_words.select(
        "folder", "pos", "word", "word_count", "expected_count", "keyness"
    )


def frequency_spectrum(lines: DataFrame) -> DataFrame:
    """Count the distinct words at each frequency, with their share of the vocabulary and of the text.

    The text share of words that occur once estimates the probability that the next word is unseen (Good-Turing).
    """
    spectrum = checkpoint(
        count_by_key(count_words(lines), "word_count", "distinct_words")
    )
    distinct_words = col("distinct_words")
    occurrences = col("distinct_words") * col("word_count")
    return spectrum.withColumns(
        {
            "vocabulary_share": distinct_words
            / spectrum.agg(F.sum(distinct_words)).scalar(),
            "text_share": occurrences / spectrum.agg(F.sum(occurrences)).scalar(),
        }
    )


def count_normalized_words(lines: DataFrame) -> DataFrame:
    """Count words ignoring case and surrounding punctuation, with the number of spelling variants of each.

    Spellings are counted first, so each is normalised once rather than at every occurrence.
    """
    spellings = count_words(lines).withColumnRenamed("word", "spelling")
    return (
        with_columns_evaluated_once(spellings, word=normalized(col("spelling")))
        .filter(col("word") != "")
        .groupBy("word")
        .agg(
            F.sum("word_count").alias("word_count"), count("*").alias("spelling_count")
        )
    )


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Return total, distinct and new word counts and the cumulative vocabulary size per arrival date."""
    daily_counts = count_words(
        lines.withColumn("arrival_date", to_date("arrived_at")), "arrival_date"
    )
    is_new = col("arrival_date") == F.min("arrival_date").over(
        Window.partitionBy("word")
    )
    daily_stats = (
        daily_counts.withColumn("is_new", is_new)
        .groupBy("arrival_date")
        .agg(
            F.sum("word_count").alias("word_count"),
            count("*").alias("distinct_words"),
            count_if("is_new").alias("new_words"),
        )
    )
    return with_running_totals(
        daily_stats, ["arrival_date"], {"vocabulary_size": col("new_words")}
    )


def frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find words that make up at least ``min_share`` of the text, in one pass that shuffles only sketches.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages.
    A sketch with m counters has an error of at most 3.5 / m of the total. It is sized for an error of
    ``min_share / 4``, so no frequent word is missed and none below half of ``min_share`` is reported.
    """
    num_counters = lit(math.ceil(3.5 / (min_share / 4)))
    max_results = lit(math.ceil(2 / min_share))
    partial_sketches = (
        tokenize(
            lines.select("raw_line", spark_partition_id().alias("task")), "raw_line"
        )
        .groupBy(pmod("task", lit(_SKETCH_GROUPS)))
        .agg(
            call_function("approx_top_k_accumulate", col("word"), num_counters).alias(
                "sketch"
            ),
            count("*").alias("words"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no row.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("words").alias("total_words"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), max_results)
    candidates = merged.select(
        inline(estimates).alias("word", "approx_count"), "total_words"
    )
    return candidates.filter(
        col("approx_count") >= col("total_words") * (0.75 * min_share)
    )
