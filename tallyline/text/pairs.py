"""N-gram analyses of consecutive words within a line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    call_function,
    col,
    explode,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    size,
    substring_index,
    transform,
)

from tallyline.functions.strings import words_of
from tallyline.operators.aggregate import count_by_key
from tallyline.operators.graph import page_rank
from tallyline.operators.reshape import with_columns_evaluated_once
from tallyline.operators.skew import HotKeys, salted_join
from tallyline.sources.scratch import materialize


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Return the ``pair_count`` per ``first_word`` and ``second_word``. The latter is null at the end of a line."""
    words = col("words")
    bigrams = arrays_zip(words, F.slice(words, 2, size(words)))
    tokenized = with_columns_evaluated_once(lines, words=words_of(col("raw_line")))
    occurrences = tokenized.select(inline(bigrams).alias("first_word", "second_word"))
    return count_by_key(occurrences, ["first_word", "second_word"], "pair_count")


def collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams that occur at least ``min_count`` times, with their pointwise mutual information in bits."""
    bigrams = materialize(count_bigrams(lines).dropna())
    first_word_totals = bigrams.groupBy("first_word").agg(
        F.sum("pair_count").alias("starts")
    )
    second_word_totals = bigrams.groupBy("second_word").agg(
        F.sum("pair_count").alias("ends")
    )
    frequent = bigrams.filter(col("pair_count") >= min_count)
    scored = HotKeys(frequent, "first_word").join(frequent, first_word_totals)
    scored = HotKeys(frequent, "second_word").join(scored, second_word_totals)
    lift = (
        col("pair_count")
        / col("starts")
        * bigrams.agg(F.sum("pair_count")).scalar()
        / col("ends")
    )
    return scored.select(
        "first_word", "second_word", "pair_count", log2(lift).alias("pmi")
    )


def frequent_phrases(
    lines: DataFrame, min_n: int = 3, max_n: int = 6, min_count: int = 5
) -> DataFrame:
    """Return n-grams of ``min_n`` to ``max_n`` words that occur at least ``min_count`` times.

    Each start position emits only its longest n-gram, since the shorter ones are prefixes of it.
    A phrase cannot be more frequent than its prefix, so pruning by prefix leaves few longer n-grams to count.
    """
    words, length = col("words"), col("length")
    tokenized = with_columns_evaluated_once(
        lines, words=words_of(col("raw_line"))
    ).filter(size(words) >= min_n)
    positions = sequence(lit(1), size(words) - min_n + 1)
    occurrences = tokenized.select(
        explode(transform(positions, lambda i: F.slice(words, i, max_n))).alias("words")
    )
    ngram_strings = occurrences.select(
        array_join(words, " ").alias("run"), size(words).alias("run_length")
    )
    ngram_counts = materialize(
        count_by_key(ngram_strings, ngram_strings.columns, "run_count")
    )
    ngram_counts = ngram_counts.withColumn(
        "beginning", substring_index("run", " ", min_n)
    )

    total = F.sum("run_count").alias("phrase_count")
    is_frequent = col("phrase_count") >= min_count
    frequent_prefixes = (
        ngram_counts.groupBy("beginning")
        .agg(total)
        .filter(is_frequent)
        .select("beginning")
    )
    phrases = (
        salted_join(ngram_counts, materialize(frequent_prefixes), "beginning")
        .withColumn("length", explode(sequence(lit(min_n), "run_length")))
        .withColumn(
            "phrase", call_function("substring_index", col("run"), lit(" "), length)
        )
    )
    return phrases.groupBy("phrase", "length").agg(total).filter(is_frequent)


def word_centrality(
    lines: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute each word's PageRank in the directed bigram graph, with edges weighted by bigram count.

    Words are mapped to numeric node IDs, so the cost of an iteration does not depend on word length.
    """
    bigram_counts = materialize(count_bigrams(lines))
    vocabulary = bigram_counts.select(col("first_word").alias("word")).distinct()
    nodes = materialize(vocabulary.withColumn("node", monotonically_increasing_id()))
    bigrams = bigram_counts.dropna()
    edges = HotKeys(bigrams, "first_word").join(
        bigrams, nodes.toDF("first_word", "source")
    )
    edges = HotKeys(bigrams, "second_word").join(
        edges, nodes.toDF("second_word", "target")
    )
    weighted = edges.select("source", "target", col("pair_count").alias("weight"))
    return nodes.join(
        page_rank(nodes.select("node"), weighted, iterations, damping), "node"
    ).select("word", "score")
