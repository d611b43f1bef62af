"""Text analysis queries over the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.scratch import materialize, make_scratch_folder
from tallyline.sources.tables import read_table
from tallyline.text import frequency, index, pairs
from tallyline.text.classifier import classify_files
from tallyline.text.topics import fit_topics


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _load_index(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{make_scratch_folder(spark, 'index')}/inverted_index"
    index.write_inverted_index(_lines(spark, data_dir), path)
    return index.read_inverted_index(spark, path)


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with their cumulative coverage of the corpus."""
    return frequency.rank_vocabulary(_lines(spark, data_dir))


def top_words_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each folder."""
    return frequency.top_words_per_folder(_lines(spark, data_dir))


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, ignoring case and surrounding punctuation."""
    return frequency.count_normalized_words(_lines(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vocabulary growth."""
    return frequency.vocabulary_growth(_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of the text, with approximate counts."""
    return frequency.frequent_words(_lines(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index, write it to scratch storage and read it back."""
    return _load_index(spark, data_dir).drop("bucket")


def file_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each file."""
    return index.file_word_weights(_lines(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams by pointwise mutual information."""
    return pairs.collocations(_lines(spark, data_dir))


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the bigram graph."""
    return pairs.word_centrality(_lines(spark, data_dir))


def file_folder_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the folder of unlabelled files and of files that arrived on or after ``cutoff``."""
    return classify_files(_lines(spark, data_dir), cutoff)


def text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's distribution over 10 learned topics, with each topic's top words."""
    return fit_topics(_lines(spark, data_dir)).overview()


def folder_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive words in each folder."""
    return frequency.folder_keywords(_lines(spark, data_dir))


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency, with their share of the text."""
    return frequency.frequency_spectrum(_lines(spark, data_dir))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return n-grams of three to six words that occur at least five times."""
    return pairs.frequent_phrases(_lines(spark, data_dir))


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the index for each folder's keywords and return the top 10 matching files from any folder."""
    searches = materialize(
        folder_keywords(spark, data_dir).withColumnRenamed("folder", "search")
    )
    return index.search_index(_load_index(spark, data_dir), searches)
