"""Text classification by subject using multinomial naive Bayes.

The model is a DataFrame of weights, so it scales with the vocabulary. Each folder's word distribution is
interpolated with the corpus distribution (Jelinek-Mercer smoothing). A word that never occurs in a folder
then contributes nothing to its score, so the weight table stays sparse.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, log1p, min_by, struct, to_date

from tallyline.operators.skew import HotKeys, salted_join
from tallyline.sources.scratch import materialize
from tallyline.text.frequency import count_words


def classify_files(
    lines: DataFrame, train_before: date, corpus_weight: float = 0.7
) -> DataFrame:
    """Train on labelled files that arrived before ``train_before`` and predict the folder of all other files.

    Files with no known words default to the folder with the most training words.
    """
    metadata_aggs = F.min("folder").alias("actual_folder"), to_date(
        F.min("arrived_at")
    ).alias("arrival_date")
    files = materialize(lines.groupBy("file_id").agg(*metadata_aggs))
    counts = materialize(count_words(lines, "file_id"))
    hot_files = HotKeys(counts, "file_id")
    is_training = col("actual_folder").isNotNull() & (
        col("arrival_date") < train_before
    )
    train_df, predict_df = (
        hot_files.join(counts, files.filter(condition))
        for condition in (is_training, ~is_training)
    )

    by_folder = train_df.groupBy(col("actual_folder").alias("folder"), "word")
    folder_word_counts = materialize(
        by_folder.agg(F.sum("word_count").alias("in_folder"))
    )
    folder_totals = materialize(
        folder_word_counts.groupBy("folder").agg(
            F.sum("in_folder").alias("folder_size")
        )
    )
    largest_folder = folder_totals.agg(
        min_by("folder", struct(-col("folder_size"), "folder"))
    ).scalar()

    weights = _fit_word_weights(folder_word_counts, folder_totals, corpus_weight)
    scores = (
        HotKeys(counts, "word")
        .join(predict_df, weights, "left")
        .groupBy("file_id", "actual_folder", "folder")
        .agg(F.sum(col("word_count") * col("weight")).alias("score"))
    )
    best_folder = min_by(
        "folder", struct(col("folder").isNull(), -col("score"), "folder")
    )
    predictions = scores.groupBy("file_id", "actual_folder").agg(
        best_folder.alias("predicted_folder")
    )
    return predictions.withColumn(
        "predicted_folder", coalesce("predicted_folder", largest_folder)
    )


def _fit_word_weights(
    folder_word_counts: DataFrame, folder_totals: DataFrame, corpus_weight: float
) -> DataFrame:
    """Compute the log-likelihood ratio of each word in each folder, relative to a folder without that word."""
    word_totals = folder_word_counts.groupBy("word").agg(
        F.sum("in_folder").alias("in_corpus")
    )
    folder_share = col("in_folder") / col("folder_size")
    corpus_share = col("in_corpus") / folder_totals.agg(F.sum("folder_size")).scalar()
    weight = log1p((1 - corpus_weight) * folder_share / (corpus_weight * corpus_share))
    joined = salted_join(folder_word_counts, folder_totals, "folder").join(
        word_totals, "word"
    )
    return joined.select("word", "folder", weight.alias("weight"))
