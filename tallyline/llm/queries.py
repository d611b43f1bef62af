"""Queries that run the corpus operators on the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2

from tallyline.llm.arrays import encode_utf8
from tallyline.llm.decontamination import find_contamination
from tallyline.llm.exact_dedup import exact_duplicates
from tallyline.llm.extraction import extract_main_text
from tallyline.llm.language import fit_language_model
from tallyline.llm.mixing import mix_sources
from tallyline.llm.near_dedup import find_near_duplicates
from tallyline.llm.quality import QualityModel, fit_quality
from tallyline.llm.sharding import assign_shards
from tallyline.llm.similarity import Similarity
from tallyline.llm.toxicity import fit_lexicon
from tallyline.llm.training import is_held_out
from tallyline.sources.tables import read_table

SHARDS = 24
DECISION_SCORE = 0.5

# Maps each label column to (number of folds, fold held out for evaluation).
_FOLDS = {"toxic": (5, 0), "lang": (4, 2), "quality": (3, 1)}


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same token count, balancing sources as far as the repetition limit allows."""
    return mix_sources(read_table(spark, data_dir, "documents")).documents


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram benchmark matches, and hash the matched item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the group's last document, which is kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate component, at 80% word-bigram similarity."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=2, percent=80),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size (text plus 8-byte id) and checksum.

    Sharding uses the ``rows`` strategy, recorded in ``law``: row counts differ by at most one. Adding a
    shard reassigns all rows, so ``grown_shard`` is null.
    """
    text = encode_utf8(col("text"))
    size = (length(text).cast("bigint") + 8).alias("size")
    checksum = crc32(text).alias("text_crc32")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id", size, checksum, lit("rows").alias("law")
    )
    return assign_shards(entries, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = fit_lexicon(
        docs, _training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return _add_predictions(docs, lexicon.score(col("text")), "toxic")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low confidence. One of four folds is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs, _training_labels(docs, "lang"))
    predictions = docs.select(
        "doc_id", _holdout_flag("lang"), model.identify(col("text")).alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").toDF(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using `quality_model`."""
    score = quality_model(spark, data_dir).score(col("text"))
    return _add_predictions(read_table(spark, data_dir, "documents"), score, "quality")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, along with its character count."""
    texts = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text(col("html")).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the stored labels, with one of three folds held out."""
    labels = _training_labels(read_table(spark, data_dir, "labels"), "quality")
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def _holdout_flag(label_column: str) -> Column:
    return is_held_out(col("doc_id"), *_FOLDS[label_column]).alias("held_out")


def _training_labels(df: DataFrame, label_column: str) -> DataFrame:
    return df.filter(~_holdout_flag(label_column)).select(
        "doc_id", col(label_column).alias("label")
    )


def _add_predictions(docs: DataFrame, score: Column, label_column: str) -> DataFrame:
    scored = docs.select("doc_id", _holdout_flag(label_column), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= DECISION_SCORE).cast("int"))
