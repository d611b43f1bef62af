"""Inverted index, keyword search and TF-IDF weights."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    log,
    pmod,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    xxhash64,
)

from tallyline.operators.aggregate import count_by_key
from tallyline.operators.ranking import top_n_per_group, with_running_totals
from tallyline.operators.skew import HotKeys, salted_join
from tallyline.sources.scratch import materialize
from tallyline.text.frequency import count_words

_NUM_BUCKETS = 32
_MAX_PUSHDOWN_WORDS = 1000
_INDEX_SCHEMA = "word string, block_no int, file_count int, postings string, bucket int"


def build_inverted_index(lines: DataFrame, block_size: int = 1000) -> DataFrame:
    """Build each word's ``file_id:count`` postings, sorted by file and split into blocks of ``block_size``.

    Most words' postings are numbered and packed in a single shuffle. Postings of hot words are numbered
    across many tasks to avoid skew, and no group ever holds more than one block.
    """
    postings = materialize(count_words(lines, "file_id"))
    hot_df, cold_df = HotKeys(postings, "word").split(postings)
    position = row_number().over(Window.partitionBy("word").orderBy("file_id"))
    index = _pack_postings(cold_df.withColumn("place", position), block_size)
    if hot_df is None:
        return index
    return index.union(
        _pack_postings(
            with_running_totals(hot_df, ["file_id"], {"place": lit(1)}, ["word"]),
            block_size,
        )
    )


def _pack_postings(numbered_postings: DataFrame, block_size: int) -> DataFrame:
    entry = concat_ws(":", "file_id", "word_count").alias("entry")
    entries = sort_array(collect_list(struct("file_id", entry)))["entry"]
    block_no = floor((col("place") - 1) / block_size).cast("int")
    return numbered_postings.groupBy("word", block_no.alias("block_no")).agg(
        count("*").cast("int").alias("file_count"),
        array_join(entries, ",").alias("postings"),
    )


def write_inverted_index(lines: DataFrame, path: str, block_size: int = 1000) -> None:
    """Write the index as Parquet, partitioned by word hash ``bucket`` and sorted by word within each file.

    A lookup reads only the partitions for its words and skips most row groups in them.
    """
    index = (
        build_inverted_index(lines, block_size)
        .withColumn("bucket", _word_bucket())
        .hint("rebalance", "bucket")
    )
    index.sortWithinPartitions("bucket", "word", "block_no").write.partitionBy(
        "bucket"
    ).parquet(path)


def read_inverted_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored index. ``bucket`` is null if the index was written without hash buckets."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def _word_bucket() -> Column:
    return pmod(xxhash64("word"), lit(_NUM_BUCKETS)).cast("int")


def _prune_index(index: DataFrame, words: DataFrame) -> DataFrame:
    """Filter the index by bucket for partition pruning and, if there are few words, by word for predicate pushdown."""
    if "bucket" in index.columns:
        buckets = [
            bucket for (bucket,) in words.select(_word_bucket()).distinct().collect()
        ]
        index = index.filter(col("bucket").isin(buckets) | col("bucket").isNull())
    search_words = [
        word
        for (word,) in words.select("word").distinct().take(_MAX_PUSHDOWN_WORDS + 1)
    ]
    return (
        index.filter(col("word").isin(search_words))
        if len(search_words) <= _MAX_PUSHDOWN_WORDS
        else index
    )


def search_index(index: DataFrame, searches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top files for each ``search``, given as one row per ``word``, using only the index.

    Files are ranked by number of matched words, then by total occurrences. Posting blocks are exploded
    within their partitions, and hits are partially aggregated before the shuffle.
    """
    blocks = salted_join(
        _prune_index(index, searches),
        searches.select("search", "word").distinct(),
        "word",
    )
    postings = blocks.select("search", explode(split("postings", ",")).alias("posting"))
    file_id, occurrences = (
        substring_index("posting", ":", side).cast("bigint") for side in (1, -1)
    )
    hits = postings.groupBy("search", file_id.alias("file_id")).agg(
        count("*").alias("matched_words"), F.sum(occurrences).alias("occurrences")
    )
    top_hits = top_n_per_group(
        hits, ["search"], ["matched_words:desc", "occurrences:desc", "file_id"], top_n
    )
    return top_hits.select("search", "pos", "file_id", "matched_words", "occurrences")


def file_word_weights(lines: DataFrame) -> DataFrame:
    """Compute TF-IDF: a word's relative frequency in a file times log(total files / files containing it)."""
    counts = materialize(count_words(lines, "file_id"))
    file_totals = materialize(
        counts.groupBy("file_id").agg(F.sum("word_count").alias("file_words"))
    )
    counts_with_totals = HotKeys(counts, "file_id").join(counts, file_totals)
    joined = HotKeys(counts, "word").join(
        counts_with_totals, count_by_key(counts, "word", "file_count")
    )
    idf = log(file_totals.count() / col("file_count"))
    weight = col("word_count") / col("file_words") * idf
    return joined.select(
        "file_id", "word", "word_count", "file_count", weight.alias("weight")
    )
