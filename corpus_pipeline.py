"""From raw documents to a filtered, deduplicated, decontaminated, mixed and sharded training corpus.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
All stages except the last preserve their input columns, regardless of name. Empty input produces empty
output, and text is never truncated.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.mixing import mix_sources
from tallyline.llm.near_dedup import drop_near_duplicates
from tallyline.llm.queries import DECISION_SCORE, SHARDS, quality_model
from tallyline.llm.sharding import assign_shards, write_shards
from tallyline.llm.similarity import Similarity
from tallyline.session import start_session
from tallyline.sources.files import require_absent
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows accepted by the quality classifier trained on the stored labels.

    Only the text is scored, so duplicate rows are kept or dropped together. Null and empty texts are dropped
    if the model's bias term rejects them. If there are no labels, all rows are kept.
    """
    return docs.filter(
        quality_model(spark, sf_dir).score(col("text")) >= DECISION_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id in each cluster.

    Exact duplicates also form a cluster. Null ids sort last, and rows with no words are always kept.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Only the text is checked, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, downsampling large sources and upsampling small ones.

    A document sampled twice produces two rows. Null is treated as a separate source, rows with no words
    do not count toward the word budget, and duplicate rows are sampled together.
    """
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    return mix_sources(wrapped).documents.select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicate and null rows, a unique (``shard``, ``slot``) pair.

    Existing columns with those names are overwritten.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args(argv)
    spark = start_session("tallyline-corpus")
    require_absent(spark, args.output)
    write_shards(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
