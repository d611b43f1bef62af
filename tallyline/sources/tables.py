"""Schemas and readers for the input tables used by the analyses."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

# A line table stores raw lines from text files along with their source and arrival time.
LINE_SCHEMA = "file_id bigint, line_no bigint, folder string, arrived_at timestamp_ntz, raw_line string"
LINE_COLUMNS = ("file_id", "line_no", "folder", "arrived_at", "raw_line")
LINE_TABLES = (
    "text_lines",
    "access_lines",
    "count_lines",
    "station_lines",
    "extremes_lines",
)

ARRIVAL_ORDER = ("arrived_at", "file_id", "line_no")

LINES_PER_STRETCH = 1_000_000


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table from a Parquet file or directory."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    return (
        read_line_table(spark, path)
        if name in LINE_TABLES
        else spark.read.parquet(path)
    )


def read_raw_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw lines of a line table as a single ``value`` column, matching ``spark.read.text``."""
    return read_table(spark, data_dir, name).select(
        coalesce("raw_line", lit("")).alias("value")
    )


def partition_by_arrival(lines_df: DataFrame) -> DataFrame:
    """Range-partition by arrival order, targeting at most `LINES_PER_STRETCH` rows per partition.

    A partitioned write first sorts all rows within each task, and one split of a compressed table can hold
    tens of millions of lines. Range partitioning keeps that sort small and the file count low. ``lines_df``
    is counted and sampled before the shuffle, so pass a materialized table.
    """
    num_partitions = math.ceil(lines_df.count() / LINES_PER_STRETCH)
    order_cols = [name for name in ARRIVAL_ORDER if name in lines_df.columns]
    return (
        lines_df.repartitionByRange(num_partitions, *order_cols)
        if num_partitions > 1
        else lines_df
    )
