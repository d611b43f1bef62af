"""Import text files into a line table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    replace,
    split,
    timestamp_add,
    unix_micros,
    url_decode,
    xxhash64,
)

from tallyline.operators.ranking import number_rows_by_block
from tallyline.sources.text import read_lines


def import_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob as a line table.

    ``arrived_at`` is the file's modification time and ``folder`` is its parent directory. ``file_id`` is a hash of
    the path and modification time, so re-importing a file produces exact duplicates, which the file audit detects.
    Large files are read and numbered in parallel across tasks.
    """
    lines = read_lines(spark, path).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_modification_time",
    )
    numbered_lines = number_rows_by_block(
        lines, ["file_block_start"], "line_no", within=["file_path"]
    )
    mtime_micros = unix_micros("file_modification_time")
    folder = element_at(split("file_path", "/"), -2)
    return numbered_lines.select(
        xxhash64("file_path", mtime_micros).alias("file_id"),
        "line_no",
        url_decode(replace(folder, lit("+"), lit("%2B"))).alias("folder"),
        timestamp_add(
            "MICROSECOND", mtime_micros, lit("1970-01-01").cast("timestamp_ntz")
        ).alias("arrived_at"),
        col("value").alias("raw_line"),
    )
