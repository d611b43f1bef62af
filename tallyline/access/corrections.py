"""Data quality checks for daily counts: duplicate log lines and revised reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    max_by,
    min_by,
    struct,
    to_date,
)

from tallyline.functions.bits import bit_mask, bitmap_start
from tallyline.sources.tables import ARRIVAL_ORDER


def count_deduplicated_lines(log: DataFrame) -> DataFrame:
    """Count total, distinct and duplicate lines per date key in a parsed log.

    Lines are deduplicated by file and line number.
    """
    line_no = col("line_no")
    bucket_counts = log.groupBy("access_date", "file_id", bitmap_start(line_no)).agg(
        count("*").alias("rows"), bit_count(bit_or(bit_mask(line_no))).alias("lines")
    )
    return bucket_counts.groupBy("access_date").agg(
        F.sum("rows").alias("access_count"),
        F.sum("lines").alias("distinct_count"),
        (F.sum("rows") - F.sum("lines")).alias("repeated_count"),
    )


def find_conflicting_counts(reported_counts: DataFrame) -> DataFrame:
    """Return dates for which a sender reported conflicting counts, with the first and latest values."""
    arrival_order = struct(*ARRIVAL_ORDER)
    daily_stats = reported_counts.groupBy("folder", "access_date").agg(
        min_by("access_count", arrival_order).alias("first_count"),
        max_by("access_count", arrival_order).alias("latest_count"),
        F.min("access_count").alias("lowest_count"),
        F.max("access_count").alias("highest_count"),
        datediff(to_date(F.max("arrived_at")), to_date(F.min("arrived_at"))).alias(
            "days_apart"
        ),
    )
    return daily_stats.filter(col("lowest_count") != col("highest_count"))
