"""Data quality checks for malformed, duplicate or missing lines and arrival delays."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    greatest,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallyline.functions.bits import bit_mask, bitmap_start
from tallyline.functions.dates import arrival_delay_days
from tallyline.layouts import ACCESS_LOG, DAILY_COUNTS, EXTREMES, STATION_READINGS
from tallyline.layouts.base import MALFORMED, VALID, with_validation_status
from tallyline.operators.aggregate import histogram, histogram_percentile, sum_if
from tallyline.sources.files import make_folder
from tallyline.sources.tables import partition_by_arrival

TABLE_LAYOUTS = {
    "access_lines": ACCESS_LOG,
    "count_lines": DAILY_COUNTS,
    "station_lines": STATION_READINGS,
    "extremes_lines": EXTREMES,
}


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that share a schema, tagging each row with its table name in ``source_table``."""
    tagged_dfs = (
        df.select(lit(name).alias("source_table"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


class Quarantine:
    """Splits line tables into valid job input and quarantined malformed rows, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def split(self, tables: Mapping[str, DataFrame]) -> None:
        """Split tables, keyed as in `TABLE_LAYOUTS`, in a single write. Malformed rows are written as JSON Lines."""
        tables = {name: partition_by_arrival(df) for name, df in tables.items()}
        reject_json = to_json(struct("file_id", "line_no", "raw_line", "reason"))
        output_line = (
            when(col("verdict") == VALID, col("raw_line"))
            .otherwise(reject_json)
            .alias("value")
        )
        parsed = {
            name: with_validation_status(TABLE_LAYOUTS[name].parse(df, "raw_line"))
            for name, df in tables.items()
        }
        lines = union_tables(
            {name: df.select("verdict", output_line) for name, df in parsed.items()}
        )
        lines.write.partitionBy("verdict", "source_table").text(self.root)
        for name in tables:
            make_folder(self.spark, self.clean_folder(name))

    def clean_folder(self, table_name: str) -> str:
        """Return the directory holding a table's valid lines as unmodified text. It is safe input for strict mode."""
        return f"{self.root}/verdict={VALID}/source_table={table_name}"

    def malformed(self) -> DataFrame:
        """Return the quarantined rows with their lineage and rejection reasons."""
        schema = StructType.fromDDL(
            "source_table string, file_id bigint, line_no bigint, raw_line string, reason string, verdict string"
        )
        malformed_rows = self.spark.read.json(self.root, schema).filter(
            col("verdict") == MALFORMED
        )
        return malformed_rows.select(schema.names).drop("verdict")


def audit_files(lines: DataFrame) -> DataFrame:
    """Find files with duplicate rows or line number gaps in a `union_tables` result.

    Line numbers are packed into 64-bit bitmaps before the shuffle, because an exact distinct count would
    otherwise shuffle one row per line.
    """
    file_keys = ["source_table", "file_id"]
    line_no = col("line_no")
    bucket_stats = lines.groupBy(
        *file_keys, bitmap_start(line_no), (line_no >= 1).alias("expected")
    ).agg(
        count("*").alias("rows"),
        bit_count(bit_or(bit_mask(line_no))).alias("lines"),
        F.max(line_no).alias("last"),
    )
    file_stats = bucket_stats.groupBy(file_keys).agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("lines")).alias("repeated_rows"),
        F.max("last").alias("last_line_no"),
        (greatest(F.max("last"), lit(0)) - sum_if(col("expected"), "lines")).alias(
            "lost_lines"
        ),
    )
    return file_stats.filter((col("repeated_rows") > 0) | (col("lost_lines") > 0))


def compute_arrival_delays(df: DataFrame, date_col: str) -> DataFrame:
    """Return each row's ``folder`` and ``delay``, the days from the event date in ``date_col`` to its arrival."""
    return df.select("folder", arrival_delay_days(date_col).alias("delay"))


def profile_delays(delays: DataFrame, late_threshold_days: int = 1) -> DataFrame:
    """Summarize unioned `compute_arrival_delays` results by table and folder: late/early counts, exact percentiles."""
    group_keys = ["source_table", "folder"]
    delay = col("delay")
    delay_histogram = histogram(delays, group_keys, "delay")
    return delay_histogram.groupBy(group_keys).agg(
        F.sum("frequency").alias("row_count"),
        sum_if(delay > late_threshold_days, "frequency").alias("late_count"),
        sum_if(delay < 0, "frequency").alias("early_count"),
        histogram_percentile("delay", 50).alias("median_delay"),
        histogram_percentile("delay", 99).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )
