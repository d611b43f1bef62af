"""Standalone queries that apply the jobs' building blocks to the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.layouts import DAILY_COUNTS, EXTREMES
from tallyline.operators.aggregate import count_by_key, extremes_by_key
from tallyline.operators.ranking import number_sorted_rows
from tallyline.operators.reshape import tokenize
from tallyline.operators.sorting import sort_by_measure
from tallyline.plans.core import DAILY_ACCESS_COUNT, YEARLY_EXTREMES
from tallyline.sources.scratch import make_scratch_folder
from tallyline.sources.tables import read_raw_lines, read_table
from tallyline.sources.text import read_records, write_key_values, write_records


def document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into one row per word, with the document's id and language."""
    return tokenize(
        read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"),
        "text",
    )


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and event type."""
    return count_by_key(
        read_table(spark, data_dir, "events"), ["user_id", "event_type"]
    )


def event_value_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum event value per user."""
    return extremes_by_key(read_table(spark, data_dir, "events"), "user_id", "value")


def users_by_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by ascending event count."""
    counts = count_by_key(read_table(spark, data_dir, "events"), "user_id")
    return number_sorted_rows(sort_by_measure(counts, "row_count", tie="user_id"))


def daily_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse daily counts from external sources into a typed DataFrame, keeping only valid lines."""
    parsed = DAILY_COUNTS.table(read_table(spark, data_dir, "count_lines"), "raw_line")
    return parsed.select("file_id", "line_no", "access_date", "access_count")


def extremes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse yearly extremes from external archives into a typed DataFrame, keeping only valid lines."""
    parsed = EXTREMES.table(read_table(spark, data_dir, "extremes_lines"), "raw_line")
    return parsed.select("file_id", "line_no", "year", "max_temp", "min_temp")


def exported_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored access log lines per date, export the counts as key-value text and read them back."""
    path = f"{make_scratch_folder(spark, 'export')}/daily_counts"
    counts = DAILY_ACCESS_COUNT(read_raw_lines(spark, data_dir, "access_lines"))
    write_key_values(counts, path, "access_date", "access_count")
    return read_records(spark, path, DAILY_ACCESS_COUNT.schema)


def exported_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly extremes from the stored station lines, export them as text records and read them back."""
    path = f"{make_scratch_folder(spark, 'export')}/yearly_extremes"
    write_records(
        YEARLY_EXTREMES(read_raw_lines(spark, data_dir, "station_lines")), path
    )
    return read_records(spark, path, YEARLY_EXTREMES.schema)
