"""Incrementally maintained tables that merge one batch of lines at a time without reprocessing earlier batches.

Each batch name is recorded in the same commit as its rows. Merges are therefore idempotent: a batch that is
resubmitted or retried after an interruption is applied exactly once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, to_date, when

from tallyline.functions.dates import month_label
from tallyline.intake.retention import RetainedLog
from tallyline.layouts import ACCESS_LOG
from tallyline.layouts.station import add_report_columns, with_degrees
from tallyline.operators.aggregate import latest_per_key
from tallyline.sources.scratch import cached
from tallyline.sources.tables import ARRIVAL_ORDER, LINE_SCHEMA
from tallyline.sources.versioned import BatchId, VersionedTable
from tallyline.text.frequency import count_words


class StationDayStore:
    """The latest record per station and day. Each batch rewrites only the month partitions it affects."""

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "station string, obs_date date, high double, low double, "
            "file_id bigint, line_no bigint, arrived_at timestamp_ntz, obs_month string"
        )
        self.table = VersionedTable(
            spark, f"{root}/table", schema, partition_by="obs_month"
        )
        self.rejects = VersionedTable(spark, f"{root}/rejects", LINE_SCHEMA)

    def merge(self, lines: DataFrame, batch_name: str) -> None:
        """Upsert daily station records, keeping the latest arrival regardless of batch order."""
        batch_id = BatchId(batch_name)
        is_valid = col("obs_date").isNotNull()
        reports = with_degrees(add_report_columns(lines)).withColumn(
            "raw_line", when(~is_valid, col("raw_line"))
        )
        with cached(reports.drop("high_text", "low_text")) as parsed:
            self.rejects.append(parsed.filter(~is_valid), batch_id)
            updates = parsed.filter(is_valid).withColumn(
                "obs_month", month_label(col("obs_date"))
            )
            self.table.merge(updates.drop("folder", "raw_line"), self._latest, batch_id)

    def result(self) -> DataFrame:
        """Return the current records with their source file ID and line number."""
        return self.table.read().drop("arrived_at", "obs_month")

    def days(self) -> DataFrame:
        """Return the current records in the schema the weather analyses expect, without re-parsing raw lines."""
        tenths_cols = (
            rint(col(name) * 10).cast("int").alias(f"{name}_tenths")
            for name in ("high", "low")
        )
        return self.table.read().select("station", "obs_date", *tenths_cols)

    @staticmethod
    def _latest(records: DataFrame) -> DataFrame:
        return latest_per_key(records, ["station", "obs_date"], ARRIVAL_ORDER)


class DailyAccessCounts:
    """Access counts per site and date key. Late-arriving lines increment the counts for past dates."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "folder string, access_date string, access_count bigint, last_arrival_date date"
        self.table = VersionedTable(spark, f"{root}/table", schema)

    def merge(self, lines: DataFrame, batch_name: str) -> None:
        """Merge a batch's valid lines into the stored counts."""
        updates = ACCESS_LOG.table(lines, "raw_line").select(
            "folder",
            "access_date",
            lit(1).alias("access_count"),
            to_date("arrived_at").alias("last_arrival_date"),
        )
        self.table.merge(updates, self._add_up, BatchId(batch_name))

    def result(self) -> DataFrame:
        """Return the current counts, each with its latest arrival date."""
        return self.table.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("folder", "access_date").agg(
            F.sum("access_count").alias("access_count"),
            F.max("last_arrival_date").alias("last_arrival_date"),
        )


class RollingWordCounts:
    """Word counts over a rolling window of the latest ``quarters`` calendar quarters.

    Per-quarter counts are also stored, so an expired quarter can be subtracted without reprocessing its text.
    """

    def __init__(self, spark: SparkSession, root: str, quarters: int = 2):
        self.quarters = quarters
        self.table = VersionedTable(
            spark, f"{root}/table", "word string, word_count bigint"
        )
        self.contributions = VersionedTable(
            spark,
            f"{root}/quarters",
            "word string, word_count bigint, quarter string",
            partition_by="quarter",
        )

    def merge(self, lines: DataFrame, batch_name: str) -> None:
        """Add word counts for the quarter ``batch_name``, such as ``2024Q3``, and subtract expired quarters."""
        batch_id = BatchId(batch_name)
        applied_batches = self.table.sources()
        old_window = self._window(applied_batches)
        new_window = self._window([*applied_batches, batch_name])
        self.contributions.replace(
            count_words(lines).withColumn("quarter", lit(batch_name)), batch_id
        )
        additions = self.contributions.read(new_window - old_window)
        retractions = self.contributions.read(old_window - new_window).withColumn(
            "word_count", -col("word_count")
        )
        self.table.merge(
            additions.union(retractions).drop("quarter"), self._add_up, batch_id
        )

    def result(self) -> DataFrame:
        """Return the word counts for the current window."""
        return self.table.read()

    def _window(self, quarter_names: list[str]) -> set[str]:
        ordinals = {name: _quarter_number(name) for name in quarter_names}
        return {
            name
            for name, ordinal in ordinals.items()
            if ordinal > max(ordinals.values()) - self.quarters
        }

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("word")
            .agg(F.sum("word_count").alias("word_count"))
            .filter(col("word_count") > 0)
        )


def quarter_name(day: date) -> str:
    """Return the batch name that `RollingWordCounts` expects for the quarter containing ``day``."""
    return f"{day.year}Q{(day.month + 2) // 3}"


def _quarter_number(name: str) -> int:
    year, _, quarter = name.partition("Q")
    if not year.isdigit() or quarter not in ("1", "2", "3", "4"):
        raise ValueError(f"{name!r} does not name a quarter, as 2024Q3 does")
    return int(year) * 4 + int(quarter)


STORES = {
    "station_days": StationDayStore,
    "daily_access": DailyAccessCounts,
    "rolling_words": RollingWordCounts,
    "retained_log": RetainedLog,
}
