"""Load raw lines into typed, partitioned tables so that downstream jobs do not have to re-parse them.

Large batches are first range-partitioned by arrival time. Each partition spans only a few months or years, so each
task writes a few large files. Malformed lines are written to ``verdict=malformed`` partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyline.functions.dates import month_label
from tallyline.layouts import ACCESS_LOG, STATION_READINGS
from tallyline.layouts.base import MALFORMED, VALID, with_validation_status
from tallyline.sources.files import require_absent
from tallyline.sources.tables import partition_by_arrival
from tallyline.sources.versioned import VersionedTable

_LINEAGE_COLUMNS = ("file_id", "line_no")
_VALIDATED_SCHEMA = (
    "file_id bigint, line_no bigint, raw_line string, reason string, verdict string"
)


class AccessLogTable:
    """Parsed access log of user names and date keys, stored at ``path`` and partitioned by arrival month."""

    columns = (*_LINEAGE_COLUMNS, "user_name", "access_date", "arrival_month")

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_VALIDATED_SCHEMA}, user_name string, access_date string, arrival_month string"
        self.table = VersionedTable(
            spark, path, schema, partition_by="arrival_month", divide_by="verdict"
        )

    def load(self, lines: DataFrame) -> None:
        """Load complete months, overwriting only the month partitions present in ``lines``."""
        lines_with_month = partition_by_arrival(lines).withColumn(
            "arrival_month", month_label(col("arrived_at"))
        )
        self.table.replace(
            with_validation_status(
                ACCESS_LOG.screen(lines_with_month, self.columns, "raw_line")
            )
        )

    def rows(self) -> DataFrame:
        """Return the valid rows. Filtering on ``arrival_month`` enables partition pruning."""
        return self.table.read().filter(col("verdict") == VALID).select(*self.columns)

    def rejects(self) -> DataFrame:
        """Return the malformed lines with their rejection reasons."""
        malformed = self.table.read().filter(col("verdict") == MALFORMED)
        return malformed.select(
            *_LINEAGE_COLUMNS, "raw_line", "reason", "arrival_month"
        )


class StationReadingsTable:
    """Years and extracted temperature readings, stored at ``path`` as plain Parquet partitioned by year."""

    columns = (*_LINEAGE_COLUMNS, "year", "tmax", "tmin")

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def load(self, lines: DataFrame, strict: bool = False) -> None:
        """Create the table. With ``strict``, a validation pass fails on any malformed line before writing."""
        require_absent(self.spark, self.path)
        if strict:
            STATION_READINGS.require_valid(
                STATION_READINGS.parse(lines, "raw_line"), "raw_line"
            )
        parsed = with_validation_status(
            STATION_READINGS.screen(
                partition_by_arrival(lines), self.columns, "raw_line"
            )
        )
        year = when(col("verdict") == VALID, col("year")).otherwise("unknown")
        parsed.withColumn("year", year).write.partitionBy("verdict", "year").parquet(
            self.path
        )

    def rows(self) -> DataFrame:
        """Return the valid rows. ``year`` is a string because it is not validated."""
        return self._read(VALID).select(*self.columns)

    def rejects(self) -> DataFrame:
        """Return the malformed lines with their rejection reasons."""
        return self._read(MALFORMED).select(*_LINEAGE_COLUMNS, "raw_line", "reason")

    def _read(self, status: str) -> DataFrame:
        df = self.spark.read.schema(
            f"{_VALIDATED_SCHEMA}, year string, tmax double, tmin double"
        ).parquet(self.path)
        return df.filter(col("verdict") == status)
