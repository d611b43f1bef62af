"""Ingestion and data quality queries over the tables in ``data_dir``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tallyline.intake import quality
from tallyline.intake.loading import AccessLogTable, StationReadingsTable
from tallyline.intake.retention import RetainedLog
from tallyline.layouts.access import visits
from tallyline.layouts.station import reports
from tallyline.sources.scratch import make_scratch_folder
from tallyline.sources.tables import LINE_TABLES, read_table


def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access logs into a table partitioned by arrival month and return its rows."""
    table = AccessLogTable(spark, make_scratch_folder(spark, "access-log"))
    table.load(read_table(spark, data_dir, "access_lines"))
    return table.rows()


def access_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the access logs per site and day after applying a one-year retention period."""
    lines = read_table(spark, data_dir, "access_lines")
    retained_log = RetainedLog(spark, make_scratch_folder(spark, "retained-log"))
    retained_log.merge(lines, "all")
    if today := lines.agg(to_date(F.max("arrived_at"))).first()[0]:
        # Simulate a monthly schedule: last month's purge, today's, and a rerun of today's, which is a no-op.
        for days_ago in (30, 0, 0):
            retained_log.purge(today - timedelta(days=days_ago))
    return retained_log.result()


def station_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station lines into a table of truncated readings partitioned by year and return its rows."""
    table = StationReadingsTable(
        spark, f"{make_scratch_folder(spark, 'station-readings')}/table"
    )
    table.load(read_table(spark, data_dir, "station_lines"))
    return table.rows()


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that would fail a job in strict mode, with its source and failure reason."""
    quarantine = quality.Quarantine(
        spark, f"{make_scratch_folder(spark, 'quarantine')}/lines"
    )
    quarantine.split(
        {name: read_table(spark, data_dir, name) for name in quality.TABLE_LAYOUTS}
    )
    return quarantine.malformed()


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input files that were listed twice or have missing lines."""
    tables = {name: read_table(spark, data_dir, name) for name in LINE_TABLES}
    return quality.audit_files(quality.union_tables(tables))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delays of visits per site and of reports per feed."""
    delays_by_table = {
        "access_lines": quality.compute_arrival_delays(
            visits(read_table(spark, data_dir, "access_lines")), "visit_date"
        ),
        "station_lines": quality.compute_arrival_delays(
            reports(read_table(spark, data_dir, "station_lines")), "obs_date"
        ),
    }
    return quality.profile_delays(quality.union_tables(delays_by_table))
