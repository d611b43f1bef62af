"""Streaming jobs that maintain yearly extremes, record alerts and station status from raw station lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct

from tallyline.layouts import STATION_READINGS
from tallyline.layouts.base import filter_valid_rows, rejected
from tallyline.layouts.station import reports, with_degrees
from tallyline.operators.aggregate import latest_per_key
from tallyline.plans.core import unpivot_readings
from tallyline.sources.scratch import cached
from tallyline.sources.tables import ARRIVAL_ORDER
from tallyline.sources.versioned import BatchId
from tallyline.streaming.base import StreamJob
from tallyline.weather.measures import unpivot_signed_extremes, signed_tenths_to_degrees


class YearlyExtremesStream(StreamJob):
    """Maintain yearly extremes of parsed readings, including late data. Malformed lines go to ``rejects``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.extremes = self._table(
            "extremes",
            "year string, max_temp double, min_temp double, reading_count bigint, missing_count bigint",
        )
        self.rejects = self._table(
            "rejects", "file_id bigint, line_no bigint, raw_line string, reason string"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return STATION_READINGS.screen(
            lines, ["file_id", "line_no", "year", "tmax", "tmin"], "raw_line"
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        reading = col("reading")
        updates = unpivot_readings(filter_valid_rows(batch_df)).select(
            "year",
            reading.alias("max_temp"),
            reading.alias("min_temp"),
            reading.isNotNull().cast("int").alias("reading_count"),
            reading.isNull().cast("int").alias("missing_count"),
        )
        with cached(batch_df):
            self.rejects.append(rejected(batch_df), batch_id)
            self.extremes.merge(updates, self._fold, batch_id)

    def result(self) -> DataFrame:
        return self.extremes.read()

    @staticmethod
    def _fold(extremes: DataFrame) -> DataFrame:
        return extremes.groupBy("year").agg(
            F.max("max_temp").alias("max_temp"),
            F.min("min_temp").alias("min_temp"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("missing_count").alias("missing_count"),
        )


class RecordAlertStream(StreamJob):
    """Alert on each report that breaks its station's record high or low. Batches must be in arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.records = self._table(
            "records", "station string, kind string, strength int"
        )
        self.alerts = self._table(
            "alerts",
            "file_id bigint, line_no bigint, kind string, station string, obs_date date, "
            "temperature double, previous_record double",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        report = struct(*ARRIVAL_ORDER, "obs_date").alias("report")
        return unpivot_signed_extremes(reports(lines)).select(
            "station", "kind", "strength", report
        )

    def challengers(self, batch_df: DataFrame) -> DataFrame:
        """Return the earliest report of each temperature that breaks the current record.

        Later reports of the same value cannot set a record, so each station's rows are deduplicated by value
        before any shuffle.
        """
        first_reports = batch_df.groupBy("station", "kind", "strength").agg(
            F.min("report").alias("report")
        )
        current_records = self.records.read().withColumnRenamed("strength", "standing")
        exceeds_record = coalesce(col("strength") > col("standing"), lit(True))
        return (
            first_reports.join(current_records, ["station", "kind"], "left")
            .filter(exceeds_record)
            .drop("standing")
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(self.challengers(batch_df)) as candidates:
            # Write alerts first: a replayed batch that has not emitted them yet must see the previous records.
            self.alerts.append(self._find_alerts(candidates), batch_id)
            self.records.merge(candidates.drop("report"), self._strongest, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _find_alerts(self, candidates: DataFrame) -> DataFrame:
        # The stored record has a null report, so it sorts first.
        preceding = (
            Window.partitionBy("station", "kind")
            .orderBy("report")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        strength = col("strength")
        record = col("record")
        return (
            self.records.read()
            .unionByName(candidates, allowMissingColumns=True)
            .withColumn("record", F.max(strength).over(preceding))
            .filter(strength > record)
            .withColumns(
                {
                    "temperature": signed_tenths_to_degrees(strength),
                    "previous_record": signed_tenths_to_degrees(record),
                }
            )
            .select("*", "report.*")
        )

    @staticmethod
    def _strongest(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("station", "kind").agg(
            F.max("strength").alias("strength")
        )


class StationStatusStream(StreamJob):
    """Maintain each station's latest temperatures, enriched with metadata from ``stations``.

    A station is ``silent`` if its latest date lags the overall latest date by more than ``silent_after`` days.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stations: DataFrame,
        silent_after: int = 30,
    ):
        super().__init__(spark, root)
        self.directory = stations.select("station", "station_name", "country")
        self.silent_after = silent_after
        self.board = self._table(
            "board",
            "station string, station_name string, country string, obs_date date, high double, low double, "
            "arrived_at timestamp_ntz, file_id bigint, line_no bigint",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        readings = with_degrees(reports(lines)).select(
            "station", "obs_date", "high", "low", *ARRIVAL_ORDER
        )
        return self._latest(readings).join(self.directory, "station", "left")

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.board.merge(batch_df, self._latest, batch_id)

    def result(self) -> DataFrame:
        status = self.board.read().drop(*ARRIVAL_ORDER)
        days_behind = datediff(status.agg(F.max("obs_date")).scalar(), "obs_date")
        return status.withColumn("silent", days_behind > self.silent_after)

    @staticmethod
    def _latest(readings: DataFrame) -> DataFrame:
        return latest_per_key(readings, "station", ["obs_date", *ARRIVAL_ORDER])
