"""Streaming delivery metrics for detecting broken sources before the counts are due."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, to_date

from tallyline.functions.dates import month_label
from tallyline.layouts import ACCESS_LOG, Layout
from tallyline.operators.ranking import with_global_row_number
from tallyline.sources.scratch import cached
from tallyline.sources.versioned import BatchId
from tallyline.streaming.base import StreamJob


class DeliveryMonitorStream(StreamJob):
    """Track line counts, lines malformed under ``layout``, and the latest arrival per folder and arrival date.

    All lines are counted, regardless of batch order. ``missed_days`` counts the later days on which other sources
    delivered before this source's next delivery, if any. ``silent`` is true when that exceeds ``silent_after``.
    Days with no deliveries at all are ignored, so a holiday or a bad date does not flag every source as silent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = ACCESS_LOG,
        silent_after: int = 3,
    ):
        super().__init__(spark, root)
        self.layout = layout
        self.silent_after = silent_after
        schema = (
            "folder string, arrival_date date, line_count bigint, malformed_count bigint, "
            "last_arrival timestamp_ntz, month string"
        )
        self.days = self._table("days", schema, "month")

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return self.layout.parse(lines_df, "raw_line").select(
            "folder",
            to_date("arrived_at").alias("arrival_date"),
            lit(1).alias("line_count"),
            col("reason").isNotNull().cast("int").alias("malformed_count"),
            col("arrived_at").alias("last_arrival"),
        )

    def store(self, df: DataFrame, batch_id: BatchId) -> None:
        with cached(self._add_up(df)) as updates_df:
            self.days.merge(updates_df, self._add_up, batch_id)

    def result(self) -> DataFrame:
        daily_df = self.days.read().drop("month")
        dates_df = with_global_row_number(
            daily_df.select("arrival_date").distinct(), ["arrival_date"]
        )
        next_delivery_pos = lead("pos", 1, dates_df.count() + 1).over(
            Window.partitionBy("folder").orderBy("pos")
        )
        missed_days = (next_delivery_pos - col("pos") - 1).alias("missed_days")
        metrics_df = daily_df.join(dates_df, "arrival_date").select(
            *daily_df.columns, missed_days
        )
        return metrics_df.withColumn("silent", col("missed_days") > self.silent_after)

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy("folder", "arrival_date").agg(
            F.sum("line_count").alias("line_count"),
            F.sum("malformed_count").alias("malformed_count"),
            F.max("last_arrival").alias("last_arrival"),
        )
        return totals_df.withColumn("month", month_label(col("arrival_date")))
