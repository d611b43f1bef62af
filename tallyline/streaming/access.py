"""Streaming jobs that maintain visit counts and user sessions from login logs."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    lit,
    struct,
    to_date,
    when,
)

from tallyline.access.activity import count_daily_user_visits
from tallyline.functions.bits import bit_mask, bitmap_start
from tallyline.functions.dates import arrival_delay_days, month_label
from tallyline.layouts.access import add_visit_columns, visits
from tallyline.sources.scratch import cached
from tallyline.sources.tables import LINE_COLUMNS, LINE_SCHEMA
from tallyline.sources.versioned import BatchId
from tallyline.streaming.base import StreamJob

_CHUNK_KEYS = ["file_id", "stretch"]


class DailyVisitStream(StreamJob):
    """Count visits per day, with a separate count for those arriving more than ``late_after`` days late.

    Late visits and lines that are not valid visits are also written to their own tables.

    Redelivered lines are deduplicated. ``dropDuplicates`` would keep every line in state, skew heavily duplicated
    keys onto one task, and drop lines behind the watermark. Instead, the ``seen`` table stores bitmaps with one
    bit per line. Duplicates share an arrival time, so each batch only looks up its own arrival date range.
    """

    def __init__(self, spark: SparkSession, root: str, late_after: int = 3):
        super().__init__(spark, root)
        self.late_after = late_after
        self.counts = self._table(
            "counts", "visit_date date, on_time_count bigint, late_count bigint"
        )
        self.late = self._table(
            "late", f"{LINE_SCHEMA}, user_name string, visit_date date"
        )
        self.rejects = self._table("rejects", LINE_SCHEMA)
        self.seen = self._table(
            "seen",
            "file_id bigint, stretch bigint, lines bigint, arrival_date date, month string",
            "month",
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        is_flagged = coalesce(
            arrival_delay_days("visit_date") > self.late_after, lit(True)
        )
        return add_visit_columns(lines_df).select(
            "file_id",
            bitmap_start(col("line_no")).alias("stretch"),
            bit_mask(col("line_no")).alias("lines"),
            to_date("arrived_at").alias("arrival_date"),
            "visit_date",
            when(is_flagged, struct(*LINE_COLUMNS, "user_name")).alias("kept"),
        )

    def store(self, df: DataFrame, batch_id: BatchId) -> None:
        is_visit = col("visit_date").isNotNull()
        is_flagged = col("kept").isNotNull()
        count = bit_count("lines")
        bitmaps_df = df.groupBy(*_CHUNK_KEYS, "arrival_date", "visit_date", "kept").agg(
            bit_or("lines").alias("lines")
        )
        with cached(bitmaps_df), self._unseen(bitmaps_df) as deduped_df:
            for table, condition in (
                (self.rejects, ~is_visit),
                (self.late, is_visit & is_flagged),
            ):
                table.append(
                    table.gathered(
                        deduped_df.filter(condition).select("kept.*", "visit_date")
                    ),
                    batch_id,
                )
            updates_df = deduped_df.filter(is_visit).select(
                "visit_date",
                when(is_flagged, 0).otherwise(count).alias("on_time_count"),
                when(is_flagged, count).otherwise(0).alias("late_count"),
            )
            self.counts.merge(updates_df, self._add_up, batch_id)
            # Commit the deduplication state last so that a replay after a failure treats the same lines as new.
            seen_df = deduped_df.drop("kept").withColumn(
                "month", month_label(col("arrival_date"))
            )
            self.seen.append(self.seen.gathered(seen_df), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _unseen(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Deduplicate against earlier batches by clearing the bits of seen lines and dropping empty bitmaps.

        ``df`` is already cached. It is only joined and cached again if earlier batches overlap its date range.
        """
        seen_df = self._seen_during(df)
        has_lines = col("lines") != 0
        if seen_df is None:
            return nullcontext(df.filter(has_lines))
        seen_bitmaps_df = seen_df.groupBy(_CHUNK_KEYS).agg(
            bit_or("lines").alias("known")
        )
        unseen_bits = col("lines").bitwiseAND(bitwise_not(coalesce("known", lit(0))))
        return cached(
            df.join(seen_bitmaps_df, _CHUNK_KEYS, "left")
            .withColumn("lines", unseen_bits)
            .filter(has_lines)
        )

    def _seen_during(self, df: DataFrame) -> DataFrame | None:
        """Return the ``seen`` rows within the arrival date range of ``df``, or None if there are none."""
        partitions = self.seen.partitions()
        if not partitions:
            return None
        min_date, max_date = df.agg(
            F.min("arrival_date"), F.max("arrival_date")
        ).first()
        months = [
            month
            for month in partitions
            if min_date and f"{min_date:%Y-%m}" <= month <= f"{max_date:%Y-%m}"
        ]
        seen_df = self.seen.read(months).filter(
            col("arrival_date").between(min_date, max_date)
        )
        return None if seen_df.isEmpty() else seen_df

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("visit_date").agg(
            F.sum("on_time_count").alias("on_time_count"),
            F.sum("late_count").alias("late_count"),
        )


class SessionStream(StreamJob):
    """Sessionize each user's visits with a maximum gap of ``max_pause`` days, including open sessions.

    A visit is accepted if it arrives 0 to ``max_delay`` days after its date, and may extend a session or
    merge two. Sessions are partitioned by end month, so a batch does not rewrite closed months.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_pause: int = 3, max_delay: int = 7
    ):
        super().__init__(spark, root)
        self.max_pause = max_pause
        self.max_delay = max_delay
        schema = "user_name string, start_date date, end_date date, visit_count bigint, end_month string"
        self.sessions = self._table("sessions", schema, "end_month")

    def transform(self, lines_df: DataFrame) -> DataFrame:
        is_accepted = arrival_delay_days("visit_date").between(0, self.max_delay)
        return visits(lines_df).filter(is_accepted).select("user_name", "visit_date")

    def store(self, df: DataFrame, batch_id: BatchId) -> None:
        with cached(count_daily_user_visits(df)) as daily_df:
            first_month = daily_df.agg(
                month_label(date_sub(F.min("visit_date"), self.max_pause))
            ).first()[0]
            if first_month is None:
                return
            affected_months = [
                month for month in self.sessions.partitions() if month >= first_month
            ]
            new_sessions_df = daily_df.select(
                "user_name", "visit_date", "visit_date", "visit_count"
            )
            merged_df = self._join_up(
                self.sessions.read(affected_months)
                .drop("end_month")
                .union(new_sessions_df)
            )
            self.sessions.replace(
                self.sessions.gathered(merged_df), batch_id, dropping=affected_months
            )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_month")

    def _join_up(self, sessions_df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_name").orderBy("start_date")
        prev_max_end = F.max("end_date").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered_df = sessions_df.withColumn(
            "after_pause", datediff("start_date", prev_max_end) > self.max_pause
        )
        numbered_df = numbered_df.withColumn(
            "session", count_if("after_pause").over(user_window)
        )
        return numbered_df.groupBy("user_name", "session").agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("visit_count").alias("visit_count"),
            month_label(F.max("end_date")).alias("end_month"),
        )
