"""Streaming jobs that maintain word counts and trending words from text lines."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, to_date, trunc, when

from tallyline.operators.ranking import top_n_per_group
from tallyline.operators.reshape import tokenize
from tallyline.operators.series import date_ordered_window, days_since_previous
from tallyline.sources.scratch import cached
from tallyline.sources.versioned import BatchId
from tallyline.streaming.base import StreamJob
from tallyline.text.frequency import count_words

_WEEK = timedelta(days=7)


class WordCountStream(StreamJob):
    """Maintain each word's count and last-seen date. Late data is never dropped.

    The vocabulary is unbounded, so it is stored only in the table and not duplicated in streaming state.
    Each batch appends partial counts, which are summed on read. Every ``fold_every`` batches, they are
    compacted into one row per word.
    """

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 20):
        super().__init__(spark, root)
        self.fold_every = fold_every
        self.counts = self._table(
            "counts", "word string, word_count bigint, last_seen date"
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select("raw_line", to_date("arrived_at").alias("last_seen"))

    def store(self, df: DataFrame, batch_id: BatchId) -> None:
        updates_df = tokenize(df, "raw_line").withColumn("word_count", lit(1))
        if self.counts.folder_count() < self.fold_every:
            self.counts.append(self._add_up(updates_df), batch_id)
        else:
            self.counts.merge(updates_df, self._add_up, batch_id)

    def result(self) -> DataFrame:
        return self._add_up(self.counts.read())

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("word").agg(
            F.sum("word_count").alias("word_count"),
            F.max("last_seen").alias("last_seen"),
        )


class TrendingWordStream(StreamJob):
    """Maintain the top ``count`` words by week-over-week growth for each arrival week.

    ``smoothing`` is added to both weeks' counts so that rare words do not rank highly by chance.
    """

    def __init__(
        self, spark: SparkSession, root: str, count: int = 10, smoothing: int = 10
    ):
        super().__init__(spark, root)
        self.count, self.smoothing = count, smoothing
        self.counts = self._table(
            "counts", "week_start date, word string, word_count bigint", "week_start"
        )
        self.leaders = self._table(
            "leaders",
            "week_start date, pos int, word string, word_count bigint, previous_count bigint, score double",
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            "raw_line", trunc(to_date("arrived_at"), "week").alias("week_start")
        )

    def store(self, df: DataFrame, batch_id: BatchId) -> None:
        with cached(count_words(df, "week_start")) as updates_df:
            updated_weeks = {
                row.week_start
                for row in updates_df.select("week_start").distinct().collect()
            }
            self.counts.merge(updates_df, self._add_up, batch_id)
        affected_weeks = updated_weeks | {week + _WEEK for week in updated_weeks}
        unchanged_df = self.leaders.read().filter(
            ~col("week_start").isin(affected_weeks)
        )
        self.leaders.replace(
            unchanged_df.unionByName(self._rank(affected_weeks)), batch_id
        )

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _rank(self, weeks: set[date]) -> DataFrame:
        counts_df = self.counts.read(
            {str(start) for week in weeks for start in (week, week - _WEEK)}
        )
        lagged_count = lag("word_count").over(date_ordered_window("word", "week_start"))
        previous_count = when(
            days_since_previous("word", "week_start") == _WEEK.days, lagged_count
        ).otherwise(0)
        current = col("word_count")
        previous = col("previous_count")
        trending_df = (
            counts_df.withColumn("previous_count", previous_count)
            .filter(col("week_start").isin(weeks) & (current > previous))
            .withColumn(
                "score", (current + self.smoothing) / (previous + self.smoothing)
            )
        )
        return top_n_per_group(
            trending_df, ["week_start"], ["score:desc", "word"], self.count
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("week_start", "word").agg(
            F.sum("word_count").alias("word_count")
        )
