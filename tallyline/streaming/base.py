"""Shared source, checkpointing and exactly-once write logic for streaming jobs."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.sources.scratch import cached
from tallyline.sources.tables import LINE_SCHEMA
from tallyline.sources.versioned import BatchId, VersionedTable

_log = logging.getLogger(__name__)


def read_line_stream(
    spark: SparkSession, landing_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream line-table Parquet files from ``landing_dir``, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(landing_dir)


class StreamJob(ABC):
    """Base class for jobs that process a stream of lines and store their tables and checkpoint under ``root``.

    On restart, Spark replays an interrupted micro-batch with the same batch ID. Each table tracks the IDs it
    has applied, so a replay only writes to the tables that the first attempt did not commit to.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows passed to `store`."""

    @abstractmethod
    def store(self, df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` (e.g. ``1 minute``) if set, else stop once drained."""
        writer = (
            self.transform(lines_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def drain(self, lines_df: DataFrame) -> None:
        """Process all available input and block until the query terminates."""
        self.start(lines_df).awaitTermination()

    def _table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def _on_batch(self, df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId("stream", batch_number)
        if self.output_mode == "update":
            with cached(df):
                # Force evaluation so that streaming state advances even when the tables skip a replayed batch.
                df.count()
                self.store(df, batch_id)
        else:
            self.store(df, batch_id)
        _log.info(
            "%s: batch %d stored under %s", type(self).__name__, batch_number, self.root
        )
