"""Access log retention: expired lines are purged and replaced by anonymous counts."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    to_date,
    when,
)

from tallyline.functions.dates import month_label
from tallyline.layouts.access import add_visit_columns
from tallyline.sources.tables import LINE_COLUMNS, LINE_SCHEMA, partition_by_arrival
from tallyline.sources.versioned import BatchId, VersionedTable

_log = logging.getLogger(__name__)

_COUNTS_PARTITION = "counts"
_GROUP_KEYS = ("folder", "visit_date")


class RetainedLog:
    """An access log stored at ``path``, partitioned by arrival month.

    Counts of purged lines are stored in an extra partition of the same table. A purge therefore updates the
    counts and drops the lines atomically, so an interrupted purge never loses or double-counts data.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{LINE_SCHEMA}, visit_date date, purged_lines bigint, part string"
        self.table = VersionedTable(spark, path, schema, partition_by="part")

    def merge(self, lines: DataFrame, batch_name: str) -> None:
        """Append all rows of a batch, unless a batch with the same name has already been applied."""
        if self.table.has_applied(BatchId(batch_name)):
            return
        batch_df = partition_by_arrival(lines).select(
            *LINE_COLUMNS, month_label(col("arrived_at")).alias("part")
        )
        self.table.append(
            batch_df.withColumns({"visit_date": lit(None), "purged_lines": lit(None)}),
            BatchId(batch_name),
        )

    def purge(self, as_of: date, keep_days: int = 365) -> list[str]:
        """Replace lines that arrived more than ``keep_days`` before ``as_of`` with counts. Other months are untouched.

        Superseded folders written by this instance are deleted. Those from earlier runs are returned instead:
        they may still contain user names, so the purge is not complete until the caller removes them.
        """
        cutoff_date = as_of - timedelta(days=keep_days)
        is_expired = to_date("arrived_at") < cutoff_date
        cutoff_month = cutoff_date.isoformat()[:7]
        months = [month for month in self._months() if month < cutoff_month]
        if not self.lines([cutoff_month]).filter(is_expired).isEmpty():
            months.append(cutoff_month)
        if months:
            expired_df = add_visit_columns(
                self.lines(months).filter(is_expired)
            ).select(*_GROUP_KEYS, lit(1))
            counts_df = (
                self.counts()
                .union(expired_df)
                .groupBy(*_GROUP_KEYS)
                .agg(F.sum("purged_lines").alias("purged_lines"))
            )
            retained_df = partition_by_arrival(
                self.table.read({cutoff_month} & set(months)).filter(~is_expired)
            )
            self.table.replace(
                retained_df.unionByName(
                    counts_df.withColumn("part", lit(_COUNTS_PARTITION)), True
                ),
                dropping=months,
            )
        self.table.remove_own_unused_folders()
        if orphaned_folders := self.table.unused_folders():
            _log.warning(
                "%d folders of earlier runs may still hold purged lines and must be removed",
                len(orphaned_folders),
            )
        return orphaned_folders

    def lines(self, months: list[str] | None = None) -> DataFrame:
        """Return the retained lines, optionally limited to the given arrival months (``yyyy-mm``)."""
        return self.table.read(self._months() if months is None else months).select(
            *LINE_COLUMNS
        )

    def counts(self) -> DataFrame:
        """Return purged line counts per site and visit date. The date is null for lines that were not visits."""
        return self.table.read([_COUNTS_PARTITION]).select(*_GROUP_KEYS, "purged_lines")

    def result(self) -> DataFrame:
        """Count purged lines, retained lines and distinct users of retained visits per site and visit date."""
        user = when(col("visit_date").isNotNull(), col("user_name")).alias("user_name")
        combined_df = (
            add_visit_columns(self.lines())
            .select(*_GROUP_KEYS, user)
            .unionByName(self.counts(), allowMissingColumns=True)
        )
        return combined_df.groupBy(*_GROUP_KEYS).agg(
            coalesce(F.sum("purged_lines"), lit(0)).alias("purged_lines"),
            count_if(col("purged_lines").isNull()).alias("kept_lines"),
            count_distinct("user_name").alias("kept_users"),
        )

    def _months(self) -> list[str]:
        return [
            partition
            for partition in self.table.partitions()
            if partition != _COUNTS_PARTITION
        ]
