"""A versioned Parquet table with exactly-once batch commits.

Plain Parquet cannot be overwritten while it is being read and does not track applied batches. Each commit
therefore writes to a new directory, then publishes a small, numbered JSON manifest listing the active
directories and applied batches. An interrupted write leaves the table unchanged. Concurrent writers are not
supported. Commits never delete data; `VersionedTable.unused_folders` lists what can be cleaned up.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyline.sources import files

_UNPARTITIONED_KEY = ""


class BatchId(NamedTuple):
    """Idempotency key for a commit. A source that numbers its batches must apply them in increasing order."""

    source: str
    number: int = 0


@dataclass
class _Version:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def holds(self, batch_id: BatchId) -> bool:
        return self.applied.get(batch_id.source, -1) >= batch_id.number


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored at ``path``, with columns defined by the DDL string ``schema``.

    ``partition_by`` names a low-cardinality column with path-safe values, such as months. Updates then
    read and rewrite only the affected partitions. ``divide_by`` names a subpartition column that
    readers can use for partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    divide_by: str | None = None
    _own_commits: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been applied."""
        return self._current().holds(batch_id)

    def sources(self) -> list[str]:
        """Return the sorted source names of all applied batches."""
        return sorted(self._current().applied)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted(self._current().folders)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits do not affect it."""
        schema = StructType.fromDDL(self.schema)
        paths = [
            f"{self._data}/{folder}"
            for partition, folders in self._current().folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        if not paths:
            return self.spark.range(0).select(
                [lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)[schema.names]
        )

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(df, batch_id, replaced=lambda written: ())

    def replace(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        dropping: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``dropping``."""
        self._commit(df, batch_id, replaced=lambda written: {*written, *dropping})

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: BatchId,
    ) -> None:
        """Merge ``df`` into the table: ``merge_fn`` takes its union with the existing rows and returns the new rows.

        A partitioned table evaluates ``df`` twice, so it should be cached.
        """
        if self.has_applied(batch_id):
            return
        if not self.partition_by:
            self.replace(merge_fn(self.read().unionByName(df)), batch_id)
            return
        affected = [
            str(row[0]) for row in df.select(self.partition_by).distinct().collect()
        ]
        self.replace(
            self.gathered(merge_fn(self.read(affected).unionByName(df))),
            batch_id,
            dropping=affected,
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that a small partition is written as one file and a large one is split across tasks."""
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by
            else df.hint("rebalance")
        )

    def folder_count(self) -> int:
        """Return the number of directories read by a full table scan, which grows with each append."""
        return sum(map(len, self._current().folders.values()))

    def compact(self) -> None:
        """Compact the table into one directory per partition. Useful after many appends."""
        self.replace(self.gathered(self.read()))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories for a retention job to delete while no other job is running."""
        active_folders = {
            folder for folders in self._current().folders.values() for folder in folders
        }
        commits = files.list_names(self.spark, self._data)
        all_folders = (
            folder for commit in commits for folder in self._folders_of(commit).values()
        )
        return [
            f"{self._data}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete the `unused_folders` written by this instance. This breaks readers of older versions."""
        owned_prefixes = tuple(f"{self._data}/{commit}" for commit in self._own_commits)
        for folder in self.unused_folders():
            if folder.startswith(owned_prefixes):
                files.delete_owned_folder(self.spark, folder)

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _current(self) -> _Version:
        # Version numbers are contiguous, so an exponential search finds the latest in a few existence checks.
        latest, step = 0, 1
        while step:
            found = files.exists(self.spark, self._version_file(latest + step))
            latest, step = (latest + step, step * 2) if found else (latest, step // 2)
        return (
            _Version(**files.read_json(self.spark, self._version_file(latest)))
            if latest
            else _Version()
        )

    def _folders_of(self, commit: str) -> dict[str, str]:
        if not self.partition_by:
            return {_UNPARTITIONED_KEY: commit}
        prefix = f"{self.partition_by}="
        names = files.list_names(self.spark, f"{self._data}/{commit}")
        return {
            name.removeprefix(prefix): f"{commit}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _commit(
        self,
        df: DataFrame,
        batch_id: BatchId | None,
        replaced: Callable[[Collection[str]], Collection[str]],
    ) -> None:
        version = self._current()
        if batch_id and version.holds(batch_id):
            return
        commit = f"commit=v{version.number + 1}-{uuid.uuid4().hex[:8]}"
        self._own_commits.add(commit)
        partition_cols = [name for name in (self.partition_by, self.divide_by) if name]
        df.to(StructType.fromDDL(self.schema)).write.partitionBy(
            partition_cols
        ).parquet(f"{self._data}/{commit}")

        new_folders = self._folders_of(commit)
        for partition in replaced(new_folders):
            version.folders.pop(partition, None)
        for partition, folder in new_folders.items():
            version.folders.setdefault(partition, []).append(folder)
        if batch_id:
            version.applied[batch_id.source] = batch_id.number
        version.number += 1
        files.publish_json(
            self.spark, self._version_file(version.number), asdict(version)
        )
