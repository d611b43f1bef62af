"""Global sorts that keep partitions balanced when sort keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, spark_partition_id


def split_sort_key(key: str) -> tuple[str, bool]:
    """Parse ``name``, ``name:asc`` or ``name:desc`` into a column name and a descending flag."""
    name, _, direction = key.partition(":")
    if direction not in ("", "asc", "desc"):
        raise ValueError(
            f"sort key {key!r} must be a column name, optionally followed by :asc or :desc"
        )
    return name, direction == "desc"


def parse_sort_keys(sort_keys: Sequence[str]) -> list[Column]:
    """Convert sort keys such as ``["high:desc", "station"]`` to sort expressions with nulls last."""
    parsed_keys = map(split_sort_key, sort_keys)
    return [
        desc_nulls_last(name) if descending else asc_nulls_last(name)
        for name, descending in parsed_keys
    ]


def sort_records(
    df: DataFrame, sort_keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Sort by ``sort_keys`` with nulls last, preserving duplicates.

    Range partitioning sends equal keys to one task, so the input partition id is added as a hidden tiebreaker
    that lets equal keys span many tasks. Unlike a random salt, it is stable across retries.

    Set ``num_tasks`` if the data may contain many duplicate rows. They compress so well that adaptive
    query execution would treat their partitions as small and coalesce them.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    keys = [*parse_sort_keys(sort_keys), "_origin"]
    ordered = (
        tagged.repartitionByRange(num_tasks, *keys).sortWithinPartitions(keys)
        if num_tasks
        else tagged.orderBy(keys)
    )
    return ordered.drop("_origin")


def sort_by_measure(df: DataFrame, measure: str, tie: str) -> DataFrame:
    """Sort by ``measure`` in ascending order, using ``tie`` as the tiebreaker."""
    return sort_records(df, [measure, tie])
