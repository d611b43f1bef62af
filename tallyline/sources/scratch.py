"""Checkpointing, materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyline.sources.files import make_temporary_folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. ``spark.checkpoint.dir`` is optional in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or make_temporary_folder(spark, tempfile.gettempdir(), "tallyline")
        )
    return configured_dir or sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    return make_temporary_folder(spark, get_checkpoint_folder(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that multiple branches of a plan can reuse it without recomputation."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Unlike `checkpoint`, this allows column pruning and gives the join planner accurate size statistics.
    Iterative algorithms need those: a checkpoint inherits a size estimate that is multiplied at every join.
    """
    path = f"{make_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of ``agg_expr``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, agg_expr.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
