"""Repair a job's rejected lines and merge them with its output, without rereading its input."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, replace

from tallyline.jobs.runner import default_rejects_path
from tallyline.layouts.base import filter_valid_rows, rejected
from tallyline.plans import Job
from tallyline.sources import files
from tallyline.sources.outputs import is_intact, read_provenance
from tallyline.sources.scratch import materialize_with_metric
from tallyline.sources.text import read_lines, read_records, write_records

_RECOVERED_SCHEMA = "record_key string, recovered_lines bigint"


def replay_rejects(
    spark: SparkSession,
    job: Job,
    output: str,
    updated_output: str,
    rules: Mapping[str, str],
    *,
    rejects: str | None = None,
    sep: str = "\t",
) -> None:
    """Write the result of ``job`` to ``updated_output`` as if the lines that ``rules`` can repair had been valid.

    Rules are literal string replacements, applied in order. Lines that are still malformed are written unchanged
    to the rejects folder of ``updated_output``, so they can be replayed later. ``output`` is never modified.
    Safe to retry: an incomplete replay is rerun and a completed one is skipped.
    """
    if job.layout is None:
        raise ValueError(f"{job.name} rejects no lines")
    rejects = (rejects or default_rejects_path(output)).rstrip("/")
    if not (is_intact(spark, output) and is_intact(spark, rejects)):
        raise FileNotFoundError(f"{output} or {rejects} is missing or incomplete")
    provenance = read_provenance(spark, output)
    replay = {"output": output, "rejects": rejects, "rules": dict(rules)}
    replays = [*provenance.get("replays", []), replay]
    if any(previous["rejects"] == rejects for previous in replays[:-1]):
        raise ValueError(f"{rejects} has already been replayed into {output}")
    if is_intact(spark, updated_output):
        if read_provenance(spark, updated_output).get("replays") != replays:
            raise FileExistsError(f"{updated_output} already exists")
        return

    repaired_line = reduce(
        lambda line, rule: replace(line, *map(lit, rule)), rules.items(), col("value")
    )
    parsed_df = job.layout.parse(
        read_lines(spark, rejects).withColumn("mended", repaired_line), "mended"
    )
    parsed_df, malformed_count = materialize_with_metric(parsed_df, count("reason"))
    increment_df = job.summarize(filter_valid_rows(parsed_df), ())
    merged_df = job.combine(
        read_records(spark, output, job.schema, sep).union(
            increment_df.select(job.columns)
        )
    )
    records, written_count = materialize_with_metric(merged_df, count("*"))
    recovered_df = recovered_lines(spark, output).union(
        increment_df.select(job.columns[0], "lines")
    )

    for folder in (
        updated_output,
        default_rejects_path(updated_output),
        _recovered_folder(updated_output),
    ):
        files.set_aside(spark, folder)
    write_records(
        rejected(parsed_df).select("value"), default_rejects_path(updated_output)
    )
    write_records(
        recovered_df.groupBy("record_key").sum("recovered_lines"),
        _recovered_folder(updated_output),
    )
    provenance_updates = {
        "job_name": job.name,
        "replays": replays,
        "lines_malformed": malformed_count,
        "lines_written": written_count,
    }
    write_records(
        job.in_order(records), updated_output, sep, provenance | provenance_updates
    )


def recovered_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``recovered_lines`` count for each ``record_key`` in ``output`` that replays contributed to."""
    if "replays" in read_provenance(spark, output):
        return read_records(spark, _recovered_folder(output), _RECOVERED_SCHEMA)
    return spark.range(0).select(
        lit("").alias("record_key"), col("id").alias("recovered_lines")
    )


def _recovered_folder(output: str) -> str:
    return f"{output.rstrip('/')}.recovered"
