"""Run a single job or a two-job chain from input files to an output folder."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from tallyline.jobs.resuming import (
    InputState,
    build_run_metadata,
    get_input_state,
    validate_reusable_result,
)
from tallyline.layouts.base import rejected
from tallyline.plans import Chain, Job
from tallyline.sources import files
from tallyline.sources.outputs import is_intact, read_provenance
from tallyline.sources.scratch import cached
from tallyline.sources.text import read_lines_multi, read_records, write_records

_log = logging.getLogger(__name__)

_LINES_PER_TASK = 100_000
_REJECTS_REPARTITION_THRESHOLD = 0.05


class LineCounts(NamedTuple):
    """The number of lines a job read, found malformed, and wrote."""

    lines_read: int
    lines_malformed: int
    lines_written: int


def default_rejects_path(output: str) -> str:
    """Return the default folder for malformed lines, a sibling of ``output``."""
    return f"{output.rstrip('/')}.rejects"


def run_job(
    spark: SparkSession,
    job: Job,
    inputs: Sequence[str],
    output: str,
    *,
    rejects: str | None = None,
    strict: bool = False,
    sep: str = "\t",
    state: InputState | None = None,
) -> LineCounts:
    """Run ``job`` in a single pass over ``inputs`` and write its records to ``output``.

    Malformed lines are copied to the ``rejects`` folder. With ``strict``, any malformed line fails the job before
    anything is written. The job also fails if ``output`` exists, leaving it untouched. The ``_SUCCESS`` marker
    is written last, after the provenance metadata (the inputs, their ``state`` if given, and the line counts).
    A job without a layout accepts every line, and writes a rejects folder only if ``rejects`` is given.
    """
    files.require_absent(spark, output)
    lines = read_lines_multi(spark, inputs)
    with cached(job.tally(lines)) as tally_df:
        counts = _count_lines(job, tally_df)
        if strict and counts.lines_malformed:
            job.layout.require_valid(tally_df)
        if not strict and (job.layout or rejects):
            malformed = rejected(tally_df) if counts.lines_malformed else lines.limit(0)
            _write_rejects(malformed, rejects or default_rejects_path(output), counts)
        records = job.in_order(
            tally_df.filter(job.is_record),
            _estimate_shuffle_partitions(spark, counts.lines_written),
        )
        write_records(
            records,
            output,
            sep,
            build_run_metadata(job.name, inputs, state) | counts._asdict(),
        )
    _log.info(
        "%s: %d lines read, %d malformed, %d written to %s", job.name, *counts, output
    )
    return counts


def run_chain(
    spark: SparkSession,
    chain: Chain,
    inputs: Sequence[str],
    output: str,
    *,
    handoff: str | None = None,
    rejects: str | None = None,
    strict: bool = False,
    sep: str = "\t",
) -> None:
    """Run a counting job followed by its sort job. See `run_job` for the shared options.

    Without ``handoff``, both jobs run as a single plan. With it, the first job's records are checkpointed to that
    folder, and later calls resume from it if it is complete. A checkpoint that fails `validate_reusable_result`
    raises. An incomplete one is moved aside, as is one without provenance if the inputs exist or ``strict`` is set.
    """
    files.require_absent(spark, output)
    rejects = rejects or default_rejects_path(output)
    if handoff is None:
        run_job(
            spark,
            chain.fused(),
            inputs,
            output,
            rejects=rejects,
            strict=strict,
            sep=sep,
        )
        return
    state = get_input_state(spark, inputs)
    provenance = read_provenance(spark, handoff)
    if is_intact(spark, handoff) and (provenance or not (state or strict)):
        if provenance:
            validate_reusable_result(provenance, inputs, state, strict)
        _log.info("%s: going on from %s", chain.name, handoff)
    else:
        files.set_aside(spark, handoff)
        run_job(
            spark,
            chain.count,
            inputs,
            handoff,
            rejects=rejects,
            strict=strict,
            state=state,
        )
    records = chain.sort.in_order(read_records(spark, handoff, chain.count.schema))
    write_records(
        records, output, sep, read_provenance(spark, handoff) | {"job_name": chain.name}
    )


def _count_lines(job: Job, tally_df: DataFrame) -> LineCounts:
    """Count lines without a shuffle, so that the tasks that read and cache a sort job's lines also count them."""
    observation = Observation()
    observed_df = tally_df.select(
        "lines", "reason", job.is_record.alias("is_record")
    ).observe(
        observation,
        coalesce(F.sum("lines"), lit(0)).alias("lines_read"),
        count("reason").alias("lines_malformed"),
        count_if("is_record").alias("lines_written"),
    )
    observed_df.write.format("noop").mode("append").save()
    return LineCounts(**observation.get)


def _estimate_shuffle_partitions(spark: SparkSession, lines: int) -> int:
    """Estimate shuffle partitions from the line count rather than compressed size, capped at the session setting."""
    return min(
        max(math.ceil(lines / _LINES_PER_TASK), 2),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _write_rejects(malformed: DataFrame, folder: str, counts: LineCounts) -> None:
    """Write malformed lines, repartitioning into fewer files if the reject rate is low and avoiding a shuffle otherwise."""
    spark = malformed.sparkSession
    lines = malformed.select("value")
    if counts.lines_malformed <= _REJECTS_REPARTITION_THRESHOLD * counts.lines_read:
        lines = lines.repartition(
            _estimate_shuffle_partitions(spark, counts.lines_malformed)
        )
    # The output does not exist yet, so any existing rejects come from an interrupted attempt.
    files.set_aside(spark, folder)
    write_records(lines, folder)
