"""Run several jobs as a resumable suite.

Each job has its own subfolder of the run folder, containing ``output``, ``rejects`` and, once both are complete,
``finished.json`` with its line counts. Only that file determines whether a job is complete.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.resuming import get_input_state, validate_reusable_result
from tallyline.jobs.runner import run_job
from tallyline.plans import JOBS, Job
from tallyline.sources import files
from tallyline.sources.outputs import read_provenance

_log = logging.getLogger(__name__)

_JOB_SUMMARY_SCHEMA = (
    "job_name string, lines_read bigint, lines_malformed bigint, lines_written bigint"
)


def run_suite(
    spark: SparkSession,
    inputs: Mapping[str, Sequence[str]],
    run_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run each job named in ``inputs`` on its paths and return one row of line counts per job.

    Previously completed jobs are skipped, provided that they pass `validate_reusable_result`.
    Incomplete jobs are rerun after their partial output is moved aside.
    """
    if not inputs or not inputs.keys() <= JOBS.keys():
        raise ValueError(f"name the inputs of one or more of {', '.join(JOBS)}")
    marker_paths = [
        _run_to_completion(spark, job, inputs[name], f"{run_dir}/{name}", strict)
        for name, job in JOBS.items()
        if name in inputs
    ]
    return spark.read.json(marker_paths, schema=_JOB_SUMMARY_SCHEMA, multiLine=True)


def _run_to_completion(
    spark: SparkSession, job: Job, inputs: Sequence[str], job_dir: str, strict: bool
) -> str:
    """Run a job unless it is already complete, and return the path of its completion marker."""
    output = f"{job_dir}/output"
    rejects = f"{job_dir}/rejects"
    marker_path = f"{job_dir}/finished.json"
    state = get_input_state(spark, inputs)
    if files.exists(spark, marker_path):
        validate_reusable_result(
            files.read_json(spark, marker_path), inputs, state, strict
        )
        _log.info("%s finished earlier and is left as it is", job.name)
    else:
        files.set_aside(spark, output)
        files.set_aside(spark, rejects)
        run_job(spark, job, inputs, output, rejects=rejects, strict=strict, state=state)
        files.publish_json(spark, marker_path, read_provenance(spark, output))
    return marker_path
