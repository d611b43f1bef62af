"""Check whether the result of a previous run can be reused."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallyline.layouts import MalformedLineError
from tallyline.sources import files

InputState = dict[str, int | None]


def get_input_state(spark: SparkSession, inputs: Sequence[str]) -> InputState | None:
    """Return the count, total size and metadata hash of the input files, or None if none of the inputs exist.

    Uses only the paths, sizes and modification times in the file listing. No file is opened.
    """
    existing_paths = [
        path for path in sorted(set(inputs)) if files.glob_exists(spark, path)
    ]
    if not existing_paths:
        return None
    listing_df = spark.read.load(
        existing_paths, format="binaryFile", recursiveFileLookup=True
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime")).alias("digest")
    return (
        listing_df.agg(
            count("*").alias("files"), F.sum("length").alias("bytes"), digest
        )
        .first()
        .asDict()
    )


def build_run_metadata(
    job_name: str, inputs: Sequence[str], state: InputState | None
) -> dict[str, Any]:
    """Build the provenance metadata stored with a result."""
    return {"job_name": job_name, "inputs": sorted(inputs), "input_state": state}


def validate_reusable_result(
    provenance: Mapping[str, Any],
    inputs: Sequence[str],
    state: InputState | None,
    strict: bool,
) -> None:
    """Raise if a result used different inputs, its inputs have changed, or it had malformed lines and ``strict`` is set.

    Inputs do not count as changed if all of them have since been deleted.
    """
    run_description = f"the earlier run of {provenance['job_name']}"
    if provenance["inputs"] != sorted(inputs):
        raise FileExistsError(
            f"{run_description} was over other inputs: {', '.join(provenance['inputs'])}"
        )
    if state is not None and provenance.get("input_state") != state:
        raise FileExistsError(
            f"the inputs may have changed since {run_description}; name a new folder for its result"
        )
    if strict and provenance["lines_malformed"]:
        raise MalformedLineError(
            f"{run_description} set {provenance['lines_malformed']} malformed lines aside"
        )
