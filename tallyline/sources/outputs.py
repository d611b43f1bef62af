"""Commit output directories and verify their integrity."""

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

from tallyline.sources import files

# Disable Spark's own success marker so that `commit_output` can write it last.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_PROVENANCE_FILE = "_origin.json"
_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)(.*)")
_RENAMING_THREADS = 32


def commit_output(
    spark: SparkSession, folder: str, provenance: Mapping[str, Any] | None = None
) -> None:
    """Zero-pad part file numbers to equal width, record any ``provenance``, then write the success marker.

    Spark pads to only five digits, so ``part-100000`` would otherwise sort before ``part-10001``.
    """
    sizes = _part_sizes(spark, folder)
    matches = [_PART_FILE_PATTERN.fullmatch(name) for name in sizes]
    width = max((len(match[1]) for match in matches), default=0)

    def pad_part_number(match: re.Match) -> None:
        files.move(
            spark,
            f"{folder}/{match[0]}",
            f"{folder}/part-{match[1].zfill(width)}{match[2]}",
        )

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(
            pool.map(
                pad_part_number, [match for match in matches if len(match[1]) < width]
            )
        )
    if provenance is not None:
        files.publish_json(
            spark,
            f"{folder}/{_PROVENANCE_FILE}",
            {**provenance, "bytes_written": sum(sizes.values())},
        )
    files.touch(spark, f"{folder}/_SUCCESS")


def read_provenance(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the provenance recorded when the output was committed, or an empty dict if there is none."""
    path = f"{folder}/{_PROVENANCE_FILE}"
    return files.read_json(spark, path) if files.exists(spark, path) else {}


def is_intact(spark: SparkSession, folder: str) -> bool:
    """Return whether the write to ``folder`` completed and its part files match the recorded total size, if any."""
    if not files.has_success_marker(spark, folder):
        return False
    expected_bytes = read_provenance(spark, folder).get("bytes_written")
    return expected_bytes is None or expected_bytes == sum(
        _part_sizes(spark, folder).values()
    )


def _part_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    return {
        name: size
        for name, size in files.list_sizes(spark, folder).items()
        if _PART_FILE_PATTERN.fullmatch(name)
    }
