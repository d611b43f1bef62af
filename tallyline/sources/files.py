"""File system helpers for directories and marker files on any Hadoop-compatible file system."""

import json
import logging
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker that Spark creates once a write completes."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names of the entries of a folder; none if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each entry in ``folder``, keyed by name."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if ``target`` already exists."""
    require_absent(spark, target)
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def set_aside(spark: SparkSession, folder: str) -> None:
    """Move an abandoned Spark output to a hidden sibling directory so its path can be reused.

    Raises ``FileExistsError`` if the directory contains anything other than Spark output files.
    """
    if not exists(spark, folder):
        return
    if not all(
        name.startswith(("part-", "_", ".")) for name in list_names(spark, folder)
    ):
        raise FileExistsError(
            f"{folder} already exists and is not the output of a stopped job"
        )
    parent, name = posixpath.split(folder.rstrip("/"))
    backup_path = posixpath.join(parent, f"_{name}.abandoned-{uuid.uuid4().hex[:8]}")
    move(spark, folder, backup_path)
    _log.warning("%s was left by a stopped job and is kept as %s", folder, backup_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents. Does nothing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.delete(hadoop_path, True):
        raise OSError(f"could not delete {folder}")


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically, so readers never see a partial write."""
    parent, name = posixpath.split(path)
    temp_path = posixpath.join(parent, f"_{name}.{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `publish_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
