"""Readers and writers for plain text lines and delimited records."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    nullif,
    size,
    split,
    try_element_at,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyline.operators.ranking import number_rows_by_block
from tallyline.operators.reshape import with_columns_evaluated_once
from tallyline.sources.outputs import NO_SUCCESS_MARKER_OPTIONS, commit_output

NULL_TOKEN = "NULL"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a ``value`` column with one row per line.

    Accepts LF, CRLF and CR line endings, strips a leading byte-order mark and decompresses files.
    Directories are read recursively, skipping names that start with ``_`` or ``.``. Fails on a missing path.
    """
    return spark.read.text(path, recursiveFileLookup=True)


def read_lines_multi(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union the lines from multiple paths without deduplicating. A file matched by two paths is read twice."""
    if isinstance(paths, str) or not paths:
        raise ValueError("expected a list of one or more input paths")
    return reduce(DataFrame.union, (read_lines(spark, path) for path in paths))


def write_records(
    df: DataFrame, path: str, sep: str = "\t", origin: Mapping[str, Any] | None = None
) -> None:
    """Write one ``sep``-delimited line per row, with nulls as ``NULL`` and no header or quoting.

    Reading the files in name order preserves the sort order of ``df``, regardless of file count. Fails if
    ``path`` exists. ``origin`` is recorded as provenance before the output is marked complete.
    """
    fields = [coalesce(df[name].cast("string"), lit(NULL_TOKEN)) for name in df.columns]
    df.select(concat_ws(sep, *fields)).write.options(**NO_SUCCESS_MARKER_OPTIONS).mode(
        "errorifexists"
    ).text(path)
    commit_output(df.sparkSession, path, origin)


def write_key_values(df: DataFrame, path: str, key_col: str, value_col: str) -> None:
    """Write ``key<TAB>value`` lines without quoting or escaping the keys."""
    write_records(df.select(key_col, value_col), path)


def read_records(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = "\t",
    position: str | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Parse the output of `write_records` using the DDL string ``schema``.

    A leading string field is treated as a key and read verbatim, even if it contains ``sep`` or equals ``NULL``.
    ``position`` names an optional column of 1-based line numbers, counted across files in name order.
    ``flag`` names an optional boolean column that marks malformed records instead of failing the read.
    """
    lines_df = read_lines(spark, path)
    if position:
        with_metadata_df = lines_df.select(
            "value", "_metadata.file_name", "_metadata.file_block_start"
        )
        lines_df = number_rows_by_block(
            with_metadata_df, ["file_name", "file_block_start"], position
        )
    split_df = with_columns_evaluated_once(
        lines_df, parts=split("value", re.escape(sep))
    )
    fields = StructType.fromDDL(schema).fields
    pos_cols = [position] if position else []
    raw_cols = _extract_fields(col("parts"), fields, sep)
    if not flag:
        return split_df.select(
            *pos_cols,
            *(raw.cast(f.dataType).alias(f.name) for raw, f in zip(raw_cols, fields))
        )
    values = [
        raw.try_cast(field.dataType).alias(field.name)
        for raw, field in zip(raw_cols, fields)
    ]
    cast_failures = (
        raw.isNotNull() & value.isNull() for raw, value in zip(raw_cols, values)
    )
    return split_df.select(
        *pos_cols,
        *values,
        greatest(size("parts") < len(fields), *cast_failures).alias(flag)
    )


def _extract_fields(
    parts: Column, fields: Sequence[StructField], sep: str
) -> list[Column]:
    key_field, *rest = fields
    key = array_join(F.slice(parts, 1, greatest(size(parts) - len(rest), lit(0))), sep)
    if not isinstance(key_field.dataType, StringType):
        key = nullif(key, lit(NULL_TOKEN))
    return [
        key,
        *(
            nullif(try_element_at(parts, lit(i)), lit(NULL_TOKEN))
            for i in range(-len(rest), 0)
        ),
    ]
