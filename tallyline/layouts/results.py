"""Layouts of the files written by the counting jobs and read by the sort jobs. Extra fields are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, split

from tallyline.functions.numbers import parse_integer, parse_number
from tallyline.functions.strings import trim_control_and_space
from tallyline.layouts.base import Layout, first_failure_reason
from tallyline.operators.reshape import with_columns_evaluated_once
from tallyline.sources.text import NULL_TOKEN


def _add_count_fields(lines: DataFrame, line: Column) -> DataFrame:
    split_df = with_columns_evaluated_once(lines, _fields=split(line, "\t", 3))
    typed_df = with_columns_evaluated_once(
        split_df,
        access_date=get("_fields", 0),
        access_count=parse_integer(get("_fields", 1)),
    )
    is_count_null = col("access_count").isNull()
    reason = first_failure_reason(
        line,
        too_few_fields=is_count_null & ~line.rlike(r"\t[^\t]"),
        bad_number=is_count_null,
    )
    return typed_df.withColumn("reason", reason).drop("_fields")


def _add_extremes_fields(lines: DataFrame, line: Column) -> DataFrame:
    year, max_text, min_text = (get("_fields", index) for index in range(3))
    split_df = with_columns_evaluated_once(
        lines, _fields=split(trim_control_and_space(line), r"\s", 4)
    )
    typed_df = with_columns_evaluated_once(
        split_df,
        year=year,
        max_temp=parse_number(max_text),
        min_temp=parse_number(min_text),
    )
    is_max_invalid = col("max_temp").isNull() & (max_text != NULL_TOKEN)
    is_min_invalid = col("min_temp").isNull() & (min_text != NULL_TOKEN)
    reason = first_failure_reason(
        line,
        too_few_fields=min_text.isNull(),
        bad_number=is_max_invalid | is_min_invalid,
    )
    return typed_df.withColumn("reason", reason).drop("_fields")


# Parses "date<TAB>count" into access_date (verbatim) and access_count.
DAILY_COUNTS = Layout("daily counts", _add_count_fields)

# Parses "year max min", delimited by single whitespace characters, into year, max_temp and min_temp.
EXTREMES = Layout("yearly extremes", _add_extremes_fields)
