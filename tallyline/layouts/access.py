"""Access log layout: ``user,date`` with optional extra fields, no header and no quoting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, split, substring_index, when

from tallyline.functions.dates import parse_iso_date
from tallyline.layouts.base import Layout, first_failure_reason
from tallyline.operators.reshape import with_columns_evaluated_once


def _add_fields(lines: DataFrame, line: Column) -> DataFrame:
    # Trailing empty fields do not count, so "u," has one field while "u,,x" has three.
    has_second_field = when(line.endswith(","), line.rlike(",[^,]")).otherwise(
        line.contains(",")
    )
    return lines.withColumns(
        {
            "user_name": substring_index(line, ",", 1),
            "access_date": substring_index(substring_index(line, ",", 2), ",", -1),
            "reason": first_failure_reason(line, too_few_fields=~has_second_field),
        }
    )


# Extracts user_name and access_date verbatim; the date is treated as an opaque key.
ACCESS_LOG = Layout("access log", _add_fields)


def add_visit_columns(lines: DataFrame, col: str = "raw_line") -> DataFrame:
    """Add ``user_name`` and ``visit_date`` to every line. The date is null unless the line is a visit."""
    user = get("_fields", 0)
    date_text = get("_fields", 1)
    split_df = with_columns_evaluated_once(lines, _fields=split(col, ",", 3))
    return with_columns_evaluated_once(
        split_df, user_name=user, visit_date=when(user != "", parse_iso_date(date_text))
    ).drop("_fields")


def visits(lines: DataFrame, col: str = "raw_line") -> DataFrame:
    """Return the *visits*: lines with a non-empty user and a valid date in exact ``yyyy-mm-dd`` format."""
    return (
        add_visit_columns(lines, col).filter(F.col("visit_date").isNotNull()).drop(col)
    )
