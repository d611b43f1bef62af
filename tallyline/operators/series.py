"""Window functions for daily time series. With one row per key and date, the date range bounds partition size."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import date_sub, datediff, lag, lead, row_number

from tallyline.operators.reshape import as_column_names


def date_ordered_window(key: str | Sequence[str], date_col: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ascending date."""
    return Window.partitionBy(as_column_names(key)).orderBy(date_col)


def consecutive_run_id(key: str | Sequence[str], date_col: str) -> Column:
    """Return an id for each run of consecutive dates, unique within a key (gaps and islands)."""
    return date_sub(date_col, row_number().over(date_ordered_window(key, date_col)))


def days_since_previous(key: str | Sequence[str], date_col: str) -> Column:
    """Return the number of days since the key's previous row, or null for its first row."""
    return datediff(date_col, lag(date_col).over(date_ordered_window(key, date_col)))


def days_until_next(key: str | Sequence[str], date_col: str) -> Column:
    """Return the number of days until the key's next row, or null for its last row."""
    return datediff(lead(date_col).over(date_ordered_window(key, date_col)), date_col)
