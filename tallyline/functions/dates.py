"""Strict date parsing.

Only valid dates from 1900 to 2099 are parsed; anything else returns null. That range has 73,049 days, which
bounds every per-user and per-station window in the library once rows are aggregated to one per day.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    datediff,
    substring_index,
    to_date,
    translate,
    when,
)

from tallyline.functions.strings import trim_control_and_space

YEAR_PATTERN = "(?:19|20)[0-9]{2}"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-mm-dd`` format."""
    return when(
        text.rlike(rf"^{YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]\z"), text.try_cast("date")
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a date in strict ``yyyymmdd`` format."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(rf"^{YEAR_PATTERN}[0-9]{{4}}\z"), iso_text.try_cast("date"))


def parse_loose_date(text: Column) -> Column:
    """Parse ``yyyy-m-d``, ``yyyy/m/d`` or ``yyyymmdd``, ignoring surrounding spaces and control characters."""
    trimmed = trim_control_and_space(text)
    has_separators = trimmed.rlike(rf"^{YEAR_PATTERN}([-/])[0-9][0-9]?\1[0-9][0-9]?\z")
    parsed_date = translate(trimmed, "/", "-").try_cast("date")
    return when(has_separators, parsed_date).otherwise(parse_compact_date(trimmed))


def month_label(date_col: Column) -> Column:
    """Format a date or timestamp as ``yyyy-mm``, regardless of the session time zone."""
    return substring_index(date_col.cast("date").cast("string"), "-", 2)


def arrival_delay_days(date_col: str) -> Column:
    """Return the days from the event date in ``date_col`` to ``arrived_at``; negative for early arrivals."""
    return datediff(to_date("arrived_at"), date_col)
