"""Daily station summary layout: 22 whitespace-delimited fields, with temperatures in Fahrenheit.

Lines are parsed in one of two ways. The yearly extremes job uses *truncated readings*, the first three
characters of the high and the low, so ``45.7*`` becomes 45. The analyses use full-precision *reports*.
Both need only a few fields, and a regex that skips to them is cheaper than splitting the line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

from tallyline.functions.dates import YEAR_PATTERN
from tallyline.functions.numbers import normalize_negative_zero
from tallyline.functions.strings import split_on_whitespace, trim_control_and_space
from tallyline.layouts.base import Layout, first_failure_reason
from tallyline.operators.aggregate import latest_per_key
from tallyline.operators.reshape import with_columns_evaluated_once
from tallyline.sources.tables import ARRIVAL_ORDER

# Zero-based field positions, widths of the year and of a truncated reading, and the missing-value sentinel.
DATE_FIELD, HIGH_FIELD, LOW_FIELD = 2, 17, 18
YEAR_WIDTH, CUT_WIDTH = 4, 3
MISSING_READING = 999


def _skip_fields_pattern(num_fields: int) -> str:
    """Build a regex that skips ``num_fields`` fields. Plain ASCII is tried first, as Java matches it much faster."""
    return "(?:" + "[!-~]+ +" * num_fields + "(?=[!-~])|" + r"\S+\s+" * num_fields + ")"


_PADDING_PATTERN = r"[\x00-\x20]*+"
_TRUNCATED_READING_PATTERN = rf"[-+.0-9eE]{{{CUT_WIDTH}}}"
_TEMPERATURE_PATTERN = r"(-?[0-9]{1,4}\.[0-9])\*?"

_YEAR_FIELD_PATTERN = (
    rf"^{_PADDING_PATTERN}{_skip_fields_pattern(DATE_FIELD)}(\S{{{YEAR_WIDTH}}})"
)
_HIGH_LOW_PATTERN = rf"^{_PADDING_PATTERN}{_skip_fields_pattern(HIGH_FIELD)}({_TRUNCATED_READING_PATTERN}\S*\s+{_TRUNCATED_READING_PATTERN})"

# Captures station, year, month, day, high and low. Any other line matches too, with an empty high and low.
_REPORT_PATTERN = (
    rf"(?s)^{_PADDING_PATTERN}(?=(\S+)\s+\S+\s+({YEAR_PATTERN})(\d\d)(\d\d)\s)"
    rf"{_skip_fields_pattern(HIGH_FIELD)}{_TEMPERATURE_PATTERN}\s+{_TEMPERATURE_PATTERN}(?:\s.*|{_PADDING_PATTERN})\z|^.*"
)


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields."""
    return split_on_whitespace(trim_control_and_space(line), "\t\v\f")


def parse_truncated_reading(text: Column) -> Column:
    """Parse the first three characters of a temperature as a number: ``-100.3`` becomes -10."""
    return normalize_negative_zero(text.substr(1, CUT_WIDTH).try_cast("double"))


def tenths_to_degrees(tenths: Column | str) -> Column:
    """Convert tenths of a degree to degrees."""
    return (F.col(tenths) if isinstance(tenths, str) else tenths) / 10.0


def _add_fields(lines: DataFrame, line: Column) -> DataFrame:
    high_low = F.col("_both")
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            lines, _both=regexp_extract(line, _HIGH_LOW_PATTERN, 1)
        ),
        year=regexp_extract(line, _YEAR_FIELD_PATTERN, 1),
        tmax=when(high_low != "", parse_truncated_reading(high_low)),
        tmin=when(
            high_low != "",
            parse_truncated_reading(high_low.substr(-CUT_WIDTH, CUT_WIDTH)),
        ),
    )
    is_malformed = (
        F.col("tmax").isNull() | F.col("tmin").isNull() | (F.col("year") == "")
    )
    return typed_df.withColumn(
        "reason", when(is_malformed, _malformed_reason(line))
    ).drop("_both")


def _malformed_reason(line: Column) -> Column:
    date_len, high_len, low_len = (
        length(get(split_fields(line), index))
        for index in (DATE_FIELD, HIGH_FIELD, LOW_FIELD)
    )
    has_short_field = (date_len < YEAR_WIDTH) | (least(high_len, low_len) < CUT_WIDTH)
    return first_failure_reason(
        line, too_few_fields=low_len.isNull(), short_field=has_short_field
    ).otherwise("bad_number")


# Extracts year (not validated) and the truncated readings tmax and tmin, preserving the missing-value sentinel.
STATION_READINGS = Layout("station readings", _add_fields)


def _parse_tenths(text: Column) -> Column:
    return when(
        ~text.startswith(str(MISSING_READING)), replace(text, lit(".")).try_cast("int")
    )


def add_report_columns(lines: DataFrame, col: str = "raw_line") -> DataFrame:
    """Add the columns of `reports` to every line. ``obs_date`` is null unless the line is a report."""
    station, date, high, low = (get("_parts", index) for index in range(4))
    split_df = with_columns_evaluated_once(
        lines,
        _parts=split(regexp_replace(col, _REPORT_PATTERN, "$1 $2-$3-$4 $5 $6"), " "),
    )
    temperature_cols = {
        "high_tenths": _parse_tenths(high),
        "low_tenths": _parse_tenths(low),
        "high_text": high,
        "low_text": low,
    }
    with_date_df = with_columns_evaluated_once(
        split_df, obs_date=when(low != "", date.try_cast("date"))
    )
    return with_date_df.withColumns({"station": station, **temperature_cols}).drop(
        "_parts"
    )


def reports(lines: DataFrame, col: str = "raw_line") -> DataFrame:
    """Return the *reports*: lines with a valid date and a well-formed high and low.

    Adds ``station``, ``obs_date``, ``high_tenths`` and ``low_tenths``. Temperatures are integer tenths of a
    degree, so sums and comparisons are exact, and are null where marked as missing. ``high_text`` and
    ``low_text`` hold the original strings without the trailing flag.
    """
    return add_report_columns(lines, col).filter(F.col("obs_date").isNotNull())


def get_latest_station_reports(reports_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the *station days*: the latest report by arrival for each station and date, which supersedes earlier ones.

    Only the two temperatures and ``extra_cols`` are carried through the shuffle.
    """
    projected_df = reports_df.select(
        "station", "obs_date", "high_tenths", "low_tenths", *extra_cols, *ARRIVAL_ORDER
    )
    return latest_per_key(projected_df, ["station", "obs_date"], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )


def with_degrees(df: DataFrame) -> DataFrame:
    """Replace ``high_tenths`` and ``low_tenths`` with ``high`` and ``low`` in degrees."""
    converted_df = df.withColumns(
        {
            "high": tenths_to_degrees("high_tenths"),
            "low": tenths_to_degrees("low_tenths"),
        }
    )
    return converted_df.drop("high_tenths", "low_tenths")
