"""Parsing of report measures, and column expressions over daily highs and lows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_replace,
    when,
    year,
)

from tallyline.functions.numbers import parse_number
from tallyline.layouts.station import split_fields, with_degrees
from tallyline.operators.reshape import (
    with_columns_evaluated_once,
    replace_sentinel_with_null,
)

# Field index and missing-value sentinel for each measure other than the high and low.
MEASURES = {
    "mean_temp": (3, 9999.9),
    "dew_point": (5, 9999.9),
    "sea_pressure": (7, 9999.9),
    "wind_speed": (13, 999.9),
    "precipitation": (19, 99.99),
    "snow_depth": (20, 999.9),
}


def with_measures(reports_df: DataFrame) -> DataFrame:
    """Add the ``fields`` array and the `MEASURES` columns. Missing, unparseable and sentinel values become null."""
    raw_cols = {name: get("fields", index) for name, (index, _) in MEASURES.items()}
    raw_cols["precipitation"] = regexp_replace(
        raw_cols["precipitation"], r"[A-Z]\z", ""
    )
    parsed_df = with_columns_evaluated_once(
        reports_df, fields=split_fields(col("raw_line"))
    )
    parsed_df = parsed_df.withColumns(
        {name: parse_number(raw_col) for name, raw_col in raw_cols.items()}
    )
    for name, (_, sentinel) in MEASURES.items():
        parsed_df = replace_sentinel_with_null(parsed_df, name, sentinel)
    return parsed_df


def clean_measures(reports_df: DataFrame) -> DataFrame:
    """Parse each report into numeric columns. A missing value does not drop the row or affect its other values."""
    return with_degrees(with_measures(reports_df)).select(
        "station", "obs_date", "high", "low", *MEASURES
    )


def obs_year() -> Column:
    """Return the calendar year of ``obs_date``."""
    return year("obs_date").alias("obs_year")


def max_temp_tenths() -> Column:
    """Return the larger of the daily high and low. They are sometimes swapped, so extremes consider both."""
    return greatest("high_tenths", "low_tenths")


def min_temp_tenths() -> Column:
    """Return the smaller of the daily high and low."""
    return least("high_tenths", "low_tenths")


def midpoint() -> Column:
    """Return the mean of the daily high and low in degrees, or null if either is missing."""
    return (col("high_tenths") + col("low_tenths")) / 20.0


def unpivot_signed_extremes(df: DataFrame) -> DataFrame:
    """Unpivot non-null highs and lows into ``kind`` and ``strength``, where a larger strength is more extreme.

    Lows are negated, so one running maximum tracks both record highs and record lows.
    """
    values_by_kind = create_map(
        lit("high"), "high_tenths", lit("low"), -col("low_tenths")
    )
    return df.select("*", explode(values_by_kind).alias("kind", "strength")).filter(
        col("strength").isNotNull()
    )


def signed_tenths_to_degrees(signed_tenths: Column) -> Column:
    """Convert a ``strength`` value from `unpivot_signed_extremes` back to degrees."""
    return when(col("kind") == "low", -signed_tenths).otherwise(signed_tenths) / 10.0
