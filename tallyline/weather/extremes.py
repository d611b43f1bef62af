"""Temperature extremes by station, country and year, with data quality audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    explode,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    min_by,
    month,
    rint,
    struct,
    unix_date,
    year,
)

from tallyline.layouts.station import (
    MISSING_READING,
    parse_truncated_reading,
    tenths_to_degrees,
)
from tallyline.operators.aggregate import histogram, histogram_percentile, sum_if
from tallyline.operators.ranking import top_n_per_group
from tallyline.operators.reshape import replace_sentinel_with_null, unpivot_measures
from tallyline.sources.tables import ARRIVAL_ORDER
from tallyline.weather.measures import (
    unpivot_signed_extremes,
    min_temp_tenths,
    midpoint,
    obs_year,
    signed_tenths_to_degrees,
    max_temp_tenths,
)

# Sentinel values that faulty runs wrote to other archives' yearly extremes.
INVALID_SENTINELS = (MISSING_READING, 99999, -99999)

# Thresholds in degrees Fahrenheit.
FROST, HOT, DEGREE_DAY_BASE = 32, 90, 65


def consolidate_extremes(readings_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Compute yearly extremes across truncated station readings and archived extremes, ignoring sentinels."""
    combined_df = readings_df.select("year", "tmax", "tmin").union(
        archived_df.select("year", "max_temp", "min_temp")
    )
    unpivoted_df = replace_sentinel_with_null(
        unpivot_measures(combined_df, "year", ["tmax", "tmin"]),
        "reading",
        INVALID_SENTINELS,
    )
    return unpivoted_df.groupBy("year").agg(
        F.max("reading").alias("max_temp"),
        F.min("reading").alias("min_temp"),
        count("reading").alias("reading_count"),
    )


def audit_archives(archived_df: DataFrame) -> DataFrame:
    """Count each archive's total years and the years that fail each data quality check.

    A year is ``marked`` if any record contains a sentinel, ``inverted`` if any record's minimum exceeds its
    maximum, and ``conflicting`` if its records disagree. Sentinels are excluded from the last two checks.
    """
    max_temp = col("max_temp")
    min_temp = col("min_temp")
    records_df = archived_df.withColumn(
        "has_marker",
        max_temp.isin(*INVALID_SENTINELS) | min_temp.isin(*INVALID_SENTINELS),
    )
    for col_name in ("max_temp", "min_temp"):
        records_df = replace_sentinel_with_null(records_df, col_name, INVALID_SENTINELS)
    yearly_flags_df = records_df.groupBy("folder", "year").agg(
        bool_or("has_marker").alias("marked"),
        bool_or(min_temp > max_temp).alias("inverted"),
        (
            (F.min(max_temp) < F.max(max_temp)) | (F.min(min_temp) < F.max(min_temp))
        ).alias("conflicting"),
    )
    failure_counts = (
        count_if(flag).alias(f"{flag}_years")
        for flag in ("marked", "inverted", "conflicting")
    )
    return yearly_flags_df.groupBy("folder").agg(
        count("*").alias("year_count"), *failure_counts
    )


def audit_truncation(reports_df: DataFrame) -> DataFrame:
    """Compare yearly extremes of full-precision and truncated readings, and measure the truncation error."""
    reading_pairs = array(
        struct(
            tenths_to_degrees("high_tenths").alias("exact"),
            parse_truncated_reading(col("high_text")).alias("cut"),
        ),
        struct(
            tenths_to_degrees("low_tenths").alias("exact"),
            parse_truncated_reading(col("low_text")).alias("cut"),
        ),
    )
    error_tenths = rint(F.abs(col("exact") - col("cut")) * 10)
    unpivoted_df = reports_df.select(obs_year(), inline(reading_pairs)).filter(
        col("exact").isNotNull()
    )
    return unpivoted_df.groupBy("obs_year").agg(
        F.max("exact").alias("exact_max"),
        F.min("exact").alias("exact_min"),
        F.max("cut").alias("cut_max"),
        F.min("cut").alias("cut_min"),
        count("*").alias("reading_count"),
        count_if(error_tenths > 0).alias("changed_count"),
        tenths_to_degrees(F.max(error_tenths)).alias("largest_error"),
    )


def yearly_percentiles(
    reports_df: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute percentiles of each year's combined highs and lows, as an outlier-resistant measure of extremes.

    Readings are in tenths of a degree, so a year's histogram is exact yet as small as a quantile sketch.
    """
    unpivoted_df = unpivot_measures(
        reports_df.withColumn("obs_year", obs_year()),
        "obs_year",
        ["high_tenths", "low_tenths"],
    )
    histogram_df = histogram(unpivoted_df.dropna(), "obs_year", "reading")
    return (
        histogram_df.withColumn("pct", explode(lit(list(percentiles))))
        .groupBy("obs_year", "pct")
        .agg(
            F.max("total").alias("reading_count"),
            tenths_to_degrees(histogram_percentile("reading", col("pct"))).alias(
                "temperature"
            ),
        )
    )


def restate_extremes(reports_df: DataFrame) -> DataFrame:
    """Compare extremes from the original and latest reports for each station-year with corrections."""
    versioned_report = struct(
        *ARRIVAL_ORDER, struct("high_tenths", "low_tenths").alias("values")
    )
    versions_df = reports_df.groupBy("station", "obs_date").agg(
        F.min(versioned_report)["values"].alias("first"),
        F.max(versioned_report)["values"].alias("current"),
    )
    agg_exprs = []
    for version in ("first", "current"):
        value_cols = (f"{version}.high_tenths", f"{version}.low_tenths")
        agg_exprs.append(
            tenths_to_degrees(F.max(greatest(*value_cols))).alias(f"{version}_max")
        )
        agg_exprs.append(
            tenths_to_degrees(F.min(least(*value_cols))).alias(f"{version}_min")
        )
    corrected_days = count_if(col("first") != col("current")).alias("corrected_days")
    return (
        versions_df.groupBy("station", obs_year())
        .agg(corrected_days, *agg_exprs)
        .filter(col("corrected_days") > 0)
    )


def summarize_station_years(daily_df: DataFrame) -> DataFrame:
    """Summarize each station-year: extremes with their earliest dates, frost days, hot days and degree days."""
    degrees_above_base = midpoint() - DEGREE_DAY_BASE
    return daily_df.groupBy("station", obs_year()).agg(
        count("*").cast("int").alias("day_count"),
        tenths_to_degrees(F.max(max_temp_tenths())).alias("max_temp"),
        _first_date_of_min(-max_temp_tenths()).alias("max_date"),
        tenths_to_degrees(F.min(min_temp_tenths())).alias("min_temp"),
        _first_date_of_min(min_temp_tenths()).alias("min_date"),
        count_if(tenths_to_degrees("low_tenths") < FROST)
        .cast("int")
        .alias("frost_days"),
        count_if(tenths_to_degrees("high_tenths") >= HOT).cast("int").alias("hot_days"),
        sum_if(degrees_above_base < 0, -degrees_above_base).alias(
            "heating_degree_days"
        ),
        sum_if(degrees_above_base > 0, degrees_above_base).alias("cooling_degree_days"),
    )


def _first_date_of_min(value: Column) -> Column:
    # Pack value and date into one bigint so Spark can hash-aggregate. All dates are within a million days of 1970.
    return min_by("obs_date", value.cast("bigint") * 1_000_000 + unix_date("obs_date"))


def record_holders(
    daily_df: DataFrame, stations_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each year's ``top_n`` hottest and coldest stations, with the observation date and station metadata."""
    extreme_structs = array(
        *(
            struct(
                lit(kind).alias("kind"),
                col(f"{prefix}_temp").alias("temperature"),
                col(f"{prefix}_date").alias("obs_date"),
                (col(f"{prefix}_temp") * sign).alias("strength"),
            )
            for kind, prefix, sign in (("hottest", "max", 1), ("coldest", "min", -1))
        )
    )
    candidates_df = (
        summarize_station_years(daily_df)
        .select("station", "obs_year", inline(extreme_structs))
        .dropna()
    )
    top_df = top_n_per_group(
        candidates_df,
        ["obs_year", "kind"],
        ["strength:desc", "obs_date", "station"],
        top_n,
    )
    return top_df.join(stations_df, "station", "left").select(
        "obs_year",
        "kind",
        "pos",
        "station",
        "station_name",
        "country",
        "temperature",
        "obs_date",
    )


def country_rollup(daily_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Pre-aggregate to station-years, then compute extremes and coverage by country and year, with subtotals."""
    yearly_df = summarize_station_years(daily_df).join(
        stations_df.select("station", "country"), "station", "left"
    )
    grain = lit(["country_year", "country", "year", "total"])[grouping_id()]
    cube_df = yearly_df.cube("country", "obs_year").agg(
        grain.alias("grain"),
        count_distinct("station").alias("station_count"),
        F.sum("day_count").alias("day_count"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
    )
    return cube_df.select(
        "grain",
        "country",
        "obs_year",
        "station_count",
        "day_count",
        "max_temp",
        "min_temp",
    )


def record_breaking_days(daily_df: DataFrame) -> DataFrame:
    """Return the days on which a station broke its own record high or low for that calendar day."""
    calendar_day_window = Window.partitionBy(
        "station", "kind", month("obs_date"), dayofmonth("obs_date")
    )
    prior_years_window = calendar_day_window.orderBy("obs_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_record = F.max(
        struct("strength", (-year("obs_date")).alias("negated_year"))
    ).over(prior_years_window)
    return (
        unpivot_signed_extremes(daily_df.repartition("station"))
        .withColumn("record", previous_record)
        .filter(col("strength") > col("record.strength"))
        .select(
            "station",
            "obs_date",
            "kind",
            signed_tenths_to_degrees(col("strength")).alias("temperature"),
            signed_tenths_to_degrees(col("record.strength")).alias("previous_record"),
            (-col("record.negated_year")).alias("previous_year"),
        )
    )
