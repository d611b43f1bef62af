"""Nearest-neighbour validation, imputation and spatial clustering of stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    first,
    inline,
    last,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from tallyline.functions.geo import to_cartesian, has_valid_coordinates
from tallyline.functions.numbers import median_of_sorted
from tallyline.layouts.station import tenths_to_degrees
from tallyline.operators.reshape import with_columns_evaluated_once
from tallyline.operators.skew import salted_join
from tallyline.operators.spatial import nearest_neighbours, cluster_by_distance
from tallyline.sources.scratch import checkpoint, materialize
from tallyline.weather.measures import min_temp_tenths, max_temp_tenths


def _station_positions(stations_df: DataFrame) -> DataFrame:
    latitude = col("latitude")
    longitude = col("longitude")
    valid_df = stations_df.filter(has_valid_coordinates(latitude, longitude))
    return valid_df.select(
        col("station").alias("id"), to_cartesian(latitude, longitude).alias("position")
    )


def find_neighbours(
    daily_df: DataFrame,
    stations_df: DataFrame,
    max_neighbours: int = 5,
    max_km: float = 150,
) -> DataFrame:
    """Return the nearest (``station``, ``neighbour``) pairs among stations with valid coordinates and daily data.

    The result is materialized, so Spark knows its size and broadcasts it only if it is small.
    """
    reporting_df = stations_df.join(daily_df.select("station").distinct(), "station")
    return materialize(
        nearest_neighbours(
            _station_positions(reporting_df), max_neighbours, max_km
        ).toDF("station", "neighbour")
    )


def join_neighbour_values(values_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Return each ``station`` and ``month`` with its date-to-value map in ``own`` and its neighbours' in ``others``.

    Each month of values is packed into one row, joined to its own station and to those that list it as a
    neighbour, then grouped in a single shuffle. Group size is at most the station's neighbour count plus one.
    """
    by_month = values_df.dropna().groupBy(
        col("station").alias("neighbour"), trunc("obs_date", "month").alias("month")
    )
    monthly_df = by_month.agg(
        map_from_entries(collect_list(struct("obs_date", "value"))).alias("series")
    )
    self_pairs_df = neighbours_df.select(
        "station", col("station").alias("neighbour")
    ).distinct()
    is_self_pair = col("station") == col("neighbour")
    return (
        salted_join(neighbours_df.union(self_pairs_df), monthly_df, "neighbour")
        .groupBy("station", "month")
        .agg(
            coalesce(
                first(when(is_self_pair, col("series")), ignorenulls=True), create_map()
            ).alias("own"),
            collect_list(when(~is_self_pair, struct("neighbour", "series"))).alias(
                "others"
            ),
        )
    )


def monthly_differences(values_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Compute the median ``difference`` per station, neighbour and month over their overlapping ``days``, if any.

    The median is robust to a single spike. Both monthly maps are retained as ``own`` and ``series``.
    """
    pairs_df = join_neighbour_values(values_df, neighbours_df).select(
        "station", "month", "own", inline("others")
    )
    daily_diffs = array_compact(
        transform(
            map_entries("own"), lambda entry: entry.value - col("series")[entry.key]
        )
    )
    diffs_df = with_columns_evaluated_once(
        pairs_df, daily=sort_array(daily_diffs)
    ).withColumns({"difference": median_of_sorted(col("daily")), "days": size("daily")})
    return diffs_df.drop("daily")


def _materialize_highs(daily_df: DataFrame) -> DataFrame:
    return materialize(
        daily_df.select("station", "obs_date", col("high_tenths").alias("value"))
    )


def estimate_missing_highs(
    daily_df: DataFrame, stations_df: DataFrame, min_days: int = 5
) -> DataFrame:
    """Impute missing highs on dates when a neighbour has one, from each station's first month to its last.

    Each neighbour's high is offset by the pair's median difference for that month, given at least ``min_days``
    overlapping days. Otherwise the offset is averaged from the nearest qualifying months before and after, so
    gaps can be any length. Unlike linear interpolation, this can recover an extreme that occurred in a gap.
    """
    highs_df = _materialize_highs(daily_df)
    month = trunc("obs_date", "month")
    active_periods_df = highs_df.groupBy("station").agg(
        F.min(month).alias("opened"), F.max(month).alias("closed")
    )
    pairs_df = monthly_differences(
        highs_df, find_neighbours(highs_df, stations_df)
    ).join(active_periods_df, "station")

    valid_offset = when(col("days") >= min_days, col("difference"))
    pair_window = Window.partitionBy("station", "neighbour")
    prev_offset, next_offset = (
        last(valid_offset, True).over(pair_window.orderBy(order("month")))
        for order in (asc, desc)
    )
    gaps_df = pairs_df.filter(
        col("month").between(col("opened"), col("closed"))
    ).select(
        "station",
        coalesce((prev_offset + next_offset) / 2, prev_offset, next_offset).alias(
            "offset"
        ),
        map_filter(
            "series", lambda obs_date, _: ~map_contains_key("own", obs_date)
        ).alias("missing"),
    )
    estimates_df = gaps_df.dropna(subset="offset").select(
        "station", "offset", explode("missing").alias("obs_date", "value")
    )
    return estimates_df.groupBy("station", "obs_date").agg(
        tenths_to_degrees(avg(col("value") + col("offset"))).alias("estimated_high"),
        count("*").cast("int").alias("neighbour_count"),
    )


def check_against_neighbours(
    daily_df: DataFrame, stations_df: DataFrame, max_degrees: int = 15
) -> DataFrame:
    """Return highs that deviate by more than ``max_degrees`` from the same-day median of two or more neighbours."""
    highs_df = _materialize_highs(daily_df)
    monthly_df = join_neighbour_values(highs_df, find_neighbours(highs_df, stations_df))
    exploded_df = monthly_df.select(
        "station", "others", explode("own").alias("obs_date", "value")
    )
    neighbour_highs = array_compact(
        transform("others", lambda neighbour: neighbour.series[col("obs_date")])
    )
    neighbour_count = size("around")
    neighbour_median = median_of_sorted(col("around"))
    return (
        with_columns_evaluated_once(exploded_df, around=sort_array(neighbour_highs))
        .filter(
            (neighbour_count >= 2)
            & (F.abs(col("value") - neighbour_median) > max_degrees * 10)
        )
        .select(
            "station",
            "obs_date",
            tenths_to_degrees("value").alias("high"),
            neighbour_count.alias("neighbour_count"),
            tenths_to_degrees(neighbour_median).alias("neighbour_median"),
        )
    )


def station_networks(
    daily_df: DataFrame, stations_df: DataFrame, link_km: float = 50
) -> DataFrame:
    """Cluster geolocated stations into networks by links of up to ``link_km``, adding network size and extremes."""
    extremes_df = daily_df.groupBy("station").agg(
        F.max(max_temp_tenths()).alias("warmest"),
        F.min(min_temp_tenths()).alias("coldest"),
    )
    clusters_df = cluster_by_distance(_station_positions(stations_df), link_km).toDF(
        "station", "group"
    )
    members_df = checkpoint(clusters_df.join(extremes_df, "station", "left"))
    networks_df = members_df.groupBy("group").agg(
        F.min("station").alias("network"),
        count("*").alias("network_size"),
        tenths_to_degrees(F.max("warmest")).alias("max_temp"),
        tenths_to_degrees(F.min("coldest")).alias("min_temp"),
    )
    return salted_join(
        members_df.select("station", "group"), networks_df, "group"
    ).drop("group")
