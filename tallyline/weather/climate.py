"""Climate normals, anomalies and trends computed from each station's monthly means."""

from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    cos,
    count,
    inline,
    lit,
    month,
    radians,
    regr_slope,
    size,
    struct,
    trunc,
)

from tallyline.functions.geo import grid_cell, has_valid_coordinates
from tallyline.operators.aggregate import count_by_key
from tallyline.sources.scratch import checkpoint
from tallyline.weather.measures import midpoint


def monthly_means(daily_df: DataFrame) -> DataFrame:
    """Return the mean daily midpoint and the number of contributing days per station and month."""
    complete_df = daily_df.withColumn("midpoint", midpoint()).filter(
        col("midpoint").isNotNull()
    )
    return complete_df.groupBy(
        "station", trunc("obs_date", "month").alias("month_start")
    ).agg(count("*").cast("int").alias("day_count"), avg("midpoint").alias("mean_temp"))


def monthly_anomalies(daily_df: DataFrame) -> DataFrame:
    """Compute each monthly mean's deviation from the station's normal for that calendar month."""
    normal_temp = avg("mean_temp").over(
        Window.partitionBy("station", month("month_start"))
    )
    with_normals_df = monthly_means(daily_df).withColumn("normal_temp", normal_temp)
    return with_normals_df.withColumn("anomaly", col("mean_temp") - col("normal_temp"))


def station_cells(stations_df: DataFrame, cell_degrees: int) -> DataFrame:
    """Return the grid ``row`` and ``column`` of each station with valid coordinates."""
    coordinates = col("latitude"), col("longitude")
    return stations_df.filter(has_valid_coordinates(*coordinates)).select(
        "station", *grid_cell(*coordinates, cell_degrees)
    )


def gridded_anomaly(
    daily_df: DataFrame, stations_df: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Average yearly anomalies per grid cell, then weight cells by area so station clusters do not dominate."""
    cell_anomalies_df = (
        monthly_anomalies(daily_df)
        .join(station_cells(stations_df, cell_degrees), "station")
        .groupBy(F.year("month_start").alias("obs_year"), "row", "column")
        .agg(avg("anomaly").alias("anomaly"))
    )
    area_weight = cos(radians((col("row") + 0.5) * cell_degrees))
    return cell_anomalies_df.groupBy("obs_year").agg(
        count("*").alias("cell_count"),
        (F.sum(col("anomaly") * area_weight) / F.sum(area_weight)).alias("anomaly"),
    )


def warming_trends(daily_df: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit a least-squares trend to each station's monthly anomalies, in degrees per decade."""
    year = F.year("month_start")
    fractional_year = year + (month("month_start") - 1) / 12
    by_station = monthly_anomalies(daily_df).groupBy("station")
    trends_df = by_station.agg(
        count("*").cast("int").alias("month_count"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        (regr_slope("anomaly", fractional_year) * 10).alias("trend_per_decade"),
    )
    return trends_df.filter(col("month_count") >= min_months)


def year_effects(daily_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each year's temperature effect, controlling for which stations reported.

    Fits ``monthly mean = baseline per station and calendar month + year effect`` by alternating means.
    With at most 200 years, all means for a baseline fit in one row and the effects can be passed as a literal.
    Each iteration is therefore a single scan that shuffles one partial sum per year and task.
    """
    mean_entry = struct(F.year("month_start").alias("obs_year"), "mean_temp")
    by_station_month = monthly_means(daily_df).groupBy("station", month("month_start"))
    series_df = checkpoint(
        by_station_month.agg(collect_list(mean_entry).alias("means")).select("means")
    )
    effects: dict[int, float] = {}
    for _ in range(iterations):
        effects = _refit_effects(series_df, effects)
    centred_effect = _lookup_year_effect(col("obs_year"), effects) - fmean(
        effects.values() or [0.0]
    )
    return count_by_key(
        series_df.select(inline("means")), "obs_year", "month_count"
    ).withColumn("effect", centred_effect)


def _refit_effects(series_df: DataFrame, effects: dict[int, float]) -> dict[int, float]:
    def add_residual(acc: Column, entry: Column) -> Column:
        return acc + entry.mean_temp - _lookup_year_effect(entry.obs_year, effects)

    baselines_df = series_df.withColumn(
        "level", aggregate("means", lit(0.0), add_residual) / size("means")
    )
    by_year = baselines_df.select("level", inline("means")).groupBy("obs_year")
    return dict(by_year.agg(avg(col("mean_temp") - col("level"))).collect())


def _lookup_year_effect(year_col: Column, effects: dict[int, float]) -> Column:
    if not effects:
        return lit(0.0)
    first_year, last_year = min(effects), max(effects)
    return lit([effects.get(year, 0.0) for year in range(first_year, last_year + 1)])[
        year_col - first_year
    ]
