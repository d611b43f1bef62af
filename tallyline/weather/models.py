"""Clustering and forecasting models trained on daily station observations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    month,
    rint,
    stddev_pop,
    unix_date,
    when,
)

from tallyline.layouts.station import tenths_to_degrees, with_degrees
from tallyline.operators.learning import fit_kmeans, fit_linear
from tallyline.operators.series import date_ordered_window, days_since_previous
from tallyline.sources.scratch import checkpoint
from tallyline.weather.measures import midpoint


def cluster_climates(
    daily_df: DataFrame, num_clusters: int = 6, min_days: int = 10
) -> DataFrame:
    """Cluster stations by mean high, mean low and standard deviation of midpoints. Cluster 0 is the coldest."""
    complete_df = daily_df.filter(midpoint().isNotNull())
    station_stats_df = complete_df.groupBy("station").agg(
        count("*").alias("days"),
        tenths_to_degrees(avg("high_tenths")).alias("mean_high"),
        tenths_to_degrees(avg("low_tenths")).alias("mean_low"),
        stddev_pop(midpoint()).alias("spread"),
    )
    features_df = checkpoint(
        station_stats_df.filter(col("days") >= min_days).drop("days")
    )
    # Round off floating-point noise that depends on row order, so stations with identical data get identical features.
    features = [col("mean_high"), col("mean_low"), rint(col("spread") * 1e9) / 1e9]
    return features_df.withColumn(
        "cluster_no", fit_kmeans(features_df, features, num_clusters)
    )


def predict_next_high(daily_df: DataFrame, train_before: date) -> DataFrame:
    """Train on dates before ``train_before`` and predict highs one day ahead from that date onwards.

    The day-over-day change is regressed on the differences between the previous day's high and several
    baselines: the high two days before, the trailing 7-day and 30-day means, the calendar month's normal
    to date, and the high implied by the previous day's low. All baselines use only earlier observations.
    """
    station_window = date_ordered_window("station", "obs_date")
    range_window = Window.partitionBy("station").orderBy(unix_date("obs_date"))
    week_window = range_window.rangeBetween(-7, -1)
    month_window = range_window.rangeBetween(-30, -1)
    seasonal_window = Window.partitionBy("station", month("obs_date")).orderBy(
        "obs_date"
    )
    baselines = {
        "two_days_before": avg("high").over(range_window.rangeBetween(-2, -2)),
        "week_mean": avg("high").over(week_window),
        "month_mean": avg("high").over(month_window),
        "implied_by_low": lag("low").over(station_window)
        + avg(col("high") - col("low")).over(month_window),
        "normal": avg("high").over(
            seasonal_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    lagged_high = when(
        days_since_previous("station", "obs_date") == 1,
        lag("high").over(station_window),
    )
    features_df = with_degrees(daily_df).withColumns(
        {"previous_high": lagged_high, **baselines}
    )
    features_df = checkpoint(
        features_df.withColumnRenamed("high", "actual_high").dropna(
            subset=["actual_high", "previous_high"]
        )
    )

    previous_high = col("previous_high")
    features = [
        coalesce(col(baseline) - previous_high, lit(0.0)) for baseline in baselines
    ]
    predicted_change = fit_linear(
        features_df.filter(col("obs_date") < train_before),
        features,
        col("actual_high") - previous_high,
    )
    return features_df.filter(col("obs_date") >= train_before).select(
        "station",
        "obs_date",
        "actual_high",
        "previous_high",
        (previous_high + predicted_change).alias("predicted_high"),
    )
