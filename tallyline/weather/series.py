"""Heat wave, gap and anomaly detection on daily station time series. Each analysis shuffles its input once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    create_map,
    date_add,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tallyline.layouts.station import tenths_to_degrees, with_degrees
from tallyline.operators.series import (
    date_ordered_window,
    days_since_previous,
    days_until_next,
    consecutive_run_id,
)
from tallyline.weather.measures import max_temp_tenths

SPIKE_DEGREES = 25


def heat_waves(
    daily_df: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with highs above the station's given ``percentile``."""
    high = col("high_tenths")
    station_window = Window.partitionBy("station")
    reaches_percentile = (
        row_number().over(station_window.orderBy(high)) * 100
        >= count("*").over(station_window) * percentile
    )
    hot_days_df = (
        daily_df.filter(high.isNotNull())
        .withColumn("candidate", when(reaches_percentile, high))
        .withColumn("threshold", F.min("candidate").over(station_window))
        .filter(high > col("threshold"))
        .withColumn("wave", consecutive_run_id("station", "obs_date"))
    )
    waves_df = hot_days_df.groupBy("station", "wave").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        count("*").cast("int").alias("day_count"),
        tenths_to_degrees(F.max(high)).alias("peak_temp"),
        tenths_to_degrees(F.max("threshold")).alias("threshold"),
    )
    return waves_df.filter(col("day_count") >= min_days).drop("wave")


def outages(daily_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` between temperature readings and count the empty reports in each."""
    window = date_ordered_window("station", "obs_date")
    observed_df = daily_df.withColumn("day_no", row_number().over(window)).filter(
        max_temp_tenths().isNotNull()
    )
    gaps_df = observed_df.select(
        "station",
        date_add(lag("obs_date").over(window), 1).alias("start_date"),
        date_sub("obs_date", 1).alias("end_date"),
        (days_since_previous("station", "obs_date") - 1).alias("day_count"),
        (col("day_no") - lag("day_no").over(window) - 1).alias("empty_days"),
    )
    return gaps_df.filter(col("day_count") >= min_days)


def fill_gaps(daily_df: DataFrame, max_gap: int = 7) -> DataFrame:
    """Unpivot highs and lows into daily series and linearly interpolate gaps of up to ``max_gap`` days."""
    key_cols = ["station", "measure"]
    tenths = col("tenths")
    step = col("step")
    measures = create_map(lit("high"), "high_tenths", lit("low"), "low_tenths")
    partitioned_df = daily_df.repartition("station")
    observed_df = partitioned_df.select(
        "station", "obs_date", explode(measures).alias("measure", "tenths")
    ).dropna()
    days_to_next = days_until_next(key_cols, "obs_date")
    segments_df = observed_df.withColumns(
        {
            "gap": when(days_to_next <= max_gap + 1, days_to_next - 1).otherwise(0),
            "rise": coalesce(
                lead(tenths).over(date_ordered_window(key_cols, "obs_date")) - tenths,
                lit(0),
            ),
        }
    )
    return segments_df.withColumn("step", explode(sequence(lit(0), "gap"))).select(
        "station",
        date_add("obs_date", step).alias("obs_date"),
        "measure",
        tenths_to_degrees(tenths + col("rise") * step / (col("gap") + 1)).alias(
            "temperature"
        ),
        (step > 0).alias("filled"),
    )


def suspect_readings(
    daily_df: DataFrame, spike_degrees: int = SPIKE_DEGREES, stuck_days: int = 4
) -> DataFrame:
    """Return one row per station, day and failed check: ``inverted``, a one-day ``spike`` or a ``stuck`` sensor."""
    high = col("high_tenths")
    low = col("low_tenths")
    has_spike = _is_spike(high, spike_degrees) | _is_spike(low, spike_degrees)
    run_key_cols = ["station", "high_tenths", "low_tenths"]
    run_length = count(high + low).over(Window.partitionBy(*run_key_cols, "run"))
    flagged_df = (
        daily_df.withColumn("spike", has_spike)
        .withColumn("run", consecutive_run_id(run_key_cols, "obs_date"))
        .withColumns({"stuck": run_length >= stuck_days, "inverted": low > high})
    )
    failed_checks = array_compact(
        array(*(when(col(check), check) for check in ("inverted", "spike", "stuck")))
    )
    return with_degrees(
        flagged_df.select(
            "station",
            "obs_date",
            explode(failed_checks).alias("failed_check"),
            high,
            low,
        )
    )


def mask_spikes(daily_df: DataFrame, spike_degrees: int = SPIKE_DEGREES) -> DataFrame:
    """Replace one-day spikes in the high and low columns with null."""
    columns = {name: col(name) for name in ("high_tenths", "low_tenths")}
    return daily_df.withColumns(
        {
            name: when(_is_spike(column, spike_degrees), None).otherwise(column)
            for name, column in columns.items()
        }
    )


def _is_spike(tenths: Column, spike_degrees: int) -> Column:
    window = date_ordered_window("station", "obs_date")
    limit = spike_degrees * 10
    has_adjacent_days = (days_since_previous("station", "obs_date") == 1) & (
        days_until_next("station", "obs_date") == 1
    )
    prev_diff = tenths - lag(tenths).over(window)
    next_diff = tenths - lead(tenths).over(window)
    return has_adjacent_days & (
        ((prev_diff > limit) & (next_diff > limit))
        | ((prev_diff < -limit) & (next_diff < -limit))
    )
