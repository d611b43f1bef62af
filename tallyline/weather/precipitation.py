"""Precipitation totals and dry spells. Inputs are daily station observations with a ``precipitation`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc

from tallyline.operators.series import consecutive_run_id

# Minimum precipitation for a wet day, in inches (about 1 mm).
WET_DAY_THRESHOLD = 0.04


def monthly_totals(daily_df: DataFrame) -> DataFrame:
    """Return measured and wet day counts, total precipitation and the daily maximum per station and month."""
    precip_inches = col("precipitation")
    by_month = daily_df.filter(precip_inches.isNotNull()).groupBy(
        "station", trunc("obs_date", "month").alias("month_start")
    )
    return by_month.agg(
        count("*").cast("int").alias("measured_days"),
        count_if(precip_inches >= WET_DAY_THRESHOLD).cast("int").alias("wet_days"),
        F.sum(precip_inches).alias("total_inches"),
        F.max(precip_inches).alias("max_inches"),
    )


def dry_spells(daily_df: DataFrame, min_days: int = 10) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dry days. A day without a measurement ends a run."""
    dry_days_df = daily_df.filter(col("precipitation") < WET_DAY_THRESHOLD).withColumn(
        "spell", consecutive_run_id("station", "obs_date")
    )
    spells_df = dry_days_df.groupBy("station", "spell").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        count("*").cast("int").alias("day_count"),
    )
    return spells_df.filter(col("day_count") >= min_days).drop("spell")
