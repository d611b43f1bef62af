"""Temperature return levels and percentile exceedance counts per station."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    month,
    pmod,
    rank,
    row_number,
    struct,
    try_divide,
)

from tallyline.operators.aggregate import sum_if
from tallyline.weather.measures import (
    unpivot_signed_extremes,
    obs_year,
    signed_tenths_to_degrees,
)
from tallyline.weather.series import mask_spikes

_EULER_GAMMA = 0.5772156649015329

# A calendar month with fewer readings can be the seasonal peak only if no month meets this minimum.
_MIN_DAYS_PER_MONTH = 10


def return_levels(
    daily_df: DataFrame,
    periods: Sequence[int] = (10, 50, 100),
    min_years: int = 5,
    min_days: int = 10,
    min_coverage_pct: int = 70,
) -> DataFrame:
    """Estimate each station's high and low return levels for the given return ``periods``, in years.

    Masks one-day spikes, then fits a Gumbel distribution to the yearly extremes using their first two
    L-moments (Hosking, 1990). A year is eligible only if the station's warm season (for highs) or cold season
    (for lows) has at least ``min_days`` readings and ``min_coverage_pct`` percent of the best-covered year's
    count. Excluded years are counted in ``years_set_aside``. A station needs ``min_years`` eligible years.
    """
    signed_tenths = col("strength")
    series_window = Window.partitionBy("station", "kind")
    season_days = col("season_days")
    is_eligible = (season_days >= min_days) & (
        season_days * 100 >= F.max(season_days).over(series_window) * min_coverage_pct
    )
    eligible_years_df = (
        _yearly_extremes(unpivot_signed_extremes(mask_spikes(daily_df)))
        .withColumns({"counts": is_eligible, "years": count("*").over(series_window)})
        .filter("counts")
        .withColumn("place", row_number().over(series_window.orderBy(signed_tenths)))
    )
    year_count = count("*")
    mean = avg(signed_tenths)
    l_scale = try_divide(
        2 * avg(col("place") * signed_tenths) - (year_count + 1) * mean, year_count - 1
    )
    fits_df = eligible_years_df.groupBy("station", "kind").agg(
        year_count.cast("int").alias("year_count"),
        (F.max("years") - year_count).cast("int").alias("years_set_aside"),
        F.max(signed_tenths).alias("record"),
        mean.alias("mean"),
        (l_scale / math.log(2)).alias("scale"),
    )
    return_level = col("mean") - col("scale") * (
        _EULER_GAMMA + log(-log(1 - 1 / col("period_years")))
    )
    return (
        fits_df.filter(col("year_count") >= min_years)
        .withColumn("period_years", explode(lit(list(periods))))
        .withColumns(
            {
                "temperature": signed_tenths_to_degrees(return_level),
                "record": signed_tenths_to_degrees(col("record")),
            }
        )
        .select(
            "station",
            "kind",
            "period_years",
            "temperature",
            "record",
            "year_count",
            "years_set_aside",
        )
    )


def _yearly_extremes(unpivoted_df: DataFrame) -> DataFrame:
    """Return each year's maximum ``strength`` and count its ``season_days`` in the station's peak and adjacent months."""
    monthly_df = unpivoted_df.groupBy(
        "station", "kind", obs_year(), month("obs_date").alias("month")
    ).agg(
        F.max("strength").alias("strength"),
        F.sum("strength").alias("total"),
        count("*").alias("days"),
    )
    total, day_count = (
        F.sum(name).over(Window.partitionBy("station", "kind", "month"))
        for name in ("total", "days")
    )
    ranked_df = monthly_df.withColumn(
        "rank", struct(day_count >= _MIN_DAYS_PER_MONTH, total / day_count, "month")
    )
    with_peak_df = ranked_df.withColumn(
        "peak", F.max("rank").over(Window.partitionBy("station", "kind"))["month"]
    )
    in_season = pmod(col("month") - col("peak") + 1, lit(12)) <= 2
    return with_peak_df.groupBy("station", "kind", "obs_year").agg(
        F.max("strength").alias("strength"),
        sum_if(in_season, "days").alias("season_days"),
    )


def warm_days_and_cold_nights(daily_df: DataFrame, percentile: int = 90) -> DataFrame:
    """Count the highs and lows more extreme than the given ``percentile``, per station and year.

    Each reading is ranked against the station's readings of the same kind and calendar month across all years.
    In a stationary climate, every year has about the same share of both, regardless of seasonal coverage.
    """
    seasonal_window = Window.partitionBy("station", "kind", month("obs_date"))
    less_extreme_count = rank().over(seasonal_window.orderBy("strength")) - 1
    unpivoted_df = unpivot_signed_extremes(daily_df.repartition("station"))
    flagged_df = unpivoted_df.withColumn(
        "extreme",
        less_extreme_count * 100 >= count("*").over(seasonal_window) * percentile,
    )
    is_high = col("kind") == "high"
    is_extreme = col("extreme")
    count_conditions = {
        "high_count": is_high,
        "warm_days": is_high & is_extreme,
        "low_count": ~is_high,
        "cold_nights": ~is_high & is_extreme,
    }
    agg_exprs = (
        count_if(condition).cast("int").alias(name)
        for name, condition in count_conditions.items()
    )
    return flagged_df.groupBy("station", obs_year()).agg(*agg_exprs)
