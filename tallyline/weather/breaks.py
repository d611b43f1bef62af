"""Detect and correct persistent level shifts (change points), such as those caused by a station relocation.

Neighbouring stations have similar weather, so their difference series is flat unless one has shifted. A
shift is attributed to the station that shows it against most of its neighbours and scores higher than any
neighbour's own shift. The shift is removed from all of that station's difference series and detection is
repeated, so that one faulty station does not cause false positives in its neighbours.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    median,
    month,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from tallyline.layouts.station import with_degrees
from tallyline.operators.ranking import top_n_per_group
from tallyline.operators.series import date_ordered_window
from tallyline.sources.scratch import materialize, materialize_with_metric
from tallyline.weather.measures import midpoint
from tallyline.weather.neighbours import find_neighbours, monthly_differences

_PAIR_KEYS = ["station", "neighbour"]

# Minimum and maximum number of months with data used on each side of a break to estimate its shift.
_MIN_MONTHS, _MAX_MONTHS = 6, 24

# Exceeds the number of breaks that fit in two centuries. Detection fails at this limit instead of looping forever.
_MAX_ITERATIONS = 200 * 12 // _MIN_MONTHS


def find_breaks(
    daily_df: DataFrame,
    stations: DataFrame,
    min_shift: float = 1.5,
    min_score: float = 6,
) -> DataFrame:
    """Detect level shifts per station: ``break_month`` (the first at the new level) and ``shift`` in degrees.

    A shift must be at least ``min_shift`` degrees and ``min_score`` standard errors. Detection stops when an
    iteration finds no shifts. Each iteration rescores only the stations the previous one may have affected.
    """
    neighbours = find_neighbours(daily_df, stations)
    midpoints = daily_df.select("station", "obs_date", midpoint().alias("value"))
    observed = monthly_differences(midpoints, neighbours).filter(col("days") > 0)
    differences = pending = materialize(observed.drop("own", "series"))
    breaks = None
    for _ in range(_MAX_ITERATIONS):
        candidates, count = materialize_with_metric(
            _find_most_significant_shifts(pending, min_shift, min_score), F.count("*")
        )
        new_breaks = _filter_local_maxima(candidates, neighbours)
        if not count:
            return breaks or new_breaks
        grouped_breaks = (
            breaks.unionByName(new_breaks) if breaks else new_breaks
        ).groupBy("station", "break_month")
        breaks = materialize(grouped_breaks.agg(F.sum("shift").alias("shift")))
        candidate_ids = candidates.select("station")
        affected = candidate_ids.union(
            neighbours.join(candidate_ids.toDF("neighbour"), "neighbour").select(
                "station"
            )
        )
        pending = _adjust_differences(
            differences.join(affected, "station", "left_semi"), breaks
        )
    raise RuntimeError(
        f"the search for level shifts has not settled after {_MAX_ITERATIONS} passes"
    )


def adjust_series(daily_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add daily temperatures adjusted to each station's latest level. ``next_break`` ends the row's segment."""
    daily_df = materialize(daily_df)
    later_breaks = _breaks_after("obs_date")
    return (
        with_degrees(daily_df)
        .join(
            _collect_breaks_by_station(find_breaks(daily_df, stations)),
            "station",
            "left",
        )
        .withColumns(
            {
                "next_break": array_min(later_breaks.break_month),
                "adjustment": _total_shift(later_breaks),
            }
        )
        .withColumns(
            {
                f"adjusted_{name}": col(name) + col("adjustment")
                for name in ("high", "low")
            }
        )
        .drop("steps")
    )


def _find_most_significant_shifts(
    differences: DataFrame, min_shift: float, min_score: float
) -> DataFrame:
    """Return each station's top shift that meets the thresholds, ranked by median t-score against its neighbours."""
    season_window = Window.partitionBy(*_PAIR_KEYS, month("month"))
    anomalies = differences.repartition("station").withColumn(
        "anomaly",
        col("difference") - _day_weighted_mean(col("difference"), season_window),
    )
    pair_window = date_ordered_window(_PAIR_KEYS, "month")
    anomaly = col("anomaly")
    before = pair_window.rowsBetween(-_MAX_MONTHS, -1)
    after = pair_window.rowsBetween(0, _MAX_MONTHS - 1)
    shift = _day_weighted_mean(anomaly, after) - _day_weighted_mean(anomaly, before)
    std_error = sqrt(
        _variance_of_mean(anomaly, before) + _variance_of_mean(anomaly, after)
    )
    month_count = least(F.count("*").over(before), F.count("*").over(after))
    pair_scores = anomalies.withColumns(
        {"shift": shift, "score": shift / std_error, "months": month_count}
    )
    candidates = (
        pair_scores.filter(col("months") >= _MIN_MONTHS)
        .groupBy("station", col("month").alias("break_month"))
        .agg(
            median("shift").alias("shift"),
            F.abs(median("score")).alias("score"),
            F.count("*").alias("votes"),
        )
        .filter(
            (col("votes") >= 2)
            & (F.abs("shift") >= min_shift)
            & (col("score") >= min_score)
        )
    )
    top_shifts = top_n_per_group(
        candidates, ["station"], ["score:desc", "break_month"], 1
    )
    return top_shifts.select("station", "break_month", "shift", "score")


def _day_weighted_mean(value: Column, window: WindowSpec) -> Column:
    return F.sum(value * col("days")).over(window) / F.sum("days").over(window)


def _variance_of_mean(value: Column, window: WindowSpec) -> Column:
    """Return the variance of `_day_weighted_mean`.

    Readings have a resolution of 0.1 degrees, so the variance of ``value`` is floored at 0.1 squared.
    """
    variance = (
        _day_weighted_mean(value * value, window)
        - _day_weighted_mean(value, window) ** 2
    )
    return try_divide(greatest(variance, lit(0.1**2)), F.count("*").over(window))


def _filter_local_maxima(candidates: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Keep the shifts of stations that have no neighbour with a higher-scoring shift."""
    neighbour_scores = neighbours.join(
        candidates.select(col("station").alias("neighbour"), "score"), "neighbour"
    )
    top_neighbour = neighbour_scores.groupBy("station").agg(
        F.max(struct("score", "neighbour")).alias("rival")
    )
    is_local_max = struct("score", col("station").alias("neighbour")) > col("rival")
    return (
        candidates.join(top_neighbour, "station", "left")
        .filter(coalesce(is_local_max, lit(True)))
        .drop("score", "rival")
    )


def _adjust_differences(differences: DataFrame, breaks: DataFrame) -> DataFrame:
    """Adjust the months before each break to the post-break level, for both stations in each pair."""
    for pair_key, sign in zip(_PAIR_KEYS, (1, -1)):
        differences = (
            differences.join(
                _collect_breaks_by_station(breaks).withColumnRenamed(
                    "station", pair_key
                ),
                pair_key,
                "left",
            )
            .withColumn(
                "difference",
                col("difference") + sign * _total_shift(_breaks_after("month")),
            )
            .drop("steps")
        )
    return differences


def _collect_breaks_by_station(breaks: DataFrame) -> DataFrame:
    return breaks.groupBy("station").agg(
        sort_array(collect_list(struct("break_month", "shift"))).alias("steps")
    )


def _breaks_after(date_col: str) -> Column:
    return F.filter("steps", lambda x: x.break_month > col(date_col))


def _total_shift(breaks: Column) -> Column:
    return coalesce(aggregate(breaks, lit(0.0), lambda acc, x: acc + x.shift), lit(0.0))
