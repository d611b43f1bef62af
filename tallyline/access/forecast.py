"""Forecast daily visits per site several weeks ahead.

A daily forecast is the site's expected weekly visits multiplied by that weekday's share of its traffic. A single
regression across all sites predicts weekly visits from moving averages, learning both the weight of the
latest week and the growth trend. Weeks are indexed from the forecast start date, so historical weeks
are negative.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from tallyline.access.traffic import count_daily_site_visits
from tallyline.operators.aggregate import sum_if
from tallyline.operators.learning import fit_linear
from tallyline.sources.scratch import checkpoint

# Prior weight: the global weekday shares dominate a site's own until it has about this many visits.
_PRIOR_VISITS = 2000

_MONTH_WEEKS, _QUARTER_WEEKS = 4, 12


def forecast_traffic(
    visits: DataFrame, start_date: date, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast daily visits for each known site from ``start_date``, training on all visits strictly before it.

    ``actual_count`` and the baseline ``naive_count`` (same weekday of the last historical week) are included
    for evaluation.
    """
    day_offset = datediff("visit_date", lit(start_date))
    daily_counts = checkpoint(
        count_daily_site_visits(visits).withColumns(
            {"week": floor(day_offset / 7), "weekday": pmod(day_offset, 7)}
        )
    )
    history = daily_counts.filter(col("week") < 0)
    visit_date = date_add(lit(start_date), col("ahead") * 7 + col("weekday"))
    return (
        _forecast_weeks(_weekly_totals(history), horizon_weeks)
        .join(_weekday_shares(history), "folder")
        .withColumn("visit_date", visit_date)
        .join(
            daily_counts.select("folder", "visit_date", "visit_count"),
            ["folder", "visit_date"],
            "left",
        )
        .select(
            "folder",
            "visit_date",
            coalesce("visit_count", lit(0)).alias("actual_count"),
            "naive_count",
            (col("expected") * col("share")).alias("forecast"),
        )
    )


def _weekly_totals(history: DataFrame) -> DataFrame:
    """Sum ``visits`` per site and ``week``, zero-filling weeks with a visit in their trailing quarter.

    The last historical week is always included. After a quarter without visits all features are 0, so further
    empty weeks would add no training signal.
    """
    week = col("week")
    covered_weeks = array_union(
        sequence(week, least(week + _QUARTER_WEEKS - 1, lit(-1))), array(lit(-1))
    )
    exploded = history.withColumn("reached", explode(covered_weeks))
    totals = exploded.groupBy("folder", "reached").agg(
        sum_if(col("reached") == week, "visit_count")
    )
    return totals.toDF("folder", "week", "visits")


def _forecast_weeks(totals: DataFrame, horizon_weeks: int) -> DataFrame:
    """Predict ``expected`` visits per site and week ``ahead`` as a moving average plus a predicted residual."""
    site_window = Window.partitionBy("folder").orderBy("week")
    week = col("week")

    def moving_average(window_weeks: int) -> Column:
        observed_weeks = least(
            week - F.min(week).over(site_window) + 1, lit(window_weeks)
        )
        return (
            F.sum("visits").over(site_window.rangeBetween(1 - window_weeks, 0))
            / observed_weeks
        )

    def future_visits(lead_weeks: int) -> Column:
        return when(
            week + lead_weeks < 0,
            coalesce(
                F.sum("visits").over(site_window.rangeBetween(lead_weeks, lead_weeks)),
                lit(0),
            ),
        )

    labels = array(*(future_visits(step + 1) for step in range(horizon_weeks)))
    forecast_origins = totals.withColumns(
        {
            "month": moving_average(_MONTH_WEEKS),
            "quarter": moving_average(_QUARTER_WEEKS),
            "outcomes": labels,
        }
    )
    examples = checkpoint(
        forecast_origins.select("*", posexplode("outcomes").alias("ahead", "outcome"))
    )
    month_avg = col("month")
    quarter_avg = col("quarter")
    features = [
        col("visits") - month_avg,
        quarter_avg - month_avg,
        quarter_avg,
        quarter_avg * col("ahead"),
    ]
    predicted_residual = fit_linear(
        examples.filter(col("outcome").isNotNull()),
        features,
        col("outcome") - month_avg,
    )
    expected = greatest(month_avg + predicted_residual, lit(0.0))
    return examples.filter(col("week") == -1).select(
        "folder", "ahead", expected.alias("expected")
    )


def _weekday_shares(history: DataFrame) -> DataFrame:
    """Return the smoothed traffic ``share`` and the last historical week's visits per site and ``weekday``."""
    weekday_conditions = [col("weekday") == weekday for weekday in range(7)]
    weekday_counts = [
        sum_if(condition, "visit_count") for condition in weekday_conditions
    ]
    last_week_counts = [
        sum_if(condition & (col("week") == -1), "visit_count")
        for condition in weekday_conditions
    ]
    global_shares = history.agg(
        array(*(count / F.sum("visit_count") for count in weekday_counts))
    ).scalar()
    site_stats = history.groupBy("folder").agg(
        F.sum("visit_count").alias("total"),
        array(*weekday_counts).alias("parts"),
        array(*last_week_counts).alias("last_week"),
    )
    weekday = col("weekday")
    share = (col("part") + global_shares[weekday] * _PRIOR_VISITS) / (
        col("total") + _PRIOR_VISITS
    )
    return site_stats.select("*", posexplode("parts").alias("weekday", "part")).select(
        "folder",
        "weekday",
        share.alias("share"),
        col("last_week")[weekday].alias("naive_count"),
    )
