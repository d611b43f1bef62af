"""Traffic metrics by day and site."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    try_add,
    when,
)

from tallyline.functions.dates import parse_iso_date, parse_loose_date
from tallyline.layouts.access import visits as visits_in
from tallyline.operators.aggregate import count_by_key, sum_if
from tallyline.operators.ranking import top_n_per_group
from tallyline.operators.series import date_ordered_window

_GRAINS = ("week", "month", "year", "total")
_BASELINE_WEEKS = 5


def count_daily_site_visits(visits: DataFrame) -> DataFrame:
    """Return ``visit_count`` per site and ``visit_date``, excluding visits with a null site."""
    return count_by_key(
        visits.filter(col("folder").isNotNull()),
        ["folder", "visit_date"],
        "visit_count",
    )


def normalize_dates(access_log: DataFrame) -> DataFrame:
    """Count lines per calendar date across date formats. Unparseable dates are grouped into one null row.

    Lines are aggregated by raw date string first, so each distinct string is parsed only once.
    """
    raw_date = col("access_date")
    date_counts = count_by_key(access_log, "access_date", "lines").withColumn(
        "visit_date", parse_loose_date(raw_date)
    )
    is_repaired = col("visit_date").isNotNull() & parse_iso_date(raw_date).isNull()
    return date_counts.groupBy("visit_date").agg(
        F.sum("lines").alias("access_count"),
        sum_if(is_repaired, "lines").alias("repaired_count"),
    )


def consolidate_daily_counts(
    access_log: DataFrame, reported_counts: DataFrame
) -> DataFrame:
    """Combine a parsed access log and externally reported counts into one total per date key.

    Reported counts are summed as decimals, so large offsetting values stay exact. Bigint overflow yields null.
    """
    log_counts = access_log.select(
        "access_date", lit(1).alias("lines"), lit(0).alias("amount")
    )
    combined = log_counts.union(
        reported_counts.select("access_date", lit(0), "access_count")
    )
    totals = combined.groupBy("access_date").agg(
        F.sum("lines").alias("log_count"),
        F.sum(col("amount").cast("decimal(28, 0)"))
        .try_cast("bigint")
        .alias("reported_count"),
    )
    return totals.withColumn("total_count", try_add("log_count", "reported_count"))


def busiest_days(visits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each site's ``top_n`` days by visit count, with the most active user on each day."""
    user_visits = count_by_key(visits, ["folder", "visit_date", "user_name"], "visits")
    daily_stats = user_visits.groupBy("folder", "visit_date").agg(
        F.sum("visits").alias("visit_count"),
        count("*").alias("user_count"),
        min_by("user_name", struct(-col("visits"), "user_name")).alias("top_user"),
        F.max("visits").alias("top_user_visits"),
    )
    top_days = top_n_per_group(
        daily_stats, ["folder"], ["visit_count:desc", "visit_date"], top_n
    )
    return top_days.select("folder", "pos", *daily_stats.columns[1:])


def calendar_rollup(visits: DataFrame) -> DataFrame:
    """Count visits and exact distinct users by week, month, year and overall, per site and across all sites.

    Grouping sets would shuffle each user once per grain. Instead, a user is counted on their first visit date in
    each period. These counts are additive, so every grain rolls up from one small aggregate by date.
    """
    # Dates in the same week and month are equivalent at every grain, so collapse them into one bucket.
    bucket = greatest(trunc("visit_date", "week"), trunc("visit_date", "month"))
    user_visits = count_by_key(
        visits.withColumn("visit_date", bucket),
        ["folder", "user_name", "visit_date"],
        "visits",
    )
    bucket_counts = (
        _with_previous_visit_date(user_visits)
        .groupBy("any_site", "folder", "visit_date")
        .agg(
            F.sum("visits").alias("visits"),
            *(
                count_if(_is_first_visit_in_period(grain)).alias(grain)
                for grain in _GRAINS
            )
        )
    )
    period_start = when(
        col("grain") != "total", call_function("trunc", col("visit_date"), col("grain"))
    )
    # Visits are additive across sites but distinct users are not, so all-site user counts use the any_site rows.
    any_site = col("any_site")
    all_sites = col("all_sites")
    return (
        bucket_counts.unpivot(
            ["any_site", "folder", "visit_date", "visits"],
            list(_GRAINS),
            "grain",
            "newcomers",
        )
        .withColumn("all_sites", explode(array_distinct(array(any_site, lit(True)))))
        .withColumn("folder", when(~all_sites, col("folder")))
        .groupBy("grain", period_start.alias("period_start"), "all_sites", "folder")
        .agg(
            F.sum("visits").alias("visit_count"),
            sum_if(all_sites == any_site, "newcomers").alias("user_count"),
        )
    )


def _with_previous_visit_date(user_visits: DataFrame) -> DataFrame:
    """Pair each user's visit dates with the ``previous`` one, both per site and across sites (``any_site``).

    Cross-site rows have zero visits and are exploded from the user's first row after windowing, so both row types
    share one shuffle and one sort. Each user has at most one row per site and day, regardless of visit count.
    """
    window = Window.partitionBy("user_name").orderBy("folder", "visit_date")
    dates = collect_set("visit_date").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # "place" is an index into the dates array, or -1 for the original per-site row.
    date_index = col("place")
    any_site = date_index >= 0
    return (
        user_visits.withColumn(
            "dates",
            when(row_number().over(window) == 1, sort_array(dates)).otherwise(array()),
        )
        .withColumn(
            "previous",
            lag("visit_date").over(
                date_ordered_window(["user_name", "folder"], "visit_date")
            ),
        )
        .withColumn("place", explode(sequence(lit(-1), size("dates") - 1)))
        .select(
            any_site.alias("any_site"),
            when(~any_site, col("folder")).alias("folder"),
            when(any_site, 0).otherwise(col("visits")).alias("visits"),
            when(any_site, get("dates", date_index))
            .otherwise(col("visit_date"))
            .alias("visit_date"),
            when(any_site, get("dates", date_index - 1))
            .otherwise(col("previous"))
            .alias("previous"),
        )
    )


def _is_first_visit_in_period(grain: str) -> Column:
    is_first_visit = col("previous").isNull()
    return (
        is_first_visit
        if grain == "total"
        else is_first_visit | (col("previous") < trunc("visit_date", grain))
    )


def detect_traffic_anomalies(
    lines: DataFrame, min_ratio: float = 3, min_difference: int = 5
) -> DataFrame:
    """Find days when a site's visit count deviates from its same-weekday median over the previous five weeks.

    Each daily count is exploded to the later dates that use it in their baseline. This also surfaces days with no
    data, which are the most severe drops, without a site-by-date spine. Only days with five weeks of ingestion
    history are evaluated. The latest day is excluded because it is still incomplete.
    """
    week_offsets = range(_BASELINE_WEEKS + 1)
    exploded = count_daily_site_visits(visits_in(lines)).withColumn(
        "age", explode(lit(list(week_offsets)))
    )
    lagged_counts = [
        sum_if(col("age") == offset, "visit_count") for offset in week_offsets
    ]
    daily_stats = exploded.groupBy(
        "folder", date_add("visit_date", col("age") * 7).alias("visit_date")
    ).agg(
        lagged_counts[0].alias("visit_count"),
        sort_array(array(*lagged_counts[1:]))[_BASELINE_WEEKS // 2].alias("baseline"),
    )
    min_date, max_date = map(
        lit,
        lines.agg(to_date(F.min("arrived_at")), to_date(F.max("arrived_at"))).first(),
    )
    eval_start = date_add(min_date, 7 * _BASELINE_WEEKS)
    eval_end = date_sub(max_date, 1)
    larger = greatest("visit_count", "baseline")
    smaller = least("visit_count", "baseline")
    is_anomaly = (larger >= smaller * min_ratio) & (larger - smaller >= min_difference)
    kind = when(col("visit_count") > col("baseline"), "spike").otherwise("drop")
    return daily_stats.filter(
        is_anomaly & col("visit_date").between(eval_start, eval_end)
    ).withColumn("kind", kind)
