"""Estimate each site's final visit counts for recent days, adjusting for late-arriving data.

There are two cases. For a day with partial data, the remaining visits are proportional to those received.
A day with no data may be missing its entire file, or may have had no visitors. Which is more likely depends
on the site's baseline (``level``): its visits on the same weekday in the preceding weeks. Settled days across
all sites are used to estimate the outstanding volume for each case and age.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tallyline.functions.dates import arrival_delay_days
from tallyline.layouts.access import visits
from tallyline.operators.aggregate import sum_if
from tallyline.sources.scratch import materialize

_LEVEL_WEEKS = 8


def nowcast_visits(lines: DataFrame, settle_days: int = 42) -> DataFrame:
    """Estimate final visits per site for each of the last ``settle_days`` days, including days with no data yet.

    Each row has the observed ``visit_count``, the final ``expected_count``, and their ratio ``completeness``.
    Older days are treated as settled and include all their lines, regardless of arrival delay.
    """
    as_of_date = lit(lines.agg(to_date(F.max("arrived_at"))).first()[0]).cast("date")
    # Cap the delay, since delays beyond the oldest estimated age are all equivalent.
    delay = least(
        greatest(arrival_delay_days("visit_date"), lit(0)), lit(settle_days)
    ).alias("delay")
    # Wrap the folder in a struct to get a null-safe join key.
    site_key = struct("folder")
    age = datediff(as_of_date, "visit_date").alias("age")
    daily_levels = materialize(
        _compute_daily_levels(
            visits(lines)
            .groupBy("folder", age, delay)
            .count()
            .withColumn("site", site_key)
        )
    )

    ages = explode(sequence(lit(0), lit(settle_days - 1))).alias("age")
    history = _add_as_of_features(
        daily_levels.filter(col("age") >= settle_days).select(
            "level", "total", "arrivals", ages
        )
    )
    late_rate = (F.sum("total") - F.sum("visit_count")) / F.sum("scale")
    late_rates = (
        history.filter(col("scale") > 0)
        .groupBy("age", "peers")
        .agg(late_rate.alias("rate"))
    )

    recent_days = _add_as_of_features(
        daily_levels.select("site")
        .distinct()
        .select("site", ages)
        .join(daily_levels, ["site", "age"], "left")
    )
    expected = col("visit_count") + zeroifnull(col("rate") * col("scale"))
    return recent_days.join(late_rates, ["age", "peers"], "left").select(
        "site.folder",
        date_sub(as_of_date, col("age")).alias("visit_date"),
        "visit_count",
        try_divide("visit_count", expected).alias("completeness"),
        expected.alias("expected_count"),
    )


def _compute_daily_levels(counts: DataFrame) -> DataFrame:
    """Compute the baseline ``level``, ``total`` visits and ``arrivals`` by delay per site and ``age`` in days."""
    exploded = counts.withColumn("week", explode(sequence(lit(0), lit(_LEVEL_WEEKS))))
    is_same_day = col("week") == 0
    return exploded.groupBy("site", (col("age") - 7 * col("week")).alias("age")).agg(
        sum_if(~is_same_day, "count").alias("level"),
        sum_if(is_same_day, "count").alias("total"),
        collect_list(when(is_same_day, struct("delay", "count"))).alias("arrivals"),
    )


def _add_as_of_features(daily_levels: DataFrame) -> DataFrame:
    """Add ``visit_count`` as of ``age``, the ``scale`` factor for outstanding visits, and the ``peers`` bucket.

    Days with any data share one bucket. Days with no data are bucketed by ``level`` in powers of two.
    """
    arrived_counts = F.filter(
        "arrivals", lambda arrival: arrival["delay"] <= col("age")
    )["count"]
    observed_count = aggregate(
        arrived_counts, lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    has_data = col("visit_count") > 0
    return daily_levels.withColumn(
        "visit_count", zeroifnull(observed_count)
    ).withColumns(
        {
            "scale": when(has_data, col("visit_count")).otherwise(col("level")),
            "peers": when(has_data, 0).otherwise(length(F.bin("level"))),
        }
    )
