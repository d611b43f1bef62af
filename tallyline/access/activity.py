"""User activity and retention metrics.

Visits are pre-aggregated to one row per user and day before the shuffle. This limits skew: a monitoring
account that produces a third of all log lines ends up with no more rows than any other daily user.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    least,
    lit,
    min_by,
    months_between,
    product,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
    year,
)

from tallyline.functions.bits import BITMAP_WIDTH, bit_mask, bitmap_start
from tallyline.functions.dates import arrival_delay_days
from tallyline.operators.aggregate import count_by_key, sum_if
from tallyline.operators.ranking import with_global_row_number
from tallyline.operators.series import (
    days_since_previous,
    days_until_next,
    consecutive_run_id,
)
from tallyline.operators.skew import salted_join
from tallyline.sources.scratch import materialize_with_metric


def count_daily_user_visits(visits: DataFrame) -> DataFrame:
    """Return ``visit_count`` per ``user_name`` and ``visit_date`` across all sites."""
    return count_by_key(visits, ["user_name", "visit_date"], "visit_count")


def get_distinct_active_dates(visits: DataFrame) -> DataFrame:
    """Return distinct (``user_name``, ``visit_date``) pairs, partitioned by user. Dates are shuffled as bitmaps."""
    epoch_day = unix_date("visit_date")
    bitmaps = visits.groupBy("user_name", bitmap_start(epoch_day).alias("first")).agg(
        bit_or(bit_mask(epoch_day)).alias("days")
    )
    return (
        bitmaps.repartition("user_name")
        .withColumn("place", explode(sequence(lit(0), lit(BITMAP_WIDTH - 1))))
        .filter(bit_get("days", "place") == 1)
        .select(
            "user_name",
            date_from_unix_date(col("first") + col("place")).alias("visit_date"),
        )
    )


def daily_active_users(visits: DataFrame, inactivity_days: int = 30) -> DataFrame:
    """Count daily active users, split into new, continuing and reactivated (gap of over ``inactivity_days``)."""
    gap = col("gap")
    return (
        count_daily_user_visits(visits)
        .withColumn("gap", days_since_previous("user_name", "visit_date"))
        .groupBy("visit_date")
        .agg(
            F.sum("visit_count").alias("visit_count"),
            count("*").alias("active_users"),
            count_if(gap.isNull()).alias("new_users"),
            count_if(gap <= inactivity_days).alias("continuing_users"),
            count_if(gap > inactivity_days).alias("won_back_users"),
        )
    )


def rolling_active_users(visits: DataFrame) -> DataFrame:
    """Count exact distinct users in the trailing 1-, 7- and 30-day windows for each date with a visit.

    A user is counted through their latest visit, which is valid until their next one. Only the counts per
    date and validity period are exploded across the window, never the per-user rows.
    """
    window_sizes = (1, 7, 30)
    validity_days = least(
        days_until_next("user_name", "visit_date"), lit(max(window_sizes))
    )
    user_counts = count_by_key(
        get_distinct_active_dates(visits).withColumn("standing", validity_days),
        ["visit_date", "standing"],
        "users",
    )
    return (
        user_counts.withColumn("age", explode(sequence(lit(0), col("standing") - 1)))
        .groupBy(date_add("visit_date", "age").alias("visit_date"))
        .agg(
            *(
                sum_if(col("age") < size, "users").alias(f"users_{size}d")
                for size in window_sizes
            )
        )
        .filter(col("users_1d") > 0)
        .withColumn("stickiness", col("users_1d") / col("users_30d"))
    )


def login_streaks(visits: DataFrame) -> DataFrame:
    """Summarize each user's consecutive login days: streak count, longest streak and longest absence."""
    user_days = get_distinct_active_dates(visits).withColumns(
        {
            "streak": consecutive_run_id("user_name", "visit_date"),
            "absence": coalesce(
                days_since_previous("user_name", "visit_date") - 1, lit(0)
            ),
        }
    )
    streaks = user_days.groupBy("user_name", "streak").agg(
        count("*").cast("int").alias("length"),
        F.min("visit_date").alias("start"),
        F.max("absence").alias("absence"),
    )
    return streaks.groupBy("user_name").agg(
        F.sum("length").cast("int").alias("active_days"),
        count("*").cast("int").alias("streak_count"),
        F.max("length").alias("longest_streak"),
        min_by("start", struct(-col("length"), "start")).alias("streak_start"),
        F.max("absence").alias("longest_absence"),
    )


def cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each user's first visit."""
    user_months = visits.select(
        "user_name", trunc("visit_date", "month").alias("month")
    ).distinct()
    cohort_activity = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_name"))
    )
    cohort_activity = cohort_activity.withColumn(
        "months_since", months_between("month", "cohort_month").cast("int")
    )
    # Every user is active in their first month, so the maximum active user count is the cohort size.
    return (
        count_by_key(cohort_activity, ["cohort_month", "months_since"], "active_users")
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def lifetime_survival(
    visits: DataFrame, inactivity_days: int = 30, max_delay: int | None = None
) -> DataFrame:
    """Compute a weekly Kaplan-Meier survival curve for each yearly cohort of new users.

    A lifetime spans a user's first to last visit. The user has churned if the last visit is more than
    ``inactivity_days`` before the latest arrival in the log; all other users are right-censored.

    All visits are included by default, so a mistyped year inflates a lifetime. If ``max_delay`` is set, only
    visits with an arrival delay of 0 to ``max_delay`` days are used, and ``visits_set_aside`` counts the rest.
    """
    is_valid = (
        lit(True)
        if max_delay is None
        else arrival_delay_days("visit_date").between(0, max_delay)
    )
    valid_date = when(is_valid, col("visit_date"))
    user_stats = visits.groupBy("user_name").agg(
        F.min(valid_date).alias("first"),
        F.max(valid_date).alias("last"),
        F.max("arrived_at").alias("seen"),
        count_if(~is_valid).alias("set_aside"),
    )
    metrics = struct(F.max("seen").cast("date"), F.sum("set_aside"))
    date_ranges, (last_arrival, excluded_count) = materialize_with_metric(
        user_stats, metrics
    )
    audit_columns = (
        []
        if max_delay is None
        else [lit(excluded_count).cast("bigint").alias("visits_set_aside")]
    )
    lifetimes = date_ranges.dropna(subset="first").select(
        year("first").alias("cohort_year"),
        (datediff("last", "first") / 7).cast("int").alias("weeks"),
        (datediff(lit(last_arrival), "last") > inactivity_days).alias("ended"),
    )
    event_counts = lifetimes.groupBy("cohort_year", "weeks").agg(
        count("*").alias("users"), count_if("ended").alias("lost")
    )
    cohort_window = Window.partitionBy("cohort_year").orderBy("weeks")
    return (
        event_counts.withColumn(
            "at_risk", F.sum("users").over(cohort_window.orderBy(desc("weeks")))
        )
        .withColumn(
            "survival", product(1 - col("lost") / col("at_risk")).over(cohort_window)
        )
        .select("cohort_year", "weeks", "at_risk", "lost", "survival", *audit_columns)
    )


def rank_users(log: DataFrame) -> DataFrame:
    """Rank the users in a parsed log by ascending line count, with the number of users who have fewer lines."""
    ranked = with_global_row_number(
        count_by_key(log, "user_name", "access_count"), ["access_count", "user_name"]
    )
    tie_groups = ranked.groupBy("access_count").agg(
        (F.min("pos") - 1).alias("users_below")
    )
    return salted_join(ranked, tie_groups, "access_count").select(
        "pos", "user_name", "access_count", "users_below"
    )


def sample_users(visits: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return the full daily history for a deterministic sample of ``fraction`` of the users.

    Sampling uses a hash of the user name, so it runs before the shuffle and stays stable as the logs grow.
    """
    normalized_hash = xxhash64("user_name", lit(seed)) / 2.0**64 + 0.5
    return count_daily_user_visits(visits.filter(normalized_hash <= fraction))
