"""User name normalization and bot detection. Name variants and automated logins both distort user counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, btrim, col, count, lit, lower, min_by, struct

from tallyline.access.activity import count_daily_user_visits
from tallyline.functions.strings import trim_control_and_space
from tallyline.operators.aggregate import count_by_key
from tallyline.operators.reshape import with_columns_evaluated_once
from tallyline.operators.series import consecutive_run_id
from tallyline.sources.scratch import checkpoint


def normalize_user_names(log: DataFrame) -> DataFrame:
    """Count log lines per ``account``, the user name trimmed, unquoted and lowercased.

    ``usual_spelling`` is the most frequent variant, and ``repaired_count`` counts lines with any other variant.
    """
    account = lower(
        trim_control_and_space(
            btrim(trim_control_and_space(col("user_name")), lit('"'))
        )
    )
    name_variants = with_columns_evaluated_once(
        count_by_key(log, "user_name", "lines"), account=account
    )
    return (
        name_variants.filter(col("account") != "")
        .groupBy("account")
        .agg(
            min_by("user_name", struct(-col("lines"), "user_name")).alias(
                "usual_spelling"
            ),
            count("*").alias("spelling_count"),
            F.sum("lines").alias("access_count"),
            (F.sum("lines") - F.max("lines")).alias("repaired_count"),
        )
    )


def detect_automated_accounts(
    visits: DataFrame, rate_multiplier: float = 5, min_streak_days: int = 100
) -> DataFrame:
    """Return likely automated accounts with their share of total visits.

    A user is flagged ``heavy`` if their visits per active day are at least ``rate_multiplier`` times the mean
    across users, and ``tireless`` if they were active on at least ``min_streak_days`` consecutive days.
    """
    user_days = count_daily_user_visits(visits).withColumn(
        "streak", consecutive_run_id("user_name", "visit_date")
    )
    streaks = user_days.groupBy("user_name", "streak").agg(
        F.sum("visit_count").alias("visits"), count("*").alias("days")
    )
    user_stats = checkpoint(
        streaks.groupBy("user_name").agg(
            F.sum("visits").alias("visit_count"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
    visit_rate = col("visit_count") / col("active_days")
    users_with_flags = user_stats.withColumns(
        {
            "traffic_share": col("visit_count")
            / user_stats.agg(F.sum("visit_count")).scalar(),
            "heavy": visit_rate
            >= user_stats.agg(avg(visit_rate)).scalar() * rate_multiplier,
            "tireless": col("longest_streak") >= min_streak_days,
        }
    )
    return users_with_flags.filter(col("heavy") | col("tireless"))
