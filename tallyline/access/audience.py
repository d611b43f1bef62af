"""Site audience metrics: overlap, user migration and traffic concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_get,
    bit_or,
    ceil,
    col,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    trunc,
)

from tallyline.functions.bits import BITMAP_WIDTH, bit_mask, bitmap_start
from tallyline.operators.aggregate import count_by_key, histogram, histogram_percentile
from tallyline.operators.ranking import top_n_per_group, with_global_row_number
from tallyline.operators.series import date_ordered_window
from tallyline.operators.skew import salted_join
from tallyline.sources.scratch import checkpoint


def audience_overlap(visits: DataFrame) -> DataFrame:
    """Return audience sizes, shared user count and Jaccard similarity for each site pair with users in common."""
    site_users = checkpoint(
        visits.filter(col("folder").isNotNull())
        .select("folder", "user_name")
        .distinct()
    )
    sites = with_global_row_number(
        count_by_key(site_users, "folder", "users"), ["folder"], "site"
    )
    shared_counts = _count_shared_users(
        salted_join(site_users, sites, "folder").select("user_name", "site")
    )
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return (
        shared_counts.join(sites.toDF("site", "folder_a", "users_a"), "site")
        .join(sites.toDF("other_site", "folder_b", "users_b"), "other_site")
        .withColumn("overlap", col("shared_users") / union_size)
        .select("folder_a", "folder_b", "users_a", "users_b", "shared_users", "overlap")
    )


def _count_shared_users(site_users: DataFrame) -> DataFrame:
    """Count ``shared_users`` for each pair with ``site`` < ``other_site``, without enumerating pairs per user.

    Each user's sites are packed into 64-bit bitmaps. These are summed per site and bit position before the
    shuffle, and only the aggregated counts are exploded into pairs.
    """
    site = col("site")
    by_user = site_users.repartition("user_name")
    bitmaps = by_user.groupBy("user_name", bitmap_start(site).alias("first_site")).agg(
        bit_or(bit_mask(site)).alias("mask")
    )
    counts_per_bit = array(
        *(F.sum(bit_get("mask", lit(bit_index))) for bit_index in range(BITMAP_WIDTH))
    )
    return (
        by_user.join(bitmaps, "user_name")
        .filter(site < col("first_site") + BITMAP_WIDTH)
        .groupBy("site", "first_site")
        .agg(counts_per_bit.alias("tallies"))
        .select(
            "site", "first_site", posexplode("tallies").alias("place", "shared_users")
        )
        .select(
            "site",
            (col("first_site") + col("place")).alias("other_site"),
            "shared_users",
        )
        .filter((site < col("other_site")) & (col("shared_users") > 0))
    )


def site_migration(visits: DataFrame) -> DataFrame:
    """Count month-over-month user transitions between primary sites, including users who did not switch.

    A user's primary site is their most visited non-null site in a month, with ties broken by site name.
    Only users with a primary site in both the current and the previous month are counted.
    """
    site_visits = visits.filter(col("folder").isNotNull()).withColumn(
        "month_start", trunc("visit_date", "month")
    )
    counts = count_by_key(site_visits, ["user_name", "month_start", "folder"], "visits")
    primary_sites = top_n_per_group(
        counts, ["user_name", "month_start"], ["visits:desc", "folder"], 1
    )
    user_window = date_ordered_window("user_name", "month_start")
    transitions = primary_sites.select(
        "month_start",
        lag("folder").over(user_window).alias("from_folder"),
        col("folder").alias("to_folder"),
        (lag("month_start").over(user_window) == add_months("month_start", -1)).alias(
            "follows"
        ),
    )
    return count_by_key(
        transitions.filter("follows"),
        ["month_start", "from_folder", "to_folder"],
        "user_count",
    )


def traffic_concentration(visits: DataFrame, top_percent: int = 1) -> DataFrame:
    """Compute each site's Gini coefficient of visits per user and the traffic share of its most active users.

    Both are exact and come from a histogram of visits per user, which avoids sorting a site's users.
    For n visits, the histogram has fewer than sqrt(2n) bins.
    """
    bins = histogram(
        count_by_key(visits, ["folder", "user_name"], "visits"), "folder", "visits"
    )
    visits_per_user, bin_users, cumulative_users, total_users = (
        col(name) for name in ("visits", "frequency", "cumulative", "total")
    )
    top_users = least(
        bin_users,
        greatest(
            cumulative_users - total_users + ceil(total_users * top_percent / 100),
            lit(0),
        ),
    )
    visit_count = F.sum(bin_users * visits_per_user)
    return bins.groupBy("folder").agg(
        F.sum(bin_users).alias("user_count"),
        visit_count.alias("visit_count"),
        histogram_percentile("visits", 50).alias("median_visits"),
        (F.sum(top_users * visits_per_user) / visit_count).alias("top_share"),
        (
            F.sum(
                (2 * cumulative_users - bin_users - total_users)
                / total_users
                * bin_users
                * visits_per_user
            )
            / visit_count
        ).alias("gini"),
    )
