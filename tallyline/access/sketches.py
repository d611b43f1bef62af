"""Approximate distinct user counts from stored theta sketches, without rescanning the logs.

Each sketch retains the 16,384 smallest user name hashes and takes at most about 256 KB regardless of
cardinality. Sketches support union, intersection and difference. They are exact up to 16,384 users
and have a standard error of 0.8% above that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    explode,
    grouping_id,
    lit,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

_LG_NOMINAL_ENTRIES = 14


def build_user_sketches(
    visits: DataFrame, per: Sequence[str] = ("folder",)
) -> DataFrame:
    """Compute the exact ``visit_count`` and a ``users`` sketch, grouped by month and the ``per`` columns."""
    return visits.groupBy(*per, trunc("visit_date", "month").alias("month_start")).agg(
        count("*").alias("visit_count"),
        theta_sketch_agg("user_name", _LG_NOMINAL_ENTRIES).alias("users"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Return visits and estimated distinct users per site and month, per site, per month and in total."""
    grain = lit(["site_month", "site", "month", "total"])[grouping_id()]
    estimates = sketches.cube("folder", "month_start").agg(
        grain.alias("grain"),
        F.sum("visit_count").alias("visit_count"),
        theta_sketch_estimate(theta_union_agg("users", _LG_NOMINAL_ENTRIES)).alias(
            "approx_users"
        ),
    )
    return estimates.select(
        "grain", "folder", "month_start", "visit_count", "approx_users"
    )


def estimate_returning_users(sketches: DataFrame) -> DataFrame:
    """Estimate, for each month, how many of the previous month's users returned and how many churned."""
    is_current = col("age") == 0
    exploded = sketches.withColumn("age", explode(lit([0, 1])))
    monthly_sketches = exploded.groupBy(
        add_months("month_start", "age").alias("month_start")
    ).agg(
        theta_union_agg(when(is_current, col("users")), _LG_NOMINAL_ENTRIES).alias(
            "current"
        ),
        theta_union_agg(when(~is_current, col("users")), _LG_NOMINAL_ENTRIES).alias(
            "previous"
        ),
        (bool_or(is_current) & bool_or(~is_current)).alias("has_both"),
    )
    return monthly_sketches.filter("has_both").select(
        "month_start",
        theta_sketch_estimate(theta_intersection("previous", "current")).alias(
            "approx_returning"
        ),
        theta_sketch_estimate(theta_difference("previous", "current")).alias(
            "approx_lost"
        ),
    )
