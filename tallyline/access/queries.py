"""Login analysis queries over the tables in ``data_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline.access import (
    accounts,
    activity,
    audience,
    corrections,
    sketches,
    traffic,
)
from tallyline.access.churn import score_churn
from tallyline.access.forecast import forecast_traffic
from tallyline.access.nowcast import nowcast_visits
from tallyline.layouts import ACCESS_LOG, DAILY_COUNTS
from tallyline.layouts.access import visits
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import read_table


def _read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ACCESS_LOG.table(read_table(spark, data_dir, "access_lines"), "raw_line")


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits(read_table(spark, data_dir, "access_lines"))


def _read_reported_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DAILY_COUNTS.table(read_table(spark, data_dir, "count_lines"), "raw_line")


def _materialize_user_sketches(
    spark: SparkSession, data_dir: str, per: Sequence[str]
) -> DataFrame:
    return materialize(sketches.build_user_sketches(_read_visits(spark, data_dir), per))


def access_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per calendar day after normalizing date formats."""
    return traffic.normalize_dates(_read_access_log(spark, data_dir))


def daily_counts_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate raw logs and other senders' daily counts into one total per date."""
    return traffic.consolidate_daily_counts(
        _read_access_log(spark, data_dir), _read_reported_counts(spark, data_dir)
    )


def user_access_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users globally from least to most active."""
    return activity.rank_users(_read_access_log(spark, data_dir))


def busiest_days_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's ten busiest days, with the top user by traffic on each."""
    return traffic.busiest_days(_read_visits(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per day, split into new, continuing and reactivated."""
    return activity.daily_active_users(_read_visits(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, weekly and monthly active users for each day."""
    return activity.rolling_active_users(_read_visits(spark, data_dir))


def access_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visits and distinct users by week, month, year and in total, per site and overall."""
    return traffic.calendar_rollup(_read_visits(spark, data_dir))


def login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest login streak and longest absence."""
    return activity.login_streaks(_read_visits(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of new users."""
    return activity.cohort_retention(_read_visits(spark, data_dir))


def traffic_spikes_and_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a site's traffic deviates sharply from its baseline for that weekday."""
    return traffic.detect_traffic_anomalies(read_table(spark, data_dir, "access_lines"))


def site_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of sites."""
    return audience.audience_overlap(_read_visits(spark, data_dir))


def access_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full login histories for a deterministic 10% sample of users."""
    return activity.sample_users(_read_visits(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per site and month, and at coarser grains, from materialized sketches."""
    return sketches.estimate_active_users(
        _materialize_user_sketches(spark, data_dir, per=["folder"])
    )


def approx_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate returning and churned users per month from materialized sketches."""
    return sketches.estimate_returning_users(
        _materialize_user_sketches(spark, data_dir, per=[])
    )


def user_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict each recently active user's churn probability for the month containing ``cutoff``."""
    return score_churn(_read_visits(spark, data_dir), cutoff)


def site_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 2)
) -> DataFrame:
    """Forecast each site's daily visits for the four weeks starting at ``cutoff``."""
    return forecast_traffic(_read_visits(spark, data_dir), cutoff)


def user_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per account after normalizing padding, quotes and case in user names."""
    return accounts.normalize_user_names(_read_access_log(spark, data_dir))


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely automated accounts by login frequency or streak length."""
    return accounts.detect_automated_accounts(_read_visits(spark, data_dir))


def site_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between users' most visited sites."""
    return audience.site_migration(_read_visits(spark, data_dir))


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each site's traffic is among its most active users."""
    return audience.traffic_concentration(_read_visits(spark, data_dir))


def user_lifetime_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly survival curve for each yearly cohort of new users."""
    return activity.lifetime_survival(_read_visits(spark, data_dir))


def late_arrival_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's final visit counts for recent days, adjusting for late-arriving data."""
    return nowcast_visits(read_table(spark, data_dir, "access_lines"))


def daily_counts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per date before and after deduplicating files that were listed twice."""
    return corrections.count_deduplicated_lines(_read_access_log(spark, data_dir))


def reported_count_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates for which a sender reported conflicting counts."""
    return corrections.find_conflicting_counts(_read_reported_counts(spark, data_dir))
