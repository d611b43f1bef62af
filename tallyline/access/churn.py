"""Next-month churn prediction for recently active users."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    bool_and,
    col,
    count,
    datediff,
    explode,
    last_day,
    lit,
    log,
    log1p,
    months_between,
    trunc,
    when,
)

from tallyline.functions.bits import bit_mask
from tallyline.operators.aggregate import sum_if
from tallyline.operators.learning import fit_logistic
from tallyline.sources.scratch import checkpoint

_ACTIVE_MONTHS = 2


def score_churn(
    visits: DataFrame, target_month: date, training_months: int = 6
) -> DataFrame:
    """Predict the probability of no visits in ``target_month`` for each user active in the prior two months.

    A logistic regression is trained on snapshots at the start of each of the preceding ``training_months``
    months, whose labels are known at prediction time. Visits from ``target_month`` onward affect only the
    ``churned`` column, which is included for evaluation.
    """
    histories = checkpoint(
        _build_user_histories(visits, target_month.replace(day=1), training_months)
    )
    score = fit_logistic(
        histories.filter(col("months_back") > 0), _feature_columns(), col("churned")
    )
    scoring_set = histories.filter(col("months_back") == 0)
    return scoring_set.select(
        "user_name", "active_days", "last_visit", "churned", score.alias("churn_score")
    )


def _build_user_histories(
    visits: DataFrame, target_month: date, training_months: int
) -> DataFrame:
    """Build point-in-time activity aggregates and a churn label for each recently active user at each cutoff."""
    visit_date = col("visit_date")
    user_months = visits.groupBy(
        "user_name", trunc(visit_date, "month").alias("month")
    ).agg(
        bit_or(bit_mask(datediff(last_day(visit_date), visit_date))).alias(
            "days_from_end"
        ),
        count("*").alias("visits"),
        F.min(visit_date).alias("first"),
        F.max(visit_date).alias("last"),
    )
    month_lag = col("months_ago") - col("months_back")
    active_days = bit_count("days_from_end")
    is_before_cutoff = month_lag >= 1
    is_recent = month_lag.between(1, _ACTIVE_MONTHS)
    # Repartition by user before exploding by cutoff, so the exploded rows are never shuffled.
    return (
        user_months.withColumn(
            "months_ago", months_between(lit(target_month), "month").cast("int")
        )
        .repartition("user_name")
        .withColumn("months_back", explode(lit(list(range(training_months + 1)))))
        .groupBy("user_name", "months_back")
        .agg(
            sum_if(is_recent, active_days).cast("int").alias("active_days"),
            sum_if(
                month_lag == 1, bit_count(col("days_from_end").bitwiseAND(2**14 - 1))
            ).alias("fortnight_days"),
            sum_if(is_before_cutoff, active_days).alias("lifetime_days"),
            sum_if(is_recent, "visits").alias("recent_visits"),
            F.min(when(is_before_cutoff, col("first"))).alias("first_visit"),
            F.max(when(is_before_cutoff, col("last"))).alias("last_visit"),
            bool_and(month_lag != 0).alias("churned"),
        )
        .filter(col("active_days") > 0)
        .withColumn("cutoff", add_months(lit(target_month), -col("months_back")))
    )


def _feature_columns() -> list[Column]:
    recency = datediff("cutoff", "last_visit")
    tenure = datediff("cutoff", "first_visit")
    missed_active_days = recency * col("lifetime_days") / tenure
    count_columns = ("active_days", "fortnight_days", "lifetime_days", "recent_visits")
    return [
        recency,
        log(recency),
        log(tenure),
        log1p(missed_active_days),
        *map(log1p, count_columns),
    ]
