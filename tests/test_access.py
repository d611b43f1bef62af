"""Tests for the login analytics. Inputs built in this module are synthetic."""

import math
import random
from collections import Counter
from datetime import date, datetime, time, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit, to_date

from tallyline.access import queries, sketches
from tallyline.access.accounts import detect_automated_accounts, normalize_user_names
from tallyline.access.activity import (
    lifetime_survival,
    sample_users,
    count_daily_user_visits,
)
from tallyline.access.audience import audience_overlap, traffic_concentration
from tallyline.access.churn import score_churn
from tallyline.access.forecast import forecast_traffic
from tallyline.access.nowcast import nowcast_visits
from tallyline.access.traffic import calendar_rollup
from tallyline.layouts.access import visits
from tallyline.sources.tables import read_table
from tests.support import (
    VISIT_SCHEMA,
    assert_same_rows,
    data_folder,
    make_file_rows,
    make_df,
    make_line_table,
    rows,
)

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


def make_visits_df(spark, folder, visit_date, user_ids):
    user_col = concat(lit("u"), "id").alias("user_name")
    folder_col = lit(folder).cast("string").alias("folder")
    return spark.range(user_ids.start, user_ids.stop).select(
        folder_col, user_col, lit(visit_date).alias("visit_date")
    )


def date_after(days):
    return JANUARY + timedelta(days=days)


def make_login_rows(users, day_offset, delay=1):
    return make_file_rows(
        [f"{user},{date_after(day_offset)}" for user in users],
        at=datetime.combine(date_after(day_offset + delay), time()),
    )


def mean_squared_error(df, error_col):
    return df.agg(avg(error_col * error_col)).first()[0]


@pytest.fixture
def crowds(spark):
    january_df = make_visits_df(spark, "a", JANUARY, range(100_000)).union(
        make_visits_df(spark, None, JANUARY, range(90_000, 120_000))
    )
    return january_df.union(
        make_visits_df(spark, "a", FEBRUARY, range(80_000, 200_000))
    ).union(make_visits_df(spark, None, APRIL, range(2)))


def test_audience_overlap_is_exact_when_sites_exceed_one_bitmask(spark, as_if_large):
    rng = random.Random(8)
    audiences = {
        f"site{n:03d}": {f"u{rng.randrange(60)}" for _ in range(4)} for n in range(140)
    }
    for site in list(audiences)[::2]:
        audiences[site].add("monitor")
    records = [
        (site, user, JANUARY) for site, users in audiences.items() for user in users
    ] * 2
    expected = [
        (
            site_a,
            site_b,
            len(users_a),
            len(users_b),
            len(users_a & users_b),
            len(users_a & users_b) / len(users_a | users_b),
        )
        for (site_a, users_a), (site_b, users_b) in combinations(audiences.items(), 2)
        if users_a & users_b
    ]
    assert_same_rows(
        audience_overlap(
            make_df(spark, [*records, (None, "u1", JANUARY)], VISIT_SCHEMA)
        ),
        expected,
    )


def test_active_user_estimates_are_within_tolerance_at_every_grain(crowds):
    estimates = {
        row[:3]: row[3:]
        for row in rows(
            sketches.estimate_active_users(sketches.build_user_sketches(crowds))
        )
    }
    exact_counts = {
        ("site_month", "a", JANUARY): (100_000, 100_000),
        ("site_month", "a", FEBRUARY): (120_000, 120_000),
        ("site_month", None, JANUARY): (30_000, 30_000),
        ("site_month", None, APRIL): (2, 2),
        ("site", "a", None): (220_000, 200_000),
        ("site", None, None): (30_002, 30_002),
        ("month", None, JANUARY): (130_000, 120_000),
        ("month", None, FEBRUARY): (120_000, 120_000),
        ("month", None, APRIL): (2, 2),
        ("total", None, None): (250_002, 200_000),
    }
    assert estimates == {
        key: (visit_count, pytest.approx(user_count, rel=0.05))
        for key, (visit_count, user_count) in exact_counts.items()
    }


def test_estimates_are_unaffected_by_duplicates_and_partitioning(crowds):
    def collect_estimates(df):
        return rows(
            sketches.estimate_active_users(sketches.build_user_sketches(df)).drop(
                "visit_count"
            )
        )

    assert_same_rows(
        collect_estimates(crowds.union(crowds).repartition(3)),
        collect_estimates(crowds.coalesce(1)),
    )


def test_returning_users_are_estimated_only_for_consecutive_months(crowds):
    actual = rows(
        sketches.estimate_returning_users(sketches.build_user_sketches(crowds, per=[]))
    )
    assert actual == [
        (FEBRUARY, pytest.approx(40_000, abs=4000), pytest.approx(80_000, abs=4000))
    ]


def test_user_sampling_keeps_full_histories_and_is_independent_of_other_rows(spark):
    january_df = make_visits_df(spark, "a", JANUARY, range(10_000))
    april_df = make_visits_df(spark, None, APRIL, range(5000))
    all_visits_df = january_df.union(april_df).union(april_df)
    sampled_users = {name for name, *_ in rows(sample_users(january_df))}
    assert abs(len(sampled_users) - 1000) <= 150
    assert_same_rows(
        sample_users(all_visits_df),
        [
            row
            for row in rows(count_daily_user_visits(all_visits_df))
            if row[0] in sampled_users
        ],
    )


def test_churn_features_and_labels_respect_month_boundaries(spark):
    days_by_user = {
        "a": [(8, 31)],
        "b": [(9, 1), (9, 1), (10, 31), (12, 1)],
        "c": [(10, 5), (11, 30)],
        "d": [(11, 1)],
    }
    records = [
        (None, user, date(2024, *day))
        for user, days in days_by_user.items()
        for day in days
    ]
    scored_df = score_churn(make_df(spark, records, VISIT_SCHEMA), date(2024, 11, 1))
    expected = [("b", 2, date(2024, 10, 31), True), ("c", 1, date(2024, 10, 5), False)]
    assert_same_rows(
        scored_df.filter(col("churn_score").between(0, 1)).drop("churn_score"), expected
    )


def test_churn_scores_beat_base_rate_without_data_leakage(spark):
    scored_df = queries.user_churn_model(spark, data_folder("sf0.01"))
    label_col = col("churned").cast("int")
    base_rate = scored_df.agg(avg(label_col)).first()[0]
    assert mean_squared_error(
        scored_df, col("churn_score") - label_col
    ) <= 0.9 * base_rate * (1 - base_rate)

    cutoff = date(2024, 11, 1)
    history_df = visits(
        read_table(spark, data_folder("sf0.01"), "access_lines")
    ).filter(col("visit_date") < cutoff)
    assert_same_rows(
        score_churn(history_df, cutoff).drop("churned"), rows(scored_df.drop("churned"))
    )


def test_forecast_follows_weekly_seasonality_and_covers_horizon_for_known_sites(spark):
    cutoff = date(2024, 12, 2)
    weekday_counts = [9, 8, 8, 7, 6, 0, 2]
    records = [
        ("steady", "u", cutoff + timedelta(days=n))
        for n in range(-140, 3)
        for _ in range(weekday_counts[n % 7])
    ]
    records += [
        ("closed", "u", date(1970, 1, 1)),
        ("new", "u", cutoff),
        (None, "u", JANUARY),
    ]
    actual = rows(
        forecast_traffic(make_df(spark, records, VISIT_SCHEMA), cutoff).orderBy(
            "folder", "visit_date"
        )
    )
    horizon = [
        (n, cutoff + timedelta(days=n), weekday_counts[n % 7]) for n in range(28)
    ]
    expected = [
        ("closed", day, 0, 0, pytest.approx(0, abs=0.1)) for _, day, _ in horizon
    ]
    expected += [
        ("steady", day, baseline * (n < 3), baseline, pytest.approx(baseline, abs=0.1))
        for n, day, baseline in horizon
    ]
    assert actual == expected


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark):
    forecast_df = queries.site_traffic_forecast(spark, data_folder("sf0.01"))
    actual_col = col("actual_count")
    model_mse, naive_mse = (
        mean_squared_error(forecast_df, col(name) - actual_col)
        for name in ("forecast", "naive_count")
    )
    assert math.sqrt(model_mse / naive_mse) < 0.9

    cutoff = date(2024, 12, 2)
    history_df = visits(
        read_table(spark, data_folder("sf0.01"), "access_lines")
    ).filter(col("visit_date") < cutoff)
    assert_same_rows(
        forecast_traffic(history_df, cutoff).drop("actual_count"),
        rows(forecast_df.drop("actual_count")),
    )


def test_forecast_trains_on_full_history(spark):
    cutoff = date(2024, 12, 2)
    recent_records = [("young", "u", cutoff - timedelta(days=1))] * 10
    old_growth_records = [
        ("old", "u", cutoff - timedelta(weeks=200 - n, days=1))
        for n in range(30)
        for _ in range(10 + n)
    ]
    recent_only_df, full_history_df = (
        forecast_traffic(make_df(spark, records, VISIT_SCHEMA), cutoff)
        for records in (recent_records, recent_records + old_growth_records)
    )
    recent_only_total, full_history_total = (
        df.filter("folder = 'young'").agg(F.sum("forecast")).first()[0]
        for df in (recent_only_df, full_history_df)
    )
    assert (
        recent_only_total == pytest.approx(40)
        and abs(full_history_total - recent_only_total) > 1
    )


def test_name_normalization_merges_variants_but_preserves_inner_whitespace(spark):
    names = ["Ann", "Ann", " ANN\t", '" ann"', "a nn", '""', " "]
    normalized_df = normalize_user_names(
        make_df(spark, [(name,) for name in names], "user_name string")
    )
    assert_same_rows(
        normalized_df, [("ann", "Ann", 3, 4, 2), ("a nn", "a nn", 1, 1, 0)]
    )


def test_detects_automated_accounts_by_visit_rate_or_streak_length(spark):
    records = [("a", "steady", date_after(n)) for n in range(100)] + [
        ("a", "keen", date_after(n)) for n in range(150) if n != 99
    ]
    records += [(None, "burst", JANUARY)] * 60 + [
        ("a", f"u{n}", JANUARY) for n in range(20)
    ]
    flagged_df = detect_automated_accounts(
        make_df(spark, records, VISIT_SCHEMA)
    ).select("user_name", "heavy", "tireless")
    assert_same_rows(flagged_df, [("steady", False, True), ("burst", True, False)])


def test_concentration_is_zero_for_uniform_traffic_and_high_for_dominant_user(spark):
    records = [
        (site, f"u{n}", JANUARY) for site in ("even", None) for n in range(4)
    ] + [(None, "u0", APRIL)] * 96
    expected = [("even", 4, 4, 1, 0.25, 0.0), (None, 4, 100, 1, 0.97, 0.72)]
    assert_same_rows(
        traffic_concentration(make_df(spark, records, VISIT_SCHEMA)), expected
    )


def test_censored_users_do_not_lower_survival_curve(spark):
    files = (
        make_login_rows("abc", 0),
        make_login_rows("b", 14),
        make_login_rows("cd", 100),
        make_login_rows("a", -9000, delay=9001),
    )
    expected = [
        (2024, 0, 4, 1, 0.75, 1),
        (2024, 2, 2, 1, 0.375, 1),
        (2024, 14, 1, 0, 0.375, 1),
    ]
    assert_same_rows(
        lifetime_survival(visits(make_line_table(spark, *files)), max_delay=90),
        expected,
    )


def test_lifetime_includes_late_arriving_visits_by_default(spark):
    lines_df = make_line_table(
        spark, make_login_rows("a", 0), make_login_rows("a", 21, delay=200)
    )
    assert rows(lifetime_survival(visits(lines_df))) == [(2024, 3, 1, 1, 0.0)]


def test_nowcast_recovers_final_count_for_steady_traffic(spark):
    files = [make_login_rows("abc", day) for day in range(20)] + [
        make_login_rows("d", day, delay=3) for day in range(18)
    ]
    nowcast_df = nowcast_visits(make_line_table(spark, *files), settle_days=4).drop(
        "folder"
    )
    expected = [
        (date_after(17), 4, 1.0, 4.0),
        (date_after(18), 3, 0.75, 4.0),
        (date_after(19), 3, 0.75, 4.0),
    ]
    assert_same_rows(nowcast_df, [*expected, (date_after(20), 0, 0.0, 4.0)])


def test_visit_arriving_200_days_late_lowers_nowcast_completeness(spark):
    lines_df = make_line_table(
        spark,
        make_login_rows("abc", 0),
        make_login_rows("d", 0, delay=200),
        make_login_rows("abc", 159),
    )
    assert rows(nowcast_visits(lines_df).filter("visit_count > 0")) == [
        ("f", date_after(159), 3, 0.75, 4.0)
    ]


@pytest.mark.parametrize("month", [2, 4, 6, 8, 10])
def test_nowcast_beats_observed_counts_in_backtest(spark, month):
    lines_df = read_table(spark, data_folder("sf0.1"), "access_lines")
    final_counts = Counter(
        {
            (site, day): n
            for site, day, n in rows(
                visits(lines_df).groupBy("folder", "visit_date").count()
            )
        }
    )
    nowcast_rows = nowcast_visits(
        lines_df.filter(to_date("arrived_at") <= date(2024, month, 15))
    ).collect()
    assert len(nowcast_rows) == 42 * len({site for site, _ in final_counts})
    # Exclude the last day: none of its data has arrived yet, so the baseline would be too easy to beat.
    evaluation_rows = [
        row for row in nowcast_rows if row.visit_date < date(2024, month, 15)
    ]
    nowcast_sse, observed_sse = (
        sum(
            (row[name] - final_counts[row.folder, row.visit_date]) ** 2
            for row in evaluation_rows
        )
        for name in ("expected_count", "visit_count")
    )
    assert nowcast_sse < observed_sse


def test_rollup_does_not_expand_rows_before_shuffle_and_sort_by_user(spark, capsys):
    calendar_rollup(
        make_df(spark, [("f", "u", JANUARY), ("g", "v", APRIL)], VISIT_SCHEMA)
    ).explain()
    post_sort_plan, pre_sort_plan = capsys.readouterr().out.split("- Sort [")
    assert "Generate" not in pre_sort_plan and "Expand" not in pre_sort_plan
    assert not any(
        "Exchange" in node and "user_name" in node
        for node in post_sort_plan.splitlines()
    )


def test_rollup_counts_distinct_users_across_sites_with_nulls_and_duplicates(
    spark, as_if_large
):
    rng = random.Random(0)
    sites = [None, "", "f", "g"]
    day_offsets = [-400, -33, -31, -1, 0, 30, 31, 364, 365, 366]
    records = [
        (
            rng.choice(sites),
            f"u{rng.randrange(12)}",
            date_after(rng.choice(day_offsets)),
        )
        for _ in range(60)
    ]
    files = [
        make_file_rows([f"{user},{day}"], file_id, site)
        for file_id, (site, user, day) in enumerate(records)
    ]
    # Deliberately malformed: none of these lines parses as a visit.
    malformed_rows = make_file_rows(
        [None, "", "u0", ",2024-01-01", "u0,2024-02-30"], len(records), "h"
    )

    users_by_group = {}
    for site, user, day in records + records[:20]:
        week_start = day - timedelta(days=day.weekday())
        periods = {
            "week": week_start,
            "month": day.replace(day=1),
            "year": date(day.year, 1, 1),
            "total": None,
        }
        for period, scope in product(periods.items(), [(False, site), (True, None)]):
            users_by_group.setdefault((*period, *scope), []).append(user)
    rollup_df = calendar_rollup(
        visits(make_line_table(spark, *files, *files[:20], malformed_rows))
    )
    assert_same_rows(
        rollup_df,
        [(*key, len(names), len(set(names))) for key, names in users_by_group.items()],
    )
    assert rows(calendar_rollup(visits(make_line_table(spark, malformed_rows)))) == []
