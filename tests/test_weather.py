"""Tests for the weather analyses. Input data built in this module is synthetic."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, sqrt

from tallyline.intake.merges import StationDayStore
from tallyline.sources.tables import read_table
from tallyline.weather import queries, series
from tallyline.weather.breaks import adjust_series, find_breaks
from tallyline.weather.climate import year_effects
from tallyline.weather.events import regional_heat_events
from tallyline.weather.models import cluster_climates, predict_next_high
from tallyline.weather.neighbours import estimate_missing_highs, station_networks
from tallyline.weather.precipitation import dry_spells
from tallyline.weather.rarity import return_levels
from tests import brute_force
from tests.support import (
    DAY_SCHEMA,
    STATION_SCHEMA,
    assert_same_rows,
    data_folder,
    make_df,
    rows,
    run_sql,
)

ABSENT = object()


def day(number):
    return date(2019, 12, 30) + timedelta(days=number)


def make_daily_df(spark, highs, low=None):
    return make_df(
        spark,
        [
            ("s", day(n), high, low)
            for n, high in enumerate(highs)
            if high is not ABSENT
        ],
        DAY_SCHEMA,
    )


def test_heat_wave_spans_year_boundary_but_not_missing_day(spark):
    highs = [901, 950, 902, None, 901, 901, ABSENT, 901, 901, 900] + [500] * 62
    assert rows(series.heat_waves(make_daily_df(spark, highs))) == [
        ("s", day(0), day(2), 3, 95.0, 90.0)
    ]


def test_heat_events_match_brute_force_across_antimeridian(spark, as_if_large):
    rng, records = random.Random(14), []
    locations = {
        f"s{n}": (rng.uniform(-12, 12), rng.uniform(-12, 12) % 360 - 180)
        for n in range(24)
    }
    for station in [*locations, "unlisted"]:
        hot_days = {start + n for start in rng.sample(range(97), 3) for n in range(3)}
        records += [
            (station, day(n), 900 + rng.randrange(3) if n in hot_days else 500, None)
            for n in range(100)
        ]
    daily_df = make_df(spark, records, DAY_SCHEMA)
    stations_df = make_df(
        spark,
        [(station, None, None, *coords) for station, coords in locations.items()],
        STATION_SCHEMA,
    )
    waves = [
        wave
        for wave in series.heat_waves(daily_df).collect()
        if wave.station in locations
    ]
    expected = brute_force.heat_events(waves, locations, 5)
    assert 10 < len(expected) < len(waves) - 10
    assert_same_rows(regional_heat_events(daily_df, stations_df), expected)


def test_neighbour_imputation_recovers_peak_within_long_gap(spark):
    true_highs = {day(n): 600 + 200 * (n == 15) + n for n in range(2, 28)}
    gap_dates = [day(n) for n in range(10, 22)]
    records = [
        ("s", obs_date, None if obs_date in gap_dates else high, 0)
        for obs_date, high in true_highs.items()
        if obs_date != gap_dates[0]
    ]
    records += [
        ("hill", obs_date, high - 70 + 400 * (obs_date == day(3)), 0)
        for obs_date, high in true_highs.items()
    ]
    records += [("newcomer", obs_date, 0, 0) for obs_date in [*gap_dates, day(22)]]
    station_rows = [
        (station, None, None, 45.0, 7 + n / 10)
        for n, station in enumerate(["s", "hill", "newcomer"])
    ]
    result_df = estimate_missing_highs(
        make_df(spark, records, DAY_SCHEMA),
        make_df(spark, station_rows, STATION_SCHEMA),
    )
    assert_same_rows(
        result_df.filter("station = 's'"),
        [("s", obs_date, true_highs[obs_date] / 10, 1) for obs_date in gap_dates],
    )


def test_neighbour_imputation_fills_two_month_outage(spark):
    rng = random.Random(11)
    true_highs = {day(n): 600 + rng.randrange(200) for n in range(2, 184)}
    gap_dates = [obs_date for obs_date in true_highs if obs_date.month in (3, 4)]
    records = [
        ("s", obs_date, high, 0)
        for obs_date, high in true_highs.items()
        if obs_date not in gap_dates and obs_date.month < 6
    ]
    for station, offset in (("hill", -70), ("dale", 30)):
        records += [
            (station, obs_date, high + offset + rng.randint(-5, 5), 0)
            for obs_date, high in true_highs.items()
        ]
    station_rows = [
        (station, None, None, 45.0, 7 + n / 10)
        for n, station in enumerate(["s", "hill", "dale"])
    ]
    result_df = estimate_missing_highs(
        make_df(spark, records, DAY_SCHEMA),
        make_df(spark, station_rows, STATION_SCHEMA),
    )
    assert len(gap_dates) == 61
    assert sorted(rows(result_df)) == [
        ("s", obs_date, pytest.approx(true_highs[obs_date] / 10, abs=0.8), 2)
        for obs_date in gap_dates
    ]


def test_outages_are_bounded_by_days_with_readings(spark):
    highs = [
        None,
        None,
        None,
        1,
        ABSENT,
        None,
        ABSENT,
        1,
        ABSENT,
        None,
        1,
        None,
        None,
        None,
    ]
    assert rows(series.outages(make_daily_df(spark, highs))) == [
        ("s", day(4), day(6), 3, 1)
    ]


def test_fill_gaps_interpolates_seven_day_gap_but_not_eight_day_gap(spark):
    filled_df = series.fill_gaps(
        make_daily_df(spark, [0, *[None] * 7, 80, *[ABSENT] * 8, 0])
    )
    expected = [(day(n), float(n), 0 < n < 8) for n in range(9)] + [
        (day(17), 0.0, False)
    ]
    assert_same_rows(filled_df.drop("station", "measure"), expected)


def test_spike_and_stuck_sensor_checks_respect_threshold_boundaries(spark):
    highs = [101, 351, 101, 352, 101, 101, 101, ABSENT, 101, 5, 5, 5, 5]
    flagged_df = series.suspect_readings(make_daily_df(spark, highs, low=5)).select(
        "obs_date", "failed_check"
    )
    assert_same_rows(
        flagged_df, [(day(3), "spike"), *((day(n), "stuck") for n in range(9, 13))]
    )


def test_dry_spell_spans_below_threshold_precipitation_but_not_null_reading(spark):
    precipitation_inches = [0.0, 0.03, 0.0, 0.04, 0.0, 0.0, None, 0.0, 0.0]
    daily_df = make_df(
        spark,
        [("s", day(n), x) for n, x in enumerate(precipitation_inches)],
        "station string, obs_date date, x double",
    )
    assert rows(
        dry_spells(daily_df.withColumnRenamed("x", "precipitation"), min_days=3)
    ) == [("s", day(0), day(2), 3)]


def test_return_levels_recover_known_distribution_despite_spike(spark):
    def gumbel_quantile(probability):
        return 90 - 4 * math.log(-math.log(probability))

    records = [
        (
            "s",
            date(1900 + n, 7, day_of_month),
            int(gumbel_quantile((n + 0.5) / 200) * 10) + 900 * (n == day_of_month == 2),
            None,
        )
        for n in range(200)
        for day_of_month in (1, 2, 3)
    ]
    levels_df = return_levels(make_df(spark, records, DAY_SCHEMA), min_days=2).select(
        "period_years", "temperature"
    )
    assert dict(rows(levels_df)) == {
        years: pytest.approx(gumbel_quantile(1 - 1 / years), abs=0.2)
        for years in (10, 50, 100)
    }


def test_return_levels_exclude_incomplete_winter_only_year(spark):
    def get_100_year_level(records):
        return return_levels(make_df(spark, records, DAY_SCHEMA), periods=[100]).first()

    rng = random.Random(12)
    dates = [date(2010, 1, 1) + timedelta(days=n) for n in range(3652 + 10)]
    highs = [
        int(600 - 250 * math.cos(n / 58.13) + rng.gauss(0, 30))
        for n in range(len(dates))
    ]
    records = [("s", obs_date, high, None) for obs_date, high in zip(dates, highs)]
    baseline = get_100_year_level(records[:-10])
    with_partial_year = get_100_year_level(records)
    assert with_partial_year.temperature == pytest.approx(baseline.temperature)
    assert (
        with_partial_year.year_count,
        baseline.years_set_aside,
        with_partial_year.years_set_aside,
    ) == (10, 0, 1)


def test_analyses_read_merged_station_days_without_raw_lines(
    spark, awkward_dir, tmp_path
):
    StationDayStore(spark, f"{tmp_path}/station_days").merge(
        read_table(spark, awkward_dir, "station_lines"), "all"
    )
    expected = rows(queries.station_yearly_summary(spark, awkward_dir))
    assert_same_rows(queries.station_yearly_summary(spark, str(tmp_path)), expected)


def test_year_effects_match_reference_implementation(spark):
    rng = random.Random(9)
    monthly_means = [
        (f"s{station}", year, month, rng.randrange(200, 800) / 10)
        for station in range(8)
        for year in (1900, *range(2000 + station, 2004 + station))
        for month in (1, 7)
        if rng.random() < 0.7
    ]
    records = [
        (
            station,
            date(year, month, n),
            int(mean * 10 + 0.5) + 10 * n,
            int(mean * 10 + 0.5) - 10 * n,
        )
        for station, year, month, mean in monthly_means
        for n in range(1, rng.randrange(2, 5))
    ]
    records += [
        ("s0", date(2050, 1, 1), 500, None),
        ("s0", date(2001, 1, 31), None, None),
    ]
    assert_same_rows(
        year_effects(make_df(spark, records, DAY_SCHEMA)),
        brute_force.year_effects(monthly_means),
    )


def test_networks_aggregate_extremes_of_transitively_connected_stations(spark):
    locations = {
        "b": (0, 179.7),
        "a": (0, -179.9),
        "c": (0, -179.5),
        "d": (0, -179),
        "e": (95, 0),
        "f": (None, 0),
    }
    stations_df = make_df(
        spark,
        [(station, None, None, *coords) for station, coords in locations.items()],
        STATION_SCHEMA,
    )
    daily_df = make_df(
        spark,
        [("b", day(0), 100, 700), ("c", day(0), None, -50), ("e", day(0), 999, 0)],
        DAY_SCHEMA,
    )
    expected = [(station, "a", 3, 70.0, -5.0) for station in "abc"] + [
        ("d", "d", 1, None, None)
    ]
    assert_same_rows(station_networks(daily_df, stations_df), expected)


def test_networks_match_brute_force_on_full_stations_table(spark):
    data_dir = data_folder("sf0.001")
    valid_stations = run_sql(
        "FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180", data_dir
    ).to_pylist()
    expected = brute_force.networks(
        {s["station"]: (s["latitude"], s["longitude"]) for s in valid_stations}, 50
    )
    network_sizes = Counter(expected.values())
    result_df = queries.station_networks(spark, data_dir).select(
        "station", "network", "network_size"
    )
    assert_same_rows(
        result_df,
        [
            (station, network, network_sizes[network])
            for station, network in expected.items()
        ],
    )


def test_adjust_series_corrects_injected_shifts_without_changing_unaffected_stations(
    spark,
):
    rng = random.Random(10)
    shifts = {
        "a": {date(2022, 3, 1): 4.0, date(2025, 7, 1): -2.5},
        "b": {date(2023, 9, 1): -3.0},
    }
    locations = {station: (45 + n / 10, 7.0) for n, station in enumerate("abcde")} | {
        "remote": (0.0, 0.0)
    }
    records = []
    for obs_date in map(day, range(0, 3000, 2)):
        base_temp = (
            50
            + 20 * math.sin(obs_date.toordinal() / 58.13)
            + rng.gauss(0, 6)
            + 5 * (obs_date.year > 2023)
        )
        for offset, station in enumerate([*locations, "unlisted"]):
            total_shift = sum(
                shift
                for start, shift in shifts.get(station, {}).items()
                if obs_date >= start
            )
            temp_tenths = int(
                (
                    base_temp
                    + offset
                    + total_shift
                    + rng.gauss(0, 1.5)
                    + 60 * (rng.random() < 0.005)
                )
                * 10
            )
            records.append(
                (
                    station,
                    obs_date,
                    temp_tenths + 50,
                    None if rng.random() < 0.05 else temp_tenths - 50,
                )
            )
    stations_df = make_df(
        spark,
        [(station, None, None, *coords) for station, coords in locations.items()],
        STATION_SCHEMA,
    )

    adjusted_rows = adjust_series(
        make_df(spark, records, DAY_SCHEMA), stations_df
    ).collect()

    assert len(adjusted_rows) == len(records)
    for row in adjusted_rows:
        later_shifts = {
            start: shift
            for start, shift in shifts.get(row.station, {}).items()
            if row.obs_date < start
        }
        assert row.next_break == min(later_shifts, default=None)
        assert row.adjustment == pytest.approx(sum(later_shifts.values()), abs=0.6)
        assert row.adjusted_high == row.high + row.adjustment


def test_find_breaks_detects_all_shifts_for_a_station(spark):
    rng = random.Random(13)
    shifts = {date(1953 + 5 * n, 1, 1): (3.0 + n / 4) * (-1) ** n for n in range(12)}
    records = []
    for obs_date in (
        date(year, month, n)
        for year in range(1950, 2012)
        for month in range(1, 13)
        for n in (5, 15, 25)
    ):
        total_shift = sum(shift for start, shift in shifts.items() if obs_date >= start)
        for station in "abcd":
            temp_tenths = int(
                (50 + total_shift * (station == "a") + rng.gauss(0, 0.4)) * 10
            )
            records.append((station, obs_date, temp_tenths, temp_tenths))
    stations_df = make_df(
        spark,
        [(station, None, None, 45 + n / 10, 7.0) for n, station in enumerate("abcd")],
        STATION_SCHEMA,
    )
    actual = sorted(rows(find_breaks(make_df(spark, records, DAY_SCHEMA), stations_df)))
    assert actual == [
        ("a", start, pytest.approx(shift, abs=0.4)) for start, shift in shifts.items()
    ]


def test_climate_clustering_separates_groups_of_unequal_size(spark):
    rng, records = random.Random(11), []
    for climate_id, size in enumerate([1, 40, 3, 12, 1, 5]):
        for station_index in range(size):
            base_temp = climate_id * 200 + rng.randrange(10)
            records += [
                (
                    f"{climate_id}-{station_index}",
                    day(n),
                    base_temp + n,
                    base_temp - 100,
                )
                for n in range(10)
            ]
    records += [("9-too-few", day(n), 0, 0 if n else None) for n in range(10)]
    actual = rows(
        cluster_climates(make_df(spark, records, DAY_SCHEMA)).select(
            "station", "spread", "cluster_no"
        )
    )
    assert len(actual) == 62
    for station, stddev, cluster_id in actual:
        assert int(station[0]) == cluster_id and stddev == pytest.approx(
            np.std(range(10)) / 20
        )


def test_every_sample_station_is_assigned_to_nearest_centroid(spark):
    results = np.array(
        rows(
            queries.station_climate_clusters(spark, data_folder("sf0.01")).drop(
                "station"
            )
        )
    )
    features = results[:, :3]
    cluster_ids = results[:, 3]
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
        == cluster_ids
    ).all()


def test_next_day_high_model_beats_persistence_baseline_on_holdout_years(spark):
    result_df = queries.next_day_high_model(spark, data_folder("sf0.01"))
    rmse_exprs = [
        sqrt(avg((col(name) - col("actual_high")) ** 2))
        for name in ("predicted_high", "previous_high")
    ]
    model_rmse, persistence_rmse = result_df.agg(*rmse_exprs).first()
    assert model_rmse <= 0.97 * persistence_rmse


def test_predictions_do_not_leak_same_day_or_future_data(spark):
    highs = random.Random(12).choices([None, ABSENT, *range(400, 600, 10)], k=200) + [
        500,
        510,
        520,
    ]

    def get_predictions(daily_highs):
        result_df = predict_next_high(
            make_daily_df(spark, daily_highs, low=300), train_before=day(150)
        )
        return rows(
            result_df.filter(col("obs_date") <= day(201)).select(
                "obs_date", "predicted_high"
            )
        )

    expected_dates = [
        day(n)
        for n in range(150, 202)
        if isinstance(highs[n], int) and isinstance(highs[n - 1], int)
    ]
    assert sorted(obs_date for obs_date, _ in get_predictions(highs)) == expected_dates
    assert_same_rows(get_predictions([*highs[:201], 0, None]), get_predictions(highs))
