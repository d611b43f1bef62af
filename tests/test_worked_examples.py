"""Check query output against hand-computed results. All inputs here are synthetic test data."""

import math
from collections.abc import Callable
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallyline.catalog import QUERIES
from tallyline.sources.tables import LINE_SCHEMA, LINE_TABLES
from tests.support import (
    STATION_SCHEMA,
    make_arrow_table,
    assert_same_rows,
    make_file_rows,
    make_station_line,
)

MISSING = "9999.9"


@pytest.fixture
def check(spark, tmp_path) -> Callable[..., None]:
    """Return a helper that runs a query and asserts its output rows. Omitted input tables are empty."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        for table, schema in {
            **dict.fromkeys(LINE_TABLES, LINE_SCHEMA),
            "stations": STATION_SCHEMA,
        }.items():
            pq.write_table(
                make_arrow_table(tables.get(table, []), schema),
                tmp_path / f"{table}.parquet",
            )
        assert_same_rows(QUERIES[query_name](spark, str(tmp_path)), expected)

    return assert_query_result


def jan_date(day: int) -> date:
    return date(2023, 12, 31) + timedelta(days=day)


def folders(**lines_by_folder: list) -> list[tuple]:
    """Build rows for one file per folder, mapping the folder name ``unknown`` to null."""
    names = [None if name == "unknown" else name for name in lines_by_folder]
    return [
        row
        for file_id, (name, lines) in enumerate(zip(names, lines_by_folder.values()), 1)
        for row in make_file_rows(lines, file_id, name)
    ]


def make_login_lines(**days_by_user: list[int]) -> list[str]:
    return [
        f"{user},{jan_date(day)}" for user, days in days_by_user.items() for day in days
    ]


def make_report_rows(*readings: tuple) -> list[tuple]:
    return make_file_rows(make_station_line(*reading) for reading in readings)


def test_keywords_are_words_overrepresented_in_folder(check):
    keyness = 2 * (3 * math.log(1.5) + math.log(0.5))
    expected = [
        ("a", 1, "x", 3, 1.5, 6 * math.log(2)),
        ("b", 1, "y", 1, 0.5, 2 * math.log(2)),
    ]
    lines = folders(a=["x x x the"], b=["the the the y"], unknown=["x x"])
    check(
        "folder_keywords",
        [*expected, ("b", 2, "the", 3, 2.0, keyness)],
        text_lines=lines,
    )


def test_frequency_spectrum_counts_words_by_frequency(check):
    expected = [(1, 2, 0.5, 0.25), (3, 2, 0.5, 0.75)]
    check(
        "word_frequency_spectrum",
        expected,
        text_lines=make_file_rows(["a a b c", None, "a b b A"]),
    )


def test_word_ranking_breaks_ties_by_byte_order(check):
    expected = [(1, "z", 2, 2, 0.5), (2, "B", 1, 3, 0.75), (3, "a", 1, 4, 1.0)]
    check(
        "word_frequency_ranking", expected, text_lines=make_file_rows(["a z\tB", "z"])
    )


def test_top_words_treats_null_folder_as_separate_group(check):
    expected = [
        ("a", 1, "x", 2, 2 / 3, 0.75),
        ("a", 2, "y", 1, 1 / 3, 0.25),
        (None, 1, "x", 1, 1.0, 0.75),
    ]
    check(
        "top_words_per_folder", expected, text_lines=folders(a=["x y x"], unknown=["x"])
    )


def test_normalization_lowercases_and_strips_surrounding_punctuation(check):
    lines = make_file_rows(["«Été» été, été, -- don't DON'T"])
    check("normalized_word_count", [("été", 3, 2), ("don't", 2, 2)], text_lines=lines)


def test_rare_bigrams_are_filtered_out_but_contribute_to_scores(check):
    lines = make_file_rows(["a b"] * 5 + ["a c"] * 3 + ["d c"] * 4 + ["d e"] * 4)
    check("word_collocations", [("a", "b", 5, 1.0)], text_lines=lines)


def test_tf_idf_is_zero_for_word_in_every_file(check):
    expected = [
        (1, "a", 1, 2, 0.0),
        (1, "b", 3, 1, 0.75 * math.log(2)),
        (2, "a", 1, 2, 0.0),
    ]
    check(
        "file_word_weights",
        expected,
        text_lines=folders(x=["a b b b"], y=["a"], z=[" "]),
    )


def test_vocabulary_growth_counts_words_on_first_seen_date(check):
    lines = make_file_rows(["b c c"], 1, at=datetime(2024, 1, 5)) + make_file_rows(
        ["a b a"], 2, at=datetime(2024, 1, 1, 23)
    )
    check(
        "vocabulary_growth",
        [(jan_date(1), 3, 2, 2, 2), (jan_date(5), 3, 2, 1, 3)],
        text_lines=lines,
    )


def test_site_migration_compares_most_visited_sites_in_consecutive_months(check):
    lines = folders(
        a=make_login_lines(mover=[1, 2, 32], torn=[1, 32], absent=[1]),
        b=make_login_lines(mover=[3, 33, 34], torn=[33], absent=[61]),
        unknown=make_login_lines(torn=[34, 35]),
    )
    check(
        "site_migration",
        [(jan_date(32), "a", "b", 1), (jan_date(32), "a", "a", 1)],
        access_lines=lines,
    )


def test_daily_counts_deduplicate_by_file_and_line_number(check):
    first_file_rows = make_file_rows(["u,d", "u,d", "u,e", "cut off"])
    lines = first_file_rows + first_file_rows[1:2] * 2 + make_file_rows(["u,d"], 2)
    check(
        "daily_counts_without_repeats",
        [("d", 5, 3, 2), ("e", 1, 1, 0)],
        access_lines=lines,
    )


def test_user_is_retained_after_30_day_gap_and_reactivated_after_31(check):
    lines = make_file_rows(
        make_login_lines(back=[1, 32], continuing=[2, 32, 32], new=[32])
    )
    expected = [
        (jan_date(1), 1, 1, 1, 0, 0),
        (jan_date(2), 1, 1, 1, 0, 0),
        (jan_date(32), 4, 3, 1, 1, 1),
    ]
    check("daily_active_users", expected, access_lines=lines)


def test_sum_is_null_only_if_final_total_overflows_int64(check):
    int64_max = 2**63 - 1
    counts = [
        f"over\t{int64_max}",
        "over\t1",
        f"back\t{int64_max}",
        "back\t+5",
        "back\t-6",
        f"full\t{int64_max}",
        "zero\t-1",
    ]
    expected = [
        ("over", 0, None, None),
        ("back", 0, int64_max - 1, int64_max - 1),
        ("full", 1, int64_max, None),
        ("zero", 1, -1, 0),
    ]
    tables = {
        "count_lines": make_file_rows(counts),
        "access_lines": make_file_rows(["u,full", "u,zero", "u,log"]),
    }
    check("daily_counts_consolidation", [*expected, ("log", 1, 0, 1)], **tables)


def test_count_conflicts_are_detected_per_sender(check):
    lines = make_file_rows(["d\t5", "d\t9", "e\t1"], 2, "s", datetime(2024, 1, 1))
    lines += make_file_rows(
        ["d\t3", "d\t4", "e\t01"], 1, "s", datetime(2024, 1, 4)
    ) + make_file_rows(["e\t2"], 3, "t")
    check("reported_count_conflicts", [("s", "d", 5, 4, 3, 9, 3)], count_lines=lines)


def test_date_repair_normalizes_formats_without_rolling_over_invalid_dates(check):
    raw_dates = [
        "2024-01-02",
        " 2024-01-02",
        "2024/1/2",
        "20240102",
        "2024-1/2",
        "2023-02-29",
    ]
    check(
        "access_date_repair",
        [(jan_date(2), 4, 3), (None, 2, 0)],
        access_lines=make_file_rows(f"u,{day}" for day in raw_dates),
    )


def test_tied_users_have_same_count_of_less_active_users(check):
    expected = [(1, "", 1, 0), (2, "B", 2, 1), (3, "a", 2, 1)]
    check(
        "user_access_ranking",
        expected,
        access_lines=make_file_rows(["a,x", "a,x", "B,y", "B,z", ",x", "c,"]),
    )


def test_busiest_days_and_top_users_break_ties_by_date_and_name(check):
    expected = [
        ("f", 1, jan_date(1), 2, 2, "a", 1),
        ("f", 2, jan_date(2), 2, 1, "b", 2),
    ]
    check(
        "busiest_days_per_site",
        expected,
        access_lines=make_file_rows(make_login_lines(b=[2, 2, 1], a=[1])),
    )


def test_rolling_windows_span_7_and_30_days(check):
    expected = [
        (jan_date(1), 1, 1, 1, 1.0),
        (jan_date(7), 1, 2, 2, 0.5),
        (jan_date(8), 1, 2, 3, 1 / 3),
    ]
    expected += [(jan_date(30), 1, 1, 4, 0.25), (jan_date(31), 1, 1, 3, 1 / 3)]
    check(
        "rolling_active_users",
        expected,
        access_lines=make_file_rows(make_login_lines(a=[1], b=[7], c=[8], d=[30, 31])),
    )


def test_calendar_rollup_starts_weeks_on_monday_and_counts_distinct_users(check):
    periods = [
        ("week", jan_date(1), 1, 1),
        ("week", jan_date(8), 2, 2),
        ("month", jan_date(1), 3, 2),
        ("year", jan_date(1), 3, 2),
    ]
    periods += [("total", None, 3, 2)]
    expected = [
        (*period[:2], *site, *period[2:])
        for period in periods
        for site in ((True, None), (False, "f"))
    ]
    check(
        "access_calendar_rollup",
        expected,
        access_lines=make_file_rows(make_login_lines(a=[7, 8], b=[8])),
    )


def test_longest_streak_breaks_ties_by_earliest_start(check):
    lines = make_file_rows(make_login_lines(a=[1, 3, 4, 4, 9, 10], b=[5]))
    check(
        "login_streaks",
        [("a", 5, 3, 2, jan_date(3), 4), ("b", 1, 1, 1, jan_date(5), 0)],
        access_lines=lines,
    )


def test_retention_counts_calendar_months(check):
    expected = [
        (jan_date(1), 0, 2, 2, 1.0),
        (jan_date(1), 1, 1, 2, 0.5),
        (jan_date(1), 3, 1, 2, 0.5),
    ]
    check(
        "cohort_retention",
        expected,
        access_lines=make_file_rows(make_login_lines(a=[31, 32, 33], b=[1, 92])),
    )


def test_day_without_traffic_is_flagged_as_drop(check):
    lines = make_file_rows(
        make_login_lines(a=[1, 8, 15] * 5, b=[37] * 5, c=[38] * 4),
        1,
        at=datetime(2024, 1, 1),
    )
    lines += make_file_rows(make_login_lines(d=[39] * 9), 2, at=datetime(2024, 2, 8))
    check(
        "traffic_spikes_and_drops",
        [("f", jan_date(36), 0, 5, "drop"), ("f", jan_date(37), 5, 0, "spike")],
        access_lines=lines,
    )


def test_arrival_delay_profile_reports_percentiles(check):
    lines = make_file_rows(make_login_lines(u=[11, 9, 8, 1]), at=datetime(2024, 1, 10))
    check(
        "arrival_delay_profile",
        [("access_lines", "f", 4, 2, 1, 1, 9, 9)],
        access_lines=lines,
    )


def test_file_audit_reports_only_files_with_missing_or_duplicate_lines(check):
    first, *_, last = make_file_rows("abcde")
    check(
        "input_file_audit",
        [("text_lines", 1, 3, 1, 5, 3)],
        text_lines=[first, last, last, *make_file_rows("aa", 2)],
    )


def test_leap_day_temperature_records_are_tracked_separately(check):
    lines = make_report_rows(
        ("s", "20120229", "40.0", "20.0"),
        ("s", "20160229", "40.0", MISSING),
        ("s", "20190228", "70.0", "00.0"),
        ("s", "20190301", "70.0", "00.0"),
        ("s", "20200229", "40.1", "20.0"),
        ("s", "20200301", "69.0", "-0.1"),
    )
    expected = [
        ("s", date(2020, 2, 29), "high", 40.1, 40.0, 2012),
        ("s", date(2020, 3, 1), "low", -0.1, 0.0, 2019),
    ]
    check("record_breaking_days", expected, station_lines=lines)


def test_neighbour_check_allows_deviation_of_exactly_15_degrees(check):
    highs = {
        "s": ["65.2", "65.3", "99.0"],
        "t": ["50.1", "50.1", "50.0"],
        "u": ["50.3", "50.3", MISSING],
    }
    lines = make_report_rows(
        *(
            (code, jan_date(day), high, MISSING)
            for code in highs
            for day, high in enumerate(highs[code], 1)
        )
    )
    stations = [(code, None, None, 45.0, 7.0) for code in highs]
    check(
        "neighbour_check",
        [("s", jan_date(2), 65.3, 2, 50.2)],
        station_lines=lines,
        stations=stations,
    )


def test_warm_days_and_cold_nights_use_calendar_month_deciles(check):
    july_readings = [
        ("s", date(2020 + day % 2, 7, day), f"{60 + day}.0", f"{max(40 + day, 42)}.0")
        for day in range(1, 11)
    ]
    lines = make_report_rows(*july_readings, ("s", date(2021, 1, 1), "99.0", MISSING))
    check(
        "warm_days_and_cold_nights",
        [("s", 2020, 5, 1, 5, 0), ("s", 2021, 6, 0, 5, 0)],
        station_lines=lines,
    )


def test_precipitation_excludes_missing_and_superseded_readings(check):
    amounts = [
        (1, "9.00G"),
        (1, "0.04G"),
        (2, "0.03"),
        (3, "99.99"),
        (4, "1.25I"),
        (32, "99.99"),
    ]
    lines = make_report_rows(
        *(("s", jan_date(day), "50.0", "40.0", f" {inches}") for day, inches in amounts)
    )
    check(
        "monthly_precipitation",
        [("s", jan_date(1), 3, 2, 1.32, 1.25)],
        station_lines=lines,
    )


def test_archive_sentinel_values_are_not_flagged_as_inverted_or_conflicting(check):
    records = [
        "1 50 10",
        "1 50.0 99999.0",
        "2 5 6",
        "3 50 10",
        "3 50 11",
        "4 NULL NULL",
        "5 cut",
    ]
    check(
        "archive_extremes_audit",
        [("f", 4, 1, 1, 1)],
        extremes_lines=make_file_rows(records),
    )


def test_yearly_extremes_combine_archives_and_truncated_readings(check):
    tables = {
        "station_lines": make_report_rows(("s", jan_date(1), "45.7", MISSING)),
        "extremes_lines": make_file_rows(["2024 -3.5 45.2", "1930 999 NULL"]),
    }
    check(
        "yearly_extremes_consolidation",
        [("2024", 45.2, -3.5, 3), ("1930", None, None, 0)],
        **tables,
    )


def test_correction_restates_yearly_extremes(check):
    lines = make_report_rows(
        ("s", jan_date(1), "90.0", "30.0"),
        ("s", jan_date(1), MISSING, "30.0"),
        *[("s", jan_date(2), "50.0", "20.0")] * 2,
    )
    check(
        "yearly_extremes_restatement",
        [("s", 2024, 1, 90.0, 20.0, 50.0, 20.0)],
        station_lines=lines,
    )


def test_truncating_reading_can_drop_digit(check):
    lines = make_report_rows(
        ("s", jan_date(1), "45.7*", "-100.3"), ("s", jan_date(1), "5.3", MISSING)
    )
    check(
        "truncation_audit",
        [(2024, 45.7, -100.3, 45.0, -10.0, 3, 2, 90.3)],
        station_lines=lines,
    )


def test_frost_threshold_is_exclusive_and_hot_threshold_is_inclusive(check):
    lines = make_report_rows(
        ("s", jan_date(1), "90.0", "50.0"),
        ("s", jan_date(2), "90.0", "32.0"),
        ("s", jan_date(3), MISSING, "31.9"),
    )
    check(
        "station_yearly_summary",
        [("s", 2024, 3, 90.0, jan_date(1), 31.9, jan_date(3), 1, 2, 4.0, 5.0)],
        station_lines=lines,
    )


def test_record_holder_ranking_breaks_ties_by_earliest_date(check):
    expected = [
        (2024, "hottest", 1, "t", None, None, 80.0, jan_date(1)),
        (2024, "hottest", 2, "s", "Hill", "NO", 80.0, jan_date(2)),
        (2024, "coldest", 1, "s", "Hill", "NO", 10.0, jan_date(2)),
        (2024, "coldest", 2, "t", None, None, 20.0, jan_date(1)),
    ]
    lines = make_report_rows(
        ("s", jan_date(2), "80.0", "10.0"),
        ("t", jan_date(1), "20.0", "80.0"),
        ("u", jan_date(1), MISSING, MISSING),
    )
    check(
        "yearly_record_holders",
        expected,
        station_lines=lines,
        stations=[("s", "Hill", "NO")],
    )


def test_unmatched_stations_are_grouped_under_null_country(check):
    matched = (1, 1, 80.0, 10.0)
    unmatched = (1, 1, None, None)
    combined = (2, 2, 80.0, 10.0)
    expected = [
        ("country_year", "NO", 2024, *matched),
        ("country_year", None, 2024, *unmatched),
    ]
    expected += [("country", "NO", None, *matched), ("country", None, None, *unmatched)]
    expected += [("year", None, 2024, *combined), ("total", None, None, *combined)]
    lines = make_report_rows(
        ("s", jan_date(1), "80.0", "10.0"), ("t", jan_date(1), MISSING, MISSING)
    )
    check(
        "country_extremes_rollup",
        expected,
        station_lines=lines,
        stations=[("s", None, "NO")],
    )


def test_monthly_normal_weights_years_equally(check):
    lines = make_report_rows(
        ("s", "20230101", "30.0", "10.0"),
        ("s", jan_date(1), "40.0", "20.0"),
        ("s", jan_date(2), "44.0", "24.0"),
    )
    expected = [
        ("s", date(2023, 1, 1), 1, 20.0, 26.0, -6.0),
        ("s", jan_date(1), 2, 32.0, 26.0, 6.0),
    ]
    check("monthly_temperature_anomalies", expected, station_lines=lines)


def test_warming_trend_requires_twelve_months(check):
    station_year_offsets = [
        (code, offset)
        for code, count in (("s", 12), ("t", 11))
        for offset in range(count)
    ]
    lines = make_report_rows(
        *(
            (code, date(2000 + offset, 7, 1), f"{60 + offset}.0", "40.0")
            for code, offset in station_year_offsets
        )
    )
    check("station_warming_trend", [("s", 12, 2000, 2011, 5.0)], station_lines=lines)


def test_grid_cells_are_weighted_by_area(check):
    baseline_readings = [
        (code, day, "50.0", "50.0")
        for code, day in (("s", "20230101"), ("t", "20230101"), ("t", jan_date(1)))
    ]
    lines = make_report_rows(*baseline_readings, ("s", jan_date(1), "52.0", "52.0"))
    equator_weight = math.cos(math.radians(2.5))
    pole_weight = math.cos(math.radians(87.5))
    expected = [
        (2023, 2, -equator_weight / (equator_weight + pole_weight)),
        (2024, 2, equator_weight / (equator_weight + pole_weight)),
    ]
    stations = [("s", None, None, 0.0, 180.0), ("t", None, None, 90.0, 0.0)]
    check("gridded_yearly_anomaly", expected, station_lines=lines, stations=stations)
