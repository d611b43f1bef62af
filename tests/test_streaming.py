"""Tests for the streaming jobs, using synthetic input data that includes deliberately malformed lines."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tallyline.sources.scratch import cached
from tallyline.sources.tables import read_table
from tallyline.streaming import (
    STREAMS,
    DailyVisitStream,
    DeliveryMonitorStream,
    RecordAlertStream,
    SessionStream,
    StationStatusStream,
    TrendingWordStream,
    WordCountStream,
    YearlyExtremesStream,
    read_line_stream,
)
from tests.support import (
    STATION_SCHEMA,
    SimulatedCrash,
    assert_same_rows,
    make_file_rows,
    make_df,
    make_line_table,
    rows,
    make_station_line,
)


def may_date(day):
    return date(2024, 5, day)


def make_arrival_rows(day, lines):
    return make_file_rows(lines, file_id=100 - day, at=datetime(2024, 5, day, 6))


def feed(job, *batches):
    """Write one landing file per batch, process them in a single stream run, and return the result."""
    for batch in batches:
        make_line_table(job.spark, batch).coalesce(1).write.parquet(
            f"{job.root}/landing", mode="append"
        )
    job.drain(read_line_stream(job.spark, f"{job.root}/landing", max_files=1))
    return job.result()


def test_word_counts_include_arbitrarily_late_lines(spark, tmp_path):
    counts_df = feed(
        WordCountStream(spark, str(tmp_path)),
        make_arrival_rows(30, ["a b", None]),
        make_arrival_rows(1, ["b c"]) * 2,
    )
    assert_same_rows(
        counts_df,
        [("a", 1, may_date(30)), ("b", 3, may_date(30)), ("c", 2, may_date(1))],
    )


def test_word_counts_are_consistent_before_and_after_compaction(spark, tmp_path):
    job = WordCountStream(spark, str(tmp_path), fold_every=2)
    assert rows(
        feed(job, make_arrival_rows(1, ["a"]), make_arrival_rows(2, ["a"]))
    ) == [("a", 2, may_date(2))]
    assert job.counts.read().count() == 2
    assert (
        rows(feed(job, make_arrival_rows(3, ["a"])))
        == rows(job.counts.read())
        == [("a", 3, may_date(3))]
    )


def test_late_data_also_updates_following_week_trend(spark, tmp_path):
    batches = (
        make_arrival_rows(13, ["a a b"]),
        make_arrival_rows(12, ["a a"]),
        make_arrival_rows(27, ["a"]),
        [],
    )
    assert_same_rows(
        feed(TrendingWordStream(spark, str(tmp_path)), *batches),
        [
            (may_date(6), 1, "a", 2, 0, 1.2),
            (may_date(13), 1, "b", 1, 0, 1.1),
            (may_date(27), 1, "a", 1, 0, 1.1),
        ],
    )


def test_redelivered_lines_are_deduplicated_across_batches(spark, tmp_path):
    job = DailyVisitStream(spark, str(tmp_path))
    first_batch = make_arrival_rows(4, ["u,2024-05-01", "u,2024-05-01", "user,date"])
    feed(job, first_batch * 2)
    assert rows(feed(job, first_batch + make_arrival_rows(5, ["v,2024-05-01"]))) == [
        (may_date(1), 2, 1)
    ]
    assert rows(job.late.read().select("user_name")) == [("v",)]
    assert rows(job.rejects.read().select("raw_line")) == [("user,date",)]


def test_out_of_order_lines_are_counted_exactly_once(spark, tmp_path):
    old_rows = make_file_rows(["u,2020-01-01"] * 130, at=datetime(2020, 1, 2))
    counts_df = feed(
        DailyVisitStream(spark, str(tmp_path)),
        old_rows[:70],
        make_arrival_rows(2, ["u,2024-05-01"]),
        old_rows[60:] * 3,
    )
    assert_same_rows(counts_df, [(date(2020, 1, 1), 130, 0), (may_date(1), 1, 0)])


def test_batch_is_cached_twice_only_when_arrival_dates_overlap_earlier_batches(
    spark, tmp_path, monkeypatch
):
    job = DailyVisitStream(spark, str(tmp_path))
    cached_dfs = []

    def cache_spy(df):
        cached_dfs.append(df)
        return cached(df)

    monkeypatch.setattr("tallyline.streaming.access.cached", cache_spy)
    for day, expected_cache_calls in ((1, 1), (3, 1), (2, 1), (2, 2)):
        cached_dfs.clear()
        feed(job, make_arrival_rows(day, ["u,2024-05-01"]))
        assert len(cached_dfs) == expected_cache_calls
    assert rows(job.result()) == [(may_date(1), 3, 0)]


@pytest.mark.parametrize("earlier_days", [[], [8], [9]])
def test_edge_case_lines_are_handled_consistently_for_new_and_seen_dates(
    spark, tmp_path, earlier_days
):
    job = DailyVisitStream(spark, str(tmp_path))
    arrived_at = datetime(2024, 5, 9)
    edge_case_rows = make_file_rows(
        ["u,2024-05-09", "u,2024-05-01", None, "", ",2024-05-09"], 1, None, arrived_at
    )
    edge_case_rows += [
        (2, None, "f", arrived_at, text)
        for text in ("u,2024-05-02", "u,2024-05-07", "cut off")
    ]
    edge_case_rows += [
        (None, 1, "f", arrived_at, "u,2024-05-09"),
        (3, 1, "f", None, "v,2024-05-09"),
    ]
    counts_df = feed(
        job,
        *(make_arrival_rows(day, ["u,2024-05-09"]) for day in earlier_days),
        [],
        edge_case_rows * 2,
    )
    assert_same_rows(
        counts_df, [(may_date(1), 0, 1), (may_date(9), 2 + len(earlier_days), 1)]
    )
    assert_same_rows(
        job.late.read().select("raw_line"), [("u,2024-05-01",), ("v,2024-05-09",)]
    )
    assert_same_rows(
        job.rejects.read().select("raw_line"), [(None,), ("",), (",2024-05-09",)]
    )


def test_monitor_aggregates_daily_totals_across_batches(spark, configure, tmp_path):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    job = DeliveryMonitorStream(spark, str(tmp_path))
    arrival_times = (
        datetime(2024, 5, 1),
        datetime(2024, 5, 1, 23, 59),
        datetime(2024, 5, 20),
    )
    daily_df = feed(
        job,
        *(
            make_file_rows(["u,d", None], n, None, arrived_at)
            for n, arrived_at in enumerate(arrival_times)
        ),
    )
    assert_same_rows(
        daily_df,
        [
            (None, may_date(1), 4, 2, arrival_times[1], 0, False),
            (None, may_date(20), 2, 1, arrival_times[2], 0, False),
        ],
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_monitor_counts_all_lines_and_flags_stale_source_despite_future_timestamp(
    spark, tmp_path, direction
):
    def make_daily_rows(folder, days):
        return [
            row
            for day in days
            for row in make_file_rows(["u,d"], day, folder, datetime(2024, 5, day))
        ]

    batches = [
        make_file_rows(["u,d"], 0, "steady", datetime(2042, 5, 1)),
        make_daily_rows("steady", range(1, 8)),
    ]
    daily_df = feed(
        DeliveryMonitorStream(spark, str(tmp_path)),
        *[*batches, make_daily_rows("broken", range(1, 5))][::direction],
    )
    assert daily_df.agg(F.sum("line_count")).first()[0] == 12
    assert rows(
        daily_df.filter("silent").select("folder", "arrival_date", "missed_days")
    ) == [("broken", may_date(4), 4)]


def test_record_alert_candidates_are_partially_aggregated_before_shuffle(
    spark, awkward_dir, as_if_large, tmp_path, capsys
):
    job = RecordAlertStream(spark, str(tmp_path))
    job.records.append(make_df(spark, [("s", "high", 500)], job.records.schema))
    job.challengers(
        job.transform(read_table(spark, awkward_dir, "station_lines"))
    ).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert "partial_min" in plan_above_scan.rpartition("Exchange")[2]


def test_late_visit_merges_two_sessions_across_months(spark, tmp_path):
    job = SessionStream(spark, str(tmp_path))
    assert (
        feed(
            job,
            make_arrival_rows(4, ["u,2024-04-28", "u,2024-05-04", "u,2024-05-05"]),
            make_arrival_rows(5, ["?"]),
        ).count()
        == 2
    )
    sessions_df = feed(
        job, make_arrival_rows(8, ["u,2024-05-01", "u,2024-04-30", "u,2024-05-08"])
    )
    assert_same_rows(
        sessions_df,
        [("u", date(2024, 4, 28), may_date(4), 3), ("u", may_date(8), may_date(8), 1)],
    )


def test_missing_readings_and_malformed_lines_do_not_change_extremes(spark, tmp_path):
    job = YearlyExtremesStream(spark, str(tmp_path))
    first_batch = make_arrival_rows(
        1, [make_station_line("s", may_date(1), "45.7", "30.1")]
    )
    second_batch = make_arrival_rows(
        2, [make_station_line("s", may_date(1), "9999.9", "9999.9"), "cut off"]
    )
    assert rows(feed(job, first_batch, second_batch)) == [("2024", 45.0, 30.0, 2, 2)]
    assert rows(job.rejects.read().select("raw_line")) == [("cut off",)]


def test_alerts_fire_only_when_a_previous_extreme_is_strictly_exceeded(spark, tmp_path):
    def make_report_rows(day, *readings):
        return make_arrival_rows(
            day,
            [make_station_line("s", may_date(1), high, low) for high, low in readings],
        )

    first_batch = make_report_rows(1, ("50.0", "9999.9"), ("50.0", "0.1"))
    second_batch = (
        make_report_rows(
            2, ("50.1", "0.0"), ("49.0", "0.0"), ("50.1", "5.0"), ("52.0", "9999.9")
        )
        * 2
    )
    alerts_df = feed(RecordAlertStream(spark, str(tmp_path)), first_batch, second_batch)
    assert_same_rows(
        alerts_df.drop("station", "obs_date"),
        [
            (98, 1, "high", 50.1, 50.0),
            (98, 1, "low", 0.0, 0.1),
            (98, 4, "high", 52.0, 50.1),
        ],
    )


def test_station_status_keeps_latest_observation_and_flags_stale_stations(
    spark, tmp_path
):
    stations_df = make_df(spark, [("s", "Summit", "X", 0.0, 0.0)], STATION_SCHEMA)
    obs_dates = {"s": may_date(31), "t": may_date(1), "u": date(2024, 4, 30)}
    older_batch = make_arrival_rows(
        2,
        [
            make_station_line(station, day, "50.0", "40.0")
            for station, day in obs_dates.items()
        ],
    )
    newer_batch = make_arrival_rows(
        3,
        [
            make_station_line("s", may_date(30), "1.0", "1.0"),
            make_station_line("t", may_date(1), "9999.9", "2.0"),
        ],
    )
    assert_same_rows(
        feed(
            StationStatusStream(spark, str(tmp_path), stations_df),
            newer_batch,
            older_batch,
        ),
        [
            ("s", "Summit", "X", may_date(31), 50.0, 40.0, False),
            ("t", None, None, may_date(1), None, 2.0, False),
            ("u", None, None, date(2024, 4, 30), 50.0, 40.0, True),
        ],
    )


@pytest.mark.parametrize(
    ("name", "table", "last_written"),
    [
        ("word_count", "text_lines", "counts"),
        ("trending_words", "text_lines", "leaders"),
        ("daily_visits", "access_lines", "counts"),
        ("daily_visits", "access_lines", "seen"),
        ("delivery_monitor", "access_lines", "days"),
        ("user_sessions", "access_lines", "sessions"),
        ("yearly_extremes", "station_lines", "extremes"),
        ("record_alerts", "station_lines", "records"),
        ("station_status", "station_lines", "board"),
    ],
)
def test_batch_replay_is_idempotent_after_crashes_during_and_after_write(
    spark, awkward_dir, tmp_path, stop_before, name, table, last_written
):
    options = (
        {"stations": read_table(spark, awkward_dir, "stations")}
        if name == "station_status"
        else {}
    )
    interrupted_job, baseline_job = (
        STREAMS[name](spark, f"{tmp_path}/{run}", **options)
        for run in ("stopped", "steady")
    )
    lines_df = read_table(spark, awkward_dir, table)
    landing_dir = f"{tmp_path}/landing"
    is_early = to_date("arrived_at") < (
        date(2020, 2, 28) if table == "station_lines" else date(2024, 1, 10)
    )

    lines_df.filter(is_early).write.parquet(landing_dir)
    interrupted_job.drain(read_line_stream(spark, landing_dir))
    lines_df.filter(~is_early).write.parquet(landing_dir, mode="append")
    stop_before(f"/{last_written}/versions")
    with pytest.raises(StreamingQueryException):
        interrupted_job.drain(read_line_stream(spark, landing_dir))

    class CrashAfterStoreStream(STREAMS[name]):
        def store(self, df, batch):
            super().store(df, batch)
            raise SimulatedCrash

    with pytest.raises(StreamingQueryException):
        CrashAfterStoreStream(spark, interrupted_job.root, **options).drain(
            read_line_stream(spark, landing_dir)
        )
    interrupted_job.drain(read_line_stream(spark, landing_dir))
    baseline_job.drain(read_line_stream(spark, landing_dir))
    assert_same_rows(interrupted_job.result(), rows(baseline_job.result()))
