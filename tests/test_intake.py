"""Tests for imports, loads and merges. Inputs built in this module are synthetic, and some are deliberately malformed."""

import os
import re
from collections import Counter
from datetime import date, datetime
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from tallyline.intake.importing import import_lines
from tallyline.intake.loading import AccessLogTable, StationReadingsTable
from tallyline.intake.merges import (
    DailyAccessCounts,
    RollingWordCounts,
    StationDayStore,
)
from tallyline.intake.quality import TABLE_LAYOUTS, Quarantine
from tallyline.intake.retention import RetainedLog
from tallyline.layouts import MalformedLineError
from tallyline.sources.tables import read_table
from tallyline.sources.text import read_lines
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_file_rows,
    make_line_table,
    rows,
    make_station_line,
    write_lines,
)

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
DAY = date(2023, 12, 31)


def test_import_assigns_line_numbers_per_file_across_input_splits(
    spark, configure, tmp_path
):
    os.utime(write_lines(tmp_path / "a+b c/long", map(str, range(1, 1001))), (0, 86400))
    os.utime(write_lines(tmp_path / "d/short", ["1", "2"]), (0, 0))
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    imported_df = import_lines(spark, str(tmp_path))
    expected = [(n, "a+b c", datetime(1970, 1, 2), str(n)) for n in range(1, 1001)]
    expected += [(n, "d", datetime(1970, 1, 1), str(n)) for n in (1, 2)]
    assert_same_rows(imported_df.drop("file_id"), expected)
    assert imported_df.select("file_id").distinct().count() == 2


def test_reload_overwrites_only_affected_month_partitions(spark, tmp_path):
    table = AccessLogTable(spark, str(tmp_path))
    months = enumerate((JANUARY, FEBRUARY, MARCH))
    table.load(
        make_line_table(
            spark,
            *(
                make_file_rows(["old,d", "bad"], file_id, at=month)
                for file_id, month in months
            ),
        )
    )
    table.load(
        make_line_table(
            spark,
            make_file_rows(["new,d"], 7, at=FEBRUARY),
            make_file_rows([None], 8, at=MARCH),
        )
    )
    assert_same_rows(
        table.rows(), [(0, 1, "old", "d", "2024-01"), (7, 1, "new", "d", "2024-02")]
    )
    assert_same_rows(
        table.rejects().select("raw_line", "arrival_month"),
        [("bad", "2024-01"), (None, "2024-03")],
    )


def test_month_filter_prunes_partitions(spark, tmp_path, capsys):
    table = AccessLogTable(spark, str(tmp_path))
    table.load(make_line_table(spark, make_file_rows(["u,d"], at=JANUARY)))
    table.rows().filter("arrival_month = '2024-01'").explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*\(arrival_month#\d+ = 2024-01\)",
        capsys.readouterr().out,
    )


def test_station_load_partitions_by_year_and_writes_nothing_on_strict_failure(
    spark, tmp_path
):
    lines_df = make_line_table(
        spark, make_file_rows([make_station_line("a", DAY, "45.7", "30.1"), "cut off"])
    )
    table = StationReadingsTable(spark, f"{tmp_path}/table")
    with pytest.raises(MalformedLineError, match="'cut off'"):
        table.load(lines_df, strict=True)
    assert not list(tmp_path.iterdir())
    table.load(lines_df)
    assert (tmp_path / "table/verdict=valid/year=2023").is_dir()
    assert rows(table.rows()) == [(1, 1, "2023", 45.0, 30.0)]
    assert rows(table.rejects()) == [(1, 2, "cut off", "too_few_fields")]


def test_quarantine_creates_clean_folder_for_table_without_valid_lines(spark, tmp_path):
    quarantine = Quarantine(spark, f"{tmp_path}/split")
    quarantine.split(
        {"count_lines": make_line_table(spark, make_file_rows([None, '\x00"\\\u2028']))}
    )
    assert rows(read_lines(spark, quarantine.clean_folder("count_lines"))) == []
    assert_same_rows(
        quarantine.malformed().select("raw_line"), [(None,), ('\x00"\\\u2028',)]
    )


def test_quarantine_clean_output_passes_strict_mode(spark, awkward_dir, tmp_path):
    tables = {name: read_table(spark, awkward_dir, name) for name in TABLE_LAYOUTS}
    quarantine = Quarantine(spark, f"{tmp_path}/split")
    quarantine.split(tables)
    malformed_counts = dict(
        rows(quarantine.malformed().groupBy("source_table").count())
    )
    for name, layout in TABLE_LAYOUTS.items():
        valid_df = layout.table(
            read_lines(spark, quarantine.clean_folder(name)), strict=True
        )
        assert valid_df.count() + malformed_counts[name] == tables[name].count()


@pytest.mark.parametrize(
    "order", ["".join(order) for order in permutations("abc")][::2] + ["cbac"]
)
def test_upsert_keeps_latest_report_regardless_of_batch_order(spark, tmp_path, order):
    batches = {
        "a": make_file_rows(
            [
                make_station_line("s", DAY, "50.0", "40.0"),
                make_station_line("t", DAY, "1.5", "-1.5"),
            ],
            9,
            at=JANUARY,
        ),
        "b": make_file_rows(
            [make_station_line("s", DAY, "60.0", "40.0"), "header"], 1, at=FEBRUARY
        ),
        "c": make_file_rows(
            [make_station_line("s", DAY, "9999.9", "41.2*")], 2, at=FEBRUARY
        ),
    }
    store = StationDayStore(spark, str(tmp_path))
    for batch_id in order:
        store.merge(make_line_table(spark, batches[batch_id]), batch_id)
    assert_same_rows(
        store.result(), [("s", DAY, None, 41.2, 2, 1), ("t", DAY, 1.5, -1.5, 9, 2)]
    )
    assert_same_rows(store.days(), [("s", DAY, None, 412), ("t", DAY, 15, -15)])
    assert rows(store.rejects.read().select("raw_line")) == [("header",)]


def test_access_merge_is_idempotent_when_retried_after_crash(
    spark, tmp_path, stop_before
):
    store = DailyAccessCounts(spark, str(tmp_path))
    store.merge(
        make_line_table(spark, make_file_rows(["u,d", "u,"], folder=None, at=FEBRUARY)),
        "first",
    )
    second_batch_df = make_line_table(
        spark, make_file_rows(["u,d", "u,e"], folder=None, at=JANUARY) * 2
    )
    stop_before("versions")
    with pytest.raises(SimulatedCrash):
        store.merge(second_batch_df, "second")
    assert rows(store.result()) == [(None, "d", 1, FEBRUARY.date())]
    store.merge(second_batch_df, "second")
    store.merge(second_batch_df, "second")
    assert_same_rows(
        store.result(),
        [(None, "d", 3, FEBRUARY.date()), (None, "e", 2, JANUARY.date())],
    )


def test_rolling_counts_use_calendar_window_despite_gaps_crashes_and_late_quarters(
    spark, tmp_path, stop_before
):
    store = RollingWordCounts(spark, str(tmp_path))

    def merge_and_collect(quarter, text):
        store.merge(make_line_table(spark, make_file_rows([text])), quarter)
        return dict(rows(store.result()))

    assert merge_and_collect("2023Q4", "a b") == {"a": 1, "b": 1}
    assert merge_and_collect("2024Q1", "b c") == {"a": 1, "b": 2, "c": 1}
    stop_before("table/versions")
    with pytest.raises(SimulatedCrash):
        merge_and_collect("2024Q2", "c")
    assert (
        merge_and_collect("2024Q2", "c")
        == merge_and_collect("2024Q2", "c")
        == {"b": 1, "c": 2}
    )
    assert merge_and_collect("2024Q4", None) == {}
    assert (
        merge_and_collect("2024Q3", "late")
        == merge_and_collect("2020Q1", "expired")
        == {"late": 1}
    )
    with pytest.raises(ValueError):
        merge_and_collect("spring", "a")


def retained_log(spark, root_dir):
    files = [
        make_file_rows(
            ["gone,2023-12-31", "gone,2023-12-31", "gone", None], 1, None, JANUARY
        ),
        make_file_rows(["gone,2023-12-31"], 2, None, datetime(2024, 2, 9, 23)),
        make_file_rows(
            ["kept,2023-12-31", "kept,2023-12-31", "kept,never"],
            3,
            None,
            datetime(2024, 2, 10),
        ),
        make_file_rows(["kept too,2023-12-31"], 4, None, MARCH),
    ]
    log = RetainedLog(spark, str(root_dir))
    log.merge(make_line_table(spark, *files), "all")
    return log


def find_files_containing(root_dir, text):
    return {
        part_file
        for part_file in root_dir.rglob("part-*")
        if text in str(pq.ParquetFile(part_file).read().to_pylist())
    }


def test_purge_is_retryable_after_crash_and_removes_expired_names_from_all_files(
    spark, tmp_path, stop_before
):
    log = retained_log(spark, tmp_path)
    recent_month_files = find_files_containing(tmp_path, "kept")
    assert log.purge(date(2024, 2, 15), keep_days=10) == []
    assert find_files_containing(tmp_path, "kept") == recent_month_files

    stop_before("/versions/")
    with pytest.raises(SimulatedCrash):
        log.purge(date(2024, 2, 20), keep_days=10)
    for _ in range(2):
        assert log.purge(date(2024, 2, 20), keep_days=10) == []
        assert_same_rows(log.result(), [(None, DAY, 3, 3, 2), (None, None, 2, 1, 0)])
    assert not find_files_containing(tmp_path, "gone")
    assert find_files_containing(tmp_path, "kept too") < recent_month_files


def test_purge_reports_directories_from_earlier_runs_without_deleting_them(
    spark, tmp_path
):
    retained_log(spark, tmp_path)
    log = RetainedLog(spark, str(tmp_path))
    stale_dirs = log.purge(date(2024, 2, 20), keep_days=10)
    assert stale_dirs and set(stale_dirs) == {
        str(part_file.parent) for part_file in find_files_containing(tmp_path, "gone")
    }
    assert log.lines().count() == 4


@pytest.fixture
def long_split(spark, monkeypatch):
    """Return 1,000 lines (10 times the patched LINES_PER_STRETCH) in one partition, mostly from one file."""
    monkeypatch.setattr(
        "tallyline.sources.tables.LINES_PER_STRETCH", 100, raising=False
    )
    early_rows = make_file_rows(["early,2023-12-31", "bad"] * 100, 1, at=FEBRUARY)
    return make_line_table(
        spark,
        early_rows,
        make_file_rows(["late,2023-12-31"] * 800, 2, at=datetime(2024, 2, 20)),
    ).coalesce(1)


def max_rows_written_per_task(root_dir):
    rows_per_task = Counter()
    for part_file in root_dir.rglob("part-*"):
        row_count = (
            pq.read_metadata(part_file).num_rows
            if part_file.suffix == ".parquet"
            else part_file.read_text().count("\n")
        )
        rows_per_task[part_file.name.split(".")[0]] += row_count
    return max(rows_per_task.values())


def test_retained_log_distributes_sort_of_large_split_across_tasks(
    spark, tmp_path, long_split
):
    log = RetainedLog(spark, str(tmp_path))
    log.merge(long_split, "all")
    assert max_rows_written_per_task(tmp_path) <= 150

    log.purge(date(2024, 2, 20), keep_days=10)
    assert max_rows_written_per_task(tmp_path) <= 150
    assert_same_rows(log.result(), [("f", DAY, 100, 800, 1), ("f", None, 100, 0, 0)])


def test_load_distributes_sort_of_large_split_across_tasks(spark, tmp_path, long_split):
    table = AccessLogTable(spark, f"{tmp_path}/access")
    table.load(long_split)
    assert max_rows_written_per_task(tmp_path / "access") <= 150
    assert Counter(rows(table.rows().select("user_name"))) == {
        ("early",): 100,
        ("late",): 800,
    }
    assert table.rejects().count() == 100

    StationReadingsTable(spark, f"{tmp_path}/stations").load(long_split)
    assert max_rows_written_per_task(tmp_path / "stations") <= 150
    Quarantine(spark, f"{tmp_path}/split").split({"access_lines": long_split})
    assert max_rows_written_per_task(tmp_path / "split") <= 150
