"""Tests for the CLI. Inputs built in this module are synthetic, and some are deliberately malformed."""

import subprocess
import sys
from pathlib import Path

import pytest

from tallyline.cli import main
from tallyline.intake.loading import AccessLogTable
from tests.support import assert_same_rows, write_lines, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "no_such_job in out",
        "word_count only-one-path",
        "yearly_extremes_sort in out --by warmth",
        "all run",
        "query no_such_query data out",
        "query heat_waves data out --cutoff 2020-01-01",
        "merge daily_access lines root",
        "stream station_status landing root",
        "stream word_count landing root --layout access_lines",
        "stream word_count landing root --every 1s --export out",
        "verify word_count out --by year",
        "compare a b --show 0",
    ],
)
def test_invalid_arguments_exit_with_2(arguments, capsys):
    assert main(arguments.split()) == 2
    assert "usage:" in capsys.readouterr().err


def test_module_entry_point_propagates_exit_code():
    command = [sys.executable, "-m", "tallyline", "word_count"]
    assert (
        subprocess.run(
            command, cwd=Path(__file__).parents[1], capture_output=True, timeout=120
        ).returncode
        == 2
    )


def test_failures_exit_with_1_and_print_error(tmp_path, capsys):
    log_path = write_lines(tmp_path / "log", ["u,d", "cut off"])
    assert main(["daily_access_count", f"{tmp_path}/missing", f"{tmp_path}/out"]) == 1
    assert main(["daily_access_count", log_path, str(tmp_path)]) == 1
    assert main(["daily_access_count", log_path, f"{tmp_path}/out", "--strict"]) == 1
    assert (
        main(["all", f"{tmp_path}/run", "--daily-access-count", log_path, "--strict"])
        == 1
    )
    stderr = capsys.readouterr().err
    assert (
        "does not exist" in stderr
        and "already exists" in stderr
        and "'cut off'" in stderr
    )
    assert not (tmp_path / "out").exists()


def test_job_accepts_multiple_inputs_sort_key_and_separator(tmp_path):
    inputs = [
        write_lines(tmp_path / "a", ["2001 5 1"]),
        write_lines(tmp_path / "b", ["2002 7 NULL", "?"]),
    ]
    options = ["--by", "max_temp:desc", "--sep", ";", "--rejects", f"{tmp_path}/bad"]
    assert main(["yearly_extremes_sort", *inputs, f"{tmp_path}/out", *options]) == 0
    assert read_output_lines(tmp_path / "out") == ["2002;7.0;NULL", "2001;5.0;1.0"]
    assert read_output_lines(tmp_path / "bad") == ["?"]


def test_chains_and_suites_run_by_name(tmp_path, capsys):
    log_path = write_lines(tmp_path / "log", ["u,a", "v,a", "u,b"])
    assert (
        main(
            [
                "access_ranking",
                log_path,
                f"{tmp_path}/out",
                "--handoff",
                f"{tmp_path}/counts",
            ]
        )
        == 0
    )
    assert (
        main(["all", f"{tmp_path}/run", "--access-count-sort", f"{tmp_path}/counts"])
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["b\t1", "a\t2"]
    assert read_output_lines(tmp_path / "run/access_count_sort/output") == [
        "b\t1",
        "a\t2",
    ]
    assert "lines_written" in capsys.readouterr().out


def test_verify_and_compare_exit_with_1_on_failed_check(tmp_path, capsys):
    for name, lines in {
        "rising": ["a\t1", "b\t2"],
        "falling": ["b\t2", "a\t1"],
        "other": ["a\t1", "b\t3"],
    }.items():
        write_lines(tmp_path / name / "part-r-00000", lines)
    assert (
        main(["verify", "word_count", f"{tmp_path}/falling", "--by", "word:desc"]) == 1
    )
    write_lines(tmp_path / "falling/_SUCCESS", [])
    assert (
        main(["verify", "word_count", f"{tmp_path}/falling", "--by", "word:desc"]) == 0
    )
    assert main(["verify", "access_ranking", f"{tmp_path}/falling"]) == 1
    assert main(["compare", f"{tmp_path}/rising", f"{tmp_path}/falling"]) == 0
    assert main(["compare", f"{tmp_path}/rising", f"{tmp_path}/other"]) == 1
    stderr = capsys.readouterr().err
    assert (
        "no success marker" in stderr
        and "1 of 2 records" in stderr
        and "0 against 1: 'b\\t3'" in stderr
    )


def test_downstream_commands_accept_imported_files(spark, tmp_path):
    write_lines(
        tmp_path / "logs/shop/monday",
        ["ann,2024-01-01", "bob,2024-01-01", "ann,2024-01-01", "?"],
    )
    data_dir = f"{tmp_path}/data"
    table_path = f"{tmp_path}/data/access_lines.parquet"
    for command in (
        f"import {tmp_path}/logs {table_path}",
        f"query user_access_ranking {data_dir} {tmp_path}/ranking",
        f"merge daily_access {table_path} {tmp_path}/store --batch monday --export {tmp_path}/merged",
        f"stream delivery_monitor {table_path} {tmp_path}/stream --layout count_lines --export {tmp_path}/streamed",
        f"load_access_log {table_path} {tmp_path}/loaded",
        f"quarantine {data_dir} {tmp_path}/split --tables access_lines",
    ):
        assert main(command.split()) == 0
    assert (
        main(["load_station_readings", table_path, f"{tmp_path}/readings", "--strict"])
        == 1
    )

    ranking_df, merged_df, streamed_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("ranking", "merged", "streamed")
    )
    assert_same_rows(ranking_df, [(1, "bob", 1, 0), (2, "ann", 2, 1)])
    assert_same_rows(merged_df.drop("last_arrival_date"), [("shop", "2024-01-01", 3)])
    assert_same_rows(
        streamed_df.select("folder", "line_count", "malformed_count"), [("shop", 4, 4)]
    )
    assert AccessLogTable(spark, f"{tmp_path}/loaded").rows().count() == 3
    assert (
        len(
            read_output_lines(
                tmp_path / "split/verdict=valid/source_table=access_lines"
            )
        )
        == 3
    )


def test_imported_text_can_be_indexed_and_searched(tmp_path, capsys):
    write_lines(tmp_path / "texts/one", ["rain " * 417, "wind"])
    assert main(["import", f"{tmp_path}/texts", f"{tmp_path}/text_lines.parquet"]) == 0
    assert main(["query", "inverted_index", str(tmp_path), f"{tmp_path}/index"]) == 0
    assert main(["search", f"{tmp_path}/index", "rain", "snow"]) == 0
    assert "|417 " in capsys.readouterr().out
    assert (
        main(["index", f"{tmp_path}/text_lines.parquet", f"{tmp_path}/bucketed"]) == 0
    )
    assert main(["search", f"{tmp_path}/bucketed", "rain", "snow"]) == 0
    assert "|417 " in capsys.readouterr().out


def test_rejects_can_be_replayed_and_expired_lines_purged(tmp_path, capsys):
    log_path = write_lines(tmp_path / "log", ["u,d", "v;d"])
    original_dir = f"{tmp_path}/first"
    replayed_dir = f"{tmp_path}/second"
    assert main(["daily_access_count", log_path, original_dir]) == 0
    assert (
        main(
            [
                "replay",
                "daily_access_count",
                original_dir,
                replayed_dir,
                "--replace",
                ";",
                ",",
            ]
        )
        == 0
    )
    assert read_output_lines(replayed_dir) == ["d\t2"]

    assert main(["import", log_path, f"{tmp_path}/lines"]) == 0
    assert (
        main(
            [
                "merge",
                "retained_log",
                f"{tmp_path}/lines",
                f"{tmp_path}/kept",
                "--batch",
                "all",
            ]
        )
        == 0
    )
    assert main(["purge", f"{tmp_path}/kept", "--as-of", "2200-01-01"]) == 0
    assert capsys.readouterr().out.startswith(f"{tmp_path}/kept/data/")
