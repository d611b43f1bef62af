"""End-to-end job tests. Inputs built in this module are synthetic, and some are deliberately malformed."""

from pathlib import Path

import pytest

from tallyline.jobs import (
    compare_outputs,
    recovered_lines,
    replay_rejects,
    run_chain,
    run_job,
    run_suite,
    verify_output,
)
from tallyline.layouts import MalformedLineError
from tallyline.plans import ACCESS_RANKING, CHAINS, DAILY_ACCESS_COUNT, JOBS, WORD_COUNT
from tallyline.sources import files
from tallyline.sources.outputs import commit_output
from tests.examples import EXAMPLES
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_raw_lines_df,
    rows,
    make_station_line,
    write_lines,
    read_output_lines,
)


def write_dirty_input(input_dir: Path, job_name: str) -> list[str]:
    return [
        write_lines(
            input_dir / f"{job_name}.txt",
            [*EXAMPLES[job_name].malformed, *EXAMPLES[job_name].lines],
        )
    ]


def expected_lines(job_name: str) -> list[str]:
    return [
        "\t".join("NULL" if v is None else str(v) for v in row)
        for row in EXAMPLES[job_name].expected
    ]


def snapshot_mtimes(root_dir: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in root_dir.rglob("*")}


@pytest.mark.parametrize("name", JOBS)
def test_job_writes_globally_sorted_output_and_saves_rejects(
    spark, as_if_large, tmp_path, name
):
    example = EXAMPLES[name]
    counts = run_job(
        spark, JOBS[name], write_dirty_input(tmp_path, name), f"{tmp_path}/out"
    )
    assert read_output_lines(tmp_path / "out") == expected_lines(name)
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert (tmp_path / "out/_SUCCESS").exists()
    assert sorted(read_output_lines(tmp_path / "out.rejects")) == sorted(
        example.malformed
    )
    assert counts == (
        len(example.lines) + len(example.malformed),
        len(example.malformed),
        len(example.expected),
    )


@pytest.mark.parametrize("name", ["access_count_sort", "yearly_extremes_sort"])
def test_sort_job_counts_lines_in_scan_stage(spark, tmp_path, monkeypatch, name):
    sc, job_group = spark.sparkContext, str(tmp_path)
    monkeypatch.setattr("tallyline.jobs.runner.write_records", lambda *args: None)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        run_job(spark, JOBS[name], write_dirty_input(tmp_path, name), f"{tmp_path}/out")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    ] == [1]


@pytest.mark.parametrize("name", JOBS)
def test_line_counts_for_empty_blank_and_duplicate_inputs(spark, tmp_path, name):
    def run_and_get_counts(label, *inputs):
        return run_job(spark, JOBS[name], inputs, f"{tmp_path}/out-{label}")

    example = EXAMPLES[name]
    (tmp_path / "no-files").mkdir()
    assert run_and_get_counts("no-files", f"{tmp_path}/no-files") == (0, 0, 0)
    assert run_and_get_counts("no-lines", write_lines(tmp_path / "no-lines", [])) == (
        0,
        0,
        0,
    )
    assert run_and_get_counts("blank", write_lines(tmp_path / "blank", ["", ""])) == (
        2,
        0 if name == "word_count" else 2,
        0,
    )
    read_count, malformed_count, written_count = run_and_get_counts(
        "twice", *write_dirty_input(tmp_path, name) * 2
    )
    assert (read_count - malformed_count, malformed_count) == (
        2 * len(example.lines),
        2 * len(example.malformed),
    )
    assert written_count == len(example.expected) * (2 if name.endswith("_sort") else 1)


def test_strict_mode_reports_malformed_line_and_leaves_no_output(spark, tmp_path):
    log_path = write_lines(tmp_path / "log", ["u,2020-01-01", "cut off"])
    with pytest.raises(MalformedLineError, match="'cut off'"):
        run_job(spark, DAILY_ACCESS_COUNT, [log_path], f"{tmp_path}/out", strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["log"]


def test_job_fails_without_modifying_existing_output(spark, tmp_path):
    inputs = write_dirty_input(tmp_path, "daily_access_count")
    run_job(spark, DAILY_ACCESS_COUNT, inputs, f"{tmp_path}/out")
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        run_job(spark, DAILY_ACCESS_COUNT, inputs, f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        run_chain(
            spark,
            ACCESS_RANKING,
            inputs,
            f"{tmp_path}/out",
            handoff=f"{tmp_path}/handoff",
        )
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_duplicate_input_path_is_counted_twice(spark, tmp_path):
    first_path = write_lines(tmp_path / "a", ["x y"])
    second_path = write_lines(tmp_path / "b", ["y"])
    run_job(spark, WORD_COUNT, [first_path, second_path, first_path], f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["x\t2", "y\t3"]


@pytest.mark.parametrize("name", CHAINS)
def test_chain_output_matches_jobs_run_separately(spark, tmp_path, name):
    chain = CHAINS[name]
    inputs = write_dirty_input(tmp_path, chain.count.name)
    run_chain(spark, chain, inputs, f"{tmp_path}/fused")
    run_chain(spark, chain, inputs, f"{tmp_path}/staged", handoff=f"{tmp_path}/handoff")
    run_job(
        spark, chain.sort, [f"{tmp_path}/handoff"], f"{tmp_path}/by-hand", strict=True
    )
    assert read_output_lines(tmp_path / "handoff") == expected_lines(chain.count.name)
    assert read_output_lines(tmp_path / "fused") == read_output_lines(
        tmp_path / "by-hand"
    )
    assert read_output_lines(tmp_path / "staged") == read_output_lines(
        tmp_path / "by-hand"
    )


def test_chain_resumes_from_complete_handoff_when_input_is_missing(spark, tmp_path):
    write_lines(tmp_path / "handoff/part-0", ["a\t2", "b\t1"])
    write_lines(tmp_path / "handoff/_SUCCESS", [])
    run_chain(
        spark,
        ACCESS_RANKING,
        [f"{tmp_path}/gone"],
        f"{tmp_path}/out",
        handoff=f"{tmp_path}/handoff",
    )
    assert read_output_lines(tmp_path / "out") == ["b\t1", "a\t2"]


def test_handoff_is_reused_only_for_same_inputs(spark, tmp_path):
    monday_path, tuesday_path = (
        write_lines(tmp_path / day, [f"u,{day}"]) for day in ("monday", "tuesday")
    )
    for output_name in ("first", "again"):
        run_chain(
            spark,
            ACCESS_RANKING,
            [monday_path],
            f"{tmp_path}/{output_name}",
            handoff=f"{tmp_path}/handoff",
        )
        assert read_output_lines(tmp_path / output_name) == ["monday\t1"]
    with pytest.raises(FileExistsError, match="other inputs"):
        run_chain(
            spark,
            ACCESS_RANKING,
            [tuesday_path],
            f"{tmp_path}/next",
            handoff=f"{tmp_path}/handoff",
        )


def test_incomplete_handoff_is_archived_and_not_reused(spark, tmp_path):
    write_lines(tmp_path / "handoff/part-0", ["stale\t2"])
    log_path = write_lines(tmp_path / "log", ["u,fresh"])
    run_chain(
        spark,
        ACCESS_RANKING,
        [log_path],
        f"{tmp_path}/out",
        handoff=f"{tmp_path}/handoff",
    )
    assert read_output_lines(tmp_path / "out") == ["fresh\t1"]
    assert [
        read_output_lines(abandoned_dir)
        for abandoned_dir in tmp_path.glob("_handoff.abandoned-*")
    ] == [["stale\t2"]]


def test_crash_before_writing_origin_metadata_leaves_handoff_incomplete(
    spark, tmp_path, stop_before
):
    monday_path, tuesday_path = (
        write_lines(tmp_path / day, [f"u,{day}"]) for day in ("monday", "tuesday")
    )
    stop_before("handoff/_origin.json")
    with pytest.raises(SimulatedCrash):
        run_chain(
            spark,
            ACCESS_RANKING,
            [monday_path],
            f"{tmp_path}/out",
            handoff=f"{tmp_path}/handoff",
        )
    assert not (tmp_path / "handoff/_SUCCESS").exists()
    write_lines(tmp_path / "handoff/_SUCCESS", [])
    run_chain(
        spark,
        ACCESS_RANKING,
        [tuesday_path],
        f"{tmp_path}/out",
        handoff=f"{tmp_path}/handoff",
    )
    assert read_output_lines(tmp_path / "out") == ["tuesday\t1"]


@pytest.mark.parametrize("is_chain", [True, False])
def test_result_reuse_fails_on_strict_mode_rejects_or_changed_input(
    spark, tmp_path, is_chain
):
    def run(output_name, strict=False):
        inputs = [f"{tmp_path}/logs"]
        result_dir = f"{tmp_path}/kept"
        if is_chain:
            run_chain(
                spark,
                ACCESS_RANKING,
                inputs,
                f"{tmp_path}/{output_name}",
                handoff=result_dir,
                strict=strict,
            )
        else:
            run_suite(spark, {"daily_access_count": inputs}, result_dir, strict=strict)

    write_lines(tmp_path / "logs/today", ["u,d", "cut off"])
    run("first")
    with pytest.raises(MalformedLineError, match="1 malformed"):
        run("strict", strict=True)
    write_lines(tmp_path / "logs/today", ["u,d", "cut off", "v,d"])
    with pytest.raises(FileExistsError, match="changed"):
        run("grown")


def test_handoff_with_missing_part_file_is_rebuilt(spark, tmp_path):
    log_path = write_lines(tmp_path / "log", ["u,a", "u,b"])
    run_chain(
        spark,
        ACCESS_RANKING,
        [log_path],
        f"{tmp_path}/first",
        handoff=f"{tmp_path}/handoff",
    )
    min(tmp_path.glob("handoff/part-*")).unlink()
    run_chain(
        spark,
        ACCESS_RANKING,
        [log_path],
        f"{tmp_path}/again",
        handoff=f"{tmp_path}/handoff",
    )
    assert read_output_lines(tmp_path / "again") == ["a\t1", "b\t1"]


def test_unrelated_directory_is_not_treated_as_incomplete_output(spark, tmp_path):
    log_path = write_lines(tmp_path / "logs/today.txt", ["u,d"])
    with pytest.raises(FileExistsError):
        run_chain(
            spark,
            ACCESS_RANKING,
            [log_path],
            f"{tmp_path}/out",
            handoff=f"{tmp_path}/logs",
        )
    assert Path(log_path).exists()


def test_restart_skips_completed_jobs_and_reruns_interrupted_job(
    spark, tmp_path, stop_before
):
    inputs = {name: write_dirty_input(tmp_path, name) for name in JOBS}
    run_dir = tmp_path / "run"
    stop_before("access_count_sort/finished")
    with pytest.raises(SimulatedCrash):
        run_suite(spark, inputs, str(run_dir))
    write_lines(run_dir / "access_count_sort/output/part-99999", ["half a rec"])
    completed_mtimes = snapshot_mtimes(run_dir / "word_count") | snapshot_mtimes(
        run_dir / "daily_access_count"
    )

    run_summary = run_suite(spark, inputs, str(run_dir))

    assert (
        snapshot_mtimes(run_dir / "word_count")
        | snapshot_mtimes(run_dir / "daily_access_count")
        == completed_mtimes
    )
    assert_same_rows(
        run_summary,
        [
            (
                name,
                len(example.lines) + len(example.malformed),
                len(example.malformed),
                len(example.expected),
            )
            for name, example in EXAMPLES.items()
        ],
    )
    for name in JOBS:
        assert read_output_lines(run_dir / name / "output") == expected_lines(name)
        assert (run_dir / name / "rejects/_SUCCESS").exists()


def test_restart_with_different_inputs_fails(spark, tmp_path):
    run_suite(
        spark, {"word_count": [write_lines(tmp_path / "a", ["x"])]}, f"{tmp_path}/run"
    )
    with pytest.raises(FileExistsError, match="other inputs"):
        run_suite(
            spark,
            {"word_count": [write_lines(tmp_path / "b", ["y"])]},
            f"{tmp_path}/run",
        )


@pytest.mark.parametrize(
    "name", ["word_count", "daily_access_count", "yearly_extremes"]
)
def test_intermediate_aggregate_size_does_not_grow_with_valid_line_count(spark, name):
    example = EXAMPLES[name]
    lines = example.lines * 50 + list(example.malformed) * 2
    aggregated_rows = JOBS[name].tally(make_raw_lines_df(spark, lines)).collect()
    assert sum(row.lines for row in aggregated_rows) == len(lines)
    assert (
        len(aggregated_rows) <= len(example.expected) + 2 * len(example.malformed) + 1
    )


@pytest.mark.parametrize("page_size", [1, 2, 3, 100])
def test_verify_detects_out_of_order_records_within_and_across_files(
    spark, tmp_path, page_size
):
    write_lines(
        tmp_path / "part-0",
        ["a\t1.0\t1.0", "a\t1.0\t1.0", "b\t1.0\tNULL", "c\t1.0\t2.0"],
    )
    write_lines(tmp_path / "part-1", [])
    write_lines(tmp_path / "part-2", ["d\t-9.0\t0.0", "e\t10.0\t0.0", "f\tNULL\tNULL"])
    report_df = verify_output(
        spark, JOBS["yearly_extremes_sort"], str(tmp_path), page_size=page_size
    )
    assert rows(report_df) == [("yearly_extremes_sort", False, 7, None, 0, 2)]


@pytest.mark.parametrize(
    "remains, found, unreadable",
    [(None, 1, 0), (b"b", 2, 1), (b"b\t", 2, 1), (b"b\t1", 2, 0), (b"b\t1x\n", 2, 1)],
)
def test_verify_detects_missing_files_and_truncated_records(
    spark, tmp_path, remains, found, unreadable
):
    output_dir = tmp_path / "out"
    run_job(
        spark,
        WORD_COUNT,
        [write_lines(tmp_path / "text", ["a", "b " * 12])],
        str(output_dir),
    )
    assert rows(verify_output(spark, WORD_COUNT, str(output_dir))) == [
        ("word_count", True, 2, 2, 0, 0)
    ]
    max(output_dir.glob("part-*")).unlink()
    if remains:
        (output_dir / "part-00009").write_bytes(remains)
    assert rows(verify_output(spark, WORD_COUNT, str(output_dir))) == [
        ("word_count", False, found, 2, unreadable, 0)
    ]


def test_part_file_names_sort_in_task_order_beyond_100_000_tasks(
    spark, tmp_path, monkeypatch
):
    task_ids = [0, 9, 10_001, 99_999, 100_000, 100_001, 1_000_000]
    original_move = files.move
    for task_id in task_ids:
        write_lines(tmp_path / f"part-{task_id:05d}-abc-c000.txt", [str(task_id)])

    def assert_uncommitted_and_move(*args):
        assert not (tmp_path / "_SUCCESS").exists()
        original_move(*args)

    monkeypatch.setattr(files, "move", assert_uncommitted_and_move)
    commit_output(spark, str(tmp_path), {})
    assert read_output_lines(tmp_path) == list(map(str, task_ids))
    assert (tmp_path / "_SUCCESS").exists()


def test_outputs_are_compared_as_multisets_of_lines(spark, tmp_path):
    first_path = write_lines(tmp_path / "a", ["x", "x", "", "y"])
    second_path = write_lines(tmp_path / "b", ["y", "x", "z", ""])
    assert_same_rows(
        compare_outputs(spark, first_path, second_path), [("x", 2, 1), ("z", 0, 1)]
    )


def test_skewed_records_and_rejects_are_written_by_multiple_tasks(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 200_000)
    input_path = write_lines(tmp_path / "counts", ["d\t5", "?"] * 600_000)
    run_job(spark, JOBS["access_count_sort"], [input_path], f"{tmp_path}/out")
    for output_name in ("out", "out.rejects"):
        line_counts = [
            part_file.read_bytes().count(b"\n")
            for part_file in (tmp_path / output_name).glob("part-*")
        ]
        assert sum(line_counts) == 600_000 and max(line_counts) < 200_000


def test_replay_counts_each_recovered_line_exactly_once(spark, tmp_path, stop_before):
    log_path = write_lines(
        tmp_path / "log", ["u,a", "u,a;b", "u;a", "u;a", "u;\tb", "u;", "u|c", ""]
    )
    first_dir, second_dir, third_dir = (
        f"{tmp_path}/{name}" for name in ("first", "second", "third")
    )
    run_job(spark, DAILY_ACCESS_COUNT, [log_path], first_dir)
    Path(log_path).unlink()
    stop_before("second/_origin.json")
    with pytest.raises(SimulatedCrash):
        replay_rejects(spark, DAILY_ACCESS_COUNT, first_dir, second_dir, {";": ","})
    for _ in range(2):
        replay_rejects(spark, DAILY_ACCESS_COUNT, first_dir, second_dir, {";": ","})
    assert read_output_lines(second_dir) == ["\tb\t1", "a\t3", "a;b\t1"]
    assert sorted(read_output_lines(f"{second_dir}.rejects")) == ["", "u;", "u|c"]

    with pytest.raises(ValueError, match="already been replayed"):
        replay_rejects(
            spark,
            DAILY_ACCESS_COUNT,
            second_dir,
            third_dir,
            {";": ","},
            rejects=f"{first_dir}.rejects",
        )
    with pytest.raises(FileExistsError):
        replay_rejects(spark, DAILY_ACCESS_COUNT, first_dir, second_dir, {"|": ","})
    replay_rejects(
        spark, DAILY_ACCESS_COUNT, second_dir, third_dir, {";": ",", "|": ","}
    )
    assert_same_rows(
        recovered_lines(spark, third_dir), [("\tb", 1), ("a", 2), ("c", 1)]
    )
    assert rows(verify_output(spark, DAILY_ACCESS_COUNT, third_dir)) == [
        ("daily_access_count", True, 4, 4, 0, 0)
    ]


def test_recovered_readings_update_yearly_extremes(spark, tmp_path):
    readings = [
        ("20200101", "50.0", "9.5"),
        ("20200102", "8,0", "1,5"),
        ("20210101", "9999.9", "9999.9"),
    ]
    input_path = write_lines(
        tmp_path / "in", [make_station_line("s", *reading) for reading in readings]
    )
    run_job(spark, JOBS["yearly_extremes"], [input_path], f"{tmp_path}/out")
    replay_rejects(
        spark,
        JOBS["yearly_extremes"],
        f"{tmp_path}/out",
        f"{tmp_path}/updated",
        {",": "."},
    )
    assert read_output_lines(tmp_path / "updated") == [
        "2020\t50.0\t1.5",
        "2021\tNULL\tNULL",
    ]
