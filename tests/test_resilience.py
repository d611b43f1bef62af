"""Tests for recovery after executors lose all shuffle outputs and cached blocks."""

import pytest

from tallyline.catalog import QUERIES
from tallyline.jobs import run_job, runner
from tallyline.plans import JOBS
from tests.examples import EXAMPLES
from tests.support import assert_same_rows, rows, write_lines, read_output_lines


def simulate_executor_data_loss(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["word_frequency_ranking", "user_access_ranking", "file_word_weights"]
)
def test_query_result_is_unchanged_after_executor_data_loss(
    spark, awkward_dir, as_if_large, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    expected = rows(result_df)
    simulate_executor_data_loss(spark)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", ["daily_access_count", "access_count_sort"])
def test_job_recovers_from_executor_data_loss_before_each_write(
    spark, as_if_large, monkeypatch, tmp_path, name
):
    example = EXAMPLES[name]
    original_write = runner.write_records

    def write_after_data_loss(*args):
        simulate_executor_data_loss(spark)
        original_write(*args)

    monkeypatch.setattr(runner, "write_records", write_after_data_loss)
    run_job(
        spark,
        JOBS[name],
        [write_lines(tmp_path / "in", [*example.lines, *example.malformed])],
        f"{tmp_path}/out",
    )
    assert read_output_lines(tmp_path / "out") == [
        f"{key}\t{count}" for key, count in example.expected
    ]
    assert sorted(read_output_lines(tmp_path / "out.rejects")) == sorted(
        example.malformed
    )
