"""Tests for the job plans, using synthetic input data that includes deliberately malformed lines."""

import pytest
from pyspark.errors import PySparkException

from tallyline.plans import (
    ACCESS_RANKING,
    JOBS,
    YEARLY_EXTREMES_RANKING,
    YEARLY_EXTREMES_SORT,
)
from tests.examples import EXAMPLES
from tests.support import make_raw_lines_df, rows

JOBS_WITH_LAYOUT = [name for name, job in JOBS.items() if job.layout]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("name", JOBS)
def test_result_and_order_are_unaffected_by_malformed_lines_or_partitioning(
    spark, configure, as_if_large, name, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    example = EXAMPLES[name]
    dirty_df = make_raw_lines_df(
        spark, [*example.malformed, None, *example.lines]
    ).repartition(5)
    assert (
        rows(JOBS[name](make_raw_lines_df(spark, example.lines), strict=True))
        == example.expected
    )
    assert rows(JOBS[name](dirty_df)) == example.expected


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, name):
    assert rows(JOBS[name](make_raw_lines_df(spark, []))) == []


@pytest.mark.parametrize("name", JOBS_WITH_LAYOUT)
def test_malformed_lines_have_expected_reject_reasons(spark, name):
    expected_reasons = {None: "empty", **EXAMPLES[name].malformed}
    parsed_df = JOBS[name].layout.parse(make_raw_lines_df(spark, expected_reasons))
    assert dict(rows(parsed_df.select("value", "reason"))) == expected_reasons


@pytest.mark.parametrize("name", JOBS_WITH_LAYOUT)
def test_strict_mode_fails_on_each_malformed_line_even_for_count_action(spark, name):
    for line in EXAMPLES[name].malformed:
        with pytest.raises(PySparkException) as exc_info:
            JOBS[name](
                make_raw_lines_df(spark, [*EXAMPLES[name].lines, line]), strict=True
            ).count()
        assert f"'{line}'" in str(exc_info.value)


def test_sort_key_is_configurable_with_nulls_last(spark):
    lines_df = make_raw_lines_df(spark, ["a 1 5", "b NULL 0", "c 2 5", "d 1 NULL"])
    job = YEARLY_EXTREMES_SORT.ordered_by(["min_temp:desc", "year:desc"])
    assert [year for year, *_ in rows(job(lines_df))] == ["c", "a", "b", "d"]


@pytest.mark.parametrize("by", [[], ["warmth"], ["year:up"]])
def test_invalid_sort_keys_are_rejected(by):
    with pytest.raises(ValueError):
        YEARLY_EXTREMES_SORT.ordered_by(by)


def test_access_ranking_excludes_keys_containing_tabs(spark):
    lines_df = make_raw_lines_df(
        spark, ["u,b", "u,a", "u,a", "u,c", "u,c\td", "u\tv,c,x\ty"]
    )
    assert rows(ACCESS_RANKING(lines_df)) == [("b", 1), ("a", 2), ("c", 2)]


def test_extremes_ranking_puts_years_without_readings_last(spark):
    ranking = rows(
        YEARLY_EXTREMES_RANKING(
            make_raw_lines_df(spark, EXAMPLES["yearly_extremes"].lines)
        )
    )
    assert [year for year, *_ in ranking] == [
        "2021",
        "2023",
        "2020",
        "n/a?",
        "2019",
        "2022",
    ]
