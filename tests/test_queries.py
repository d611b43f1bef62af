"""Tests that apply to every query in the catalog."""

import re
from pathlib import Path

import pytest

from tallyline.catalog import QUERIES
from tallyline.intake.merges import STORES
from tallyline.statements import get_query_sql
from tallyline.streaming import STREAMS
from tests.support import assert_matches_sql, data_folder

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(spark, capsys, name):
    query = QUERIES[name]
    data_dir = data_folder("sf0.01")
    result_df = query(spark, data_dir)
    result_df.explain()
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", capsys.readouterr().out)
    assert_matches_sql(result_df, get_query_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_tables(
    spark, awkward_dir, as_if_large, configure, name
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    query = QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), get_query_sql(query), awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_returns_rows_without_nan_on_edge_case_tables(spark, awkward_dir, name):
    actual = QUERIES[name](spark, awkward_dir).collect()
    assert actual and all(value == value for row in actual for value in row)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_all_queries_stores_and_streams_are_documented():
    documented_names = re.findall(
        r"`(\w+)`", (Path(__file__).parents[1] / "docs/queries.md").read_text()
    )
    assert {*QUERIES, *STORES, *STREAMS} <= set(documented_names)
