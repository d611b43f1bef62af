"""Helpers for building small synthetic inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyline.session import start_session
from tallyline.sources.tables import LINE_SCHEMA

NOON = datetime(2024, 6, 1, 12)
DAY_SCHEMA = "station string, obs_date date, high_tenths int, low_tenths int"
VISIT_SCHEMA = "folder string, user_name string, visit_date date"
STATION_SCHEMA = "station string, station_name string, country string, latitude double, longitude double"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a failure partway through a run."""


def local_session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = start_session("tallyline-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_arrow_table(records: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def make_df(spark: SparkSession, records: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_raw_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(spark, [(line,) for line in lines], "value string")


def make_file_rows(
    lines: Iterable[str | None],
    file_id: int = 1,
    folder: str | None = "f",
    at: datetime = NOON,
) -> list:
    return [
        (file_id, line_no, folder, at, line) for line_no, line in enumerate(lines, 1)
    ]


def make_line_table(spark: SparkSession, *files: list) -> DataFrame:
    return make_df(
        spark, [row for file_rows in files for row in file_rows], LINE_SCHEMA
    )


def make_station_line(
    station: str, day: date | str, high: object, low: object, suffix: str = ""
) -> str:
    date_str = day if isinstance(day, str) else f"{day:%Y%m%d}"
    return f"{station} 0 {date_str} {'0 ' * 14}{high} {low}{suffix}"


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of a Spark text output directory, ordered by part file name."""
    text = "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(folder).glob("part-*"))
    )
    return text.split("\n")[:-1]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[len(expected_rows):][:3]} extra, {expected_rows[len(actual_rows):][:3]} missing"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-10)
    return got == want
