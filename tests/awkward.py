"""Small synthetic edge-case tables with ties, duplicates, nulls, boundary values and deliberately corrupted lines."""

import math
import random
from collections.abc import Iterable, Iterator
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyline.sources.tables import LINE_SCHEMA
from tests.support import STATION_SCHEMA, make_arrow_table

DatedLines = Iterator[tuple[date, str]]

_STATIONS = [
    ("01", "A", "X", 10.0, 179.9),
    ("1", "A", "X", 10.0, 180.0),
    ("2", None, None, 10.0, -179.9),
    ("NULL", "B", "x ", 10.0, -179.9),
    ("é", "C", "Y", 90.0, 0.0),
    ("5", "D", "Y", 89.9, -120.0),
    ("6", "E", "Y", 89.5, 60.0),
    ("7", "F", "", -5.0, -5.0),
    ("8", "G", "Z", math.nan, 0.0),
    ("9", "H", "Z", 91.0, None),
    ("no lines", "I", "Z", 10.0, 179.95),
]
_STATION_CODES = [code for code, *_ in _STATIONS[:-1]] + ["unlisted"]
_WORDS = ["the"] * 12 + [
    "The",
    "the,",
    "«the»",
    "a",
    "NULL",
    "--",
    "x\x0by",
    "p\xa0q",
    "Ａ",
    "\U0001f600",
    "\x01z",
]


def write_edge_case_tables(output_dir: Path, empty: bool = False, seed: int = 0) -> str:
    """Write all tables to ``output_dir`` as Parquet. If ``empty`` is set, write them with no rows."""
    rng = random.Random(seed)
    events = [
        (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, "a", "A"]),
            rng.choice([None, math.nan, -0.0, 999]),
        )
        for _ in range(30)
    ]
    documents = [
        (n, rng.choice([None, "en"]), f"{text}\r\n{text}")
        for n, (_, text) in enumerate(_generate_text_lines(rng))
    ]
    tables = {
        "text_lines": (_simulate_delivery(rng, _generate_text_lines(rng)), LINE_SCHEMA),
        "access_lines": (
            _simulate_delivery(rng, _generate_access_lines(rng)),
            LINE_SCHEMA,
        ),
        "count_lines": (
            _simulate_delivery(rng, _generate_count_lines(rng)),
            LINE_SCHEMA,
        ),
        "station_lines": (
            _simulate_delivery(rng, _generate_station_lines(rng)),
            LINE_SCHEMA,
        ),
        "extremes_lines": (
            _simulate_delivery(rng, _generate_extremes_lines(rng)),
            LINE_SCHEMA,
        ),
        "stations": (_STATIONS, STATION_SCHEMA),
        "events": (events, "user_id bigint, event_type string, value double"),
        "documents": (documents, "doc_id bigint, lang string, text string"),
    }
    for name, (records, schema) in tables.items():
        pq.write_table(
            make_arrow_table([] if empty else records, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _date_range(start_date: date, count: int, step: int = 1) -> list[date]:
    return [start_date + timedelta(days=n * step) for n in range(count)]


def _simulate_delivery(
    rng: random.Random, lines: Iterable[tuple[date, str]]
) -> list[tuple]:
    """Assign lines to files by arrival date, making some early, late, duplicated, truncated, empty or null."""
    records, last_line_no = [], {}
    for day, line in lines:
        arrival_date = day + timedelta(
            days=rng.choice([1] * 12 + [-1, 0, 2, 3, 4, 7, 8, 40])
        )
        file_id = (
            arrival_date.toordinal() * 7919 % 10007 - 5000
        ) * 2**40 + rng.randrange(2)
        line_no = last_line_no[file_id] = last_line_no.get(file_id, -2) + rng.choice(
            [1] * 9 + [2, 61]
        )
        line = rng.choice([line] * 40 + [None, "", " ", line[: len(line) // 2]])
        folder = rng.choice(["big"] * 5 + ["Big", "é", "", None])
        record = (
            file_id,
            line_no,
            folder,
            datetime.combine(arrival_date, time(23 * (arrival_date.day % 2))),
            line,
        )
        records += [record] * rng.choice([1] * 9 + [3])
    rng.shuffle(records)
    return records


def _generate_text_lines(rng: random.Random) -> DatedLines:
    for day in _date_range(date(2023, 12, 1), 40, 3) + _date_range(
        date(2024, 9, 20), 6
    ):
        for _ in range(4):
            words = rng.choices(
                [*_WORDS, f"w{day.month}", f"rare{rng.randrange(60)}"],
                k=rng.randrange(9),
            )
            yield day, rng.choice([" ", " \t", "\f"]).join(words)


def _generate_access_lines(rng: random.Random) -> DatedLines:
    for day in _date_range(date(2023, 11, 20), 110) + _date_range(
        date(2024, 8, 1), 30, 5
    ):
        edge_case_dates = [
            f" {day}",
            f"{day}\t",
            f"{day:%Y%m%d}",
            f"{day.year}/{day.month}/{day.day}",
            "",
            "2023-02-29",
        ]
        for _ in range(rng.choice([0, 9, 10, 11, 12, 50])):
            user_ids = [f"u{rng.randrange(70)}" for _ in range(3)]
            user = rng.choice(["monitor"] * 3 + ["", "Ａ", "\U0001f600", *user_ids])
            date_str = rng.choice(
                [str(day)] * 40
                + edge_case_dates
                + ["1900-01-01", "2099-12-31", "2100-01-01"]
            )
            yield day, f"{user},{date_str}{rng.choice(['', '', ',,', ',web'])}"


def _generate_count_lines(rng: random.Random) -> DatedLines:
    day = date(2024, 1, 1)
    for _ in range(150):
        key = rng.choice([*map(str, _date_range(day, 20)), "", " x", "NULL"])
        count = rng.choice(
            [
                "1",
                "1",
                "+2",
                "-3",
                "0" * 30 + "7",
                2**63 - 1,
                1 - 2**63,
                2**63,
                " 4",
                "4.0",
                "\t4",
            ]
        )
        yield day, f"{key}\t{count}"


def _generate_extremes_lines(rng: random.Random) -> DatedLines:
    values = [
        "50",
        "50.",
        "-0.0",
        "0",
        ".5e1",
        "NULL",
        "999",
        "-99999.0",
        "1e7",
        "1e999",
        "NaN",
        "",
    ]
    for _ in range(150):
        fields = [
            rng.choice(["2020", "1930", "NULL", "\x012021"]),
            *rng.choices(values, k=2),
            "checked",
        ]
        yield date(2025, 1, 1), rng.choice(" \t\x0b").join(
            fields[: rng.choice([2, 3, 3, 3, 4])]
        )


def _generate_station_lines(rng: random.Random) -> DatedLines:
    edge_case_values = [
        "9999.9",
        "999.9",
        "-999.9",
        "-0.4",
        "-0.0",
        "5.3*",
        "045.7",
        "-100.3",
        "90.0",
        "32.0",
        "45",
        "x.y",
    ]
    period_starts = [
        (year, *month_day)
        for year in range(2019, 2024)
        for month_day in ((2, 24), (12, 26))
    ]
    for station in _STATION_CODES:
        high, low = "50.0", "40.0"
        for day in (
            day
            for start in period_starts
            for day in _date_range(date(*start), 11)
            if rng.random() < 0.9
        ):
            if rng.random() < 0.45:
                high, low = (
                    rng.choice(
                        [f"{rng.randrange(6, 16) * 5}.{rng.randrange(2)}"] * 60
                        + edge_case_values
                    )
                    for _ in "hl"
                )
            for _ in range(rng.choice([1] * 8 + [2, 3])):
                date_str = rng.choice(
                    [f"{day:%Y%m%d}"] * 90 + ["20230229", "19000101", "201", "%/=é01"]
                )
                fields = [
                    station,
                    "0",
                    date_str,
                    *rng.choices(["1.5", "999.9", "9999.9", "?"], k=14),
                ]
                fields += rng.choice([[high, low]] * 12 + [["9999.9"] * 2, [low, high]])
                fields += [
                    rng.choice(["0.10G", "0.00I", "99.99", "1.25", "1.0GG"]),
                    "999.9",
                    "010000",
                ]
                yield day, rng.choice(["", "\t"]) + "  ".join(
                    fields[: rng.choice([22] * 9 + [19])]
                )
