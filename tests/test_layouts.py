"""Fuzz tests comparing the layouts with pure-Python reference parsers on randomly corrupted synthetic lines."""

import math
import random
import re
from contextlib import suppress
from datetime import date

import pytest

from tallyline.layouts import ACCESS_LOG, DAILY_COUNTS, EXTREMES, STATION_READINGS
from tallyline.layouts.access import visits
from tallyline.layouts.station import reports
from tests.support import assert_same_rows, make_raw_lines_df, make_station_line

NOISE_TOKENS = [
    *" \t\x0b\f\x00\x01\x1f\x85\xa0 é\U0001f600٣,*.-+eE$\\0123999",
    "",
    "",
    "  ",
    "NULL",
]
LOGIN_LINES = ["ann,2024-02-29", "b,1999-12-31,web", ",2000-01-01,,"]
COUNT_LINES = ["d\t7", "\t-9223372036854775808\tx"]
EXTREMES_LINES = ["2020 1.5 NULL", " 1930\t-0.0\t1e308 x"]
STATION_LINES = [
    make_station_line("s", "20200229", "45.7*", "-0.4"),
    make_station_line("01", "19991231", "999.9", "9999.9", " 0.1G"),
]


def corrupt_lines(seed_lines):
    rng, fuzzed_lines = random.Random(13), set()
    while len(fuzzed_lines) < 4000:
        line = rng.choice(seed_lines)
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(NOISE_TOKENS)
                + line[position + rng.randrange(2) :]
            )
        fuzzed_lines.add(line)
    return sorted(fuzzed_lines)


def require_match(pattern, text):
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def fields(line, separator):
    return re.split(separator, line.strip("".join(map(chr, range(33)))), flags=re.ASCII)


def number(text):
    value = float(require_match(r"[-+.\deE]+", text))
    if math.isinf(value):
        raise ValueError(text)
    return value


def login(line):
    user, day, *_ = line.rstrip(",").split(",")
    return user, day


def visit(line):
    user, day = login(line)
    return require_match(".+", user), date.fromisoformat(
        require_match(r"(19|20)\d\d-\d\d-\d\d", day)
    )


def daily_count(line):
    day, count, *_ = line.split("\t")
    if not -(2**63) <= int(require_match(r"[-+]?\d+", count)) < 2**63:
        raise ValueError(count)
    return day, int(count)


def archived(line):
    year, max_temp, min_temp, *_ = fields(line, r"\s")
    return year, *(
        None if text == "NULL" else number(text) for text in (max_temp, min_temp)
    )


def cut_readings(line):
    parts = fields(line, r"\s+")
    return require_match(".{4}", parts[2][:4]), *(
        number(require_match(".{3}", parts[i][:3])) for i in (17, 18)
    )


def report(line):
    parts = fields(line, r"\s+")
    day = require_match(r"(19|20)\d{6}", parts[2])
    raw_temps = [require_match(r"-?\d{1,4}\.\d\*?", parts[i]) for i in (17, 18)]
    temps_in_tenths = [
        None if text.startswith("999") else int(re.sub(r"[.*]", "", text))
        for text in raw_temps
    ]
    return parts[0], date(int(day[:4]), int(day[4:6]), int(day[6:])), *temps_in_tenths


CASES = {
    login: (LOGIN_LINES, ACCESS_LOG.table, "user_name access_date"),
    visit: (LOGIN_LINES, visits, "user_name visit_date"),
    daily_count: (COUNT_LINES, DAILY_COUNTS.table, "access_date access_count"),
    archived: (EXTREMES_LINES, EXTREMES.table, "year max_temp min_temp"),
    cut_readings: (STATION_LINES, STATION_READINGS.table, "year tmax tmin"),
    report: (STATION_LINES, reports, "station obs_date high_tenths low_tenths"),
}


@pytest.mark.parametrize("by_hand", CASES)
def test_layout_matches_reference_parser(spark, by_hand):
    seed_lines, parse, columns = CASES[by_hand]
    lines, expected = corrupt_lines(seed_lines), []
    for line in lines:
        with suppress(ValueError, IndexError):
            expected.append((line, *by_hand(line)))
    assert 200 < len(expected) < len(lines) - 50
    parsed_df = parse(
        make_raw_lines_df(spark, [*lines, None]).selectExpr("value", "value AS line"),
        "value",
    )
    assert_same_rows(parsed_df.select("line", *columns.split()), expected)
