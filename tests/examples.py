"""Test cases for each job: input lines, hand-computed expected output, and malformed lines that must fail the job.

All lines are synthetic, and the malformed ones are intentionally invalid.
"""

from typing import NamedTuple

from tests.support import make_station_line


class Example(NamedTuple):
    lines: list[str]
    expected: list[tuple]
    malformed: dict[str, str]


EXAMPLES = {
    "word_count": Example(
        lines=[
            "to be  or\tnot to be",
            "",
            " To be,",
            "be\fé 10 9",
            "x\x0by p\xa0q",
            "\U0001f600 Ａ",
        ],
        expected=[
            ("10", 1),
            ("9", 1),
            ("To", 1),
            ("be", 3),
            ("be,", 1),
            ("not", 1),
            ("or", 1),
            ("p\xa0q", 1),
            ("to", 2),
            ("x\x0by", 1),
            ("é", 1),
            ("Ａ", 1),
            ("\U0001f600", 1),
        ],
        malformed={},
    ),
    "daily_access_count": Example(
        lines=[
            "u1,2020-01-02",
            "u2,2020-01-01",
            "u1,2020-01-02",
            "u3,2020-01-02,extra",
            ",2020-01-03",
            "u4, 2020-01-01",
            "u5,,x",
            '"u,6",2020-01-01',
        ],
        expected=[
            ("", 1),
            (" 2020-01-01", 1),
            ("2020-01-01", 1),
            ("2020-01-02", 3),
            ("2020-01-03", 1),
            ('6"', 1),
        ],
        malformed={
            "": "empty",
            "u1": "too_few_fields",
            "u1,": "too_few_fields",
            "u1,,": "too_few_fields",
        },
    ),
    "access_count_sort": Example(
        lines=[
            "d1\t10",
            "d3\t+9",
            "d2\t9",
            "d2\t9",
            "d4\t-1",
            "d5\t007\textra",
            "d6\t2147483648",
            "\t8",
        ],
        expected=[
            ("d4", -1),
            ("d5", 7),
            ("", 8),
            ("d2", 9),
            ("d2", 9),
            ("d3", 9),
            ("d1", 10),
            ("d6", 2**31),
        ],
        malformed={
            "": "empty",
            "d1 7": "too_few_fields",
            "d1\t\t": "too_few_fields",
            "d1\t\t7": "bad_number",
            "d1\t 7": "bad_number",
            "d1\t7.0": "bad_number",
            f"d1\t{2**63}": "bad_number",
        },
    ),
    "yearly_extremes": Example(
        lines=[
            make_station_line("0", "20190101", "45.7*", "5.3"),
            "\x01\t 0  0\x0b20190702" + " 0" * 14 + "\f102.4 -12.8 0 0 0 ",
            make_station_line("0", "20191231", "9999.9", "-5.3"),
            make_station_line("0", "20200101", "9999.9", "61.2"),
            make_station_line("0", "20200102", "50.0", "40.9"),
            make_station_line("0", "20210101", "9.5", "-0.4"),
            make_station_line("0", "20220101", "9999.9", "9999.9"),
            make_station_line("0", "20230101", "61.9", "-100.3"),
            make_station_line("0", "n/a?", "1e2", "+.5"),
        ],
        expected=[
            ("2019", 102.0, -12.0),
            ("2020", 61.0, 40.0),
            ("2021", 9.5, 0.0),
            ("2022", None, None),
            ("2023", 61.0, -10.0),
            ("n/a?", 100.0, 0.5),
        ],
        malformed={
            "": "empty",
            " \t": "too_few_fields",
            make_station_line("0", "20190101", "45.7", ""): "too_few_fields",
            make_station_line(
                "0", "20190101", "45.7", "\x01\x02\x03"
            ): "too_few_fields",
            make_station_line("0", "201", "45.7", "5.3"): "short_field",
            make_station_line("0", "20190101", "45", "5.3"): "short_field",
            make_station_line("0", "20190101", "45.7", "5.\x01"): "short_field",
            make_station_line("0", "20190101", "inf", "5.3"): "bad_number",
            make_station_line("0", "YEARMODA", "MAX", "MIN"): "bad_number",
        },
    ),
    "yearly_extremes_sort": Example(
        lines=[
            "2019\t1.02E2\t-12.",
            " 2020 61.0 40.0 extra",
            "2021\t9.5\t-0.0",
            "2021\t9.5\t0.0\t",
            "2022\tNULL\tNULL",
            "2023\t61.0\t-10.25",
            "NULL\t61\tNULL",
        ],
        expected=[
            ("2021", 9.5, 0.0),
            ("2021", 9.5, 0.0),
            ("2023", 61.0, -10.25),
            ("2020", 61.0, 40.0),
            ("NULL", 61.0, None),
            ("2019", 102.0, -12.0),
            ("2022", None, None),
        ],
        malformed={
            "": "empty",
            "2019\t102.0\t": "too_few_fields",
            "2019  102.0 -12.0": "bad_number",
            "2019\tNaN\t1.0": "bad_number",
            "2019\t1.0\t1e999": "bad_number",
            "2019\t12d\t1.0": "bad_number",
        },
    ),
}
