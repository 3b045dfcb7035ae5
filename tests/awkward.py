"""Small synthetic test tables that consist mostly of edge-case values."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

SINGLE_LINE_LABELS = [
    *(
        "Alpha",
        "alpha",
        " Alpha",
        "Alpha  ",
        "Al  pha",
        "Al pha",
        "Alpho",
        "Olpho",
        "Beta",
        "B",
    ),
    *(
        None,
        "",
        " ",
        "   ",
        "NA",
        "null",
        "2020",
        "#1",
        "back\\slash",
        'ends in \\"',
        "tab\tbed",
    ),
    *(
        "Gamma, East",
        ",",
        '"',
        '""',
        '"Old Town"',
        'a ""b"", c',
        "\N{NO-BREAK SPACE}Alpha",
    ),
    *("Caf\N{LATIN SMALL LETTER E WITH ACUTE}", "Cafe\N{COMBINING ACUTE ACCENT}"),
    *("\N{NULL}", "a\N{NULL}, b", "\N{BOM}Alpha", "a\N{LINE SEPARATOR}b"),
    *("\N{AUTOMOBILE} lane", "\N{BUS} lane", "ward, " * 900, "ward, " * 899 + "word, "),
]
LABELS = [
    *SINGLE_LINE_LABELS,
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "\n",
    "ends\r",
]

SINGLE_LINE_CELLS = [
    *(
        None,
        "",
        " ",
        "NA",
        "N/A",
        "NaN",
        "nan",
        " NA",
        "#N/A N/A",
        "-1.#IND",
        "nil",
        "-",
        "+",
        ".",
    ),
    *(
        "0",
        "-0",
        "0.4",
        "007",
        "+12",
        " 12 ",
        "12.",
        "12.0",
        "12.000",
        "12.8",
        "-3.7",
        ".5",
        "-8",
    ),
    *(
        "1E+01",
        "1e-2",
        "1e",
        "4e9",
        "-4e9",
        "1e999",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "inf",
    ),
    *(
        "2147483647",
        "2147483647.5",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "9" * 18,
        "9" * 19,
    ),
    *(
        "0" * 20 + "5",
        "999999",
        "1000000",
        "1,012",
        "1 2",
        "12*",
        "12d",
        "0x10",
        "1_0",
        "\t12",
    ),
    *("\N{FULLWIDTH DIGIT ONE}", "\N{NO-BREAK SPACE}12", '"12"', "450"),
]
CELLS = [*SINGLE_LINE_CELLS, "12\n"]

MALFORMED_YEARS = [
    "FY22",
    "2022.0",
    " 2022",
    "2022 ",
    "+202",
    "20201",
    "2020-21",
    "22",
    "",
    "year",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    invalid_years = [None, 0, -5, 22, 20201, INT_MIN, INT_MAX]
    accidents = _generate_stored_rows(
        rng, [2010, 2011, 2012, 2014, 2016, 2019, 2020, *invalid_years], 700
    )
    fatalities = _generate_stored_rows(
        rng, [2014, 2015, 2019, 2022, *invalid_years], 400
    )
    return {
        "accident_sheet": _generate_sheet_rows(rng, 15, 120),
        "fatality_sheet": _generate_sheet_rows(rng, 12, 60),
        "stored_accidents": [
            *accidents,
            *_generate_stored_rows(rng, [2021], 60) * 6,
            (2013, None, None),
        ],
        "stored_fatalities": [*fatalities, (2017, "Alpha", 4), (2017, "Beta", -4)] * 2,
        "staged_lines": _generate_line_rows(rng),
        "sheet_files": _generate_file_rows(rng, 160),
    }


def format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _random_cell(rng: random.Random, cells: list = CELLS) -> str | None:
    return rng.choice(cells) if rng.random() < 0.5 else str(rng.randrange(4))


def _random_label(rng: random.Random, labels: list = LABELS) -> str | None:
    return "Alpha" if rng.random() < 0.33 else rng.choice(labels)


def _generate_sheet_rows(
    rng: random.Random, num_columns: int, num_rows: int
) -> list[tuple]:
    rows = [
        (_random_label(rng), *(_random_cell(rng) for _ in range(num_columns)))
        for _ in range(num_rows)
    ]
    rows += [
        ("Silent", *["NA"] * num_columns),
        *[(None,) * (num_columns + 1)] * 3,
        *rows[:2] * 20,
    ]
    rows += [
        ("Two counts", "1", "900", *[None] * (num_columns - 2)),
        ("",) * (num_columns + 1),
    ]
    return [(rng.randrange(-(2**63), 2**63), *row) for row in rows]


def _generate_stored_rows(
    rng: random.Random, years: list, num_rows: int
) -> list[tuple]:
    values = [None, 0, 0, 0, 1, 1, 2, 2, 7, 7, 7, -3, 40, 500, INT_MAX, INT_MIN]
    return [
        (rng.choice(years), _random_label(rng), rng.choice(values))
        for _ in range(num_rows)
    ]


def _generate_line_rows(rng: random.Random) -> list[tuple]:
    error_rate_by_partition = {
        ("state", 2015): 0.0,
        ("state", 2021): 0.2,
        ("state", 2022): 0.2,
        ("state", 22): 0.0,
        ("people-killed", 2020): 0.02,
        ("people-killed", 2023): 0.2,
        ("people-killed", 2024): 0.2,
        ("deaths", 2022): 0.2,
        ("State", 2022): 0.0,
    }
    rows = [
        (1, 1, "state", 2030, "year,state_ut,accident"),
        (1, 2, "state", 2030, "  "),
    ]
    for (dataset, year), error_rate in [*error_rate_by_partition.items()] * 2:
        object_id = rng.randrange(2**63)
        lines = [f"{year},a header that looks like data,1"]
        for _ in range(70):
            has_bad_year = rng.random() < error_rate
            year_text = (
                rng.choice([*MALFORMED_YEARS, year - 1, "0022"])
                if has_bad_year
                else year
            )
            fields = [
                year_text,
                _random_label(rng, SINGLE_LINE_LABELS),
                _random_cell(rng, SINGLE_LINE_CELLS),
                "",
            ]
            quoting = rng.choice([csv.QUOTE_MINIMAL] * 5 + [csv.QUOTE_ALL])
            lines.append(
                format_csv_line(fields[: rng.choice([1, 2, 4] + [3] * 12)], quoting)
            )
        lines += [
            "",
            "   ",
            lines[1],
            *(["\t", ",,", " ,,"] if error_rate > 0.1 else []),
        ]
        rows += [
            (object_id, line_no, dataset, year, line)
            for line_no, line in enumerate(lines, start=1)
        ]
    return rows


def _generate_file_rows(rng: random.Random, num_files: int) -> list[tuple]:
    # The second timestamp falls in a daylight saving gap in America/New_York.
    timestamps = [
        datetime(2021, 1, 31, 23, 59, 59),
        datetime(2023, 3, 12, 2, 30),
        datetime(2024, 1, 1),
    ]
    timestamps += [
        datetime(2021, 1, 1) + timedelta(days=rng.randrange(1500)) for _ in range(20)
    ]
    delays = [
        timedelta(seconds=seconds) for seconds in (0, -1.5, 0.9, 86_400, 50_000_000)
    ]
    delays += [timedelta(days=30), timedelta(days=30, microseconds=1)]
    rows = []
    for _ in range(num_files):
        dataset = rng.choice(
            ["state"] * 8 + ["people-killed"] * 4 + [None, "State", ""]
        )
        path = rng.choice(
            ["inbox/central.csv"] * 4 + ["inbox/a.csv", "inbox/b b=%.csv", ""]
        )
        issued_at = rng.choice(timestamps)
        content = _generate_csv_content(rng, dataset)
        for _ in range(rng.choice([1, 1, 1, 3])):
            file_id = rng.randrange(-(2**63), 2**63)
            rows.append(
                (
                    file_id,
                    dataset,
                    path,
                    issued_at,
                    issued_at + rng.choice(delays),
                    content,
                )
            )
    return rows


def _generate_csv_content(rng: random.Random, dataset: str | None) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(
            [None, "", "\n", "  \r\n ", "\N{BOM}", "<html>\nSign in\n</html>"]
        )
    label_column = "States/UTs" if dataset == "state" else "Type of Collision"
    years = [str(year) for year in rng.choices(range(2019, 2025), k=rng.randrange(6))]
    years += rng.sample([*MALFORMED_YEARS, "Notes, if any", "0022"], rng.randrange(2))
    rng.shuffle(years)
    first_column = rng.choice(["Sl. No."] * 9 + ["2018"])
    header = [
        first_column,
        rng.choice([label_column] * 12 + [f" {label_column}", ""]),
        *years,
    ]
    records = [format_csv_line(header, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))]
    for i in range(rng.randrange(7)):
        fields = [
            i,
            _random_label(rng),
            *(_random_cell(rng) for _ in range(len(years) + 1)),
        ]
        records.append(
            format_csv_line(fields[: len(header) + rng.choice([-1, 0, 0, 0, 1])])
        )
    records.insert(rng.randrange(len(records) + 1), rng.choice(["", "  "]))
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BOM}"])
        + line_ending.join(records)
        + rng.choice(["", line_ending])
    )
