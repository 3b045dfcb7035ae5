"""Test column expressions against hand-computed values and pure Python. Edge cases are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.awkward import CELLS, INT_MAX, INT_MIN, LABELS, format_csv_line
from tests.support import reference_parse_count, setting
from yearloom.frames import create_small_df
from yearloom.functions import cells, csv_text, labels, numbers, years

# Each case is an input cell and the expected results of count_of, whole_number and strict_int.
PARSING_CASES = [
    ("12", 12, 12, 12),
    ("+12", 12, 12, 12),
    ("0012", 12, 12, 12),
    ("-8", -8, -8, -8),
    (" 12 ", 12, 12, None),
    ("10.0", 10, 10, None),
    ("12.9", 12, None, None),
    ("-3.7", -3, None, None),
    ("1E+01", 10, None, None),
    ("2147483648", INT_MAX, 2147483648, None),
    ("3e9", INT_MAX, None, None),
    ("-3e9", INT_MIN, None, None),
    ("Infinity", INT_MAX, None, None),
    ("-Infinity", INT_MIN, None, None),
    ("9" * 19, INT_MAX, None, None),
    *(
        (text, None, None, None)
        for text in (None, "", "NA", "NaN", "1,012", "12d", "12\n", "\t1")
    ),
]


def evaluate(spark, texts, *column_fns):
    df = create_small_df(spark, zip(texts), "text string")
    return [
        tuple(row)
        for row in df.select(*(fn(F.col("text")) for fn in column_fns)).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cell_parsers_return_expected_values(spark, ansi):
    parsers = cells.count_of, cells.whole_number, cells.strict_int
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        actual = evaluate(spark, [case[0] for case in PARSING_CASES], *parsers)
    assert actual == [case[1:] for case in PARSING_CASES]


def test_count_parsing_matches_reference_on_all_short_strings(spark):
    texts = ["".join(chars) for chars in itertools.product("07.e-+ ", repeat=4)] + CELLS
    expected = [
        (reference_parse_count(text), reference_parse_count(text) or 0)
        for text in texts
    ]
    assert evaluate(spark, texts, cells.count_of, cells.filled_count) == expected


def test_repairs_only_unambiguous_cells(spark):
    expected = {"1,012": 1012, "4,70,403": 470403, " 12* ": 12, "nil": 0, "12.9": 12}
    expected["\N{FULLWIDTH DIGIT TWO}\N{FULLWIDTH DIGIT NINE}"] = 29
    expected |= dict.fromkeys(["1,5", "1,0123", "1*2", "*", "-", "awaited", "NA", None])
    assert evaluate(spark, expected, cells.mended_count) == list(zip(expected.values()))


def test_only_exact_null_markers_become_null(spark):
    texts = [*cells.NULL_MARKERS, " NA", "na", "nil", "0"]
    non_null_texts = [
        text
        for (text,) in evaluate(spark, texts, cells.without_markers)
        if text is not None
    ]
    assert non_null_texts == [" NA", "na", "nil", "0"]


def test_year_requires_exactly_four_ascii_digits(spark):
    invalid_years = [
        "2020.1",
        "20201",
        " 2020",
        "2020\n",
        "2020-21",
        "+202",
        "202\N{FULLWIDTH DIGIT ONE}",
    ]
    assert evaluate(spark, ["2020", *invalid_years], years.year_of) == [(2020,)] + [
        (None,)
    ] * len(invalid_years)
    assert years.find_year_positions([*invalid_years, "2021", "2019", "2021"]) == {
        2019: 8,
        2021: 7,
    }
    assert years.find_year_positions(["y2020", "2021", "y2025_h1"], prefix="y") == {
        2020: 0
    }


def test_label_normalization_changes_only_case_and_ascii_spaces(spark):
    texts = ["  Hit  and   RUN ", "a\N{NO-BREAK SPACE}b\t", "   ", None]
    expected = [("hit and run",), ("a\N{NO-BREAK SPACE}b\t",), (None,), (None,)]
    assert evaluate(spark, texts, labels.folded) == expected


def test_csv_parsing_matches_python_csv_module(spark):
    rng = random.Random(1)
    file_contents = []
    for _ in range(150):
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        rows = [[i, *rng.choices(LABELS, k=rng.randrange(4))] for i in range(4)]
        line_ending = rng.choice(["\n", "\r\n"])
        file_contents.append(
            line_ending.join(format_csv_line(row, quoting) for row in rows)
            + rng.choice(["", line_ending])
        )

    def parse_csv(content):
        records = F.array_prepend(
            csv_text.data_records(content), csv_text.header_record(content)
        )
        return F.transform(
            records,
            lambda record: F.transform(
                csv_text.split_fields(record), csv_text.field_text
            ),
        )

    for content, (actual,) in zip(
        file_contents, evaluate(spark, file_contents, parse_csv), strict=True
    ):
        expected = csv.reader(io.StringIO(content, newline=""))
        assert actual == [[field or None for field in row] for row in expected]


def test_csv_parsing_skips_blank_lines_and_byte_order_mark(spark):
    file_contents = ["\N{BOM}\n  \r\na,b\r\n \r\n1,2\r\n\r\n", "a,b\n  ", " \n", None]
    parsers = csv_text.header_record, csv_text.data_records, csv_text.has_data_records
    assert evaluate(spark, file_contents, *parsers) == [
        ("a,b", ["1,2"], True),
        ("a,b", [], False),
        (None, [], False),
        (None, None, None),
    ]


def test_parses_very_long_records_and_files_without_truncation(spark):
    wide_record = ",".join(['"a ""b"", c"'] * 50_000)
    long_field = '"' + 'x""' * 50_000 + '"'
    content = "\n".join(["h", wide_record, long_field, *["1,2", ""] * 50_000])

    def count_fields(text):
        return F.transform(
            csv_text.data_records(text),
            lambda record: F.size(csv_text.split_fields(record)),
        )

    assert evaluate(spark, [content], count_fields) == [([50_000, 1, *[2] * 50_000],)]


def test_row_statistics_ignore_nulls(spark):
    rows = list(itertools.product([None, -3, 0, 8, INT_MAX], repeat=4))
    columns = list("abcd")
    df = create_small_df(spark, rows, "a int, b int, c int, d int")
    stat_exprs = (
        numbers.row_non_null_count(columns),
        numbers.row_mean(columns),
        numbers.row_median(columns),
    )
    for row, actual in zip(rows, df.select(*stat_exprs).collect(), strict=True):
        non_null_values = [value for value in row if value is not None]
        mean_and_median = (
            (statistics.fmean(non_null_values), statistics.median(non_null_values))
            if non_null_values
            else (None, None)
        )
        assert tuple(actual) == pytest.approx((len(non_null_values), *mean_and_median))


def test_array_gcd_matches_math_gcd(spark):
    euclid_worst_case = [4660046610375530309, 7540113804746346429]
    arrays = [[6], [4, 6, 10], [6, 10, 15], [3 * 2**40, 9 * 2**35], euclid_worst_case]
    df = create_small_df(spark, zip(arrays), "values array<bigint>")
    actual = [row[0] for row in df.select(numbers.array_gcd(F.col("values"))).collect()]
    assert actual == [math.gcd(*values) for values in arrays]
