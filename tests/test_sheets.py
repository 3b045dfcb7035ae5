"""Tests for reading and unpivoting wide CSV sheets, using synthetic data."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest

from tests.awkward import CELLS, LABELS
from tests.support import (
    to_multiset,
    get_file_mtimes,
    get_executed_plan,
    get_max_partition_share,
    make_sheet,
    write_text,
)
from yearloom import (
    ACCIDENTS,
    FATALITIES,
    BrokenQuoting,
    UnusableSheet,
    dataset_named,
    load_missing_years,
    read_sheet,
)
from yearloom.functions.cells import count_of
from yearloom.session import clone_session
from yearloom.sources.sheets import write_sheet

SHEET_CSV = 'Sl. No.,States/UTs,2018,2019\r\n1,Alpha,10,20\r\n2,NA,NA,5.0\r\n3,"Gamma, East",0,7.9'
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "150",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "text", [SHEET_CSV, f"\N{BOM}{SHEET_CSV}\r\n\r\n", f"\r\n{SHEET_CSV}\r\n  \r\n"]
)
def test_unpivots_sheet_to_one_row_per_cell(spark, tmp_path, text, multiline):
    sheet = read_sheet(
        spark, write_text(tmp_path / "sheet.csv", text), ACCIDENTS, multiline
    )
    assert sheet.years == [2018, 2019]
    assert to_multiset(sheet.figures()) == to_multiset(
        [(2018, "Alpha", 10), (2018, "NA", 0), (2018, "Gamma, East", 0)]
        + [(2019, "Alpha", 20), (2019, "NA", 5), (2019, "Gamma, East", 7)]
    )


def test_unpivot_can_preserve_nulls_and_filter_years(spark):
    sheet = make_sheet(spark, [2018, 2019], [("Alpha", "NA", "1"), ("", "2", "3")])
    assert to_multiset(sheet.figures([2018], count_of)) == to_multiset(
        [(2018, "Alpha", None), (2018, None, 2)]
    )
    assert sheet.figures([]).collect() == []


def test_column_types_are_derived_from_header(spark, tmp_path):
    typed_df = read_sheet(
        spark, write_text(tmp_path / "sheet.csv", SHEET_CSV), ACCIDENTS
    ).typed()
    assert typed_df.dtypes[1:] == [
        ("States/UTs", "string"),
        ("2018", "bigint"),
        ("2019", "bigint"),
    ]
    assert [tuple(row)[2:] for row in typed_df.collect()] == [
        (10, 20),
        (None, 5),
        (0, None),
    ]


def test_uses_first_of_duplicate_year_columns(spark, tmp_path):
    text = "Sl. No.,States/UTs,2019,2018,2018,2020.1,\n1,Alpha,1,2,3,4,5\n"
    sheet = read_sheet(spark, write_text(tmp_path / "sheet.csv", text), ACCIDENTS)
    assert to_multiset(sheet.figures()) == to_multiset(
        [(2019, "Alpha", 1), (2018, "Alpha", 2)]
    )


def test_keeps_rows_with_missing_or_extra_fields(spark, tmp_path):
    text = "Sl. No.,States/UTs,2018\n1,Short\n2,Long,4,5\n"
    sheet = read_sheet(spark, write_text(tmp_path / "sheet.csv", text), ACCIDENTS)
    assert to_multiset(sheet.figures()) == to_multiset(
        [(2018, "Short", 0), (2018, "Long", 4)]
    )


@pytest.mark.parametrize(
    "text", ["", "Sl. No.,States/UTs,Notes\n", "Sl. No.,State,2018\n1,A,2\n"]
)
def test_rejects_sheet_without_label_or_year_column(spark, tmp_path, text):
    with pytest.raises(UnusableSheet):
        read_sheet(spark, write_text(tmp_path / "sheet.csv", text), ACCIDENTS)


def test_missing_sheet_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sheet(spark, str(tmp_path / "sheet.csv"), ACCIDENTS)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_text(tmp_path / "a b.csv", "Sl. No.,States/UTs,2018,2019,\n1,Alpha,1,2,\n")
    write_text(tmp_path / "c.csv", "Sl. No.,States/UTs,2019,2018,\n2,Beta,3,4,\n")
    write_text(tmp_path / "empty.csv", "")
    assert to_multiset(
        read_sheet(spark, str(tmp_path), ACCIDENTS).figures()
    ) == to_multiset(
        [(2018, "Alpha", 1), (2019, "Alpha", 2), (2019, "Beta", 3), (2018, "Beta", 4)]
    )


def test_year_missing_from_some_files_requires_partial_years(spark, tmp_path):
    write_text(tmp_path / "a.csv", "Sl. No.,States/UTs,2018\n" + "1,Alpha,1\n" * 9)
    write_text(tmp_path / "b.csv", "Sl. No.,States/UTs,2018,2019\n2,Beta,3,4\n")
    with pytest.raises(UnusableSheet, match=r"a.csv lacks \[2019\]"):
        read_sheet(spark, str(tmp_path), ACCIDENTS)
    long_df = read_sheet(spark, str(tmp_path), ACCIDENTS, partial_years=True).figures()
    assert to_multiset(long_df) == {
        (2018, "Alpha", 1): 9,
        (2018, "Beta", 3): 1,
        (2019, "Beta", 4): 1,
    }


@pytest.mark.parametrize(("multiline", "scans"), [(False, 1), (True, 2)])
def test_scan_count_is_independent_of_header_count(spark, tmp_path, multiline, scans):
    for year in (2018, 2019, 2020):
        write_text(
            tmp_path / f"{year}.csv", f"Sl. No.,States/UTs,{year}\n1,Alpha,{year}\n"
        )
    long_df = read_sheet(
        spark, str(tmp_path), ACCIDENTS, multiline, partial_years=True
    ).figures()
    assert get_executed_plan(long_df).count("FileScan") == scans
    assert to_multiset(long_df) == to_multiset(
        (year, "Alpha", year) for year in (2018, 2019, 2020)
    )


@pytest.mark.parametrize(("lines", "joins"), [(2, 1), (60, 2)])
def test_extra_join_is_planned_only_when_record_spans_splits(
    spark, tmp_path, lines, joins
):
    label = "line\n" * lines
    path = write_text(
        tmp_path / "sheet.csv", f'Sl. No.,States/UTs,2020\n1,"{label}",3\n'
    )
    session = clone_session(spark, TINY_SPLITS_CONF)
    long_df = read_sheet(session, path, ACCIDENTS, multiline=True).figures()
    plan = get_executed_plan(long_df)
    assert (plan.count("FileScan"), plan.count("Join")) == (2, joins)
    assert len(re.findall(r"- Exchange .*REPARTITION_BY_NUM", plan)) == 1
    assert to_multiset(long_df) == to_multiset([(2020, label, 3)])


@pytest.mark.parametrize("multiline", [False, True])
def test_irregular_rows_are_parsed_with_their_own_file_header(
    spark, tmp_path, multiline
):
    header = "Sl. No.,States/UTs,2018,Notes"
    write_text(tmp_path / "a.csv", f"{header}\n1,,5,x\n1,,5,x\n\n{header}\n,\n")
    write_text(
        tmp_path / "b.csv", f"Unit,NOTES,2019,States/UTs\n7,y,,NA,extra\n{header}\n"
    )
    write_text(tmp_path / "no_rows.csv", "Unit,States/UTs,2020\n")
    write_text(tmp_path / "no_years.csv", 'Sl. No.,States/UTs\n1,"never read\n')
    sheet = read_sheet(spark, str(tmp_path), ACCIDENTS, multiline, partial_years=True)
    assert sheet.frame.columns == [*header.split(","), "Unit", "2019", "2020"]
    assert to_multiset(sheet.frame.select("Notes")) == to_multiset(
        zip(["x", "x", None, "y", "States/UTs"])
    )
    assert to_multiset(sheet.cells()) == to_multiset(
        [("1", 2018, None, "5"), ("1", 2018, None, "5"), (None, 2018, None, None)]
        + [("7", 2019, "NA", None), ("Sl. No.", 2019, "Notes", "2018")]
    )
    assert sheet.cells([1999, 2020]).collect() == sheet.cells([]).collect() == []


def test_skips_repeated_header_rows(spark, tmp_path):
    path = write_text(tmp_path / "joined.csv", f"{SHEET_CSV}\r\n{SHEET_CSV}")
    assert read_sheet(spark, path, ACCIDENTS).frame.count() == 6


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    rows = [(label, "1") for label in LABELS] + [("Alpha", cell) for cell in CELLS]
    assert write_sheet(make_sheet(spark, [2020], rows), str(tmp_path / "sheet"))
    assert not write_sheet(
        make_sheet(spark, [2020], rows[:30]), str(tmp_path / "plain")
    )
    cells_df = read_sheet(
        spark, str(tmp_path / "sheet"), ACCIDENTS, multiline=True
    ).cells()
    assert to_multiset(cells_df.select("label", "cell")) == to_multiset(
        (a or None, b or None) for a, b in rows
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("second", ["", '"provisional', 'a 5" kerb'])
def test_malformed_quoting_fails_load_before_writing(
    spark, lake, tmp_path, multiline, second
):
    text = f'Sl. No.,States/UTs,2020,Notes\n1,A,1,"provisional\n2,B,2,\n3,C,3,{second}\n4,D,4,\n'
    sheet = read_sheet(
        spark, write_text(tmp_path / "sheet.csv", text), ACCIDENTS, multiline
    )
    with pytest.raises(BrokenQuoting, match="sheet.csv has a quoted field"):
        load_missing_years(sheet, lake)
    assert get_file_mtimes(lake.root) == {}


def test_multiline_handles_embedded_newlines_with_unescaped_quotes(spark, tmp_path):
    text = 'Sl. No.,States/UTs,2019,"Notes\n(if any)",2020\r\n1,A,1,"x\ny",2\r\n2,B,3,5" kerb,4\r\n'
    path = write_text(tmp_path / "sheet.csv", text)
    assert to_multiset(
        read_sheet(spark, path, ACCIDENTS, multiline=True).figures()
    ) == to_multiset([(2019, "A", 1), (2020, "A", 2), (2019, "B", 3), (2020, "B", 4)])
    with pytest.raises(BrokenQuoting, match="multiline is off"):
        read_sheet(spark, path, ACCIDENTS)


@pytest.mark.parametrize("remark", ['"a ""b"", c"', 'a 5" kerb', '"two\nlines"'])
def test_large_file_is_split_regardless_of_cell_content(spark, tmp_path, remark):
    text = (
        "Sl. No.,States/UTs,2020,Notes\n"
        + "1,Alpha,2,\n" * 400
        + f"2,Beta,3,{remark}\n"
    )
    session = clone_session(spark, TINY_SPLITS_CONF)
    path = write_text(tmp_path / "sheet.csv", text)
    long_df = read_sheet(session, path, ACCIDENTS, multiline="\n" in remark).figures()
    assert to_multiset(long_df) == {(2020, "Alpha", 2): 400, (2020, "Beta", 3): 1}
    assert get_max_partition_share(long_df) < 0.3


def test_records_spanning_splits_match_sequential_parser(spark, tmp_path):
    rng = random.Random(3)
    tokens = ["a", ",", '""', "\n", "\n", "\r\n", "1,b,2\n", " "]

    def make_random_field() -> str:
        content = "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 5, 150])))
        return rng.choice(
            ["", "b", '5" kerb', 'kerb 5"', f'"{content}"', f'"{content}"']
        )

    records = [f"{i},{make_random_field()},{make_random_field()}" for i in range(200)]
    text = "\r\n".join(["Sl. No.,States/UTs,2020", *records])
    session = clone_session(spark, TINY_SPLITS_CONF)
    path = write_text(tmp_path / "sheet.csv", text)
    _, *expected = csv.reader(io.StringIO(text, newline=""))
    actual_df = read_sheet(session, path, ACCIDENTS, multiline=True).frame
    assert to_multiset(actual_df) == to_multiset(
        [field or None for field in row] for row in expected
    )


def test_dataset_lookup_requires_exact_name():
    assert dataset_named("people-killed") is FATALITIES
    with pytest.raises(ValueError, match="unknown dataset 'State'"):
        dataset_named("State")
