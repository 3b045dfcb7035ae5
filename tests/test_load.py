"""Tests for the monthly load and backfill. All sheets, including malformed cells, are synthetic."""

from __future__ import annotations

import random
import uuid
from dataclasses import astuple, replace
from pathlib import Path
from unittest.mock import patch

import pytest

from tests import awkward
from tests.support import (
    to_multiset,
    fail_first_task_attempt,
    get_file_mtimes,
    find_leftover_dirs,
    make_long_df,
    reference_parse_count,
    make_sheet,
    write_text,
)
from yearloom import (
    ACCIDENTS,
    CatalogTable,
    ConnectorTable,
    Dataset,
    FolderTable,
    Lake,
    Sheet,
    YearsNotLanded,
    append_missing_years,
    backfill,
    load_missing_years,
    read_sheet,
)
from yearloom.functions.cells import count_of
from yearloom.operators.tally import find_mismatched_years, tally_years
from yearloom.plans.load import APPENDED, PARQUET_WRITTEN, RAW_WRITTEN

YEARS = [2019, 2020, 2021]
SHEET_ROWS = [
    ("Alpha", "10.0", "NA", "4e9"),
    ("Alpha", "1", "2", "-3.7"),
    ("", "5", "6", None),
]
EXPECTED_ROWS_BY_YEAR = {
    2019: [(2019, "Alpha", 10), (2019, "Alpha", 1), (2019, None, 5)],
    2020: [(2020, "Alpha", 0), (2020, "Alpha", 2), (2020, None, 6)],
    2021: [(2021, "Alpha", 2**31 - 1), (2021, "Alpha", -3), (2021, None, 0)],
}
ALL_EXPECTED_ROWS = [row for rows in EXPECTED_ROWS_BY_YEAR.values() for row in rows]


class SimulatedCrash(Exception):
    pass


def crash_at_step(target_step):
    def on_step(step, years):
        if step == target_step:
            raise SimulatedCrash

    return on_step


@pytest.fixture
def sheet(spark):
    return make_sheet(spark, YEARS, SHEET_ROWS)


def test_loads_only_missing_years_and_is_idempotent(spark, sheet, lake):
    table = lake.table(ACCIDENTS)
    existing_rows = [(2020, "Outdated", None), (None, "Undated", 7)]
    table.append(make_long_df(spark, existing_rows))
    existing_mtimes = get_file_mtimes(table.path)

    loaded = load_missing_years(sheet, lake)

    report = {
        year: (tally.rows, tally.total, tally.gaps) for year, tally in loaded.items()
    }
    assert report == {2019: (3, 16, 0), 2021: (3, 2**31 - 4, 1)}
    assert to_multiset(table.read()) == to_multiset(
        existing_rows + EXPECTED_ROWS_BY_YEAR[2019] + EXPECTED_ROWS_BY_YEAR[2021]
    )
    assert list(lake.raw(ACCIDENTS).folders()) == [2019, 2021]
    assert to_multiset(lake.curated(ACCIDENTS).read(YEARS)) == to_multiset(
        EXPECTED_ROWS_BY_YEAR[2019] + EXPECTED_ROWS_BY_YEAR[2021]
    )
    assert existing_mtimes.items() <= get_file_mtimes(table.path).items()
    assert find_leftover_dirs(lake.root) == []

    mtimes_before_rerun = get_file_mtimes(lake.root)
    assert load_missing_years(replace(sheet, open_frame=pytest.fail), lake) == {}
    assert get_file_mtimes(lake.root) == mtimes_before_rerun


@pytest.mark.parametrize("seed", [1, 2])
def test_final_table_is_independent_of_year_arrival_order(spark, lake, seed):
    rng = random.Random(seed)
    years = list(range(2015, 2021))
    rows = [
        (label, *rng.choices(awkward.CELLS, k=len(years))) for label in awkward.LABELS
    ]
    full_sheet = make_sheet(spark, years, rows)
    for dropped_years in (rng.sample(years, 4), rng.sample(years, 3), []):
        load_missing_years(
            Sheet.of(full_sheet.frame.drop(*map(str, dropped_years)), ACCIDENTS), lake
        )
    assert to_multiset(lake.table(ACCIDENTS).read()) == to_multiset(
        (year, label or None, reference_parse_count(cell) or 0)
        for label, *cells in rows
        for year, cell in zip(years, cells)
    )


def test_load_can_preserve_nulls_and_set_files_per_year(spark, lake):
    sheet = make_sheet(spark, [2020], [("Alpha", "NA"), *[("Beta", "0")] * 20])
    load_missing_years(sheet, lake, fill=None, files_per_year=3)
    assert to_multiset(lake.table(ACCIDENTS).read()) == {
        (2020, "Alpha", None): 1,
        (2020, "Beta", 0): 20,
    }
    assert len(lake.curated(ACCIDENTS).read([2020]).inputFiles()) == 3


def test_year_exceeding_max_gap_percent_is_deferred(spark, lake):
    incomplete_sheet = make_sheet(
        spark, [2020, 2021], [("Alpha", "1", None), ("Beta", "NA", "awaited")]
    )
    assert list(load_missing_years(incomplete_sheet, lake, max_gap_percent=50)) == [
        2020
    ]
    assert lake.table(ACCIDENTS).missing(incomplete_sheet.years) == [2021]


def test_empty_sheet_loads_nothing(spark, lake):
    assert load_missing_years(make_sheet(spark, YEARS, []), lake) == {}
    assert get_file_mtimes(lake.root) == {}


def test_interrupted_load_resumes_without_repeating_completed_steps(sheet, lake):
    table = lake.table(ACCIDENTS)
    raw = lake.raw(ACCIDENTS)
    curated = lake.curated(ACCIDENTS)
    table_snapshots, zone_mtimes = [], []
    for crash_step in (RAW_WRITTEN, PARQUET_WRITTEN, APPENDED):
        with pytest.raises(SimulatedCrash):
            load_missing_years(sheet, lake, on_step=crash_at_step(crash_step))
        table_snapshots.append(to_multiset(table.read()))
        zone_mtimes.append((get_file_mtimes(raw.root), get_file_mtimes(curated.root)))

    assert list(load_missing_years(sheet, lake)) == [2020, 2021]
    assert table_snapshots == [{}, {}, to_multiset(EXPECTED_ROWS_BY_YEAR[2019])]
    assert to_multiset(table.read()) == to_multiset(ALL_EXPECTED_ROWS)
    assert (get_file_mtimes(raw.root), get_file_mtimes(curated.root)) == (
        zone_mtimes[0][0],
        zone_mtimes[1][1],
    )
    assert find_leftover_dirs(lake.root) == []


def test_stale_folders_from_failed_load_of_older_edition_are_overwritten(spark, lake):
    older_sheet = make_sheet(spark, [2020], [("Alpha", "1"), ("Beta", "2")])
    with pytest.raises(SimulatedCrash):
        load_missing_years(older_sheet, lake, on_step=crash_at_step(PARQUET_WRITTEN))
    load_missing_years(make_sheet(spark, [2020], [("Alpha", "2"), ("Beta", "1")]), lake)
    assert to_multiset(lake.table(ACCIDENTS).read()) == to_multiset(
        [(2020, "Alpha", 2), (2020, "Beta", 1)]
    )


def test_wrong_year_line_in_otherwise_complete_folder_is_not_loaded(spark, lake):
    write_text(
        f"{lake.raw(ACCIDENTS).root}/2020/2020.csv",
        "y,l,c\n2020,Alpha,1\n2019,Stray,2\n",
    )
    load_missing_years(make_sheet(spark, [2020], [("Alpha", "1")]), lake)
    assert to_multiset(lake.table(ACCIDENTS).read()) == to_multiset(
        [(2020, "Alpha", 1)]
    )


def test_year_with_missing_raw_file_is_not_appended(sheet, lake):
    def delete_raw_file(step, years):
        if step == RAW_WRITTEN:
            next(Path(lake.raw(ACCIDENTS).folders()[2020]).glob("*.csv")).unlink()

    with pytest.raises(YearsNotLanded) as exc_info:
        load_missing_years(sheet, lake, on_step=delete_raw_file)
    assert exc_info.value.years == [2020]
    assert lake.table(ACCIDENTS).years() == set()


@pytest.mark.parametrize("kind", [FolderTable, CatalogTable, ConnectorTable])
def test_partially_appended_year_is_not_treated_as_loaded(spark, sheet, lake, kind):
    table = {
        FolderTable: lake.table(ACCIDENTS),
        CatalogTable: CatalogTable(spark, ACCIDENTS, f"accidents_{uuid.uuid4().hex}"),
        ConnectorTable: ConnectorTable(
            spark, ACCIDENTS, "orc", {"path": lake.path("orc")}
        ),
    }[kind]
    original_append = kind.append
    row_filter = "year != 2021 OR label IS NULL"
    with patch.object(
        kind,
        "append",
        lambda self, rows: original_append(self, rows.filter(row_filter)),
    ):
        with pytest.raises(YearsNotLanded, match=r"\[2021\]"):
            load_missing_years(sheet, lake, table)

    if kind is FolderTable:
        assert table.years() == set()
    else:
        with pytest.raises(YearsNotLanded, match=r"\[2021\]"):
            load_missing_years(sheet, lake, table)
        table.append(make_long_df(spark, EXPECTED_ROWS_BY_YEAR[2021][:2]))
    load_missing_years(sheet, lake, table)
    assert to_multiset(table.read()) == to_multiset(ALL_EXPECTED_ROWS)


def test_initial_load_scans_sheet_once(spark, sheet, lake):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    load_missing_years(
        sheet.with_frame(sheet.frame.mapInArrow(count_rows, sheet.frame.schema)), lake
    )
    assert rows_read.value == len(SHEET_ROWS)


@pytest.mark.parametrize("fill", [0, 7, None])
def test_load_tallies_match_unpivoted_cells_for_malformed_and_duplicate_rows(
    spark, lake, fill
):
    rows = [
        *SHEET_ROWS,
        *SHEET_ROWS,
        (None, None, None, None),
        ("NA", "", " 2 ", "1,012"),
    ]
    wide_df = make_sheet(spark, YEARS, rows).frame.selectExpr(
        "*", "'a' AS note", "'b' AS note"
    )
    sheet = Sheet.of(wide_df.withColumn("sl_no", wide_df.sl_no % 2), ACCIDENTS)
    loaded = load_missing_years(sheet, lake, fill=fill)
    expected = tally_years(sheet.figures(YEARS, count_of), fill)
    assert [astuple(loaded[year]) for year in YEARS] == [
        astuple(expected[year]) for year in YEARS
    ]
    assert [(tally.rows, tally.gaps) for tally in loaded.values()] == [
        (8, 2),
        (8, 3),
        (8, 4),
    ]


def test_year_column_absent_from_file_adds_no_rows_or_gaps(spark, lake, tmp_path):
    write_text(tmp_path / "sheet/a.csv", "Sl. No.,States/UTs,2019\n1,Alpha,1\n2,,NA\n")
    write_text(tmp_path / "sheet/b.csv", "No,States/UTs,2020,2019\n3,Beta,,4\n")
    write_text(tmp_path / "sheet/c.csv", "NO,States/UTs,2021\n")
    sheet = read_sheet(spark, str(tmp_path / "sheet"), ACCIDENTS, partial_years=True)
    loaded = load_missing_years(sheet, lake)
    report = {
        year: (tally.rows, tally.total, tally.gaps) for year, tally in loaded.items()
    }
    assert report == {2019: (3, 5, 1), 2020: (1, 0, 1)}


def test_externally_written_folder_is_fully_overwritten(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path), folders={"state": "roads"}, tables={"state": "db/crashes"}
    )
    write_text(
        tmp_path / "roads/raw/2020/2020.csv", "y,l,c\n2020,Alpha,1\nFY20,Bad,2\n"
    )
    load_missing_years(make_sheet(spark, [2020], [("Alpha", "1")]), lake)
    assert not (tmp_path / "roads/raw/2020/2020.csv").exists()
    folders = {str(Path(name).parent) for name in get_file_mtimes(tmp_path)}
    assert folders == {"roads/raw/2020", "roads/parquet/2020", "db/crashes/year=2020"}


def test_task_retries_do_not_duplicate_rows(sheet, lake):
    load_missing_years(sheet.with_frame(fail_first_task_attempt(sheet.frame)), lake)
    assert to_multiset(lake.table(ACCIDENTS).read()) == to_multiset(ALL_EXPECTED_ROWS)


def test_lake_uses_session_scoped_filesystem_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.roads.link./data", tmp_path.as_uri())
    lake = Lake(session, "viewfs://roads/data/lake")
    load_missing_years(make_sheet(session, YEARS, SHEET_ROWS), lake)
    assert to_multiset(
        Lake(spark, str(tmp_path / "lake")).table(ACCIDENTS).read()
    ) == to_multiset(ALL_EXPECTED_ROWS)


def test_loads_custom_dataset(spark, lake, tmp_path):
    injuries = Dataset("injuries", "Road Class", "road_class", "injured")
    path = write_text(tmp_path / "injuries.csv", "No,Road Class,2020\n1,Motorway,4\n")
    load_missing_years(read_sheet(spark, path, injuries), lake)
    (row,) = lake.table(injuries).read().collect()
    assert row.asDict() == {"year": 2020, "road_class": "Motorway", "injured": 4}


def test_appends_missing_years_from_long_format_source(spark, lake):
    table = lake.table(ACCIDENTS)
    table.append(make_long_df(spark, EXPECTED_ROWS_BY_YEAR[2020]))
    invalid_year_rows = [(None, "Undated", 1), (20201, "Mistyped", 2)]
    source_df = make_long_df(spark, ALL_EXPECTED_ROWS + invalid_year_rows)
    assert list(append_missing_years(source_df, lake, table)) == [2019, 2021]
    assert to_multiset(
        lake.quarantined("rows").select("year", "label", "figure")
    ) == to_multiset(invalid_year_rows)
    assert append_missing_years(source_df, lake, table) == {}
    assert to_multiset(table.read()) == to_multiset(ALL_EXPECTED_ROWS)


def test_backfill_preserves_nulls_reports_invalid_cells_and_is_idempotent(sheet, lake):
    backfill(sheet, lake)
    invalid_cells_df = backfill(sheet, lake)
    assert to_multiset(invalid_cells_df.select("year", "cell")) == to_multiset(
        [(2021, "4e9"), (2021, "-3.7")]
    )
    assert to_multiset(
        lake.raw(ACCIDENTS).read().select("year", "cell")
    ) == to_multiset(
        [(2019, "10"), (2019, "1"), (2019, "5"), (2020, None), (2020, "2"), (2020, "6")]
        + [(2021, None)] * 3
    )


def test_tallies_ignore_row_order_but_detect_other_changes(spark):
    variants = [
        [("a", 1), ("b", 2), (None, 0), (None, 0)],
        [(None, 0), ("b", 2), (None, 0), ("a", 1)],
        [("a", 2), ("b", 1), (None, 0), (None, 0)],
        [("a", 1), ("b", 2), ("", 0), ("", 0)],
        [("a", 1), ("b", 2), (None, None), (None, None)],
    ]
    rows = [(year, *row) for year, variant in enumerate(variants) for row in variant]
    tallies = tally_years(make_long_df(spark, rows))
    assert find_mismatched_years(dict.fromkeys(range(6), tallies[0]), tallies) == [
        2,
        3,
        4,
        5,
    ]
