"""Tests for publishing from the raw zone to the warehouse. The invalid lines are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import (
    to_multiset,
    get_file_mtimes,
    make_lines_df,
    make_long_df,
    make_sheet,
    write_text,
)
from yearloom import (
    ACCIDENTS,
    DATASETS,
    FATALITIES,
    ConnectorTable,
    FolderTable,
    YearsNotLanded,
    audit_and_append,
    backfill,
    publish_missing_years,
    publish_year,
)
from yearloom.functions.cells import strict_int
from yearloom.operators.staged import (
    find_invalid_lines,
    parse_lines,
    with_normalized_years,
)
from yearloom.queries.publishing import cloud_warehouse_publish


class RowDroppingTable(FolderTable):
    """Table stub that silently discards the rows passed to ``add_years``."""

    def add_years(self, rows, years, on_year=None):
        return {}


def stage(lake, year, *lines):
    text = "\n".join(["Year,States/UTs,Count", *lines])
    write_text(f"{lake.raw(ACCIDENTS).root}/{year}/{year}.csv", text)


def test_publish_appends_each_line_under_its_own_year(spark, lake):
    stage(lake, 2020, "2020,Other,9")
    stage(
        lake,
        2021,
        '2021,"Gamma, East",10.0',
        "2021,Beta,",
        "2020,Late,3",
        "FY21,Bad,4",
        "",
    )
    publish_year(lake, "state", 2020)
    other_year_mtimes = get_file_mtimes(lake.curated(ACCIDENTS).folders()[2020])

    published_df = publish_year(lake, "state", 2021)

    expected_rows = [(2021, "Gamma, East", 10), (2021, "Beta", 0), (2020, "Late", 3)]
    assert to_multiset(published_df) == to_multiset(expected_rows)
    assert to_multiset(lake.table(ACCIDENTS).read()) == to_multiset(
        [*expected_rows, (2020, "Other", 9)]
    )
    assert to_multiset(lake.quarantined("lines").select("line", "fault")) == {
        ("FY21,Bad,4", "bad_year"): 1
    }
    assert get_file_mtimes(lake.curated(ACCIDENTS).folders()[2020]) == other_year_mtimes


def test_replacing_year_is_idempotent_and_preserves_other_partitions(spark, lake):
    table = lake.table(ACCIDENTS)
    other_rows = [(2020, "Kept", 1), (None, "Undated", 2)]
    table.append(make_long_df(spark, [*other_rows, (2021, "Outdated", 3)]))
    other_year_mtimes = get_file_mtimes(table.folders()[2020])
    stage(lake, 2021, "2021,Alpha,12", "2021,Beta,12.0", "2020,Misfiled,5")
    for _ in range(2):
        publish_year(lake, ACCIDENTS, 2021, replace=True, read_cell=strict_int)
    assert to_multiset(table.read()) == to_multiset(
        [*other_rows, (2021, "Alpha", 12), (2021, "Beta", None)]
    )
    assert get_file_mtimes(table.folders()[2020]) == other_year_mtimes


def test_folder_without_valid_lines_replaces_nothing(spark, lake):
    table = lake.table(ACCIDENTS)
    table.append(make_long_df(spark, [(2021, "Kept", 1)]))
    stage(lake, 2021, "21,Alpha,12")
    assert publish_year(lake, ACCIDENTS, 2021, replace=True).collect() == []
    assert to_multiset(table.read()) == to_multiset([(2021, "Kept", 1)])


def test_restaged_folder_without_valid_lines_leaves_no_stale_parquet(lake):
    for line in ("2021,Alpha,12", "21,Alpha,12"):
        stage(lake, 2021, line)
        publish_year(lake, ACCIDENTS, 2021)
    assert lake.curated(ACCIDENTS).read([2021]).collect() == []


def test_file_staged_after_backfill_is_published(spark, lake):
    backfill(make_sheet(spark, [2021], [("Alpha", "1")]), lake)
    stage(lake, 2021, "2021,Beta,2")
    assert to_multiset(publish_year(lake, ACCIDENTS, 2021)) == to_multiset(
        [(2021, "Alpha", 1), (2021, "Beta", 2)]
    )


def test_cloud_publish_passes_options_to_connector(spark, awkward_dir, tmp_path):
    options = {"path": f"{tmp_path}/tables/{{dataset}}", "compression": "gzip"}
    bucket = tmp_path / "bucket"
    cloud_warehouse_publish(
        spark, awkward_dir, None, "parquet", options, bucket.as_uri()
    )
    assert list(tmp_path.glob("tables/people_killed/*.gz.parquet"))
    assert list(bucket.iterdir()) == []
    with pytest.raises(ValueError, match="its own table"):
        cloud_warehouse_publish(
            spark, awkward_dir, options={"path": str(tmp_path / "both")}
        )


def test_unclosed_quote_affects_only_its_own_line(lake):
    stage(lake, 2021, '2021,"Alpha,1', "2021,Beta,2", "2021,Gamma,3")
    assert to_multiset(
        publish_year(lake, ACCIDENTS, 2021).select("figure")
    ) == to_multiset([(0,), (2,), (3,)])


def test_newlines_in_labels_are_preserved_by_backfill_and_publish(spark, lake):
    backfill(make_sheet(spark, [2021], [("two\nlines", "1")]), lake)
    assert to_multiset(publish_year(lake, ACCIDENTS, 2021)) == to_multiset(
        [(2021, "two\nlines", 1)]
    )


def test_invalid_arguments_fail_before_any_write(spark, lake):
    with pytest.raises(ValueError, match="unknown dataset"):
        publish_year(lake, "deaths", 2021)
    with pytest.raises(FileNotFoundError):
        publish_year(lake, "state", 2021)
    with pytest.raises(TypeError):
        publish_year(
            lake, "state", 2021, ConnectorTable(spark, ACCIDENTS, "orc"), replace=True
        )
    assert get_file_mtimes(lake.root) == {}


def test_every_missing_staged_year_is_published_once(spark, lake):
    tables = [lake.table(dataset) for dataset in DATASETS]
    tables[0].append(make_long_df(spark, [(2020, "Held", 1)]))
    lines_by_folder = {
        ("state", 2020): ["2020,Ignored,2", "2019,Misfiled,3", "x,Bad,4"],
        ("people-killed", 2020): ["2020,Head on,5.0"],
        ("deaths", 2020): ["2020,Stray,6"],
    }
    parsed_df = parse_lines(make_lines_df(spark, lines_by_folder))

    published = publish_missing_years(parsed_df, lake, tables)

    assert {name: list(years) for name, years in published.items()} == {
        "state": [2019],
        "people-killed": [2020],
    }
    assert to_multiset(
        lake.quarantined("lines").select("line", "fault")
    ) == to_multiset([("x,Bad,4", "bad_year"), ("2020,Stray,6", "unknown_dataset")])
    assert publish_missing_years(parsed_df, lake, tables) == {
        "state": {},
        "people-killed": {},
    }
    assert to_multiset(tables[0].read()) == to_multiset(
        [(2020, "Held", 1), (2019, "Misfiled", 3)]
    )
    assert to_multiset(tables[1].read()) == to_multiset(
        lake.curated(FATALITIES).read([2020])
    )


def test_audit_accepts_or_rejects_each_folder_as_a_unit(spark, lake):
    lines_by_folder = {
        ("state", 2020): ["2020,Alpha,2"] * 49 + ["2019,Alpha,2"],
        ("state", 2021): ["2021,Alpha,2"] * 48 + ["FY21,Alpha,2"],
    }
    parsed_df = parse_lines(make_lines_df(spark, lines_by_folder))
    table = lake.table(ACCIDENTS)
    staging_path = lake.path("staging")

    audit_df = audit_and_append(parsed_df, lake, [table], staging_path)

    assert to_multiset(audit_df) == to_multiset(
        [("state", 2020, 49, 1, True, 49, 98), ("state", 2021, 48, 1, False, 0, 0)]
    )
    assert lake.quarantined("lines").count() == 2
    assert list(Path(staging_path).iterdir()) == []

    audit_and_append(with_normalized_years(parsed_df), lake, [table], staging_path)
    assert to_multiset(table.read()) == {(2020, "Alpha", 2): 49, (2021, "Alpha", 2): 49}


def test_error_lists_years_that_failed_to_load(spark, lake):
    parsed_df = parse_lines(make_lines_df(spark, {("state", 2020): ["2020,Alpha,2"]}))
    tables = [RowDroppingTable(spark, ACCIDENTS, lake.path("forgetful"))]
    with pytest.raises(YearsNotLanded, match=r"\[2020\]"):
        publish_missing_years(parsed_df, lake, tables)
    with pytest.raises(YearsNotLanded, match=r"\[2020\]"):
        audit_and_append(parsed_df, lake, tables, lake.path("staging"))
    assert list(Path(lake.path("staging")).iterdir()) == []


def test_each_invalid_line_reports_first_failed_validation_rule(spark):
    expected_faults = {
        "x,a": "too_few_fields",
        "x,a,1,": "too_many_fields",
        "year,label,figure": "bad_year",
        "2019,,x": "wrong_folder",
        '2020,"",x': "no_label",
        '2020,a,"1,012"': "bad_number",
    }
    valid_lines = ["2020,a,", '"2020","a,b", 1e3 ', "  "]
    invalid_df = find_invalid_lines(
        parse_lines(
            make_lines_df(spark, {("state", 2020): [*expected_faults, *valid_lines]})
        )
    )
    assert to_multiset(invalid_df.select("line", "fault")) == to_multiset(
        expected_faults.items()
    )
