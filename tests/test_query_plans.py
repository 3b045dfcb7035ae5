"""Tests for physical plan properties that determine whether jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    assert_cleans_up_temp_dirs,
    assert_matches_sql,
    get_executed_plan,
    write_tables,
)
from yearloom import ACCIDENTS
from yearloom.operators.deliveries import explode_file_cells, get_valid_files
from yearloom.operators.staged import get_accepted_rows, validate_lines, parse_lines
from yearloom.queries import audits, estimates, inbox, inspection, loads, reports
from yearloom.queries.tables import TableReader


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return TableReader(session, small_dir)


def get_scanned_columns(plan: str) -> set[str]:
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    return set(re.findall(r"(\w+):", schemas))


def test_load_prunes_unused_year_columns(tables):
    plan = get_executed_plan(tables.sheet(ACCIDENTS).figures([2015, 2022]))
    assert get_scanned_columns(plan) == {"states_uts", "y2015", "y2022"}
    assert "Exchange" not in plan


def test_missing_years_check_scans_only_year_column(tables):
    plan = get_executed_plan(inspection.missing_years(tables.spark, tables.folder))
    assert get_scanned_columns(plan) == {"year"}


def test_dataset_filter_is_pushed_down_and_lines_are_split_once(tables):
    plan = get_executed_plan(
        get_accepted_rows(validate_lines(parse_lines(tables.lines())), ACCIDENTS)
    )
    assert re.search(r"PushedFilters: .*EqualTo\(dataset,state\)", plan)
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_exploding_file_cells_needs_no_shuffle_or_python_udf(tables):
    plan = get_executed_plan(
        explode_file_cells(get_valid_files(tables.files()), ["file_id"])
    )
    assert get_scanned_columns(plan) == {"file_id", "dataset", "content"}
    assert not re.search("Exchange|Python|Arrow", plan)


def test_preview_avoids_global_sort_and_pushes_down_filter(tables):
    plan = get_executed_plan(inspection.preview_sheet(tables.spark, tables.folder))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(sl_no,", plan)


def test_lake_report_scans_only_retained_year_partitions(spark, tmp_path):
    # The null, duplicate and malformed rows are synthetic test data.
    labels = ["North", "North", "", None]
    lines_by_year = {
        2011: ["2011,North,1", " ", "broken"],
        2012: ["2012,Old,9"],
        1999: [],
    }
    rows_by_table = {
        "accident_sheet": [(1, label, "1", "4e9", *[None] * 13) for label in labels],
        "stored_accidents": [
            (2011, None, 5),
            (2011, None, 5),
            (2011, "", None),
            (None, "x", 1),
        ],
        "staged_lines": [
            (year, line_no, "state", year, line)
            for year, lines in lines_by_year.items()
            for line_no, line in enumerate(["year,label,figure", *lines], start=1)
        ],
    }
    report_df = loads.load_into_existing_lake(
        spark, write_tables(tmp_path, rows_by_table)
    )
    assert_matches_sql(report_df, loads.LOAD_INTO_EXISTING_LAKE_SQL, str(tmp_path))
    assert set(re.findall(r"/year=(\w+)/", " ".join(report_df.inputFiles()))) == {
        "2011"
    }
    assert "SortAggregate" not in get_executed_plan(report_df)


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (audits.suspect_cells, 1, 0),
        (audits.label_coverage_gaps, 1, 1),
        (audits.figure_drift, 2, 1),
        (audits.filled_zero_audit, 2, 1),
        (audits.reconcile_years, 4, 2),
        (reports.yearly_overview, 4, 1),
        (reports.accident_subtotals, 1, 2),
        (reports.state_year_over_year, 1, 2),
    ],
)
def test_inputs_are_scanned_once_and_partially_aggregated_before_shuffle(
    tables, query, scans, shuffles
):
    plan = get_executed_plan(query(tables.spark, tables.folder))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert not shuffles or "partial_" in plan.rsplit("Exchange", 1)[1].splitlines()[1]
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)
    assert "remarks" not in get_scanned_columns(plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.top_states_per_year,
        reports.accident_concentration,
        estimates.label_spelling_groups,
        estimates.classify_filled_zeros,
        estimates.cluster_trend_shapes,
        inbox.header_drift,
        inbox.overdue_sheets,
        inbox.restated_totals,
    ],
)
def test_cleans_up_temp_files_not_read_by_result(spark, small_dir, query):
    assert_cleans_up_temp_dirs(spark, lambda: query(spark, small_dir))
