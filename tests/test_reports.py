"""Tests for reports, extracts and audits, using synthetic data small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import (
    to_multiset,
    get_file_mtimes,
    make_lines_df,
    make_long_df,
    make_sheet,
    write_tables,
)
from yearloom import FATALITIES
from yearloom.operators.staged import parse_lines
from yearloom.plans.extracts import export_sheet
from yearloom.plans.summary import build_summary, refresh_summary
from yearloom.quality import anomalies, cleaning, health, profiles, reconcile
from yearloom.queries.inspection import describe_stored_tables
from yearloom.queries.reports import yearly_overview
from yearloom.reports import breakdowns, rankings, trends
from yearloom.sources.derived import VersionedTable


def test_top_labels_share_rank_on_ties_and_compare_to_previous_calendar_year(spark):
    rows = [
        (2018, "c", 9),
        (2020, "a", 1),
        (2020, "b", 5),
        (2020, "c", 7),
        (2020, "d", 5),
    ]
    rows += [(2021, "a", 4), (2021, "a", 4), (2021, None, 99)]
    top_df = rankings.get_top_labels(make_long_df(spark, rows), places=2)
    assert to_multiset(
        top_df.select("year", "label", "rank", "previous_rank")
    ) == to_multiset(
        [
            (2018, "c", 1, None),
            (2020, "c", 1, None),
            (2020, "b", 2, None),
            (2020, "d", 2, None),
        ]
        + [(2021, "a", 1, 4)]
    )


def test_concentration_counts_only_tied_labels_needed_to_reach_threshold(spark):
    totals = [40, 10, 10, 10, 10, 10, 10, 0, -5]
    df = make_long_df(spark, [(2020, str(i), total) for i, total in enumerate(totals)])
    assert to_multiset(rankings.compute_concentration(df)) == to_multiset(
        [(2020, 7, 100, 0.4, 2, 5)]
    )


def test_trends_handle_missing_years(spark):
    df = make_long_df(
        spark, [(2018, "a", 10), (2019, "a", 15), (2021, "a", 25), (2020, "b", None)]
    )
    assert to_multiset(
        trends.compute_year_over_year(df).filter("label = 'a'").drop("label")
    ) == to_multiset(
        [(2018, 10, None, None, 10.0, 10), (2019, 15, 5, 50.0, 12.5, 25)]
        + [(2021, 25, None, None, 20.0, 50)]
    )
    linear_fit, single_year_fit = map(
        tuple, sorted(trends.fit_trend_lines(df).collect())
    )
    assert linear_fit == pytest.approx(("a", 3, 2021, 25, 5.0, 1.0))
    assert single_year_fit == ("b", 1, 2020, 0, None, None)


def test_matched_changes_exclude_rows_that_stop_reporting(spark):
    rows = [
        ("a", "10", "12", "1"),
        ("b", "30", "NA", "1"),
        ("mistyped", "10", "-10", "1"),
    ]
    changes_df = trends.compute_matched_changes(
        make_sheet(spark, [2019, 2020, 2022], rows)
    )
    assert to_multiset(changes_df) == to_multiset([(2020, 1, -96.0, 20.0)])


def test_grain_distinguishes_null_groups_from_subtotals(spark):
    subtotals_df = breakdowns.compute_subtotals(
        make_long_df(spark, [(2020, None, 3), (None, None, None)])
    )
    assert to_multiset(subtotals_df) == to_multiset(
        [("year_label", 2020, None, 1, 3), ("year_label", None, None, 1, 0)]
        + [("year", 2020, None, 1, 3), ("year", None, None, 1, 0)]
        + [("label", None, None, 2, 3), ("all", None, None, 2, 3)]
    )


def test_export_distinguishes_missing_values_from_zeros(spark, tmp_path):
    rows = [
        (2021, " a, b", 2),
        (2021, " a, b", -2),
        (2019, "c", None),
        (2021, "c", 4),
        (1, "", 1),
    ]
    assert export_sheet(make_long_df(spark, rows), FATALITIES, str(tmp_path / "x")) == [
        2019,
        2021,
    ]
    files = Path(tmp_path, "x").glob("*.csv")
    lines = {line for file in files for line in file.read_text().splitlines()}
    assert lines == {"Type of Collision,2019,2021", '" a, b",NA,0', "c,NA,4"}


def test_incremental_summary_refresh_matches_full_rebuild(spark, tmp_path):
    stored_df = make_long_df(
        spark, [(2018, "a", 5), (2018, "a", None), (2020, None, 1), (2010, "z", 1)]
    )
    years = [2018, 2019, 2020, 2021]
    rows = [("a", "9", "1", "9", "NA"), ("b", "9", "2", "9", "3")]
    sheet = make_sheet(spark, years, rows * 2)
    summary = VersionedTable(spark, str(tmp_path))
    build_summary(stored_df, summary)
    assert refresh_summary(summary, years, make_sheet(spark, years, []).figures) == []
    assert refresh_summary(summary, years, sheet.figures) == [2019, 2021]
    assert to_multiset(summary.read()) == to_multiset(
        [
            ("a", 2018, 2021, 3, 6, 7),
            ("b", 2019, 2021, 2, 4, 10),
            ("z", 2010, 2010, 1, 1, 1),
        ]
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert refresh_summary(summary, years, sheet.figures) == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_compare_years_assigns_status_per_year(spark):
    sheet = make_sheet(spark, range(2018, 2022), [("a", "1", "1", "1", "1")])
    stored_rows = [
        (2018, "b", 1),
        (2019, "a", 2),
        (2020, "a", 1),
        (2020, "a", 0),
        (None, "a", 1),
    ]
    comparison_df = reconcile.compare_years(sheet, make_long_df(spark, stored_rows))
    assert dict(comparison_df.select("year", "status").collect()) == {
        2018: "match",
        2019: "total_differs",
        2020: "rows_differ",
        2021: "missing",
        None: "extra",
    }


def test_health_check_flags_corrupt_years_without_source_sheet(spark):
    values_by_flags = {
        (): [1, 0, None, 2],
        ("zeroed",): [0, 0, 0, None],
        ("repeated",): [1, 2, 3, 4] * 2,
        ("partial", "overflowed"): [1, -(2**31)],
        ("overflowed",): [1, 2, 3, 2**31 - 1],
    }
    rows = [
        (year, "a", value)
        for year, values in enumerate(values_by_flags.values())
        for value in values
    ]
    rows += [(None, "a", 1), (-1, "a", 1), (20201, "a", 1)]
    report = (
        health.check_year_health(make_long_df(spark, rows)).orderBy("year").collect()
    )
    flags = [tuple(flag for flag in health.HEALTH_FLAGS if row[flag]) for row in report]
    assert flags == [("bad_year",), *values_by_flags]
    assert {row.usual_rows for row in report} == {4}
    assert sum(row.row_count for row in report) == len(rows)


def test_label_drift_is_checked_only_for_common_years(spark):
    sheet = make_sheet(
        spark, [2020, 2021], [("a", "1", "9"), ("a", "2", "9"), ("b", "5", "9")]
    )
    stored_rows = [
        (2020, "a", 3),
        (2020, "b", 5),
        (2020, "", 4),
        (2020, None, None),
        (2019, "a", 7),
    ]
    assert to_multiset(
        reconcile.find_drifted_labels(sheet, make_long_df(spark, stored_rows))
    ) == to_multiset([(2020, "a", 2, 3, 1, 3), (2020, None, 0, 0, 2, 4)])


def test_stored_zeros_are_classified_against_source_sheet(spark):
    cells = [
        ("true", "0.4"),
        ("gap", "NA"),
        ("both", "0"),
        ("both", None),
        ("odd", "3"),
    ]
    stored_df = make_long_df(
        spark, [(2020, label, 0) for label, _ in cells] + [(2020, "busy", 8)]
    )
    assert to_multiset(
        reconcile.explain_zeros(make_sheet(spark, [2020], cells), stored_df).drop(
            "year"
        )
    ) == to_multiset(
        [("true", 1, 1, 0, "true_zero"), ("gap", 1, 0, 1, "filled")]
        + [("both", 2, 1, 1, "mixed"), ("odd", 1, 0, 0, "unexplained")]
    )


def test_zone_progress_reports_next_step_per_year(spark):
    sheet = make_sheet(spark, range(2018, 2022), [("a", *"1111"), ("b", *"2222")])
    lines_df = make_lines_df(
        spark, {("state", 2020): ["2020,a,1", " "], ("deaths", 2021): ["2021,a,1"]}
    )
    stored_df = make_long_df(
        spark, [(year, "a", 1) for year in (2010, 2018, 2018, 2019, None)]
    )
    assert sorted(
        to_multiset(reconcile.compute_zone_progress(sheet, lines_df, stored_df))
    ) == [
        (2010, 0, 0, 1, "review"),
        (2018, 2, 0, 2, "done"),
        (2019, 2, 0, 1, "replace"),
        (2020, 2, 1, 0, "publish"),
        (2021, 2, 0, 0, "stage"),
    ]


def test_compare_raw_folders_checks_every_folder_and_sets_flags_independently(spark):
    sheet = make_sheet(spark, range(2018, 2022), [("a", *"1111"), ("b", *"2222")])
    lines_by_folder = {
        ("state", 2018): ["2018,b,2.0", "2018,a,1"],
        ("state", 2019): ["2019,a,7", "FY19,b,2"],
        ("state", 2020): ["2020,a,7"],
        ("state", 2021): [],
        ("state", 2030): ["2030,a,1"],
        ("deaths", 2018): ["2018,a,1"],
    }
    assert sorted(
        to_multiset(
            reconcile.compare_raw_folders(
                [sheet], make_lines_df(spark, lines_by_folder)
            )
        )
    ) == [
        ("deaths", 2018, 0, 1, 0, 0, True, False, False),
        ("state", 2018, 2, 2, 0, 2, False, False, False),
        ("state", 2019, 2, 1, 1, 0, False, False, True),
        ("state", 2020, 2, 1, 0, 0, False, True, True),
        ("state", 2021, 2, 0, 0, 0, False, True, False),
        ("state", 2030, 0, 1, 0, 0, True, False, False),
    ]


def test_measures_data_loss_from_integer_schema(spark):
    lines_by_folder = {
        ("people-killed", 2020): ["2020,a,12.0", "2020,b,3", "2020,c,NA", "FY20,d,9.0"]
    }
    loss_df = cleaning.measure_integer_schema_loss(
        parse_lines(make_lines_df(spark, lines_by_folder)), FATALITIES
    )
    assert to_multiset(loss_df) == to_multiset([(2020, 3, 1, 15, 3)])


def test_unparseable_cells_include_suggested_values(spark):
    suggestions = {"1,012": 1012, "12*": 12, "nil": 0, "1,5": None, "awaited": None}
    sheet = make_sheet(
        spark, [2020], [("a", cell) for cell in [*suggestions, "12.0", "NA", None]]
    )
    assert to_multiset(
        cleaning.unreadable_cells(sheet).select("cell", "meant")
    ) == to_multiset(suggestions.items())


def test_label_shares_normalize_case_and_whitespace(spark):
    rows = [
        (2020, "Head on", 2),
        (2020, " HEAD  ON", 1),
        (2020, "Rear", 1),
        (2021, "Rear", None),
    ]
    shares_df = breakdowns.compute_label_shares(
        make_long_df(spark, [*rows, (None, "Rear", 9)])
    )
    assert to_multiset(shares_df) == to_multiset(
        [(2020, "head on", 3, 0.75), (2020, "rear", 1, 0.25), (2021, "rear", 0, None)]
    )


def test_yearly_overview_combines_stored_and_missing_years(spark, tmp_path):
    tables = {
        "accident_sheet": [(1, "a", *["50"] * 14, None)],
        "fatality_sheet": [(1, "x", *["10"] * 11, None)],
        "stored_accidents": [(2020, "a", 150), (2020, "b", 50), (2021, "a", 0)],
        "stored_fatalities": [(2020, "x", 5)],
    }
    overview_df = yearly_overview(spark, write_tables(tmp_path, tables))
    severity_by_year = dict(overview_df.select("year", "killed_per_100").collect())
    assert list(map(severity_by_year.pop, (2011, 2020, 2021, 2024))) == [
        None,
        2.5,
        None,
        20.0,
    ]
    assert len(severity_by_year) == 10


def test_describe_stored_tables_reports_column_statistics(spark, tmp_path):
    rows = [(2020, "a", 1), (2020, "", 1), (2021, None, None), (None, "a", 1)]
    stats_df = describe_stored_tables(
        spark, write_tables(tmp_path, {"stored_accidents": rows})
    )
    counts = {row.column_name: row[-3:] for row in stats_df.collect() if row[-3]}
    assert counts == {"year": (4, 3, 2), "state_ut": (4, 3, 2), "accident": (4, 3, 1)}
    assert stats_df.count() == 6


def test_builds_dashboard_series(spark):
    accidents_df = make_long_df(
        spark, [(2020, "a", 30), (2020, "", 10), (2021, "a", 60), (None, "a", 7)]
    )
    series_df = breakdowns.build_dashboard_series(
        accidents_df, make_long_df(spark, [(2020, "x", 2)])
    )
    assert to_multiset(
        series_df.filter("dataset IS DISTINCT FROM 'people-killed'").drop("dataset")
    ) == to_multiset(
        [("by_year", 2020, None, 40, 0.4), ("by_year", 2021, None, 60, 0.6)]
        + [("by_label", None, "a", 90, 0.9), ("by_label", None, None, 10, 0.1)]
        + [
            ("by_year_label", 2020, "a", 30, 0.75),
            ("by_year_label", 2020, None, 10, 0.25),
        ]
        + [("by_year_label", 2021, "a", 60, 1), ("killed_per_100", 2020, None, 5, None)]
    )


def test_summarizes_cells_by_cleaning_outcome(spark):
    cells = ["10.0", "2147483647", "-3.7", "4e9", "-Infinity", "NaN", None]
    sheet = make_sheet(spark, [2020], [("a", cell) for cell in cells])
    assert to_multiset(
        cleaning.summarize_cleaning_outcomes(sheet).select("outcome", "cells", "total")
    ) == to_multiset(
        [
            ("kept", 2, 2**31 + 9),
            ("truncated", 1, -3),
            ("clamped", 2, -1),
            ("filled", 2, 0),
        ]
    )


def test_profile_infers_double_for_integer_column_with_missing_value(spark):
    sheet = make_sheet(
        spark, [2019, 2020, 2021], [("NA", " 1 ", "1", "1"), ("a", "-2", "NA", "1*")]
    )
    assert to_multiset(profiles.profile_sheet(sheet)) == to_multiset(
        [("state", 2, 1, "string"), ("2019", 2, 2, "integer")]
        + [("2020", 2, 1, "double"), ("2021", 2, 2, "string")]
    )


def test_profile_accepts_numeric_year_columns(spark):
    sheet = make_sheet(spark, [2020], [("a", "1"), ("b", "2")])
    profile_df = profiles.profile_sheet(sheet.with_frame(sheet.typed()))
    assert to_multiset(profile_df) == to_multiset(
        [("state", 2, 2, "string"), ("2020", 2, 2, "integer")]
    )


def test_detects_reporting_gaps_outliers_and_duplicates(spark):
    rows = [
        ("new", "NA", "0", "NA", "3", None),
        ("new", "NA", "0", "NA", "3", None),
        ("new", "NA", "0", "NA", "3.0", None),
        ("mute", None, "", "x", "NA", "NA"),
        ("typo", "10", "12", "-1", "14", "61"),
    ]
    sheet = make_sheet(spark, range(2018, 2023), rows)
    assert to_multiset(anomalies.find_reporting_gaps(sheet)) == to_multiset(
        [("new", 2018, 2018, "before_first"), ("new", 2020, 2020, "between")]
        + [("new", 2022, 2022, "after_last"), ("mute", 2018, 2022, "never")]
    )
    assert to_multiset(anomalies.find_outliers(sheet)) == to_multiset(
        [(5, 2020, -1, 12.0, "negative"), (5, 2022, 61, 12.0, "spike")]
    )
    assert to_multiset(anomalies.find_duplicate_rows(sheet)) == to_multiset(
        [(2, "new", 1, 2)]
    )
