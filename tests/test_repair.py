"""Tests for table repair and compaction."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_multiset,
    fail_first_task_attempt,
    get_file_mtimes,
    make_long_df,
    read_table,
    make_sheet,
)
from yearloom import ACCIDENTS
from yearloom.plans import repair
from yearloom.queries.repairs import compact_year_folders


@pytest.fixture
def table(lake):
    return lake.table(ACCIDENTS)


def test_reload_rewrites_only_drifted_years(spark, table):
    sheet = make_sheet(
        spark, [2019, 2020, 2021], [("a", "1", "1", "1"), ("", "2", "2", "2")]
    )
    unchanged_rows = [
        (2019, "a", 1),
        (2019, None, 2),
        (2010, "old", 5),
        (None, "undated", 6),
    ]
    same_total_rows = [(2020, "a", 2), (2020, None, 1)]
    table.append(make_long_df(spark, unchanged_rows + same_total_rows))
    mtimes_before = get_file_mtimes(table.path)

    assert repair.reload_drifted(sheet, table) == {
        2019: "kept",
        2020: "replaced",
        2021: "added",
    }

    mtimes_after = get_file_mtimes(table.path)
    reloaded_rows = [
        (year, *row) for year in (2020, 2021) for row in (("a", 1), (None, 2))
    ]
    assert to_multiset(table.read()) == to_multiset(unchanged_rows + reloaded_rows)
    rewritten_partitions = {
        name.split("/")[0]
        for name, _ in mtimes_before.items() - mtimes_after.items()
        if "/" in name
    }
    assert rewritten_partitions == {"year=2020"}
    assert set(repair.reload_drifted(sheet, table).values()) == {"kept"}
    assert get_file_mtimes(table.path) == mtimes_after


def test_append_missing_pairs_is_idempotent_and_preserves_duplicates(spark, table):
    sheet = make_sheet(
        spark, [2020, 2021], [("a", "1", "2"), ("A", "3", "NA"), ("", "4", "5")] * 2
    )
    existing_rows = [(2020, "a", 9), (None, "A", 9), (2021, None, 9)]
    table.append(make_long_df(spark, existing_rows))
    missing_rows = [(2021, "a", 2), (2020, "A", 3), (2021, "A", 0)] * 2
    assert to_multiset(repair.append_missing_pairs(sheet, table)) == to_multiset(
        missing_rows
    )
    assert repair.append_missing_pairs(sheet, table).collect() == []
    assert to_multiset(table.read()) == to_multiset(existing_rows + missing_rows)


def test_undo_repeats_preserves_legitimate_duplicates(spark, table):
    repeated_batch = [(2020, "a", 1)] * 2 + [(2020, None, None)] * 3
    unchanged_rows = [(2021, "a", 1)] * 2 + [(2021, "b", 1)] + [(None, "a", 1)] * 2
    table.append(make_long_df(spark, repeated_batch * 3 + unchanged_rows))
    mtimes_before = get_file_mtimes(table.folders()[2021])
    assert repair.undo_repeats(table) == {2020: 3}
    assert repair.undo_repeats(table) == {}
    assert to_multiset(table.read()) == to_multiset(repeated_batch + unchanged_rows)
    assert get_file_mtimes(table.folders()[2021]) == mtimes_before


def test_undo_repeats_ignores_false_positives_from_bucket_collisions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(repair, "_PILES", 1)
    rows = [(2020, "a", 1), (2020, "b", 1), (2021, "a", 1)]
    table.append(make_long_df(spark, [*rows, rows[-1]]))
    assert repair.undo_repeats(table) == {2021: 2}
    assert to_multiset(table.read()) == to_multiset(rows)


def test_compaction_balances_files_despite_duplicates_and_task_retries(spark, table):
    rows = [(2020, "hot", 0), (2021, "hot", 0), (None, None, None)] * 600 + [
        (2022, "a", 1)
    ]
    repair.compact(
        fail_first_task_attempt(make_long_df(spark, rows)), table, files_per_year=5
    )
    report_df = repair.compact(table.rows(), table, files_per_year=3)
    assert to_multiset(table.read()) == to_multiset(rows)
    assert to_multiset(report_df.select("year", "file_count")) == to_multiset(
        [(2020, 3), (2021, 3), (None, 3), (2022, 1)]
    )
    files = Path(table.folders()[2020]).glob("*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == pytest.approx(
        [200] * 3, abs=5
    )


def test_file_assignment_is_independent_of_row_order(spark, table):
    rows = [(2020, "a", value) for value in range(50)]
    assignments = []
    for ordered_rows in (rows, rows[::-1]):
        table.replace_years(
            make_long_df(spark, ordered_rows).coalesce(1), files_per_year=3
        )
        files = sorted(Path(table.folders()[2020]).glob("*.parquet"))
        assignments.append(
            [set(pq.read_table(file)["accident"].to_pylist()) for file in files]
        )
    assert assignments[0] == assignments[1]


def test_compaction_rejects_zero_files_per_year(table):
    with pytest.raises(ValueError, match="at least one file"):
        repair.compact(table.rows(), table, files_per_year=0)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_compact_year_folders_preserves_totals_and_balances_files(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    row_counts, totals = Counter(), Counter()
    for row in read_table(data_dir, "stored_accidents"):
        row_counts[row["year"]] += 1
        totals[row["year"]] += row["accident"] or 0
    report = compact_year_folders(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in report) == to_multiset(
        (y, row_counts[y], totals[y]) for y in row_counts
    )
    for row in report:
        assert 1 <= row.file_count <= 4
        if row.row_count >= 1000:
            assert row.file_count == 4 and row.largest_file_rows <= 0.3 * row.row_count
