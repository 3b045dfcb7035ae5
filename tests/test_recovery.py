"""Tests for table restore and load rollback. All rows, including misfiled ones, are synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.support import to_multiset, get_file_mtimes, find_leftover_dirs, make_long_df
from yearloom import ACCIDENTS, FolderTable, restore_table, withdraw_load
from yearloom.sources.ledger import LedgerConflict
from yearloom.sources.zones import UnclearZone

EARLIER_ROWS = [(2020, "a", 1), (2020, None, None), (None, "a", 1)]
BAD_LOAD_ROWS = [(2020, "a", 1), (2020, "a", 1), (2020, None, None), (2021, "b", 2)]
LATER_ROWS = [(2020, "a", 1), (2022, "c", 3)]


@pytest.fixture
def table(lake):
    return lake.table(ACCIDENTS)


@pytest.fixture
def ledger(spark, lake, table):
    table.append(make_long_df(spark, EARLIER_ROWS))
    for folder_year, rows in ((2021, BAD_LOAD_ROWS), (2022, LATER_ROWS)):
        lake.ledger(ACCIDENTS).append(table, make_long_df(spark, rows), folder_year)
    return lake.ledger(ACCIDENTS)


def test_restore_is_idempotent_and_handles_differing_column_names(spark, lake, table):
    zone = lake.curated(ACCIDENTS)
    rows = [(2019, "", None), (2019, None, 4), (2019, None, 4)]
    make_long_df(spark, rows).toDF("Year", "State or UT", "n.total").write.parquet(
        zone.folder(2019)
    )
    misfiled_df = make_long_df(spark, [(2019, "b", 1), (None, "b", 2)]).select(
        "figure", "label", "year"
    )
    misfiled_df.write.parquet(zone.folder(2018))
    zone.write(make_long_df(spark, [(2020, "c", 5)]))
    mtimes_before = get_file_mtimes(zone.root)

    first_run = restore_table(lake, table)
    second_run = restore_table(lake, table)

    assert first_run == {2018: "nothing restored", 2019: "restored", 2020: "restored"}
    assert second_run == {
        2018: "nothing restored",
        2019: "held already",
        2020: "held already",
    }
    assert to_multiset(table.read()) == to_multiset([*rows, (2020, "c", 5)])
    quarantined_df = lake.quarantined("rows").select("folder_year", "year", "figure")
    assert to_multiset(quarantined_df) == to_multiset(
        [(2018, 2019, 1), (2018, None, 2)]
    )
    assert get_file_mtimes(zone.root) == mtimes_before


def test_restore_fails_on_folder_with_unexpected_schema(spark, lake, table):
    spark.range(3).write.parquet(lake.curated(ACCIDENTS).folder(2020))
    with pytest.raises(UnclearZone, match="2020"):
        restore_table(lake, table)


def test_rollback_keeps_identical_rows_from_other_loads_and_is_idempotent(
    lake, ledger, table
):
    assert to_multiset(table.read()) == to_multiset(
        EARLIER_ROWS + BAD_LOAD_ROWS + LATER_ROWS
    )
    other_year_mtimes = get_file_mtimes(table.folder(2022))
    withdraw_load(ledger, 1, table)
    mtimes_before_rerun = get_file_mtimes(lake.root)
    withdraw_load(ledger, 1, table)

    assert to_multiset(table.read()) == to_multiset(EARLIER_ROWS + LATER_ROWS)
    assert table.missing([2020, 2021]) == [2021]
    assert [(load.folder, load.rows, load.state) for load in ledger.loads()] == [
        (2021, 4, "withdrawn"),
        (2022, 2, "appended"),
    ]
    assert (get_file_mtimes(lake.root), get_file_mtimes(table.folder(2022))) == (
        mtimes_before_rerun,
        other_year_mtimes,
    )
    assert find_leftover_dirs(lake.root) == []


def test_interrupted_rollback_resumes_without_deleting_rows_twice(spark, ledger, table):
    with patch.object(FolderTable, "clear_year", side_effect=OSError), pytest.raises(
        OSError
    ):
        withdraw_load(ledger, 1, table)
    with pytest.raises(LedgerConflict, match="finish withdrawing load 1"):
        ledger.append(table, make_long_df(spark, LATER_ROWS), 2022)
    withdraw_load(ledger, 1, table)
    assert to_multiset(table.read()) == to_multiset(EARLIER_ROWS + LATER_ROWS)


def test_rollback_fails_if_year_was_overwritten_after_load(spark, ledger, table):
    table.replace_years(make_long_df(spark, [(2021, "b", 9)]))
    mtimes_before = get_file_mtimes(table.path)
    with pytest.raises(LedgerConflict, match="no longer holds"):
        withdraw_load(ledger, 1, table)
    assert get_file_mtimes(table.path) == mtimes_before
