"""Append and verify whole years, so that a partial write is never mistaken for a loaded year."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import astuple

from pyspark.sql import DataFrame

from yearloom.operators.tally import (
    Tally,
    YearsNotLanded,
    find_mismatched_years,
    tally_years,
)
from yearloom.sources.derived import JsonStateStore
from yearloom.sources.lake import Lake
from yearloom.sources.warehouse import FolderTable, Table, YearListener


def append_and_verify_years(
    lake: Lake,
    table: Table,
    df: DataFrame,
    expected: Mapping[int, Tally],
    on_year: YearListener = lambda year: None,
) -> dict[int, Tally]:
    """Append missing years and return their tallies; raise if they differ from ``expected``.

    A folder table verifies each year before making it visible. Other tables can only be verified
    after the write, so their years are marked as pending in the lake until verification succeeds;
    see :func:`verify_pending_years`.
    """
    if isinstance(table, FolderTable):
        return _added(table, df, expected, on_year)
    state_store = _pending_state(lake, table)
    state_store.write({year: astuple(tally) for year, tally in expected.items()})
    actual = _added(table, df, expected, on_year)
    state_store.write({})
    return actual


def verify_pending_years(
    lake: Lake,
    table: Table,
    get_source_tallies: Callable[[list[int]], Mapping[int, Tally]],
) -> None:
    """Raise if a year left unverified by an earlier run is only partially loaded.

    A pending year is resolved once it is absent from the table, matches the originally expected
    tally, or matches the current tally from ``get_source_tallies``, as it does after a repair.
    """
    state_store = _pending_state(lake, table)
    if pending := {
        int(year): Tally(*fields) for year, fields in state_store.read({}).items()
    }:
        actual = tally_years(table.rows(pending))
        unverified = {
            year: actual[year] for year in find_mismatched_years(actual, pending)
        }
        if unverified and (
            mismatched_years := find_mismatched_years(
                unverified, get_source_tallies(list(unverified))
            )
        ):
            raise YearsNotLanded(table.title, mismatched_years)
        state_store.write({})


def _pending_state(lake: Lake, table: Table) -> JsonStateStore:
    return JsonStateStore(lake.spark, lake.path_of(table.dataset, "pending"))


def _added(
    table: Table, df: DataFrame, expected: Mapping[int, Tally], on_year: YearListener
) -> dict[int, Tally]:
    actual = table.add_years(df, expected, on_year)
    if mismatched_years := find_mismatched_years(expected, actual):
        raise YearsNotLanded(table.title, mismatched_years)
    return actual
