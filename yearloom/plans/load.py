"""Source-to-warehouse jobs: the incremental monthly load and the one-off backfill."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.functions.cells import (
    CellParser,
    count_of,
    with_fill_value,
    whole_number,
    without_markers,
)
from yearloom.functions.years import valid_year_or_null
from yearloom.operators.staged import get_accepted_rows, validate_lines
from yearloom.operators.tally import Tally, tally_years
from yearloom.plans.landing import append_and_verify_years, verify_pending_years
from yearloom.session import run_in_parallel, with_concurrent_writers
from yearloom.sources.csv_files import reporting_broken_quoting
from yearloom.sources.lake import Lake
from yearloom.sources.sheets import Sheet
from yearloom.sources.warehouse import Table

log = logging.getLogger(__name__)

StepListener = Callable[[str, list[int]], None]

RAW_WRITTEN = "raw written"
PARQUET_WRITTEN = "parquet written"
APPENDED = "appended"


def log_step(step: str, years: list[int]) -> None:
    """Log a completed step. This is the default step listener."""
    log.info("%s: %s", step, years)


@reporting_broken_quoting()
def load_missing_years(
    sheet: Sheet,
    lake: Lake,
    table: Table | None = None,
    *,
    read_cell: CellParser = count_of,
    fill: int | None = 0,
    max_gap_percent: float = 100,
    files_per_year: int | None = None,
    on_step: StepListener = log_step,
) -> dict[int, Tally]:
    """Load the years missing from the table via the raw (CSV) and curated (Parquet) zones.

    Returns the table's tally for each loaded year. If no year is missing, no cells are read and
    nothing is written. Missing values are stored as ``fill``; ``None`` keeps them null. A year with
    more than ``max_gap_percent`` missing values is deferred to a later run, because loaded years
    are never revisited and the offices may not have filled in the column yet.

    All missing years are processed in one batch. A fresh load scans the sheet once, computing the
    tallies in the same pass. A failed load is safe to rerun: partitions it wrote that match the
    sheet are reused, others are overwritten, and a year counts as loaded only once it is complete.
    """
    dataset = sheet.dataset
    table = table or lake.table(dataset)
    raw = lake.raw(dataset)
    curated = lake.curated(dataset)

    def get_source_tallies(years: Iterable[int]) -> dict[int, Tally]:
        return tally_years(
            sheet.figures(set(years) & set(sheet.years), read_cell), fill
        )

    def stage_raw(years: list[int]) -> dict[int, Tally]:
        cells_df, get_tallies = sheet.observed_cells(years, read_cell, fill)
        raw.write(cells_df.withColumn("cell", without_markers(F.col("cell"))))
        on_step(RAW_WRITTEN, years)
        return get_tallies()

    def read_cleaned(years: list[int]) -> DataFrame:
        validated_df = validate_lines(
            raw.read(years), [dataset], read_cell=with_fill_value(read_cell, fill)
        )
        return get_accepted_rows(validated_df, dataset)

    verify_pending_years(lake, table, get_source_tallies)
    missing_years = table.missing(sheet.years)
    if not missing_years:
        log.info("%s: no year to load", dataset.name)
        return {}

    staged_years = raw.written_here(missing_years)
    if staged_years or max_gap_percent < 100:
        expected = _filter_by_gap_threshold(
            get_source_tallies(missing_years), max_gap_percent
        )
        years_to_clean = _find_incomplete_years(
            expected, staged_years & curated.folders().keys(), curated.read
        )
        if years_to_stage := _find_incomplete_years(
            {year: expected[year] for year in years_to_clean},
            staged_years,
            read_cleaned,
        ):
            stage_raw(years_to_stage)
    else:
        expected = stage_raw(missing_years)
        years_to_clean = sorted(expected)
    if not expected:
        return {}
    if years_to_clean:
        curated.write(
            with_concurrent_writers(read_cleaned(years_to_clean)), files_per_year
        )
        on_step(PARQUET_WRITTEN, years_to_clean)

    curated_df = curated.read(expected)
    actual = append_and_verify_years(
        lake, table, curated_df, expected, lambda year: on_step(APPENDED, [year])
    )
    return {year: replace(actual[year], gaps=expected[year].gaps) for year in expected}


def append_missing_years(
    df: DataFrame, lake: Lake, table: Table, files_per_year: int | None = None
) -> dict[int, Tally]:
    """The load for a source that is long already: ``year, label, figure`` rows.

    The years that the table lacks go through Parquet into the table, and their tallies are
    returned. Rows without a four-digit year are quarantined as ``rows``. The source is read twice.
    """
    source_tallies = tally_years(df.withColumn("year", valid_year_or_null()))
    if source_tallies.pop(None, None):
        invalid_year_df = df.filter(valid_year_or_null().isNull()).select(
            "year", "label", "figure"
        )
        quarantine_cols = {
            "dataset": F.lit(table.dataset.name),
            "fault": F.lit("bad_year"),
        }
        lake.quarantine("rows", invalid_year_df.withColumns(quarantine_cols))
    verify_pending_years(lake, table, lambda years: source_tallies)
    expected = {year: source_tallies[year] for year in table.missing(source_tallies)}
    if not expected:
        return {}
    curated = lake.curated(table.dataset)
    curated.write(
        with_concurrent_writers(df.filter(F.col("year").isin(list(expected)))),
        files_per_year,
    )
    return append_and_verify_years(lake, table, curated.read(expected), expected)


@reporting_broken_quoting()
def backfill(sheet: Sheet, lake: Lake) -> DataFrame:
    """Write every year of a sheet to the raw zone as integers, leaving missing values empty.

    Returns the quarantined cells: those that failed to parse and are not null markers.
    """
    cells_df, cell = sheet.cells(), F.col("cell")
    unparseable_df = cells_df.filter(
        whole_number(cell).isNull() & without_markers(cell).isNotNull()
    )
    rejected_df = unparseable_df.select(
        F.lit(sheet.dataset.name).alias("dataset"),
        F.col("sl_no").cast("string"),
        "year",
        "label",
        "cell",
    )
    parsed_df = with_concurrent_writers(cells_df.withColumn("cell", whole_number(cell)))
    _, quarantined_df = run_in_parallel(
        lake.spark,
        lambda: lake.raw(sheet.dataset).write(parsed_df),
        lambda: lake.quarantine("cells", rejected_df),
    )
    return quarantined_df


def _filter_by_gap_threshold(
    source_tallies: Mapping[int, Tally], max_gap_percent: float
) -> dict[int, Tally]:
    """Return the tallies of the years with at most ``max_gap_percent`` missing values."""
    eligible = {}
    for year, tally in source_tallies.items():
        if 100 * tally.gaps <= max_gap_percent * tally.rows:
            eligible[year] = tally
        else:
            log.warning(
                "%d has to wait: %d of its %d cells are gaps",
                year,
                tally.gaps,
                tally.rows,
            )
    return eligible


def _find_incomplete_years(
    expected: Mapping[int, Tally],
    written_years: Collection[int],
    read_years: Callable[[list[int]], DataFrame],
) -> list[int]:
    """Return the expected years that have no complete partition from an earlier attempt.

    Existing partitions are reused only if all of them match, because a row that causes a mismatch
    for one year may be stored in another year's partition.
    """
    resumable = {
        year: tally for year, tally in expected.items() if year in written_years
    }
    if resumable and tally_years(read_years(list(resumable))) == resumable:
        return sorted(expected.keys() - resumable.keys())
    return sorted(expected)
