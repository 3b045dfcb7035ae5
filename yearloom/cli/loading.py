"""Commands that load data from a sheet or the raw zone into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from yearloom.cli.options import (
    CheckFailed,
    Outcome,
    Run,
    UsageError,
    dataset_options,
    flag,
    lake_options,
    option,
    reading_options,
    collect_records,
    sheet_options,
    stream_options,
    table_options,
)
from yearloom.datasets import DATASETS
from yearloom.frames import union_all
from yearloom.functions.cells import filled_count, strict_int
from yearloom.operators.staged import with_normalized_years
from yearloom.operators.tally import Tally
from yearloom.plans.load import backfill, load_missing_years
from yearloom.plans.publish import audit_and_append, publish_missing_years, publish_year
from yearloom.streaming.lines import publish_lines, track_progress
from yearloom.streaming.runner import StreamRunner, await_all


def check(run: Run) -> Outcome:
    """List the years that a load would add, without writing anything."""
    return {"missing_years": run.table().missing(run.sheet().years)}


def load(run: Run) -> Outcome:
    """Load the sheet's missing years into the table via the raw CSV and Parquet zones."""
    args = run.args
    totals_by_year = load_missing_years(
        run.sheet(),
        run.lake,
        run.table(),
        **run.reading,
        max_gap_percent=args.max_gap_percent,
        files_per_year=args.files_per_year,
    )
    return {"loaded": _format_totals(totals_by_year)}


def backfill_raw(run: Run) -> Outcome:
    """Write every year of the sheet to the raw zone."""
    return {"unreadable_cells": backfill(run.sheet(), run.lake).count()}


def publish(run: Run) -> Outcome:
    """Clean one raw partition, write it as Parquet and load it into the table."""
    args = run.args
    if args.replace and args.record:
        raise UsageError("only an append can be recorded")
    published_df = publish_year(
        run.lake,
        run.dataset,
        args.year,
        run.partitioned_table() if args.replace else run.table(),
        read_cell=strict_int if args.strict else filled_count,
        replace=args.replace,
        record=args.record,
        files_per_year=args.files_per_year,
    )
    return {"published_rows": published_df.count()}


def publish_missing(run: Run) -> Outcome:
    """Publish every staged year that is missing from its target table."""
    parsed_df = union_all(run.lake.raw(dataset).read() for dataset in DATASETS)
    totals_by_dataset = publish_missing_years(
        parsed_df, run.lake, run.tables(), run.args.files_per_year
    )
    return {
        name: _format_totals(totals_by_year)
        for name, totals_by_year in totals_by_dataset.items()
    }


def publish_audited(run: Run) -> Outcome:
    """Append each raw partition within the reject threshold; fail if any is not committed."""
    args = run.args
    lake = run.lake
    tables = run.tables()
    raw_zones = [lake.raw(table.dataset) for table in tables]
    parsed_df = union_all(
        zone.read(table.missing(zone.folders()))
        for zone, table in zip(raw_zones, tables)
    )
    if args.mend_years:
        parsed_df = with_normalized_years(parsed_df)
    staging_path = args.staging or lake.path("staging")
    audit_results = collect_records(
        audit_and_append(
            parsed_df, lake, tables, staging_path, args.max_rejected_percent
        )
    )
    if not all(result["committed"] for result in audit_results):
        raise CheckFailed("some folders were held back", {"folders": audit_results})
    return {"folders": audit_results}


def watch_raw(run: Run) -> Outcome:
    """Stream and publish raw zone lines as they arrive, and track their counts."""
    lake = run.lake
    parsed_df = union_all(lake.raw(dataset).stream() for dataset in DATASETS)
    runner = StreamRunner(lake.path("checkpoints", "raw"), run.args.every)
    rows_path = lake.path("streamed")
    progress_path = lake.path("progress")
    await_all(
        [
            *publish_lines(parsed_df, rows_path, runner),
            *track_progress(parsed_df, progress_path, runner),
        ]
    )
    return {"rows": rows_path, "progress": progress_path}


def _format_totals(totals_by_year: Mapping[int, Tally]) -> dict[int, dict[str, int]]:
    return {
        year: {"rows": totals.rows, "total": totals.total}
        for year, totals in totals_by_year.items()
    }


_files_per_year_option = option(
    "--files-per-year", type=int, help="fixed number of Parquet files"
)

COMMANDS = (
    (check, sheet_options, table_options),
    (
        load,
        sheet_options,
        table_options,
        _files_per_year_option,
        reading_options,
        option(
            "--max-gap-percent",
            type=float,
            default=100,
            help="leave emptier years for later",
        ),
    ),
    (backfill_raw, sheet_options),
    (
        publish,
        dataset_options,
        table_options,
        _files_per_year_option,
        option("--year", required=True, type=int, help="the raw folder to publish"),
        flag("--replace", "replace the year in the table instead of appending"),
        flag("--record", "keep a record of the load, so that it can be withdrawn"),
        flag("--strict", "read all but plain integers as null"),
    ),
    (publish_missing, lake_options, table_options, _files_per_year_option),
    (
        publish_audited,
        lake_options,
        table_options,
        option(
            "--max-rejected-percent", type=float, default=2, help="default: %(default)s"
        ),
        flag("--mend-years", "accept 2022.0 and FY22 in the folder of 2022"),
    ),
    (watch_raw, lake_options, stream_options),
)
