"""Maintenance commands that reconcile a warehouse table with its source sheet and repair it."""

from __future__ import annotations

from dataclasses import asdict

from yearloom.cli.options import (
    CheckFailed,
    Outcome,
    Run,
    UsageError,
    dataset_options,
    option,
    reading_options,
    collect_records,
    sheet_options,
    table_options,
)
from yearloom.plans import recovery, repair
from yearloom.quality.health import HEALTH_FLAGS, check_year_health
from yearloom.quality.reconcile import compare_years
from yearloom.sources.storage import scratch_folder
from yearloom.sources.warehouse import FolderTable


def reconcile(run: Run) -> Outcome:
    """Reconcile the table with the sheet by year; fail if any year is missing or differs."""
    sheet = run.sheet()
    comparison_df = compare_years(sheet, run.table().rows(sheet.years), **run.reading)
    year_results = collect_records(comparison_df.orderBy("year"))
    if any(result["status"] != "match" for result in year_results):
        raise CheckFailed(
            "the table does not agree with the sheet", {"years": year_results}
        )
    return {"years": year_results}


def check_health(run: Run) -> Outcome:
    """Check the table alone for duplicated, partial or zeroed years; fail if any is found."""
    year_results = collect_records(
        check_year_health(run.table().rows()).orderBy("year")
    )
    if any(result[flag_name] for result in year_results for flag_name in HEALTH_FLAGS):
        raise CheckFailed("some years are unlike the others", {"years": year_results})
    return {"years": year_results}


def reload_drifted(run: Run) -> Outcome:
    """Overwrite the year partitions whose rows differ from the sheet."""
    return {
        "years": repair.reload_drifted(
            run.sheet(), run.partitioned_table(), **run.reading
        )
    }


def append_missing_labels(run: Run) -> Outcome:
    """Append the rows for labels that are missing from partially loaded years."""
    with scratch_folder(run.spark) as scratch_dir:
        appended_df = repair.append_missing_pairs(
            run.sheet(), run.table(), **run.reading, scratch=scratch_dir
        )
        return {"appended_rows": appended_df.count()}


def undo_repeats(run: Run) -> Outcome:
    """Deduplicate years that were appended multiple times, keeping one copy of each load."""
    return {"times_appended": repair.undo_repeats(run.partitioned_table())}


def restore(run: Run) -> Outcome:
    """Restore missing years from the Parquet zone; fail if a partition yields no rows."""
    status_by_partition = recovery.restore_table(run.lake, run.table())
    if recovery.NOTHING_RESTORED in status_by_partition.values():
        raise CheckFailed(
            "some folders hold no row of their year", {"folders": status_by_partition}
        )
    return {"folders": status_by_partition}


def list_loads(run: Run) -> Outcome:
    """List the loads that were published with --record."""
    return {"loads": [asdict(load) for load in run.lake.ledger(run.dataset).loads()]}


def withdraw(run: Run) -> Outcome:
    """Roll back one recorded load by removing its rows from the table."""
    ledger = run.lake.ledger(run.dataset)
    return asdict(
        recovery.withdraw_load(ledger, run.args.load, run.partitioned_table())
    )


def compact(run: Run) -> Outcome:
    """Compact each year partition of a folder table into a fixed number of evenly sized files."""
    table = run.table()
    if not isinstance(table, FolderTable):
        raise UsageError("only a table that is a Parquet folder can be compacted")
    partition_stats_df = repair.compact(table.rows(), table, run.args.files_per_year)
    return {"folders": collect_records(partition_stats_df.orderBy("year"))}


COMMANDS = (
    (reconcile, sheet_options, reading_options, table_options),
    (check_health, dataset_options, table_options),
    (reload_drifted, sheet_options, reading_options, table_options),
    (append_missing_labels, sheet_options, reading_options, table_options),
    (undo_repeats, dataset_options, table_options),
    (restore, dataset_options, table_options),
    (list_loads, dataset_options),
    (
        withdraw,
        dataset_options,
        table_options,
        option(
            "--load", required=True, type=int, help="its number, as list-loads shows it"
        ),
    ),
    (
        compact,
        dataset_options,
        table_options,
        option("--files-per-year", type=int, default=4, help="default: %(default)s"),
    ),
)
