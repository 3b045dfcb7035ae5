"""Commands that profile a sheet, build extracts from the tables, or run a named query."""

from __future__ import annotations

from yearloom.cli.options import (
    Outcome,
    Run,
    dataset_options,
    flag,
    lake_options,
    option,
    collect_records,
    sheet_options,
    table_options,
)
from yearloom.datasets import ACCIDENTS, FATALITIES
from yearloom.plans import extracts, summary
from yearloom.quality.profiles import preview_rows, profile_sheet
from yearloom.queries.catalog import all_queries
from yearloom.sources.derived import VersionedTable

_MAX_DISPLAY_ROWS = 20


def profile(run: Run) -> Outcome:
    """Show a sheet's first rows and each column's populated cell count and inferred type."""
    sheet = run.sheet()
    profile_df = profile_sheet(sheet).orderBy("column_name")
    return {
        "first_rows": collect_records(preview_rows(sheet)),
        "columns": collect_records(profile_df),
    }


def export_sheet(run: Run) -> Outcome:
    """Export the table as a wide-format CSV sheet with one row per label."""
    return {
        "years": extracts.export_sheet(run.table().rows(), run.dataset, run.args.target)
    }


def refresh_summary(run: Run) -> Outcome:
    """Merge the table's new years into the per-label summary, building it first if needed."""
    table = run.table()
    summary_table = VersionedTable(run.spark, run.lake.path_of(run.dataset, "summary"))
    if run.args.rebuild or not summary_table.versions():
        summary.build_summary(table.rows(), summary_table)
    merged_years = summary.refresh_summary(summary_table, table.years(), table.rows)
    return {"summary": summary_table.path, "merged_years": merged_years}


def publish_dashboard(run: Run) -> Outcome:
    """Write the dashboard's chart series as a new version of its extract."""
    dfs_by_dataset = {table.dataset: table.rows() for table in run.tables()}
    extract_table = VersionedTable(run.spark, run.lake.path("dashboard"))
    series_df = extracts.publish_dashboard(
        dfs_by_dataset[ACCIDENTS], dfs_by_dataset[FATALITIES], extract_table
    )
    return {"extract": extract_table.path, "rows": series_df.count()}


def query(run: Run) -> Outcome:
    """Run a named query on a directory of Parquet tables."""
    args = run.args
    result_df = all_queries()[args.name](run.spark, args.tables)
    if args.output is None:
        return {"first_rows": collect_records(result_df.limit(_MAX_DISPLAY_ROWS))}
    result_df.write.parquet(args.output)
    return {"output": args.output}


COMMANDS = (
    (profile, sheet_options),
    (
        export_sheet,
        dataset_options,
        table_options,
        option("--target", required=True, help="a new folder"),
    ),
    (
        refresh_summary,
        dataset_options,
        table_options,
        flag("--rebuild", "sum all years again, as is needed after a repair"),
    ),
    (publish_dashboard, lake_options, table_options),
    (
        query,
        option("name", choices=all_queries(), metavar="name", help="%(choices)s"),
        option("--tables", required=True, help="folder of <table>.parquet"),
        option(
            "--output", help="new folder for the result; else its first rows are shown"
        ),
    ),
)
