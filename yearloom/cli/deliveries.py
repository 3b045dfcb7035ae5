"""Commands that ingest sheets delivered to an inbox directory."""

from __future__ import annotations

from datetime import datetime

from yearloom.cli.options import (
    Outcome,
    Run,
    lake_options,
    option,
    stream_options,
    table_options,
)
from yearloom.plans import inbox as jobs
from yearloom.sources.derived import BucketedSheetTable, VersionedTable
from yearloom.sources.inbox import read_inbox, stream_inbox
from yearloom.streaming import inbox as streams
from yearloom.streaming.runner import StreamRunner, await_all


def load_inbox(run: Run) -> Outcome:
    """Unpivot all valid inbox files into a new long-format dataset."""
    loaded_df = jobs.load_files(
        read_inbox(run.spark, run.args.inbox), run.lake, run.args.target
    )
    return {"loaded_rows": loaded_df.count()}


def merge_inbox(run: Run) -> Outcome:
    """Upsert inbox files into the table that holds the latest edition of each figure."""
    args = run.args
    path = run.lake.path("inbox", "latest_figures")
    table = BucketedSheetTable(
        run.spark, path, jobs.LATEST_FIGURES_SCHEMA, args.buckets
    )
    jobs.merge_latest_figures(read_inbox(run.spark, args.inbox, args.since), table)
    return {"latest_figures": path}


def record_history(run: Run) -> Outcome:
    """Store every version of each delivered figure with its validity period (SCD Type 2)."""
    table = VersionedTable(run.spark, run.lake.path("inbox", "history"))
    history_df = jobs.record_history(read_inbox(run.spark, run.args.inbox), table)
    return {"history": table.path, "rows": history_df.count()}


def watch_inbox(run: Run) -> Outcome:
    """Stream the inbox: load new years, emit alerts, keep the latest editions, count deliveries."""
    args, lake = run.args, run.lake
    files_df = stream_inbox(run.spark, args.inbox)
    existing_dfs = {table.dataset: table.rows() for table in run.tables()}
    runner = StreamRunner(lake.path("checkpoints", "inbox"), args.every)
    output_names = ("new_years", "alerts", "editions", "latest_years", "deliveries")
    paths = {name: lake.path("inbox", name) for name in output_names}
    latest_table = BucketedSheetTable(
        run.spark, paths["latest_years"], jobs.LATEST_YEARS_SCHEMA, args.buckets
    )
    await_all(
        [
            *streams.load_new_years(files_df, existing_dfs, paths["new_years"], runner),
            *streams.alert_new_years(files_df, existing_dfs, paths["alerts"], runner),
            *streams.drop_resent(files_df, paths["editions"], runner),
            *streams.keep_newest_years(files_df, latest_table, runner),
            *streams.monitor_deliveries(files_df, paths["deliveries"], runner),
        ]
    )
    return paths


_inbox_option = option(
    "--inbox", required=True, help="folder of <dataset>/<sheet>/<date>.csv"
)
_buckets = option(
    "--buckets",
    type=int,
    default=256,
    help="parts of the table of editions; fixed once it exists",
)

COMMANDS = (
    (
        load_inbox,
        lake_options,
        _inbox_option,
        option("--target", required=True, help="a new folder"),
    ),
    (
        merge_inbox,
        lake_options,
        _inbox_option,
        _buckets,
        option(
            "--since",
            type=datetime.fromisoformat,
            help="take only files received later",
        ),
    ),
    (record_history, lake_options, _inbox_option),
    (watch_inbox, lake_options, _inbox_option, _buckets, stream_options, table_options),
)
