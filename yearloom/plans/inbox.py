"""Jobs that ingest the inbox: many small sheets that offices deliver in successive editions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.operators import editions
from yearloom.operators.deliveries import (
    explode_file_cells,
    get_invalid_files,
    get_valid_files,
)
from yearloom.operators.editions import EDITION_ORDER, FIGURE_KEY, SHEET_YEAR_KEY
from yearloom.session import run_in_parallel
from yearloom.sources import storage
from yearloom.sources.derived import BucketedSheetTable, VersionedTable
from yearloom.sources.lake import Lake

_EDITION_SCHEMA = "dataset string, file_path string, year int, issued_at timestamp_ntz, file_id bigint"
LATEST_FIGURES_SCHEMA = f"{_EDITION_SCHEMA}, label string, figure bigint"
LATEST_YEARS_SCHEMA = f"{_EDITION_SCHEMA}, label string, figure int"

_STORED_ROWS_PER_TASK = 500_000


def load_files(files_df: DataFrame, lake: Lake, target: str) -> DataFrame:
    """Unpivot valid files into one long-format dataset at ``target``; quarantine invalid files."""
    cells_df = explode_file_cells(get_valid_files(files_df), ["file_id", "dataset"])
    return run_in_parallel(
        lake.spark,
        lambda: _write_by_dataset_and_year(cells_df, target),
        lambda: lake.quarantine("files", get_invalid_files(files_df)),
    )[0]


def replay_monthly_loads(files_df: DataFrame, target: str) -> DataFrame:
    """Write to ``target`` the rows that monthly loads of each sheet would have stored to date.

    All months are replayed at once: the headers determine which edition supplies each year, and
    only the selected years of those files are unpivoted.
    """
    selected_df = editions.get_first_loaded_editions(files_df)
    cells_df = editions.extract_selected_cells(
        files_df, selected_df, ["dataset", "file_path", "file_id"]
    )
    return _write_by_dataset_and_year(cells_df, target)


def merge_latest_figures(files_df: DataFrame, table: BucketedSheetTable) -> None:
    """Upsert the files' figures by sheet, year and label, keeping the latest edition of each.

    The table stores the edition of every figure, so the merge is idempotent and independent of
    batch order. Only existing figures of the delivered sheets are compared, and only buckets with
    inserts or updates are rewritten. The schema is :data:`LATEST_FIGURES_SCHEMA`.
    """
    num_tasks = editions.estimate_reshape_tasks(files_df)
    with storage.scratch_folder(table.spark) as scratch:
        incoming_df = editions.get_latest_per_slice(
            editions.compute_edition_figures(files_df, num_tasks, scratch)
        )
        if not table.filled_buckets():
            table.replace(
                range(table.buckets),
                editions.get_latest_records(incoming_df, FIGURE_KEY, num_tasks),
            )
            return
        existing_df = _read_matching_sheets(files_df, table, scratch)
        newer_df = editions.get_newer_records(
            incoming_df,
            existing_df,
            FIGURE_KEY,
            num_tasks + _estimate_merge_tasks(existing_df),
        )
        updates_df, buckets = table.stage(newer_df, scratch)
        unchanged_df = _exclude_superseded(table.read(buckets), updates_df, num_tasks)
        table.replace(buckets, unchanged_df.unionByName(updates_df))


def replace_superseded_years(files_df: DataFrame, table: BucketedSheetTable) -> None:
    """Overwrite each year of a sheet for which the files contain a newer edition.

    Editions that are no newer than the table's are neither parsed nor written, so reapplying a
    batch is safe. The table's schema is :data:`LATEST_YEARS_SCHEMA`.
    """
    with storage.scratch_folder(table.spark) as scratch:
        available_df = editions.get_available_years(files_df)
        existing_df = _read_matching_sheets(files_df, table, scratch)
        newer_df, buckets = table.stage(
            editions.get_newer_records(available_df, existing_df, SHEET_YEAR_KEY),
            scratch,
        )
        updates_df = editions.extract_selected_cells(
            files_df, newer_df, ["dataset", "file_path", *EDITION_ORDER]
        )
        unchanged_df = table.read(buckets).join(newer_df, SHEET_YEAR_KEY, "left_anti")
        table.replace(buckets, unchanged_df.unionByName(updates_df))


def record_history(files_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Write every version of each figure with its validity period (SCD Type 2)."""
    with storage.scratch_folder(table.spark) as scratch:
        return table.write(editions.figure_history(files_df, scratch=scratch))


def _read_matching_sheets(
    files_df: DataFrame, table: BucketedSheetTable, scratch: str
) -> DataFrame:
    """Read the table's rows for the sheets in ``files_df``, pruning all other buckets."""
    sheets_df, buckets = table.stage(files_df.select("file_path").distinct(), scratch)
    return table.read(buckets).join(sheets_df, "file_path", "left_semi")


def _estimate_merge_tasks(stored: DataFrame) -> int:
    """Estimate how many additional tasks a merge needs for these stored rows."""
    return stored.count() // _STORED_ROWS_PER_TASK


def _exclude_superseded(
    stored: DataFrame, updates_df: DataFrame, num_update_tasks: int
) -> DataFrame:
    """Return the stored figures whose key has no update, sizing the join for both sides."""
    num_tasks = num_update_tasks + _estimate_merge_tasks(stored)
    updated_keys_df = updates_df.select(*FIGURE_KEY, F.lit(True).alias("is_replaced"))
    stored, updated_keys_df = (
        df.repartition(num_tasks, *FIGURE_KEY) for df in (stored, updated_keys_df)
    )
    # Use a left join: Spark would push an anti join below the repartition and shuffle twice.
    joined_df = stored.join(updated_keys_df.hint("merge"), FIGURE_KEY, "left")
    return joined_df.filter(F.col("is_replaced").isNull()).drop("is_replaced")


def _write_by_dataset_and_year(df: DataFrame, target: str) -> DataFrame:
    df.write.partitionBy("dataset", "year").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(df.columns)
