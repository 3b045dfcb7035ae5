"""Select editions of a sheet and track the changes between them.

Editions are ordered by ``issued_at`` and then ``file_id``. The files may be heavily skewed towards
one sheet, so nothing here collects a sheet's editions in a single task: selection uses map-side
partial aggregation, and ordered operations run over range-partitioned slices.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.frames import union_all
from yearloom.operators.deliveries import (
    explode_file_cells,
    filter_year_columns,
    get_valid_files,
    with_header,
)
from yearloom.operators.ordered import (
    SLICE_COLUMN,
    SPLIT_FLAG_COLUMN,
    range_partition,
    compute_value_runs,
    with_lag,
)
from yearloom.session import estimate_task_count
from yearloom.sources.storage import materialize, scratch_folder

EDITION_ORDER = ["issued_at", "file_id"]

# The highest-cardinality column comes first: Spark sorts fastest when the first key has few ties.
SHEET_YEAR_KEY = ["file_path", "dataset", "year"]
FIGURE_KEY = ["label", *SHEET_YEAR_KEY]

# Aggregating and sorting cells takes about 100 times as much memory as their CSV text.
_TEXT_BYTES_PER_TASK = 2 << 20
_TEXT_BYTES_PER_UNIT = 256


def estimate_reshape_tasks(files: DataFrame) -> int:
    """Estimate a task count that keeps the cells per task low, regardless of file compression."""
    total_units = files.agg(F.sum(_text_units())).first()[0] or 0
    return max(
        estimate_task_count(files),
        math.ceil(total_units * _TEXT_BYTES_PER_UNIT / _TEXT_BYTES_PER_TASK),
    )


def get_first_loaded_editions(files: DataFrame) -> DataFrame:
    """Return ``file_id, year`` of the edition a monthly load ingests first for each sheet and year.

    Each monthly run sees only the sheet's last valid download of that month.
    """
    month = F.trunc(F.col("received_at").cast("date"), "month")
    monthly_latest_df = (
        get_valid_files(files)
        .groupBy("file_path", "dataset", month)
        .agg(F.max(F.struct("received_at", "file_id", "year_columns")).alias("file"))
    )
    candidates_df = monthly_latest_df.select(
        "file_path",
        "dataset",
        "file.received_at",
        "file.file_id",
        F.explode("file.year_columns.year").alias("year"),
    )
    earliest_df = candidates_df.groupBy(SHEET_YEAR_KEY).agg(
        F.min_by("file_id", "received_at").alias("file_id")
    )
    return earliest_df.select("file_id", "year")


def get_available_years(files: DataFrame) -> DataFrame:
    """Return one row per valid file and year column, with the sheet and edition keys."""
    year = F.explode("year_columns.year").alias("year")
    return get_valid_files(files).select("file_path", "dataset", year, *EDITION_ORDER)


def extract_selected_cells(
    files: DataFrame, selected_df: DataFrame, keep_columns: Iterable[str]
) -> DataFrame:
    """Unpivot the ``file_id, year`` pairs in ``selected_df`` without parsing other files' rows."""
    years_df = selected_df.groupBy("file_id").agg(
        F.collect_list("year").alias("chosen_years")
    )
    selected_files_df = get_valid_files(
        _repartition_by_file(files).join(years_df, "file_id")
    )
    return explode_file_cells(
        filter_year_columns(selected_files_df, F.col("chosen_years")), keep_columns
    )


def compute_edition_totals(files: DataFrame) -> DataFrame:
    """Return each valid file's ``total`` per year."""
    cells_df = explode_file_cells(
        get_valid_files(files), ["file_path", "dataset", *EDITION_ORDER]
    )
    return cells_df.groupBy(*SHEET_YEAR_KEY, *EDITION_ORDER).agg(
        F.sum("figure").alias("total")
    )


def compute_edition_figures(
    files: DataFrame, slices: int | None = None, scratch: str | None = None
) -> DataFrame:
    """Return each valid file's figure per year and label, summing rows with duplicate labels.

    The result is sliced by :func:`~yearloom.operators.ordered.range_partition`, one slice per task.
    """
    num_partitions = slices or estimate_reshape_tasks(files)
    editions_df = files.select("dataset", "file_path", *EDITION_ORDER, "content")
    sliced_df = range_partition(
        editions_df, "file_path", EDITION_ORDER, num_partitions, scratch, _text_units()
    )
    return _aggregate_file_cells(
        sliced_df.repartitionById(num_partitions, SLICE_COLUMN),
        [SLICE_COLUMN, SPLIT_FLAG_COLUMN],
    )


def get_latest_per_slice(figures_df: DataFrame) -> DataFrame:
    """Reduce :func:`compute_edition_figures` to the latest row per key and slice, with no shuffle."""
    return get_latest_records(
        figures_df.drop(SPLIT_FLAG_COLUMN), [*FIGURE_KEY, SLICE_COLUMN]
    ).drop(SLICE_COLUMN)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Return the row from the latest edition for each key.

    With ``num_partitions``, rows are shuffled without partial aggregation, so reduce hot keys first.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *EDITION_ORDER)]
    latest_record = F.max(F.struct(*EDITION_ORDER, *value_columns)).alias("best")
    partitioned_df = df.repartition(num_partitions, *keys) if num_partitions else df
    return partitioned_df.groupBy(*keys).agg(latest_record).select(*keys, "best.*")


def get_newer_records(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the latest incoming row per key, unless the same or a later edition already exists."""
    existing_editions_df = existing_df.select(
        F.lit(True).alias("is_held"), *keys, *EDITION_ORDER
    )
    combined_df = union_all(
        [existing_editions_df, incoming_df.withColumn("is_held", F.lit(False))]
    )
    return (
        get_latest_records(combined_df, keys, num_partitions)
        .filter(~F.col("is_held"))
        .drop("is_held")
    )


def figure_history(
    files: DataFrame, slices: int | None = None, scratch: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 history of each figure, with a new version whenever its value changes."""
    figures_df = compute_edition_figures(files, slices, scratch)
    return compute_value_runs(
        figures_df, FIGURE_KEY, EDITION_ORDER, "figure", scratch
    ).select(
        "dataset",
        "file_path",
        "year",
        "label",
        F.col("run_no").alias("version_no"),
        "figure",
        F.col("run_from").alias("valid_from"),
        F.col("run_to").alias("valid_to"),
    )


def header_changes(files: DataFrame, slices: int | None = None) -> DataFrame:
    """Return the files whose set of years differs from that of the sheet's previous edition."""
    headers_df = (
        with_header(files)
        .filter(F.size("year_columns") > 0)
        .select(
            "file_path",
            *EDITION_ORDER,
            F.sort_array("year_columns.year").alias("years"),
        )
    )
    with scratch_folder(files.sparkSession) as scratch:
        # Range partitioning scans its input twice, and the headers are far smaller than the files.
        headers_df = materialize(headers_df, scratch)
        sliced_df = range_partition(
            headers_df, "file_path", EDITION_ORDER, slices, scratch
        )
        edition = F.struct("file_id", "years")
        lagged_df = with_lag(
            sliced_df, ["file_path"], EDITION_ORDER, edition, "previous"
        )
        changes_df = lagged_df.filter(F.col("years") != F.col("previous.years")).select(
            "file_id",
            "file_path",
            F.col("previous.file_id").alias("previous_file_id"),
            F.array_except("years", "previous.years").alias("added_years"),
            F.array_except("previous.years", "years").alias("dropped_years"),
        )
        return materialize(changes_df)


def _text_units() -> Column:
    """Return a file's size in units of ``_TEXT_BYTES_PER_UNIT``; an empty file counts as one."""
    return (F.zeroifnull(F.octet_length("content")) / _TEXT_BYTES_PER_UNIT).cast(
        "int"
    ) + 1


def _repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition by ``file_id`` with an explicit partition count.

    Adaptive query execution sizes partitions by compressed bytes, which would leave a few tasks
    with millions of cells once the CSV text is exploded.
    """
    return files.repartition(estimate_task_count(files), "file_id")


def _aggregate_file_cells(
    partitioned_df: DataFrame, keep_columns: Iterable[str] = ()
) -> DataFrame:
    """Sum each file's cells per year and label.

    The input should already be partitioned by one of the grouping columns. The aggregation then
    needs no shuffle, so only the compact CSV text crosses the network, not the exploded cells.
    """
    cells_df = explode_file_cells(
        get_valid_files(partitioned_df),
        ["file_path", "dataset", *EDITION_ORDER, *keep_columns],
    )
    labelled_df = cells_df.filter(F.col("label").isNotNull())
    return labelled_df.groupBy(*FIGURE_KEY, *EDITION_ORDER, *keep_columns).agg(
        F.sum("figure").alias("figure")
    )
