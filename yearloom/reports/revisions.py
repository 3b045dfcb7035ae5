"""Reports on revisions to previously delivered figures and on late deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearloom.datasets import is_known_dataset
from yearloom.operators import editions
from yearloom.operators.deliveries import with_validation_status
from yearloom.operators.editions import EDITION_ORDER, SHEET_YEAR_KEY
from yearloom.sources.storage import materialize, scratch_folder


def find_missed_revisions(files_df: DataFrame) -> DataFrame:
    """Return the sheet years whose latest total differs from the one the monthly load stored.

    The monthly load ingests each year once and never updates it. The ``loaded_*`` columns are null
    for a year that was withdrawn before any run processed it.
    """
    loaded_df = editions.get_first_loaded_editions(files_df).withColumn(
        "is_loaded", F.lit(True)
    )
    totals_df = editions.compute_edition_totals(files_df).join(
        loaded_df, ["file_id", "year"], "left"
    )
    comparison_df = totals_df.groupBy(SHEET_YEAR_KEY).agg(
        F.max(F.when(F.col("is_loaded"), F.struct("file_id", "total"))).alias("loaded"),
        F.max(F.struct(*EDITION_ORDER, "total")).alias("newest"),
    )
    return comparison_df.filter(
        ~F.col("loaded.total").eqNullSafe(F.col("newest.total"))
    ).select(
        "dataset",
        "file_path",
        "year",
        F.col("loaded.file_id").alias("loaded_file_id"),
        F.col("loaded.total").alias("loaded_total"),
        F.col("newest.file_id").alias("newest_file_id"),
        F.col("newest.total").alias("newest_total"),
    )


def compute_month_end_totals(history_df: DataFrame) -> DataFrame:
    """Return each year's total as of the end of every month in which one of its figures changed.

    ``history_df`` is a table of versions from :func:`~yearloom.operators.editions.figure_history`.
    Each version emits a positive delta at ``valid_from`` and a negative one at ``valid_to``, which
    avoids a range join between versions and months.
    """

    def build_delta(timestamp_col: str, change: Column, version_no: Column) -> Column:
        month = F.trunc(F.col(timestamp_col).cast("date"), "month")
        return F.struct(
            month.alias("month"), change.alias("change"), version_no.alias("opens")
        )

    figure = F.col("figure")
    deltas = F.array(
        build_delta("valid_from", figure, F.col("version_no")),
        build_delta("valid_to", -figure, F.lit(0)),
    )
    monthly_df = (
        history_df.select("dataset", "year", F.inline(deltas))
        .filter(F.col("month").isNotNull())
        .groupBy("dataset", "year", "month")
        .agg(
            F.count_if(F.col("opens") == 1).alias("new_figures"),
            F.count_if(F.col("opens") > 1).alias("revised_figures"),
            F.sum("change").alias("change"),
        )
    )
    running_window = Window.partitionBy("dataset", "year").orderBy("month")
    return monthly_df.withColumn("total", F.sum("change").over(running_window))


def find_lagging_sheets(files_df: DataFrame) -> DataFrame:
    """Return sheets that lag behind the latest year reached by half of their dataset's sheets.

    ``newest_year`` is null for a sheet that has never had a valid file.
    """
    is_valid = F.col("verdict") == "ok"
    sheets_df = (
        with_validation_status(files_df.filter(is_known_dataset()))
        .groupBy("dataset", "file_path")
        .agg(
            F.max(F.when(is_valid, F.array_max("year_columns.year"))).alias(
                "newest_year"
            ),
            F.max("received_at").alias("last_received_at"),
            F.count_if(~is_valid).alias("unusable_files"),
        )
    )
    with scratch_folder(files_df.sparkSession) as scratch_dir:
        return materialize(
            _filter_below_median_year(materialize(sheets_df, scratch_dir))
        )


def _filter_below_median_year(sheets_df: DataFrame) -> DataFrame:
    dataset_window = Window.partitionBy("dataset")
    cumulative_count = F.sum("count").over(
        dataset_window.orderBy(F.desc_nulls_last("newest_year"))
    )
    expected_years_df = (
        sheets_df.groupBy("dataset", "newest_year")
        .count()
        .withColumn(
            "is_common", 2 * cumulative_count >= F.sum("count").over(dataset_window)
        )
        .filter("is_common")
        .groupBy("dataset")
        .agg(F.max("newest_year").alias("expected_year"))
    )
    # Safe to broadcast: one row per known dataset.
    joined_df = sheets_df.join(F.broadcast(expected_years_df), "dataset")
    return joined_df.filter(
        F.coalesce("newest_year", F.lit(-1)) < F.col("expected_year")
    )
