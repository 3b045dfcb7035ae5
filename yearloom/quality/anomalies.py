"""Anomaly detection and sampling for manual review of a sheet before it is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearloom.functions.numbers import row_median, row_non_null_count
from yearloom.functions.once import add_columns_once
from yearloom.functions.years import year_array
from yearloom.operators.skew import with_group_aggregates
from yearloom.sources.sheets import Sheet
from yearloom.sources.storage import materialize

_MIN_COUNTS_FOR_SPIKE = 3


def find_reporting_gaps(sheet: Sheet) -> DataFrame:
    """Return, per label, each maximal run of years in which none of its rows has a count."""
    reported_flags = F.array(*(F.count(name) > 0 for name in sheet.year_names)).alias(
        "reported"
    )
    labels_df = (
        sheet.counts().filter(F.col("label") != "").groupBy("label").agg(reported_flags)
    )
    last_index = len(sheet.years) - 1

    def is_unreported(index: Column) -> Column:
        return F.get("reported", index).eqNullSafe(False)

    def find_gap_boundaries(direction: int) -> Column:
        indexes = F.sequence(F.lit(0), F.lit(last_index))
        return F.filter(
            indexes,
            lambda index: is_unreported(index) & ~is_unreported(index + direction),
        )

    gap_ranges = F.arrays_zip(
        find_gap_boundaries(-1).alias("first"), find_gap_boundaries(1).alias("last")
    )
    gaps_df = labels_df.filter(F.array_contains("reported", False)).select(
        "label", F.inline(gap_ranges)
    )
    is_leading = F.col("first") == 0
    is_trailing = F.col("last") == last_index
    return gaps_df.select(
        "label",
        F.get(year_array(sheet.years), "first").alias("first_year"),
        F.get(year_array(sheet.years), "last").alias("last_year"),
        F.when(is_leading & is_trailing, "never")
        .when(is_leading, "before_first")
        .when(is_trailing, "after_last")
        .otherwise("between")
        .alias("kind"),
    )


def find_outliers(sheet: Sheet, factor: int = 5, median_floor: int = 5) -> DataFrame:
    """Return negative counts and counts above ``factor * max(row median, median_floor)``."""
    year_cols = sheet.year_names
    medians_df = sheet.counts().withColumn("row_median", row_median(year_cols))
    stats_df = add_columns_once(
        medians_df, counts=F.array(*year_cols), known=row_non_null_count(year_cols)
    )

    def classify_outlier(count: Column) -> Column:
        threshold = factor * F.greatest(F.col("row_median"), F.lit(median_floor))
        is_spike = (F.col("known") >= _MIN_COUNTS_FOR_SPIKE) & (count > threshold)
        return F.when(count < 0, "negative").when(is_spike, "spike")

    min_max_reason = F.coalesce(
        classify_outlier(F.array_min("counts")), classify_outlier(F.array_max("counts"))
    )
    cells_df = stats_df.filter(min_max_reason.isNotNull()).select(
        "sl_no", "known", "row_median", F.posexplode("counts").alias("index", "figure")
    )
    classified_df = cells_df.select(
        "sl_no",
        F.get(year_array(sheet.years), "index").alias("year"),
        "figure",
        "row_median",
        classify_outlier(F.col("figure")).alias("reason"),
    )
    return classified_df.filter(F.col("reason").isNotNull())


def find_duplicate_rows(sheet: Sheet) -> DataFrame:
    """Return the rows whose label and year cells duplicate a row with a lower serial number.

    Rows are grouped by a SHA-256 hash of their contents to avoid shuffling the cells themselves.
    """
    row_json = F.to_json(F.array_prepend(sheet.cell_array(), sheet.label))
    hashed_df = add_columns_once(
        sheet.frame, _digest=F.unhex(F.sha2(row_json, 256))
    ).select(sheet.serial.try_cast("bigint").alias("sl_no"), sheet.label, "_digest")
    aggregates = {"first_sl_no": (F.min, F.col("sl_no")), "copies": (F.sum, F.lit(1))}
    duplicates_df = with_group_aggregates(
        hashed_df, ["_digest"], "sl_no", aggregates, having=F.col("copies") > 1
    )
    return duplicates_df.filter(F.col("sl_no") > F.col("first_sl_no")).drop("_digest")


def sample_cells(sheet: Sheet, per_year: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of ``per_year`` cells from each year.

    Cells are ranked by a hash of the seed, year and serial number, and the lowest are selected, so
    the sample does not depend on partitioning. Only hashes below a threshold are sorted at first.
    If too few pass, which happens with duplicate serial numbers, all cells are sorted instead.
    """
    row_count = sheet.frame.count()
    cells_df = sheet.cells()
    sample_hash = F.xxhash64(F.lit(seed), "year", "sl_no")

    def take_lowest_hashes(candidates_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("year").orderBy(sample_hash, "sl_no")
        )
        return (
            candidates_df.withColumn("place", rank)
            .filter(F.col("place") <= per_year)
            .drop("place")
        )

    prefilter_fraction = (2 * per_year + 200) / max(row_count, 1)
    sample_df = materialize(
        take_lowest_hashes(
            cells_df.filter(sample_hash / 2.0**64 + 0.5 <= prefilter_fraction)
        )
    )
    if sample_df.count() < min(per_year, row_count) * len(sheet.years):
        sample_df = take_lowest_hashes(cells_df)
    return sample_df.select("year", "sl_no", "label", "cell")
