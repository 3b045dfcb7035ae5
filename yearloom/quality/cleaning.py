"""Audits of how the cell parsing rules affect the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.datasets import Dataset
from yearloom.functions.cells import (
    INT_MAX,
    INT_MIN,
    filled_count,
    is_number,
    mended_count,
    parse_number,
    strict_int,
    to_count,
    without_markers,
)
from yearloom.sources.sheets import Sheet


def summarize_cleaning_outcomes(sheet: Sheet) -> DataFrame:
    """Count the cells a load keeps, truncates, clamps or fills per year, with output statistics."""
    number = F.col("number")
    outcome = (
        F.when(number.isNull(), "filled")
        .when(~number.between(INT_MIN, INT_MAX), "clamped")
        .when(number != F.rint(number), "truncated")
        .otherwise("kept")
    )
    parsed_df = sheet.cells().select(
        "year", parse_number(F.col("cell")).alias("number")
    )
    cleaned_df = parsed_df.select(
        "year", outcome.alias("outcome"), F.zeroifnull(to_count(number)).alias("figure")
    )
    return cleaned_df.groupBy("year", "outcome").agg(
        F.count("*").alias("cells"),
        F.sum("figure").alias("total"),
        F.min("figure").alias("lowest"),
        F.max("figure").alias("highest"),
    )


def unreadable_cells(sheet: Sheet) -> DataFrame:
    """Return cells that are neither numbers nor null markers, with a suggested fix in ``meant``."""
    cell = F.col("cell")
    unparseable_df = sheet.cells().filter(
        ~is_number(cell) & without_markers(cell).isNotNull()
    )
    return unparseable_df.withColumn("meant", mended_count(cell))


def measure_integer_schema_loss(parsed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Measure the data lost per raw partition by reading with an integer schema and zero-filling."""
    accepted_df = parsed_df.filter(
        (F.col("dataset") == dataset.name) & F.col("year").isNotNull()
    )
    comparison_df = accepted_df.select(
        "folder_year",
        filled_count(F.col("cell")).alias("lenient"),
        F.zeroifnull(strict_int(F.col("cell"))).alias("strict"),
    )
    return comparison_df.groupBy("folder_year").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("lenient") != F.col("strict")).alias("rows_zeroed"),
        F.sum("lenient").alias("total"),
        F.sum("strict").alias("strict_total"),
    )
