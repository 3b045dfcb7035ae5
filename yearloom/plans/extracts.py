"""Jobs that export aggregated reporting extracts from warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.datasets import Dataset
from yearloom.frames import column_named
from yearloom.functions.years import year_array
from yearloom.reports.breakdowns import build_dashboard_series
from yearloom.sources import storage
from yearloom.sources.csv_files import CSV_DIALECT, read_layouts
from yearloom.sources.derived import VersionedTable

NULL_MARKER = "NA"
MAX_SHEET_YEARS = 10_000


def export_sheet(df: DataFrame, dataset: Dataset, path: str) -> list[int]:
    """Pivot long-format rows to a wide CSV sheet in a new directory, and return its years.

    The output has one row per label. Each cell is the sum of the label's figures for that year, or
    ``NA`` if there are none. Rows without a year or a label are dropped.
    """
    valid_df = df.filter(F.col("year").isNotNull() & (F.col("label") != ""))
    years = sorted(
        row.year for row in valid_df.select("year").distinct().take(MAX_SHEET_YEARS + 1)
    )
    if len(years) > MAX_SHEET_YEARS:
        raise ValueError(
            f"a sheet cannot have more than {MAX_SHEET_YEARS} year columns"
        )
    wide_df = valid_df.groupBy("label").pivot("year", years).sum("figure")
    output_df = wide_df.withColumnRenamed("label", dataset.label_header)
    output_df.write.options(**CSV_DIALECT).csv(path, nullValue=NULL_MARKER)
    return years


def read_exported_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`export_sheet` as ``label, years, figures``."""
    (layout,) = read_layouts(spark, path, multiline=True)
    label, *years = layout.header
    figures = F.array(
        *(F.nullif(column_named(year), F.lit(NULL_MARKER)) for year in years)
    )
    return layout.read().select(
        column_named(label).alias("label"),
        year_array(map(int, years)).alias("years"),
        figures.cast("array<bigint>").alias("figures"),
    )


def publish_dashboard(
    accidents_df: DataFrame, fatalities_df: DataFrame, extract_table: VersionedTable
) -> DataFrame:
    """Write the dashboard series as a new version of the extract table, and return them."""
    with storage.scratch_folder(extract_table.spark) as scratch:
        return extract_table.write(
            build_dashboard_series(accidents_df, fatalities_df, scratch)
        )
