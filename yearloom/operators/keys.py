"""Find the years and rows that are missing from a table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.frames import union_all
from yearloom.functions.cells import CellParser, filled_count
from yearloom.functions.years import year_array
from yearloom.operators.skew import salted_left_join
from yearloom.sources.sheets import Sheet


def find_years_to_load(
    available_years: Collection[int], stored: DataFrame
) -> DataFrame:
    """Return ``year, load_order`` for available years not in ``stored``, ignoring null years."""
    stored_years_df = (
        stored.filter(F.col("year").isin(list(available_years)))
        .select("year")
        .distinct()
    )
    missing_years = F.array_except(
        year_array(sorted(available_years)), F.collect_list("year")
    )
    missing_df = stored_years_df.agg(missing_years.alias("years")).select(
        F.posexplode("years").alias("index", "year")
    )
    return missing_df.select("year", (F.col("index") + 1).alias("load_order"))


def find_missing_rows(
    sheet: Sheet, stored: DataFrame, read_cell: CellParser = filled_count
) -> DataFrame:
    """The sheet's ``year, label, figure`` rows whose year and label no stored row has together.

    Rows without a label are left out. The lookup happens while the sheet is still wide, so a
    label is shuffled once per row and not once per cell.
    """
    if sheet.parts:
        return union_all(
            find_missing_rows(part, stored, read_cell) for part in sheet.parts
        )
    stored_flags_df = (
        stored.filter(F.col("year").isin(sheet.years))
        .groupBy("label")
        .agg(
            F.array(*(F.bool_or(F.col("year") == year) for year in sheet.years)).alias(
                "held"
            )
        )
    )
    wide_df = sheet.frame.select(
        sheet.serial, sheet.label, sheet.cell_array().alias("cells")
    )
    joined_df = salted_left_join(
        wide_df.filter(F.col("label") != ""), stored_flags_df, ["label"], ["sl_no"]
    )
    cells_df = joined_df.select(
        "label", "held", F.posexplode("cells").alias("index", "cell")
    )
    return cells_df.filter(~F.get("held", "index").eqNullSafe(True)).select(
        F.get(year_array(sheet.years), "index").alias("year"),
        "label",
        read_cell(F.col("cell")).alias("figure"),
    )
