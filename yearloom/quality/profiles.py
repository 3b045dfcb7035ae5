"""Data profiling for sheets and tables. Each profile scans its input once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.frames import column_named, create_small_df, union_all
from yearloom.functions.cells import is_integer, is_number, without_markers
from yearloom.functions.years import year_array
from yearloom.sources.sheets import Sheet

# Ordered from narrowest to widest. A column's type is the widest one required by any of its cells.
_INFERRED_TYPES = ["integer", "double", "string"]


def preview_rows(sheet: Sheet, num_rows: int = 5) -> DataFrame:
    """Return the raw rows with the lowest serial numbers, with years and cells as parallel arrays.

    The serial column is scanned first, so that Parquet predicate pushdown can skip most cells.
    """
    serial = column_named(sheet.serial_column).try_cast("bigint")
    lowest_serials = (
        sheet.frame.select(serial.alias("number"))
        .dropna()
        .orderBy("number")
        .take(num_rows)
    )
    filtered_df = (
        sheet.frame.where(serial <= lowest_serials[-1].number)
        if len(lowest_serials) == num_rows
        else sheet.frame
    )
    preview_df = filtered_df.orderBy(serial.asc_nulls_last()).limit(num_rows)
    years = year_array(sheet.years).alias("years")
    return preview_df.select(
        sheet.serial, sheet.label, years, sheet.cell_array().alias("cells")
    )


def profile_sheet(sheet: Sheet) -> DataFrame:
    """Return the row count, non-missing cell count and inferred type of each text column.

    As in pandas, a single missing value widens an integer column to double.
    """
    column_names = [name for name in sheet.frame.columns if name != sheet.serial_column]
    string_cols = [
        column_named(name).cast("string").alias(name) for name in column_names
    ]
    cells_df = sheet.frame.unpivot([], string_cols, "column_name", "cell")
    is_present = without_markers(F.col("cell")).isNotNull()
    trimmed = F.trim("cell")
    type_index = (
        F.when(is_integer(trimmed), _INFERRED_TYPES.index("integer"))
        .when(~is_present | is_number(trimmed), _INFERRED_TYPES.index("double"))
        .otherwise(_INFERRED_TYPES.index("string"))
    )
    cell_types_df = cells_df.select(
        "column_name", is_present.alias("present"), type_index.alias("needs")
    )
    header_df = create_small_df(
        cells_df.sparkSession, zip(column_names), "column_name string"
    )
    return (
        union_all([cell_types_df, header_df])
        .groupBy("column_name")
        .agg(
            F.count("needs").alias("row_count"),
            F.count_if("present").alias("present"),
            F.get(F.lit(_INFERRED_TYPES), F.zeroifnull(F.max("needs"))).alias(
                "inferred_type"
            ),
        )
    )


def describe_table(table: DataFrame) -> DataFrame:
    """Return each column's position, data type, and exact row, non-null and distinct counts."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(column_named(field.name)).alias("non_null"),
            F.count_distinct(column_named(field.name)).alias("distinct_values"),
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
