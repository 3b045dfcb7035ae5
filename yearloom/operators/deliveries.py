"""Parse and validate delivered files: small wide-format CSVs, one per row, each with its own header.

None of these functions shuffle, so they all work on streaming DataFrames as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.datasets import DATASETS, Dataset, is_known_dataset
from yearloom.functions import csv_text
from yearloom.functions.cells import filled_count
from yearloom.functions.once import add_columns_once
from yearloom.functions.years import is_year

_LABEL_INDEX = 1


def with_header(files_df: DataFrame) -> DataFrame:
    """Add ``header`` (the column names) and ``year_columns`` (an array of ``(year, index)``).

    A duplicated year maps to its first column. Both are null for a file without a header.
    """
    header_record_df = add_columns_once(
        files_df, _record=csv_text.header_record(F.col("content"))
    )
    column_names = F.transform(
        csv_text.split_fields(F.col("_record")), csv_text.field_text
    )

    def to_year_column(name: Column) -> Column:
        index = F.array_position("header", name) - 1
        return F.struct(
            name.cast("int").alias("year"), index.cast("int").alias("index")
        )

    year_columns = F.transform(
        F.array_distinct(F.filter("header", is_year)), to_year_column
    )
    header_df = add_columns_once(header_record_df, header=column_names).drop("_record")
    return add_columns_once(header_df, year_columns=year_columns)


def with_validation_status(
    files_df: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Add the header columns and ``verdict``, which is ``ok`` or the first validation failure."""
    label_headers = F.map_from_arrays(
        F.lit([dataset.name for dataset in datasets]),
        F.lit([dataset.label_header for dataset in datasets]),
    )
    has_expected_label = F.get("header", _LABEL_INDEX).eqNullSafe(
        label_headers[F.col("dataset")]
    )
    status = (
        F.when(~is_known_dataset(datasets), "unknown_dataset")
        .when(F.col("header").isNull(), "empty")
        .when(F.size("year_columns") == 0, "no_year_column")
        .when(~has_expected_label, "wrong_label_column")
        .when(~csv_text.has_data_records(F.col("content")), "no_rows")
        .otherwise("ok")
    )
    return with_header(files_df).withColumn("verdict", status)


def get_valid_files(
    files_df: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return the files that pass validation, with their ``year_columns``."""
    return (
        with_validation_status(files_df, datasets)
        .filter(F.col("verdict") == "ok")
        .drop("header", "verdict")
    )


def get_invalid_files(
    files_df: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return the files that fail validation, with all input columns and their ``verdict``."""
    invalid_df = with_validation_status(files_df, datasets).filter(
        F.col("verdict") != "ok"
    )
    return invalid_df.drop("header", "year_columns")


def filter_year_columns(valid_df: DataFrame, years: Column) -> DataFrame:
    """Restrict ``year_columns`` to the ``years`` array and drop files with no matching year."""
    matching_columns = F.filter(
        "year_columns", lambda column: F.array_contains(years, column["year"])
    )
    return valid_df.withColumn("year_columns", matching_columns).filter(
        F.size("year_columns") > 0
    )


def explode_file_cells(valid_df: DataFrame, keep_columns: Iterable[str]) -> DataFrame:
    """The ``keep`` columns and ``year, label, figure`` for each data row and year column."""
    keep_columns = list(keep_columns)
    record = F.explode(csv_text.data_records(F.col("content"))).alias("record")
    records_df = valid_df.select(*keep_columns, "year_columns", record)
    fields_df = add_columns_once(
        records_df, fields=csv_text.split_fields(F.col("record"))
    )
    labelled_df = fields_df.withColumn(
        "label", csv_text.get_field(F.col("fields"), _LABEL_INDEX)
    )
    cells_df = labelled_df.select(
        *keep_columns, "label", "fields", F.inline("year_columns")
    ).withColumn("cell", csv_text.get_field(F.col("fields"), F.col("index")))
    return cells_df.select(
        *keep_columns, "year", "label", filled_count(F.col("cell")).alias("figure")
    )


def extract_header_years(files_df: DataFrame) -> DataFrame:
    """Return the first column number and the occurrence count of each year in each file's header."""
    year_columns_df = with_header(files_df).select(
        "file_id", "header", F.inline("year_columns")
    )
    year_name = F.get("header", "index")
    return year_columns_df.select(
        "file_id",
        "year",
        (F.col("index") + 1).alias("column_no"),
        F.size(F.filter("header", lambda name: name == year_name)).alias("occurrences"),
    )


def validate_files(
    files_df: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return each file's status and counts of distinct years, duplicate years, rows and ragged rows."""
    validated_df = add_columns_once(
        with_validation_status(files_df, datasets),
        records=csv_text.data_records(F.col("content")),
    )
    duplicate_years = F.filter(
        "header",
        lambda name, index: is_year(name) & (F.array_position("header", name) <= index),
    )
    ragged_records = F.filter(
        "records",
        lambda record: F.size(csv_text.split_fields(record)) != F.size("header"),
    )
    return validated_df.select(
        "file_id",
        "verdict",
        _array_size_or_zero(F.col("year_columns")).alias("year_count"),
        _array_size_or_zero(F.array_distinct(duplicate_years)).alias("repeated_years"),
        _array_size_or_zero(F.col("records")).cast("bigint").alias("data_rows"),
        _array_size_or_zero(ragged_records).cast("bigint").alias("ragged_rows"),
    )


def _array_size_or_zero(array: Column) -> Column:
    return F.zeroifnull(F.array_size(array))
