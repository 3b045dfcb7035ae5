"""Parse and validate lines from the raw zone.

*Parsed lines* have the columns ``dataset, folder_year, line, year_text, year, label, cell``,
where ``year`` is null unless the first field is a year. They come from :func:`parse_lines` if the
zone is stored as a table or a stream of lines, and from ``RawZone.read`` if it is stored as files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.datasets import DATASETS, Dataset, is_known_dataset
from yearloom.functions.cells import CellParser, filled_count, is_number
from yearloom.functions.csv_text import get_field, split_fields
from yearloom.functions.once import add_columns_once
from yearloom.functions.years import is_year, year_of

LINES_SCHEMA = (
    "object_id bigint, line_no bigint, dataset string, folder_year int, line string"
)

_LOOSE_YEAR_PATTERN = r"\A *+(?:FY ?)?([0-9]{4}|[0-9]{2})(?:\.0*+)? *+\z"


def is_data_line() -> Column:
    """Return a predicate that excludes header lines and blank lines."""
    return (F.col("line_no") != 1) & (F.trim("line") != "")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse year, label and cell by position, and add ``width``, the number of fields."""
    fields = F.col("fields")
    split_df = add_columns_once(
        lines_df.filter(is_data_line()), fields=split_fields(F.col("line"))
    )
    extracted_df = add_columns_once(
        split_df,
        year_text=get_field(fields, 0),
        label=get_field(fields, 1),
        cell=get_field(fields, 2),
    )
    parsed_df = add_columns_once(
        extracted_df, year=year_of(F.col("year_text")), width=F.size(fields)
    )
    return parsed_df.drop("fields")


def with_normalized_years(parsed_df: DataFrame) -> DataFrame:
    """Normalize non-standard year formats such as ``2022.0`` and ``FY22`` to the folder's year.

    The year must match the folder's, so lines with an empty or different year are left unchanged.
    """
    year_digits = F.regexp_extract("year_text", _LOOSE_YEAR_PATTERN, 1)
    folder_year_text = F.col("folder_year").cast("string")
    matches_folder = is_year(folder_year_text) & year_digits.isin(
        folder_year_text, F.right(folder_year_text, F.lit(2))
    )
    flagged_df = add_columns_once(
        parsed_df, _mend=F.col("year").isNull() & matches_folder
    )
    return flagged_df.withColumns(
        {
            "year_text": F.when(F.col("_mend"), folder_year_text).otherwise(
                F.col("year_text")
            ),
            "year": F.when(F.col("_mend"), F.col("folder_year")).otherwise(
                F.col("year")
            ),
        }
    ).drop("_mend")


def validate_lines(
    parsed_df: DataFrame,
    datasets: Iterable[Dataset] = DATASETS,
    *,
    own_folder_only: bool = False,
    read_cell: CellParser = filled_count,
) -> DataFrame:
    """Parse each line's ``figure`` and set ``fault`` to its rejection reason, or null if valid.

    A valid line has a known dataset and a year, which must match its folder if ``own_folder_only``
    is set. Only invalid lines retain their raw text, so the result is small enough to materialize
    and split with :func:`get_accepted_rows` and :func:`rejected_lines` without reparsing.
    """
    year = F.col("year")
    if own_folder_only:
        folder_year = F.col("folder_year")
        year = F.when(F.col("year_text") == folder_year.cast("string"), folder_year)
    rejection_reason = (
        F.when(~is_known_dataset(datasets), "unknown_dataset")
        .when(year.isNull() & F.col("year").isNull(), "bad_year")
        .when(year.isNull(), "wrong_folder")
    )
    validated_df = parsed_df.withColumns(
        {"year": year, "figure": read_cell(F.col("cell")), "fault": rejection_reason}
    )
    result_df = validated_df.withColumn(
        "line", F.when(F.col("fault").isNotNull(), F.col("line"))
    )
    return result_df.drop("year_text", "cell", "width")


def get_accepted_rows(judged: DataFrame, dataset: Dataset) -> DataFrame:
    """``folder_year, year, label, figure`` of a dataset's sound lines."""
    accepted_df = judged.filter(
        (F.col("dataset") == dataset.name) & F.col("fault").isNull()
    )
    return accepted_df.select("folder_year", "year", "label", "figure")


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Return the invalid lines with their source, raw text and ``fault``."""
    return judged.filter(F.col("fault").isNotNull()).drop("year", "label", "figure")


def find_invalid_lines(
    parsed_df: DataFrame, datasets: Iterable[Dataset] = DATASETS
) -> DataFrame:
    """Return lines from :func:`parse_lines` that a permissive read would drop, corrupt or misroute."""
    cell = F.col("cell")
    rejection_reason = (
        F.when(~is_known_dataset(datasets), "unknown_dataset")
        .when(F.col("width") < 3, "too_few_fields")
        .when(F.col("width") > 3, "too_many_fields")
        .when(F.col("year").isNull(), "bad_year")
        .when(F.col("year") != F.col("folder_year"), "wrong_folder")
        .when(F.col("label").isNull(), "no_label")
        .when((F.trim(cell) != "") & ~is_number(cell), "bad_number")
    )
    return rejected_lines(
        parsed_df.withColumn("fault", rejection_reason).drop(
            "year_text", "cell", "width"
        )
    )
