"""A per-label summary that is updated incrementally, without re-aggregating earlier years.

Its columns are ``label, first_year, last_year, year_count, row_count, total``. Each version stores
the years it covers in its schema metadata, so that list cannot get out of sync with the data. Rows
without a year or a label are excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.frames import has_rows
from yearloom.sources.derived import VersionedTable
from yearloom.sources.warehouse import years_held

_COVERED_YEARS_KEY = "covered_years"


def build_summary(df: DataFrame, summary_table: VersionedTable) -> None:
    """Fully rebuild the summary from a table's long-format rows."""
    _write_summary(_aggregate_by_label(df), years_held(df), summary_table)


def refresh_summary(
    summary_table: VersionedTable,
    available_years: Iterable[int],
    read_years: Callable[[list[int]], DataFrame],
) -> list[int]:
    """Merge in the available years that the summary does not cover yet, and return them.

    ``read_years`` is called to get long-format rows for only those years; pass ``table.rows`` or
    ``sheet.figures``. If there are no new rows, nothing is written.
    """
    existing_df = summary_table.read()
    covered_years = existing_df.schema["year_count"].metadata[_COVERED_YEARS_KEY]
    new_years = sorted(set(available_years) - set(covered_years))
    if not new_years or not has_rows(new_df := read_years(new_years)):
        return []
    # The two sides cover disjoint years, so their distinct year counts can be summed.
    merged_df = (
        existing_df.unionByName(_aggregate_by_label(new_df))
        .groupBy("label")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.sum("year_count").cast("int").alias("year_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("total").alias("total"),
        )
    )
    _write_summary(merged_df, [*covered_years, *new_years], summary_table)
    return new_years


def _aggregate_by_label(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.col("year").isNotNull() & (F.col("label") != ""))
    return valid_df.groupBy("label").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("year_count"),
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum("figure")).alias("total"),
    )


def _write_summary(
    summary_df: DataFrame, covered_years: Iterable[int], summary_table: VersionedTable
) -> None:
    summary_table.write(
        summary_df.withMetadata(
            "year_count", {_COVERED_YEARS_KEY: sorted(covered_years)}
        )
    )
