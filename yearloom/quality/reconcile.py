"""Reconciliation of a source sheet against the raw zone and the warehouse table.

The inputs are unioned and aggregated once instead of joined. This avoids special handling for
null years and labels, and partial aggregation reduces skewed labels before the shuffle. When
comparing cells, ``read_cell`` and ``fill`` must match the settings used to load the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.frames import create_small_df, union_all
from yearloom.functions.cells import CellParser, count_of, filled_count, with_fill_value
from yearloom.functions.labels import null_if_empty
from yearloom.functions.years import year_array
from yearloom.operators.staged import is_data_line, parse_lines
from yearloom.sources.sheets import Sheet
from yearloom.sources.warehouse import years_held


def compute_year_totals(df: DataFrame) -> DataFrame:
    """Aggregate long-format rows to ``year, row_count, total``, including the null year."""
    return df.groupBy("year").agg(
        F.count("*").alias("row_count"), F.zeroifnull(F.sum("figure")).alias("total")
    )


def compare_years(
    sheet: Sheet,
    stored: DataFrame,
    *,
    read_cell: CellParser = count_of,
    fill: int | None = 0,
) -> DataFrame:
    """Return source and stored row counts, totals and a ``status`` for each year on either side."""
    source_df = sheet.figures(None, with_fill_value(read_cell, fill))
    header_years_df = create_small_df(
        stored.sparkSession,
        [(year, 0, 0) for year in sheet.years],
        "year int, source_rows int, source_total int",
    )
    status = (
        F.when(F.col("stored_rows").isNull(), "missing")
        .when(F.col("source_rows").isNull(), "extra")
        .when(F.col("source_rows") != F.col("stored_rows"), "rows_differ")
        .when(F.col("source_total") != F.col("stored_total"), "total_differs")
        .otherwise("match")
    )
    return _join_totals(["year"], source_df, stored, header_years_df).withColumn(
        "status", status
    )


def find_drifted_labels(
    sheet: Sheet,
    stored: DataFrame,
    *,
    read_cell: CellParser = count_of,
    fill: int | None = 0,
) -> DataFrame:
    """Return the labels whose row counts or totals differ in a year present on both sides."""
    common_years = sorted(years_held(stored, sheet.years))
    target_df = stored.filter(F.col("year").isin(common_years))
    target_df = target_df.withColumn("label", null_if_empty(F.col("label")))
    source_df = sheet.figures(common_years, with_fill_value(read_cell, fill))
    totals_df = _join_totals(["year", "label"], source_df, target_df).fillna(0)
    return totals_df.filter(
        (F.col("source_rows") != F.col("stored_rows"))
        | (F.col("source_total") != F.col("stored_total"))
    )


def explain_zeros(sheet: Sheet, stored: DataFrame) -> DataFrame:
    """Classify stored zeros per year and label as true zeros or missing values in the sheet."""
    stored_zeros_df = stored.filter((F.col("figure") == 0) & F.col("year").isNotNull())
    cells_df = sheet.cells(years_held(stored_zeros_df, sheet.years))
    parsed_count = count_of(F.col("cell"))
    zero_or_null_df = cells_df.filter(F.zeroifnull(parsed_count) == 0).withColumn(
        "is_gap", parsed_count.isNull()
    )
    counts_df = (
        union_all([stored_zeros_df, zero_or_null_df.select("year", "label", "is_gap")])
        .filter(F.col("label").isNotNull())
        .groupBy("year", "label")
        .agg(
            F.count("figure").alias("stored_zeros"),
            F.count_if(~F.col("is_gap")).alias("true_zeros"),
            F.count_if("is_gap").alias("gaps"),
        )
    )
    has_zeros = F.col("true_zeros") > 0
    has_missing = F.col("gaps") > 0
    verdict = (
        F.when(has_zeros & has_missing, "mixed")
        .when(has_zeros, "true_zero")
        .when(has_missing, "filled")
        .otherwise("unexplained")
    )
    return counts_df.filter(F.col("stored_zeros") > 0).withColumn("verdict", verdict)


def compare_raw_folders(sheets: Iterable[Sheet], lines_df: DataFrame) -> DataFrame:
    """Check whether publishing each raw folder would store the current contents of its sheet.

    ``staged_rows`` counts the lines whose year matches the folder, and ``rejected_lines`` the rest.
    ``matching_rows`` counts one-to-one matches between staged and sheet rows on label and figure.
    A folder is flagged ``no_source`` if no sheet has rows for its dataset and year. Otherwise it is
    ``incomplete`` if it has fewer lines than the sheet has rows, and ``outdated`` if any staged row
    is unmatched.
    """
    folder_keys = lines_df.select("dataset", "folder_year").distinct().collect()
    matches_folder_year = F.col("year").eqNullSafe(F.col("folder_year"))
    input_dfs = [
        create_small_df(lines_df.sparkSession, folder_keys, "dataset string, year int"),
        parse_lines(lines_df).select(
            "dataset",
            F.col("folder_year").alias("year"),
            "label",
            filled_count(F.col("cell")).alias("figure"),
            F.lit(0).alias("sheet_rows"),
            matches_folder_year.cast("int").alias("staged_rows"),
            (~matches_folder_year).cast("int").alias("rejected_lines"),
        ),
    ]
    for sheet in sheets:
        name = sheet.dataset.name
        source_df = sheet.figures(
            year for year in sheet.years if (name, year) in folder_keys
        )
        input_dfs.append(
            source_df.withColumns({"dataset": F.lit(name), "sheet_rows": F.lit(1)})
        )
    count_columns = "sheet_rows", "staged_rows", "rejected_lines"
    sheet_rows, staged_rows, rejected_lines = map(F.col, count_columns)
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    counts_df = (
        union_all(input_dfs)
        .groupBy("dataset", "year", "label", "figure")
        .agg(*sum_exprs)
    )
    matching_rows = F.sum(F.least(sheet_rows, staged_rows)).alias("matching_rows")
    flags = {
        "no_source": sheet_rows == 0,
        "incomplete": staged_rows + rejected_lines < sheet_rows,
        "outdated": (sheet_rows > 0) & (F.col("matching_rows") < staged_rows),
    }
    return (
        counts_df.groupBy("dataset", "year")
        .agg(*sum_exprs, matching_rows)
        .withColumns(flags)
    )


def compute_zone_progress(
    sheet: Sheet, lines_df: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return sheet, raw zone and table row counts per year, and the ``next_step`` for a restart."""
    sheet_counts_df = sheet.frame.agg(F.count("*").alias("sheet_rows")).withColumn(
        "year", F.explode(year_array(sheet.years))
    )
    staged_df = lines_df.filter(F.col("dataset") == sheet.dataset.name).select(
        F.col("folder_year").alias("year"),
        is_data_line().cast("int").alias("staged_rows"),
    )
    target_df = stored.filter(F.col("year").isNotNull()).select(
        "year", F.lit(1).alias("stored_rows")
    )
    count_columns = ("sheet_rows", "staged_rows", "stored_rows")
    counts_df = (
        union_all([sheet_counts_df, staged_df, target_df])
        .groupBy("year")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )
    next_step = (
        F.when(F.col("sheet_rows") == 0, "review")
        .when(F.col("stored_rows") == F.col("sheet_rows"), "done")
        .when(F.col("stored_rows") > 0, "replace")
        .when(F.col("staged_rows") > 0, "publish")
        .otherwise("stage")
    )
    return counts_df.withColumn("next_step", next_step)


def _join_totals(
    keys: list[str], source: DataFrame, stored: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Return source and stored row counts and totals per key, null where a side lacks the key."""
    input_dfs = [
        df.select(
            *keys,
            F.lit(1).alias(f"{side}_rows"),
            F.zeroifnull("figure").alias(f"{side}_total"),
        )
        for side, df in (("source", source), ("stored", stored))
    ]
    union_df = union_all([*input_dfs, *extra_dfs])
    measures = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(keys).agg(*(F.sum(name).alias(name) for name in measures))
