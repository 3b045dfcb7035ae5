"""Repair jobs for issues that the monthly load misses, as it only checks whether a year exists.

Each job is safe to rerun and leaves the files of unaffected years untouched. Jobs that read a
sheet must be given the same ``read_cell`` and ``fill`` that the table was loaded with.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.frames import has_rows
from yearloom.functions.cells import CellParser, count_of, with_fill_value
from yearloom.functions.numbers import array_gcd
from yearloom.operators.keys import find_missing_rows
from yearloom.operators.skew import repeat_rows
from yearloom.operators.tally import find_mismatched_years, tally_years
from yearloom.session import parallel_map, estimate_task_count
from yearloom.sources import storage
from yearloom.sources.sheets import Sheet
from yearloom.sources.warehouse import FolderTable, PartitionedTable, Table

log = logging.getLogger(__name__)

_PILES = 64


def reload_drifted(
    sheet: Sheet,
    table: PartitionedTable,
    *,
    read_cell: CellParser = count_of,
    fill: int | None = 0,
) -> dict[int, str]:
    """Overwrite the years that differ from the sheet, leaving years not in the sheet unchanged.

    Returns ``added``, ``replaced`` or ``kept`` for each year in the sheet. The two sides are
    compared by their tallies, which avoids shuffling the rows.
    """
    cell_parser = with_fill_value(read_cell, fill)
    dfs_to_compare = sheet.figures(None, cell_parser), table.rows(sheet.years)
    expected, actual = parallel_map(table.spark, tally_years, dfs_to_compare)
    drifted_years = find_mismatched_years(expected, actual)
    if drifted_years:
        table.replace_years(sheet.figures(drifted_years, cell_parser))
    changes = {
        year: "replaced" if year in actual else "added" for year in drifted_years
    }
    return dict.fromkeys(expected, "kept") | changes


def append_missing_pairs(
    sheet: Sheet,
    table: Table,
    *,
    read_cell: CellParser = count_of,
    fill: int | None = 0,
    scratch: str | None = None,
) -> DataFrame:
    """Complete partially loaded years with the sheet's rows for each missing (year, label) key.

    Returns the appended rows. They are materialized first, in ``scratch`` if given, because the
    append changes which keys are missing.
    """
    missing_df = find_missing_rows(
        sheet, table.rows(sheet.years), with_fill_value(read_cell, fill)
    )
    materialized_df = storage.materialize(missing_df, scratch)
    if has_rows(materialized_df):
        table.append(materialized_df)
    return materialized_df


def undo_repeats(table: PartitionedTable) -> dict[int, int]:
    """Deduplicate years that were appended more than once, and return each one's append count.

    Identical rows are legitimate in these tables, so ``dropDuplicates`` would lose data. If a year
    was appended ``k`` times, the count of every distinct row is a multiple of ``k``, so ``k`` is
    inferred as the greatest common divisor of those counts.

    Counting every distinct row would shuffle the whole table. However, ``k`` also divides the size
    of every hash bucket, so counting rows per bucket rules out unaffected years in a single scan.
    """
    valid_df = table.rows().filter(F.col("year").isNotNull())
    hash_bucket = F.pmod(F.xxhash64("label", "figure"), F.lit(_PILES))
    candidate_years = _find_common_divisors(
        valid_df.groupBy("year", hash_bucket).count()
    )
    if not candidate_years:
        return {}
    with storage.scratch_folder(table.spark) as scratch:
        distinct_df = (
            table.rows(candidate_years).groupBy("year", "label", "figure").count()
        )
        counts_df = storage.materialize(distinct_df, scratch)
        if append_counts := _find_common_divisors(counts_df):
            divisor_by_year = F.map_from_arrays(
                F.lit(list(append_counts)), F.lit(list(append_counts.values()))
            )
            corrected_count = F.call_function(
                "div", F.col("count"), divisor_by_year[F.col("year")]
            )
            corrected_df = counts_df.filter(
                F.col("year").isin(list(append_counts))
            ).withColumn("count", corrected_count)
            table.replace_years(
                repeat_rows(
                    corrected_df,
                    "count",
                    estimate_task_count(table.rows(append_counts)),
                )
            )
    for year, count in append_counts.items():
        log.warning(
            "%s: %d had been appended %d times", table.dataset.name, year, count
        )
    return append_counts


def compact(rows: DataFrame, table: FolderTable, files_per_year: int) -> DataFrame:
    """Write rows, which may come from the table itself, as a fixed number of even files per year.

    Returns per-partition statistics read from the written files: row count, total, file count and
    the row count of the largest file.
    """
    table.replace_years(rows, files_per_year)
    file_stats_df = (
        table.rows()
        .withColumn("file", F.input_file_name())
        .groupBy("year", "file")
        .agg(F.count("*").alias("rows"), F.sum("figure").alias("total"))
    )
    return file_stats_df.groupBy("year").agg(
        F.sum("rows").alias("row_count"),
        F.zeroifnull(F.sum("total")).alias("total"),
        F.count("*").cast("int").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
    )


def _find_common_divisors(counts_df: DataFrame) -> dict[int, int]:
    """Return the GCD of each year's ``count`` values, for the years where it is greater than 1."""
    # n distinct counts require at least n * (n + 1) / 2 rows, so the collected lists stay small.
    counts_by_year = counts_df.select("year", "count").distinct().groupBy("year")
    divisors_df = counts_by_year.agg(
        array_gcd(F.sort_array(F.collect_list("count"))).alias("divisor")
    )
    return dict(sorted(divisors_df.filter(F.col("divisor") > 1).collect()))
