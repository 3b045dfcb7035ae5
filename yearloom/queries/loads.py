"""Jobs that load data from a wide-format sheet."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.datasets import ACCIDENTS, FATALITIES, Dataset
from yearloom.frames import create_small_df, union_all
from yearloom.operators.tally import Tally
from yearloom.plans.load import (
    APPENDED,
    PARQUET_WRITTEN,
    RAW_WRITTEN,
    backfill,
    load_missing_years,
)
from yearloom.quality.reconcile import compute_year_totals
from yearloom.queries import sql
from yearloom.queries.tables import TableReader, create_lake, run_per_dataset
from yearloom.session import run_in_parallel
from yearloom.sources import storage
from yearloom.sources.lake import Lake
from yearloom.sources.sheets import read_sheet, write_sheet

LAKE_FOLDERS = {ACCIDENTS.name: "by_state", FATALITIES.name: "by_collision"}
LAKE_TABLES = {
    ACCIDENTS.name: "warehouse/accidents",
    FATALITIES.name: "warehouse/fatalities",
}


def load_accidents_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly incremental load of accidents and return the full table.

    The sheet is read as wide-format CSV. Each year missing from the table is loaded through the
    raw and curated zones, one row per sheet row, with missing values stored as 0. Existing rows
    are never modified, even if they are incorrect.
    """
    return _load_from_csv(TableReader(spark, data_dir), ACCIDENTS)


LOAD_ACCIDENTS_INCREMENTAL_SQL = f"""
WITH {sql.LOADED_CTE}
SELECT year, label AS state_ut, figure AS accident FROM loaded WHERE dataset = 'state'
"""


def load_fatalities_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly incremental load of fatalities and return the full table.

    Equivalent to :func:`load_accidents_incremental` for the fatalities dataset. It uses the same
    lenient cell parsing, so a year with spreadsheet-formatted values such as ``12.0`` is not lost.
    """
    return _load_from_csv(TableReader(spark, data_dir), FATALITIES)


LOAD_FATALITIES_INCREMENTAL_SQL = f"""
WITH {sql.LOADED_CTE}
SELECT year, label AS type_of_collision, figure AS people_killed
FROM loaded WHERE dataset = 'people-killed'
"""


def first_load_without_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of both sheets into a warehouse with no tables.

    A nonexistent table is treated as missing every year, so the first run needs no setup. Returns
    the new table's row count and total per dataset and year, plus ``filled``, the number of missing
    values replaced with 0.
    """
    tables = TableReader(spark, data_dir)
    lake = create_lake(spark)

    def load_dataset(dataset: Dataset) -> DataFrame:
        loaded_stats = load_missing_years(tables.sheet(dataset), lake)
        report_rows = [
            (year, stats.rows, stats.total, stats.gaps)
            for year, stats in loaded_stats.items()
        ]
        return create_small_df(
            spark,
            report_rows,
            "year int, row_count bigint, total bigint, filled bigint",
        )

    return run_per_dataset(spark, load_dataset)


FIRST_LOAD_WITHOUT_TABLE_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT dataset, year, count(*) AS row_count, sum(figure)::BIGINT AS total,
  count(*) - count(n) AS filled
FROM cells GROUP BY ALL
"""


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by injecting a failure after each load step, then completing the load.

    Successive attempts fail after the raw files are written, after the Parquet files are written,
    and after the first year becomes visible. Each attempt resumes from the state in storage. The
    final table's row counts and totals per year match those of an uninterrupted run.
    """
    tables = TableReader(spark, data_dir)
    lake = create_lake(spark)
    table = tables.copy_stored(ACCIDENTS, lake)
    sheet = tables.sheet(ACCIDENTS)
    for last_step in (RAW_WRITTEN, PARQUET_WRITTEN, APPENDED):
        with suppress(_SimulatedFailure):
            load_missing_years(sheet, lake, on_step=partial(_inject_failure, last_step))
    load_missing_years(sheet, lake)
    return compute_year_totals(table.rows())


RESUME_STOPPED_LOAD_SQL = f"""
WITH {sql.LOADED_CTE}
SELECT year, count(*) AS row_count, coalesce(sum(figure), 0)::BIGINT AS total
FROM loaded WHERE dataset = 'state' GROUP BY year
"""


def backfill_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw zone with every year of both sheets and return its contents.

    This seeds a new lake with the full history. Values are not rounded or filled: a non-integer
    cell yields a null figure and is quarantined unless it is a recognized null marker.
    """
    tables = TableReader(spark, data_dir)
    lake = create_lake(spark)

    def backfill_dataset(dataset: Dataset) -> DataFrame:
        backfill(tables.sheet(dataset), lake)
        figure_col = F.col("cell").cast("bigint").alias("figure")
        return (
            lake.raw(dataset)
            .read()
            .dropna(subset="year")
            .select("year", "label", figure_col)
        )

    return run_per_dataset(spark, backfill_dataset)


BACKFILL_RAW_ZONE_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT dataset, year, nullif(label, '') AS label, {sql.parse_integer_sql("cell")} AS figure FROM cells
"""


def load_into_existing_lake(
    spark: SparkSession,
    data_dir: str,
    folders: Mapping[str, str] = LAKE_FOLDERS,
    table_names: Mapping[str, str] = LAKE_TABLES,
) -> DataFrame:
    """Run both monthly loads in a lake with custom paths and raw files written by other tools.

    The raw folder of a missing year is ``created`` or fully ``replaced``; all others are ``kept``.
    Returns one row per folder with its record count after the load, and the table's row count and
    total for that year.
    """
    tables = TableReader(spark, data_dir)
    lake = Lake(
        spark, storage.new_folder_path(spark), folders=folders, tables=table_names
    )

    def load_dataset(dataset: Dataset) -> DataFrame:
        raw_zone = lake.raw(dataset)
        table, _ = run_in_parallel(
            spark,
            lambda: tables.copy_stored(dataset, lake),
            lambda: raw_zone.add_objects(
                tables.lines().filter(F.col("dataset") == dataset.name)
            ),
        )
        existing_years = list(raw_zone.folders())
        loaded_stats = load_missing_years(tables.sheet(dataset), lake, table)
        unchanged_years = raw_zone.folders().keys() - loaded_stats.keys()
        # The load already read its years back from the table's files, so scan only the unchanged years.
        stats_by_year = dict.fromkeys(unchanged_years, Tally()) | loaded_stats
        stats_rows = [
            (year, stats.rows, stats.total) for year, stats in stats_by_year.items()
        ]
        unchanged_df = table.rows(unchanged_years).withColumnRenamed(
            "figure", "table_total"
        )
        metric_dfs = (
            create_small_df(
                spark, stats_rows, "year int, table_rows bigint, table_total bigint"
            ),
            raw_zone.read(loaded_stats)
            .select("folder_year", F.lit(1))
            .toDF("year", "raw_rows"),
            raw_zone.line_counts(unchanged_years).toDF("year", "raw_rows"),
            unchanged_df.withColumn("table_rows", F.lit(1)),
        )
        metric_names = ("raw_rows", "table_rows", "table_total")
        year_col = F.col("year")
        agg_exprs = (F.zeroifnull(F.sum(name)).alias(name) for name in metric_names)
        yearly_df = union_all(metric_dfs).groupBy(year_col).agg(*agg_exprs)
        folder_col = F.concat_ws(
            "/", F.lit(raw_zone.root.removeprefix(f"{lake.root}/")), year_col
        )
        write_action = F.when(year_col.isin(existing_years), "replaced").otherwise(
            "created"
        )
        action_col = F.when(year_col.isin(list(loaded_stats)), write_action).otherwise(
            "kept"
        )
        return yearly_df.select(
            year_col,
            folder_col.alias("folder"),
            action_col.alias("action"),
            *metric_names,
        )

    return run_per_dataset(spark, load_dataset)


LOAD_INTO_EXISTING_LAKE_SQL = f"""
WITH {sql.LOADED_CTE}, staged AS (
  SELECT dataset, folder_year AS year,
    count(*) FILTER (line_no <> 1 AND trim(line, ' ') <> '') AS records
  FROM staged_lines WHERE {sql.IS_KNOWN_DATASET} GROUP BY ALL),
fresh AS (
  SELECT dataset, year, count(*) AS written FROM cells ANTI JOIN held USING (dataset, year)
  GROUP BY ALL),
stored AS (SELECT dataset, year, count(*) AS n, sum(figure) AS total FROM loaded GROUP BY ALL)
SELECT dataset, year,
  if(dataset = 'state', 'by_state', 'by_collision') || '/raw/' || year AS folder,
  CASE WHEN written IS NULL THEN 'kept' WHEN records IS NULL THEN 'created' ELSE 'replaced' END
    AS action,
  coalesce(written, records) AS raw_rows, coalesce(n, 0) AS table_rows,
  coalesce(total, 0)::BIGINT AS table_total
FROM staged FULL JOIN fresh USING (dataset, year) LEFT JOIN stored USING (dataset, year)
"""


def _load_from_csv(tables: TableReader, dataset: Dataset) -> DataFrame:
    """Run the regular monthly load from a CSV copy of the sheet into a populated table."""
    spark = tables.spark
    lake = create_lake(tables.spark)
    with storage.scratch_folder(spark) as temp_dir:
        sheet_path = storage.join(temp_dir, "sheet")
        table, multiline = run_in_parallel(
            spark,
            lambda: tables.copy_stored(dataset, lake),
            lambda: write_sheet(tables.sheet(dataset), sheet_path),
        )
        load_missing_years(
            read_sheet(spark, sheet_path, dataset, multiline), lake, table
        )
    return table.read()


class _SimulatedFailure(Exception):
    """Raised to interrupt a load when exercising recovery."""


def _inject_failure(last_step: str, step: str, years: list[int]) -> None:
    if step == last_step:
        raise _SimulatedFailure(f"{step}: {years}")
