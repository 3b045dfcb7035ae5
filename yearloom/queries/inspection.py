"""Queries for inspecting and profiling sheets and tables before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.datasets import ACCIDENTS, FATALITIES
from yearloom.frames import union_all
from yearloom.functions.cells import without_markers
from yearloom.operators.keys import find_years_to_load
from yearloom.quality import profiles
from yearloom.queries import sql
from yearloom.queries.tables import (
    SHEET_TABLES,
    STORED_TABLES,
    TableReader,
    run_per_dataset,
)


def missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years present in each sheet but not in its table, as a monthly check dry run.

    Only headers and stored years are read. A year counts as loaded if it has at least one stored
    row. ``load_order`` numbers a dataset's missing years in ascending order.
    """
    tables = TableReader(spark, data_dir)
    return run_per_dataset(
        spark,
        lambda dataset: find_years_to_load(
            tables.sheet(dataset).years, tables.stored(dataset)
        ),
    )


MISSING_YEARS_SQL = f"""
WITH {sql.AVAILABLE_YEARS_CTE}, {sql.STORED_CTE}
SELECT dataset, year,
  (row_number() OVER (PARTITION BY dataset ORDER BY year))::INTEGER AS load_order
FROM offered ANTI JOIN held USING (dataset, year)
"""


def read_sheet_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fatality sheet with every year column cast to a nullable integer.

    Missing values do not widen a column to double, and non-integer cells become null. Non-year
    columns are dropped, except for the serial number and label.
    """
    return TableReader(spark, data_dir).sheet(FATALITIES).typed()


READ_SHEET_TYPED_SQL = f"""
SELECT sl_no, type_of_collision, {sql.parse_integer_sql(sql.YEAR_COLUMNS)} FROM fatality_sheet
"""


def sheet_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the accident sheet to one row per cell, without parsing the values.

    Null markers such as ``NA`` become null and their rows are kept. Labels are left unchanged,
    even ``NA``.
    """
    cells_df = TableReader(spark, data_dir).sheet(ACCIDENTS).cells()
    cell = without_markers(F.col("cell")).alias("cell")
    return ACCIDENTS.rename(cells_df.select("year", "label", cell))


SHEET_TO_LONG_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT year, label AS state_ut, CASE WHEN cell NOT IN ({sql.NULL_MARKERS_SQL}) THEN cell END AS cell
FROM cells WHERE dataset = 'state'
"""


def preview_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five raw rows of the accident sheet with the lowest serial numbers.

    Years and cells are returned as parallel arrays, so the output schema stays stable as years are
    added.
    """
    sheet = TableReader(spark, data_dir).sheet(ACCIDENTS)
    return profiles.preview_rows(sheet).withColumnRenamed("label", sheet.label_column)


PREVIEW_SHEET_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT sl_no, label AS states_uts, list(year ORDER BY year) AS years,
  list(cell ORDER BY year) AS cells
FROM cells WHERE dataset = 'state' GROUP BY ALL ORDER BY sl_no LIMIT 5
"""


def profile_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-missing cell count and inferred type of each text column in both sheets.

    The type is the one that pandas would infer. It reveals years whose values would be written as
    ``12.0`` because of a missing value, and years with non-numeric cells.
    """
    tables = TableReader(spark, data_dir)
    return run_per_dataset(
        spark, lambda dataset: profiles.profile_sheet(tables.sheet(dataset))
    )


PROFILE_SHEET_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset.name}' AS dataset, column_name, count(sl_no) AS row_count,
      count(*) FILTER (cell NOT IN ({sql.NULL_MARKERS_SQL})) AS present,
      CASE WHEN count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) = row_count
        THEN 'integer'
        WHEN count({sql.number("cell")}) = present THEN 'double'
        ELSE 'string' END AS inferred_type
    FROM (DESCRIBE SELECT * EXCLUDE (sl_no) FROM {table}) LEFT JOIN (
      FROM {table} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sl_no))))
    ) USING (column_name) GROUP BY column_name"""
    for dataset, table in SHEET_TABLES.items()
)


def describe_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe both warehouse tables, one row per column.

    Each row gives the column's position, data type, and exact row, non-null and distinct counts.
    """
    tables = TableReader(spark, data_dir)
    return union_all(
        profiles.describe_table(tables.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in STORED_TABLES.values()
    )


DESCRIBE_STORED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
      '{data_type}' AS data_type, count(*) AS row_count, count({column}) AS non_null,
      count(DISTINCT {column}) AS distinct_values
    FROM {table}"""
    for dataset, table in STORED_TABLES.items()
    for position, column, data_type in zip(
        (1, 2, 3), dataset.columns, ("int", "string", "int")
    )
)
