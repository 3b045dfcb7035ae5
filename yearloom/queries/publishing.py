"""Jobs that publish raw-zone data to the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.datasets import ACCIDENTS, DATASETS, FATALITIES, Dataset
from yearloom.functions.cells import strict_int
from yearloom.operators.staged import is_data_line, parse_lines, with_normalized_years
from yearloom.plans.publish import audit_and_append, publish_missing_years, publish_year
from yearloom.quality.reconcile import compute_year_totals
from yearloom.queries import sql
from yearloom.queries.tables import TableReader, create_lake, run_per_dataset
from yearloom.session import parallel_map, run_in_parallel
from yearloom.sources import storage
from yearloom.sources.lake import Lake
from yearloom.sources.warehouse import ConnectorTable


def publish_accidents_year(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Clean and append one staged year of accidents, and return the full table.

    Only that year's raw folder is read. Each line with a four-digit year becomes a row for the year
    it contains, with missing values stored as 0; other lines are quarantined. The job does not
    check whether the year already exists in the table.
    """
    lake = _create_lake_with_staged_year(TableReader(spark, data_dir), ACCIDENTS, year)
    publish_year(lake, ACCIDENTS, year)
    return lake.table(ACCIDENTS).read()


PUBLISH_ACCIDENTS_YEAR_SQL = f"""
WITH {sql.LINES_CTE}
SELECT * FROM stored_accidents
UNION ALL SELECT year, label, figure FROM lines
WHERE dataset = 'state' AND folder_year = 2022 AND year IS NOT NULL
"""


def publish_fatalities_year(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Clean and append one staged year of fatalities, and return the full table.

    Equivalent to :func:`publish_accidents_year` for the fatalities dataset.
    """
    lake = _create_lake_with_staged_year(TableReader(spark, data_dir), FATALITIES, year)
    publish_year(lake, FATALITIES, year)
    return lake.table(FATALITIES).read()


PUBLISH_FATALITIES_YEAR_SQL = f"""
WITH {sql.LINES_CTE}
SELECT * FROM stored_fatalities
UNION ALL SELECT year, label, figure FROM lines
WHERE dataset = 'people-killed' AND folder_year = 2024 AND year IS NOT NULL
"""


def publish_year_keeping_nulls(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Append a staged year of fatalities using strict integer parsing, and return the full table.

    Intended for consumers that must distinguish an unknown value from zero deaths. Only plain
    integers are parsed; any other cell, including ``12.0``, yields a row with a null figure.
    """
    lake = _create_lake_with_staged_year(TableReader(spark, data_dir), FATALITIES, year)
    publish_year(lake, FATALITIES, year, read_cell=strict_int)
    return lake.table(FATALITIES).read()


PUBLISH_YEAR_KEEPING_NULLS_SQL = f"""
WITH {sql.LINES_CTE}
SELECT * FROM stored_fatalities
UNION ALL SELECT year, label, {sql.strict("cell")} FROM lines
WHERE dataset = 'people-killed' AND folder_year = 2023 AND year IS NOT NULL
"""


def republish_year_replace(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Overwrite one year of accidents with its staged data, and return the full table.

    Lines for other years are rejected, so no other partition is modified. The year is published
    twice to demonstrate that the overwrite is idempotent.
    """
    lake = _create_lake_with_staged_year(TableReader(spark, data_dir), ACCIDENTS, year)
    publish_year(lake, ACCIDENTS, year, replace=True)
    publish_year(lake, ACCIDENTS, year, replace=True)
    return lake.table(ACCIDENTS).read()


REPUBLISH_YEAR_REPLACE_SQL = f"""
WITH {sql.LINES_CTE}, fresh AS (
  SELECT year, label, figure FROM lines
  WHERE dataset = 'state' AND folder_year = 2021 AND year = 2021)
SELECT * FROM stored_accidents ANTI JOIN fresh USING (year)
UNION ALL SELECT * FROM fresh
"""


def publish_missing_staged_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every staged year missing from its target table, and return the appended rows.

    A single run brings both datasets up to date with the raw zone. Each line is assigned by its
    own year field, regardless of which folder contains it.
    """
    tables = TableReader(spark, data_dir)
    lake = create_lake(spark)
    target_tables = parallel_map(
        spark, lambda dataset: tables.copy_stored(dataset, lake), DATASETS
    )
    published_years = publish_missing_years(
        parse_lines(tables.lines()), lake, target_tables
    )
    return run_per_dataset(
        spark, lambda dataset: lake.table(dataset).rows(published_years[dataset.name])
    )


PUBLISH_MISSING_STAGED_YEARS_SQL = f"""
WITH {sql.LINES_CTE}, {sql.STORED_CTE}
SELECT dataset, year, label, figure FROM lines ANTI JOIN held USING (dataset, year)
WHERE {sql.IS_KNOWN_DATASET} AND year IS NOT NULL
"""


def audited_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw folder and append it to an empty warehouse on an all-or-nothing basis.

    A folder is rejected if more than 2 percent of its lines do not match the folder's year, since
    it likely has other data quality issues too. Returns one row per folder with the audit result
    and the row count and total appended to its table.
    """
    return _audit_into_new_lake(parse_lines(TableReader(spark, data_dir).lines()))


_AUDIT_OF_CHECKED_LINES = f"""
SELECT dataset, folder_year, accepted, seen - accepted AS rejected,
  50 * rejected <= seen AS committed,
  if(committed, accepted, 0) AS table_rows, if(committed, total, 0) AS table_total
FROM (
  SELECT dataset, folder_year, count(*) AS seen, count(*) FILTER (in_place) AS accepted,
    coalesce(sum(figure) FILTER (in_place), 0)::BIGINT AS total
  FROM checked WHERE {sql.IS_KNOWN_DATASET} GROUP BY ALL)"""

AUDITED_APPEND_SQL = f"""
WITH {sql.LINES_CTE}, checked AS (SELECT *, year_text = folder_year::VARCHAR AS in_place FROM lines)
{_AUDIT_OF_CHECKED_LINES}
"""


def audited_append_mended_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audited append after normalizing year values such as ``2022.0`` and ``FY22``.

    This avoids rejecting a folder only because a spreadsheet reformatted its years.
    """
    return _audit_into_new_lake(
        with_normalized_years(parse_lines(TableReader(spark, data_dir).lines()))
    )


AUDITED_APPEND_MENDED_YEARS_SQL = rf"""
WITH {sql.LINES_CTE}, checked AS (
  SELECT *, folder_year::VARCHAR AS folder,
    year_text = folder OR (length(folder) = 4 AND folder_year > 0 AND regexp_full_match(
      year_text, ' *(FY ?)?(' || folder || '|' || folder[3:] || ')(\.0*)? *')) AS in_place
  FROM lines)
{_AUDIT_OF_CHECKED_LINES}
"""


def cloud_warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    address: str | None = None,
    warehouse_format: str = "orc",
    options: Mapping[str, str] | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Publish the staged years through a warehouse connector and return per-year table totals.

    ``address`` is the lake's object store URI and defaults to a new folder on shared storage.
    ``options`` are passed to the connector, with ``{dataset}`` replaced by the dataset name.
    ``staging`` is the bucket used to stage parsed lines. The tables and the staging location
    default to folders in the lake.
    """
    lake = Lake(
        spark,
        address or storage.to_qualified_uri(spark, storage.new_folder_path(spark)),
    )
    options = options or {"path": lake.path("warehouse", "{dataset}")}
    resolved_options = [
        {key: dataset.filled_in(value) for key, value in options.items()}
        for dataset in DATASETS
    ]
    if resolved_options[0] == resolved_options[1]:
        raise ValueError(
            "each dataset needs its own table: put {dataset} into an option"
        )
    target_tables = {
        dataset: ConnectorTable(spark, dataset, warehouse_format, table_options)
        for dataset, table_options in zip(DATASETS, resolved_options)
    }
    parsed_df = parse_lines(TableReader(spark, data_dir).lines())
    staging = staging or lake.path("staging")
    publish_missing_years(
        parsed_df, lake, list(target_tables.values()), staging=staging
    )
    return run_per_dataset(
        spark, lambda dataset: compute_year_totals(target_tables[dataset].rows())
    )


CLOUD_WAREHOUSE_PUBLISH_SQL = f"""
WITH {sql.LINES_CTE}
SELECT dataset, year, count(*) AS row_count, sum(figure)::BIGINT AS total
FROM lines WHERE {sql.IS_KNOWN_DATASET} AND year IS NOT NULL GROUP BY ALL
"""


def _audit_into_new_lake(parsed_df: DataFrame) -> DataFrame:
    lake = create_lake(parsed_df.sparkSession)
    return audit_and_append(
        parsed_df, lake, list(map(lake.table, DATASETS)), lake.path("staging")
    )


def _create_lake_with_staged_year(
    tables: TableReader, dataset: Dataset, year: int
) -> Lake:
    """Create a lake with a copy of the dataset's table and one year's raw folder as CSV files."""
    lake = create_lake(tables.spark)
    folder_filter = (F.col("dataset") == dataset.name) & (F.col("folder_year") == year)
    run_in_parallel(
        tables.spark,
        lambda: tables.copy_stored(dataset, lake),
        lambda: lake.raw(dataset).add_lines(
            tables.lines().filter(folder_filter & is_data_line()), year
        ),
    )
    return lake
