"""Repair and maintenance jobs for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.datasets import ACCIDENTS, FATALITIES, Dataset
from yearloom.frames import create_small_df
from yearloom.plans import repair
from yearloom.plans.publish import publish_year
from yearloom.plans.recovery import withdraw_load
from yearloom.quality.reconcile import compute_year_totals
from yearloom.queries import sql
from yearloom.queries.tables import TableReader, create_lake, run_per_dataset
from yearloom.session import run_in_parallel


def reload_drifted_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fatalities table with its sheet, rewriting only the years that differ.

    Returns one row per year in the final table. ``action`` is ``added``, ``replaced``, ``kept``
    (all rows match) or ``left`` (the year is not in the sheet).
    """
    tables = TableReader(spark, data_dir)
    table = tables.copy_stored(FATALITIES, create_lake(spark))
    actions_by_year = repair.reload_drifted(tables.sheet(FATALITIES), table)
    actions_df = create_small_df(
        spark, actions_by_year.items(), "year int, action string"
    )
    yearly_df = (
        compute_year_totals(table.rows())
        .join(actions_df, "year", "left")
        .fillna({"action": "left"})
    )
    return yearly_df.select("year", "action", "row_count", "total")


RELOAD_DRIFTED_YEARS_SQL = f"""
WITH {sql.CELLS_CTE}, expected AS (
  SELECT year, nullif(label, '') AS label, figure FROM cells WHERE dataset = 'people-killed'),
differing AS (
  (FROM expected EXCEPT ALL FROM stored_fatalities)
  UNION ALL (FROM stored_fatalities EXCEPT ALL FROM expected)),
years AS (
  SELECT year, count(*) AS row_count, coalesce(sum(figure), 0)::BIGINT AS total
  FROM (FROM expected UNION ALL FROM stored_fatalities ANTI JOIN expected USING (year))
  GROUP BY year)
SELECT year,
  CASE WHEN NOT EXISTS (FROM expected e WHERE e.year = years.year) THEN 'left'
    WHEN NOT EXISTS (FROM stored_fatalities s WHERE s.year = years.year) THEN 'added'
    WHEN EXISTS (FROM differing d WHERE d.year = years.year) THEN 'replaced'
    ELSE 'kept' END AS action,
  row_count, total
FROM years
"""


def append_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete partially loaded years in the accidents table, and return the appended rows.

    Intended for append-only warehouses. For each (year, state) pair missing from the table, all
    matching sheet rows are appended. Rows without a label cannot be matched and are skipped.
    """
    tables = TableReader(spark, data_dir)
    table = tables.copy_stored(ACCIDENTS, create_lake(spark))
    return ACCIDENTS.to_table(
        repair.append_missing_pairs(tables.sheet(ACCIDENTS), table)
    )


APPEND_MISSING_LABELS_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.STORED_CTE}
SELECT year, label AS state_ut, figure AS accident
FROM cells ANTI JOIN held USING (dataset, year, label)
WHERE dataset = 'state' AND label <> ''
"""


def undo_repeated_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate years that were appended more than once, and return both tables.

    The repaired years are logged and written to ``<dataset>/repaired_years`` in the lake.
    """
    tables = TableReader(spark, data_dir)
    lake = create_lake(spark)

    def deduplicate_dataset(dataset: Dataset) -> DataFrame:
        table = tables.copy_stored(dataset, lake)
        report_df = create_small_df(
            spark, repair.undo_repeats(table).items(), "year int, appends bigint"
        )
        report_df.write.json(lake.path_of(dataset, "repaired_years"))
        return table.rows()

    return run_per_dataset(spark, deduplicate_dataset)


UNDO_REPEATED_APPENDS_SQL = f"""
WITH {sql.STORED_CTE}, counted AS (SELECT *, count(*) AS copies FROM held GROUP BY ALL),
divisors AS (
  SELECT dataset, year, list_reduce(list(DISTINCT copies), lambda a, b: gcd(a, b)) AS times
  FROM counted GROUP BY ALL)
SELECT dataset, year, label, figure
FROM (SELECT *, unnest(range(copies // coalesce(times, 1)))
  FROM counted LEFT JOIN divisors USING (dataset, year))
"""


def withdraw_published_load(
    spark: SparkSession, data_dir: str, folder: int = 2021
) -> DataFrame:
    """Publish each raw accidents folder as a load, roll one back, and return the full table.

    Only rows appended by the load of ``folder`` are deleted, regardless of their year. Later loads
    and identical rows from other sources are preserved.
    """
    tables = TableReader(spark, data_dir)
    lake = create_lake(spark)
    raw_zone = lake.raw(ACCIDENTS)
    ledger = lake.ledger(ACCIDENTS)
    table, _ = run_in_parallel(
        spark,
        lambda: tables.copy_stored(ACCIDENTS, lake),
        lambda: raw_zone.add_objects(
            tables.lines().filter(F.col("dataset") == ACCIDENTS.name)
        ),
    )
    for year in raw_zone.folders():
        publish_year(lake, ACCIDENTS, year, record=True)
    for load in ledger.loads():
        if load.folder == folder:
            withdraw_load(ledger, load.number, table)
    return table.read()


WITHDRAW_PUBLISHED_LOAD_SQL = f"""
WITH {sql.LINES_CTE}
SELECT * FROM stored_accidents
UNION ALL SELECT year, label, figure FROM lines
WHERE dataset = 'state' AND folder_year <> 2021 AND year IS NOT NULL
"""


def compact_year_folders(
    spark: SparkSession, data_dir: str, files_per_year: int = 4
) -> DataFrame:
    """Compact the accidents table into a fixed number of evenly sized files per year.

    Repeated appends leave many small files. Returns statistics read from the written files for each
    partition, including the null year: row count, total, file count and maximum rows per file.
    """
    accidents_df = TableReader(spark, data_dir).stored(ACCIDENTS)
    return repair.compact(
        accidents_df, create_lake(spark).table(ACCIDENTS), files_per_year
    )
