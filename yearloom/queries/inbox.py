"""Validation and ingestion of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.operators import deliveries, editions
from yearloom.plans import inbox
from yearloom.queries import sql
from yearloom.queries.tables import TableReader, create_lake
from yearloom.reports import revisions
from yearloom.sources.derived import VersionedTable
from yearloom.sources.storage import materialize, scratch_folder

_EDITION_FIGURES = f"""{sql.FILE_CELLS_CTE}, figures AS (
  SELECT dataset, file_path, year, label, issued_at, file_id, sum(figure)::BIGINT AS figure
  FROM file_cells WHERE label IS NOT NULL GROUP BY ALL)"""

_FIRST_LOADED = f"""{sql.FILE_CELLS_CTE}, seen AS (
  SELECT * FROM file_cells
  QUALIFY rank() OVER (PARTITION BY dataset, file_path, date_trunc('month', received_at)
    ORDER BY received_at DESC, file_id DESC) = 1),
first_loaded AS (
  SELECT * FROM seen
  QUALIFY rank() OVER (PARTITION BY dataset, file_path, year ORDER BY received_at) = 1)"""


def header_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year columns of every delivered file, using only its header.

    Returns one row per file and year, with the 1-based position of the year's first column and
    the number of times the year occurs in the header.
    """
    return deliveries.extract_header_years(TableReader(spark, data_dir).files())


HEADER_YEARS_SQL = f"WITH {sql.FILES_CTE} SELECT * FROM file_years"


def check_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file and report the reason if it cannot be loaded.

    ``verdict`` is the first match among ``unknown_dataset``, ``empty``, ``no_year_column``,
    ``wrong_label_column`` and ``no_rows``, or ``ok`` otherwise. Duplicate years and rows with the
    wrong field count do not block a load, but are counted so that the office can be notified.
    """
    return deliveries.validate_files(TableReader(spark, data_dir).files())


CHECK_DELIVERED_FILES_SQL = f"""
WITH {sql.FILES_CTE}, years AS (
  SELECT file_id, count(*) AS years, count(*) FILTER (occurrences > 1) AS repeats
  FROM file_years GROUP BY file_id),
data_rows AS (
  SELECT file_id, count(*) AS seen, count(*) FILTER (len({sql.split_fields_sql("record")}) <> width) AS ragged
  FROM (SELECT file_id, len(header) AS width, unnest(records[2:]) AS record FROM files)
  GROUP BY file_id)
SELECT file_id,
  CASE WHEN NOT {sql.IS_KNOWN_DATASET} THEN 'unknown_dataset'
    WHEN header IS NULL THEN 'empty'
    WHEN years IS NULL THEN 'no_year_column'
    WHEN header[2] IS DISTINCT FROM {sql.LABEL_HEADER} THEN 'wrong_label_column'
    WHEN seen IS NULL THEN 'no_rows'
    ELSE 'ok' END AS verdict,
  coalesce(years, 0)::INTEGER AS year_count, coalesce(repeats, 0)::INTEGER AS repeated_years,
  coalesce(seen, 0) AS data_rows, coalesce(ragged, 0) AS ragged_rows
FROM files LEFT JOIN years USING (file_id) LEFT JOIN data_rows USING (file_id)
"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year columns added or dropped between consecutive editions of each sheet.

    A dropped year can no longer be reloaded from the sheet. Files without years, first editions and
    editions with unchanged years are omitted.
    """
    return editions.header_changes(TableReader(spark, data_dir).files())


HEADER_DRIFT_SQL = f"""
WITH {sql.FILES_CTE}, editions AS (
  SELECT file_id, file_path, issued_at, list(year ORDER BY year) AS years
  FROM files JOIN file_years USING (file_id) GROUP BY ALL),
pairs AS (
  SELECT *, lag(file_id) OVER sheet AS previous_file_id, lag(years) OVER sheet AS earlier
  FROM editions WINDOW sheet AS (PARTITION BY file_path ORDER BY issued_at, file_id))
SELECT file_id, file_path, previous_file_id,
  list_filter(years, lambda y: NOT list_contains(earlier, y)) AS added_years,
  list_filter(earlier, lambda y: NOT list_contains(years, y)) AS dropped_years
FROM pairs WHERE years <> earlier
"""


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid files into one long-format dataset, parsing each with its own header.

    The output has one row per file, data row and year, including redelivered files, so it is a
    complete record of what was delivered. Invalid files are quarantined with the reason.
    """
    lake = create_lake(spark)
    return inbox.load_files(
        TableReader(spark, data_dir).files(), lake, lake.path("delivered")
    )


LOAD_DELIVERED_FILES_SQL = f"""
WITH {sql.FILE_CELLS_CTE} SELECT file_id, dataset, year, label, figure FROM file_cells
"""


def monthly_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly loads of each delivered sheet and return what they would have stored.

    Each run reads only the sheet's last valid download of that month, and loads the years that no
    earlier run loaded. Every row records its source file.
    """
    files_df = TableReader(spark, data_dir).files()
    return inbox.replay_monthly_loads(files_df, create_lake(spark).path("monthly"))


MONTHLY_LOAD_REPLAY_SQL = f"""
WITH {_FIRST_LOADED} SELECT dataset, file_path, file_id, year, label, figure FROM first_loaded
"""


def missed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years of each sheet whose total was revised after the monthly load ingested them.

    These years are candidates for a reload. The loaded file and total are null if no run ever
    loaded the year.
    """
    return revisions.find_missed_revisions(TableReader(spark, data_dir).files())


MISSED_REVISIONS_SQL = f"""
WITH {_FIRST_LOADED}, loaded AS (
  SELECT dataset, file_path, year, file_id AS loaded_file_id, sum(figure)::BIGINT AS loaded_total
  FROM first_loaded GROUP BY ALL),
newest AS (
  SELECT dataset, file_path, year, file_id AS newest_file_id, sum(figure)::BIGINT AS newest_total
  FROM file_cells GROUP BY dataset, file_path, year, issued_at, file_id
  QUALIFY rank() OVER (
    PARTITION BY dataset, file_path, year ORDER BY issued_at DESC, file_id DESC) = 1)
SELECT * FROM loaded RIGHT JOIN newest USING (dataset, file_path, year)
WHERE loaded_total IS DISTINCT FROM newest_total
"""


def overdue_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the overdue sheets, so that their reporting offices can be reminded.

    ``expected_year`` is the latest year that at least half of the dataset's sheets have reached. A
    sheet is overdue if none of its valid files contains that year or a later one.
    """
    return revisions.find_lagging_sheets(TableReader(spark, data_dir).files())


OVERDUE_SHEETS_SQL = f"""
WITH {sql.FILES_CTE}, reach AS (
  SELECT file_id, max(year) AS year FROM files JOIN file_years USING (file_id)
  WHERE header[2] = {sql.LABEL_HEADER} AND len(records) > 1 GROUP BY file_id),
sheets AS (
  SELECT dataset, file_path, max(year) AS newest_year, max(received_at) AS last_received_at,
    count(*) - count(year) AS unusable_files
  FROM files LEFT JOIN reach USING (file_id) WHERE {sql.IS_KNOWN_DATASET} GROUP BY ALL),
medians AS (
  SELECT dataset,
    list(newest_year ORDER BY newest_year DESC NULLS LAST)[(count(*) + 1) // 2] AS expected_year
  FROM sheets GROUP BY dataset)
SELECT * FROM sheets JOIN medians USING (dataset) WHERE coalesce(newest_year, -1) < expected_year
"""


def upsert_latest_editions(
    spark: SparkSession, data_dir: str, since: str = "2024"
) -> DataFrame:
    """Upsert the latest figure for each sheet, year and label into a table, and return it.

    The table is built from the files received before ``since``, and the rest are then merged in.
    Editions are ordered by issue time, so a late-arriving old edition never overwrites newer data.
    A label's rows within a file are summed, and a figure is retained if later editions omit it.
    """
    tables = TableReader(spark, data_dir)
    path = create_lake(spark).path("latest_figures")
    files_df = tables.files()
    target_table = tables.new_sheet_table(path, inbox.LATEST_FIGURES_SCHEMA)
    is_recent = F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    inbox.merge_latest_figures(files_df.filter(~is_recent), target_table)
    inbox.merge_latest_figures(files_df.filter(is_recent), target_table)
    return target_table.read().select(
        "dataset", "file_path", "year", "label", "figure", "file_id"
    )


UPSERT_LATEST_EDITIONS_SQL = f"""
WITH {_EDITION_FIGURES}
SELECT dataset, file_path, year, label, figure, file_id FROM figures
QUALIFY row_number() OVER (
  PARTITION BY dataset, file_path, year, label ORDER BY issued_at DESC, file_id DESC) = 1
"""


def figure_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each delivered figure with its validity period (SCD Type 2).

    This enables point-in-time reporting. A new version starts with the edition that changes the
    figure; ``valid_to`` is null for the current version.
    """
    history_table = VersionedTable(spark, create_lake(spark).path("figure_history"))
    return inbox.record_history(TableReader(spark, data_dir).files(), history_table)


FIGURE_REVISION_HISTORY_SQL = f"""
WITH {_EDITION_FIGURES}, changes AS (
  SELECT * FROM figures
  QUALIFY figure IS DISTINCT FROM lag(figure) OVER (
    PARTITION BY dataset, file_path, year, label ORDER BY issued_at, file_id))
SELECT dataset, file_path, year, label, (row_number() OVER versions)::INTEGER AS version_no,
  figure, issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY dataset, file_path, year, label ORDER BY issued_at, file_id)
"""


def restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each year's total month by month as figures are delivered and revised.

    This shows how long a total takes to stabilize. Returns one row per dataset, year and month in
    which a figure was added or revised, with the net change and the month-end total.
    """
    with scratch_folder(spark) as scratch_dir:
        history_df = editions.figure_history(
            TableReader(spark, data_dir).files(), scratch=scratch_dir
        )
        return materialize(revisions.compute_month_end_totals(history_df))


RESTATED_TOTALS_SQL = f"""
WITH history AS ({FIGURE_REVISION_HISTORY_SQL}), months AS (
  SELECT dataset, year, date_trunc('month', valid_from)::DATE AS month,
    count(*) FILTER (version_no = 1) AS new_figures,
    count(*) FILTER (version_no > 1) AS revised_figures
  FROM history GROUP BY ALL),
totals AS (
  SELECT months.*, sum(figure)::BIGINT AS total FROM months JOIN history USING (dataset, year)
  WHERE valid_from < month + INTERVAL 1 MONTH
    AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
  GROUP BY ALL)
SELECT * EXCLUDE (total),
  total - lag(total, 1, 0) OVER (PARTITION BY dataset, year ORDER BY month) AS change, total
FROM totals
"""
