"""Data quality audits and reconciliation of the sheets, the raw zone and the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearloom.datasets import ACCIDENTS, DATASETS, FATALITIES, Dataset
from yearloom.operators.staged import find_invalid_lines, parse_lines
from yearloom.quality import anomalies, cleaning, health, reconcile
from yearloom.queries import sql
from yearloom.queries.tables import TableReader, create_lake, run_per_dataset


def staged_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the raw lines that a permissive read would corrupt, zero or misroute.

    ``fault`` is the first match among ``unknown_dataset``, ``too_few_fields``,
    ``too_many_fields``, ``bad_year``, ``wrong_folder``, ``no_label`` and ``bad_number``.
    """
    invalid_df = find_invalid_lines(parse_lines(TableReader(spark, data_dir).lines()))
    quarantined_df = create_lake(spark).quarantine("lines", invalid_df)
    return quarantined_df.select("object_id", "line_no", "line", "fault")


STAGED_LINE_FAULTS_SQL = f"""
WITH {sql.LINES_CTE}
SELECT object_id, line_no, line,
  CASE WHEN NOT {sql.IS_KNOWN_DATASET} THEN 'unknown_dataset'
    WHEN width < 3 THEN 'too_few_fields'
    WHEN width > 3 THEN 'too_many_fields'
    WHEN year IS NULL THEN 'bad_year'
    WHEN year <> folder_year THEN 'wrong_folder'
    WHEN label IS NULL THEN 'no_label'
    WHEN trim(cell, ' ') <> '' AND n IS NULL THEN 'bad_number' END AS fault
FROM lines WHERE fault IS NOT NULL
"""


def reconcile_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every year was loaded by comparing sheet and table row counts and totals.

    ``status`` is ``match``, ``rows_differ``, ``total_differs``, ``missing`` (sheet only) or
    ``extra`` (table only). The columns of a side that lacks the year are null.
    """
    tables = TableReader(spark, data_dir)

    def reconcile_dataset(dataset: Dataset) -> DataFrame:
        return reconcile.compare_years(tables.sheet(dataset), tables.stored(dataset))

    return run_per_dataset(spark, reconcile_dataset)


RECONCILE_YEARS_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.AVAILABLE_YEARS_CTE}, {sql.STORED_CTE}, sheet_side AS (
  SELECT dataset, year, count(sl_no) AS source_rows,
    coalesce(sum(figure), 0)::BIGINT AS source_total
  FROM offered LEFT JOIN cells USING (dataset, year) GROUP BY ALL),
table_side AS (
  SELECT dataset, year, count(*) AS stored_rows, coalesce(sum(figure), 0)::BIGINT AS stored_total
  FROM held GROUP BY ALL)
SELECT *, CASE WHEN stored_rows IS NULL THEN 'missing'
    WHEN source_rows IS NULL THEN 'extra'
    WHEN source_rows <> stored_rows THEN 'rows_differ'
    WHEN source_total <> stored_total THEN 'total_differs'
    ELSE 'match' END AS status
FROM sheet_side FULL JOIN table_side USING (dataset, year)
"""


def stored_year_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated, partial, zeroed and overflowed years in both tables without their sheets.

    Offices drop old years from their sheets, leaving no source to reconcile against. Each year is
    therefore compared with the table's other years, with one flag per check. Rows without a
    four-digit year are grouped into one ``bad_year`` row, so the counts add up to the table's.
    """
    tables = TableReader(spark, data_dir)
    return run_per_dataset(
        spark, lambda dataset: health.check_year_health(tables.stored(dataset))
    )


STORED_YEAR_HEALTH_SQL = f"""
WITH {sql.STORED_CTE}, years AS (
  SELECT dataset, year, count(*) AS row_count, count(*) FILTER (figure = 0) AS zeros,
    count(*) - count(figure) AS nulls,
    count(*) FILTER (figure IN (-2147483648, 2147483647)) AS clamped
  FROM (SELECT dataset, if(year BETWEEN 0 AND 9999, year, NULL) AS year, figure FROM held)
  GROUP BY ALL),
usual AS (
  SELECT dataset, median(row_count::DOUBLE) FILTER (year IS NOT NULL) AS usual_rows
  FROM years GROUP BY dataset)
SELECT *, year IS NULL AS bad_year, zeros + nulls = row_count AS zeroed,
  NOT bad_year AND 4 * row_count > 5 * usual_rows AS repeated,
  NOT bad_year AND 4 * row_count < 3 * usual_rows AS partial, clamped > 0 AS overflowed
FROM years JOIN usual USING (dataset)
"""


def zone_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each year's load progress from sheet to raw zone to table.

    ``next_step`` is the action needed when restarting a load: ``stage``, ``publish``,
    ``replace``, none (``done``), or ``review`` if the sheet does not contain the year.
    """
    tables = TableReader(spark, data_dir)

    def compute_progress(dataset: Dataset) -> DataFrame:
        sheet = tables.sheet(dataset)
        return reconcile.compute_zone_progress(
            sheet, tables.lines(), tables.stored(dataset)
        )

    return run_per_dataset(spark, compute_progress)


ZONE_PROGRESS_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.AVAILABLE_YEARS_CTE}, {sql.STORED_CTE}, {sql.LINES_CTE}, zones AS (
  SELECT dataset, year, 'sheet' AS place FROM cells
  UNION ALL SELECT dataset, folder_year, 'raw' FROM lines
  UNION ALL SELECT dataset, year, 'table' FROM held
  UNION ALL SELECT dataset, year, 'header' FROM offered
  UNION ALL SELECT dataset, folder_year, 'folder' FROM staged_lines)
SELECT dataset, year, count(*) FILTER (place = 'sheet') AS sheet_rows,
  count(*) FILTER (place = 'raw') AS staged_rows, count(*) FILTER (place = 'table') AS stored_rows,
  CASE WHEN sheet_rows = 0 THEN 'review'
    WHEN stored_rows = sheet_rows THEN 'done'
    WHEN stored_rows > 0 THEN 'replace'
    WHEN staged_rows > 0 THEN 'publish'
    ELSE 'stage' END AS next_step
FROM zones WHERE {sql.IS_KNOWN_DATASET} AND year IS NOT NULL GROUP BY dataset, year
"""


def stale_raw_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw folder still matches its sheet before it is published.

    A folder is ``incomplete`` if it has fewer lines than the sheet has rows, and ``outdated`` if it
    contains a figure that is no longer in the sheet; both can apply. It is flagged ``no_source`` if
    its dataset is unknown or its year is not in the sheet.
    """
    tables = TableReader(spark, data_dir)
    return reconcile.compare_raw_folders(map(tables.sheet, DATASETS), tables.lines())


STALE_RAW_FOLDERS_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.LINES_CTE}, folders AS (
  SELECT DISTINCT dataset, folder_year AS year FROM staged_lines),
wanted AS (SELECT dataset, year, nullif(label, '') AS label, figure FROM cells),
staged AS (SELECT dataset, year, label, figure FROM lines WHERE year = folder_year),
places AS (
  SELECT dataset, year, 'sheet' AS place FROM wanted
  UNION ALL SELECT dataset, folder_year, if(year = folder_year, 'raw', 'rejected') FROM lines
  UNION ALL SELECT dataset, year, 'both' FROM (FROM wanted INTERSECT ALL FROM staged))
SELECT dataset, year, count(*) FILTER (place = 'sheet') AS sheet_rows,
  count(*) FILTER (place = 'raw') AS staged_rows,
  count(*) FILTER (place = 'rejected') AS rejected_lines,
  count(*) FILTER (place = 'both') AS matching_rows,
  sheet_rows = 0 AS no_source, staged_rows + rejected_lines < sheet_rows AS incomplete,
  NOT no_source AND matching_rows < staged_rows AS outdated
FROM folders LEFT JOIN places USING (dataset, year) GROUP BY dataset, year
"""


def figure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the states whose figures in a loaded year no longer match the sheet.

    The monthly load never reprocesses a loaded year. Each row gives the source and stored row
    counts and totals for one year and state; unlabelled rows are grouped under a null state.
    """
    tables = TableReader(spark, data_dir)
    drift_df = reconcile.find_drifted_labels(
        tables.sheet(ACCIDENTS), tables.stored(ACCIDENTS)
    )
    return ACCIDENTS.rename(drift_df)


FIGURE_DRIFT_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.AVAILABLE_YEARS_CTE}, {sql.STORED_CTE}, sides AS (
  SELECT dataset, year, label, figure, true AS in_sheet
  FROM cells SEMI JOIN held USING (dataset, year)
  UNION ALL SELECT *, false FROM held SEMI JOIN offered USING (dataset, year))
SELECT year, nullif(label, '') AS state_ut,
  count(*) FILTER (in_sheet) AS source_rows,
  coalesce(sum(figure) FILTER (in_sheet), 0)::BIGINT AS source_total,
  count(*) FILTER (NOT in_sheet) AS stored_rows,
  coalesce(sum(figure) FILTER (NOT in_sheet), 0)::BIGINT AS stored_total
FROM sides WHERE dataset = 'state' GROUP BY ALL
HAVING source_rows <> stored_rows OR source_total <> stored_total
"""


def cell_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outcomes of the integer cast and zero fill for each year of both sheets.

    A cell is ``kept``, ``truncated`` to an integer, ``clamped`` to the int range, or ``filled``
    with 0. Each outcome includes the total, minimum and maximum of the resulting figures.
    """
    tables = TableReader(spark, data_dir)
    return run_per_dataset(
        spark,
        lambda dataset: cleaning.summarize_cleaning_outcomes(tables.sheet(dataset)),
    )


CELL_CLEANING_AUDIT_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT dataset, year,
  CASE WHEN x IS NULL THEN 'filled'
    WHEN x NOT BETWEEN -2147483648 AND 2147483647 THEN 'clamped'
    WHEN x <> figure THEN 'truncated'
    ELSE 'kept' END AS outcome,
  count(*) AS cells, sum(figure)::BIGINT AS total, min(figure) AS lowest, max(figure) AS highest
FROM (SELECT *, {sql.number("cell")} AS x FROM cells) GROUP BY ALL
"""


def mistyped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-missing cells in both sheets that fail to parse and would be loaded as zero.

    ``meant`` is the count recovered from ``1,012``, ``12*``, full-width digits or ``nil``, which a
    load with ``--mend-cells`` stores. If it is null, only the reporting office can supply the value.
    """
    tables = TableReader(spark, data_dir)
    return run_per_dataset(
        spark, lambda dataset: cleaning.unreadable_cells(tables.sheet(dataset))
    )


MISTYPED_CELLS_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT dataset, sl_no, year, label, cell,
  CASE WHEN bare IN ('nil', 'Nil', 'NIL') THEN 0
    WHEN regexp_full_match(bare, '[0-9]{{1,9}}|[0-9]{{1,3}}(,[0-9]{{2,3}}){{0,8}},[0-9]{{3}}')
    THEN try_cast(replace(bare, ',', '') AS INTEGER) END AS meant
FROM (SELECT *, trim(translate(cell, '０１２３４５６７８９', '0123456789'), ' *') AS bare FROM cells)
WHERE n IS NULL AND cell NOT IN ({sql.NULL_MARKERS_SQL})
"""


def filled_zero_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish true zeros from zero-filled missing values in the accidents table.

    Each year and state with a stored 0 is checked against the sheet's cells and classified as
    ``true_zero``, ``filled``, ``mixed`` or ``unexplained``.
    """
    tables = TableReader(spark, data_dir)
    zeros_df = reconcile.explain_zeros(
        tables.sheet(ACCIDENTS), tables.stored(ACCIDENTS)
    )
    return ACCIDENTS.rename(zeros_df)


FILLED_ZERO_AUDIT_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.STORED_CTE}, zeros AS (
  SELECT dataset, year, label, count(*) AS stored_zeros FROM held
  WHERE dataset = 'state' AND figure = 0 AND year IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
SELECT year, label AS state_ut, stored_zeros,
  count(*) FILTER (n = 0) AS true_zeros, count(sl_no) - count(n) AS gaps,
  CASE WHEN true_zeros > 0 AND gaps > 0 THEN 'mixed'
    WHEN true_zeros > 0 THEN 'true_zero'
    WHEN gaps > 0 THEN 'filled'
    ELSE 'unexplained' END AS verdict
FROM zeros LEFT JOIN cells USING (dataset, year, label) GROUP BY year, label, stored_zeros
"""


def integer_schema_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fatalities lost per staged year if the CSV is read with an integer schema.

    An integer schema parses ``12.0`` as null, which the zero fill then masks. ``total`` is the sum
    that this library stores, and ``strict_total`` is the sum under the integer schema.
    """
    return cleaning.measure_integer_schema_loss(
        parse_lines(TableReader(spark, data_dir).lines()), FATALITIES
    )


INTEGER_SCHEMA_LOSS_SQL = f"""
WITH {sql.LINES_CTE}
SELECT folder_year, count(*) AS row_count, count(*) FILTER (figure <> exact) AS rows_zeroed,
  sum(figure)::BIGINT AS total, sum(exact)::BIGINT AS strict_total
FROM (SELECT *, coalesce({sql.strict("cell")}, 0) AS exact FROM lines)
WHERE dataset = 'people-killed' AND year IS NOT NULL GROUP BY folder_year
"""


def label_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year ranges in which a state reported no data; a 0 counts as reported.

    ``kind`` indicates the likely cause: ``before_first`` for a new state, ``after_last`` for a
    merged state, ``between`` for lost submissions, and ``never`` if it has no data at all.
    """
    return ACCIDENTS.rename(
        anomalies.find_reporting_gaps(TableReader(spark, data_dir).sheet(ACCIDENTS))
    )


LABEL_COVERAGE_GAPS_SQL = f"""
WITH {sql.CELLS_CTE}, years AS (
  SELECT label, year, count(n) > 0 AS reported FROM cells
  WHERE dataset = 'state' AND label <> '' GROUP BY ALL),
placed AS (
  SELECT *, sum(reported::INTEGER) OVER (PARTITION BY label ORDER BY year) AS reports_before,
    sum(reported::INTEGER) OVER (PARTITION BY label) AS reports
  FROM years)
SELECT label AS state_ut, min(year) AS first_year, max(year) AS last_year,
  CASE WHEN reports = 0 THEN 'never'
    WHEN reports_before = 0 THEN 'before_first'
    WHEN reports_before = reports THEN 'after_last'
    ELSE 'between' END AS kind
FROM placed WHERE NOT reported GROUP BY label, reports_before, reports
"""


def suspect_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors in the accident sheet.

    A count is flagged as ``negative``, or as a ``spike`` if it exceeds both 25 and five times its
    row's median. Spike detection requires at least three counts in the row.
    """
    return ACCIDENTS.rename(
        anomalies.find_outliers(TableReader(spark, data_dir).sheet(ACCIDENTS))
    )


SUSPECT_CELLS_SQL = f"""
WITH {sql.CELLS_CTE}, medians AS (
  SELECT dataset, sl_no, median(n::DOUBLE) AS row_median, count(n) AS counts
  FROM cells WHERE dataset = 'state' GROUP BY ALL)
SELECT sl_no, year, n AS accident, row_median, if(n < 0, 'negative', 'spike') AS reason
FROM cells JOIN medians USING (dataset, sl_no)
WHERE n < 0 OR (counts >= 3 AND n > 5 * greatest(row_median, 5))
"""


def repeated_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows in the accident sheet that would be double-counted.

    Rows are duplicates if their label and year cells have identical text. Every occurrence after
    the first is listed, with the serial number of the first and the size of the group.
    """
    return ACCIDENTS.rename(
        anomalies.find_duplicate_rows(TableReader(spark, data_dir).sheet(ACCIDENTS))
    )


REPEATED_SHEET_ROWS_SQL = f"""
SELECT sl_no, states_uts AS state_ut,
  min(sl_no) OVER alike AS first_sl_no, count(*) OVER alike AS copies
FROM (SELECT sl_no, states_uts, list_value(*{sql.YEAR_COLUMNS}) AS cells FROM accident_sheet)
WINDOW alike AS (PARTITION BY states_uts, cells)
QUALIFY sl_no > first_sl_no
"""


def audit_sample_per_year(
    spark: SparkSession, data_dir: str, per_year: int = 200
) -> DataFrame:
    """Draw a random sample of each year's cells to check against the original submissions.

    Years are sampled independently, and the sample is deterministic for a given sheet.
    """
    sheet = TableReader(spark, data_dir).sheet(ACCIDENTS)
    return anomalies.sample_cells(sheet, per_year).withColumnRenamed(
        "label", sheet.label_column
    )
