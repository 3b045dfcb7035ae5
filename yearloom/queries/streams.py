"""Streaming jobs, run by replaying historical data.

The input table is replayed in several batches, and each job is stopped and restarted between them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yearloom.datasets import DATASETS
from yearloom.plans.inbox import LATEST_YEARS_SCHEMA
from yearloom.queries import sql
from yearloom.queries.tables import TableReader, create_lake, run_per_dataset
from yearloom.streaming import inbox, lines
from yearloom.streaming.replay import replay_files, replay_lines


def stream_publish_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and publish raw-zone lines as they arrive, and return both tables.

    Each line with a year and a known dataset is published exactly once; the others are quarantined.
    """
    target_path = create_lake(spark).path("published")
    replay_lines(
        TableReader(spark, data_dir).lines(),
        partial(lines.publish_lines, target=target_path),
    )
    return run_per_dataset(spark, partial(lines.read_published, spark, target_path))


STREAM_PUBLISH_STAGED_LINES_SQL = f"""
WITH {sql.LINES_CTE}
SELECT dataset, year, label, figure FROM lines WHERE {sql.IS_KNOWN_DATASET} AND year IS NOT NULL
"""


def stream_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running metrics for each raw folder as its lines arrive.

    Tracks accepted and rejected lines, missing values in accepted lines, and the running total, so
    a bad folder can be detected before it is complete.
    """
    target_path = create_lake(spark).path("progress")
    replay_lines(
        TableReader(spark, data_dir).lines(),
        partial(lines.track_progress, target=target_path),
    )
    return lines.read_progress(spark, target_path)


STREAM_LOAD_PROGRESS_SQL = f"""
WITH {sql.LINES_CTE}
SELECT dataset, folder_year, count(year) AS accepted, count(*) - count(year) AS rejected,
  count(year) FILTER (n IS NULL) AS gaps,
  coalesce(sum(n) FILTER (year IS NOT NULL), 0)::BIGINT AS total
FROM lines GROUP BY dataset, folder_year
"""


def stream_load_new_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from the inbox, loading only the years missing from the warehouse.

    The set of missing years is fixed when the stream first starts. All file versions are retained,
    and each row records its source file.
    """
    tables = TableReader(spark, data_dir)
    target_path = create_lake(spark).path("new_years")
    stored_dfs = {dataset: tables.stored(dataset) for dataset in DATASETS}
    replay_files(
        tables.files(),
        partial(inbox.load_new_years, stored=stored_dfs, target=target_path),
    )
    return inbox.read_new_rows(spark, target_path)


STREAM_LOAD_NEW_YEARS_SQL = f"""
WITH {sql.FILE_CELLS_CTE}, {sql.STORED_CTE}
SELECT file_id, dataset, year, label, figure FROM file_cells ANTI JOIN held USING (dataset, year)
"""


def stream_new_year_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a sheet contains a year missing from the warehouse.

    This avoids waiting for the monthly check. Later versions of the sheet do not repeat the alert.
    """
    tables = TableReader(spark, data_dir)
    target_path = create_lake(spark).path("alerts")
    stored_dfs = {dataset: tables.stored(dataset) for dataset in DATASETS}
    replay_files(
        tables.files(),
        partial(inbox.alert_new_years, stored=stored_dfs, target=target_path),
    )
    return inbox.read_alerts(spark, target_path)


STREAM_NEW_YEAR_ALERTS_SQL = f"""
WITH {sql.FILES_CTE}, {sql.STORED_CTE}
SELECT DISTINCT dataset, file_path, year
FROM files JOIN file_years USING (file_id) ANTI JOIN held USING (dataset, year)
WHERE {sql.IS_KNOWN_DATASET}
"""


def stream_replace_year_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table with the latest version of each sheet and year as files arrive.

    Each year is fully overwritten, so rows absent from the newer version are deleted. A
    late-arriving older version contributes only years that no newer version contains.
    """
    tables = TableReader(spark, data_dir)
    table_path = create_lake(spark).path("latest_years")
    table = tables.new_sheet_table(table_path, LATEST_YEARS_SCHEMA)
    replay_files(tables.files(), partial(inbox.keep_newest_years, table=table))
    return table.read().select(
        "dataset", "file_path", "year", "file_id", "label", "figure"
    )


STREAM_REPLACE_YEAR_EDITIONS_SQL = f"""
WITH {sql.FILE_CELLS_CTE}
SELECT dataset, file_path, year, file_id, label, figure FROM file_cells
QUALIFY rank() OVER (
  PARTITION BY dataset, file_path, year ORDER BY issued_at DESC, file_id DESC) = 1
"""


def stream_drop_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate file versions, regardless of how often or how late they are redelivered.

    The deduplication key is the file path, issue timestamp and content hash. Failed downloads are
    dropped.
    """
    target_path = create_lake(spark).path("editions")
    replay_files(
        TableReader(spark, data_dir).files(),
        partial(inbox.drop_resent, target=target_path),
    )
    return inbox.read_editions(spark, target_path)


STREAM_DROP_RESENT_FILES_SQL = """
SELECT DISTINCT file_path, issued_at, sha256(content) AS content_sha256,
  strlen(content) AS content_bytes
FROM sheet_files WHERE content <> ''
"""


def stream_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered files, late files and failed downloads by issue month.

    A file is late if received more than 30 days after issue. Late files always update their issue
    month, regardless of the delay.
    """
    target_path = create_lake(spark).path("deliveries")
    replay_files(
        TableReader(spark, data_dir).files(),
        partial(inbox.monitor_deliveries, target=target_path),
    )
    return inbox.read_deliveries(spark, target_path)


STREAM_MONTHLY_DELIVERIES_SQL = """
SELECT dataset, date_trunc('month', issued_at)::DATE AS issue_month, count(*) AS files,
  count(*) FILTER (received_at > issued_at + INTERVAL 720 HOURS) AS late_files,
  count(*) FILTER (coalesce(content, '') = '') AS failed_files,
  max((epoch_us(received_at) - epoch_us(issued_at)) // 1000000) AS max_delay_seconds
FROM sheet_files GROUP BY ALL
"""
