"""Streaming jobs that process delivered files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearloom.datasets import Dataset, is_known_dataset
from yearloom.frames import create_small_df
from yearloom.functions.years import valid_year_or_null, years_by_dataset
from yearloom.operators import deliveries
from yearloom.plans.inbox import replace_superseded_years
from yearloom.session import parallel_map
from yearloom.sources import storage
from yearloom.sources.derived import BucketedSheetTable, VersionedTable
from yearloom.sources.warehouse import years_held
from yearloom.streaming.runner import (
    OutputSpec,
    StreamRunner,
    read_latest_totals,
    read_output,
)

_MONTH_KEY = ["dataset", "issue_month"]
_NEW_ROWS_SCHEMA = "file_id bigint, dataset string, year int, label string, figure int"
_ALERTS_SCHEMA = "dataset string, file_path string, year int"
_EDITIONS_SCHEMA = "file_path string, issued_at timestamp_ntz, content_sha256 string, content_bytes bigint"
_DELIVERIES_SCHEMA = (
    "dataset string, issue_month date, files bigint, late_files bigint, "
    "failed_files bigint, max_delay_seconds bigint"
)


def load_new_years(
    files: DataFrame,
    stored: Mapping[Dataset, DataFrame],
    target: str,
    runner: StreamRunner,
) -> list[StreamingQuery]:
    """Load the years that were missing from the ``stored`` tables when the job first started.

    Rows are written to ``<target>/rows``, partitioned by dataset and year. Invalid files are
    written to ``<target>/quarantine``.
    """
    new_years = _build_new_years_column(files.sparkSession, stored, runner)
    is_valid = F.col("verdict") == "ok"

    def extract_new_rows(validated_df: DataFrame) -> DataFrame:
        valid_df = deliveries.filter_year_columns(
            validated_df.filter(is_valid), new_years
        )
        return deliveries.explode_file_cells(valid_df, ["file_id", "dataset"])

    def get_invalid_files(validated_df: DataFrame) -> DataFrame:
        return validated_df.filter(~is_valid).drop("year_columns")

    outputs = [
        OutputSpec(storage.join(target, "rows"), extract_new_rows, ["dataset", "year"]),
        OutputSpec(storage.join(target, "quarantine"), get_invalid_files),
    ]
    validated_df = deliveries.with_validation_status(files, list(stored)).drop("header")
    return [runner.fan_out("rows", validated_df, outputs)]


def read_new_rows(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows loaded by :func:`load_new_years`."""
    return read_output(spark, storage.join(target, "rows"), _NEW_ROWS_SCHEMA)


def alert_new_years(
    files: DataFrame,
    stored: Mapping[Dataset, DataFrame],
    target: str,
    runner: StreamRunner,
) -> list[StreamingQuery]:
    """Emit one alert the first time a sheet's header contains a year missing from its table."""
    with_header_df = deliveries.with_header(files.filter(is_known_dataset(stored)))
    year = F.explode(_build_new_years_column(files.sparkSession, stored, runner)).alias(
        "year"
    )
    alerts_df = with_header_df.select("dataset", "file_path", year)
    return [runner.append_first_seen("alerts", alerts_df, target)]


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the alerts emitted by :func:`alert_new_years`."""
    return read_output(spark, target, _ALERTS_SCHEMA)


def keep_newest_years(
    files: DataFrame, table: BucketedSheetTable, runner: StreamRunner
) -> list[StreamingQuery]:
    """Upsert the latest edition of each sheet's years into ``table``."""
    return [
        runner.each_batch(
            "newest",
            files,
            lambda batch_df, _: replace_superseded_years(batch_df, table),
        )
    ]


def drop_resent(
    files: DataFrame, target: str, runner: StreamRunner
) -> list[StreamingQuery]:
    """Deduplicate resent editions. The state stores each file's hash rather than its content."""
    editions_df = files.filter(F.col("content") != "").select(
        "file_path",
        "issued_at",
        F.sha2("content", 256).alias("content_sha256"),
        F.octet_length("content").cast("bigint").alias("content_bytes"),
    )
    return [runner.append_first_seen("editions", editions_df, target)]


def read_editions(spark: SparkSession, target: str) -> DataFrame:
    """Read the deduplicated editions written by :func:`drop_resent`."""
    return read_output(spark, target, _EDITIONS_SCHEMA)


def monitor_deliveries(
    files: DataFrame,
    target: str,
    runner: StreamRunner,
    late_after: timedelta = timedelta(days=30),
) -> list[StreamingQuery]:
    """Count files, late files and failed downloads by dataset and issue month.

    No watermark is set because it would drop the late files this job needs to count. The state
    stays small regardless, at one row per dataset and month.
    """
    delay = F.col("received_at") - F.col("issued_at")
    with_month_df = files.withColumn(
        "issue_month", F.trunc(F.col("issued_at").cast("date"), "month")
    )
    totals_df = with_month_df.groupBy(_MONTH_KEY).agg(
        F.count("*").alias("files"),
        F.count_if(delay > F.lit(late_after)).alias("late_files"),
        F.count_if(F.coalesce("content", F.lit("")) == "").alias("failed_files"),
        F.max(delay.cast("bigint")).alias("max_delay_seconds"),
    )
    return [runner.publish_totals("deliveries", totals_df, target)]


def read_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest counts published by :func:`monitor_deliveries`."""
    return read_latest_totals(spark, target, _DELIVERIES_SCHEMA, _MONTH_KEY)


def _build_new_years_column(
    spark: SparkSession, stored: Mapping[Dataset, DataFrame], runner: StreamRunner
) -> Column:
    """Build an array column of the header years missing from the table at the job's first start.

    The years stored at that time are saved as a baseline alongside the checkpoint, so a restart
    evaluates files the same way as the first run, even if the tables have grown since.
    """
    baseline = VersionedTable(spark, storage.join(runner.checkpoint, "stored_years"))
    if baseline.versions():
        stored_years = dict(baseline.read().collect())
    else:
        year_dfs = [
            df.select(valid_year_or_null().alias("year")) for df in stored.values()
        ]
        years_per_table = parallel_map(spark, years_held, year_dfs)
        stored_years = {
            dataset.name: sorted(years)
            for dataset, years in zip(stored, years_per_table)
        }
        baseline.write(
            create_small_df(
                spark, stored_years.items(), "dataset string, years array<int>"
            )
        )
    return F.array_except("year_columns.year", years_by_dataset(stored_years))
