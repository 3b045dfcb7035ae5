"""Streaming jobs that process parsed raw-zone lines from ``RawZone.stream`` or ``parse_lines``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearloom.datasets import DATASETS, Dataset
from yearloom.functions.cells import count_of
from yearloom.operators.staged import get_accepted_rows, validate_lines, rejected_lines
from yearloom.sources import storage
from yearloom.streaming.runner import (
    OutputSpec,
    StreamRunner,
    read_latest_totals,
    read_output,
)

_FOLDER_KEY_COLUMNS = ["dataset", "folder_year"]
_PROGRESS_SCHEMA = "dataset string, folder_year int, accepted bigint, rejected bigint, gaps bigint, total bigint"


def publish_lines(
    parsed: DataFrame, target: str, runner: StreamRunner
) -> list[StreamingQuery]:
    """Write cleaned rows to ``<target>/<dataset>/year=...``, rejects to ``<target>/quarantine``."""

    def build_table_rows(dataset: Dataset, validated_df: DataFrame) -> DataFrame:
        return dataset.to_table(get_accepted_rows(validated_df, dataset))

    table_outputs = [
        OutputSpec(
            storage.join(target, dataset.name),
            partial(build_table_rows, dataset),
            ["year"],
        )
        for dataset in DATASETS
    ]
    quarantine_output = OutputSpec(storage.join(target, "quarantine"), rejected_lines)
    return [
        runner.fan_out(
            "published", validate_lines(parsed), [*table_outputs, quarantine_output]
        )
    ]


def read_published(spark: SparkSession, target: str, dataset: Dataset) -> DataFrame:
    """The ``year, label, figure`` rows that :func:`publish_lines` has published of a dataset."""
    table_df = read_output(spark, storage.join(target, dataset.name), dataset.schema)
    return dataset.from_table(table_df)


def track_progress(
    parsed: DataFrame, target: str, runner: StreamRunner
) -> list[StreamingQuery]:
    """Track accepted and rejected lines, missing values and the sum of values per raw folder."""
    is_accepted = F.col("year").isNotNull()
    with_count_df = parsed.withColumn(
        "count", F.when(is_accepted, count_of(F.col("cell")))
    )
    totals_df = with_count_df.groupBy(_FOLDER_KEY_COLUMNS).agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("rejected"),
        (F.count_if(is_accepted) - F.count("count")).alias("gaps"),
        F.zeroifnull(F.sum("count")).alias("total"),
    )
    return [runner.publish_totals("progress", totals_df, target)]


def read_progress(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest counts published by :func:`track_progress`."""
    return read_latest_totals(spark, target, _PROGRESS_SCHEMA, _FOLDER_KEY_COLUMNS)
