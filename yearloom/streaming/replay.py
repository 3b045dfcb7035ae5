"""Replay existing rows through a streaming job, for example to backfill historical data.

All rows reach the job unchanged, in batches that land as files in a watched directory. The job
starts, processes one batch and stops, so each later batch restarts it from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearloom.operators.staged import parse_lines
from yearloom.session import get_shuffle_partitions, estimate_task_count
from yearloom.sources import storage
from yearloom.streaming.runner import StreamRunner, await_all


class StreamJob(Protocol):
    """A streaming job with its output targets already bound."""

    def __call__(
        self, stream_df: DataFrame, /, runner: StreamRunner
    ) -> Iterable[StreamingQuery]:
        """Start the job's queries."""


def replay_files(files_df: DataFrame, job: StreamJob, num_batches: int = 3) -> None:
    """Replay delivered files in roughly equal batches, ordered by the date they were received."""
    received_day = F.unix_date(F.col("received_at").cast("date"))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    cutoffs = files_df.select(received_day.alias("day")).approxQuantile(
        "day", probabilities, 0.01
    )
    _replay_in_waves(
        files_df,
        sum(((received_day > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)),
        job,
    )


def replay_lines(lines_df: DataFrame, job: StreamJob, num_batches: int = 3) -> None:
    """Replay raw-zone lines in roughly equal batches, parsing them before they reach the job.

    Lines have no arrival time, so batches are assigned by hashing the object ID and line number.
    """
    batch_column = F.pmod(F.xxhash64("object_id", "line_no"), F.lit(num_batches))
    _replay_in_waves(
        lines_df,
        batch_column,
        lambda stream_df, runner: job(parse_lines(stream_df), runner=runner),
    )


def _replay_in_waves(df: DataFrame, batch_column: Column, job: StreamJob) -> None:
    spark = df.sparkSession
    with storage.scratch_folder(spark) as temp_dir:
        staging_dir = storage.join(temp_dir, "waiting")
        inbox_dir = storage.join(temp_dir, "inbox")
        num_partitions = min(estimate_task_count(df), get_shuffle_partitions(spark))
        runner = StreamRunner(
            storage.join(temp_dir, "checkpoint"), state_partitions=num_partitions
        )
        df.withColumn("wave", batch_column).write.partitionBy("wave").parquet(
            staging_dir
        )
        for batch_index, folder in storage.list_numbered_folders(
            spark, staging_dir, "wave="
        ).items():
            storage.commit_folder(
                spark, folder, storage.join(inbox_dir, f"wave-{batch_index}")
            )
            reader = storage.file_stream_reader(spark).schema(df.schema)
            await_all(
                job(reader.parquet(inbox_dir, recursiveFileLookup=True), runner=runner)
            )
