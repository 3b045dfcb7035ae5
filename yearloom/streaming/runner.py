"""Helpers for running streaming queries with exactly-once sinks."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yearloom.frames import create_small_df
from yearloom.operators.chunks import deduplicate_within_chunks
from yearloom.session import parallel_map
from yearloom.sources import storage

# Use RocksDB to keep unbounded state on executor disks rather than on the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Without this lock, queries starting concurrently would mistake each other's config overrides
# for the session's original values.
_QUERY_START_LOCK = threading.RLock()

BatchJob = Callable[[DataFrame, int], None]


class OutputSpec(NamedTuple):
    """An output dataset and the function that selects its rows from a micro-batch."""

    path: str
    select: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class StreamRunner:
    """Starts a job's streaming queries with common checkpoint, trigger and state settings.

    ``checkpoint`` is a directory on shared storage dedicated to the job. Without a trigger
    ``interval`` such as ``"1 minute"``, the queries stop after processing all available data.
    ``state_partitions`` is fixed on the first start and defaults to the session's number of
    shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def append_first_seen(self, name: str, df: DataFrame, path: str) -> StreamingQuery:
        """Append deduplicated rows. With no watermark, duplicates are dropped however late.

        The Parquet sink records each batch's files in its metadata log, and Spark reads only those.
        """
        deduplicated_df = deduplicate_within_chunks(df).dropDuplicates()
        with _override_session_conf(df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            return self._start(
                name,
                df,
                deduplicated_df.writeStream.format("parquet").option("path", path),
            )

    def each_batch(
        self, name: str, df: DataFrame, batch_fn: BatchJob, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``batch_fn`` on every micro-batch. A failed batch is replayed on restart."""
        return self._start(
            name, df, df.writeStream.outputMode(mode).foreachBatch(batch_fn)
        )

    def fan_out(
        self, name: str, df: DataFrame, outputs: Sequence[OutputSpec]
    ) -> StreamingQuery:
        """Compute each micro-batch once and append the selected rows to each Parquet output.

        Writes are idempotent: a retried batch overwrites only its own ``batch=N`` partitions.
        """

        def write_output(
            batch_df: DataFrame, batch_id: int, output: OutputSpec
        ) -> None:
            output_df = output.select(batch_df).withColumn("batch", F.lit(batch_id))
            storage.partition_overwrite_writer(
                output_df, *output.partition_by, "batch"
            ).parquet(output.path)

        def write_all_outputs(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                write_output(batch_df, batch_id, outputs[0])
                parallel_map(
                    batch_df.sparkSession,
                    partial(write_output, batch_df, batch_id),
                    outputs[1:],
                )
            finally:
                batch_df.unpersist()

        return self.each_batch(name, df, write_all_outputs)

    def publish_totals(
        self, name: str, totals_df: DataFrame, path: str
    ) -> StreamingQuery:
        """Write a full snapshot of a small aggregate per batch; see :func:`read_latest_totals`.

        Writes alternate between two folders, so one is always complete and old snapshots do not
        accumulate.
        """

        def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            snapshot_df = batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
            snapshot_df.write.parquet(
                storage.join(path, f"turn={batch_id % 2}"), "overwrite"
            )

        return self.each_batch(name, totals_df, write_snapshot, "complete")

    def _start(
        self, name: str, df: DataFrame, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        num_partitions = self.state_partitions
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        )
        with _override_session_conf(df.sparkSession, shuffle_conf):
            checkpoint = storage.join(self.checkpoint, name)
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stream's output from ``path``, or return an empty DataFrame if there is none yet."""
    empty_df = create_small_df(spark, [], schema)
    if not storage.has_data(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(empty_df.columns)


def read_latest_totals(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read the latest row for each key of a published aggregate."""
    snapshots_df = read_output(spark, path, f"{schema}, batch bigint")
    value_columns = [
        name for name in snapshots_df.columns if name not in (*keys, "batch")
    ]
    latest_df = snapshots_df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), "batch").alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config while a query starts. The query keeps its own copy."""
    with _QUERY_START_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
