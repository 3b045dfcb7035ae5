"""Helpers for configuring Spark sessions, sizing parallelism and running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query gets its own session, which would otherwise recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_JOBS = 16
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set.

    The library works with any session. None of the defaults set here affect results.
    """
    config = dict(SETTINGS)
    if local_cores:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
    config.update(settings or {})
    return SparkSession.builder.appName("yearloom").config(map=config).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, leaving other jobs' settings unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can add static configs to a running session, and those cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session. File scans keep their original splits."""
    return (
        session.range(0).drop("id").limit(0).unionByName(df, allowMissingColumns=True)
    )


def with_concurrent_writers(
    df: DataFrame, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Enable concurrent output writers, so each task keeps one file open per output partition.

    By default, a task first sorts its rows by partition, which takes many times the memory of its
    input. Only observations added after this call receive metrics from the write. Any additional
    ``settings`` apply to that write only.
    """
    return bind_to_session(
        df,
        clone_session(
            df.sparkSession, {**_CONCURRENT_WRITER_SETTINGS, **(settings or {})}
        ),
    )


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply ``func`` concurrently to a small collection of items, such as the datasets."""
    return run_in_parallel(spark, *(partial(func, item) for item in items))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(scan_df: DataFrame) -> int:
    """Return a task count that uses every core, with at most one split of ``scan_df`` per task."""
    return max(
        scan_df.rdd.getNumPartitions(),
        scan_df.sparkSession.sparkContext.defaultParallelism,
    )
