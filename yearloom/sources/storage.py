"""Utilities for any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import re
import secrets
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SHARED_FOLDER_OVERRIDE: ContextVar[str | None] = ContextVar("diverted", default=None)


def join(root: str, *segments: str) -> str:
    """Join path segments onto ``root``, which may be a URI."""
    return "/".join((str(root).rstrip("/"), *segments))


def resolve_path(root: str, path: str) -> str:
    """Resolve a relative path against ``root``; return absolute paths and URIs unchanged."""
    return path if re.match(r"/|\w+:/", path) else join(root, path)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including the scheme."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, folder: str, filename: str, text: str) -> None:
    """Atomically create a small text file."""
    with scratch_folder(spark, folder) as scratch:
        fs, hadoop_path = _get_hadoop_fs_and_path(spark, join(scratch, filename))
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        commit_folder(spark, join(scratch, filename), join(folder, filename))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder exists and contains anything besides hidden and marker files."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    return len(fs.globStatus(hadoop_path.suffix("/[^_.]*")) or ()) > 0


def list_numbered_folders(
    spark: SparkSession, root: str, prefix: str
) -> dict[int, str]:
    """Return the folders in ``root`` named ``<prefix><integer>``, keyed and sorted by number."""
    pattern = re.compile(f"{re.escape(prefix)}(-?[0-9]+)")
    matches = filter(None, map(pattern.fullmatch, list_folder(spark, root)))
    return dict(sorted((int(match[1]), join(root, match[0])) for match in matches))


def commit_folder(spark: SparkSession, staging_path: str, target: str) -> None:
    """Move a staged folder to its final path with a single rename, without overwriting.

    The commit is atomic wherever a folder rename is: local disks, HDFS and object stores with a
    hierarchical namespace.
    """
    fs, destination = _get_hadoop_fs_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} exists already")
    fs.mkdirs(destination.getParent())
    if not fs.rename(_get_hadoop_fs_and_path(spark, staging_path)[1], destination):
        raise OSError(f"could not rename {staging_path} to {target}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster-wide folder for intermediate results, which survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return _local_temp_folder()


def new_folder_path(
    spark: SparkSession, parent: str | None = None, prefix: str = "yearloom"
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return join(
        parent or _SHARED_FOLDER_OVERRIDE.get() or get_shared_folder(spark),
        f"{prefix}-{uuid.uuid4().hex}",
    )


@contextmanager
def scratch_folder(
    spark: SparkSession, parent: str | None = None, keep_on_failure: bool = False
) -> Iterator[str]:
    """Create a temporary folder hidden from readers of ``parent``; delete only it on exit."""
    folder = new_folder_path(spark, parent, "_scratch")
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    keep_folder = keep_on_failure
    try:
        yield folder
        keep_folder = False
    finally:
        if not keep_folder:
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's shared-folder writes to one scratch folder within the context."""
    with scratch_folder(spark) as scratch:
        token = _SHARED_FOLDER_OVERRIDE.set(scratch)
        try:
            yield
        finally:
            _SHARED_FOLDER_OVERRIDE.reset(token)


def materialize(
    df: DataFrame, parent: str | None = None, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives Spark the actual
    size to check before broadcasting. Pass a scratch folder as ``parent`` to clean up the files.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, parent)
    df.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that appends files to a folder.

    Hadoop commits all completed tasks with the same attempt ID, which by default includes those
    left behind by a killed job. Each append therefore uses its own attempt ID.
    """
    attempt_id = secrets.randbits(31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def partition_overwrite_writer(
    df: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.partitionBy(*partition_columns)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that does not skip old files.

    By default, Spark skips files whose timestamp is a week older than the newest it has seen,
    which happens when a late-arriving file is copied in with its timestamp preserved.
    """
    return spark.readStream.option("maxFileAge", "36500d")


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="yearloom-")).as_uri()


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, using the session's Hadoop configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
