"""Readers for the inbox, the landing folder for every downloaded edition of the offices' sheets.

::

    <root>/<dataset>/<sheet, any number of folders>/<time of issue>[anything].csv
    inbox/state/north/accidents/2024-03-01T093000.csv
    inbox/state/north/accidents/2024-03-01T093000 (resent).csv

The time of day is optional. ``received_at`` is the file's modification time, which is also used
for ``issued_at`` if the file name does not start with a date. Spark skips zero-byte files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from yearloom.sources import storage

FILES_SCHEMA = (
    "file_id bigint, dataset string, file_path string, "
    "issued_at timestamp_ntz, received_at timestamp_ntz, content string"
)

_BINARY_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ISSUED_AT_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?:T([0-9]{2})([0-9]{2})([0-9]{2}))?"
)


def read_inbox(
    spark: SparkSession, root: str, since: datetime | None = None
) -> DataFrame:
    """Read one :data:`FILES_SCHEMA` row per file, opening only files modified after ``since``."""
    options = {"modifiedAfter": f"{since:%Y-%m-%dT%H:%M:%S}"} if since else {}
    return _load_inbox_files(spark, spark.read.options(**options), root)


def stream_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Stream one :data:`FILES_SCHEMA` row per file as files arrive."""
    return _load_inbox_files(spark, storage.file_stream_reader(spark), root)


def _load_inbox_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    binary_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    relative_path = F.substring(
        "path", len(storage.to_qualified_uri(spark, root)) + 2, 2**31 - 1
    )
    files_df = binary_reader.load(root).withColumn("within", relative_path)
    file_name = F.substring_index("within", "/", -1)
    date_str, *time_parts = (
        F.regexp_extract(file_name, _ISSUED_AT_PATTERN, group) for group in (1, 2, 3, 4)
    )
    timestamp_str = F.concat_ws(
        " ", date_str, F.concat_ws(":", *(F.lpad(part, 2, "0") for part in time_parts))
    )
    received_at = F.col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        F.xxhash64("within").alias("file_id"),
        F.nullif(F.regexp_extract("within", r"\A([^/]+)/", 1), F.lit("")).alias(
            "dataset"
        ),
        F.regexp_extract("within", r"\A(.*)/", 1).alias("file_path"),
        F.coalesce(
            F.when(date_str != "", timestamp_str.try_cast("timestamp_ntz")), received_at
        ).alias("issued_at"),
        received_at.alias("received_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
