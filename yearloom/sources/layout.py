"""Control the number of output files per year partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.session import get_shuffle_partitions


def repartition_by_year(
    df: DataFrame, year_column: str, num_files: int | None
) -> DataFrame:
    """Repartition so a write partitioned by year yields ``num_files`` evenly sized files per year.

    With ``num_files=None`` there is no shuffle and the file count scales with the data size.
    Prefer this for large years, because a fixed file count also caps the number of tasks that a
    year can use.

    Rows are distributed round-robin, so a frequent label or a block of duplicate rows cannot skew
    file sizes. They are first sorted by a hash of their values, so a task retried after executor
    loss assigns the same rows to the same files.
    """
    if num_files is None:
        return df
    if num_files < 1:
        raise ValueError(f"a year needs at least one file, not {num_files}")
    num_year_buckets = max(get_shuffle_partitions(df.sparkSession) // num_files, 1)
    year_bucket = F.pmod(
        F.coalesce(F.col(year_column), F.lit(0)), F.lit(num_year_buckets)
    )
    file_index = F.pmod(
        F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(num_files)
    )
    return (
        df.sortWithinPartitions(F.xxhash64(*df.columns))
        .withColumn("_task", (year_bucket * num_files + file_index).cast("int"))
        .repartitionById(num_year_buckets * num_files, "_task")
        .drop("_task")
    )
