"""Skew-safe joins and row expansion for data with hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case when one side is an aggregate. These operators salt the key instead. Each key
gets only the salt values that occur in its rows, so the many infrequent keys are not replicated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearloom.session import get_shuffle_partitions

AggregateSpec = tuple[Callable[[Column], Column], Column]

_SALT_COLUMN = "_salt"
_SALTS_PER_TASK = 8


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, AggregateSpec],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a group to a single task.

    ``aggregates`` maps an output name to ``(agg_fn, value)``, where ``agg_fn`` can be reapplied to
    its own partial results: ``sum``, ``min`` or ``max``. ``salt_by`` names a column that varies
    within a group. Groups that fail ``having`` and rows with a null key are dropped.
    """
    salted_df = _with_salt(df, [salt_by])
    partial_agg_df = salted_df.groupBy(*keys, _SALT_COLUMN).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    final_agg_df = partial_agg_df.withColumns(
        {
            name: agg_fn(F.col(name)).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    if having is not None:
        final_agg_df = final_agg_df.filter(having)
    return salted_df.join(final_agg_df, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left-join ``df``, which may have hot keys, to a ``lookup_df`` of any size with unique keys."""
    salted_df = _with_salt(df, salt_by)
    salted_lookup_df = (
        salted_df.select(*keys, _SALT_COLUMN).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    broadcast_rows: int = 100_000,
) -> DataFrame:
    """Left-join a narrow lookup with unique keys: broadcast up to ``broadcast_rows``, else salt."""
    if lookup_df.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_left_join(df, lookup_df, keys, salt_by)


def repeat_rows(
    df: DataFrame, count_column: str, tasks: int, chunk: int = 100_000
) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    Large counts are split into chunks that are distributed across tasks before being exploded.
    Choose ``tasks`` based on the output size, which Spark cannot estimate from the input size.
    """
    repeat_count = F.col(count_column).cast("bigint")
    chunk_starts = F.sequence(F.lit(0).cast("bigint"), repeat_count - 1, F.lit(chunk))
    chunks_df = df.filter(repeat_count > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    partitioned_df = chunks_df.repartition(tasks, *chunks_df.columns)
    chunk_length = F.least(repeat_count - F.col("_start"), F.lit(chunk)).cast("int")
    repeated_df = partitioned_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), chunk_length))
    )
    return repeated_df.drop(count_column, "_start", "_copy")


def _with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    # Keep the salt non-nullable, or the join would push a null check, hash included, down to the scan.
    return df.withColumn(
        _SALT_COLUMN, F.coalesce(F.pmod(F.xxhash64(*salt_by), num_salts), F.lit(0))
    )
