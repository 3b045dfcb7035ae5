"""Skew-safe window operations (lag, running sums, runs of equal values) for groups of any size.

A regular window sends an entire group to one task. Here each row has a *slice* number that is
non-decreasing in sort order. One window runs within each slice of a group, and a second window,
over one summary row per slice, propagates the result across slice boundaries. The output matches
that of a regular window wherever the boundaries fall. Keys must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearloom.frames import union_all, drop_null_rows
from yearloom.session import estimate_task_count
from yearloom.sources.storage import materialize

SLICE_COLUMN = "_slice"
SPLIT_FLAG_COLUMN = "_split"

_BUCKETS_PER_LOG_UNIT = 256
_RUNS_PER_TASK = 100_000


def range_partition(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[str],
    slices: int | None = None,
    scratch: str | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Range-partition rows by ``group_column`` and ``order_by`` into slices of about equal size.

    Adds the slice number and a flag for groups that span multiple slices. The boundaries are
    sampled, so the result is materialized to keep them stable for all downstream steps.
    If ``weight`` (a positive integer) is given, each row counts as that many rows.
    """
    weighted_df = df.withColumn("_is_row", F.lit(True))
    if weight is not None:
        # The sampler counts rows, so apply the weight by adding padding rows with the same sort key.
        padding = F.explode(F.array_repeat(F.lit(False), weight - 1)).alias("_is_row")
        weighted_df = union_all(
            [weighted_df, df.select(group_column, *order_by, padding)]
        )
    partitioned_df = weighted_df.repartitionByRange(
        slices or estimate_task_count(df), group_column, *order_by
    )
    numbered_df = partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    sliced_df = materialize(numbered_df.filter("_is_row").drop("_is_row"), scratch)
    split_flags_df = sliced_df.groupBy(group_column).agg(
        (F.min(SLICE_COLUMN) < F.max(SLICE_COLUMN)).alias(SPLIT_FLAG_COLUMN)
    )
    # Safe to broadcast: each boundary splits at most one group, so this has fewer rows than slices.
    split_groups_df = F.broadcast(split_flags_df.filter(SPLIT_FLAG_COLUMN))
    return sliced_df.join(split_groups_df, group_column, "left").fillna(
        {SPLIT_FLAG_COLUMN: False}
    )


def descending_log_bucket(value: Column) -> Column:
    """Return a log-scale slice number for distinct integers sorted in descending order.

    Each bucket spans 0.4 percent of its magnitude. It can hold ``n`` distinct values only if they
    sum to at least about ``256 * n * n``, so buckets stay small without sampling.
    """
    return F.floor(
        -F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the previous row's ``value``, which must be non-null, to :func:`range_partition` output."""
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carryover_df = (
        df.filter(SPLIT_FLAG_COLUMN)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.max_by(value, F.struct(*order_by)).alias("_last"))
        .select(
            *keys,
            SLICE_COLUMN,
            F.lag("_last").over(cross_slice_window).alias("_carried"),
        )
    )
    joined_df = df.join(carryover_df, [*keys, SLICE_COLUMN], "left")
    previous_value = F.coalesce(F.lag(value).over(slice_window), F.col("_carried"))
    return joined_df.withColumn(output_column, previous_value).drop("_carried")


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Column, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum of each entry in ``sums`` over the group's preceding rows (0 for the first)."""
    preceding_frame = Window.unboundedPreceding, -1
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(order_by)
        .rowsBetween(*preceding_frame)
    )
    cross_slice_window = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*preceding_frame)
    )
    slice_totals_df = df.groupBy(*keys, SLICE_COLUMN).agg(
        *(F.sum(sums[name]).alias(name) for name in sums)
    )
    carryover_df = slice_totals_df.withColumns(
        {name: F.sum(name).over(cross_slice_window) for name in sums}
    )
    return df.join(carryover_df, [*keys, SLICE_COLUMN]).withColumns(
        {
            name: F.zeroifnull(name)
            + F.zeroifnull(F.sum(sums[name]).over(slice_window))
            for name in sums
        }
    )


def compute_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    scratch: str | None = None,
) -> DataFrame:
    """Collapse :func:`range_partition` output to one row per run of equal, non-null values.

    Returns the keys, the value, ``run_no`` (1-based), ``run_from`` (the first ``order_by`` column
    at the start of the run) and ``run_to`` (the next run's ``run_from``; null for the last run).
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    is_changed = ~F.col(value_column).eqNullSafe(F.lag(value_column).over(slice_window))
    run_starts_df = df.withColumn("_changed", is_changed).filter("_changed")
    slice_runs_df = run_starts_df.select(
        *keys,
        SLICE_COLUMN,
        SPLIT_FLAG_COLUMN,
        value_column,
        F.row_number().over(slice_window).alias("run_no"),
        F.col(order_by[0]).alias("run_from"),
        F.lead(order_by[0]).over(slice_window).alias("run_to"),
    )
    slice_runs_df = materialize(slice_runs_df, scratch)
    output_columns = [*keys, value_column, "run_no", "run_from", "run_to"]
    merged_df = _merge_boundary_runs(
        slice_runs_df.filter(SPLIT_FLAG_COLUMN), keys, value_column
    )
    return (
        slice_runs_df.filter(~F.col(SPLIT_FLAG_COLUMN))
        .select(output_columns)
        .union(merged_df.select(output_columns))
    )


def _merge_boundary_runs(
    slice_runs_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Merge runs split by a slice boundary, then set ``run_no`` and ``run_to`` across slices.

    Partitions are sized by row count: runs compress so well that sizing by bytes would put
    millions in each task.
    """
    num_partitions = max(
        estimate_task_count(slice_runs_df),
        math.ceil(slice_runs_df.count() / _RUNS_PER_TASK),
    )
    # Apply the join's null filters up front so that the aggregation and the join share one shuffle.
    runs_df = drop_null_rows(slice_runs_df, *keys, SLICE_COLUMN).repartition(
        num_partitions, *keys, SLICE_COLUMN
    )
    summary_df = runs_df.groupBy(*keys, SLICE_COLUMN).agg(
        F.max("run_no").alias("_runs"),
        F.min_by(value_column, "run_no").alias("_first"),
        F.max_by(value_column, "run_no").alias("_last"),
        F.min("run_from").alias("_first_from"),
        F.min("run_to").alias("_second_from"),
    )
    asc_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    desc_window = Window.partitionBy(*keys).orderBy(F.desc(SLICE_COLUMN))
    summary_df = summary_df.repartition(num_partitions, *keys)
    summary_df = summary_df.withColumn(
        "_goes_on", F.col("_first").eqNullSafe(F.lag("_last").over(asc_window))
    )
    new_run_count = F.col("_runs") - F.col("_goes_on").cast("int")
    first_new_run_from = F.when(F.col("_goes_on"), F.col("_second_from")).otherwise(
        F.col("_first_from")
    )
    boundaries_df = summary_df.select(
        *keys,
        SLICE_COLUMN,
        "_goes_on",
        "_runs",
        F.sum(new_run_count).over(asc_window).alias("_opened"),
        F.min(first_new_run_from)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_next_from"),
    ).repartition(num_partitions, *keys, SLICE_COLUMN)
    # If both sides ended in a shuffle, the join would raise a low partition count to the session default.
    boundaries_df = boundaries_df.withColumn(
        "_offset", F.col("_opened") - F.col("_runs")
    )
    return (
        runs_df.join(boundaries_df.hint("merge"), [*keys, SLICE_COLUMN])
        .filter(~F.col("_goes_on") | (F.col("run_no") > 1))
        .withColumn("run_no", (F.col("run_no") + F.col("_offset")).cast("int"))
        .withColumn("run_to", F.coalesce("run_to", "_next_from"))
    )
