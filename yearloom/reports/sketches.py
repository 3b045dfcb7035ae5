"""Approximate aggregations using bounded-size sketches, without shuffling raw rows or labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearloom.frames import drop_null_rows
from yearloom.sources import storage

# 2**14 registers take 16 kB and give a standard error of 0.8 percent.
_HLL_PRECISION = 14

# The rank error of a percentile is at most 1 / accuracy of the year's row count.
_PERCENTILE_ACCURACY = 2_000

# The error of a frequent-items sketch is at most 3.5 / counters of the total row count.
_HEAVY_HITTER_COUNTERS = 4_096
_SKETCHES_PER_MERGE = 256


def store_label_sketches(df: DataFrame, path: str) -> DataFrame:
    """Write one HyperLogLog sketch of the labels per year and return all stored sketches.

    Only the year partitions in ``df`` are overwritten, so after a load just pass the new years.
    """
    sketches_df = (
        drop_null_rows(df, "year", "label")
        .groupBy("year")
        .agg(
            F.count("*").alias("row_count"),
            # Hash first because the sketch ignores empty strings, which are valid labels here.
            F.hll_sketch_agg(F.xxhash64("label"), _HLL_PRECISION).alias("sketch"),
        )
    )
    storage.partition_overwrite_writer(sketches_df, "year").parquet(path)
    return df.sparkSession.read.schema(sketches_df.schema).parquet(path)


def estimate_distinct_labels(sketches_df: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct label counts from one sketch per year."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("year"))
    return sketches_df.select(
        "year",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("labels"),
        F.hll_sketch_estimate(cumulative_sketch).alias("labels_to_date"),
    )


def estimate_percentiles(df: DataFrame, fractions: Mapping[str, float]) -> DataFrame:
    """Return each year's count of figures and an approximate percentile per named fraction."""
    percentiles = F.percentile_approx(
        "figure", list(fractions.values()), _PERCENTILE_ACCURACY
    )
    yearly_df = (
        drop_null_rows(df, "year", "figure")
        .groupBy("year")
        .agg(F.count("*").alias("row_count"), percentiles.alias("found"))
    )
    percentile_cols = [
        F.get("found", index).alias(name) for index, name in enumerate(fractions)
    ]
    return yearly_df.select("year", "row_count", *percentile_cols)


def find_heavy_hitters(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Return ``label, estimated_rows`` for every label with at least ``share`` of the rows.

    Labels below half that share are never returned. The per-task sketches are merged in two
    levels, so no single task reads all of them.
    """
    num_counters = max(_HEAVY_HITTER_COUNTERS, int(32 / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("label"), F.lit(num_counters)
    )
    partial_sketches_df = (
        df.filter(F.col("label").isNotNull())
        .withColumn("part", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("part")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
    )
    # Group by a constant: in a global aggregate, a task with no input emits a sketch and Spark fails.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        ).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / share))
    )
    candidates_df = merged_df.select("rows", F.inline(top_k))
    heavy_hitters_df = candidates_df.filter(
        F.col("count") >= 0.75 * share * F.col("rows")
    )
    return heavy_hitters_df.select(
        F.col("item").alias("label"), F.col("count").alias("estimated_rows")
    )
