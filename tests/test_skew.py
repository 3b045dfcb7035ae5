"""Tests that skew-aware operators match the built-ins while spreading hot keys across tasks."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import to_multiset, get_executed_plan, get_max_partition_share
from yearloom.frames import create_small_df
from yearloom.operators import ordered, skew
from yearloom.operators.chunks import deduplicate_within_chunks


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which half of the rows share one key.

    Auto-broadcast and AQE partition coalescing are disabled because the small input
    would otherwise trigger them.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    rng = random.Random(3)
    keys = [0] * 1000 + [rng.randrange(1, 200) for _ in range(1000)]
    records = [(key, i, rng.choice([1, 1, 1, 1, 2])) for i, key in enumerate(keys)]
    return create_small_df(session, records, "key int, no int, value int")


def test_group_aggregates_match_window_aggregates(rows):
    aggregates = {"sum": (F.sum, F.col("value")), "first": (F.min, F.col("no"))}
    actual_df = skew.with_group_aggregates(
        rows, ["key"], "no", aggregates, having=F.col("sum") > 4
    )
    window = Window.partitionBy("key")
    baseline_df = rows.withColumns(
        {"sum": F.sum("value").over(window), "first": F.min("no").over(window)}
    )
    assert to_multiset(actual_df) == to_multiset(baseline_df.filter("sum > 4"))
    assert (
        get_max_partition_share(actual_df) < 0.25 < get_max_partition_share(baseline_df)
    )


@pytest.mark.parametrize(("limit", "broadcasts"), [(100, True), (99, False)])
def test_lookup_is_broadcast_only_within_row_limit(rows, limit, broadcasts):
    lookup_df = rows.sparkSession.range(100).selectExpr(
        "int(id) AS key", "id * 2 AS answer"
    )
    actual_df = skew.broadcast_or_salted_join(
        rows, lookup_df, ["key"], ["no"], broadcast_rows=limit
    )
    assert to_multiset(actual_df) == to_multiset(rows.join(lookup_df, "key", "left"))
    assert ("Broadcast" in get_executed_plan(actual_df)) == broadcasts
    assert get_max_partition_share(actual_df) <= 0.25


def test_repeat_rows_spreads_large_counts_across_tasks(rows):
    counts_df = create_small_df(
        rows.sparkSession, [("a", 5003), ("b", 1), ("c", 0)], "a string, n int"
    )
    repeated_df = skew.repeat_rows(counts_df, "n", tasks=8, chunk=50)
    assert to_multiset(repeated_df) == {("a",): 5003, ("b",): 1}
    assert get_max_partition_share(repeated_df) < 0.25


def test_chunk_deduplication_reduces_duplicates_before_shuffle(rows):
    keys_df = rows.select(F.nullif("key", F.lit(0)).alias("key"))
    deduplicated = to_multiset(deduplicate_within_chunks(keys_df, size=100))
    assert deduplicated.keys() == to_multiset(keys_df).keys()
    assert deduplicated[(None,)] <= 12


def test_lag_matches_window_lag_across_slices(rows):
    sliced_df = ordered.range_partition(rows, "key", ["no"], slices=40)
    actual_df = ordered.with_lag(sliced_df, ["key"], ["no"], F.col("no"), "previous")
    expected_col = F.lag("no").over(Window.partitionBy("key").orderBy("no"))
    assert to_multiset(actual_df.select("no", "previous")) == to_multiset(
        rows.select("no", expected_col)
    )
    assert get_max_partition_share(actual_df) < 0.3


@pytest.mark.parametrize(
    "value", ["value", "int(no / 130)"], ids=["short runs", "long runs"]
)
def test_value_runs_are_merged_across_slices(rows, value):
    rows = rows.withColumn("value", F.expr(value))
    expected = []
    for key, group in itertools.groupby(sorted(rows.collect()), lambda row: row.key):
        starts = [
            next(run) for _, run in itertools.groupby(group, lambda row: row.value)
        ]
        ends = [start.no for start in starts[1:]] + [None]
        for run_number, (start, end) in enumerate(zip(starts, ends), start=1):
            expected.append((key, start.value, run_number, start.no, end))
    sliced_df = ordered.range_partition(rows, "key", ["no"], slices=40)
    assert to_multiset(
        ordered.compute_value_runs(sliced_df, ["key"], ["no"], "value")
    ) == to_multiset(expected)


def test_running_sums_match_window_sums_across_buckets(rows):
    signed_df = rows.withColumn("no", (F.col("no") - 700) * 1000)
    bucketed_df = signed_df.withColumn(
        ordered.SLICE_COLUMN, ordered.descending_log_bucket(F.col("no"))
    )
    actual_df = ordered.with_running_sums(
        bucketed_df, ["key"], F.desc("no"), {"above": F.col("value")}
    )
    expected_col = F.sum("value").over(
        Window.partitionBy("key").orderBy(F.desc("no"))
    ) - F.col("value")
    assert to_multiset(actual_df.select("no", "above")) == to_multiset(
        signed_df.select("no", expected_col)
    )
    assert get_max_partition_share(actual_df) < 0.25
