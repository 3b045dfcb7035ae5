"""Balance shards by byte size using Karmarkar-Karp differencing, co-locating identical texts.

Differencing is sequential, so it runs on blocks of a few thousand groups. Each block is reduced to
one bundle per shard, and those bundles become the groups of the next level. One block per level is
reserved and left unbundled, so the final pass sees items of every scale and can use small ones to
fill the gaps left by large groups. A group larger than the average shard gets a shard of its own.

A document's size is its UTF-8 byte length plus 1, with no upper limit. Null and empty texts have
size 1 and form one group. Duplicate rows and rows with null or equal ids each get a slot. Empty input
produces empty output; with fewer groups than shards, the last shards stay empty. Ties between groups
of equal size are broken by digest, so results are deterministic.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.frames import column_named
from yearloom.llm import tables
from yearloom.operators.skew import salted_left_join
from yearloom.sources.storage import materialize, scratch_folder


def partition_by_differencing(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Assign each item to a part using the largest differencing method; part 0 has the largest sum.

    Each item starts as its own partial partition. The two partitions with the largest spread are
    merged, pairing the largest subset of one with the smallest of the other, until only one remains.
    A partition lists its non-empty subsets as ``(sum, root item)`` in descending order of sum.
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    parent = np.arange(len(sizes))
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # The largest subsets on each side pair with the other side's empty subsets.
        left_split = num_parts - len(right)
        right_split = num_parts - len(left)
        merged = left[:left_split] + right[:right_split]
        for (left_sum, left_root), (right_sum, right_root) in zip(
            left[left_split:], reversed(right[right_split:])
        ):
            parent[right_root] = left_root
            merged.append((left_sum + right_sum, left_root))
        merged.sort(reverse=True)
        min_sum = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_sum - merged[0][0], tiebreaker, merged))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    part_by_root = np.zeros(len(sizes), np.int32)
    for part, (_, item) in enumerate(heap[0][2] if heap else ()):
        part_by_root[item] = part
    return part_by_root[parent]


def assign_shards(docs: DataFrame, shards: int, block_items: int = 4096) -> DataFrame:
    """Return a manifest without the texts: ``doc_id, size, text_crc32, row_digest, shard, slot``.

    Slots are numbered from 0 within each shard, ordered by ``doc_id``. Each task runs differencing
    on about ``block_items`` items at a time, or 16 per shard if that is larger.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    metadata = docs.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        _row_digest(docs),
        _text_digest(text).alias("item"),
        F.monotonically_increasing_id().alias("row"),
    )
    with scratch_folder(docs.sparkSession) as scratch:
        rows = materialize(metadata, scratch)
        groups = materialize(
            rows.groupBy("item").agg(F.sum("size").alias("bytes")), scratch
        )
        assignments = _balance_groups(
            groups, shards, max(block_items, 16 * shards), scratch
        )
        sharded = salted_left_join(
            rows, materialize(assignments, scratch), ["item"], ["row"]
        ).drop("item")
        order_by = "doc_id", "row_digest", "row"
        return tables.with_row_numbers(
            sharded, "slot", order_by, within=["shard"]
        ).drop("row")


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``size, text_crc32, shard, slot`` to the documents, replacing columns with these names."""
    manifest = assign_shards(docs, shards).drop("doc_id")
    new_columns = [name for name in manifest.columns if name != "row_digest"]
    input_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    unique_rows = docs.select(_row_digest(docs), tables.row_struct()).dropDuplicates(
        ["row_digest"]
    )
    return tables.join_one_to_many(unique_rows, manifest, "row_digest", "slot").select(
        *input_columns, *new_columns
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of :func:`with_shards` to a new folder as Parquet, partitioned as ``shard=N``.

    Multiple tasks write each shard. Reading a shard's files in name order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _text_digest(text: Column) -> Column:
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def _row_digest(docs: DataFrame) -> Column:
    """Hash the whole row. Only duplicates share a digest, so one copy can fill all of their slots."""
    other_columns = [column_named(name) for name in docs.columns if name != "text"]
    row_json = F.to_json(
        F.struct(F.xxhash64(F.col("text").cast("string")), F.struct(*other_columns))
    )
    return _text_digest(row_json).alias("row_digest")


def _balance_groups(
    groups: DataFrame, shards: int, block_items: int, scratch: str
) -> DataFrame:
    """Assign ``groups`` (``item, bytes``) to size-balanced shards, returning ``item, shard``."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        return block.append_column(
            "part", [partition_by_differencing(block["bytes"].to_pylist(), shards)]
        )

    def assign_parts(blocks: DataFrame) -> DataFrame:
        schema = "item binary, bytes bigint, level int, block bigint, part int"
        return materialize(
            blocks.groupBy("block").applyInArrow(partition_block, schema), scratch
        )

    bundle_id = F.concat_ws("/", "level", "block", "part").cast("binary")
    items = groups.withColumn("level", F.lit(0))
    reserved_blocks = []
    levels = []
    while (num_blocks := math.ceil(items.count() / block_items)) > 1:
        bucketed = items.withColumn("block", F.pmod(F.xxhash64("item"), num_blocks))
        reserved_blocks.append(bucketed.filter(F.col("block") == 0).drop("block"))
        levels.append(assign_parts(bucketed.filter(F.col("block") > 0)))
        bundles = (
            levels[-1]
            .groupBy(bundle_id.alias("item"))
            .agg(F.sum("bytes").alias("bytes"))
        )
        items = bundles.withColumn("level", F.lit(len(levels)))

    for reserved_block in reserved_blocks:
        items = items.union(reserved_block)
    final_parts = assign_parts(items.withColumn("block", F.lit(0).cast("bigint")))

    def get_final_assignments(level: int) -> DataFrame:
        return final_parts.filter(F.col("level") == level).select(
            "item", F.col("part").alias("shard")
        )

    assignments = get_final_assignments(len(levels))
    for level, members in reversed(list(enumerate(levels))):
        joined = members.withColumn("bundle", bundle_id).join(
            assignments.toDF("bundle", "shard"), "bundle"
        )
        assignments = joined.select("item", "shard").union(get_final_assignments(level))
    return assignments
