"""Verify candidates against their full n-gram sets in bounded tiles, without materializing pairs.

Nodes that share a bucket, directly or transitively, form a *neighborhood*. Most fit in one block.
Larger ones are split into several blocks, and a *tile* uses a matrix product to compare a block
with itself or with another block that shares a bucket with it. Each tile returns per-node link
counts and a spanning forest. Every pair belongs to one tile, so links are counted exactly once.

A huge group of near-duplicates would still need a quadratic number of tiles, so each member is
first compared with the group's *centroid*, the n-grams present in a majority of members. Members
close enough to the centroid form the *core*: any two of them are provably linked, so core-to-core
comparisons are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.llm.minhash import NgramSets, SimilarityConfig
from yearloom.operators.components import connected_components
from yearloom.operators.skew import salted_left_join, with_group_aggregates
from yearloom.session import get_shuffle_partitions
from yearloom.sources.storage import materialize

# Loads are integers so that sums are order-independent and a retried task assigns the same blocks.
_BLOCK_LOAD = 1 << 20


def compute_verified_links(
    sets: DataFrame, buckets: DataFrame, similarity: SimilarityConfig, scratch: str
) -> DataFrame:
    """Verify the candidates in each bucket and return ``node, root, links``.

    A node can have several rows: it is connected to each ``root``, and its total link count is the
    sum of ``links``. ``sets`` has ``node, copies, size, grams`` and ``draw``, a pseudorandom number
    determined by the set.
    """
    # Near-duplicates share many buckets. Merging buckets with the same minimum node loses no pairs.
    merged_buckets = buckets.select("node", F.col("lowest").alias("bucket")).distinct()
    buckets = materialize(merged_buckets, scratch)
    members = materialize(
        _assign_neighborhoods(sets, buckets, similarity, scratch), scratch
    )
    flagged = materialize(
        _flag_core_members(members.filter("is_large"), sets, similarity.threshold),
        scratch,
    )
    aggregates = {
        "part_load": (F.sum, F.col("load")),
        "part_copies": (F.sum, F.col("copies")),
        "root": (F.min, F.col("node")),
    }
    with_totals = with_group_aggregates(
        flagged, ["hood", "in_core"], "node", aggregates
    )
    block_id = _block_id(F.col("part_load"))
    large_members = with_totals.withColumn(
        "block", F.when(F.col("in_core"), -1 - block_id).otherwise(block_id)
    )
    large_members = materialize(large_members, scratch)

    small_members = members.filter(~F.col("is_large")).select(
        "node", "hood", F.lit(0), F.lit(0)
    )
    tile_links = _compared(
        _assign_block_pairs(large_members, buckets).union(small_members),
        sets,
        similarity.threshold,
    )
    core_links = large_members.filter("in_core").withColumn(
        "links", F.col("part_copies") - F.col("copies")
    )
    return tile_links.union(core_links.select(tile_links.columns)).filter(
        F.col("links") > 0
    )


def _assign_neighborhoods(
    sets: DataFrame, buckets: DataFrame, similarity: SimilarityConfig, scratch: str
) -> DataFrame:
    """Return each bucketed node with its neighborhood ID (``hood``) and block usage (``load``)."""
    block_fraction = F.greatest(
        F.lit(1 / similarity.block_nodes), F.col("size") / similarity.block_grams
    )
    loads = sets.select(
        "node", "draw", "copies", F.floor(block_fraction * _BLOCK_LOAD).alias("load")
    )
    with_roots = loads.join(
        connected_components(buckets, scratch=scratch), "node", "left"
    )
    assigned = with_roots.withColumn("hood", F.coalesce("root", "node")).drop("root")
    aggregates = {"hood_load": (F.sum, F.col("load")), "nodes": (F.sum, F.lit(1))}
    members = with_group_aggregates(
        assigned, ["hood"], "node", aggregates, having=F.col("nodes") > 1
    )
    return members.withColumn("is_large", F.col("hood_load") > _BLOCK_LOAD)


def _block_id(load: Column) -> Column:
    return F.pmod("draw", F.greatest(F.ceil(load / _BLOCK_LOAD), F.lit(1)))


def _flag_core_members(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Add an ``in_core`` flag for members that are close to their neighborhood's centroid.

    The centroid is estimated from one block; the choice of centroid does not affect the links.

    If two sets are missing m and n of the centroid's c n-grams and have e and f extra n-grams,
    their Jaccard similarity is at least (c - m - n) / (c + e + f). Each core member uses at most
    half of the margin that the threshold allows.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        ngrams, frequencies = np.unique(
            NgramSets.from_lists(block["grams"]).grams, return_counts=True
        )
        centroid = pa.array(
            [ngrams[2 * frequencies > len(block)]], pa.list_(pa.int64())
        )
        return pa.table({"hood": block["hood"][:1], "centre": centroid})

    with_ngrams = members.join(sets.select("node", "grams"), "node")
    sample = with_ngrams.filter(_block_id(F.col("hood_load")) == 0).select(
        "hood", "grams"
    )
    centroids = sample.groupBy("hood").applyInArrow(
        compute_centroid, "hood bigint, centre array<bigint>"
    )
    with_centroid = salted_left_join(with_ngrams, centroids, ["hood"], ["node"])
    with_centroid = with_centroid.withColumn(
        "shared", F.size(F.array_intersect("grams", "centre"))
    )
    num_missing, num_extra = (
        F.size(name) - F.col("shared") for name in ("centre", "grams")
    )
    is_close = (
        2 * (num_missing + threshold * num_extra)
        < (1 - threshold) * F.size("centre") - 1e-6
    )
    return with_centroid.select(
        *members.columns, (F.isnotnull("centre") & is_close).alias("in_core")
    )


def _assign_block_pairs(large_members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return ``node, hood, block, partner`` for each block that a node must be compared with."""
    bucket_members = buckets.join(
        large_members.select("node", "block", "in_core"), "node"
    )
    probe_flags = F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("in_core"))))
    candidates = (
        bucket_members.select("bucket", "block", "in_core")
        .distinct()
        .withColumn("in_core", probe_flags)
    )
    block_ids = F.array_sort(F.collect_set("block")).alias("blocks")
    bucket_blocks = candidates.groupBy("bucket", "in_core").agg(block_ids)
    by_node = salted_left_join(
        bucket_members, bucket_blocks, ["bucket", "in_core"], ["node"]
    ).groupBy("node")
    partners = by_node.agg(
        F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("partners")
    )
    with_partners = large_members.join(partners, "node")
    return with_partners.select(
        "node", "hood", "block", F.explode("partners").alias("partner")
    )


def _compared(seats: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare nodes by Jaccard similarity and return ``node, root, links`` per node and tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile, num_nodes = tile.sort_by("block"), len(tile)
        node_ids, copies, block_ids = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        ngram_sets = NgramSets.from_lists(tile["grams"])
        left = slice(
            0, np.searchsorted(block_ids, tile["low"][0].as_py(), side="right")
        )
        right = slice(np.searchsorted(block_ids, tile["high"][0].as_py()), num_nodes)

        intersection_sizes = ngram_sets.intersections(left, right)
        adjacency = np.zeros((num_nodes, num_nodes), bool)
        union_sizes = (
            ngram_sets.sizes[left, None]
            - intersection_sizes
            + ngram_sets.sizes[None, right]
        )
        adjacency[left, right] = intersection_sizes / union_sizes >= threshold
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        roots = node_ids[_local_component_roots(adjacency)]
        return pa.table({"node": node_ids, "root": roots, "links": adjacency @ copies})

    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    with_ngrams = seats.withColumns(tile_keys).join(
        sets.select("node", "copies", "grams"), "node"
    )
    # A tile's cost is not proportional to its bytes, so Spark must not coalesce partitions by size.
    tiles = with_ngrams.repartition(
        get_shuffle_partitions(sets.sparkSession), "hood", *tile_keys
    )
    schema = "node bigint, root bigint, links bigint"
    return tiles.groupBy("hood", *tile_keys).applyInArrow(compare_tile, schema)


def _local_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
