"""LSH candidate buckets, with exact prefix filtering to split oversized ones.

A passage shared by many documents puts a fixed fraction of the corpus into the same few band buckets,
and comparing their members would take quadratic time. Members of oversized buckets are therefore
rebucketed by their rarest n-grams. Two sufficiently similar sets must share one of these (Chaudhuri,
Ganti and Kaushik, 2006), so no match is lost, while common passages no longer generate candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from yearloom.llm.minhash import NgramSets, SimilarityConfig
from yearloom.llm.words import to_list_array
from yearloom.session import get_shuffle_partitions
from yearloom.sources.storage import materialize

_MEMBERS_PER_SALT = 100_000
_MOST_SALTED_BUCKETS = 100_000
_PARCELS = "sender bigint, to bigint, grams array<bigint>, holders array<bigint>"


def find_shared_buckets(members_df: DataFrame, scratch: str) -> DataFrame:
    """Drop singleton buckets and add each bucket's minimum node (``lowest``) and size (``crowd``)."""
    aggregations = F.min("node").alias("lowest"), F.count("*").alias("crowd")
    stats_df = materialize(
        members_df.groupBy("bucket").agg(*aggregations).filter("crowd > 1"), scratch
    )
    # Salt only the largest buckets; the rest hold too small a fraction of the rows to skew the join.
    skewed_df = stats_df.filter(F.col("crowd") > _MEMBERS_PER_SALT).orderBy(
        F.desc("crowd"), "bucket"
    )
    num_salts = F.ceil(F.col("crowd") / _MEMBERS_PER_SALT).alias("salts")
    skewed_df = F.broadcast(
        skewed_df.limit(_MOST_SALTED_BUCKETS).select("bucket", num_salts)
    )
    members_df, stats_df = (
        df.join(skewed_df, "bucket", "left") for df in (members_df, stats_df)
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = members_df.withColumn("salt", F.pmod(F.xxhash64("node"), num_salts))
    replicated_df = stats_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    )
    joined_df = salted_df.join(replicated_df, ["bucket", "salt"])
    return materialize(joined_df.select("bucket", "node", "lowest", "crowd"), scratch)


def split_oversized_buckets(
    buckets: DataFrame, sets_df: DataFrame, config: SimilarityConfig, scratch: str
) -> DataFrame:
    """Replace oversized buckets with prefix buckets.

    ``sets_df`` has ``node, size, grams`` and ``crowd``, the size of the node's largest bucket.
    """
    is_oversized = F.col("crowd") > config.crowd_nodes
    oversized_df = sets_df.filter(is_oversized)
    if not (num_grams := oversized_df.agg(F.sum("size")).first()[0]):
        return buckets
    num_blocks = max(
        math.ceil(num_grams / config.block_grams),
        get_shuffle_partitions(sets_df.sparkSession),
    )
    prefix_df = materialize(
        _build_prefix_buckets(oversized_df, num_blocks, config.threshold), scratch
    )
    return buckets.filter(~is_oversized).union(find_shared_buckets(prefix_df, scratch))


def _build_prefix_buckets(
    sets_df: DataFrame, num_blocks: int, threshold: float
) -> DataFrame:
    """Return a ``bucket, node`` row for each n-gram in a set's prefix that also occurs in another set.

    Each block of sets pre-aggregates its n-gram counts, so even the most frequent n-gram is shuffled
    only once per block. The counts are shuffled as arrays and summed in ``num_blocks`` partitions.
    Totals greater than 1 are then sent back to their source blocks.
    """

    def count_ngrams(block: pa.Table) -> pa.Table:
        grams, doc_freqs = np.unique(
            _flatten_to_numpy(block["grams"]), return_counts=True
        )
        return _group_by_destination(
            block["to"][0], grams % num_blocks, grams, doc_freqs
        )

    def merge_counts(partition: pa.Table) -> pa.Table:
        ngram_sets = NgramSets.from_lists(partition["grams"])
        gram_ids = np.unique(ngram_sets.grams, return_inverse=True)[1]
        doc_freqs = np.bincount(
            gram_ids, _flatten_to_numpy(partition["holders"])
        ).astype(np.int64)[gram_ids]
        senders = np.repeat(partition["sender"].to_numpy(), ngram_sets.sizes)
        is_shared = doc_freqs > 1
        return _group_by_destination(
            partition["to"][0],
            senders[is_shared],
            ngram_sets.grams[is_shared],
            doc_freqs[is_shared],
        )

    def select_prefixes(block: pa.Table, totals: pa.Table) -> pa.Table:
        ngram_sets = NgramSets.from_lists(block["grams"])
        lookup_indices = pc.index_in(
            ngram_sets.grams, pa.array(_flatten_to_numpy(totals["grams"]))
        )
        doc_freqs = (
            pc.take(_flatten_to_numpy(totals["holders"]), lookup_indices)
            .fill_null(1)
            .to_numpy()
        )
        set_indices, prefix_indices = ngram_sets.prefixes(doc_freqs, threshold)
        columns = {
            "bucket": ngram_sets.grams[prefix_indices],
            "node": block["node"].take(set_indices),
        }
        return pa.table(columns).filter(doc_freqs[prefix_indices] > 1)

    def shuffle_by_destination(df: DataFrame) -> GroupedData:
        return df.repartition(get_shuffle_partitions(df.sparkSession), "to").groupBy(
            "to"
        )

    block_id = F.pmod(F.xxhash64("node"), num_blocks).alias("to")
    grouped_sets = shuffle_by_destination(sets_df.select(block_id, "node", "grams"))
    totals_df = shuffle_by_destination(
        grouped_sets.applyInArrow(count_ngrams, _PARCELS)
    ).applyInArrow(merge_counts, _PARCELS)
    return grouped_sets.cogroup(shuffle_by_destination(totals_df)).applyInArrow(
        select_prefixes, "bucket bigint, node bigint"
    )


def _group_by_destination(
    sender: pa.Scalar, to: np.ndarray, grams: np.ndarray, holders: np.ndarray
) -> pa.Table:
    """Pack n-grams and their document frequencies into one row per destination."""
    order, (destinations, sizes) = np.argsort(to), np.unique(to, return_counts=True)
    payload = {
        "grams": to_list_array(sizes, grams[order]),
        "holders": to_list_array(sizes, holders[order]),
    }
    return pa.table(
        {"sender": pa.repeat(sender, len(destinations)), "to": destinations, **payload}
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
