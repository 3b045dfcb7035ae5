"""N-gram Jaccard similarity self-join, using MinHash LSH candidates and exact verification.

1. Documents with the same n-gram set collapse into one node, so exact duplicates are not compared.
2. Nodes are shuffled by band hash. Text is re-read only for nodes that share a bucket.
3. Oversized buckets are split without losing any link; see :mod:`yearloom.llm.buckets`.
4. Candidates are verified in tiles of bounded size; see :mod:`yearloom.llm.tiles`.
5. The connected components of the link graph form the duplicate classes.

Bucket sizes are not capped, and the pairs within a group are counted but never materialized.

Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than an n-gram is a
single n-gram, so it matches only the same words; empty and blank texts are duplicates of each
other. Null texts are never linked. Texts of any length are compared in full, using 64-bit n-gram
hashes. Repeated rows count as duplicates, and each gets an output row. Null ids are allowed; a
class id is null only if all member ids are null. Empty input returns an empty result. Other columns
are ignored in the comparison, and the threshold is inclusive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.frames import has_rows
from yearloom.llm import tables
from yearloom.llm.buckets import find_shared_buckets, split_oversized_buckets
from yearloom.llm.minhash import NgramSets, SimilarityConfig
from yearloom.llm.tiles import compute_verified_links
from yearloom.llm.words import to_list_array, iter_text_chunks
from yearloom.operators.components import connected_components
from yearloom.operators.skew import salted_left_join, with_group_aggregates
from yearloom.sources.storage import materialize, scratch_folder


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, representative, text_hash`` for each document.

    ``n_links`` is the number of other rows that meet the similarity threshold, including exact
    duplicates. A class is a connected component of the link graph. Its id is its lowest ``doc_id``,
    and exactly one row with that id is flagged as its ``representative``.
    """
    docs = tables.select_id_and_text(docs)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        signatures = materialize(_compute_signatures(docs, config), scratch_dir)
        nodes = materialize(_build_nodes(signatures), scratch_dir)
        buckets = find_shared_buckets(
            nodes.select(F.explode("bands").alias("bucket"), "node"), scratch_dir
        )
        ngram_sets = materialize(
            _build_candidate_sets(docs, nodes, buckets, config, scratch_dir),
            scratch_dir,
        )
        buckets = split_oversized_buckets(buckets, ngram_sets, config, scratch_dir)
        links = materialize(
            compute_verified_links(ngram_sets, buckets, config, scratch_dir),
            scratch_dir,
        )
        classes = materialize(_assign_classes(nodes, links, scratch_dir), scratch_dir)

        joined = salted_left_join(
            signatures.drop("bands"), classes, ["digest"], ["member"]
        )
        representative = F.coalesce("leader", "member")
        result = joined.select(
            "member.doc_id",
            representative["doc_id"].alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
            (representative["row"] == F.col("member.row")).alias("representative"),
            "member.text_hash",
        )
        return materialize(result)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the representative of each duplicate class, with all of its columns."""
    assignments = jaccard_join(docs, config)
    keyed = assignments.select(
        tables.document_key(F.col("text_hash")), "representative"
    )
    duplicate_keys = keyed.filter(~F.col("representative")).select("key")
    deduplicated = tables.drop_documents_by_key(docs, duplicate_keys)
    # Rows with the same id and text share a key, so all were dropped and one must be restored.
    keys_to_restore = (
        keyed.filter("representative")
        .join(duplicate_keys.distinct(), "key")
        .select("key")
    )
    if not has_rows(keys_to_restore):
        return deduplicated
    return deduplicated.union(
        tables.select_one_document_per_key(docs, materialize(keys_to_restore))
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``member, digest, size, bands``. ``member`` is unique and lowest for the row to keep."""
    banding = config.banding

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ngram_sets = NgramSets.of(chunk["text"], config.gram_words)
            band_hashes = ngram_sets.band_hashes(banding, config.seed)
            columns = {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "has_text": chunk["text"].is_valid(),
                "digest": ngram_sets.digests(),
                "size": ngram_sets.sizes,
                "bands": to_list_array(
                    np.full(len(band_hashes), banding.bands), band_hashes.ravel()
                ),
            }
            yield pa.record_batch(columns)

    signatures = docs.mapInArrow(
        hash_batches,
        "doc_id bigint, text_hash bigint, has_text boolean, "
        "digest binary, size bigint, bands array<bigint>",
    )
    row_id = F.monotonically_increasing_id().alias("row")
    member = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash", row_id
    )
    digest = F.when(F.col("has_text"), F.col("digest"))
    return signatures.select(
        member.alias("member"), digest.alias("digest"), "size", "bands"
    )


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct n-gram set, with its number of ``copies`` and ``first`` member."""
    grouped = signatures.filter(F.col("digest").isNotNull()).groupBy("digest")
    return grouped.agg(
        F.min("member").alias("first"),
        F.count("*").alias("copies"),
        F.any_value("size").alias("size"),
        F.any_value("bands").alias("bands"),
    ).withColumn("node", F.monotonically_increasing_id())


def _build_candidate_sets(
    docs: DataFrame,
    nodes: DataFrame,
    buckets: DataFrame,
    config: SimilarityConfig,
    scratch_dir: str,
) -> DataFrame:
    """Return the bucketed nodes with their ``grams``, filtering out other texts before any shuffle."""
    max_bucket_sizes = buckets.groupBy("node").agg(F.max("crowd").alias("crowd"))
    candidates = materialize(
        nodes.drop("bands").join(max_bucket_sizes, "node"), scratch_dir
    )
    bloom_filter = tables.build_bloom_filter(
        candidates.select(F.xxhash64("first.doc_id", "first.text_hash"))
    )

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filtered_batches = (
            batch.take(bloom_filter(batch["key"].to_numpy())) for batch in batches
        )
        for chunk in iter_text_chunks(filtered_batches):
            ngram_sets = NgramSets.of(chunk["text"], config.gram_words)
            grams = to_list_array(ngram_sets.sizes, ngram_sets.grams.view(np.int64))
            yield pa.record_batch({"digest": ngram_sets.digests(), "grams": grams})

    texts = docs.select(F.xxhash64("doc_id", "text_hash").alias("key"), "text")
    ngrams_df = texts.mapInArrow(
        extract_ngrams, "digest binary, grams array<bigint>"
    ).dropDuplicates(["digest"])
    digest_hash = F.xxhash64("digest").alias("draw")
    return candidates.join(ngrams_df, "digest").select(
        "node", digest_hash, "copies", "size", "crowd", "grams"
    )


def _assign_classes(nodes: DataFrame, links: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``digest, leader, n_links`` for nodes whose documents have at least one link."""
    edges = links.filter(F.col("node") != F.col("root")).select("node", "root")
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = link_counts.join(
        connected_components(edges, scratch=scratch_dir), "node", "left"
    )
    members = nodes.join(components, "node", "left").select(
        "digest",
        "first",
        F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )
    members = materialize(members.filter(F.col("n_links") > 0), scratch_dir)
    with_leaders = with_group_aggregates(
        members, ["root"], "digest", {"leader": (F.min, F.col("first"))}
    )
    return with_leaders.select("digest", "leader", "n_links")
