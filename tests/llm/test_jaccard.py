"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    replace_random_words,
    lowercase_ascii,
    prose,
    split_words,
)
from tests.support import to_multiset, fail_first_task_attempt
from yearloom.llm import buckets, tiles
from yearloom.llm.jaccard import drop_near_duplicates, jaccard_join
from yearloom.llm.minhash import LshBanding, NgramSets, SimilarityConfig

SMALL_BLOCK_CONFIG = SimilarityConfig(crowd_nodes=4, block_nodes=8)


def extract_ngrams(text):
    words = split_words(lowercase_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_jaccard_join(texts):
    """Return ``(doc_id, class_id, n_links)`` for each text by comparing all pairs."""
    ngram_sets = {
        doc_id: extract_ngrams(text)
        for doc_id, text in enumerate(texts)
        if text is not None
    }
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (left_id, left), (right_id, right) in itertools.combinations(
        ngram_sets.items(), 2
    ):
        if 9 * len(left & right) >= 4 * (len(left) + len(right)):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            min_id, max_id = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, link_counts))


def collect_jaccard_join(docs, config=SimilarityConfig()):
    return sorted(
        to_multiset(
            jaccard_join(docs, config)["doc_id", "class_id", "n_links"]
        ).elements()
    )


def test_clusters_and_link_counts_match_brute_force(spark):
    words = prose(1, 104).split()
    boundary_texts = [" ".join(words[:count]) for count in (104, 84, 83, 68)]
    variants = [
        prose(2),
        prose(2).upper(),
        prose(2),
        replace_random_words(prose(2), 1, 1),
        replace_random_words(prose(2), 9, 2),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *boundary_texts,
        *variants,
        LONG_TEXT,
        replace_random_words(LONG_TEXT, 500, 3),
    ]
    assert collect_jaccard_join(
        fail_first_task_attempt(documents(spark, texts)["doc_id", "text"])
    ) == brute_force_jaccard_join(texts)


def test_hot_bucket_handling_and_salting_preserve_links(spark):
    cluster_texts = [
        replace_random_words(prose(1, 200), seed % 5, seed) for seed in range(90)
    ]
    chain_texts = [prose(2)]
    for seed in range(25):
        chain_texts.append(replace_random_words(chain_texts[-1], 2, seed))
    shared_prefix_texts = [
        f"{prose(3, 100)} {prose(seed, seed % 40)}" for seed in range(100, 180)
    ]
    texts = cluster_texts + chain_texts + shared_prefix_texts
    with patch.object(buckets, "_MEMBERS_PER_SALT", 10):
        assert collect_jaccard_join(
            documents(spark, texts), SMALL_BLOCK_CONFIG
        ) == brute_force_jaccard_join(texts)


def test_skips_pairwise_comparison_for_shared_passages_and_dense_clusters(spark):
    shared_prefix_texts = [
        f"{prose(1, 100)} {prose(seed, 30)}" for seed in range(100, 400)
    ]
    cluster_texts = [f"{prose(2)} page {i}" for i in range(300)]
    original_compare, row_counts = tiles._compared, []

    def spy_compare(assignments_df, *args):
        row_counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    with patch.object(tiles, "_compared", spy_compare):
        actual = collect_jaccard_join(
            documents(spark, shared_prefix_texts + cluster_texts), SMALL_BLOCK_CONFIG
        )
    assert actual == [(i, i, 0) for i in range(300)] + [
        (i, 300, 299) for i in range(300, 600)
    ]
    assert row_counts == [0]


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    expected_rows = [
        (1, prose(1)),
        (3, prose(2)),
        (None, prose(3)),
        (5, None),
        (6, None),
    ]
    duplicate_rows = [
        (1, prose(1)),
        (2, replace_random_words(prose(1), 1, 1)),
        (None, prose(2)),
        (None, prose(3)),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + expected_rows)
    )
    assert deduplicated_df.dtypes == make_documents_df(spark, expected_rows).dtypes
    assert to_multiset(deduplicated_df) == to_multiset(
        make_documents_df(spark, expected_rows)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = LshBanding.for_recall(0.8, 0.999, max_hashes=128)
    assert banding == LshBanding(bands=18, rows=5)
    assert LshBanding(17, 5).recall(0.8) < 0.999 <= banding.recall(0.8)
    assert LshBanding(128 // 6, 6).recall(0.8) < 0.999
    with pytest.raises(ValueError, match="needs 66 hashes"):
        LshBanding.for_recall(0.1, 0.999, max_hashes=16)


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [prose(seed, 104).split() for seed in range(500)]
    texts = [" ".join(words[:count]) for words in word_lists for count in (104, 84)]
    hashes = NgramSets.of(pa.array(texts), 5).band_hashes(LshBanding(20, 5), seed=0)
    assert np.mean(hashes[0::2] == hashes[1::2]) == pytest.approx(0.8**5, abs=0.02)
