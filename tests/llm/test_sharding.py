"""Test largest differencing, shard balance, contiguous slots and co-location of duplicate texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, make_documents_df
from tests.support import to_multiset
from yearloom.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    with_shards,
    write_shards,
)


def compute_partition_sums(sizes, num_partitions):
    return np.bincount(
        partition_by_differencing(sizes, num_partitions), sizes, num_partitions
    ).tolist()


def reference_differencing(sizes, num_partitions):
    partitions = [[size] + [0] * (num_partitions - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, second_widest, widest = sorted(
            partitions, key=lambda sums: sums[0] - sums[-1]
        )
        partitions.append(
            sorted(map(sum, zip(widest, reversed(second_widest))), reverse=True)
        )
    return partitions[0]


def assert_contiguous_slots(rows):
    rows_per_shard = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard, count in rows_per_shard.items()
        for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_slots)


def test_differencing_beats_greedy_on_textbook_example():
    assert compute_partition_sums([8, 7, 6, 5, 4], 2) == [16, 14]
    assert compute_partition_sums([3, 3], 4) == [3, 3, 0, 0]
    assert compute_partition_sums([], 2) == [0, 0]


@pytest.mark.parametrize("parts", [1, 2, 3, 16])
def test_differencing_matches_reference_implementation(parts):
    sizes = random.Random(parts).sample(range(10**12), 150)
    assert compute_partition_sums(sizes, parts) == reference_differencing(sizes, parts)


def test_multilevel_shard_assignment_is_balanced_and_deterministic(spark):
    rng = random.Random(0)
    texts = [f"{i} " + "é" * int(rng.paretovariate(1.5) * 30) for i in range(3000)]
    texts += [*EDGE_CASE_TEXTS[:5], *texts[:1] * 300, *texts[1:50]]
    docs_df = documents(spark, texts)
    assignments = sorted(assign_shards(docs_df, shards=4, block_items=64).collect())

    encoded_texts = [(text or "").encode() for text in texts]
    shard_sizes = Counter()
    assert [row[1:3] for row in assignments] == [
        (len(text_bytes) + 1, zlib.crc32(text_bytes)) for text_bytes in encoded_texts
    ]
    for row in assignments:
        shard_sizes[row.shard] += row.size
    assert (
        max(shard_sizes.values()) - min(shard_sizes.values())
        < 1e-3 * shard_sizes.total() / 4
    )
    assert len(
        {(text_bytes, row.shard) for text_bytes, row in zip(encoded_texts, assignments)}
    ) == len(set(encoded_texts))
    assert_contiguous_slots(assignments)
    assert (
        sorted(
            assign_shards(docs_df.repartition(5), shards=4, block_items=64).collect()
        )
        == assignments
    )


def test_oversized_duplicate_group_gets_its_own_shard(spark):
    assignments_df = assign_shards(
        documents(spark, [LONG_TEXT, LONG_TEXT, "a", "b", "c", "d"]), shards=3
    )
    assert to_multiset(assignments_df["shard", "size"]) == {
        (0, len(LONG_TEXT) + 1): 2,
        (1, 2): 2,
        (2, 2): 2,
    }


def test_every_row_gets_a_slot_and_is_written_in_slot_order(spark, tmp_path):
    rows = [
        (1, "a", "en"),
        (1, "a", "en"),
        (1, "a", "de"),
        (None, "bb"),
        (None, None),
        (2, ""),
    ]
    docs_df = make_documents_df(spark, rows * 2)
    sharded_df = with_shards(docs_df, shards=2)
    added_columns = "size", "shard", "slot"
    assert to_multiset(sharded_df.drop("text_crc32", *added_columns)) == to_multiset(
        docs_df.drop(*added_columns)
    )
    assert_contiguous_slots(sharded_df.collect())

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(6))


def test_empty_input_returns_no_rows(spark):
    assert with_shards(documents(spark, []), shards=16).collect() == []
