"""Test that filters and joins return the same rows for small, large and skewed key sets."""

from __future__ import annotations

from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import to_multiset, get_executed_plan, get_max_partition_share
from yearloom.llm import tables
from yearloom.session import clone_session


@pytest.mark.parametrize("filter_words", [tables._FILTER_WORDS, 8, 1])
def test_drops_only_matching_documents_when_keys_exceed_broadcast_limit(
    spark, filter_words
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(600)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    matched_rows = rows[0::2]
    unmatched_rows = [*rows[1::2], (0, "another text"), (0, None)]
    keys_df = make_documents_df(spark, matched_rows * 2).select(tables.document_key())
    with patch.multiple(tables, BROADCAST_BYTES=0, _FILTER_WORDS=filter_words):
        filtered_df = tables.drop_documents_by_key(
            make_documents_df(spark, (matched_rows + unmatched_rows) * 2), keys_df
        )
    assert filtered_df.dtypes == make_documents_df(spark, unmatched_rows).dtypes
    assert to_multiset(filtered_df) == to_multiset(
        make_documents_df(spark, unmatched_rows * 2)
    )


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, broadcast_bytes):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_rows = [(1, "hot"), (None, "hot"), (2, None)]
    unmatched_rows = [(1, "cold"), (3, "hot")]
    keys_df = make_documents_df(
        session, [*matched_rows, *matched_rows, (9, "absent")]
    ).select(tables.document_key())
    with patch.multiple(tables, BROADCAST_BYTES=broadcast_bytes, _FILTER_WORDS=1):
        selected_df = tables.select_one_document_per_key(
            make_documents_df(session, matched_rows * 300 + unmatched_rows), keys_df
        )
    assert to_multiset(selected_df) == to_multiset(
        make_documents_df(spark, matched_rows)
    )
    plan_node_pairs = pairwise(get_executed_plan(selected_df).splitlines())
    shuffle_inputs = [
        child for node, child in plan_node_pairs if "Exchange hash" in node
    ]
    assert shuffle_inputs and all("Aggregate" in node for node in shuffle_inputs)


def test_skewed_join_key_is_spread_across_tasks(spark):
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    ids_df = clone_session(spark, spark_conf).range(24_000)
    skewed_df = ids_df.select((F.col("id") * (F.col("id") % 2)).alias("key"), "id")
    lookup_df = ids_df.select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("text")
    )
    joined_df = tables.join_one_to_many(lookup_df, skewed_df, "key", "id")
    assert to_multiset(joined_df["id", "text"]) == to_multiset(
        (i, str(i * (i % 2))) for i in range(24_000)
    )
    assert get_max_partition_share(joined_df) < 0.15
