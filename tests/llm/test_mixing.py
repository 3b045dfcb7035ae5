"""Test mix plans against hand-computed targets, and check that sampled mixes approximate them."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    split_words,
)
from tests.support import to_multiset, get_executed_plan
from yearloom.frames import create_small_df
from yearloom.llm import mixing
from yearloom.llm.queries import source_mix, build_standard_mix_plan


def make_sizes_df(spark, size_by_source):
    rows = [
        (i, source, size) for i, (source, size) in enumerate(size_by_source.items())
    ]
    return create_small_df(spark, rows, "lot bigint, source string, size bigint")


def test_document_size_is_full_text_word_count(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    sizes_df = mixing.compute_document_sizes(documents(spark, texts))["doc_id", "size"]
    assert to_multiset(sizes_df) == to_multiset(
        enumerate(len(split_words(text)) for text in texts)
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 1500 words, B and then the null source hit the 2x cap; the remaining 1080 are split 1:2.
    sizes_df = make_sizes_df(spark, {"B": 10, "a": 390, "é": 400, None: 200})
    plan = build_standard_mix_plan(sizes_df)["source", "weight", "target"]
    assert to_multiset(plan) == to_multiset(
        [("B", 3, 20), ("a", 1, 360), ("é", 2, 720), (None, 3, 400)]
    )


def test_sources_without_weight_or_size_get_zero_rate(spark):
    weights_df = create_small_df(
        spark, [("a", 1), ("b", None), ("c", 1)], "source string, weight int"
    )
    plan = mixing.plan_mix(
        make_sizes_df(spark, {"a": 10, "b": 90, "c": 0, "d": 5}), weights_df
    )
    assert to_multiset(plan["source", "rate"]) == to_multiset(
        [("a", 4), ("b", 0), ("c", 0), ("d", 0)]
    )


def test_mix_replicates_whole_rows_and_meets_targets_without_shuffling_text(spark):
    sources = ["hot"] * 3 + ["a", "b", None]
    rows = [(i, "w " * (i % 41) or None, None, sources[i % 6]) for i in range(3000)]
    docs = make_documents_df(spark, rows)
    plan = build_standard_mix_plan(mixing.compute_document_sizes(docs))
    mixed_df = mixing.mix_documents(docs, plan)
    plan_by_source = {row.source: row for row in plan.collect()}
    copy_counts = to_multiset(mixed_df)
    words_by_source = Counter()
    for row in to_multiset(docs):
        assert copy_counts[row] in (
            math.floor(plan_by_source[row[3]].rate),
            math.ceil(plan_by_source[row[3]].rate),
        )
        words_by_source[row[3]] += copy_counts[row] * len(split_words(row[1]))

    assert words_by_source == pytest.approx(
        {source: row.target for source, row in plan_by_source.items()}, rel=0.01
    )
    assert mixed_df.dtypes == docs.dtypes
    assert not re.search(r"Exchange hash|Python|Arrow", get_executed_plan(mixed_df))
    repartitioned_df = docs.repartition(7)
    assert (
        to_multiset(
            mixing.mix_documents(
                repartitioned_df,
                build_standard_mix_plan(
                    mixing.compute_document_sizes(repartitioned_df)
                ),
            )
        )
        == copy_counts
    )


def test_mix_includes_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "b")])
    weights_df = create_small_df(spark, [(None, 1)], "source string, weight int")
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs), weights_df, total_share=3
    )
    assert to_multiset(mixing.mix_documents(docs, plan)["doc_id", "text"]) == {
        (1, "a"): 6,
        (None, "b"): 3,
    }


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mix_meets_target_without_unique_ids(spark, doc_id):
    docs = make_documents_df(spark, [(doc_id, f"text {i}") for i in range(1000)])
    weights_df = create_small_df(spark, [(None, 1)], "source string, weight int")
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs), weights_df, total_share=1.5
    )
    assert mixing.mix_documents(docs, plan).count() == pytest.approx(1500, rel=0.01)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        mixing.mix_documents(
            docs, build_standard_mix_plan(mixing.compute_document_sizes(docs))
        ).collect()
        == []
    )


def test_upsamples_sample_corpus_by_50_percent(spark, medium_dir):
    rows = source_mix(spark, medium_dir).collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    growth_factor = sum(row.taken for row in rows) / sum(row.size for row in rows)
    assert growth_factor == pytest.approx(1.5, rel=0.02)
