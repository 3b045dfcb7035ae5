"""End-to-end tests of the five pipeline stages on a synthetic corpus covering each case."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import LONG_TEXT, make_documents_df, replace_random_words, prose
from tests.support import assert_cleans_up_temp_dirs, to_multiset
from yearloom.frames import create_small_df
from yearloom.sources.storage import materialize

BENCHMARK_QUESTION = prose(9000, 30)
CLEAN_DOCS = [
    (doc_id, prose(doc_id), "en", ["a", "b", None][doc_id % 3])
    for doc_id in range(1, 241)
]
CLEAN_DOCS += [(None, prose(241)), (242, LONG_TEXT, None, "books")]
LOW_QUALITY_DOCS = [(300, None), (301, ""), (302, "buy now " * 60)]
LOW_QUALITY_DOCS += [
    (doc_id, prose(doc_id).replace(" ", " # ")) for doc_id in range(310, 320)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, prose(2)),
    (401, replace_random_words(prose(3), 1, 0)),
]
CONTAMINATED_DOCS = [(500, f"{prose(500)} {BENCHMARK_QUESTION}")]


def write_corpus(spark, output_dir, rows):
    labels = [(doc_id, 1) for doc_id in range(200)] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": create_small_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    docs_df = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            docs_df := materialize(stage(spark, docs_df, str(tmp_path)))
        )
    filtered_df, deduplicated_df, decontaminated_df, mixed_df, sharded_df = (
        stage_outputs
    )

    assert to_multiset(filtered_df) == to_multiset(
        make_documents_df(spark, CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS)
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        make_documents_df(spark, CLEAN_DOCS + CONTAMINATED_DOCS)
    )
    assert to_multiset(decontaminated_df) == to_multiset(
        make_documents_df(spark, CLEAN_DOCS)
    )
    assert (
        to_multiset(mixed_df).keys() == to_multiset(decontaminated_df).keys()
        and max(to_multiset(mixed_df).values()) == 2
    )
    assert to_multiset(sharded_df["doc_id", "text"]) == to_multiset(
        mixed_df["doc_id", "text"]
    )
    shards_per_text = Counter(
        text for text, _ in to_multiset(sharded_df["text", "shard"])
    )
    assert (
        set(shards_per_text.values()) == {1}
        and len(to_multiset(sharded_df.select("shard"))) == 16
    )


def test_empty_corpus_returns_no_rows_and_cleans_up_temp_dirs(spark, tmp_path):
    write_corpus(spark, tmp_path, [])

    def run_pipeline():
        sharded_df = corpus_pipeline.run(spark, str(tmp_path))
        assert sharded_df.collect() == []
        return sharded_df

    with pytest.warns(UserWarning, match="too few labelled"):
        assert_cleans_up_temp_dirs(spark, run_pipeline)
