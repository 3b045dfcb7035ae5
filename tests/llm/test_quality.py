"""Test rule statistics against a Python reference and the isolation forest on held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    prose,
    split_words,
)
from tests.support import to_multiset
from yearloom.frames import create_small_df
from yearloom.llm import quality
from yearloom.llm.forest import IsolationForest
from yearloom.llm.queries import quality_verdicts, read_table

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_rule_statistics_match_reference_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a b c",
        "a b c",
        "a b c d a b c",
        *map(prose, range(9)),
    ]
    actual_df = quality.compute_rule_statistics(documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert sorted(to_multiset(actual_df)) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_forest_rejects_low_quality_docs_not_covered_by_rules_or_labels(spark):
    clean_docs = [(doc_id, prose(doc_id)) for doc_id in range(300)]
    # Two kinds of synthetic low-quality documents. Only the table-like ones are labelled.
    table_docs = [
        (doc_id, prose(doc_id).replace(" ", " | ")) for doc_id in range(300, 320)
    ]
    hex_docs = [
        (doc_id, prose(doc_id, letters="0123456789ABCDEF#"))
        for doc_id in range(320, 340)
    ]
    edge_case_docs = [
        (None, prose(1)),
        (1, prose(1)),
        (400, LONG_TEXT),
        (401, None),
        (402, prose(7, 49)),
    ]
    labels = (
        [(doc_id, 1) for doc_id in range(250)]
        + [(doc_id, 0) for doc_id, _ in table_docs]
        + [(5, None), (None, 0)]
    )
    docs_df = make_documents_df(
        spark, clean_docs + table_docs + hex_docs + edge_case_docs
    )
    filtered_df = quality.drop_low_quality(docs_df, make_labels_df(spark, labels * 2))
    assert to_multiset(filtered_df) == to_multiset(
        make_documents_df(spark, clean_docs + edge_case_docs[:3])
    )


def test_predictions_match_held_out_labels(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    stats_df = quality.compute_rule_statistics(
        read_table(spark, medium_dir, "documents")
    )
    model = quality.fit_quality_model(stats_df, labels_df.filter(~is_held_out))
    scored_df = quality.score_quality(stats_df, model).filter(
        is_held_out & ~F.col("base_failed")
    )
    keep_rates_df = (
        scored_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rate_by_label = dict(keep_rates_df.collect())
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_fixed_rules_override_forest(spark, small_dir):
    verdicts = quality_verdicts(spark, small_dir).collect()
    assert {row.kept for row in verdicts} == {True, False}
    for row in verdicts:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


@pytest.mark.parametrize(
    ("count", "warning"),
    [(0, "only the fixed"), (3, "only the fixed"), (60, "default threshold")],
)
def test_warns_and_keeps_clean_documents_without_labels(spark, count, warning):
    docs_df = documents(spark, map(prose, range(count)))
    with pytest.warns(UserWarning, match=warning):
        assert (
            quality.drop_low_quality(docs_df, make_labels_df(spark, [])).count()
            == count
        )


def test_anomaly_score_increases_with_distance_from_training_data():
    training_data = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest.grow(
        training_data, trees=50, rows_per_tree=128, seed=0, resolution=0.1
    )
    scores = forest.scores(
        np.array([[distance, 0, 0] for distance in (0, 2, 5, 50)], float)
    )
    assert scores[0] < 0.5 and (np.diff(scores) > 0).all()


def test_constant_feature_flags_only_large_deviations():
    forest = IsolationForest.grow(
        np.ones((40, 1)), 5, rows_per_tree=16, seed=0, resolution=0.1
    )
    scores = forest.scores(np.array([[1.0], [1.001], [9.0]]))
    assert scores == pytest.approx([0.5, 0.5, 0.86], abs=0.01)
