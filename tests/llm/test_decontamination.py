"""Test the prefix-filtered join against a brute-force sliding-window search."""

from __future__ import annotations

import math
import random
import re

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    lowercase_ascii,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset
from yearloom.frames import create_small_df
from yearloom.llm.decontamination import drop_contaminated, find_contamination
from yearloom.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


def meets_containment(passage, window, containment):
    ngram_size = min(len(window), 3)
    starts = range(len(window) - ngram_size + 1)
    num_shared = sum(
        passage[i : i + ngram_size] == window[i : i + ngram_size] for i in starts
    )
    return num_shared >= math.ceil(containment * len(starts))


def reference_contamination(text, items, containment):
    """Return the word count, matched word positions and matching benchmark item IDs."""
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_normalized_words(item)
        for window in filter(
            None, (item[i : i + 10] for i in range(max(len(item) - 9, 1)))
        ):
            for start in range(len(words) - len(window) + 1):
                if meets_containment(
                    words[start : start + len(window)], window, containment
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def collect_contamination(report_df):
    rows = sorted(report_df.collect(), key=lambda row: row.doc_id)
    hit_positions = [
        [i for start, end in row.spans for i in range(start, end)] for row in rows
    ]
    assert [row.n_hit for row in rows] == list(map(len, hit_positions))
    return [
        (row.n_words, positions, row.item_ids)
        for row, positions in zip(rows, hit_positions)
    ]


@pytest.mark.parametrize("containment", [1.0, 0.625])
def test_hits_match_brute_force_search(spark, containment):
    rng = random.Random(1)

    def generate_text(num_words):
        return " ".join(rng.choices(["ab", "AB,", "é", "É"], [5, 5, 8, 1], k=num_words))

    items = [(item_id, generate_text(rng.randint(6, 14))) for item_id in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "two words"),
        (22, "two words"),
        (None, "Word"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        items[0][1],
        *(generate_text(rng.randrange(80)) for _ in range(60)),
    ]
    docs = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    actual = collect_contamination(
        find_contamination(docs, benchmark_df, containment=containment)
    )
    assert actual == [
        reference_contamination(text, items, containment) for text in texts
    ]


def test_finds_passage_at_end_of_long_text_but_not_across_documents(spark):
    item_words = prose(1, 12).split()
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[9:]),
        f"{LONG_TEXT} {' '.join(item_words[1:]).upper()}",
    ]
    report_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [(7, prose(1, 12))])
    )
    hit_positions = list(range(250_000, 250_011))
    assert collect_contamination(report_df) == [
        (9, [], []),
        (3, [], []),
        (250_011, hit_positions, ["7"]),
    ]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    clean_rows = [(1, prose(2)), (1, prose(2)), (None, prose(3)), (4, None)]
    contaminated_rows = [(1, prose(1)), (None, prose(1)), (None, prose(1))]
    benchmark_df = make_benchmark_df(spark, [(0, prose(1)[:200])])
    result_df = drop_contaminated(
        make_documents_df(spark, clean_rows + contaminated_rows), benchmark_df
    )
    assert to_multiset(result_df) == to_multiset(make_documents_df(spark, clean_rows))


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a b")]), (["a b"], [])])
def test_handles_empty_documents_or_benchmark(spark, texts, items):
    report_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_contamination(report_df) == [(2, [], [])] * len(texts)


def test_sample_corpus_matches_reference_sql(spark, small_dir):
    report_df = benchmark_contamination(spark, small_dir)
    assert_matches_sql(report_df, BENCHMARK_CONTAMINATION_SQL, small_dir)
    assert report_df.filter("contaminated").count() > 0
