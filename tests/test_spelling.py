"""Tests for grouping spelling variants, checked against a brute-force pairwise comparison.

The misspelled labels are synthetic.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.support import to_multiset, read_table
from yearloom.frames import create_small_df
from yearloom.operators.components import connected_components
from yearloom.operators.spelling import group_spelling_variants
from yearloom.queries.estimates import canonical_state_totals, label_spelling_groups


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(labels) -> list[tuple]:
    counts = Counter(label for label in labels if label and label.strip(" "))
    normalized = {
        label: re.sub(" +", " ", label.lower()).strip(" ") for label in counts
    }
    pairs = itertools.combinations(counts, 2)
    edges = [
        (a, b) for a, b in pairs if is_one_edit_apart(normalized[a], normalized[b])
    ]
    return [
        (
            label,
            counts[label],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for label, group in reference_components(counts, edges).items()
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_sheet_label_groups_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = [row["states_uts"] for row in read_table(data_dir, "accident_sheet")]
    assert to_multiset(label_spelling_groups(spark, data_dir)) == to_multiset(
        reference_groups(labels)
    )


def test_groups_match_reference_for_many_similar_labels(spark):
    rng, alphabet = random.Random(5), "ab\N{BUS}"
    labels = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 10))) for _ in range(400)
    ]
    actual_df = group_spelling_variants(
        create_small_df(spark, zip(labels), "label string")
    )
    assert to_multiset(actual_df) == to_multiset(reference_groups(labels))


def test_totals_are_aggregated_by_canonical_spelling(spark, awkward_dir):
    stored_rows = [
        tuple(row.values()) for row in read_table(awkward_dir, "stored_accidents")
    ]
    rows_with_year = [row for row in stored_rows if row[0] is not None]
    canonical = {
        group[0]: group[2]
        for group in reference_groups(label for _, label, _ in rows_with_year)
    }
    spellings, totals = defaultdict(set), Counter()
    for year, label, value in rows_with_year:
        if label in canonical:
            spellings[year, canonical[label]].add(label)
            totals[year, canonical[label]] += value or 0
    expected = [(*key, len(labels), totals[key]) for key, labels in spellings.items()]
    assert to_multiset(canonical_state_totals(spark, awkward_dir)) == to_multiset(
        expected
    )


def test_finds_connected_components_exceeding_in_memory_edge_limit(spark):
    nodes = random.Random(2).sample(range(10_000), 400)
    chain, star = nodes[:250], nodes[250:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)]
    actual_df = connected_components(
        create_small_df(spark, edges, "a int, b int"), edges_in_memory=40
    )
    roots = {
        node: min(group) for node, group in reference_components(nodes, edges).items()
    }
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
