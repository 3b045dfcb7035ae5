"""Tests for approximate aggregations and sampling, checked against exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import to_multiset, make_long_df, read_table, make_sheet
from yearloom import ACCIDENTS
from yearloom.quality.anomalies import sample_cells
from yearloom.queries import audits, estimates
from yearloom.queries.tables import TableReader
from yearloom.reports import sketches


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def by_year(data_dir: str, column: str) -> dict[int, list]:
    values = defaultdict(list)
    for row in read_table(data_dir, "stored_accidents"):
        if row["year"] is not None and row[column] is not None:
            values[row["year"]].append(row[column])
    return values


def test_yearly_and_cumulative_distinct_counts_are_within_tolerance(spark, data_dir):
    labels = by_year(data_dir, "state_ut")
    seen_labels = set()
    actual = sorted(estimates.approx_distinct_states(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (year, len(labels[year])) for year in sorted(labels)
    ]
    for row in actual:
        seen_labels.update(labels[row.year])
        exact_counts = len(set(labels[row.year])), len(seen_labels)
        assert (row.states, row.states_to_date) == pytest.approx(exact_counts, rel=0.03)


def test_new_year_is_merged_with_stored_sketches(spark, tmp_path):
    sketches.store_label_sketches(
        make_long_df(spark, [(2020, "a", 1), (2020, "", 1)]), str(tmp_path)
    )
    new_year_df = make_long_df(spark, [(2021, "a", 1), (2021, "b", 1)] * 2)
    sketches_df = sketches.store_label_sketches(new_year_df, str(tmp_path))
    assert to_multiset(sketches.estimate_distinct_labels(sketches_df)) == to_multiset(
        [(2020, 2, 2, 2), (2021, 4, 2, 3)]
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_year = by_year(data_dir, "accident")
    actual = estimates.approx_accident_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (year, len(values_by_year[year])) for year in values_by_year
    )
    for row in actual:
        values = np.array(values_by_year[row.year])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.001
                <= quantile
                <= (values <= estimate).mean() + 0.001
            )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        row["state_ut"] for row in read_table(data_dir, "stored_accidents")
    )
    del counts[None]
    threshold = counts.total() / 100
    actual = dict(estimates.approx_heavy_labels(spark, data_dir).collect())
    assert {
        label for label, count in counts.items() if count >= threshold
    } <= actual.keys()
    for label, estimate in actual.items():
        assert counts[label] >= threshold / 2 >= abs(estimate - counts[label])


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    label_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 295000 THEN 'late' ELSE string(id) END"
    df = spark.range(300_000, numPartitions=6).selectExpr(f"{label_expr} AS label")
    actual = dict(sketches.find_heavy_hitters(df, share=0.01).collect())
    assert actual == pytest.approx({"hot": 100_000, "late": 3_333}, abs=600)


def test_sample_matches_source_cells_and_is_evenly_distributed(spark, data_dir):
    rows = {row["sl_no"]: row for row in read_table(data_dir, "accident_sheet")}
    sample = audits.audit_sample_per_year(spark, data_dir).collect()
    assert len({cell[:2] for cell in sample}) == len(sample) == 14 * min(len(rows), 200)
    for year, sl_no, label, cell in sample:
        assert (label, cell) == (rows[sl_no]["states_uts"], rows[sl_no][f"y{year}"])
    quartiles = {sl_no: 4 * i // len(rows) for i, sl_no in enumerate(sorted(rows))}
    for count in Counter(quartiles[cell.sl_no] for cell in sample).values():
        assert 0.2 <= count / len(sample) <= 0.3


def test_sample_depends_on_seed_and_year_but_not_partitioning(spark, small_dir):
    sheet = TableReader(spark, small_dir).sheet(ACCIDENTS)
    sample = to_multiset(sample_cells(sheet, 20))
    assert sample == to_multiset(
        sample_cells(sheet.with_frame(sheet.frame.repartition(7)), 20)
    )
    assert sample != to_multiset(sample_cells(sheet, 20, seed=1))
    assert len({sl_no for _, sl_no, _, _ in sample}) > 150


def test_sample_has_requested_size_despite_duplicate_serial_numbers(spark):
    sheet = make_sheet(spark, range(2015, 2025), [("a", *["1"] * 10)] * 2000)
    same_serial_df = sheet.frame.selectExpr("7L AS sl_no", "* EXCEPT (sl_no)")
    assert sample_cells(sheet.with_frame(same_serial_df), 5).count() == 50
