"""Tests that validate the models against reference solutions and held-out data."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, reference_parse_count, read_table, make_sheet
from yearloom import ACCIDENTS
from yearloom.models.forecast import forecast_last_year
from yearloom.models.imputation import impute_missing_counts
from yearloom.models.shapes import cluster_shapes
from yearloom.models.zeros import classify_zeros
from yearloom.queries import estimates
from yearloom.queries.tables import TableReader

YEARS = list(range(2011, 2025))
REALISTIC_DIR_FIXTURES = ["small_dir", "medium_dir"]
ALL_DIR_FIXTURES = [*REALISTIC_DIR_FIXTURES, "awkward_dir", "empty_dir"]


def read_sheet_counts(data_dir: str) -> list[tuple[int, str | None, list[int | None]]]:
    return [
        (
            row["sl_no"],
            row["states_uts"],
            [reference_parse_count(row[f"y{year}"]) for year in YEARS],
        )
        for row in read_table(data_dir, "accident_sheet")
    ]


def usable(count: int | None) -> bool:
    return count is not None and 0 <= count <= 999_999


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_imputation_matches_direct_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_sheet_counts(data_dir)
    cells = [
        (row_idx, *cell)
        for row_idx, row in enumerate(rows)
        for cell in enumerate(row[2])
    ]
    observed = [cell for cell in cells if usable(cell[2])]
    design_matrix = np.zeros((len(observed), len(rows) + len(YEARS)))
    for obs_idx, (row_idx, year_idx, _) in enumerate(observed):
        design_matrix[obs_idx, [row_idx, len(rows) + year_idx]] = 1
    effects = np.linalg.lstsq(
        design_matrix, np.log1p([cell[2] for cell in observed]), rcond=None
    )[0]
    expected = {
        (rows[row_idx][0], YEARS[year_idx]): (
            max(np.expm1(effects[row_idx] + effects[len(rows) + year_idx]), 0)
            if any(map(usable, rows[row_idx][2]))
            else None
        )
        for row_idx, year_idx, count in cells
        if not usable(count)
    }
    result = estimates.impute_missing_cells(spark, data_dir).collect()
    assert len(result) == len(expected)
    assert {row[:2]: row.estimate for row in result} == pytest.approx(
        expected, abs=1e-6
    )


def test_does_not_impute_across_disconnected_years(spark):
    rows = [
        ("a", "1", "3", None, None),
        ("b", "4", None, None, None),
        ("c", None, None, "7", None),
    ]
    result = impute_missing_counts(make_sheet(spark, range(2018, 2022), rows)).collect()
    imputed = {row[:2]: row.estimate for row in result if row.estimate is not None}
    assert len(result) == 8
    assert imputed == pytest.approx({(2, 2019): 9.0})
    assert impute_missing_counts(make_sheet(spark, [2020], [])).collect() == []


@pytest.mark.parametrize("folder", ALL_DIR_FIXTURES)
def test_forecast_outperforms_last_value_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (sl_no, 2024, history[-1], counts[-1] if usable(counts[-1]) else None)
        for sl_no, _, counts in read_sheet_counts(data_dir)
        if (history := list(filter(usable, counts[:-1])))
    ]
    result = estimates.forecast_next_year(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in result) == to_multiset(expected)
    assert all(0 <= row.forecast < np.inf for row in result)
    if folder in REALISTIC_DIR_FIXTURES:
        baseline, actual, forecast = np.log1p(
            [row[2:] for row in result if row.actual is not None]
        ).T
        assert np.abs(forecast - actual).mean() < np.abs(baseline - actual).mean()


def test_held_out_year_does_not_leak_into_forecast(spark, small_dir):
    sheet = TableReader(spark, small_dir).sheet(ACCIDENTS)
    masked_sheet = sheet.with_frame(sheet.frame.withColumn("y2024", F.lit("NA")))
    original_forecasts, masked_forecasts = (
        dict(forecast_last_year(input_sheet).select("sl_no", "forecast").collect())
        for input_sheet in (sheet, masked_sheet)
    )
    assert original_forecasts == pytest.approx(masked_forecasts)


def test_forecast_handles_short_history(spark):
    short_sheet = make_sheet(spark, [2020, 2021, 2022], [("a", "9", "19", None)])
    assert forecast_last_year(short_sheet).first().forecast == pytest.approx(39)
    with pytest.warns(UserWarning, match="the last count stands"):
        forecast_df = forecast_last_year(
            make_sheet(spark, [2020, 2021], [("a", "9", "19")])
        )
    assert forecast_df.first().forecast == 9


@pytest.mark.filterwarnings("ignore:no row has two counts")
@pytest.mark.parametrize("years", [1, 2, 3, 4, 6])
def test_constant_series_has_constant_forecast(spark, years):
    sheet = make_sheet(spark, range(2020, 2020 + years), [("a", *["7"] * years)] * 3)
    forecasts = [row.forecast for row in forecast_last_year(sheet).collect()]
    assert forecasts == pytest.approx([7.0] * 3 if years > 1 else [])


@pytest.mark.parametrize("folder", ALL_DIR_FIXTURES)
def test_clusters_are_compact_and_labels_are_assigned_to_nearest_centroid(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    log_counts = defaultdict(lambda: [[] for _ in YEARS])
    for _, label, counts in read_sheet_counts(data_dir):
        for year_log_counts, count in zip(log_counts[label], counts):
            year_log_counts.extend([np.log1p(count)] if usable(count) else [])
    means = {
        name: list(map(np.mean, by_year))
        for name, by_year in log_counts.items()
        if name and all(by_year)
    }
    result = estimates.cluster_trend_shapes(spark, data_dir).collect()
    assert sorted(row.state_ut for row in result) == sorted(means)
    if result:
        shapes = np.array([means[row.state_ut] for row in result])
        shapes -= shapes.mean(axis=1, keepdims=True)
        cluster_ids, assignments = np.unique(
            [row.cluster_no for row in result], return_inverse=True
        )
        centroids = np.array(
            [shapes[assignments == idx].mean(axis=0) for idx in range(len(cluster_ids))]
        )
        distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(result)), assignments]
        assert set(cluster_ids) <= set(range(5))
        assert [row.distance for row in result] == pytest.approx(
            assigned_distances, abs=1e-9
        )
        assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
        assert (assigned_distances**2).sum() <= 0.6 * (
            (shapes - shapes.mean(axis=0)) ** 2
        ).sum()


def test_clustering_handles_fewer_shapes_than_clusters(spark):
    sheet = make_sheet(
        spark, [2020, 2021], [("a", "1", "1"), ("b", "5", "5"), ("c", "1", "NA")]
    )
    assert to_multiset(cluster_shapes(sheet)) == to_multiset(
        [("a", 0, 0.0), ("b", 0, 0.0)]
    )


@pytest.mark.parametrize("folder", ALL_DIR_FIXTURES)
def test_classifier_distinguishes_gaps_from_true_zeros(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (sl_no, year, count is None)
        for sl_no, _, counts in read_sheet_counts(data_dir)
        for year, count in zip(YEARS, counts)
        if year >= 2022 and not count
    ]
    result = estimates.classify_filled_zeros(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(expected)
    assert all(0 <= row.gap_probability <= 1 for row in result)
    if folder in REALISTIC_DIR_FIXTURES:
        gap_scores = np.array([row.gap_probability for row in result if row.was_gap])
        zero_scores = np.array(
            [row.gap_probability for row in result if not row.was_gap]
        )
        roc_auc = (np.sign(gap_scores[:, None] - zero_scores).mean() + 1) / 2
        assert roc_auc >= 0.85


def test_ground_truth_of_scored_years_does_not_leak_into_predictions(spark, small_dir):
    sheet = TableReader(spark, small_dir).sheet(ACCIDENTS)
    filled_sheet = sheet.with_frame(
        sheet.frame.replace("NA", "0", ["y2022", "y2023", "y2024"])
    )
    original_scores, filled_scores = (
        {
            row[:2]: row.gap_probability
            for row in classify_zeros(input_sheet, 2022).collect()
        }
        for input_sheet in (sheet, filled_sheet)
    )
    assert original_scores == pytest.approx(filled_scores)


def test_classifier_handles_perfect_separation_by_one_feature(spark):
    rows = [("large", "NA", "900", "NA"), ("small", "0", "1", "0")] * 3
    result = classify_zeros(make_sheet(spark, [2020, 2021, 2022], rows), 2022).collect()
    assert len(result) == 6
    assert all((row.gap_probability > 0.5) == row.was_gap for row in result)


def test_classifier_warns_when_training_data_has_no_gaps(spark):
    with pytest.warns(UserWarning, match="stays untrained"):
        classify_zeros(make_sheet(spark, [2021, 2022], [("a", "0", "0")]), 2022)
