"""Approximate aggregations, fuzzy label matching and model-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearloom.datasets import ACCIDENTS
from yearloom.models.forecast import forecast_last_year
from yearloom.models.imputation import impute_missing_counts
from yearloom.models.shapes import cluster_shapes
from yearloom.models.zeros import classify_zeros
from yearloom.operators.spelling import group_spelling_variants
from yearloom.queries.tables import TableReader, create_lake
from yearloom.reports import breakdowns, sketches


def approx_distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the table's per-year and cumulative distinct counts of state labels.

    One small sketch is stored per year, and both counts are derived from the sketches alone. The
    standard error is under 1 percent.
    """
    stored_df = TableReader(spark, data_dir).stored(ACCIDENTS)
    sketches_df = sketches.store_label_sketches(
        stored_df, create_lake(spark).path("label_sketches")
    )
    return sketches.estimate_distinct_labels(sketches_df).toDF(
        "year", "row_count", "states", "states_to_date"
    )


def approx_accident_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each year's stored accident figures.

    Each estimate is an actual figure from that year, with a relative rank error of at most 0.001.
    No sort is required.
    """
    stored_df = TableReader(spark, data_dir).stored(ACCIDENTS)
    return sketches.estimate_percentiles(
        stored_df, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_heavy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the state labels that account for at least 1 percent of the table's rows.

    These hot keys would skew a join or a rewrite. The result may include false positives with a
    share of at least 0.5 percent.
    """
    return ACCIDENTS.rename(
        sketches.find_heavy_hitters(
            TableReader(spark, data_dir).stored(ACCIDENTS), 0.01
        )
    )


def label_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a state to a canonical one using transitive fuzzy matching.

    Spellings are grouped if a chain of single-character insertions, deletions or substitutions
    connects them, ignoring case and whitespace. The most frequent spelling is canonical.
    """
    sheet = TableReader(spark, data_dir).sheet(ACCIDENTS)
    return ACCIDENTS.rename(group_spelling_variants(sheet.frame.select(sheet.label)))


def canonical_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each state's yearly accidents, including those stored under a misspelt name.

    Spellings are grouped as in :func:`label_spelling_groups`; ``spellings`` is the number of
    variants seen in that year.
    """
    return ACCIDENTS.rename(
        breakdowns.compute_canonical_totals(
            TableReader(spark, data_dir).stored(ACCIDENTS)
        )
    )


def impute_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the accident sheet's missing values, as an alternative to filling them with zero.

    Each estimate combines a row effect with a year effect. Negative and implausibly large counts
    are also treated as missing.
    """
    return impute_missing_counts(TableReader(spark, data_dir).sheet(ACCIDENTS))


def forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sheet row's latest year from earlier years, alongside the reported value.

    A reported figure that is far from its forecast should be reviewed. ``last_count`` is the
    naive baseline forecast.
    """
    return forecast_last_year(TableReader(spark, data_dir).sheet(ACCIDENTS))


def cluster_trend_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the states into five clusters by accident trend shape, independent of scale.

    ``distance`` measures how atypical a state is within its cluster. States with an unreported
    year are excluded.
    """
    return ACCIDENTS.rename(
        cluster_shapes(TableReader(spark, data_dir).sheet(ACCIDENTS), clusters=5)
    )


def classify_filled_zeros(
    spark: SparkSession, data_dir: str, from_year: int = 2022
) -> DataFrame:
    """Predict the probability that each zero from ``from_year`` on is a filled missing value.

    The model is trained on the earlier years and uses only zero-filled figures, as it would for a
    table whose sheet is no longer available. ``was_gap`` is the ground truth for evaluation.
    """
    return classify_zeros(TableReader(spark, data_dir).sheet(ACCIDENTS), from_year)
