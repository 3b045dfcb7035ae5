"""Totals and shares aggregated at several grains for dashboard filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.datasets import ACCIDENTS, FATALITIES
from yearloom.frames import create_small_df, union_all, drop_null_rows
from yearloom.functions.labels import folded, null_if_empty
from yearloom.operators.skew import broadcast_or_salted_join, with_group_aggregates
from yearloom.operators.spelling import group_spelling_variants
from yearloom.reports.trends import compute_label_totals, build_yearly_overview
from yearloom.sources.storage import materialize


def compute_subtotals(df: DataFrame, label_name: str = "label") -> DataFrame:
    """Return row counts and totals at each ``grain``: year and label, year, label and overall."""
    grains = F.lit([f"year_{label_name}", "year", label_name, "all"])
    # A zero-count placeholder ensures that empty input still produces a grand total row.
    placeholder_df = create_small_df(df.sparkSession, [(0,)], "counted bigint")
    # The cube expands each input row into four, so pre-aggregate at the finest grain.
    measures = F.count("*").alias("counted"), F.sum("figure").alias("figure")
    cube = union_all([df.groupBy("year", "label").agg(*measures), placeholder_df]).cube(
        "year", "label"
    )
    totals_df = cube.agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("counted").alias("row_count"),
        F.zeroifnull(F.sum("figure")).alias("total"),
    )
    result_df = totals_df.select("grain", "year", "label", "row_count", "total")
    return result_df.filter((F.col("row_count") > 0) | (F.col("grain") == "all"))


def compute_label_shares(df: DataFrame) -> DataFrame:
    """Return each label's yearly ``figure`` and ``share``, normalizing case and whitespace."""
    raw_totals_df = _sum_by(df.filter(F.col("year").isNotNull()), "year", "label")
    normalized_df = _sum_by(
        raw_totals_df.withColumn("label", folded(F.col("label"))), "year", "label"
    )
    with_totals_df = with_group_aggregates(
        normalized_df, ["year"], "label", {"whole": (F.sum, F.col("figure"))}
    )
    return _with_share(with_totals_df)


def compute_canonical_totals(df: DataFrame) -> DataFrame:
    """Return yearly totals per canonical label, with the number of ``spellings`` merged into it."""
    non_null_df = drop_null_rows(df, "year", "label")
    canonical_df = group_spelling_variants(non_null_df).select("label", "canonical")
    return (
        compute_label_totals(non_null_df)
        .join(canonical_df, "label")
        .groupBy("year", F.col("canonical").alias("label"))
        .agg(F.count("*").alias("spellings"), F.sum("total").alias("total"))
    )


def build_dashboard_series(
    accidents_df: DataFrame, fatalities_df: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Build the road-safety dashboard series: ``chart, dataset, year, label, value, share``.

    ===================  ============================================  ========================
    chart                value                                         share
    ===================  ============================================  ========================
    ``by_year``          a dataset's total in a year                   of all its years
    ``by_label``         a state's or collision type's overall total   of the dataset
    ``by_year_label``    a state's or collision type's yearly total    of the dataset's year
    ``killed_per_100``   deaths per hundred accidents in a year        null
    ===================  ============================================  ========================

    Rows with a null year are dropped. Rows without a label are grouped under a null label.
    """
    combined_df = union_all(
        df.withColumn("dataset", F.lit(dataset.name))
        for dataset, df in ((ACCIDENTS, accidents_df), (FATALITIES, fatalities_df))
    )
    valid_year_df = combined_df.filter(F.col("year").isNotNull())
    cleaned_df = valid_year_df.withColumn("label", null_if_empty(F.col("label")))
    year_label_df = materialize(
        _sum_by(cleaned_df, "dataset", "year", "label"), scratch_dir
    )
    yearly_df = materialize(_sum_by(year_label_df, "dataset", "year"), scratch_dir)
    year_totals_df = yearly_df.withColumnRenamed("figure", "whole")
    # Safe to broadcast: one row per dataset.
    dataset_totals_df = F.broadcast(
        _sum_by(yearly_df, "dataset").withColumnRenamed("figure", "whole")
    )
    severity_df = build_yearly_overview(
        *(yearly_df.filter(F.col("dataset") == d.name) for d in (ACCIDENTS, FATALITIES))
    )
    charts = {
        "by_year_label": _with_share(
            broadcast_or_salted_join(
                year_label_df, year_totals_df, ["dataset", "year"], ["label"]
            )
        ),
        "by_label": _with_share(
            _sum_by(year_label_df, "dataset", "label").join(
                dataset_totals_df, "dataset"
            )
        ),
        "by_year": _with_share(yearly_df.join(dataset_totals_df, "dataset")),
        "killed_per_100": severity_df.select(
            "year", F.col("killed_per_100").alias("figure")
        ).dropna(),
    }
    series_df = union_all(
        chart_df.withColumn("chart", F.lit(name)) for name, chart_df in charts.items()
    )
    return series_df.select(
        "chart",
        "dataset",
        "year",
        "label",
        F.col("figure").cast("double").alias("value"),
        "share",
    )


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.zeroifnull(F.sum("figure")).alias("figure"))


def _with_share(df: DataFrame) -> DataFrame:
    return df.withColumn("share", F.try_divide("figure", "whole")).drop("whole")
