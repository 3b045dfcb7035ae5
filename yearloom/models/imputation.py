"""Impute a sheet's missing counts with a two-way (row and year) fixed-effects model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.functions.numbers import row_mean, row_non_null_count
from yearloom.functions.once import add_columns_once
from yearloom.functions.years import year_array
from yearloom.models.levels import compute_row_levels, to_count_scale
from yearloom.sources.sheets import Sheet


def impute_missing_counts(sheet: Sheet) -> DataFrame:
    """Return ``sl_no, year, estimate`` for every cell without a valid count.

    The model is ``level = row effect + year effect``, fitted by least squares. A row's effect is
    the mean of its levels minus their year effects, so it can be eliminated. That leaves one
    equation per year, which is solved exactly: the sheet is scanned twice, with no iteration and no
    shuffle of rows. The estimate is null if the row and the year are not connected by valid cells.
    """
    levels_df = compute_row_levels(sheet)
    year_cols = sheet.year_names
    effects, component_ids = _solve_year_effects(
        *_build_normal_equations(levels_df, year_cols)
    )
    year_effects = F.lit(effects)
    year_components = F.lit(component_ids)
    fitted = add_columns_once(
        levels_df.filter(row_non_null_count(year_cols) < len(year_cols)).withColumns(
            {name: F.col(name) - effect for name, effect in zip(year_cols, effects)}
        ),
        row_effect=row_mean(year_cols),
        linked_set=F.coalesce(
            *(
                F.when(F.isnotnull(name), component_id)
                for name, component_id in zip(year_cols, component_ids)
            )
        ),
    )
    cells = fitted.select(
        "sl_no",
        "row_effect",
        "linked_set",
        F.posexplode(F.array(*year_cols)).alias("index", "level"),
    )
    estimate = to_count_scale(F.col("row_effect") + F.get(year_effects, "index"))
    return cells.filter(F.col("level").isNull()).select(
        "sl_no",
        F.get(year_array(sheet.years), "index").alias("year"),
        F.when(F.col("linked_set") == F.get(year_components, "index"), estimate).alias(
            "estimate"
        ),
    )


def _build_normal_equations(
    levels_df: DataFrame, year_cols: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the year-by-year co-occurrence weights and each year's summed deviation from row means.

    Rows with the same missing-value pattern contribute the same weights, so they are pre-aggregated.
    """
    indicator_cols = [f"has_{name}" for name in year_cols]
    patterns = (
        add_columns_once(levels_df, mean=row_mean(year_cols))
        .groupBy(
            *(
                F.isnotnull(name).cast("int").alias(flag)
                for name, flag in zip(year_cols, indicator_cols)
            )
        )
        .agg(
            F.count("*").alias("rows"),
            F.array(*(F.sum(F.col(name) - F.col("mean")) for name in year_cols)).alias(
                "pulls"
            ),
        )
        .withColumn("weight", F.try_divide("rows", sum(map(F.col, indicator_cols))))
    )
    per_year = (
        patterns.select("*", F.posexplode("pulls").alias("index", "pull"))
        .filter(F.col("pull").isNotNull())
        .groupBy("index")
        .agg(
            F.sum("pull"),
            F.array(*(F.sum(F.col("weight") * F.col(flag)) for flag in indicator_cols)),
        )
    )
    num_years = len(year_cols)
    weights = np.zeros((num_years, num_years))
    deviations = np.zeros(num_years)
    for index, deviation, year_weights in per_year.collect():
        weights[index], deviations[index] = year_weights, deviation
    return weights, deviations


def _solve_year_effects(
    weights: np.ndarray, deviations: np.ndarray
) -> tuple[list[float], list[int]]:
    """Return each year's effect and connected component ID (the component's lowest year index).

    Only differences within a component are identifiable, so its earliest year's effect is fixed at 0.
    """
    num_years = len(deviations)
    reachable = (weights > 0) | np.eye(num_years, dtype=bool)
    for _ in range(num_years.bit_length()):
        reachable = reachable @ reachable
    component_ids = reachable.argmax(axis=1)
    free_indices = np.flatnonzero(component_ids != np.arange(num_years))
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects = np.zeros(num_years)
    effects[free_indices] = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], deviations[free_indices]
    )
    return effects.tolist(), component_ids.tolist()
