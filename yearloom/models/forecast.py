"""Forecast each row's next count as a baseline for validating a newly delivered year."""

from __future__ import annotations

import math
import warnings

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.frames import has_rows
from yearloom.functions.numbers import row_median
from yearloom.functions.once import add_columns_once, convert_columns_once
from yearloom.models.levels import to_count_scale, get_valid_counts
from yearloom.sources.sheets import Sheet

# A count that differs from its row's median by more than 4x is probably a typo and is clamped.
_MAX_LOG_DEVIATION = math.log(4)
_RIDGE_PENALTY = 1e-4


def forecast_last_year(sheet: Sheet) -> DataFrame:
    """Forecast the latest year from earlier ones; return ``sl_no, year, last_count, actual, forecast``.

    A linear autoregression is trained on each row's lag features to predict its log-scale change
    into the second-to-last year, then applied one year later. The latest year is held out and only
    reported alongside the forecast. Rows with no valid earlier count are dropped. If the
    second-to-last year has no training examples, an earlier year is used as the target. If no year
    has any, the forecast falls back to the last count and a warning is issued.
    """
    *history_cols, holdout_col = sheet.year_names
    counts = get_valid_counts(sheet)
    last_count = F.coalesce(*reversed(history_cols), F.lit(None).cast("int"))
    df = counts.withColumn("last_count", last_count).dropna(subset="last_count")
    candidate_models = (
        _fit_autoregression(counts, history_cols[:end])
        for end in range(len(history_cols), 1, -1)
    )
    if model := next(filter(None, candidate_models), None):
        drift, weights = model
        df, lag_features, latest_level = _with_lag_features(
            df, history_cols, len(weights)
        )
        delta = sum(
            (weight * lag for weight, lag in zip(weights, lag_features)), F.lit(drift)
        )
        df = df.withColumn("level", latest_level + _clamp_level(delta, F.lit(0.0)))
        forecast = to_count_scale(F.col("level"))
    else:
        warnings.warn(
            "no row has two counts to learn from: the last count stands", stacklevel=2
        )
        forecast = F.col("last_count").cast("double")
    return df.select(
        "sl_no",
        F.lit(sheet.years[-1]).alias("year"),
        "last_count",
        F.col(holdout_col).alias("actual"),
        forecast.alias("forecast"),
    )


def _fit_autoregression(
    counts: DataFrame, year_cols: list[str]
) -> tuple[float, list[float]] | None:
    """Fit a drift and lag weights that predict the log-scale change into the last of ``year_cols``.

    Returns None if there are no training examples. A single year of history has no lag features,
    so in that case only the drift (the mean change) is estimated.
    """
    *history_cols, target_col = year_cols
    training_df = counts.dropna(subset=target_col).dropna("all", subset=history_cols)
    if not has_rows(training_df):
        return None
    df, lag_features, latest_level = _with_lag_features(
        training_df, history_cols, len(history_cols) - 1
    )
    delta = F.log1p(target_col) - latest_level
    if not lag_features:
        return df.agg(F.avg(_clamp_level(delta, F.lit(0.0)))).first()[0], []
    examples = df.select(
        array_to_vector(F.array(*lag_features)).alias("features"), delta.alias("label")
    )
    # Unlike LinearRegression, this estimator does not rescan the training data for a summary.
    regression = GeneralizedLinearRegression(
        regParam=_RIDGE_PENALTY, fitIntercept=False
    )
    return 0.0, regression.fit(examples).coefficients.toArray().tolist()


def _with_lag_features(
    df: DataFrame, history_cols: list[str], num_lags: int
) -> tuple[DataFrame, list[Column], Column]:
    """Return the DataFrame with level columns added, its lag features, and the latest level.

    The features are the ``num_lags`` preceding levels minus the latest level. Missing counts are
    forward-filled, or backfilled if there is no earlier count.
    """
    levels = {
        f"level_{index}": F.expr(
            f"log1p(coalesce({', '.join(history_cols[index::-1])}, first_count))"
        )
        for index in range(len(history_cols) - num_lags - 1, len(history_cols))
    }
    df = add_columns_once(
        df.withColumn("first_count", F.coalesce(*history_cols)), **levels
    )
    df = df.withColumn("median", row_median(list(levels)))
    df = convert_columns_once(
        df, list(levels), lambda level: _clamp_level(level, F.col("median"))
    )
    *lagged_levels, latest_level = map(F.col, levels)
    return df, [level - latest_level for level in lagged_levels], latest_level


def _clamp_level(level: Column, center: Column) -> Column:
    return F.least(
        F.greatest(level, center - _MAX_LOG_DEVIATION), center + _MAX_LOG_DEVIATION
    )
