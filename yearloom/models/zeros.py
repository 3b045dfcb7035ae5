"""Distinguish zero-filled missing values from true zeros using only the filled figures.

True zeros tend to occur among small figures, whereas gaps can occur anywhere and are more common
at the ends of a row. The model is trained on sheets that still distinguish the two, and can then
classify figures whose source sheet is no longer available.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.functions.numbers import row_mean, row_non_null_count
from yearloom.functions.once import add_columns_once
from yearloom.functions.years import year_array
from yearloom.sources.sheets import Sheet
from yearloom.sources.storage import materialize, scratch_folder

FEATURE_COLUMNS = (
    "mean_level",
    "lowest_level",
    "nearest_level",
    "zero_share",
    "all_zero",
    "at_an_end",
)


@dataclass(frozen=True)
class GapModel:
    """A logistic regression model over :data:`FEATURE_COLUMNS`.

    The default weights assume only that a zero is more likely a gap in a row of larger figures.
    """

    weights: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    intercept: float = -1.0

    @classmethod
    def fit(cls, training_df: DataFrame) -> GapModel:
        """Train on ``was_gap`` labels; warn and return the default model if a class is missing."""
        if training_df.select("was_gap").distinct().count() < 2:
            warnings.warn(
                "gaps or true zeros are absent: the model stays untrained", stacklevel=2
            )
            return cls()
        labelled_df = training_df.select(
            array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"),
            F.col("was_gap").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-3).fit(labelled_df)
        return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)

    def probability(self) -> Column:
        """Return the predicted probability that a zero was a gap, given its feature columns."""
        score = sum(
            weight * F.col(feature)
            for weight, feature in zip(self.weights, FEATURE_COLUMNS, strict=True)
        )
        return 1 / (1 + F.exp(-score - self.intercept))


def extract_zero_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per zero in ``columns``, with its column ``index`` and :data:`FEATURE_COLUMNS`.

    ``columns`` must hold the zero-filled figures in year order.
    """
    level_exprs = {
        f"level_{name}": F.expr(f"log1p(abs(double(nullif({name}, 0))))")
        for name in columns
    }
    level_columns = list(level_exprs)
    df = add_columns_once(df.filter(F.lit(0).isin(*map(F.col, columns))), **level_exprs)
    df = add_columns_once(
        df,
        mean_level=row_mean(level_columns),
        lowest_level=F.array_min(F.array(*level_columns)),
        zero_share=1 - row_non_null_count(level_columns) / len(columns),
    )
    df = add_columns_once(df, forward=_forward_fill(level_columns))
    df = add_columns_once(df, backward=_forward_fill(level_columns[::-1]))
    cells_df = df.select("*", F.posexplode(F.array(*columns)).alias("index", "figure"))
    prev_level = F.get("forward", "index")
    next_level = F.get("backward", len(columns) - 1 - F.col("index"))
    zeros_df = cells_df.filter(F.col("figure") == 0).withColumns(
        {
            "nearest_level": F.least(prev_level, next_level),
            "all_zero": prev_level.isNull() & next_level.isNull(),
            "at_an_end": prev_level.isNull() | next_level.isNull(),
        }
    )
    features_df = zeros_df.withColumns(
        {name: F.zeroifnull(F.col(name).cast("double")) for name in FEATURE_COLUMNS}
    )
    return features_df.drop("figure", "forward", "backward", *level_exprs)


def classify_zeros(sheet: Sheet, from_year: int) -> DataFrame:
    """Train on the zeros before ``from_year`` and score those from that year onward.

    Returns ``sl_no, year, was_gap, gap_probability``. The ground truth ``was_gap`` is included for
    comparison and is not an input to the prediction.
    """
    year_columns = sheet.year_names
    filled_df = (
        sheet.counts()
        .withColumn("gaps", F.array(*map(F.isnull, year_columns)))
        .fillna(0, year_columns)
    )
    zeros_df = extract_zero_features(filled_df, year_columns).select(
        "sl_no",
        F.get(year_array(sheet.years), "index").alias("year"),
        F.get("gaps", "index").alias("was_gap"),
        *FEATURE_COLUMNS,
    )
    with scratch_folder(zeros_df.sparkSession) as scratch:
        zeros_df = materialize(zeros_df, scratch)
        gap_probability = GapModel.fit(
            zeros_df.filter(F.col("year") < from_year)
        ).probability()
        scored_df = zeros_df.filter(F.col("year") >= from_year).withColumn(
            "gap_probability", gap_probability
        )
        return materialize(scored_df.drop(*FEATURE_COLUMNS))


def _forward_fill(columns: list[str]) -> Column:
    """Return the columns as an array, replacing each null with the previous non-null value."""
    fill_exprs = (
        f"coalesce({', '.join(columns[index::-1])})" for index in range(len(columns))
    )
    return F.expr(f"array({', '.join(fill_exprs)})")
