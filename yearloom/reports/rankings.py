"""Label rankings within each year.

There are few years and very many labels, so a window partitioned by year would concentrate the
work in a few tasks. Instead, labels with the same total are aggregated into one row, and running
sums over those rows are computed in buckets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.operators.ordered import (
    SLICE_COLUMN,
    descending_log_bucket,
    with_running_sums,
)
from yearloom.operators.skew import broadcast_or_salted_join
from yearloom.reports.trends import compute_label_totals
from yearloom.sources.storage import materialize, scratch_folder


def get_top_labels(df: DataFrame, places: int = 10) -> DataFrame:
    """Return each year's labels up to rank ``places``, including ties, with their prior-year rank."""

    def join_ranks(label_totals_df: DataFrame, rank_lookup_df: DataFrame) -> DataFrame:
        # The join key is skewed: most labels have small totals, so many share the same value.
        return broadcast_or_salted_join(
            label_totals_df, rank_lookup_df, ["year", "total"], ["label"]
        ).dropna(subset="rank")

    rank = (F.col("labels_above") + 1).cast("int").alias("rank")
    next_year = F.try_add("year", F.lit(1)).alias("year")
    with scratch_folder(df.sparkSession) as scratch_dir:
        totals_df = materialize(compute_label_totals(df), scratch_dir)
        ranks_df = materialize(
            _cumulative_totals(totals_df).select("year", "total", rank), scratch_dir
        )
        # Safe to broadcast: at most ``places`` distinct totals per year pass the filter.
        top_ranks_df = F.broadcast(ranks_df.filter(F.col("rank") <= places))
        top_df = materialize(
            totals_df.join(top_ranks_df, ["year", "total"]), scratch_dir
        )
        previous_keys_df = top_df.select(
            "label", F.try_subtract("year", F.lit(1)).alias("year")
        )
        previous_df = join_ranks(
            totals_df.join(previous_keys_df, ["year", "label"], "left_semi"), ranks_df
        )
        previous_df = previous_df.select(
            "label", next_year, F.col("rank").alias("previous_rank")
        )
        return materialize(top_df.join(previous_df, ["year", "label"], "left"))


def compute_concentration(df: DataFrame) -> DataFrame:
    """Count the top labels needed to reach 50% and 80% of each year's sum of positive totals."""
    with scratch_folder(df.sparkSession) as scratch_dir:
        cumulative_df = _cumulative_totals(
            compute_label_totals(df).filter(F.col("total") > 0)
        )
        cumulative_df = materialize(cumulative_df.drop(SLICE_COLUMN), scratch_dir)
        year_totals_df = cumulative_df.groupBy("year").agg(
            F.sum(F.col("total") * F.col("labels")).alias("whole")
        )
        return materialize(
            cumulative_df.join(year_totals_df, "year")
            .groupBy("year")
            .agg(
                F.sum("labels").alias("labels"),
                F.max("whole").alias("total"),
                (F.max("total") / F.max("whole")).alias("top_share"),
                F.min(_labels_to_reach_share(Fraction(1, 2))).alias("labels_for_half"),
                F.min(_labels_to_reach_share(Fraction(4, 5))).alias("labels_for_80"),
            )
        )


def _cumulative_totals(totals_df: DataFrame) -> DataFrame:
    """Count ``labels`` per year and total, adding the count and sum of all higher-ranked labels."""
    label_counts_df = totals_df.groupBy("year", "total").agg(
        F.count("*").alias("labels")
    )
    sum_exprs = {
        "labels_above": F.col("labels"),
        "sum_above": F.col("labels") * F.col("total"),
    }
    bucketed_df = label_counts_df.withColumn(
        SLICE_COLUMN, descending_log_bucket(F.col("total"))
    )
    return with_running_sums(bucketed_df, ["year"], F.desc("total"), sum_exprs)


def _labels_to_reach_share(share: Fraction) -> Column:
    """Return the number of top labels needed to reach ``share``, or null unless this row reaches it."""
    scaled_shortfall = (
        F.col("whole") * share.numerator - F.col("sum_above") * share.denominator
    )
    scaled_total = F.col("total") * share.denominator
    labels_needed = F.call_function(
        "div", scaled_shortfall + scaled_total - 1, scaled_total
    )
    return F.when(
        labels_needed.between(1, F.col("labels")), F.col("labels_above") + labels_needed
    )
