"""Trends in the figures across years.

Rows are first aggregated to one total per label and year, so later per-label steps process at
most one row per year, however skewed the labels are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearloom.frames import union_all, drop_null_rows
from yearloom.functions.cells import usable
from yearloom.functions.once import add_columns_once
from yearloom.functions.years import year_array
from yearloom.sources.sheets import Sheet
from yearloom.sources.warehouse import years_held


def compute_label_totals(df: DataFrame) -> DataFrame:
    """Return ``year, label, total``, dropping rows with null keys and treating null figures as 0."""
    non_null_df = drop_null_rows(df, "year", "label")
    return non_null_df.groupBy("year", "label").agg(
        F.zeroifnull(F.sum("figure")).alias("total")
    )


def union_missing_years(stored: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the stored rows plus the sheet's rows for years that have not been loaded yet."""
    missing_years = set(sheet.years) - years_held(stored, sheet.years)
    return stored.unionByName(sheet.figures(missing_years))


def build_yearly_overview(
    accidents_df: DataFrame, fatalities_df: DataFrame
) -> DataFrame:
    """Return yearly accidents, deaths and deaths per 100 accidents, null where an input lacks the year."""
    combined_df = union_all(
        df.select("year", F.zeroifnull("figure").alias(name))
        for name, df in (("accidents", accidents_df), ("people_killed", fatalities_df))
    )
    totals_df = (
        combined_df.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.sum("accidents").alias("accidents"),
            F.sum("people_killed").alias("people_killed"),
        )
    )
    severity = F.try_divide(F.col("people_killed") * 100.0, F.col("accidents"))
    return totals_df.withColumn("killed_per_100", severity)


def compute_year_over_year(df: DataFrame) -> DataFrame:
    """Return each label's yearly total with its change, three-year moving average and running total.

    The windows use calendar-year ranges, so a missing year is a gap and is not skipped over.
    """
    label_window = Window.partitionBy("label").orderBy(F.col("year").cast("bigint"))
    previous_total = F.sum("total").over(label_window.rangeBetween(-1, -1))
    totals_df = compute_label_totals(df).withColumns(
        {
            "earlier": previous_total,
            "mean_3y": F.avg("total").over(label_window.rangeBetween(-2, 0)),
            "running_total": F.sum("total").over(label_window),
        }
    )
    change = F.col("total") - F.col("earlier")
    return totals_df.select(
        "label",
        "year",
        "total",
        change.alias("change"),
        F.try_divide(change * 100.0, F.col("earlier")).alias("change_pct"),
        "mean_3y",
        "running_total",
    )


def compute_matched_changes(sheet: Sheet) -> DataFrame:
    """Return the year-over-year percentage change for all rows and for matched rows only.

    A row is matched if it has a valid count in both calendar years. The wide sheet holds both
    counts in the same row, so no join is needed.
    """
    current, previous = F.col("now"), F.col("before")
    is_matched = usable(current).isNotNull() & usable(previous).isNotNull()
    exploded_df = add_columns_once(
        sheet.counts(), counts=F.array(*sheet.year_names)
    ).select("counts", F.posexplode("counts").alias("index", "now"))
    pairs_df = exploded_df.select(
        F.get(year_array(sheet.years), "index").alias("year"),
        "now",
        F.get("counts", F.col("index") - 1).alias("before"),
    )

    def change_pct(change: Column, base: Column) -> Column:
        return F.try_divide(F.sum(change) * 100.0, F.sum(base))

    delta = F.zeroifnull(current).cast("bigint") - F.zeroifnull(previous)
    return (
        pairs_df.filter((F.col("year") - 1).isin(sheet.years))
        .groupBy("year")
        .agg(
            F.count_if(is_matched).alias("matched_rows"),
            change_pct(delta, previous).alias("apparent_change_pct"),
            change_pct(F.when(is_matched, delta), F.when(is_matched, previous)).alias(
                "matched_change_pct"
            ),
        )
    )


def fit_trend_lines(df: DataFrame) -> DataFrame:
    """Return each label's peak year and a least-squares linear fit of its yearly totals."""
    peak = F.min(F.struct((-F.col("total")).alias("negated"), "year"))
    has_variance = F.min("total") < F.max("total")
    return (
        compute_label_totals(df)
        .groupBy("label")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            peak["year"].alias("peak_year"),
            F.max("total").alias("peak_total"),
            F.regr_slope("total", "year").alias("slope"),
            F.when(has_variance, F.regr_r2("total", "year")).alias("r_squared"),
        )
    )
