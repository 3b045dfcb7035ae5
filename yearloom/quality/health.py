"""Year-level data quality checks for tables whose source sheet is no longer available."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.functions.cells import INT_MAX, INT_MIN
from yearloom.functions.years import valid_year_or_null

HEALTH_FLAGS = "bad_year", "zeroed", "repeated", "partial", "overflowed"


def check_year_health(df: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Return row, zero, null and clamped counts per year, plus the :data:`HEALTH_FLAGS` columns.

    Rows without a four-digit year are grouped under a null year and flagged ``bad_year``.
    Every load stores one row per reporting unit, so healthy years have similar row counts, and
    ``usual_rows`` is their median. A year is ``repeated`` or ``partial`` if its row count is above
    or below the median by more than the relative ``tolerance``. It is ``zeroed`` if every figure
    is 0 or null, and ``overflowed`` if any figure equals the minimum or maximum int value.
    """
    figure = F.col("figure")
    row_count = F.col("row_count")
    median_rows = F.col("usual_rows")
    has_valid_year = F.col("year").isNotNull()
    year_stats_df = df.groupBy(valid_year_or_null().alias("year")).agg(
        F.count("*").alias("row_count"),
        F.count_if(figure == 0).alias("zeros"),
        F.count_if(figure.isNull()).alias("nulls"),
        F.count_if(figure.isin(INT_MIN, INT_MAX)).alias("clamped"),
    )
    # There are at most 10,001 year groups, so collecting them into one row is safe.
    summary_df = year_stats_df.agg(
        F.collect_list(F.struct(*year_stats_df.columns)).alias("years"),
        F.median(F.when(has_valid_year, row_count)).alias("usual_rows"),
    )
    flags = (
        ~has_valid_year,
        F.col("zeros") + F.col("nulls") == row_count,
        has_valid_year & (row_count > (1 + tolerance) * median_rows),
        has_valid_year & (row_count < (1 - tolerance) * median_rows),
        F.col("clamped") > 0,
    )
    return summary_df.select(F.inline("years"), "usual_rows").withColumns(
        dict(zip(HEALTH_FLAGS, flags))
    )
