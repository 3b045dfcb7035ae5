"""Convert between counts and the log scale used by the models.

Reporting units range from a handful of accidents a year to tens of thousands, and their changes
are multiplicative. The models therefore operate on *levels*, defined as ``ln(1 + count)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.functions.cells import usable
from yearloom.functions.once import convert_columns_once
from yearloom.sources.sheets import Sheet


def get_valid_counts(sheet: Sheet) -> DataFrame:
    """Return the sheet's counts with negative or implausible values nulled out for modeling."""
    return convert_columns_once(sheet.counts(), sheet.year_names, usable)


def compute_row_levels(sheet: Sheet) -> DataFrame:
    """Return the sheet's valid counts transformed with ``log1p``."""
    return convert_columns_once(
        sheet.counts(), sheet.year_names, lambda count: F.log1p(usable(count))
    )


def to_count_scale(level: Column) -> Column:
    """Convert a level back to a count, clamping negative results to 0."""
    return F.when(level < 0, 0.0).otherwise(F.expm1(level))
