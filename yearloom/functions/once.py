"""Evaluate expensive column expressions once per row, however often they are referenced downstream.

When Spark pushes a filter below ``withColumn``, it inlines the column's expression at every
reference, so the same line would be parsed several times. Filters on a generator's output are not
pushed below it, while filters on the other columns are still pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The JVM does not compile overly long generated methods, so wide rows are converted in batches.
_COLUMNS_PER_STEP = 14


def add_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, evaluating each once per row."""
    return rows.select("*", _wrap_in_generator(columns))


def convert_columns_once(
    rows: DataFrame, column_names: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to each named column. Converted columns move to the end, in the order given."""
    for start in range(0, len(column_names), _COLUMNS_PER_STEP):
        batch = {
            name: convert(F.col(name))
            for name in column_names[start : start + _COLUMNS_PER_STEP]
        }
        rows = rows.select(
            *(name for name in rows.columns if name not in batch),
            _wrap_in_generator(batch),
        )
    return rows


def _wrap_in_generator(columns: dict[str, Column]) -> Column:
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
