"""Row-wise aggregations over a small number of values. Nulls are ignored.

These use plain columns where possible: Spark generates code for those, but interprets array lambdas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euclid's algorithm needs at most this many steps for two 64-bit numbers.
_MAX_GCD_STEPS = 92


def row_non_null_count(column_names: Sequence[str]) -> Column:
    """Count the non-null values across the columns."""
    return F.expr(" + ".join(f"int(`{name}` IS NOT NULL)" for name in column_names))


def row_mean(column_names: Sequence[str]) -> Column:
    """Compute the mean across the columns; null if all are null."""
    total = F.expr(" + ".join(f"coalesce(`{name}`, 0D)" for name in column_names))
    return F.try_divide(total, row_non_null_count(column_names))


def row_median(column_names: Sequence[str]) -> Column:
    """Compute the exact median across the columns as a double; null if all are null."""
    # Replace nulls with infinity so Spark can sort the array without boxing its elements.
    coalesced_sql = ", ".join(
        f"coalesce(`{name}`, double('Infinity'))" for name in column_names
    )
    sorted_values = F.expr(f"sort_array(array({coalesced_sql}))")
    count = row_non_null_count(column_names)
    lower, upper = (
        F.get(sorted_values, F.shiftright(end, 1)) for end in (count - 1, count)
    )
    return (lower + upper) / 2


def array_gcd(values: Column) -> Column:
    """Compute the greatest common divisor of an array of positive bigints."""
    return F.aggregate(values, F.lit(0).cast("bigint"), _gcd)


def _gcd(left: Column, right: Column) -> Column:
    def euclid_step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    steps = F.sequence(F.lit(1), F.lit(_MAX_GCD_STEPS))
    return F.when(left == 1, left).otherwise(
        F.aggregate(steps, F.array(left, right), euclid_step)[0]
    )
