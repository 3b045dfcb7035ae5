"""Parse years in headers and fields. A year is exactly four ASCII digits."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_PATTERN = "[0-9]{4}"
FIRST_YEAR, LAST_YEAR = 0, 9999


def is_year(text: Column) -> Column:
    """Check whether the text is a year; rejects ``2020.1``, ``20201``, ``2020-21`` and padded values."""
    return text.rlike(rf"\A{YEAR_PATTERN}\z")


def year_of(text: Column) -> Column:
    """Parse the text as an int year; null if it is not a year."""
    return F.when(is_year(text), text.try_cast("int"))


def valid_year_or_null() -> Column:
    """Return the ``year`` column, with values outside 0 to 9999 replaced by null."""
    return F.when(F.col("year").between(FIRST_YEAR, LAST_YEAR), F.col("year"))


def year_array(years: Iterable[int]) -> Column:
    """Build an ``array<int>`` literal from the years."""
    return F.expr(f"array({', '.join(f'{year:d}' for year in years)})").cast(
        "array<int>"
    )


def years_by_dataset(years: Mapping[str, Iterable[int]]) -> Column:
    """Look up the sorted years for each row's ``dataset``; null if it is not in the mapping."""
    year_arrays = (
        year_array(sorted(dataset_years)) for dataset_years in years.values()
    )
    return F.map_from_arrays(F.lit(list(years)), F.array(*year_arrays))[
        F.col("dataset")
    ]


def find_year_positions(header: Sequence[str], prefix: str = "") -> dict[int, int]:
    """Map each year in a header to the index of its first column, in ascending year order."""
    positions: dict[int, int] = {}
    for position, name in enumerate(header):
        if match := re.fullmatch(f"{re.escape(prefix)}({YEAR_PATTERN})", name):
            positions.setdefault(int(match[1]), position)
    return dict(sorted(positions.items()))
