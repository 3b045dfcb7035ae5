"""Parse manually entered cell values as numbers.

There are three parsers, from lenient to strict:

=============  ================  ====================  ==================
cell           :func:`count_of`  :func:`whole_number`  :func:`strict_int`
=============  ================  ====================  ==================
``12``         12                12                    12
``" 12.0 "``   12                12                    null
``12.8``       12                null                  null
``4e9``        2147483647        null                  null
``NA``, text   null              null                  null
=============  ================  ====================  ==================

Each validates the cell against a regex before casting. Spark's casts alone accept more (``12d``,
``0x1p3``, ``inf``, tabs) and incur the cost of an exception for every cell they reject.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CellParser = Callable[[Column], Column]

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MAX_VALID_COUNT = 999_999

# Strings that spreadsheets and pandas use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,9}\z"
_SIGNED_INT_PATTERN = r"\A[+-]?[0-9]++\z"
_WHOLE_NUMBER_PATTERN = r"\A *+([+-]?[0-9]{1,18})(?:\.0*+)? *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity) *+\z"
)

# Accept both 1,234,567 and 12,34,567 digit grouping. Reject 1,5, which could be a decimal comma.
_COMMA_GROUPED_PATTERN = r"\A[0-9]{1,3}(?:,[0-9]{2,3}){0,8},[0-9]{3}\z"
_FULL_WIDTH_DIGITS = "".join(
    chr(ord("\N{FULLWIDTH DIGIT ZERO}") + digit) for digit in range(10)
)


def without_markers(cell: Column) -> Column:
    """Replace values that exactly match a null marker with null."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def is_integer(cell: Column) -> Column:
    """Check whether the cell consists only of an optional sign and ASCII digits."""
    return cell.rlike(_SIGNED_INT_PATTERN)


def is_number(cell: Column) -> Column:
    """Check whether the cell is an ASCII decimal number or ``Infinity``, ignoring surrounding spaces."""
    return cell.rlike(_DECIMAL_PATTERN)


def parse_number(cell: Column) -> Column:
    """Parse the cell as a double; null if it is not numeric. Never returns NaN."""
    return F.when(is_number(cell), cell.try_cast("double"))


def to_count(number: Column) -> Column:
    """Truncate a double toward zero and clamp it to the int range, regardless of ANSI mode."""
    return (
        F.when(number >= INT_MAX, INT_MAX)
        .when(number <= INT_MIN, INT_MIN)
        .otherwise(number.try_cast("int"))
    )


def count_of(cell: Column) -> Column:
    """Parse the cell as an int, truncated toward zero and clamped; null if it is not numeric."""
    clamped = F.least(
        F.greatest(cell.try_cast("double"), F.lit(INT_MIN)), F.lit(INT_MAX)
    )
    # Fast path: most cells are short unsigned integers, which need neither the full regex nor a double.
    return F.when(cell.rlike(_UNSIGNED_INT_PATTERN), cell.try_cast("int")).when(
        is_number(cell), clamped.try_cast("int")
    )


def filled_count(cell: Column) -> Column:
    """Parse the cell as a count, falling back to 0. This is the value that loads store by default."""
    return F.coalesce(count_of(cell), F.lit(0))


def with_fill_value(parser: CellParser, fill_value: int | None) -> CellParser:
    """Wrap ``parser`` to replace null results with ``fill_value``; ``None`` preserves nulls."""
    return lambda cell: F.coalesce(parser(cell), F.lit(fill_value).cast("int"))


def usable(count: Column) -> Column:
    """Replace counts that are negative or implausibly large for a reporting unit with null."""
    return F.when(count.between(0, MAX_VALID_COUNT), count)


def mended_count(cell: Column) -> Column:
    """Parse the cell like :func:`count_of`, but also accept unambiguous non-standard formats.

    These are digit grouping (``1,012``), footnote marks (``12*``), full-width digits, and ``nil`` for 0.
    """
    normalized = F.btrim(
        F.translate(cell, _FULL_WIDTH_DIGITS, "0123456789"), F.lit(" *")
    )
    cleaned = (
        F.when(normalized.isin("nil", "Nil", "NIL"), "0")
        .when(
            normalized.rlike(_COMMA_GROUPED_PATTERN), F.replace(normalized, F.lit(","))
        )
        .when(normalized.rlike(_UNSIGNED_INT_PATTERN), normalized)
    )
    return F.coalesce(count_of(cell), cleaned.try_cast("int"))


def whole_number(cell: Column) -> Column:
    """Parse the cell as a bigint if the conversion is lossless (``007``, ``7.0``); null otherwise."""
    return F.when(cell.rlike(_UNSIGNED_INT_PATTERN), cell.try_cast("bigint")).when(
        cell.rlike(_WHOLE_NUMBER_PATTERN),
        F.regexp_extract(cell, _WHOLE_NUMBER_PATTERN, 1).try_cast("bigint"),
    )


def strict_int(cell: Column) -> Column:
    """Parse the cell like a CSV reader with an integer schema: ``12.0`` and padded values become null."""
    return F.when(is_integer(cell), cell.try_cast("int"))
