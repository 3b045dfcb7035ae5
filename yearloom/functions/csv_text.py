"""Parse CSV text stored in a string column.

``from_csv`` requires a single schema for all rows and does not report a row's field count, but
each input file has its own header. These expressions split the text into arrays instead.
Quoted fields may contain commas, line breaks and doubled quotes. A quote that does not enclose a
whole field is treated as a literal character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_LINE_END_PATTERN = r"(?:\r?\n|\z)"
_FIELD_PATTERN = (
    rf"(?:{_QUOTED_FIELD_PATTERN}(?=,|{_LINE_END_PATTERN})|(?:[^,\r\n]++|\r(?!\n))*+)"
)
_SKIP_BLANK_LINES_PATTERN = r"(?: *+\r?\n)*+(?! *+\z)"
_RECORD_PATTERN = (
    rf"\G(?:\A\uFEFF)?+{_SKIP_BLANK_LINES_PATTERN}"
    rf'(?>([^"\r\n]++|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+){_LINE_END_PATTERN})'
)
_MAX_INT = 2**31 - 1


def header_record(content: Column) -> Column:
    """Extract the first non-blank record without its BOM or line ending; null if there is none."""
    return F.nullif(F.regexp_extract(content, _RECORD_PATTERN, 1), F.lit(""))


def has_data_records(content: Column) -> Column:
    """Check whether a non-blank record follows the header."""
    return content.rlike(rf"\A{_RECORD_PATTERN}{_SKIP_BLANK_LINES_PATTERN}")


def data_records(content: Column) -> Column:
    """Extract the non-blank records after the header as an array."""
    return F.slice(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1), 2, _MAX_INT - 2
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Read them with :func:`get_field` or :func:`field_text`."""
    terminated = F.concat(record, F.lit(","))
    return F.when(
        record.contains('"'),
        F.regexp_extract_all(
            terminated, F.lit(rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
        ),
    ).otherwise(F.split(record, ","))


def field_text(field: Column) -> Column:
    """Unquote a field; null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), F.lit(None))
        .when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def get_field(fields: Column, index: Column | int) -> Column:
    """Return the unquoted field at a zero-based index; null if it is missing or empty."""
    return field_text(F.get(fields, index))
