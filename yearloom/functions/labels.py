"""Column expressions for labels. Loads preserve labels as entered; only reports normalize them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(label: Column) -> Column:
    """Convert an empty label to null, matching a CSV round trip, which cannot distinguish the two."""
    return F.nullif(label, F.lit(""))


def folded(label: Column) -> Column:
    """Lowercase the label, collapse repeated spaces and trim it; null if the result is empty."""
    return null_if_empty(F.trim(F.regexp_replace(F.lower(label), " {2,}", " ")))
