"""Per-year control totals for verifying that two locations hold the same rows without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Summing a hash in 16-bit chunks avoids overflow and is much cheaper than a single decimal sum.
_HASH_BIT_OFFSETS = range(0, 64, 16)


@dataclass(frozen=True)
class Tally:
    """Control totals for one year: row count, sum of figures and checksum.

    The checksum is the sum of a 64-bit hash of every row. It ignores row order but is sensitive to
    duplicates, and detects figures that moved between labels even if the total is unchanged.
    ``gaps`` counts the missing values; once they are filled, only the source can provide it.
    """

    rows: int = 0
    total: int = 0
    checksum: int = 0
    gaps: int = field(default=0, compare=False)


class YearsNotLanded(RuntimeError):
    """Raised when some years were not written completely; ``years`` lists them."""

    def __init__(self, location: str, years: list[int]) -> None:
        super().__init__(
            f"{location} does not hold the expected rows for the years {years}"
        )
        self.years = years


def tally_years(rows: DataFrame, fill: int | None = None) -> dict[int, Tally]:
    """Tally ``year, label, figure`` rows of a known set of years, reading nulls as ``fill``."""
    sums = (F.expr(f"sum({expr})") for expr in _sum_expressions("figure"))
    metrics_df = rows.withColumns(_metric_columns("label", "figure", fill))
    totals = metrics_df.groupBy("year").agg(*sums).collect()
    sorted_totals = sorted(totals, key=lambda row: (row.year is None, row.year))
    return {year: _build_tally(*sums) for year, *sums in sorted_totals}


def observe_years(
    rows: DataFrame,
    label: Column,
    figures: Mapping[int, Column],
    has_year: Callable[[Column], Column],
    fill: int | None = None,
) -> tuple[DataFrame, Callable[[], dict[int, Tally]]]:
    """Return the rows with an observation attached, and a function to get tallies after the write.

    A row contributes to each year for which ``has_year`` is true, using that year's column in
    ``figures``. Observations do not support grouping, so every year's aggregates are evaluated for
    every row: observe the wide rows, not the exploded cells.

    Do not shuffle before writing: Spark counts metrics exactly once only in a job's final stage.
    """

    def build_year_sums(year: int) -> Column:
        sums = (
            f"sum(if(_has{year}, {expr}, NULL))"
            for expr in _sum_expressions(f"_figure{year}")
        )
        return F.expr(f"array({', '.join(sums)})").alias(str(year))

    def get_tallies() -> dict[int, Tally]:
        return {
            int(year): _build_tally(*sums)
            for year, sums in observation.get.items()
            if sums[0]
        }

    input_cols = {"_label": label}
    metric_cols = {}
    observation = Observation()
    for year, figure in figures.items():
        input_cols |= {f"_has{year}": has_year(F.lit(year)), f"_figure{year}": figure}
        metric_cols |= _metric_columns("_label", f"_figure{year}", fill)
    metrics_df = rows.withColumns(input_cols).withColumns(metric_cols)
    return (
        metrics_df.observe(observation, *map(build_year_sums, sorted(figures))).drop(
            *input_cols, *metric_cols
        ),
        get_tallies,
    )


def find_mismatched_years(
    expected: Mapping[int, Tally], actual: Mapping[int, Tally]
) -> list[int]:
    """Return the expected years whose actual tally is missing or different, in ascending order."""
    return sorted(year for year, tally in expected.items() if actual.get(year) != tally)


def verify_written_years(
    expected: Mapping[int, Tally], rows: DataFrame, location: str
) -> dict[int, Tally]:
    """Tally the rows written to ``location`` and raise unless every expected year matches."""
    actual = tally_years(rows)
    if mismatched_years := find_mismatched_years(expected, actual):
        raise YearsNotLanded(location, mismatched_years)
    return actual


def _metric_columns(
    label_col: str, figure_col: str, fill: int | None
) -> dict[str, Column]:
    filled = F.coalesce(F.col(figure_col), F.lit(fill).cast("int"))
    row_hash = F.xxhash64(F.col(label_col).isNull(), label_col, filled)
    return {f"_filled_{figure_col}": filled, f"_hash_{figure_col}": row_hash}


def _sum_expressions(figure_col: str) -> list[str]:
    """Return the SQL expressions to sum for a figure column and its :func:`_metric_columns`."""
    hash_chunks = (
        f"shiftright(_hash_{figure_col}, {offset}) & 65535"
        for offset in _HASH_BIT_OFFSETS
    )
    return ["1", f"_filled_{figure_col}", f"int({figure_col} IS NULL)", *hash_chunks]


def _build_tally(rows: int, total: int | None, gaps: int, *chunk_sums: int) -> Tally:
    return Tally(
        rows,
        total or 0,
        sum(chunk << offset for chunk, offset in zip(chunk_sums, _HASH_BIT_OFFSETS)),
        gaps,
    )
