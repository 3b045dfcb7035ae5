"""Wide-format sheets: a serial number, a label, then one column per year."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yearloom.datasets import Dataset
from yearloom.frames import column_named
from yearloom.functions.cells import CellParser, count_of, filled_count, whole_number
from yearloom.functions.labels import null_if_empty
from yearloom.functions.once import convert_columns_once
from yearloom.functions.years import year_array, find_year_positions
from yearloom.operators.tally import Tally, observe_years
from yearloom.session import with_concurrent_writers
from yearloom.sources import csv_files

SERIAL_HEADER = "Sl. No."

# The JVM does not JIT-compile methods above this size, which Spark would generate for wide rows.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class UnusableSheet(ValueError):
    """Raised when a header has no label or year column, or the files have different years."""


@dataclass(frozen=True)
class Sheet:
    """A wide-format DataFrame and the column metadata parsed from its header.

    Years are always inferred from the header, so a new year needs no code or config change.
    The DataFrame is opened lazily, because most monthly runs never need it.
    If the files do not all have the same years, ``parts`` holds one sheet per layout, and
    ``open_frame`` includes each row's part index as ``csv_files.LAYOUT_ID_COLUMN``.
    """

    dataset: Dataset
    open_frame: Callable[[], DataFrame]
    serial_column: str
    label_column: str
    year_columns: Mapping[int, str]
    parts: tuple[Sheet, ...] = ()

    def __post_init__(self) -> None:
        if not self.year_columns:
            raise UnusableSheet(f"the sheet of {self.dataset.name} has no year column")

    @classmethod
    def of(cls, df: DataFrame, dataset: Dataset, year_prefix: str = "") -> Sheet:
        """Create a sheet from a DataFrame whose first two columns are serial number and label."""
        columns = df.columns
        year_columns = {
            year: columns[i]
            for year, i in find_year_positions(columns, year_prefix).items()
        }
        return cls(dataset, lambda: df, columns[0], columns[1], year_columns)

    def with_frame(self, df: DataFrame) -> Sheet:
        """Return a sheet with the same header and different data, such as corrected rows."""
        return replace(self, open_frame=lambda: df, parts=())

    @cached_property
    def frame(self) -> DataFrame:
        """The wide-format DataFrame."""
        return (
            self._opened.drop(csv_files.LAYOUT_ID_COLUMN)
            if self.parts
            else self._opened
        )

    @cached_property
    def _opened(self) -> DataFrame:
        return self.open_frame()

    @property
    def years(self) -> list[int]:
        """The available years, in ascending order."""
        return sorted(self.year_columns)

    @property
    def year_names(self) -> list[str]:
        """Normalized column names for :attr:`years`, independent of the header."""
        return [f"y{year}" for year in self.years]

    @property
    def serial(self) -> Column:
        """The serial number column, aliased to ``sl_no``."""
        return column_named(self.serial_column).alias("sl_no")

    @property
    def label(self) -> Column:
        """The raw label column, aliased to ``label``."""
        return column_named(self.label_column).alias("label")

    def cell(self, year: int) -> Column:
        """Return the year's column cast to string."""
        return column_named(self.year_columns[year]).cast("string")

    def cell_array(self) -> Column:
        """Return an array of a row's cells in the order of :attr:`years`."""
        return F.array(*map(self.cell, self.years))

    def counts(self) -> DataFrame:
        """Return ``sl_no, label`` and each cell as a nullable count, named by :attr:`year_names`."""
        cells = (
            self.cell(year).alias(name)
            for year, name in zip(self.years, self.year_names)
        )
        text_df = self.frame.select(self.serial, self.label, *cells)
        return convert_columns_once(text_df, self.year_names, count_of)

    def cells(self, years: Iterable[int] | None = None) -> DataFrame:
        """Unpivot to ``sl_no, year, label, cell``, keeping null cells and duplicate rows.

        Years are selected before the unpivot. Spark would not push a later filter down through
        it, and would read and explode every column.
        """
        selected_years = self.years if years is None else sorted(years)
        serial = self.serial
        if self.parts:
            selected_years = sorted(set(selected_years) & set(self.years))
            serial = self._by_part(lambda part: part.serial).alias("sl_no")
        if not selected_years:
            return self.cells(self.years[:1]).limit(0)
        cells = F.posexplode(F.array(*map(self.cell, selected_years))).alias(
            "_index", "_cell"
        )
        year = F.get(year_array(selected_years), "_index")
        if self.parts:
            long_df = self._opened.select(
                serial, self.label, csv_files.LAYOUT_ID_COLUMN, cells
            )
            long_df = long_df.filter(self._has_year(year))
        else:
            long_df = self._opened.select(serial, self.label, cells)
        return long_df.select(
            "sl_no", year.alias("year"), "label", F.col("_cell").alias("cell")
        )

    def read_cells(
        self, years: Iterable[int] | None, parse_cell: CellParser
    ) -> DataFrame:
        """Return :meth:`cells` with a parsed ``figure`` column and empty labels set to null."""
        parsed_columns = {
            "label": null_if_empty(F.col("label")),
            "figure": parse_cell(F.col("cell")),
        }
        return self.cells(years).withColumns(parsed_columns)

    def observed_cells(
        self, years: Collection[int], parse_cell: CellParser, fill_value: int | None
    ) -> tuple[DataFrame, Callable[[], dict[int, Tally]]]:
        """Return :meth:`read_cells` for a write partitioned by year, and a getter for its tallies.

        Call the getter after the write. Tallies are observed before the unpivot, so each cell is
        evaluated only against the aggregates for its own year.
        """
        required = [
            self.label_column,
            csv_files.LAYOUT_ID_COLUMN,
            *map(self.year_columns.get, years),
        ]
        required += [sheet.serial_column for sheet in (self, *self.parts)]
        unused = (
            name
            for name in self._opened.columns
            if name.lower() not in map(str.lower, required)
        )
        pruned_df = with_concurrent_writers(
            self._opened.drop(*unused), _CODEGEN_SETTINGS
        )
        label = null_if_empty(column_named(self.label_column))
        figures = {year: parse_cell(self.cell(year)) for year in years}
        observed_df, get_tallies = observe_years(
            pruned_df, label, figures, self._has_year, fill_value
        )
        return (
            replace(self, open_frame=lambda: observed_df).read_cells(years, parse_cell),
            get_tallies,
        )

    def figures(
        self, years: Iterable[int] | None = None, parse_cell: CellParser = filled_count
    ) -> DataFrame:
        """The ``year, label, figure`` rows that a load of these years stores."""
        return self.read_cells(years, parse_cell).select("year", "label", "figure")

    def typed(self) -> DataFrame:
        """Return the sheet with a string label and each year parsed as a nullable integer."""
        return self.frame.select(
            column_named(self.serial_column),
            column_named(self.label_column),
            *(
                whole_number(self.cell(year)).alias(self.year_columns[year])
                for year in self.years
            ),
        )

    def _by_part(self, get_column: Callable[[Sheet], Column]) -> Column:
        return F.get(F.array(*map(get_column, self.parts)), csv_files.LAYOUT_ID_COLUMN)

    def _has_year(self, year: Column) -> Column:
        """Return whether the header of the row's source file contains the year."""
        if not self.parts:
            return F.lit(True)
        return F.array_contains(
            self._by_part(lambda part: year_array(part.years)), year
        )


def read_sheet(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    multiline: bool = False,
    partial_years: bool = False,
) -> Sheet:
    """Read a wide-format CSV sheet from a file or folder, using each file's own header.

    If a year is duplicated, its first column is used. Line breaks in quoted fields require
    ``multiline``, because two stray quotes are indistinguishable from such a field. All files must
    have the same years unless ``partial_years`` is set: a year is loaded only once, so files that
    add it later would be missed.
    """
    layouts = csv_files.read_layouts(spark, path, multiline)
    years = {year for layout in layouts for year in find_year_positions(layout.header)}
    for layout in layouts:
        if dataset.label_header not in layout.names:
            raise UnusableSheet(
                f"{layout.first_file} has no column {dataset.label_header!r}"
            )
        if not partial_years and (
            missing := years - find_year_positions(layout.header).keys()
        ):
            raise UnusableSheet(
                f"{layout.first_file} lacks {sorted(missing)}, unlike other files"
            )
    if not years:
        raise UnusableSheet(f"{path} has no year column")
    first, *others = (
        layout for layout in layouts if find_year_positions(layout.header)
    )
    parts = [_sheet_from_layout(layout, dataset) for layout in (first, *others)]
    years_differ = any(set(part.years) != years for part in parts)

    def open_frame() -> DataFrame:
        df = first.read(*others)
        return df if years_differ else df.drop(csv_files.LAYOUT_ID_COLUMN)

    return replace(
        parts[0],
        open_frame=open_frame,
        year_columns={
            year: name for part in parts for year, name in part.year_columns.items()
        },
        parts=tuple(parts) if years_differ else (),
    )


def write_sheet(sheet: Sheet, path: str) -> bool:
    """Write a sheet to a new folder as wide-format CSV, with the headers the source offices use.

    Returns whether any field contains a line break, in which case the output must be read with
    ``multiline``.
    """
    headers = {
        sheet.serial_column: SERIAL_HEADER,
        sheet.label_column: sheet.dataset.label_header,
    }
    headers.update({name: f"{year:04d}" for year, name in sheet.year_columns.items()})
    names = [headers.get(name, name) for name in sheet.frame.columns]
    observation = Observation()
    row_text = F.concat_ws("", *map(column_named, sheet.frame.columns))
    multiline_count = F.count_if(
        row_text.contains("\n") | row_text.contains("\r")
    ).alias("broken")
    sheet.frame.observe(observation, multiline_count).toDF(*names).write.options(
        **csv_files.CSV_DIALECT
    ).csv(path)
    return observation.get["broken"] > 0 or any(
        "\n" in name or "\r" in name for name in names
    )


def _sheet_from_layout(layout: csv_files.CsvLayout, dataset: Dataset) -> Sheet:
    columns = layout.names
    year_columns = {
        year: columns[i] for year, i in find_year_positions(layout.header).items()
    }
    serial_column = SERIAL_HEADER if SERIAL_HEADER in columns else columns[0]
    return Sheet(
        dataset, layout.read, serial_column, dataset.label_header, year_columns
    )
