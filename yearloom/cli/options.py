"""Shared CLI options and the context that resolves them to a lake, sheet and tables.

A command is a function that takes a :class:`Run` and returns its result. Each command
module registers its commands in ``COMMANDS`` as tuples of the function and its option groups.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from yearloom.datasets import DATASETS, Dataset, dataset_named
from yearloom.functions.cells import count_of, mended_count
from yearloom.sources.lake import Lake
from yearloom.sources.sheets import Sheet, read_sheet
from yearloom.sources.warehouse import (
    CatalogTable,
    ConnectorTable,
    PartitionedTable,
    Table,
)

Outcome = dict[str, Any]
OptionAdder = Callable[[ArgumentParser], object]

_SHARED_LOCATION_ERROR = (
    "each dataset needs its own place: start a value with DATASET=, or use {dataset}"
)


class UsageError(ValueError):
    """Raised when command-line options are invalid or incompatible."""


class CheckFailed(RuntimeError):
    """Raised when a command runs to completion but a data quality check fails."""

    def __init__(self, message: str, outcome: Outcome) -> None:
        super().__init__(message)
        self.outcome = outcome


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed arguments for one command invocation."""

    spark: SparkSession
    args: Namespace

    @property
    def dataset(self) -> Dataset:
        """The dataset selected by ``--dataset``."""
        return dataset_named(self.args.dataset)

    @property
    def lake(self) -> Lake:
        """The data lake configured by the command's options."""
        args = self.args
        folders, tables = self._one_each(args.folder), self._one_each(
            vars(args).get("table", [])
        )
        return Lake(self.spark, args.lake, args.multiline, folders, tables)

    @property
    def reading(self) -> dict[str, Any]:
        """The cell parser and null fill value, as keyword arguments for a job."""
        cell_parser = mended_count if self.args.mend_cells else count_of
        return {"read_cell": cell_parser, "fill": None if self.args.keep_nulls else 0}

    def sheet(self) -> Sheet:
        """Read the wide-format sheet."""
        args = self.args
        return read_sheet(
            self.spark, args.sheet, self.dataset, args.multiline, args.partial_years
        )

    def table(self) -> Table:
        """Return the warehouse table for the selected dataset."""
        return self._table(self.dataset, self.args.staging)

    def partitioned_table(self) -> PartitionedTable:
        """Return the warehouse table, requiring that it supports overwriting year partitions."""
        table = self.table()
        if not isinstance(table, PartitionedTable):
            raise UsageError("a table behind a connector can only be appended to")
        return table

    def tables(self) -> list[Table]:
        """Return the warehouse tables of all datasets, for jobs that do their own staging."""
        tables = [self._table(dataset) for dataset in DATASETS]
        connector_options = [
            table.options for table in tables if isinstance(table, ConnectorTable)
        ]
        if any(connector_options.count(options) > 1 for options in connector_options):
            raise UsageError(_SHARED_LOCATION_ERROR)
        return tables

    def _table(self, dataset: Dataset, staging_path: str | None = None) -> Table:
        args = self.args
        options = dict(
            map(_parse_key_value, _filter_values_for_dataset(dataset, args.option))
        )
        if name := self._one_each(args.catalog_table).get(dataset.name):
            return CatalogTable(
                self.spark, dataset, name, args.format or "parquet", options
            )
        if args.format:
            absent_pattern = args.absent_pattern
            return ConnectorTable(
                self.spark, dataset, args.format, options, staging_path, absent_pattern
            )
        if options:
            raise UsageError("--option needs --format or --catalog-table")
        return self.lake.table(dataset)

    def _one_each(self, values: Sequence[str]) -> dict[str, str]:
        """Map each of the command's datasets to the last option value that applies to it, if any."""
        datasets = [self.dataset] if "dataset" in self.args else DATASETS
        value_by_dataset = {
            ds.name: value
            for ds in datasets
            for value in _filter_values_for_dataset(ds, values)
        }
        if len(set(value_by_dataset.values())) < len(value_by_dataset):
            raise UsageError(_SHARED_LOCATION_ERROR)
        return value_by_dataset


def collect_records(report_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small report, such as one row per year or column, to the driver as dicts."""
    return [row.asDict(recursive=True) for row in report_df.collect()]


def option(name: str, **kwargs: Any) -> OptionAdder:
    """Return a function that adds a single option, passing ``kwargs`` to ``add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


def flag(name: str, help_text: str) -> OptionAdder:
    """Return a function that adds a boolean flag."""
    return option(name, action="store_true", help=help_text)


def lake_options(parser: ArgumentParser) -> None:
    """Add options for the lake's zone locations and multiline CSV parsing."""
    parser.add_argument(
        "--lake", required=True, help="root of the zones: a path or URI"
    )
    _add_per_dataset_option(
        parser, "--folder", "PATH", "folder of the zones; by default the dataset's name"
    )
    flag("--multiline", "let quoted CSV fields hold line ends")(parser)


def dataset_options(parser: ArgumentParser) -> None:
    """Add the lake options and ``--dataset``."""
    lake_options(parser)
    parser.add_argument(
        "--dataset", required=True, choices=[dataset.name for dataset in DATASETS]
    )


def sheet_options(parser: ArgumentParser) -> None:
    """Add options for the lake, the dataset and its wide-format sheet."""
    dataset_options(parser)
    parser.add_argument(
        "--sheet", required=True, help="wide CSV file, or folder of such files"
    )
    flag("--partial-years", "accept years that only some of the sheet's files have")(
        parser
    )


def reading_options(parser: ArgumentParser) -> None:
    """Add cell parsing options. Checks and repairs must use the same settings as the load."""
    flag("--mend-cells", "read 1,012 and 12* as numbers instead of as gaps")(parser)
    flag("--keep-nulls", "let gaps be null instead of 0")(parser)


def table_options(parser: ArgumentParser) -> None:
    """Add options that locate and configure the warehouse tables."""
    group = parser.add_argument_group(
        "warehouse table",
        "By default a folder in the lake. A value that starts with DATASET= holds for that dataset "
        "alone. {dataset} is the dataset's name, with _ for -.",
    )
    _add_per_dataset_option(group, "--table", "PATH", "folder of a Parquet table")
    _add_per_dataset_option(
        group, "--catalog-table", "NAME", "a table in the session's catalog"
    )
    group.add_argument(
        "--format", help="a Spark connector, or the format of a new catalog table"
    )
    _add_per_dataset_option(
        group, "--option", "KEY=VALUE", "an option of the connector or format"
    )
    group.add_argument(
        "--staging", help="URI under which rows wait for the connector or audit"
    )
    group.add_argument(
        "--absent-pattern",
        default=ConnectorTable.absent_pattern,
        help="regular expression for the connector's error that the table does not exist",
    )


def stream_options(parser: ArgumentParser) -> None:
    """Add the trigger interval option for streaming jobs."""
    parser.add_argument(
        "--every", help='keep running, such as "1 minute"; else catch up and stop'
    )


def _add_per_dataset_option(
    parser: Any, name: str, value_name: str, help_text: str
) -> None:
    metavar = f"[DATASET=]{value_name}"
    parser.add_argument(
        name, action="append", default=[], metavar=metavar, help=help_text
    )


def _filter_values_for_dataset(
    dataset: Dataset, values: Sequence[str]
) -> Iterator[str]:
    """Yield the option values that are scoped to this dataset or have no dataset prefix."""
    for value in values:
        prefix, separator, scoped_value = value.partition("=")
        if not separator or prefix not in (ds.name for ds in DATASETS):
            yield dataset.filled_in(value)
        elif prefix == dataset.name:
            yield scoped_value


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise UsageError("an option is written as KEY=VALUE")
    return key, value
