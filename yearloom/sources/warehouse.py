"""Warehouse tables backed by Parquet folders, the catalog, or any Spark connector.

Jobs read and write ``year, label, figure`` rows; each table maps these to its dataset's column
names. Only one job may write to a table at a time.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.datasets import Dataset
from yearloom.frames import create_small_df
from yearloom.operators.tally import Tally, verify_written_years
from yearloom.session import with_concurrent_writers
from yearloom.sources import storage
from yearloom.sources.layout import repartition_by_year

YearListener = Callable[[int], None]


def years_held(rows: DataFrame, among: Collection[int] | None = None) -> set[int]:
    """Return the distinct non-null years in ``rows``, optionally restricted to ``among``."""
    year = F.col("year")
    predicate = year.isNotNull() if among is None else year.isin(list(among))
    return {
        row.year for row in rows.filter(predicate).select("year").distinct().collect()
    }


@dataclass(frozen=True)
class Table(ABC):
    """A long-format table for one dataset. A table that does not exist yet reads as empty."""

    spark: SparkSession
    dataset: Dataset

    @property
    def title(self) -> str:
        """The table's display name for messages."""
        return f"the table of {self.dataset.name}"

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the full table with its own column names."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if needed and leaving existing rows unchanged."""

    def rows(self, years: Iterable[int] | None = None) -> DataFrame:
        """The ``year, label, figure`` rows of the given years, or of the whole table."""
        table_df = self.read()
        filtered_df = (
            table_df
            if years is None
            else table_df.filter(F.col("year").isin(list(years)))
        )
        return self.dataset.from_table(filtered_df)

    def years(self, among: Collection[int] | None = None) -> set[int]:
        """Return the years present in the table, optionally restricted to ``among``."""
        return years_held(self.rows(among), among)

    def missing(self, source_years: Collection[int]) -> list[int]:
        """Return the source years that have no rows in the table, in ascending order."""
        return sorted(set(source_years) - self.years(source_years))

    def add_years(
        self,
        rows: DataFrame,
        tallies: Mapping[int, Tally],
        on_year: YearListener = lambda year: None,
    ) -> dict[int, Tally]:
        """Append complete years missing from the table, calling ``on_year`` as each is committed.

        Returns the tallies read back after the write, and fails if they differ from ``tallies``.
        """
        verify_written_years(tallies, rows, f"what is to enter {self.title}")
        self.append(rows)
        for year in sorted(tallies):
            on_year(year)
        return verify_written_years(tallies, self.rows(tallies), self.title)

    def _empty(self) -> DataFrame:
        return create_small_df(self.spark, [], self.dataset.schema)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by year, so that each year can be overwritten independently."""

    @abstractmethod
    def replace_years(self, rows: DataFrame) -> None:
        """Overwrite the year partitions present in ``rows``, which may be read from this table."""

    @abstractmethod
    def clear_year(self, year: int) -> None:
        """Delete all rows for a year."""


@dataclass(frozen=True)
class FolderTable(PartitionedTable):
    """Parquet with one folder per year. Years can be added whole and replaced one by one."""

    path: str

    def __post_init__(self) -> None:
        for name in storage.list_folder(self.spark, self.path):
            if not name.startswith(("year=", "_", ".")):
                raise ValueError(
                    f"{self.path} should have one folder per year, but holds {name}"
                )

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return self._empty()
        return self._scan(self.path)

    def rows(self, years: Iterable[int] | None = None) -> DataFrame:
        if years is None:
            return super().rows()
        folders = self.folders()
        paths = [folders[year] for year in years if year in folders]
        return self.dataset.from_table(self._scan(*paths) if paths else self._empty())

    def years(self, among: Collection[int] | None = None) -> set[int]:
        """Return the years present, using the folder listing without opening any data files."""
        return {
            year
            for year, folder in self.folders().items()
            if (among is None or year in among) and storage.has_data(self.spark, folder)
        }

    def append(self, rows: DataFrame) -> None:
        storage.append_writer(self.dataset.to_table(rows)).partitionBy("year").parquet(
            self.path
        )

    def add_years(
        self,
        rows: DataFrame,
        tallies: Mapping[int, Tally],
        on_year: YearListener = lambda year: None,
    ) -> dict[int, Tally]:
        """Stage and verify all years in a hidden folder, then commit each with a single rename.

        A partially visible year would be treated as loaded and never completed. If a year's folder
        was emptied manually to force a reload, it is replaced with a Spark partition overwrite.
        """
        with storage.scratch_folder(self.spark, self.path) as scratch:
            staging_table = FolderTable(
                self.spark, self.dataset, storage.join(scratch, "years")
            )
            staging_table.append(with_concurrent_writers(rows))
            written_tallies = verify_written_years(
                tallies, staging_table.rows(tallies), self.title
            )
            for year in sorted(tallies):
                staging_path, target_path = staging_table.folder(year), self.folder(
                    year
                )
                if storage.exists(self.spark, target_path) and not self.years([year]):
                    self.replace_years(staging_table.rows([year]))
                else:
                    storage.commit_folder(self.spark, staging_path, target_path)
                on_year(year)
        return written_tallies

    def replace_years(self, rows: DataFrame, files_per_year: int | None = None) -> None:
        """Overwrite the affected year partitions once all tasks finish; others are untouched."""
        repartitioned_df = repartition_by_year(
            self.dataset.to_table(rows), "year", files_per_year
        )
        storage.partition_overwrite_writer(repartitioned_df, "year").parquet(self.path)

    def clear_year(self, year: int) -> None:
        # An empty partitioned write leaves no file that could be mistaken for data.
        self._empty().write.parquet(
            self.folder(year), mode="overwrite", partitionBy="year"
        )

    def folder(self, year: int) -> str:
        """Return the partition path for a year."""
        return storage.join(self.path, f"year={year}")

    def folders(self) -> dict[int, str]:
        """Return the partition paths by year, excluding the null partition."""
        return storage.list_numbered_folders(self.spark, self.path, "year=")

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.dataset.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.dataset.columns)


@dataclass(frozen=True)
class CatalogTable(PartitionedTable):
    """A table in the session's catalog, such as ``statistics.accidents``.

    A new table is created in ``format`` and partitioned by year; an existing one keeps its layout.
    """

    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            return self._empty()
        return self.spark.table(self.name).select(*self.dataset.columns)

    def append(self, rows: DataFrame) -> None:
        output_df = self.dataset.to_table(rows)
        if self.spark.catalog.tableExists(self.name):
            output_df.select(self.spark.table(self.name).columns).write.insertInto(
                self.name
            )
        else:
            output_df.write.saveAsTable(
                self.name, self.format, partitionBy="year", **self.options
            )

    def replace_years(self, rows: DataFrame) -> None:
        """Overwrite one static partition at a time; all rows must have a non-null year.

        Spark rejects a static partition overwrite if the table is not partitioned by year, whereas
        a dynamic overwrite would silently truncate such a table.
        """
        if not self.spark.catalog.tableExists(self.name):
            self.append(rows)
            return
        with storage.scratch_folder(self.spark) as scratch:
            staging_table = FolderTable(
                self.spark, self.dataset, storage.join(scratch, "years")
            )
            staging_table.append(rows)
            for year in staging_table.folders():
                self._overwrite(year, self.dataset.to_table(staging_table.rows([year])))

    def clear_year(self, year: int) -> None:
        self._overwrite(year, self._empty())

    def _overwrite(self, year: int, df: DataFrame) -> None:
        partition = f"{self.name} PARTITION (year = {year})"
        partition_df = df.drop("year")
        self.spark.sql(
            f"INSERT OVERWRITE {partition} BY NAME TABLE {{fresh}}", fresh=partition_df
        )


@dataclass(frozen=True)
class ConnectorTable(Table):
    """A table accessed through a Spark data source, configured by format name and options.

    Options are passed to the connector unchanged. If ``staging`` is set, rows are first written to
    a scratch folder under that path, so the connector loads complete files and an upstream failure
    never reaches the warehouse. Only errors matching ``absent_pattern`` are treated as a missing
    table: mistaking an outage for an empty table would load every year a second
    time.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    staging: str | None = None
    absent_pattern: str = (
        "PATH_NOT_FOUND|TABLE_OR_VIEW_NOT_FOUND|UNABLE_TO_INFER_SCHEMA"
    )

    def read(self) -> DataFrame:
        try:
            table_df = (
                self.spark.read.format(self.format).options(**self.options).load()
            )
        except (PySparkException, Py4JJavaError) as error:
            if re.search(self.absent_pattern, str(error)):
                return self._empty()
            raise
        return table_df.select(*self.dataset.columns)

    def append(self, rows: DataFrame) -> None:
        output_df = self.dataset.to_table(rows)
        if self.staging is None:
            self._save(output_df)
            return
        with storage.scratch_folder(self.spark, self.staging) as scratch:
            self._save(storage.materialize(output_df, scratch))

    def _save(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()
