"""The raw and curated storage zones that data passes through before it is loaded into a table.

Both zones have exactly one folder per year, named like ``2022``, and the year is also stored as a
column in the files. Each file is therefore self-contained, and a record staged under the wrong
year never overwrites another year's folder.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import NumericType, StringType

from yearloom.datasets import Dataset
from yearloom.frames import column_named, create_small_df, union_all
from yearloom.functions.once import add_columns_once
from yearloom.functions.years import year_of
from yearloom.session import parallel_map, estimate_task_count
from yearloom.sources import storage
from yearloom.sources.csv_files import CSV_DIALECT
from yearloom.sources.layout import repartition_by_year

_CSV_READ_OPTIONS = CSV_DIALECT | {"columnNameOfCorruptRecord": "ragged_line"}

# File name prefix of the raw files written by this library. They may contain quoted newlines and
# are not splittable (one task per file), so the number of rows per file is capped.
_OWN_FILES = "sheet-cells"
_ROWS_PER_RAW_FILE = 4_000_000


class UnclearZone(ValueError):
    """Raised when the folder or column that holds a year's data cannot be determined."""


@dataclass(frozen=True)
class Zone(ABC):
    """Base class for a storage zone with one folder per year under ``root``."""

    spark: SparkSession
    root: str
    dataset: Dataset

    def folders(self) -> dict[int, str]:
        """Return the path of each existing year folder, keyed by year."""
        self.check_names()
        return storage.list_numbered_folders(self.spark, self.root, "")

    def check_names(self) -> None:
        """Raise on a non-canonical year folder name, which would otherwise be silently skipped."""
        for name in storage.list_folder(self.spark, self.root):
            match = re.fullmatch(r"(?:\w+=)?(-?[0-9]+)", name)
            if match and name != (year := str(int(match[1]))):
                raise UnclearZone(
                    f"{self.root} holds {name}; its files belong in {year}"
                )

    def folder(self, year: int) -> str:
        """Return the folder path for a year."""
        return storage.join(self.root, str(year))

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer configured for the zone's file format."""

    @abstractmethod
    def _reader(self) -> DataFrameReader:
        """Return a reader that round-trips the output of :meth:`_writer`."""

    def _write_folders(self, df: DataFrame) -> None:
        """Stage all ``folder_year`` partitions in one job, then commit each to its year folder.

        A new folder is committed with a single rename. An existing folder is overwritten.
        """
        existing_folders = self.folders()

        def commit_year(year: int) -> None:
            if year in existing_folders:
                staged_df = self._reader().load(staged_folders[year])
                self._writer(staged_df).save(existing_folders[year], mode="overwrite")
            else:
                storage.commit_folder(
                    self.spark, staged_folders[year], self.folder(year)
                )

        with storage.scratch_folder(self.spark, self.root) as temp_dir:
            staging_dir = storage.join(temp_dir, "years")
            self._writer(df).save(staging_dir, partitionBy="folder_year")
            staged_folders = storage.list_numbered_folders(
                self.spark, staging_dir, "folder_year="
            )
            parallel_map(self.spark, commit_year, staged_folders)


@dataclass(frozen=True)
class RawZone(Zone):
    """Long-format CSV files with a header and positional year, label and cell columns.

    External tools may also stage files. Unless ``multiline`` is set, those are read line by line,
    so large files are splittable and an unclosed quote corrupts only its own line.
    """

    multiline: bool = False

    def write(self, cells_df: DataFrame) -> None:
        """Stage ``year, label, cell`` rows, overwriting only the folders for their years."""
        df = cells_df.select(
            F.lpad(F.col("year").cast("string"), 4, "0"), "label", "cell", "year"
        )
        self._write_folders(df.toDF(*self.dataset.columns, "folder_year"))

    def written_here(self, years: Iterable[int]) -> set[int]:
        """Return the given years whose folders have data files, all written by :meth:`write`."""

        def get_own_file_flags(year: int) -> set[bool]:
            names = storage.list_folder(self.spark, self.folder(year))
            return {
                name.startswith(_OWN_FILES) for name in names if name[0] not in "_."
            }

        return {year for year in years if get_own_file_flags(year) == {True}}

    def add_lines(self, lines_df: DataFrame, year: int) -> None:
        """Append external CSV records (column ``line``) to a year's folder, byte for byte."""
        # Write a single unquoted column named after the CSV header, so every file starts with it.
        text_df = lines_df.select(F.col("line").alias(",".join(self.dataset.columns)))
        verbatim_options = {
            "quote": "",
            "escapeQuotes": "false",
            "sep": uuid.uuid4().hex,
        }
        storage.append_writer(text_df).options(**CSV_DIALECT | verbatim_options).csv(
            self.folder(year)
        )

    def add_objects(self, lines_df: DataFrame) -> None:
        """Write ``folder_year, object_id, line_no, line`` rows to new folders, one file per object.

        An object whose first line is missing or blank gets the dataset's default header.
        """
        key_columns = ["folder_year", "object_id"]
        is_header = F.col("line_no") == 1
        source_header = F.max(F.when(is_header & (F.trim("line") != ""), F.col("line")))
        header = F.coalesce(source_header, F.lit(",".join(self.dataset.columns))).alias(
            "line"
        )
        file_no = F.row_number().over(
            Window.partitionBy("folder_year").orderBy("object_id")
        )
        with storage.scratch_folder(self.spark, self.root) as temp_dir:
            headers_df = (
                lines_df.groupBy(key_columns).agg(header).withColumn("file_no", file_no)
            )
            headers_df = storage.materialize(headers_df, temp_dir)
            body_df = lines_df.filter(~is_header).join(
                headers_df.drop("line"), key_columns
            )
            # Give each object in a folder its own partition, offset by year to spread the load.
            num_partitions = max(
                headers_df.agg(F.max("file_no")).first()[0] or 0,
                estimate_task_count(lines_df),
            )
            partition_id = F.pmod(
                F.col("folder_year").cast("bigint") + F.col("file_no"), num_partitions
            )
            partitioned_df = union_all([headers_df, body_df]).repartitionById(
                num_partitions, partition_id.cast("int")
            )
            sorted_df = partitioned_df.sortWithinPartitions("folder_year", "line_no")
            staging_dir = storage.join(temp_dir, "years")
            sorted_df.select("folder_year", "line").write.partitionBy(
                "folder_year"
            ).text(staging_dir)
            for year, staged_path in storage.list_numbered_folders(
                self.spark, staging_dir, "folder_year="
            ).items():
                storage.commit_folder(self.spark, staged_path, self.folder(year))

    def read(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read parsed lines from only the given years' folders (all folders by default).

        The columns are ``dataset, folder_year, line, year_text, year, label, cell``. Missing and
        empty fields are null, extra fields are ignored, and ``year`` is null unless the first
        field is a valid year. Cells stay strings, as an integer schema would lose ``12.0``.
        """
        folders = self.folders()
        selected_years = sorted(folders if years is None else years)
        if missing_years := [year for year in selected_years if year not in folders]:
            raise FileNotFoundError(f"{self.root} has no folder for {missing_years}")
        if not selected_years:
            return self._parsed(
                create_small_df(self.spark, [], f"{self._texts}, folder_year int")
            )
        return self._scan(self.spark.read, [folders[year] for year in selected_years])

    def line_counts(self, years: Iterable[int]) -> DataFrame:
        """Return ``folder_year, lines`` per file of these years, excluding headers and blanks."""
        text_df = self.spark.read.text([self.folder(year) for year in years])
        by_file = text_df.filter(F.trim("value") != "").groupBy(
            "_metadata.file_path", _folder_year()
        )
        return by_file.agg((F.count("*") - 1).alias("lines")).drop("file_path")

    def stream(self) -> DataFrame:
        """Stream parsed lines as files arrive, with the same schema as :meth:`read`."""
        self.check_names()
        lines_df = self._scan(
            storage.file_stream_reader(self.spark), storage.join(self.root, "[-0-9]*")
        )
        return lines_df.dropna(subset="folder_year")

    @property
    def _texts(self) -> str:
        return ", ".join(
            f"`{name}` string" for name in (*self.dataset.columns, "ragged_line")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        file_options = {
            "mapreduce.output.basename": _OWN_FILES,
            "maxRecordsPerFile": _ROWS_PER_RAW_FILE,
        }
        return df.write.format("csv").options(**CSV_DIALECT | file_options)

    def _reader(self) -> DataFrameReader:
        schema = ", ".join(f"`{name}` string" for name in self.dataset.columns)
        return (
            self.spark.read.format("csv")
            .schema(schema)
            .options(**CSV_DIALECT, multiLine=True)
        )

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, path: str | list[str]
    ) -> DataFrame:
        is_own_file = F.col("_metadata.file_name").startswith(_OWN_FILES)
        # File name filters are pushed down to the file listing, so each file is opened only once.
        scans = [
            reader.options(**_CSV_READ_OPTIONS, multiLine=multiline)
            .csv(path, self._texts)
            .filter(file_filter)
            .select("*", _folder_year())
            for file_filter, multiline in (
                (is_own_file, True),
                (~is_own_file, self.multiline),
            )
        ]
        return self._parsed(union_all(scans))

    def _parsed(self, raw_df: DataFrame) -> DataFrame:
        fields_df = raw_df.toDF(
            "year_text", "label", "cell", "ragged_line", "folder_year"
        )
        serialized_line = F.to_csv(F.struct("year_text", "label", "cell"), CSV_DIALECT)
        lines_df = add_columns_once(fields_df, year=year_of(F.col("year_text"))).select(
            F.lit(self.dataset.name).alias("dataset"),
            "folder_year",
            F.coalesce("ragged_line", serialized_line).alias("line"),
            "year_text",
            "year",
            "label",
            "cell",
        )
        # Check the year first so that valid lines short-circuit and skip CSV serialization.
        return lines_df.filter(F.col("year").isNotNull() | (F.trim("line") != ""))


@dataclass(frozen=True)
class CuratedZone(Zone):
    """Cleaned data from each raw folder, stored as Parquet with the table's schema."""

    def write(self, df: DataFrame, files_per_year: int | None = None) -> None:
        """Write ``year, label, figure`` rows, replacing the folders of just their years."""
        table_df = self.dataset.to_table(df).withColumn("folder_year", F.col("year"))
        self._write_folders(
            repartition_by_year(table_df, "folder_year", files_per_year)
        )

    def overwrite(self, year: int, df: DataFrame, num_files: int | None = None) -> None:
        """Overwrite one year's folder with ``df``, even if it is empty or contains other years."""
        table_df = self.dataset.to_table(df).withColumn("folder_year", F.lit(year))
        partitioned_df = repartition_by_year(table_df, "folder_year", num_files).drop(
            "folder_year"
        )
        self.check_names()
        self._writer(partitioned_df).save(self.folder(year), mode="overwrite")

    def read(self, years: Iterable[int]) -> DataFrame:
        """The ``year, label, figure`` rows in those of the given folders that exist."""
        folders = self.folders()
        paths = [folders[year] for year in years if year in folders]
        return self.dataset.from_table(self._reader().load(paths))

    def read_as_found(self) -> DataFrame:
        """``folder_year, year, label, figure`` of all folders, whatever their columns are called.

        Next to ``year``, the label is a file's text column and the figure is its numeric one.
        """

        def read_year_folder(year: int) -> DataFrame:
            df = self.spark.read.parquet(self.folder(year), mergeSchema=True)
            non_year_fields = [
                field for field in df.schema if field.name.lower() != "year"
            ]
            label_columns, figure_columns = (
                [
                    column_named(field.name)
                    for field in non_year_fields
                    if isinstance(field.dataType, data_type)
                ]
                for data_type in (StringType, NumericType)
            )
            if (
                not label_columns
                or not figure_columns
                or len(non_year_fields) == len(df.schema)
            ):
                raise UnclearZone(f"{self.folder(year)} has the columns {df.columns}")
            figure = F.coalesce(*figure_columns).cast("int")
            normalized_df = df.select(
                F.lit(year),
                F.col("year").cast("int"),
                F.coalesce(*label_columns),
                figure,
            )
            return normalized_df.toDF(*empty_df.columns)

        empty_df = create_small_df(
            self.spark, [], "folder_year int, year int, label string, figure int"
        )
        years_with_data = (
            year
            for year, path in self.folders().items()
            if storage.has_data(self.spark, path)
        )
        return union_all(
            [empty_df, *parallel_map(self.spark, read_year_folder, years_with_data)]
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet").schema(self.dataset.schema)


def _folder_year() -> Column:
    folder_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return folder_name.try_cast("int").alias("folder_year")
