"""Access to the input tables read by the queries.

=====================  ========================================================================
``accident_sheet``     wide sheet of ``state``: serial number, label, ``y2011``, ``y2012``, ...
``fatality_sheet``     wide sheet of ``people-killed``
``stored_accidents``   warehouse table of ``state``
``stored_fatalities``  warehouse table of ``people-killed``
``staged_lines``       the raw zone, one row per CSV line
``sheet_files``        the inbox, one row per delivered file
=====================  ========================================================================
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.datasets import ACCIDENTS, DATASETS, FATALITIES, Dataset
from yearloom.frames import union_all
from yearloom.operators.staged import LINES_SCHEMA
from yearloom.session import parallel_map
from yearloom.sources import storage
from yearloom.sources.derived import BucketedSheetTable, estimate_bucket_count
from yearloom.sources.inbox import FILES_SCHEMA
from yearloom.sources.lake import Lake
from yearloom.sources.sheets import Sheet
from yearloom.sources.warehouse import FolderTable

SHEET_TABLES = {ACCIDENTS: "accident_sheet", FATALITIES: "fatality_sheet"}
STORED_TABLES = {ACCIDENTS: "stored_accidents", FATALITIES: "stored_fatalities"}


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in ``folder``, each a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table by name. Passing a schema avoids a Spark job for schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(storage.join(self.folder, f"{name}.parquet"))

    def sheet(self, dataset: Dataset) -> Sheet:
        """Read the dataset's wide-format sheet."""
        return Sheet.of(self.read(SHEET_TABLES[dataset]), dataset, year_prefix="y")

    def stored(self, dataset: Dataset) -> DataFrame:
        """The ``year, label, figure`` rows of the dataset's warehouse table."""
        return dataset.from_table(self.read(STORED_TABLES[dataset], dataset.schema))

    def lines(self) -> DataFrame:
        """Read the raw zone, one row per CSV line."""
        return self.read("staged_lines", LINES_SCHEMA)

    def files(self) -> DataFrame:
        """Read the inbox, one row per delivered file."""
        return self.read("sheet_files", FILES_SCHEMA)

    def new_sheet_table(self, path: str, schema: str) -> BucketedSheetTable:
        """Create an empty table with a bucket count based on the size of the delivered files."""
        input_bytes = storage.get_size_bytes(
            self.spark, storage.join(self.folder, "sheet_files.parquet")
        )
        return BucketedSheetTable(
            self.spark, path, schema, estimate_bucket_count(input_bytes)
        )

    def copy_stored(self, dataset: Dataset, lake: Lake) -> FolderTable:
        """Copy the dataset's warehouse table into a lake so that a job can modify it."""
        table = lake.table(dataset)
        table.append(self.stored(dataset))
        return table


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake on the cluster's shared storage."""
    return Lake(spark, storage.new_folder_path(spark))


def run_per_dataset(
    spark: SparkSession, job: Callable[[Dataset], DataFrame]
) -> DataFrame:
    """Run a job for each dataset in parallel and union the results, adding a ``dataset`` column."""
    return union_all(
        result_df.select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset, result_df in zip(DATASETS, parallel_map(spark, job, DATASETS))
    )
