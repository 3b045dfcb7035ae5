"""Directory layout of the data lake.

::

    <root>/<folder>/raw/2022/                   long-format CSV
    <root>/<folder>/parquet/2022/               cleaned Parquet
    <root>/<folder>/table/year=2022/            the default warehouse table
    <root>/quarantine/<kind>/run=<time>-<id>/   rejected rows and reasons, per run
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from yearloom.datasets import Dataset
from yearloom.sources import storage
from yearloom.sources.ledger import LoadLedger
from yearloom.sources.warehouse import FolderTable
from yearloom.sources.zones import CuratedZone, RawZone


@dataclass(frozen=True)
class Lake:
    """The data lake zones under one root, which is a path or any Hadoop file system URI.

    ``multiline`` allows line breaks in quoted fields of raw files written by other tools.
    ``folders`` and ``tables`` map a dataset name to its zone folder and table path respectively;
    either may be relative to the root. The defaults are ``<name>`` and ``<folder>/table``.
    """

    spark: SparkSession
    root: str
    multiline: bool = False
    folders: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)

    def path(self, *segments: str) -> str:
        """Return a path under the lake root."""
        return storage.join(self.root, *segments)

    def path_of(self, dataset: Dataset, *segments: str) -> str:
        """Return a path under the dataset's folder."""
        folder = storage.resolve_path(
            self.root, self.folders.get(dataset.name, dataset.name)
        )
        return storage.join(folder, *segments)

    def raw(self, dataset: Dataset) -> RawZone:
        """Return the dataset's raw zone (long-format CSV)."""
        return RawZone(
            self.spark, self.path_of(dataset, "raw"), dataset, self.multiline
        )

    def curated(self, dataset: Dataset) -> CuratedZone:
        """Return the dataset's curated zone (cleaned Parquet)."""
        return CuratedZone(self.spark, self.path_of(dataset, "parquet"), dataset)

    def table(self, dataset: Dataset) -> FolderTable:
        """Return the default target table for the dataset's jobs."""
        override = self.tables.get(dataset.name)
        path = (
            storage.resolve_path(self.root, override)
            if override
            else self.path_of(dataset, "table")
        )
        return FolderTable(self.spark, dataset, path)

    def ledger(self, dataset: Dataset) -> LoadLedger:
        """Return the ledger of the dataset's loads that can be rolled back."""
        return LoadLedger(self.spark, self.path_of(dataset, "loads"))

    def quarantine(
        self, kind: str, rejected_df: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Write rejected rows to a per-run quarantine folder and return the stored rows.

        The write is idempotent for a given ``run_id``. Nearly every task of a scan produces a
        few rejected rows, so they are rebalanced to avoid small files.
        """
        run_id = (
            run_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        folder = self.path("quarantine", kind, f"run={run_id}")
        if not storage.has_data(self.spark, folder):
            storage.append_writer(rejected_df.hint("rebalance")).parquet(folder)
        return self.spark.read.schema(rejected_df.schema).parquet(folder)

    def quarantined(self, kind: str) -> DataFrame:
        """Read the quarantined rows of one kind across all runs."""
        return self.spark.read.option("mergeSchema", "true").parquet(
            self.path("quarantine", kind)
        )
