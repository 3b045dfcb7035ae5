"""Derived tables and JSON state maintained by jobs."""

from __future__ import annotations

import json
import math
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yearloom.frames import create_small_df
from yearloom.sources import storage

# Compressed CSV expands about tenfold, and listing many folders is slow.
_DELIVERED_BYTES_PER_BUCKET = 4 << 20
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 65_536

_NO_SLOT = "-"


@dataclass(frozen=True)
class JsonStateStore:
    """A store for a small JSON value. Each write commits a new numbered file by atomic rename."""

    spark: SparkSession
    path: str

    def read(self, default: Any) -> Any:
        """Return the latest value, or ``default`` if none has been written."""
        versions = self._versions()
        if not versions:
            return default
        return json.loads(storage.read_text(self.spark, versions[max(versions)]))

    def write(self, value: Any) -> None:
        """Write the value as a new version."""
        name = f"version-{max(self._versions(), default=0) + 1}"
        storage.write_text(self.spark, self.path, name, json.dumps(value))

    def _versions(self) -> dict[int, str]:
        return storage.list_numbered_folders(self.spark, self.path, "version-")


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write creates a full snapshot in a new ``version=N`` folder.

    Versions are committed by atomic rename, so readers always see a consistent snapshot.
    Expiring old versions is left to the owner of the data lake.
    """

    spark: SparkSession
    path: str

    def versions(self) -> dict[int, str]:
        """Return the folder of each version, oldest first."""
        return storage.list_numbered_folders(self.spark, self.path, "version=")

    def read(self) -> DataFrame:
        """Read the latest version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} has no version yet")
        return self.spark.read.parquet(versions[max(versions)])

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and return it read back from storage."""
        target_path = storage.join(
            self.path, f"version={max(self.versions(), default=0) + 1}"
        )
        with storage.scratch_folder(self.spark, self.path) as scratch_dir:
            staging_path = storage.join(scratch_dir, "next")
            df.write.parquet(staging_path)
            storage.commit_folder(self.spark, staging_path, target_path)
        return self.spark.read.schema(df.schema).parquet(target_path)


def estimate_bucket_count(delivered_bytes: int) -> int:
    """Return a bucket count that keeps buckets small, given the total size of delivered files."""
    num_buckets = math.ceil(delivered_bytes / _DELIVERED_BYTES_PER_BUCKET)
    return min(max(num_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)


@dataclass(frozen=True)
class BucketedSheetTable:
    """Figures from many sheets, hash-partitioned by ``file_path`` into a fixed number of buckets.

    A delivery touches most years but only one sheet, so small buckets limit what a merge rewrites.
    Each bucket has two slot folders. New rows go to the inactive slot, and a :class:`JsonStateStore`
    write then switches all changed buckets atomically, so a job failure at any point loses no data.
    Read the table with :meth:`read`, which resolves the active slots.
    """

    spark: SparkSession
    path: str
    schema: str
    buckets: int

    def __post_init__(self) -> None:
        for name in storage.list_folder(self.spark, self.path):
            if not name.startswith(("bucket=", "_", ".")):
                raise ValueError(
                    f"{self.path} should have one folder per bucket, but holds {name}"
                )

    def filled_buckets(self) -> set[int]:
        """Return the IDs of the non-empty buckets."""
        return {bucket for bucket, slot in enumerate(self._slots()) if slot != _NO_SLOT}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or all by default, without scanning other folders."""
        paths = [
            storage.join(self.path, f"bucket={bucket}", f"slot={slot}")
            for bucket, slot in enumerate(self._slots())
            if slot != _NO_SLOT and (buckets is None or bucket in buckets)
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def stage(self, df: DataFrame, scratch_dir: str) -> tuple[DataFrame, set[int]]:
        """Materialize ``df``, which must have a ``file_path``, and return it with its bucket IDs."""
        df, observation = self._noting_buckets(df)
        return storage.materialize(df, scratch_dir), set(observation.get["buckets"])

    def replace(self, buckets: Collection[int], df: DataFrame) -> None:
        """Overwrite the given buckets with ``df``, which may be derived from this table.

        Rebalancing limits the number of files while splitting skewed buckets across tasks.
        """
        if not buckets:
            return
        slots = list(self._slots())
        inactive_slots = "".join("b" if slot == "a" else "a" for slot in slots)
        rebalanced_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        rebalanced_df, observation = self._noting_buckets(rebalanced_df)
        output_df = rebalanced_df.withColumn(
            "slot", F.get(F.split(F.lit(inactive_slots), ""), "bucket")
        )
        storage.partition_overwrite_writer(output_df, "bucket", "slot").parquet(
            self.path
        )
        written_buckets = set(observation.get["buckets"])
        for bucket in buckets:
            slots[bucket] = (
                inactive_slots[bucket] if bucket in written_buckets else _NO_SLOT
            )
        self._note.write("".join(slots))

    @property
    def _note(self) -> JsonStateStore:
        return JsonStateStore(self.spark, storage.join(self.path, "_slots"))

    def _slots(self) -> str:
        """Return one character per bucket, identifying its active slot."""
        slots = self._note.read(_NO_SLOT * self.buckets)
        if len(slots) != self.buckets:
            raise ValueError(
                f"{self.path} has {len(slots)} buckets, not {self.buckets} buckets"
            )
        return slots

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("file_path"), F.lit(self.buckets)).cast("int")

    def _noting_buckets(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        observation = Observation()
        return (
            df.observe(observation, F.collect_set(self._bucket()).alias("buckets")),
            observation,
        )
