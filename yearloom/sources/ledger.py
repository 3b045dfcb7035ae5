"""Load history. Table rows have no key, so only the ledger can trace them back to a load."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from yearloom.sources import storage
from yearloom.sources.derived import JsonStateStore
from yearloom.sources.warehouse import Table

APPENDING = "appending"
APPENDED = "appended"
WITHDRAWING = "withdrawing"
WITHDRAWN = "withdrawn"


class LedgerConflict(RuntimeError):
    """Raised when a request or the table's contents conflict with the recorded loads."""


@dataclass(frozen=True)
class LoadRecord:
    """Metadata for one append from the raw folder ``folder``.

    ``copy`` names the ledger's snapshot of the appended rows. During a rollback, ``remainder``
    names the snapshot of the rows to retain in the affected years.
    """

    number: int
    folder: int
    rows: int
    state: str
    copy: str
    remainder: str | None = None


@dataclass(frozen=True)
class LoadLedger:
    """The load history of one table, with a snapshot of the rows each load appended."""

    spark: SparkSession
    path: str

    def loads(self) -> list[LoadRecord]:
        """Return all loads, oldest first."""
        return [LoadRecord(**fields) for fields in self._note.read([])]

    def append(self, table: Table, df: DataFrame, folder: int) -> LoadRecord:
        """Append ``year, label, figure`` rows to the table as a new load."""
        loads = self.loads()
        if pending_rollbacks := [
            load.number for load in loads if load.state == WITHDRAWING
        ]:
            raise LedgerConflict(
                f"finish withdrawing load {pending_rollbacks[0]} first"
            )
        snapshot = f"rows-{uuid.uuid4().hex}"
        df.write.parquet(storage.join(self.path, snapshot))
        load = LoadRecord(
            len(loads) + 1, folder, self.read(snapshot).count(), APPENDING, snapshot
        )
        self.record(load)
        table.append(self.read(snapshot))
        return self.record(replace(load, state=APPENDED))

    def record(self, load: LoadRecord) -> LoadRecord:
        """Upsert a load record by its number."""
        loads_by_number = {entry.number: entry for entry in [*self.loads(), load]}
        self._note.write([asdict(entry) for entry in loads_by_number.values()])
        return load

    def read(self, snapshot: str) -> DataFrame:
        """Read the snapshot named by a load's ``copy`` or ``remainder``."""
        reader = self.spark.read.schema("year int, label string, figure int")
        return reader.parquet(storage.join(self.path, snapshot))

    @property
    def _note(self) -> JsonStateStore:
        return JsonStateStore(self.spark, storage.join(self.path, "record"))
