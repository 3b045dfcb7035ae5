"""Recovery jobs: restore a lost table from its Parquet zone, or roll back a single load."""

from __future__ import annotations

import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.frames import has_rows
from yearloom.operators.skew import repeat_rows
from yearloom.operators.tally import tally_years
from yearloom.plans.landing import append_and_verify_years, verify_pending_years
from yearloom.session import run_in_parallel, estimate_task_count
from yearloom.sources import storage
from yearloom.sources.lake import Lake
from yearloom.sources.ledger import (
    APPENDED,
    WITHDRAWING,
    WITHDRAWN,
    LoadLedger,
    LedgerConflict,
    LoadRecord,
)
from yearloom.sources.warehouse import PartitionedTable, Table, years_held

log = logging.getLogger(__name__)

RESTORED = "restored"
HELD_ALREADY = "held already"
NOTHING_RESTORED = "nothing restored"


def restore_table(lake: Lake, table: Table) -> dict[int, str]:
    """Restore a table's missing years from its Parquet zone, and return each partition's status.

    Rows are restored as stored, regardless of the column names that earlier jobs used. A row whose
    year does not match its partition may be a duplicate, so it is quarantined as ``rows`` instead.
    The zone is never modified, and the job is idempotent.
    """
    dataset_name = table.dataset.name
    curated = lake.curated(table.dataset)
    curated_df = curated.read_as_found()
    matches_partition = F.col("year").eqNullSafe(F.col("folder_year"))
    valid_df = curated_df.filter(matches_partition)
    quarantine_cols = {"dataset": F.lit(dataset_name), "fault": F.lit("wrong_folder")}
    misplaced_df = curated_df.filter(~matches_partition).withColumns(quarantine_cols)
    # Derive the run ID from the input files so that a rerun does not quarantine their rows again.
    run_id = f"restore-{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(sorted(curated_df.inputFiles()))).hex}"
    source_tallies, _ = run_in_parallel(
        lake.spark,
        lambda: tally_years(valid_df),
        lambda: lake.quarantine("rows", misplaced_df, run_id),
    )
    verify_pending_years(lake, table, lambda years: source_tallies)
    if expected := {
        year: source_tallies[year] for year in table.missing(source_tallies)
    }:
        append_and_verify_years(
            lake,
            table,
            valid_df.filter(F.col("folder_year").isin(list(expected))),
            expected,
        )
    if unrestorable_years := sorted(curated.folders().keys() - source_tallies.keys()):
        log.warning(
            "%s: no row could be restored from the folders %s",
            dataset_name,
            unrestorable_years,
        )
    statuses = {
        year: RESTORED if year in expected else HELD_ALREADY for year in source_tallies
    }
    return dict.fromkeys(curated.folders(), NOTHING_RESTORED) | statuses


def withdraw_load(
    ledger: LoadLedger, load_number: int, table: PartitionedTable
) -> LoadRecord:
    """Roll back a recorded load by deleting exactly the rows that it appended.

    Each row is deleted as many times as the load appended it, so identical rows from other loads
    are preserved. Only the affected years are rewritten. Their remaining rows are saved before the
    table is modified, so an interrupted rollback can be resumed; a completed one is a no-op.
    """
    loads = {load.number: load for load in ledger.loads()}
    if load_number not in loads:
        raise LedgerConflict(f"{ledger.path} has no load {load_number}")
    load = loads.pop(load_number)
    if load.state == WITHDRAWN:
        return load
    if load.state == WITHDRAWING:
        return _commit_withdrawal(ledger, load, table)
    if load.state != APPENDED:
        raise LedgerConflict(
            f"load {load_number} broke off, so its rows may never have arrived"
        )
    if in_progress := [
        other.number for other in loads.values() if other.state == WITHDRAWING
    ]:
        raise LedgerConflict(f"finish withdrawing load {in_progress[0]} first")

    appended_df = ledger.read(load.copy)
    with storage.scratch_folder(ledger.spark) as scratch:
        remainder_df = _salted_except_all(
            table.rows(years_held(appended_df)), appended_df, scratch
        )
        with storage.scratch_folder(
            ledger.spark, ledger.path, keep_on_failure=True
        ) as recovery_dir:
            relative_path = storage.join(recovery_dir.rpartition("/")[2], "remainder")
            remainder_df.write.parquet(storage.join(ledger.path, relative_path))
            load = ledger.record(
                replace(load, state=WITHDRAWING, remainder=relative_path)
            )
            return _commit_withdrawal(ledger, load, table)


def _salted_except_all(
    existing_df: DataFrame, deletes_df: DataFrame, scratch: str
) -> DataFrame:
    """Like ``exceptAll``, but spreads heavily duplicated rows across tasks to avoid skew."""
    signed_df = existing_df.withColumn("times", F.lit(1)).unionByName(
        deletes_df.withColumn("times", F.lit(-1))
    )
    counts_df = signed_df.groupBy(existing_df.columns).agg(
        F.sum("times").alias("times")
    )
    counts_df = storage.materialize(counts_df, scratch)
    if has_rows(counts_df.filter(F.col("times") < 0)):
        raise LedgerConflict("the table no longer holds all rows of the load")
    return repeat_rows(counts_df, "times", estimate_task_count(existing_df))


def _commit_withdrawal(
    ledger: LoadLedger, load: LoadRecord, table: PartitionedTable
) -> LoadRecord:
    remainder_df = ledger.read(load.remainder)
    years_to_clear = years_held(ledger.read(load.copy)) - years_held(remainder_df)
    table.replace_years(remainder_df)
    for year in years_to_clear:
        table.clear_year(year)
    return ledger.record(replace(load, state=WITHDRAWN, remainder=None))
