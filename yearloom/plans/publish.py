"""Jobs that publish data from the raw zone to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.datasets import Dataset, dataset_named, is_known_dataset
from yearloom.frames import has_rows, create_small_df
from yearloom.functions.cells import CellParser, filled_count
from yearloom.functions.years import years_by_dataset
from yearloom.operators.staged import get_accepted_rows, validate_lines, rejected_lines
from yearloom.operators.tally import Tally, tally_years
from yearloom.plans.landing import append_and_verify_years, verify_pending_years
from yearloom.plans.load import append_missing_years
from yearloom.session import parallel_map, run_in_parallel
from yearloom.sources import storage
from yearloom.sources.lake import Lake
from yearloom.sources.warehouse import PartitionedTable, Table

Outcome = TypeVar("Outcome")

_AUDIT_SCHEMA = (
    "dataset string, folder_year int, accepted bigint, rejected bigint, "
    "committed boolean, table_rows bigint, table_total bigint"
)


def publish_year(
    lake: Lake,
    dataset: str | Dataset,
    year: int,
    table: Table | None = None,
    *,
    read_cell: CellParser = filled_count,
    replace: bool = False,
    record: bool = False,
    files_per_year: int | None = None,
) -> DataFrame:
    """Clean one raw partition, overwrite its Parquet partition, and write its rows to the table.

    By default rows are appended under their own year, regardless of the table's contents. With
    ``replace``, only lines for ``year`` are accepted and they overwrite that year in the table,
    which makes publishing idempotent; if there are no such lines, nothing is overwritten. With
    ``record``, the append is logged in the lake's ledger so that it can be rolled back. Rejected
    lines are quarantined. Returns the published ``year, label, figure`` rows.
    """
    dataset = dataset_named(dataset)
    table = table or lake.table(dataset)
    if replace and not isinstance(table, PartitionedTable):
        raise TypeError(
            "only a table that is partitioned by year can have a year replaced"
        )
    if replace and record:
        raise ValueError("only an append can be recorded")
    raw_df = lake.raw(dataset).read([year])
    validated_df = validate_lines(
        raw_df, [dataset], own_folder_only=replace, read_cell=read_cell
    )
    accepted_df = get_accepted_rows(validated_df, dataset)

    def publish() -> DataFrame:
        if replace and not has_rows(accepted_df):
            return accepted_df.drop("folder_year").limit(0)
        curated = lake.curated(dataset)
        curated.overwrite(year, accepted_df, files_per_year)
        curated_df = curated.read([year])
        if replace:
            table.replace_years(curated_df)
        elif record:
            lake.ledger(dataset).append(table, curated_df, year)
        else:
            table.append(curated_df)
        return curated_df

    rejected_df = rejected_lines(validated_df)
    published_df, _ = run_in_parallel(
        lake.spark, publish, lambda: lake.quarantine("lines", rejected_df)
    )
    return published_df


def publish_missing_years(
    parsed_df: DataFrame,
    lake: Lake,
    tables: Sequence[Table],
    files_per_year: int | None = None,
    staging: str | None = None,
) -> dict[str, dict[int, Tally]]:
    """Publish every year in the parsed lines that is missing from its dataset's table.

    Each line is assigned to its own year, regardless of its source partition. Returns the tallies
    of the published years by dataset name. Lines without a year or a target table are quarantined.
    The parsed lines are staged in ``staging``, which defaults to the cluster's shared directory.
    """
    dataset_names = [table.dataset.name for table in tables]
    loaded_years = years_by_dataset(
        dict(zip(dataset_names, parallel_map(lake.spark, lambda t: t.years(), tables)))
    )
    is_loaded = F.array_contains(loaded_years, F.col("year")).eqNullSafe(True)
    validated_df = validate_lines(
        parsed_df.filter(~is_loaded), [table.dataset for table in tables]
    )

    def publish(staged: DataFrame, table: Table) -> dict[int, Tally]:
        accepted_df = get_accepted_rows(staged, table.dataset)
        return append_missing_years(accepted_df, lake, table, files_per_year)

    return dict(
        zip(
            dataset_names,
            _stage_and_publish(validated_df, lake, tables, publish, staging),
        )
    )


def audit_and_append(
    parsed_df: DataFrame,
    lake: Lake,
    tables: Sequence[Table],
    staging: str,
    max_rejected_percent: float = 2,
) -> DataFrame:
    """Stage the raw partitions in ``staging``, audit them, and append each one all-or-nothing.

    A line is accepted if its year matches its partition. A partition is committed if at most
    ``max_rejected_percent`` of its lines are rejected and its year is missing from the table.
    Returns one row per partition with the audit result and the totals appended to the table.
    """
    datasets = [table.dataset for table in tables]
    validated_df = validate_lines(
        parsed_df.filter(is_known_dataset(datasets)), datasets, own_folder_only=True
    )
    commit = partial(_commit_valid_folders, lake=lake, percent=max_rejected_percent)
    reports = _stage_and_publish(validated_df, lake, tables, commit, staging)
    return create_small_df(
        lake.spark, [row for report in reports for row in report], _AUDIT_SCHEMA
    )


def _stage_and_publish(
    validated_df: DataFrame,
    lake: Lake,
    tables: Sequence[Table],
    publish: Callable[[DataFrame, Table], Outcome],
    staging: str | None = None,
) -> list[Outcome]:
    """Materialize the validated lines once, then write every table and the quarantine from them.

    The scratch directory is removed whether or not the job succeeds. The staged data is partitioned
    by ``fault``, so the quarantine scans only rejected lines and the tables only valid ones.
    """
    with storage.scratch_folder(lake.spark, staging) as scratch:
        staged = storage.materialize(validated_df, scratch, partition_by=["fault"])
        *results, _ = run_in_parallel(
            lake.spark,
            *(partial(publish, staged, table) for table in tables),
            lambda: lake.quarantine("lines", rejected_lines(staged)),
        )
    return results


def _commit_valid_folders(
    staged: DataFrame, table: Table, lake: Lake, percent: float
) -> list[tuple]:
    """Append the partitions that pass the audit, and return one report row per partition."""
    dataset_name = table.dataset.name
    accepted_df = get_accepted_rows(staged, table.dataset)
    source_tallies = tally_years(accepted_df)
    rejected_df = rejected_lines(staged).filter(F.col("dataset") == dataset_name)
    rejected_counts = dict(rejected_df.groupBy("folder_year").count().collect())
    audit_counts = [
        (year, source_tallies.get(year, Tally()).rows, rejected_counts.get(year, 0))
        for year in sorted(source_tallies | rejected_counts)
    ]
    verify_pending_years(lake, table, lambda years: source_tallies)
    passed_years = [
        year
        for year, accepted, rejected in audit_counts
        if accepted and 100 * rejected <= percent * (accepted + rejected)
    ]
    committed: dict[int, Tally] = {}
    if expected := {year: source_tallies[year] for year in table.missing(passed_years)}:
        committed = append_and_verify_years(
            lake,
            table,
            accepted_df.filter(F.col("year").isin(list(expected))),
            expected,
        )
    report = []
    for year, accepted, rejected in audit_counts:
        tally = committed.get(year, Tally())
        report.append(
            (
                dataset_name,
                year,
                accepted,
                rejected,
                year in committed,
                tally.rows,
                tally.total,
            )
        )
    return report
