"""Tests that task count, not task size, grows with the input. All test data is synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import (
    to_multiset,
    make_edition,
    get_executed_plan,
    write_tables,
    write_text,
)
from yearloom import ACCIDENTS, Sheet, load_missing_years, read_sheet
from yearloom.operators import editions
from yearloom.plans import inbox
from yearloom.queries.tables import TableReader
from yearloom.reports.revisions import compute_month_end_totals
from yearloom.sources.derived import BucketedSheetTable, VersionedTable


def make_edition_with_note(
    file_id: int, note_bytes: int, issued: str = "2024-01-05"
) -> tuple:
    """Build an edition with a unique sheet path, one figure and a highly compressible note."""
    row = f"North,2,{'x' * note_bytes}"
    return make_edition(
        file_id, issued, "2020,Notes", row, path=f"office-{file_id:04d}"
    )


def make_stored_files_df(spark, tables_dir, files: list[tuple]) -> DataFrame:
    return TableReader(spark, write_tables(tables_dir, {"sheet_files": files})).files()


def get_max_rows_per_file(stored: DataFrame) -> int:
    return max(pq.read_metadata(file).num_rows for file in stored.inputFiles())


def get_write_plans(spark, output_dir: str) -> list[str]:
    """Return the physical plans of recent SQL executions that wrote under ``output_dir``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(50)
    )
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    return [plan for plan in plans if "WriteFiles" in plan and output_dir in plan]


def test_history_for_month_end_totals_is_partitioned_by_content_size(spark, tmp_path):
    files_df = make_stored_files_df(
        spark, tmp_path, [make_edition_with_note(i, 500_000) for i in range(80)]
    )
    history_df = editions.figure_history(files_df)
    assert get_max_rows_per_file(history_df) <= 6
    totals_df = compute_month_end_totals(history_df).select(
        "year", "new_figures", "total"
    )
    assert to_multiset(totals_df) == to_multiset([(2020, 80, 160)])


def test_adjacent_large_files_do_not_skew_history_partitions(spark, tmp_path):
    large_files = [make_edition_with_note(i, 500_000) for i in range(24)]
    failed_files = [(*make_edition_with_note(i, 0)[:-1], None) for i in range(24, 2000)]
    files_df = make_stored_files_df(spark, tmp_path, large_files + failed_files)
    assert get_max_rows_per_file(editions.figure_history(files_df)) <= 6
    history_df = inbox.record_history(
        files_df, VersionedTable(spark, str(tmp_path / "history"))
    )
    assert to_multiset(history_df.select("version_no", "figure", "valid_to")) == {
        (1, 2, None): 24
    }


def test_version_history_of_large_sheet_is_split_across_tasks(spark, tmp_path):
    years = ",".join(map(str, range(2011, 2021)))
    sheets = [
        make_edition(
            i,
            f"2024-01-{i:02d}",
            years,
            *(f"s{row}" + f",{i}" * 10 for row in range(5000)),
        )
        for i in range(1, 21)
    ]
    files_df = make_stored_files_df(spark, tmp_path, sheets)
    history_df = inbox.record_history(
        files_df, VersionedTable(spark, str(tmp_path / "history"))
    )
    issued_at = [sheet[3] for sheet in sheets] + [None]
    versions_df = history_df.groupBy(
        "version_no", "figure", "valid_from", "valid_to"
    ).count()
    assert to_multiset(versions_df) == to_multiset(
        (i, i, issued_at[i - 1], issued_at[i], 50_000) for i in range(1, 21)
    )
    assert get_max_rows_per_file(history_df) <= 110_000


def test_large_multiline_sheet_is_read_in_small_splits(spark, tmp_path):
    record = f'1,North,2,"{"x" * 50_000}\n{"y" * 50_000}"\r\n'
    path = write_text(
        tmp_path / "sheet.csv", "Sl. No.,States/UTs,2020,Notes\r\n" + record * 800
    )
    figures_df = read_sheet(spark, path, ACCIDENTS, multiline=True).figures()
    assert figures_df.sparkSession is spark
    assert to_multiset(figures_df) == {(2020, "North", 2): 800}
    assert figures_df.rdd.getNumPartitions() >= 20


def test_load_does_not_sort_by_year(spark, lake):
    wide_df = spark.range(50).selectExpr(
        "id", "'North' AS state", "'1' AS `2020`", "'2' AS `2021`"
    )
    load_missing_years(Sheet.of(wide_df, ACCIDENTS), lake)
    assert ["Sort (" in plan for plan in get_write_plans(spark, lake.root)] == [
        False
    ] * 3
    assert to_multiset(lake.table(ACCIDENTS).rows()) == {
        (2020, "North", 1): 50,
        (2021, "North", 2): 50,
    }


def test_load_collects_metrics_before_unpivot_and_reads_only_missing_years(
    spark, lake, tmp_path
):
    row = 1, "North", *["3"] * 14, "note"
    sheet = TableReader(spark, write_tables(tmp_path, {"accident_sheet": [row]})).sheet(
        ACCIDENTS
    )
    lake.table(ACCIDENTS).append(sheet.figures(sheet.years[:-2]))
    assert list(load_missing_years(sheet, lake)) == [2023, 2024]
    (plan,) = (
        plan for plan in get_write_plans(spark, lake.root) if "CollectMetrics" in plan
    )
    assert (
        plan.index("Generate")
        < plan.index("CollectMetrics")
        < plan.index("Scan parquet")
    )
    assert "ReadSchema: struct<states_uts:string,y2023:string,y2024:string>" in plan


def test_merge_partition_count_scales_with_content_size(spark, tmp_path):
    first_batch = [make_edition_with_note(i, 500_000) for i in range(40)]
    second_batch = [
        (100 + i, *make_edition_with_note(i, 500_000, "2025-01-05")[1:])
        for i in range(20, 60)
    ]
    files_df = make_stored_files_df(spark, tmp_path, first_batch + second_batch)
    table = BucketedSheetTable(
        spark, str(tmp_path / "latest"), inbox.LATEST_FIGURES_SCHEMA, 4
    )
    original_replace = BucketedSheetTable.replace
    partition_counts = []
    plans = []

    def spy_replace(table, buckets, rows):
        partition_counts.append(rows.rdd.getNumPartitions())
        plans.append(get_executed_plan(rows))
        original_replace(table, buckets, rows)

    with patch.object(BucketedSheetTable, "replace", spy_replace):
        inbox.merge_latest_figures(files_df.filter("file_id < 100"), table)
        inbox.merge_latest_figures(files_df.filter("file_id >= 100"), table)
    assert min(partition_counts) >= 10
    assert plans[1].count("Exchange") == 2
    assert to_multiset(table.read().select("file_id")) == to_multiset(
        file[:1] for file in first_batch[:20] + second_batch
    )
