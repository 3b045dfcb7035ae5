"""Tests that folder, catalog and connector warehouse tables behave consistently."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import to_multiset, get_file_mtimes, make_long_df, make_sheet
from yearloom import (
    ACCIDENTS,
    CatalogTable,
    ConnectorTable,
    FolderTable,
    load_missing_years,
)
from yearloom.operators.tally import tally_years

ROWS = [(2020, "a", 1), (2020, "a", 1), (2022, None, None), (None, "b", 2)]


def make_unique_table_name() -> str:
    return f"accidents_{uuid.uuid4().hex}"


def add_years(table, rows, *callbacks):
    rows = make_long_df(table.spark, rows)
    table.add_years(rows, tally_years(rows), *callbacks)


@pytest.fixture
def table(request, spark, tmp_path):
    path = str(tmp_path / "table")
    staging_path = str(tmp_path / "staging")
    return {
        "folder": FolderTable(spark, ACCIDENTS, path),
        "catalog": CatalogTable(spark, ACCIDENTS, make_unique_table_name()),
        "connector": ConnectorTable(
            spark, ACCIDENTS, "orc", {"path": path}, staging_path
        ),
    }[request.param]


@pytest.mark.parametrize("table", ["folder", "catalog", "connector"], indirect=True)
def test_table_starts_empty_and_supports_appends(spark, table):
    assert table.missing([2021, 2020]) == [2020, 2021]
    table.append(make_long_df(spark, ROWS))
    assert table.missing([2019, 2020, 2021, 2022]) == [2019, 2021]
    notified_years = []
    add_years(table, [(2021, "c", 3)], notified_years.append)
    assert notified_years == [2021]
    assert table.read().dtypes == [
        ("year", "int"),
        ("state_ut", "string"),
        ("accident", "int"),
    ]
    assert to_multiset(table.read()) == to_multiset([*ROWS, (2021, "c", 3)])
    assert to_multiset(table.rows([2020, 1999])) == to_multiset(ROWS[:2])


@pytest.mark.parametrize("table", ["folder", "catalog"], indirect=True)
def test_partition_can_be_overwritten_with_rows_read_from_it(spark, table):
    table.replace_years(make_long_df(spark, ROWS))
    table.replace_years(table.rows([2020]).distinct())
    assert to_multiset(table.read()) == to_multiset(ROWS[1:])
    table.clear_year(2020)
    assert (to_multiset(table.read()), table.years()) == (to_multiset(ROWS[2:]), {2022})


def test_existing_catalog_table_keeps_its_layout_and_is_never_truncated(spark):
    table = CatalogTable(spark, ACCIDENTS, make_unique_table_name())
    spark.sql(
        f"CREATE TABLE {table.name} (accident int, state_ut string, year int) USING parquet"
    )
    table.append(make_long_df(spark, ROWS))
    with pytest.raises(AnalysisException):
        table.replace_years(make_long_df(spark, [(2020, "z", 9)]))
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_connector_options_pass_through_and_staging_is_cleaned_up(spark, tmp_path):
    options = {"path": str(tmp_path / "table"), "compression": "gzip"}
    table = ConnectorTable(
        spark, ACCIDENTS, "parquet", options, (tmp_path / "staging").as_uri()
    )
    table.append(make_long_df(spark, ROWS))
    assert any(
        name.endswith(".gz.parquet") for name in get_file_mtimes(tmp_path / "table")
    )
    assert list((tmp_path / "staging").iterdir()) == []
    assert "gzip" not in repr(table)


@pytest.mark.parametrize("kind", ["json", "csv"], ids=["as bigint", "as text"])
def test_load_is_idempotent_when_warehouse_returns_different_column_types(
    spark, lake, kind
):
    table = ConnectorTable(
        spark, ACCIDENTS, kind, {"path": lake.path("table"), "header": "true"}
    )
    sheet = make_sheet(spark, [2020], [("a", "1")])
    assert [list(load_missing_years(sheet, lake, table)) for _ in range(2)] == [
        [2020],
        [],
    ]
    assert to_multiset(table.rows()) == to_multiset([(2020, "a", 1)])


def test_empty_directory_from_failed_first_append_is_treated_as_empty_table(
    spark, tmp_path
):
    table = ConnectorTable(spark, ACCIDENTS, "orc", {"path": str(tmp_path)})
    assert table.missing([2020]) == [2020]


def test_unreachable_warehouse_is_not_treated_as_empty(spark):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        ConnectorTable(spark, ACCIDENTS, "no_such_connector").missing([2020])


def test_folder_table_rejects_unpartitioned_files(spark, tmp_path):
    ConnectorTable(spark, ACCIDENTS, "parquet", {"path": tmp_path}).append(
        make_long_df(spark, ROWS)
    )
    with pytest.raises(ValueError, match="one folder per year"):
        FolderTable(spark, ACCIDENTS, str(tmp_path))


def test_empty_partition_counts_as_missing_and_can_be_loaded(spark, lake):
    table = lake.table(ACCIDENTS)
    Path(table.path, "year=2020").mkdir(parents=True)
    assert table.missing([2020]) == [2020]
    add_years(table, ROWS[:2])
    assert to_multiset(table.read()) == to_multiset(ROWS[:2])


def test_append_does_not_commit_orphaned_task_output_from_killed_job(spark, lake):
    table = lake.table(ACCIDENTS)
    df = make_long_df(spark, ROWS)
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202401010000_0001_m_000000"
    FolderTable(spark, ACCIDENTS, orphaned_task_dir).append(df)
    table.append(df)
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_year_added_by_concurrent_job_is_not_duplicated(spark, lake):
    table = lake.table(ACCIDENTS)
    table.append(make_long_df(spark, ROWS))
    with pytest.raises(FileExistsError):
        add_years(table, ROWS[:2])
    assert to_multiset(table.read()) == to_multiset(ROWS)
