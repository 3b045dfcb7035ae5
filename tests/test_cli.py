"""End-to-end CLI tests, from synthetic CSV files to tables."""

from __future__ import annotations

import json
import uuid

import pytest

from tests.support import to_multiset, get_file_mtimes, make_long_df, write_text
from yearloom import ACCIDENTS, cli
from yearloom.sources.derived import VersionedTable

SHEET_CSV = (
    "Sl. No.,States/UTs,2020,2021\r\n1,North,10,NA\r\n2,South,5.0,7*\r\n3,East,1,2\r\n"
)
EXPECTED_TOTALS = {"2020": {"rows": 3, "total": 16}, "2021": {"rows": 3, "total": 2}}


@pytest.fixture
def run(lake, capsys):
    """Run a command against the test lake, check its exit status and return its JSON output."""

    def run_command(name, *options, status=0):
        assert cli.main([name, "--lake", lake.root, *map(str, options)]) == status
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def sheet(tmp_path):
    return (
        "--dataset",
        "state",
        "--sheet",
        write_text(tmp_path / "sheet.csv", SHEET_CSV),
    )


def test_monthly_workflow(run, sheet, tmp_path):
    assert run("check", *sheet) == {"missing_years": [2020, 2021]}
    assert run("profile", *sheet)["first_rows"][0]["cells"] == ["10", "NA"]
    assert run("load", *sheet) == {"loaded": EXPECTED_TOTALS}
    assert run("load", *sheet) == {"loaded": {}}
    assert [year["status"] for year in run("reconcile", *sheet)["years"]] == [
        "match"
    ] * 2
    assert run("publish-dashboard")["rows"] == 6 + 3 + 2
    assert run("export-sheet", *sheet[:2], "--target", tmp_path / "wide") == {
        "years": [2020, 2021]
    }


def test_incomplete_year_defers_load_and_summary_refresh(run, sheet):
    assert list(run("load", *sheet, "--max-gap-percent", 50)["loaded"]) == ["2020"]
    assert run("refresh-summary", *sheet[:2])["merged_years"] == []
    load_result = run("load", *sheet, "--max-gap-percent", 50, "--mend-cells")
    assert load_result == {"loaded": {"2021": {"rows": 3, "total": 9}}}
    assert run("refresh-summary", *sheet[:2])["merged_years"] == [2021]


def test_detects_and_repairs_duplicate_and_partial_loads(spark, lake, run, sheet):
    corrupt_rows = [(2020, "North", 10), (2020, "South", 4)] * 2 + [(2021, "East", 2)]
    lake.table(ACCIDENTS).append(make_long_df(spark, corrupt_rows))
    run("reconcile", *sheet, status=1)
    years = run("check-health", *sheet[:2], status=1)["years"]
    assert [(year["repeated"], year["partial"]) for year in years] == [
        (True, False),
        (False, True),
    ]
    assert run("undo-repeats", *sheet[:2]) == {"times_appended": {"2020": 2}}
    assert run("append-missing-labels", *sheet) == {"appended_rows": 3}
    assert run("reload-drifted", *sheet) == {
        "years": {"2020": "replaced", "2021": "kept"}
    }
    partitions = run("compact", *sheet[:2], "--files-per-year", 1)["folders"]
    assert [
        (partition["total"], partition["file_count"]) for partition in partitions
    ] == [(16, 1), (2, 1)]


def test_checks_and_repairs_parse_cells_consistently_with_load(lake, run, tmp_path):
    path = write_text(
        tmp_path / "odd.csv", 'Sl. No.,States/UTs,2020\n1,A,"1,012"\n2,B,NA\n'
    )
    sheet_args = "--dataset", "state", "--sheet", path, "--mend-cells", "--keep-nulls"
    run("load", *sheet_args)
    mtimes_after_load = get_file_mtimes(lake.root)
    run("reconcile", *sheet_args)
    assert run("reload-drifted", *sheet_args) == {"years": {"2020": "kept"}}
    assert get_file_mtimes(lake.root) == mtimes_after_load
    write_text(path, "Sl. No.,States/UTs,2020\n3,C,7*\n4,D,\n")
    run("append-missing-labels", *sheet_args)
    values_by_label = dict(lake.table(ACCIDENTS).rows().drop("year").collect())
    assert values_by_label == {"A": 1012, "B": None, "C": 7, "D": None}


def test_incremental_summary_matches_full_rebuild_with_out_of_range_year(
    spark, lake, run
):
    summaries = []
    for rows, options in (
        ([(2020, "a", 1)], []),
        ([(20201, "a", 5)], []),
        ([], ["--rebuild"]),
    ):
        lake.table(ACCIDENTS).append(make_long_df(spark, rows))
        path = run("refresh-summary", "--dataset", "state", *options)["summary"]
        summaries.append(to_multiset(VersionedTable(spark, path).read()))
    assert summaries[1] == summaries[2] == to_multiset([("a", 2020, 20201, 2, 2, 6)])


def test_supports_per_dataset_folder_and_table_overrides(spark, lake, run, tmp_path):
    write_text(f"{lake.root}/roads/raw/2020/2020.csv", "y,l,c\n2020,North,1\n")
    write_text(tmp_path / "elsewhere/raw/2021/2021.csv", "y,l,c\n2021,Head on,2\n")
    table_name = f"deaths_{uuid.uuid4().hex}"
    run(
        "publish-missing",
        *("--folder", "state=roads", "--folder", f"people-killed={tmp_path}/elsewhere"),
        *(
            "--table",
            "state=db/crashes",
            "--catalog-table",
            f"people-killed={table_name}",
        ),
    )
    assert to_multiset(spark.read.parquet(lake.path("db", "crashes"))) == to_multiset(
        [("North", 1, 2020)]
    )
    assert to_multiset(spark.table(table_name)) == to_multiset([("Head on", 2, 2021)])


def test_rolls_back_load_and_restores_table(lake, run):
    write_text(f"{lake.root}/state/raw/2020/2020.csv", "y,l,c\n2020,North,1\n")
    run("publish", "--dataset", "state", "--year", 2020, "--record")
    (load,) = run("list-loads", "--dataset", "state")["loads"]
    assert (
        run("withdraw", "--dataset", "state", "--load", load["number"])["state"]
        == "withdrawn"
    )
    assert (
        "no load 7"
        in run("withdraw", "--dataset", "state", "--load", 7, status=1)["error"]
    )
    assert run("restore", "--dataset", "state") == {"folders": {"2020": "restored"}}


def test_publishes_backfill_through_connector(spark, run, sheet, tmp_path):
    assert run("backfill-raw", *sheet) == {"unreadable_cells": 1}
    connector_args = "--format", "orc", "--option", f"path={tmp_path}/{{dataset}}"
    result = run(
        "publish-missing", *connector_args, "--staging", (tmp_path / "bucket").as_uri()
    )
    assert result == {"state": EXPECTED_TOTALS, "people-killed": {}}
    assert spark.read.orc(str(tmp_path / "state")).count() == 6


def test_publishes_year_to_catalog_table(spark, lake, run):
    write_text(
        f"{lake.root}/state/raw/2020/2020.csv", "y,l,c\n2020,North,1\n2020,South,2.0\n"
    )
    table_name = f"accidents_{uuid.uuid4().hex}"
    publish_args = "--dataset", "state", "--year", 2020, "--catalog-table", table_name
    assert run("publish", *publish_args) == {"published_rows": 2}
    assert run("publish", *publish_args, "--replace", "--strict") == {
        "published_rows": 2
    }
    assert to_multiset(spark.table(table_name)) == to_multiset(
        [("North", 1, 2020), ("South", None, 2020)]
    )


def test_exits_nonzero_when_partition_fails_audit(lake, run):
    write_text(
        f"{lake.root}/state/raw/2020/2020.csv", "y,l,c\n2020,North,1\nFY20,South,2\n"
    )
    assert run("publish-audited", status=1)["folders"][0]["rejected"] == 1
    assert run("publish-audited", "--mend-years")["folders"][0]["table_total"] == 3
    assert run("publish-audited") == {"folders": []}


def test_watch_raw_publishes_new_files_and_quarantines_invalid_rows(spark, lake, run):
    write_text(f"{lake.root}/state/raw/2020/a.csv", "y,l,c\n2020,North,1\n")
    run("watch-raw")
    write_text(f"{lake.root}/state/raw/2021/2021.csv", "y,l,c\n2021,North,2.0\nx\n")
    result = run("watch-raw")
    published_df = spark.read.parquet(f"{result['rows']}/state")
    assert to_multiset(published_df.drop("batch")) == to_multiset(
        [("North", 1, 2020), ("North", 2, 2021)]
    )
    rejected_df = spark.read.parquet(f"{result['rows']}/quarantine")
    assert to_multiset(rejected_df.select("folder_year", "fault")) == to_multiset(
        [(2021, "bad_year")]
    )


def test_loads_merges_and_watches_inbox(spark, run, tmp_path):
    write_text(tmp_path / "inbox/state/roads/2022-01-01.csv", SHEET_CSV)
    write_text(
        tmp_path / "inbox/state/roads/2023-01-01.csv", SHEET_CSV.replace("NA", "4")
    )
    inbox_args = "--inbox", tmp_path / "inbox"
    assert run("load-inbox", *inbox_args, "--target", tmp_path / "rows") == {
        "loaded_rows": 12
    }
    assert run("record-history", *inbox_args)["rows"] == 7
    output_paths = run("merge-inbox", *inbox_args, "--since", "2001-01-01") | run(
        "watch-inbox", *inbox_args
    )
    output_paths["new_years"] += "/rows"
    assert {
        name: spark.read.parquet(path).count() for name, path in output_paths.items()
    } == {
        "latest_figures": 6,
        "new_years": 12,
        "alerts": 2,
        "editions": 2,
        "latest_years": 6,
        "deliveries": 2,
    }


def test_runs_query_by_name(spark, small_dir, tmp_path, capsys):
    query_args = ["query", "missing_years", "--tables", small_dir]
    assert cli.main(query_args) == 0
    printed_rows = json.loads(capsys.readouterr().out)["first_rows"]
    assert cli.main([*query_args, "--output", str(tmp_path / "result")]) == 0
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert (
        to_multiset(output_df)
        == to_multiset(row.values() for row in printed_rows)
        != {}
    )


def test_invalid_sheet_reports_one_line_error(run, sheet):
    result = run("load", "--dataset", "people-killed", *sheet[2:], status=1)
    assert "no column 'Type of Collision'" in result["error"]


@pytest.mark.parametrize(
    "arguments",
    [
        "publish --dataset state",
        "publish --year 2020",
        "publish --dataset deaths --year 2020",
        "publish --dataset state --year 2020 --format orc --replace",
        "publish --dataset state --year 2020 --replace --record",
        "compact --dataset state --format orc",
        "publish-missing --catalog-table one_for_both",
        "publish-missing --folder one_for_both",
        "publish-missing --format orc --option path=one_for_both",
        "publish-missing --option path=ignored",
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments.split())
