"""Tests for inbox file ingestion and edition handling. All files, valid or not, are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    make_edition,
    get_file_mtimes,
    make_files_df,
    write_text,
)
from yearloom.operators import deliveries, editions
from yearloom.plans import inbox
from yearloom.queries.tables import TableReader
from yearloom.reports import revisions
from yearloom.sources.derived import JsonStateStore, BucketedSheetTable
from yearloom.sources.inbox import read_inbox

FIRST_EDITION = make_edition(
    1, "2022-01-10", "2020,2021", "North,1,2", "South,3,4", "South,1,NA"
)
SECOND_EDITION = make_edition(2, "2023-01-10", "2021,2022", "North,5,6")
THIRD_EDITION = make_edition(3, "2023-06-10", "2022,2021", "North,6,2")


def test_read_inbox_parses_dataset_sheet_and_issue_time_from_path(spark, tmp_path):
    root = tmp_path / "in box"
    write_text(root / "state/north/roads/2024-03-01T093000 (resent).csv", "café")
    write_text(root / "people-killed/south/2023-01-02.csv", "b")
    write_text(root / "state/east/latest.csv", "c")
    files = {row.content: row for row in read_inbox(spark, str(root)).collect()}
    assert files["café"][1:4] == (
        "state",
        "state/north/roads",
        datetime(2024, 3, 1, 9, 30),
    )
    assert files["b"][1:4] == (
        "people-killed",
        "people-killed/south",
        datetime(2023, 1, 2),
    )
    assert files["c"].issued_at == files["c"].received_at
    assert len({file.file_id for file in files.values()}) == 3
    assert read_inbox(spark, str(root), since=datetime(2200, 1, 1)).collect() == []


def test_invalid_files_are_quarantined_without_failing_load(spark, lake):
    invalid_files = {
        "empty": " \r\n",
        "no_year_column": "<html>Please sign in</html>",
        "wrong_label_column": "Sl. No.,Type of Collision,2020\n1,a,2",
        "no_rows": "Sl. No.,States/UTs,2020\n\n",
    }
    rows = [
        (file_id, *SECOND_EDITION[1:5], content)
        for file_id, content in enumerate(invalid_files.values(), start=10)
    ]
    files_df = make_files_df(
        spark, [SECOND_EDITION, (9, None, *SECOND_EDITION[2:]), *rows]
    )
    loaded_df = inbox.load_files(files_df, lake, lake.path("rows"))
    assert to_multiset(loaded_df) == to_multiset(
        [(2, "state", 2021, "North", 5), (2, "state", 2022, "North", 6)]
    )
    assert any(
        "dataset=state/year=2022/" in name
        for name in get_file_mtimes(lake.path("rows"))
    )
    quarantined = dict(lake.quarantined("files").select("verdict", "content").collect())
    assert quarantined == invalid_files | {"unknown_dataset": SECOND_EDITION[-1]}


def test_file_is_validated_against_its_own_header(spark):
    file = make_edition(
        1, "2022-01-01", "2021,2020.1,2021,2020", "a,1,2,3,4", "b,1", "c,1,2,3,4,5"
    )
    files_df = make_files_df(spark, [file])
    assert to_multiset(deliveries.extract_header_years(files_df)) == to_multiset(
        [(1, 2021, 3, 2), (1, 2020, 6, 1)]
    )
    assert to_multiset(deliveries.validate_files(files_df)) == to_multiset(
        [(1, "ok", 2, 1, 3, 2)]
    )


@pytest.mark.parametrize(
    "batches",
    [
        [[FIRST_EDITION], [SECOND_EDITION], [SECOND_EDITION]],
        [[SECOND_EDITION], [FIRST_EDITION]],
    ],
)
def test_merge_upserts_latest_figures_in_any_order_and_keeps_omitted_keys(
    spark, tmp_path, batches
):
    table = BucketedSheetTable(
        spark, str(tmp_path), inbox.LATEST_FIGURES_SCHEMA, buckets=4
    )
    for batch in batches:
        inbox.merge_latest_figures(make_files_df(spark, batch), table)
    assert to_multiset(
        table.read().select("year", "label", "figure", "file_id")
    ) == to_multiset(
        [(2020, "North", 1, 1), (2020, "South", 4, 1), (2021, "South", 4, 1)]
        + [(2021, "North", 5, 2), (2022, "North", 6, 2)]
    )


def test_merge_does_not_rewrite_buckets_of_other_sheets(spark, tmp_path):
    table = BucketedSheetTable(
        spark, str(tmp_path), inbox.LATEST_FIGURES_SCHEMA, buckets=64
    )
    inbox.merge_latest_figures(make_files_df(spark, [FIRST_EDITION]), table)
    files_before = set(table.read().inputFiles())
    other_edition = make_edition(5, "2023-01-01", "2020", "East,1", path="b")
    inbox.merge_latest_figures(make_files_df(spark, [other_edition]), table)
    assert files_before < set(table.read().inputFiles())


def test_merge_rewrites_only_changed_buckets(spark, tmp_path):
    table = BucketedSheetTable(
        spark, str(tmp_path), inbox.LATEST_FIGURES_SCHEMA, buckets=64
    )
    initial_editions = [
        FIRST_EDITION,
        make_edition(5, "2023-01-01", "2020", "East,1", path="b"),
    ]
    inbox.merge_latest_figures(make_files_df(spark, initial_editions), table)
    mtimes_before = get_file_mtimes(tmp_path)
    files_before = set(table.read().inputFiles())
    inbox.merge_latest_figures(make_files_df(spark, initial_editions), table)
    assert get_file_mtimes(tmp_path) == mtimes_before
    inbox.merge_latest_figures(
        make_files_df(spark, [*initial_editions, SECOND_EDITION]), table
    )
    assert (len(files_before), len(files_before & set(table.read().inputFiles()))) == (
        2,
        1,
    )


def test_failure_during_bucket_swap_loses_no_data(spark, tmp_path):
    table = BucketedSheetTable(
        spark, str(tmp_path), inbox.LATEST_YEARS_SCHEMA, buckets=2
    )
    for file in (FIRST_EDITION, SECOND_EDITION):
        inbox.replace_superseded_years(make_files_df(spark, [file]), table)
    rows_before = to_multiset(table.read())
    with patch.object(JsonStateStore, "write", side_effect=OSError), pytest.raises(
        OSError
    ):
        inbox.replace_superseded_years(make_files_df(spark, [THIRD_EDITION]), table)
    assert to_multiset(table.read()) == rows_before
    inbox.replace_superseded_years(make_files_df(spark, [THIRD_EDITION]), table)
    assert to_multiset(table.read().select("year", "file_id")) == {
        (2020, 1): 3,
        (2021, 3): 1,
        (2022, 3): 1,
    }


def test_newer_editions_replace_whole_years_and_older_ones_write_nothing(
    spark, tmp_path
):
    table = BucketedSheetTable(
        spark, str(tmp_path), inbox.LATEST_YEARS_SCHEMA, buckets=4
    )
    for batch in ([FIRST_EDITION], [SECOND_EDITION]):
        inbox.replace_superseded_years(make_files_df(spark, batch), table)
    assert to_multiset(table.read().select("year", "label", "figure")) == to_multiset(
        [(2020, "North", 1), (2020, "South", 3), (2020, "South", 1)]
        + [(2021, "North", 5), (2022, "North", 6)]
    )
    mtimes_before = get_file_mtimes(tmp_path)
    inbox.replace_superseded_years(
        make_files_df(spark, [FIRST_EDITION, SECOND_EDITION]), table
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_replay_uses_latest_file_per_month_and_keeps_loaded_years(spark, tmp_path):
    superseded_edition = make_edition(7, "2022-01-05", "2019,2020", "North,8,9")
    files_df = make_files_df(spark, [superseded_edition, FIRST_EDITION, SECOND_EDITION])
    loaded_df = inbox.replay_monthly_loads(files_df, str(tmp_path / "rows"))
    assert set(to_multiset(loaded_df.select("year", "file_id"))) == {
        (2020, 1),
        (2021, 1),
        (2022, 2),
    }
    missed_df = revisions.find_missed_revisions(files_df).select(
        "year", "loaded_total", "newest_total"
    )
    assert to_multiset(missed_df) == to_multiset([(2019, None, 8), (2021, 6, 5)])


def test_figure_history_has_one_version_per_change(spark):
    history_df = editions.figure_history(
        make_files_df(spark, [THIRD_EDITION, FIRST_EDITION, SECOND_EDITION])
    )
    north_df = history_df.filter((F.col("label") == "North") & (F.col("year") > 2020))
    first_ts = FIRST_EDITION[3]
    second_ts = SECOND_EDITION[3]
    third_ts = THIRD_EDITION[3]
    assert to_multiset(
        north_df.select("year", "version_no", "figure", "valid_from", "valid_to")
    ) == to_multiset(
        [
            (2021, 1, 2, first_ts, second_ts),
            (2021, 2, 5, second_ts, third_ts),
            (2021, 3, 2, third_ts, None),
        ]
        + [(2022, 1, 6, second_ts, None)]
    )
    totals_df = (
        revisions.compute_month_end_totals(history_df)
        .filter("year = 2021")
        .select("month", "total")
    )
    assert sorted(to_multiset(totals_df)) == [
        (date(2022, 1, 1), 6),
        (date(2023, 1, 1), 9),
        (date(2023, 6, 1), 6),
    ]


@pytest.mark.parametrize("job", [editions.figure_history, editions.header_changes])
def test_result_is_independent_of_slice_count(spark, awkward_dir, job):
    files_df = TableReader(spark, awkward_dir).files()
    assert (
        to_multiset(job(files_df, slices=23))
        == to_multiset(job(files_df, slices=1))
        != {}
    )


def test_finds_lagging_sheets(spark):
    current_editions = [
        make_edition(file_id, "2024-01-01", "2023", "a,1", path=f"p{file_id}")
        for file_id in (5, 6)
    ]
    header_only_edition = make_edition(7, "2024-01-01", "2023", path="header only")
    lagging_df = revisions.find_lagging_sheets(
        make_files_df(
            spark,
            [FIRST_EDITION, SECOND_EDITION, *current_editions, header_only_edition],
        )
    )
    assert to_multiset(
        lagging_df.select("file_path", "newest_year", "expected_year")
    ) == to_multiset([("a", 2022, 2023), ("header only", None, 2023)])
