"""Tests for shared storage, lake zones and derived tables.

All CSV data, including the malformed lines, is synthetic.
"""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    to_multiset,
    get_file_mtimes,
    find_leftover_dirs,
    make_long_df,
    write_text,
)
from yearloom import ACCIDENTS, Lake
from yearloom.frames import create_small_df
from yearloom.operators.staged import LINES_SCHEMA
from yearloom.sources import storage
from yearloom.sources.derived import BucketedSheetTable, VersionedTable
from yearloom.sources.zones import UnclearZone


def cells(spark, rows):
    return create_small_df(spark, rows, "year int, label string, cell string")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    write_text(tmp_path / "keep.txt", "kept")
    with pytest.raises(ZeroDivisionError), storage.scratch_folder(
        spark, str(tmp_path)
    ) as scratch_dir:
        write_text(f"{scratch_dir}/part", "temporary")
        raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_commit_folder_does_not_overwrite_existing_target(spark, tmp_path):
    write_text(tmp_path / "new" / "a", "new")
    write_text(tmp_path / "old" / "a", "old")
    with pytest.raises(FileExistsError):
        storage.commit_folder(spark, str(tmp_path / "new"), str(tmp_path / "old"))
    assert (tmp_path / "old" / "a").read_text() == "old"


def test_raw_files_include_header_and_year_column(spark, lake):
    raw_zone = lake.raw(ACCIDENTS)
    raw_zone.write(
        cells(spark, [(2020, ' a "b", c ', "12.0"), (2020, None, None)]).coalesce(1)
    )
    (file,) = Path(raw_zone.folders()[2020]).glob("*.csv")
    assert (
        file.read_text() == 'year,state_ut,accident\n2020," a ""b"", c ",12.0\n2020,,\n'
    )


def test_restaging_year_overwrites_only_its_partition(spark, lake):
    raw_zone = lake.raw(ACCIDENTS)
    raw_zone.write(cells(spark, [(2020, "a", "1"), (2021, "a", "2")]))
    mtimes_before = get_file_mtimes(raw_zone.folders()[2020])
    raw_zone.write(cells(spark, [(2021, "b", "3")]))
    actual_df = raw_zone.read().select("year", "label", "cell")
    assert to_multiset(actual_df) == to_multiset([(2020, "a", "1"), (2021, "b", "3")])
    assert get_file_mtimes(raw_zone.folders()[2020]) == mtimes_before
    assert all("/raw/2021/" in path for path in raw_zone.read([2021]).inputFiles())


@pytest.mark.parametrize("multiline", [False, True])
def test_bare_year_folders_are_read_by_column_position(spark, lake, multiline):
    raw_zone = Lake(spark, lake.root, multiline).raw(ACCIDENTS)
    write_text(
        f"{raw_zone.root}/2019/2019.csv",
        "A,B,C\r\n2019,a,1\r\n  \r\nFY19,b\r\n2018,c,3,4\r\n",
    )
    assert to_multiset(
        raw_zone.read().select("folder_year", "year", "label", "cell")
    ) == to_multiset(
        [(2019, 2019, "a", "1"), (2019, None, "b", None), (2019, 2018, "c", "3")]
    )
    with pytest.raises(FileNotFoundError, match="2020"):
        raw_zone.read([2019, 2020])


@pytest.mark.parametrize("name", ["folder_year=2020", "02020"])
def test_batch_and_streaming_reads_reject_duplicate_year_folders(lake, name):
    raw_zone = lake.raw(ACCIDENTS)
    for folder in ("2020", name):
        write_text(f"{raw_zone.root}/{folder}/a.csv", "y,l,c\n2020,a,1\n")
    for read in (raw_zone.read, raw_zone.stream):
        with pytest.raises(UnclearZone, match=name):
            read()


def test_writes_one_file_per_staged_object(spark, lake):
    raw_zone = lake.raw(ACCIDENTS)
    lines = [f"2020,a,{i}" for i in range(50)]
    rows = [
        (1, line_no, "state", 2020, line)
        for line_no, line in enumerate(["y,l,c", *lines], start=1)
    ]
    rows += [(2, 7, "state", 2020, '2020,"b",1'), (3, 1, "state", 2021, "header alone")]
    raw_zone.add_objects(create_small_df(spark, rows[::-1], LINES_SCHEMA))
    assert {
        (file.parent.name, file.read_text())
        for file in Path(raw_zone.root).glob("*/part*")
    } == {
        ("2020", "\n".join(["y,l,c", *lines, ""])),
        ("2020", 'year,state_ut,accident\n2020,"b",1\n'),
        ("2021", "header alone\n"),
    }


def test_quarantine_is_partitioned_by_run(spark, lake):
    lake.quarantine("lines", spark.range(2))
    assert lake.quarantine("lines", spark.range(3)).count() == 3
    assert sorted(to_multiset(lake.quarantined("lines").select("run")).values()) == [
        2,
        3,
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(make_long_df(spark, [(2020, "a", 1)]))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            spark.range(1).selectExpr("int(raise_error('made-up failure')) AS year")
        )
    assert to_multiset(table.read()) == to_multiset([(2020, "a", 1)])
    assert find_leftover_dirs(tmp_path) == []


def test_rejects_bucket_count_change(spark, tmp_path):
    schema = "file_path string"
    df = create_small_df(spark, [("a",)], schema)
    table = BucketedSheetTable(spark, str(tmp_path), schema, buckets=4)
    table.replace(range(4), df)
    with pytest.raises(ValueError, match="8 buckets"):
        BucketedSheetTable(spark, str(tmp_path), schema, buckets=8).read()
