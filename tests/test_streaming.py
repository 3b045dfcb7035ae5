"""Tests for streaming jobs that are restarted between arrivals. All test data is synthetic."""

from __future__ import annotations

import os
from datetime import date
from functools import partial

import pytest

from tests.support import (
    to_multiset,
    make_edition,
    make_files_df,
    make_lines_df,
    make_long_df,
    make_sheet,
    write_text,
)
from yearloom import ACCIDENTS, FATALITIES, backfill
from yearloom.operators.staged import parse_lines
from yearloom.plans.inbox import LATEST_YEARS_SCHEMA
from yearloom.sources.derived import BucketedSheetTable
from yearloom.sources.inbox import stream_inbox
from yearloom.streaming import inbox, lines
from yearloom.streaming.runner import StreamRunner, await_all

OLD_EDITION = make_edition(1, "2022-01-10", "2020,2021", "North,1,2", "South,3,4")
NEW_EDITION = make_edition(2, "2023-01-10", "2021,2022", "North,5,6")
RESENT_EDITION = make_edition(
    3, "2022-01-10", "2020,2021", "North,1,2", "South,3,4", received="2030-01-10"
)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source and runs a job on all available data.

    The helper then deletes the last checkpoint commit to simulate a crash right after the
    write, so every restart begins by replaying the last micro-batch.
    """
    source_dir = str(tmp_path / "arrived")
    checkpoint_dir = tmp_path / "checkpoint"

    def append_and_run(job, df):
        df.coalesce(1).write.mode("append").parquet(source_dir)
        stream_df = spark.readStream.schema(df.schema).parquet(source_dir)
        await_all(
            job(stream_df, runner=StreamRunner(str(checkpoint_dir), state_partitions=2))
        )
        for commits_dir in checkpoint_dir.glob("*/commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commits_dir.iterdir()
                if entry.name.isdigit()
            )
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    return append_and_run


def test_lines_are_published_and_counted_exactly_once(spark, deliver, target):
    def job(stream_df, runner):
        parsed_df = parse_lines(stream_df)
        publish_queries = lines.publish_lines(parsed_df, target, runner)
        return publish_queries + lines.track_progress(
            parsed_df, f"{target}/progress", runner
        )

    deliver(
        job, make_lines_df(spark, {("state", 2020): ["2020,a,1.0", "2020,a,", "x,a,1"]})
    )
    assert to_multiset(lines.read_progress(spark, f"{target}/progress")) == {
        ("state", 2020, 2, 1, 1, 1): 1
    }
    second_batch = {("state", 2020): ["2020,a,1"], ("deaths", 2020): ["2020,b,2"]}
    deliver(job, make_lines_df(spark, second_batch))

    published_df = lines.read_published(spark, target, ACCIDENTS)
    assert to_multiset(published_df) == {(2020, "a", 1): 2, (2020, "a", 0): 1}
    assert lines.read_published(spark, target, FATALITIES).collect() == []
    assert to_multiset(
        spark.read.parquet(f"{target}/quarantine").select("line", "fault")
    ) == to_multiset([("x,a,1", "bad_year"), ("2020,b,2", "unknown_dataset")])
    assert to_multiset(lines.read_progress(spark, f"{target}/progress")) == to_multiset(
        [("state", 2020, 3, 1, 1, 2), ("deaths", 2020, 1, 0, 0, 2)]
    )


def test_streaming_and_batch_reads_of_raw_zone_match(spark, lake, tmp_path, target):
    raw_zone = lake.raw(ACCIDENTS)
    write_text(f"{raw_zone.root}/2020/2020.csv", "y,l,c\n2020,Superseded,9\n")
    write_text(f"{raw_zone.root}/2021/2021.csv", "y,l,c\n2021,Staged,2\n")
    backfill(make_sheet(spark, [2020], [("two\nlines", "1")]), lake)
    (query,) = lines.publish_lines(
        raw_zone.stream(), target, StreamRunner(str(tmp_path / "checkpoint"))
    )
    await_all([query])
    streamed_df = lines.read_published(spark, target, ACCIDENTS).select("year", "label")
    assert to_multiset(streamed_df) == to_multiset(
        [(2020, "two\nlines"), (2021, "Staged")]
    )
    assert to_multiset(streamed_df) == to_multiset(
        raw_zone.read().select("year", "label")
    )


def test_loads_years_that_were_missing_at_first_start(spark, deliver, target):
    def make_job(existing_years):
        existing_dfs = {
            ACCIDENTS: make_long_df(spark, [(year, "a", 1) for year in existing_years])
        }
        return partial(inbox.load_new_years, stored=existing_dfs, target=target)

    deliver(
        make_job([2020, None]),
        make_files_df(spark, [OLD_EDITION, (9, *NEW_EDITION[1:5], None)]),
    )
    deliver(make_job([2020, 2021]), make_files_df(spark, [NEW_EDITION]))
    assert to_multiset(
        inbox.read_new_rows(spark, target).select("file_id", "year", "figure")
    ) == to_multiset([(1, 2021, 2), (1, 2021, 4), (2, 2021, 5), (2, 2022, 6)])
    quarantined_df = spark.read.parquet(f"{target}/quarantine").select(
        "file_id", "verdict"
    )
    assert to_multiset(quarantined_df) == to_multiset([(9, "empty")])


def test_new_year_alert_is_emitted_immediately_and_only_once(spark, deliver, target):
    existing_dfs = {ACCIDENTS: make_long_df(spark, [(2020, "a", 1)])}
    job = partial(inbox.alert_new_years, stored=existing_dfs, target=target)
    deliver(job, make_files_df(spark, [OLD_EDITION]))
    assert to_multiset(inbox.read_alerts(spark, target)) == to_multiset(
        [("state", "a", 2021)]
    )
    deliver(job, make_files_df(spark, [NEW_EDITION, RESENT_EDITION]))
    assert to_multiset(inbox.read_alerts(spark, target).select("year")) == to_multiset(
        [(2021,), (2022,)]
    )


def test_resent_file_is_deduplicated_regardless_of_delay(spark, deliver, target):
    job = partial(inbox.drop_resent, target=target)
    original_conf = spark.conf.getAll
    deliver(job, make_files_df(spark, [OLD_EDITION, NEW_EDITION]))
    assert inbox.read_editions(spark, target).count() == 2
    deliver(
        job,
        make_files_df(
            spark, [RESENT_EDITION, (*RESENT_EDITION[:5], f"{OLD_EDITION[5]}\n")]
        ),
    )
    expected_sizes = [
        (len(OLD_EDITION[5]),),
        (len(NEW_EDITION[5]),),
        (len(OLD_EDITION[5]) + 1,),
    ]
    assert to_multiset(
        inbox.read_editions(spark, target).select("content_bytes")
    ) == to_multiset(expected_sizes)
    assert spark.conf.getAll == original_conf


def test_late_file_updates_metrics_for_its_issue_month(spark, deliver, target):
    job = partial(inbox.monitor_deliveries, target=target)
    january = date(2022, 1, 1)
    deliver(job, make_files_df(spark, [OLD_EDITION, NEW_EDITION]))
    assert ("state", january, 1, 0, 0, 0) in to_multiset(
        inbox.read_deliveries(spark, target)
    )
    deliver(job, make_files_df(spark, [(*RESENT_EDITION[:5], None)]))
    delay_seconds = (RESENT_EDITION[4] - RESENT_EDITION[3]).total_seconds()
    assert to_multiset(inbox.read_deliveries(spark, target)) == to_multiset(
        [
            ("state", january, 2, 1, 1, delay_seconds),
            ("state", date(2023, 1, 1), 1, 0, 0, 0),
        ]
    )


def test_out_of_order_edition_only_adds_years_absent_from_newer_editions(
    spark, deliver, target
):
    table = BucketedSheetTable(spark, target, LATEST_YEARS_SCHEMA, buckets=2)
    for edition in (NEW_EDITION, OLD_EDITION):
        deliver(
            partial(inbox.keep_newest_years, table=table),
            make_files_df(spark, [edition]),
        )
    assert to_multiset(table.read().select("year", "file_id", "figure")) == to_multiset(
        [(2020, 1, 1), (2020, 1, 3), (2021, 2, 5), (2022, 2, 6)]
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, target):
    runner = StreamRunner(str(tmp_path / "checkpoint"), state_partitions=1)
    for name, mtime in (("recent", 1_700_000_000), ("old", 1_000_000_000)):
        path = write_text(tmp_path / f"inbox/state/roads/{name}.csv", OLD_EDITION[5])
        os.utime(path, (mtime, mtime))
        await_all(
            inbox.drop_resent(
                stream_inbox(spark, str(tmp_path / "inbox")), target, runner
            )
        )
    assert inbox.read_editions(spark, target).count() == 2


def test_one_failing_query_stops_the_others(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("made-up failure")

    runner = StreamRunner(str(tmp_path), interval="1 second")
    rate_df = spark.readStream.format("rate").load()
    queries = [
        runner.each_batch("sound", rate_df, lambda batch_df, batch_id: None),
        runner.each_batch("failing", rate_df, fail_batch),
    ]
    with pytest.raises(Exception, match="made-up failure"):
        await_all(queries)
    assert not any(query.isActive for query in queries)
