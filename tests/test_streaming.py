"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playledger.schemas import EVENT_STAGING, SONGPLAYS
from playledger.sources.inputs import Inputs
from playledger.sources.table import Table
from playledger.streaming import activity, ingest, runner, users
from tests.support import (
    make_arrow_table,
    assert_matches_reference,
    to_multiset,
    read_input,
    settings,
    capture_shuffle_row_counts,
    write_files,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


def write_event_file(input_dir, name, events):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(EVENT_STAGING.columns, events), input_dir / f"{name}.parquet"
    )


def run_stream_to_completion(job, warehouse, input_dir):
    job(
        warehouse,
        runner.read_parquet_stream(
            warehouse.spark, str(input_dir), EVENT_STAGING.columns, ONE_FILE_PER_TRIGGER
        ),
    ).awaitTermination()


def crash_after_next_commit(run_stream):
    """Run a stream and inject a failure after the next table commit, before Spark checkpoints the batch."""
    original_commit = Table.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Table, "commit", commit_then_fail)
        run_stream()


@pytest.mark.parametrize(
    ("job", "spec", "defined_by"),
    [
        (ingest.extend_songplays, SONGPLAYS, "songplays"),
        (users.track_profiles, users.LIVE_USERS, "live_users"),
        (users.track_spells, users.LISTENING_SPELLS, "listening_spells"),
        (activity.count_hourly, activity.HOURLY_ACTIVITY, "hourly_activity"),
        (activity.rank_trending, activity.TRENDING_TRACKS, "trending_tracks"),
    ],
)
def test_output_matches_reference_after_out_of_order_batches_and_crash(
    job, spec, defined_by, warehouse, odd_dir, tmp_path
):
    if spec is SONGPLAYS:
        job = partial(job, catalogue=Inputs(warehouse.spark, odd_dir).catalogue)
    events = read_input(odd_dir, "event_staging")
    input_dir = tmp_path / "inbox"
    write_event_file(input_dir, "first", events[:600])
    run_stream_to_completion(job, warehouse, input_dir)
    write_event_file(input_dir, "second", events[600:-5])
    crash_after_next_commit(lambda: run_stream_to_completion(job, warehouse, input_dir))
    write_event_file(input_dir, "third", events[-5:])
    run_stream_to_completion(job, warehouse, input_dir)
    assert_matches_reference(
        warehouse.table(spec).read().drop("songplay_id"), odd_dir, defined_by
    )


@pytest.mark.parametrize("job", [activity.count_hourly, activity.rank_trending])
def test_late_event_does_not_shuffle_entire_day(job, warehouse, tmp_path):
    timestamps = [
        datetime(2018, 11, 1) + timedelta(seconds=17 * i) for i in range(5000)
    ]
    events = [
        {"page": "NextSong", "ts": ts, "song": str(ts), "artist": "Ann"}
        for ts in timestamps
    ]
    write_event_file(tmp_path / "inbox", "day", events[1:])
    run_stream_to_completion(job, warehouse, tmp_path / "inbox")
    write_event_file(tmp_path / "inbox", "late", events[:1])
    with settings(warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with capture_shuffle_row_counts(warehouse.spark) as shuffle_rows:
            run_stream_to_completion(job, warehouse, tmp_path / "inbox")
    assert max(shuffle_rows) < 100


def test_late_play_merges_listening_spells_across_midnight(warehouse, tmp_path):
    def make_ts(minutes):
        return datetime(2018, 11, 1) + timedelta(minutes=minutes)

    for name, minute_offsets in {"apart": [-30, 30, 60.001], "late": [0]}.items():
        write_event_file(
            tmp_path / "inbox",
            name,
            [
                {"page": "NextSong", "userid": "1", "ts": make_ts(n)}
                for n in minute_offsets
            ],
        )
        run_stream_to_completion(users.track_spells, warehouse, tmp_path / "inbox")
    assert to_multiset(warehouse.table(users.LISTENING_SPELLS).read()) == to_multiset(
        [
            ("1", make_ts(-30), make_ts(30), 3),
            ("1", make_ts(60.001), make_ts(60.001), 1),
        ]
    )


def test_raw_logs_are_staged_exactly_once_and_reloaded_after_reset(warehouse, tmp_path):
    def run_stream():
        ingest.load_events(
            warehouse, f"{tmp_path}/logs", limit=ONE_FILE_PER_TRIGGER
        ).awaitTermination()

    # The truncated line is synthetic test data.
    write_files(tmp_path, {"logs/2018/a b.json": '{"ts":1}\n\n{"ts":\n{"ts":1}\n'})
    crash_after_next_commit(run_stream)
    write_files(tmp_path, {"logs/2018/11/c.json": '{"ts":2}'})
    # An upload can preserve a file's original modification time.
    os.utime(tmp_path / "logs/2018/11/c.json", (0, 0))
    run_stream()

    staging = warehouse.table(EVENT_STAGING)
    expected = to_multiset(
        [
            ("logs/2018/a b.json", 1),
            ("logs/2018/a b.json", 4),
            ("logs/2018/11/c.json", 1),
        ]
    )
    assert (
        to_multiset(staging.read(extras=True).select("file_path", "line_number"))
        == expected
    )
    assert to_multiset(staging.rejected().select("file_path", "line_number")) == {
        ("logs/2018/a b.json", 3): 1
    }
    assert len(to_multiset(staging.read().select("id"))) == 3

    warehouse.reset()
    run_stream()
    assert (
        to_multiset(staging.read(extras=True).select("file_path", "line_number"))
        == expected
    )
