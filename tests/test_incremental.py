"""Tests that incremental jobs are idempotent and write only changed data."""

import json
from datetime import date, datetime

import pytest

from playledger import Warehouse
from playledger.plans import incremental, loads, queries
from playledger.plans.incremental import CURRENT_SONGS, CURRENT_USERS, DAILY_TOTALS
from playledger.schemas import EVENT_STAGING, SONGPLAYS
from playledger.sources.table import Table
from tests.delivery import ALPHA, write_delivery, to_json_lines
from tests.support import (
    to_multiset,
    make_catalogue_df,
    make_events_df,
    write_files,
    write_inputs,
)

DAWN = {"title": "Dawn", "artist_name": "Ann", "song_id": "S1", "artist_id": "A1"}


def make_play_event(day, **overrides):
    return {"ts": datetime(2018, 11, day), "song": "Dawn", "artist": "Ann", **overrides}


def test_append_new_plays_is_idempotent_and_preserves_existing_rows(spark, warehouse):
    catalogue_df = make_catalogue_df(spark, [DAWN])
    fact_table = warehouse.table(SONGPLAYS)
    incremental.append_new_plays(
        warehouse,
        make_events_df(spark, [make_play_event(1, sessionid=None), make_play_event(5)]),
        catalogue_df,
    )
    existing_rows = to_multiset(fact_table.read())
    batch_df = make_events_df(
        spark,
        [
            make_play_event(1, sessionid=None),
            make_play_event(2),
            make_play_event(2),
            make_play_event(5, level="premium"),
        ],
    )

    appended = incremental.append_new_plays(warehouse, batch_df, catalogue_df)
    assert (appended.n_rows, appended.n_rejected) == (2, 1)
    before_rerun = to_multiset(fact_table.read()), to_multiset(fact_table.rejected())
    incremental.append_new_plays(warehouse, batch_df, catalogue_df)
    assert (
        to_multiset(fact_table.read()),
        to_multiset(fact_table.rejected()),
    ) == before_rerun
    assert (
        existing_rows <= to_multiset(fact_table.read())
        and len(to_multiset(fact_table.read().select("songplay_id"))) == 4
    )


def test_backfill_inserts_previously_unmatched_plays_once(spark, warehouse):
    events_df = make_events_df(
        spark,
        [
            make_play_event(1),
            make_play_event(2, song="Tide"),
            make_play_event(2, song="Tide"),
            make_play_event(3, song="Tide", userid=""),
        ],
    )
    new_song = {**DAWN, "title": "Tide ", "song_id": "S2"}
    args = (
        warehouse,
        events_df,
        make_catalogue_df(spark, [DAWN]),
        make_catalogue_df(spark, [DAWN, new_song, new_song]),
    )
    incremental.backfill_plays(*args)
    incremental.backfill_plays(*args)
    songplays_df = warehouse.table(SONGPLAYS).read(extras=True)
    assert to_multiset(songplays_df.select("event_id", "song_id")) == to_multiset(
        [(1, "S2"), (2, "S2")]
    )
    assert to_multiset(warehouse.table(SONGPLAYS).rejected().select("event_id")) == {
        (3,): 1
    }


def test_late_or_tied_events_do_not_overwrite_a_user(spark, warehouse):
    incremental.merge_users(
        warehouse,
        make_events_df(spark, [make_play_event(5, userid=user) for user in "123"]),
    )
    day_by_user = {"1": 4, "2": 5, "03": 6, "4": 1}
    batch_df = make_events_df(
        spark,
        [
            make_play_event(day, userid=user, level="paid")
            for user, day in day_by_user.items()
        ],
    )
    report_df = incremental.build_merge_report(
        warehouse.table(CURRENT_USERS), incremental.merge_users(warehouse, batch_df)
    )
    assert to_multiset(report_df.select("user_id", "level", "action")) == to_multiset(
        [
            (1, "free", "kept"),
            (2, "free", "kept"),
            (3, "paid", "updated"),
            (4, "paid", "inserted"),
        ]
    )
    assert incremental.merge_users(warehouse, batch_df).n_rows == 0


def test_merge_songs_replaces_whole_rows_and_rejects_invalid_rows(spark, warehouse):
    incremental.merge_songs(
        warehouse, make_catalogue_df(spark, [{**DAWN, "year": 1999}]), ["id"]
    )
    batch_df = make_catalogue_df(
        spark, [{**DAWN, "title": None}, {**DAWN, "year": 19990101}]
    )
    merge_result = incremental.merge_songs(warehouse, batch_df, ["id"])
    assert (merge_result.n_rows, merge_result.n_rejected) == (1, 1)
    assert incremental.merge_songs(warehouse, batch_df, ["id"]).n_rows == 0
    assert to_multiset(warehouse.table(CURRENT_SONGS).rejected().select("value")) == {
        ("19990101",): 1
    }
    assert to_multiset(warehouse.table(CURRENT_SONGS).read()) == {
        ("S1", None, "A1", None, None): 1
    }


def test_refresh_daily_totals_writes_only_affected_days(spark, warehouse):
    staging_table = warehouse.table(EVENT_STAGING)
    totals_table = warehouse.table(DAILY_TOTALS)
    for rows in (
        [make_play_event(1), make_play_event(2)],
        [
            make_play_event(2),
            make_play_event(2, userid="2"),
            make_play_event(3, ts=None),
        ],
    ):
        new_events_df = staging_table.read_batches(
            [staging_table.append(make_events_df(spark, rows))]
        )
        refresh_batch = incremental.refresh_daily_totals(warehouse, new_events_df)
    assert to_multiset(totals_table.read_batches([refresh_batch])) == {
        (date(2018, 11, 2), 2, 2, 2): 1
    }
    incremental.refresh_daily_totals(warehouse, new_events_df)
    assert to_multiset(totals_table.read()) == to_multiset(
        [(date(2018, 11, 1), 1, 1, 1), (date(2018, 11, 2), 2, 2, 2)]
    )


def test_incremental_load_processes_new_staging_batches(warehouse, tmp_path):
    events_path, songs_path = write_delivery(tmp_path)
    loads.load_events(warehouse, events_path)
    loads.load_songs(warehouse, f"{songs_path}/AB")
    incremental.run_incremental_load(warehouse)
    fact_table = warehouse.table(SONGPLAYS)
    assert to_multiset(fact_table.read().select("session_id")) == {(12,): 1}

    new_event = (
        1546300800000,
        "3",
        "Max",
        "paid",
        "Logged In",
        "NextSong",
        "Alpha",
        "Cy",
        16,
    )
    write_files(
        tmp_path,
        {
            "new/log.json": to_json_lines([new_event]),
            "new/song.json": json.dumps({**ALPHA, "song_id": "SO2"}),
        },
    )
    loads.load_events(warehouse, f"{tmp_path}/new/log")
    loads.load_songs(warehouse, f"{songs_path}/B")
    loads.load_songs(warehouse, f"{tmp_path}/new/song")
    warehouse.table(EVENT_STAGING).compact()
    incremental.run_incremental_load(warehouse)

    assert to_multiset(fact_table.read().select("session_id")) == to_multiset(
        [(10,), (12,), (13,), (15,), (16,)]
    )
    assert to_multiset(warehouse.table(CURRENT_USERS).read().select("level")) == {
        ("paid",): 3
    }
    assert to_multiset(
        warehouse.table(CURRENT_SONGS).read().select("song_id", "year")
    ) == to_multiset([("SO2", 1999), ("SO3", 2005)])
    assert (
        sum(row.n_events for row in warehouse.table(DAILY_TOTALS).read().collect()) == 8
    )

    tables = [warehouse.table(spec) for spec in incremental.INCREMENTAL_TABLES]
    batches_before = [table.batches() for table in tables]
    incremental.run_incremental_load(warehouse)
    assert [table.batches() for table in tables] == batches_before


def test_catch_up_warehouse_matches_hand_computed_results(spark, tmp_path):
    event_defaults = {
        "page": "NextSong",
        "auth": "Logged In",
        "userid": "1",
        "sessionid": "1",
        "level": "free",
    }
    day_ms = 24 * 3600 * 1000
    start_ms = 17836 * day_ms
    logs = {
        "a": (start_ms, "1", None, "free", "Logged In", "NextSong", "Dawn", "Ann", 1),
        "b": (
            start_ms + day_ms,
            "1",
            None,
            "free",
            "Logged In",
            "NextSong",
            "Tide",
            "Bo",
            1,
        ),
        "c": (
            start_ms + day_ms + 1,
            "1",
            "Ada",
            "paid",
            "Logged In",
            "NextSong",
            "Tide",
            "Bo",
            1,
        ),
        "d": (
            start_ms + 2 * day_ms,
            "2",
            None,
            "free",
            "Logged In",
            "Home",
            None,
            None,
            2,
        ),
    }
    new_song = {
        "title": "Tide",
        "artist_name": "Bo",
        "song_id": "S2",
        "artist_id": "A2",
    }
    input_dir = write_inputs(
        tmp_path,
        event_staging=[
            {"id": -5, **event_defaults, **make_play_event(1)},
            {"id": 9, **event_defaults, **make_play_event(2, song="Tide", artist="Bo")},
        ],
        song_staging=[{"id": -1, **DAWN}],
        event_log_lines=[
            (path, 1, to_json_lines([event]).strip()) for path, event in logs.items()
        ],
        song_files=[
            ("1", json.dumps({**DAWN, "year": 1999})),
            ("2", json.dumps(new_song)),
        ],
    )
    assert to_multiset(queries.catch_up_warehouse(spark, input_dir)) == to_multiset(
        [
            ("songplays", 1, 3, 0, 6),
            ("current_users", 1, 2, 1, 5),
            ("current_songs", 1, 2, 1, 3),
            ("artists", 1, 2, 0, 6),
            ("time", 2, 4, 0, 0),
            ("daily_totals", 2, 3, 1, 0),
        ]
    )


def test_resumed_incremental_load_matches_uninterrupted_run(spark, warehouse, tmp_path):
    def snapshot_tables(target_warehouse):
        tables = map(target_warehouse.table, incremental.INCREMENTAL_TABLES)
        return [
            (to_multiset(table.read().drop("songplay_id")), table.rejected().count())
            for table in tables
        ]

    def commit_and_interrupt(table, *args, **kwargs):
        if table.spec.name != "time":
            original_commit(table, *args, **kwargs)
        raise KeyboardInterrupt

    (events_path, songs_path), baseline_warehouse, original_commit = (
        write_delivery(tmp_path),
        Warehouse.scratch(spark),
        Table.commit,
    )
    for target in (warehouse, baseline_warehouse):
        loads.load_events(target, events_path)
        loads.load_songs(target, songs_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "commit", commit_and_interrupt)
        incremental.run_incremental_load(warehouse)
    for target in (warehouse, baseline_warehouse):
        incremental.run_incremental_load(target)
    assert snapshot_tables(warehouse) == snapshot_tables(baseline_warehouse)
