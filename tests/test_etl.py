"""End-to-end tests for the full ETL load, from JSON files to reports."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from playledger import Warehouse, resume_etl, run_etl
from playledger.jobs import REPORTS
from playledger.plans import etl, loads, progress, queries
from playledger.reports import headlines
from playledger.schemas import CORE_TABLES
from playledger.sources.layouts import EVENT_LAYOUT, SONG_LAYOUT
from playledger.sources.table import RejectedRowsError, Table
from tests.delivery import ROW_COUNTS, write_delivery
from tests.support import (
    to_multiset,
    query_reference,
    run_in_parallel,
    read_input,
    run_duckdb,
    write_files,
    write_inputs,
)

TABLE_NAMES = [spec.name for spec in CORE_TABLES]


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("drop"))


@pytest.fixture(scope="module")
def loaded(spark, sources):
    warehouse = Warehouse.scratch(spark)
    run_etl(warehouse, *sources)
    return warehouse


def column(warehouse, table, *columns):
    return sorted(
        tuple(row) for row in warehouse.table(table).read().select(*columns).collect()
    )


def row_counts(warehouse):
    return {row.table_name: row.n_rows for row in warehouse.summary().collect()}


def read_table_contents(warehouse):
    return {
        spec.name: to_multiset(warehouse.table(spec).read().drop("id", "songplay_id"))
        for spec in CORE_TABLES
    }


def test_full_load_builds_expected_star_schema(loaded):
    assert row_counts(loaded) == ROW_COUNTS
    assert column(loaded, "songplays", "session_id") == [
        (10,),
        (10,),
        (12,),
        (13,),
        (15,),
    ]
    assert column(loaded, "users", "user_id", "level") == [
        (1, "paid"),
        (2, "free"),
        (2, "paid"),
        (3, "free"),
    ]
    assert column(loaded, "songs", "song_id", "year") == [
        ("SO1", 1999),
        ("SO2", 0),
        ("SO3", 2005),
    ]
    assert column(loaded, "artists", "name", "latitude") == [
        ("Ann Band", Decimal("35.14968")),
        ("Cy", None),
    ]
    assert column(loaded, "time", "day", "week", "year", "weekday") == [
        (1, 44, 2018, True),
        (2, 44, 2018, True),
        (3, 44, 2018, False),
        (4, 44, 2018, False),
        (31, 1, 2018, True),
    ]


def test_reports_on_stored_star_schema(loaded):
    def run_report(name):
        return [tuple(row) for row in REPORTS[name](loaded).collect()]

    assert run_report("top_songs") == [
        ("Alpha", "Ann Band", 2),
        ("Alpha", "Cy", 2),
        ("Beta", "Ann Band", 1),
    ]
    assert run_report("top_artists") == [("Ann Band", 3), ("Cy", 2)]
    assert run_report("top_listeners") == [("Ada", None, 5)]
    assert sorted(run_report("users_by_level")) == [("free", 2), ("paid", 2)]
    assert sorted(run_report("audit_star_keys")) == [
        ("songplays", "user_id", "orphan", "4", 1),
        ("users", "user_id", "duplicate", "2", 2),
    ]
    assert len(run_report("sample_songplays")) == 5
    earliest_plays = headlines.sample_plays(
        loaded.table("songplays").read(), 3, ordered=True
    ).collect()
    assert [row.level for row in earliest_plays] == ["free", "free", "paid"]


def test_trial_reads_one_day_and_one_prefix(warehouse, sources):
    run_etl(warehouse, *sources, trial=True)
    assert row_counts(warehouse) == dict(zip(TABLE_NAMES, [3, 2, 2, 1, 2, 1, 1]))


def test_second_load_reinserts_all_staged_rows_unless_rebuilding(warehouse, sources):
    run_etl(warehouse, *sources)
    first_plays = to_multiset(warehouse.table("songplays").read())
    run_etl(warehouse, *sources)
    growth_factors = {"songplays": 5, "users": 3}
    assert row_counts(warehouse) == {
        name: n * growth_factors.get(name, 2) for name, n in ROW_COUNTS.items()
    }
    assert first_plays <= to_multiset(warehouse.table("songplays").read())
    assert len(set(column(warehouse, "songplays", "songplay_id"))) == 25

    run_etl(warehouse, *sources, rebuild=True)
    assert row_counts(warehouse) == ROW_COUNTS


def test_load_resumed_after_any_table_matches_uninterrupted_load(
    spark, sources, loaded
):
    expected = read_table_contents(loaded)

    def stop_and_resume(last_table):
        partial_warehouse = Warehouse.scratch(spark)
        run_etl(partial_warehouse, *sources, stop_after=last_table)
        completed_tables = TABLE_NAMES[: TABLE_NAMES.index(last_table) + 1]
        assert [
            name for name in TABLE_NAMES if partial_warehouse.table(name).exists()
        ] == completed_tables
        batches = [partial_warehouse.table(name).batches() for name in completed_tables]

        warehouse = Warehouse(spark.newSession(), partial_warehouse.folder)
        assert resume_etl(warehouse).run == 2
        assert resume_etl(warehouse) is None
        assert read_table_contents(warehouse) == expected
        assert [warehouse.table(name).batches() for name in completed_tables] == batches
        assert etl.get_committed_runs(warehouse) == {
            name: 1 if name in completed_tables else 2 for name in TABLE_NAMES
        }

    for future in run_in_parallel(stop_and_resume, TABLE_NAMES[:-1]).values():
        future.result()


def test_uncommitted_output_of_interrupted_load_is_discarded(
    warehouse, sources, loaded
):
    original_commit = Table.commit

    def interrupt_users_commit(table, *args, **kwargs):
        if table.spec.name == "users":
            raise KeyboardInterrupt
        return original_commit(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "commit", interrupt_users_commit)
        run_etl(warehouse, *sources)
    resume_etl(warehouse)
    assert read_table_contents(warehouse) == read_table_contents(loaded)
    assert len(warehouse.obsolete_folders()) == 4


def test_committed_table_is_kept_when_a_later_table_fails(warehouse, sources, tmp_path):
    with pytest.raises(FileNotFoundError, match="no-logs"):
        run_etl(warehouse, str(tmp_path / "no-logs"), sources[1])
    assert [name for name in TABLE_NAMES if warehouse.table(name).exists()] == [
        "song_staging"
    ]


def test_full_load_leaves_no_unprocessed_rows_for_incremental_jobs(loaded):
    assert [
        progress.read_unprocessed_rows(loaded.table(name), loaded.table("songplays"))
        for name in TABLE_NAMES[:2]
    ] == [None, None]


def test_strict_load_fails_on_one_invalid_line_and_retry_is_idempotent(
    warehouse, tmp_path
):
    sources = write_delivery(tmp_path)
    # Synthetic log with an invalid field value.
    write_files(tmp_path, {"log/bad.json": '\n{"itemInSession":"x"}\n'})
    for _ in range(2):
        with pytest.raises(RejectedRowsError):
            run_etl(warehouse, *sources, strict=True)
    assert warehouse.table("event_staging").read().count() == 0
    errors_df = REPORTS["load_error_report_by_record"](warehouse)
    assert to_multiset(errors_df.drop("err_reason")) == {(1, "log/bad.json", 2, "x"): 1}

    write_files(tmp_path, {"log/bad.json": "\n"})
    run_etl(warehouse, *sources, strict=True)
    assert row_counts(warehouse) == ROW_COUNTS


def test_lenient_retry_of_failed_strict_load_stages_no_duplicates(warehouse, tmp_path):
    events, songs = write_delivery(tmp_path)
    # Synthetic log with malformed JSON.
    write_files(
        tmp_path, {"log/bad.json": (malformed_line := '{"song":"' + "x" * 30_000)}
    )
    with pytest.raises(RejectedRowsError):
        run_etl(warehouse, events, songs, strict=True)
    with pytest.raises(etl.UnfinishedLoadError):
        run_etl(warehouse, events, f"{songs}/A")
    run_etl(warehouse, events, songs)
    assert row_counts(warehouse) == ROW_COUNTS
    assert to_multiset(
        warehouse.table("event_staging").rejected().select("value", "record")
    ) == {(malformed_line, malformed_line): 1}


def test_load_by_file_stages_valid_files_and_quarantines_invalid_lines(
    warehouse, tmp_path
):
    # The truncated line is synthetic test data.
    write_files(
        tmp_path, {"log/clean": "{}\n\n{}", "log/bad": "{}\n{", "log/blank": " \n"}
    )
    assert to_multiset(
        loads.load_events_by_file(warehouse, f"{tmp_path}/log")
    ) == to_multiset(
        [
            ("log/clean", 2, 0, None, True, 2),
            ("log/bad", 2, 1, 2, False, 0),
            ("log/blank", 0, 0, None, True, 0),
        ]
    )
    staging = warehouse.table("event_staging")
    assert to_multiset(staging.read(extras=True).select("file_path")) == {
        ("log/clean",): 2
    }
    assert to_multiset(staging.rejected().select("file_path", "record")) == {
        ("log/bad", "{"): 1
    }


def test_strict_insert_fails_only_when_invalid_play_matches_a_song(warehouse, tmp_path):
    sources = write_delivery(tmp_path)
    play = {"ts": 1, "page": "NextSong", "userId": "", "artist": "Cy"}
    write_files(tmp_path, {"log/more.json": json.dumps({**play, "song": "Unknown"})})
    run_etl(warehouse, *sources, strict=True)

    write_files(tmp_path, {"log/more.json": json.dumps({**play, "song": "Alpha "})})
    with pytest.raises(RejectedRowsError, match="songplays"):
        run_etl(warehouse, *sources, strict=True, rebuild=True)
    assert warehouse.table("songplays").read().count() == ROW_COUNTS["songplays"]
    assert to_multiset(warehouse.set_aside()) == {
        ("songplays", "user_id", "not_integer", 1): 1
    }


def test_songs_load_from_json_lines_and_events_from_whole_files(warehouse, tmp_path):
    write_files(
        tmp_path,
        {
            "songs.json": '{"title":"a"}\n{"title":"b"}\n',
            "event.json": '{\n"page": "Home"\n}',
        },
    )
    assert (
        loads.load(
            warehouse, f"{tmp_path}/songs", SONG_LAYOUT, whole_files=False, strict=True
        ).n_rows
        == 2
    )
    assert (
        loads.load(
            warehouse, f"{tmp_path}/event", EVENT_LAYOUT, whole_files=True, strict=True
        ).n_rows
        == 1
    )


def test_reset_discards_an_unfinished_load(warehouse, sources):
    run_etl(warehouse, *sources, stop_after="song_staging")
    warehouse.reset()
    assert resume_etl(warehouse) is None


def test_validation_populates_both_error_tables_without_staging(warehouse, tmp_path):
    sources = write_delivery(tmp_path)
    # Synthetic corrupted files.
    write_files(
        tmp_path, {"log/bad.json": "{}\n\n{bad", "songs/bad.json": '{"year":\n"soon"}'}
    )
    loads.validate_delivery(warehouse, *sources)
    assert to_multiset(warehouse.table("load_error_details").read()) == to_multiset(
        [(1, "log/bad.json", 3, None, "{bad"), (1, "songs/bad.json", 1, "year", "soon")]
    )
    assert (
        warehouse.table("load_errors")
        .read()
        .filter("load_id = 1 AND err_reason != ''")
        .count()
        == 2
    )
    assert (
        not warehouse.table("event_staging").exists()
        and not warehouse.table("song_staging").exists()
    )


def build_reference_staging(
    folder, target, *, log_prefix="", song_prefix="", on_top=False
):
    """Write an input folder at ``target`` with the staging rows the reference SQL expects from loading ``folder``."""
    tables = {}
    staging_loads = [
        ("event_staging", "new_events", log_prefix),
        ("song_staging", "new_songs", song_prefix),
    ]
    for name, reference_name, prefix in staging_loads:
        new_rows = query_reference(
            folder,
            reference_name,
            f"SELECT defined FROM defined WHERE starts_with(file_path, '{prefix}')",
        )
        rows = (read_input(folder, name) if on_top else []) + [
            row for (row,) in new_rows
        ]
        tables[name] = [{**row, "id": i} for i, row in enumerate(rows)]
    return write_inputs(target, **tables)


def get_reference_summary(folder):
    rows = query_reference(folder, "star_summary")
    for name in ("event_staging", "song_staging"):
        (non_null_counts,) = run_duckdb(
            folder, f"SELECT count(COLUMNS(*)) FROM {name}"
        )[1]
        rows.append(
            (
                name,
                non_null_counts[0],
                non_null_counts[0],
                sum(non_null_counts[0] - n for n in non_null_counts),
            )
        )
    return rows


def test_full_and_resumed_loads_of_edge_case_records(spark, odd_dir, tmp_path):
    expected = get_reference_summary(build_reference_staging(odd_dir, tmp_path))
    assert to_multiset(queries.full_etl(spark, odd_dir)) == to_multiset(expected)
    assert to_multiset(queries.etl_resume_after_stop(spark, odd_dir)) == to_multiset(
        [
            (name, 1 if name in TABLE_NAMES[:3] else 2, n_rows, n_keys)
            for name, n_rows, n_keys, _ in expected
        ]
    )


def test_trial_load_of_edge_case_records(spark, odd_dir, tmp_path):
    prefixes = {
        "log_prefix": "log-data/2018/11/2018-11-01-events.json",
        "song_prefix": "song-data/A",
    }
    expected = get_reference_summary(
        build_reference_staging(odd_dir, tmp_path, **prefixes)
    )
    assert to_multiset(queries.trial_etl(spark, odd_dir)) == to_multiset(expected)


def test_append_load_of_edge_case_records(spark, odd_dir, tmp_path):
    combined_dir = build_reference_staging(odd_dir, tmp_path, on_top=True)
    counts_before = {
        name: n_rows for name, n_rows, _, _ in get_reference_summary(odd_dir)
    }
    expected = []
    for name, n_rows, _, _ in get_reference_summary(combined_dir):
        count_after = (
            n_rows if name.endswith("staging") else counts_before[name] + n_rows
        )
        has_surrogate_key = name in TABLE_NAMES[:3]
        n_keys = (
            count_after
            if has_surrogate_key
            else len(
                {
                    row[0]
                    for folder in (odd_dir, combined_dir)
                    for row in query_reference(folder, name)
                }
            )
        )
        expected.append((name, counts_before[name], count_after, n_keys))
    assert to_multiset(queries.etl_append_run(spark, odd_dir)) == to_multiset(expected)


def test_every_matched_pair_is_stored_or_rejected(spark, odd_dir):
    causes = queries.count_star_rejections_by_cause(spark, odd_dir).collect()
    n_rejected = sum(row.n_rows for row in causes if row.table_name == "songplays")
    assert [(n_rejected,)] == query_reference(
        odd_dir, "matched_pairs", "SELECT count(*) FROM defined WHERE NOT fits"
    )
    assert {row.table_name for row in causes} == set(TABLE_NAMES[2:])


def test_rejection_causes_report_the_first_invalid_column(spark, tmp_path):
    play = {
        "page": "NextSong",
        "auth": "Logged In",
        "song": "Dawn",
        "artist": "Ann",
        "ts": datetime(2018, 11, 1),
    }
    event_overrides = [
        {"userid": "x"},
        {"userid": "1", "level": "premium"},
        *[{"userid": "2", "ts": None}] * 2,
    ]
    song = {"title": "Dawn", "artist_name": "Ann", "song_id": "S1", "artist_id": "A1"}
    song_overrides = [
        {},
        {"title": "Tide", "year": 19990101, "artist_latitude": Decimal(120)},
    ]
    folder = write_inputs(
        tmp_path,
        event_staging=[
            {"id": i, **play, **overrides}
            for i, overrides in enumerate(event_overrides)
        ],
        song_staging=[
            {"id": i, **song, **overrides} for i, overrides in enumerate(song_overrides)
        ],
    )
    assert to_multiset(
        queries.count_star_rejections_by_cause(spark, folder)
    ) == to_multiset(
        [
            *((table, "user_id", "not_integer", 1) for table in ("songplays", "users")),
            *((table, "level", "too_long", 1) for table in ("songplays", "users")),
            ("songplays", "start_time", "missing", 2),
            ("time", "start_time", "missing", 1),
            ("songs", "year", "overflow", 1),
            ("artists", "latitude", "overflow", 1),
        ]
    )


def test_raw_files_load_the_same_rows_as_their_archive(warehouse, data_dir, tmp_path):
    logs = {}
    for line in sorted(
        read_input(data_dir, "event_log_lines"), key=lambda line: line["line_number"]
    ):
        logs[line["file_path"]] = (
            logs.get(line["file_path"], "") + line["line_text"] + "\n"
        )
    write_files(
        tmp_path,
        logs
        | {
            file["file_path"]: file["file_text"]
            for file in read_input(data_dir, "song_files")
        },
    )
    loads.load_events(warehouse, f"{tmp_path}/log-data")
    loads.load_songs(warehouse, f"{tmp_path}/song-data")

    events_df, songs_df = (
        warehouse.table(name).read(extras=True)
        for name in ("event_staging", "song_staging")
    )
    assert to_multiset(events_df.drop("load_id", "id")) == to_multiset(
        query_reference(data_dir, "new_events")
    )
    assert to_multiset(songs_df.drop("load_id", "line_number", "id")) == to_multiset(
        query_reference(data_dir, "new_songs")
    )
