"""Check that every query with reference SQL matches it exactly, on both sample and edge-case data."""

import pytest

from playledger.cli import QUERIES
from playledger.definitions import load_definition
from tests.support import to_multiset, run_in_parallel, run_duckdb

REFERENCE_SQL_BY_QUERY = {
    "active_users_daily": "active_users",
    "append_new_songplays": "added_plays",
    "artist_identity_groups": "artist_identity_groups",
    "audit_star_keys": "key_problems",
    "avg_plays_by_level": "average_plays_by_level",
    "backfill_late_catalog": "recovered_plays",
    "build_artists": "artists",
    "build_songplays": "songplays",
    "build_songs": "songs",
    "build_time": "time",
    "build_users": "users",
    "catalog_fanout": "catalogue_fanout",
    "compact_song_files": "song_folders",
    "daily_play_reconciliation": "daily_reconciliation",
    "dedupe_staged_events": "distinct_events",
    "erase_users": "erased_rows",
    "export_flat_plays": "flat_plays",
    "find_insert_violations": "insert_violations",
    "find_load_errors": "rejected_records",
    "find_shared_accounts": "shared_accounts",
    "find_truncated_values": "truncated_values",
    "listener_profiles": "listener_profiles",
    "load_error_causes": "error_causes",
    "load_error_report": "error_report",
    "load_error_report_by_record": "error_report_by_record",
    "load_event_logs": "new_events",
    "load_events_by_jsonpaths": "new_app_events",
    "load_logs_strict": "strict_load_outcomes",
    "load_song_catalog": "new_songs",
    "match_plays_one_to_one": "best_song_per_play",
    "plays_by_artist_origin": "plays_by_artist_origin",
    "plays_by_browser": "plays_by_browser",
    "plays_by_hour_and_weekday": "plays_by_hour_and_weekday",
    "plays_by_release_decade": "plays_by_release_decade",
    "plays_calendar_rollup": "calendar_rollup",
    "populate_star_schema": "star_summary",
    "profile_staging": "staging_profile",
    "refresh_daily_totals": "refreshed_daily_totals",
    "session_item_gaps": "item_gaps",
    "session_summary": "session_summary",
    "songs_played_together": "songs_played_together",
    "source_key_drift": "key_usage",
    "stream_current_users": "live_users",
    "stream_hourly_activity": "hourly_activity",
    "stream_listening_spells": "listening_spells",
    "stream_load_events": "staged_by_file",
    "stream_songplays": "traced_songplays",
    "stream_trending_tracks": "trending_tracks",
    "top_artists": "top_artists",
    "top_artists_by_location": "top_artists_by_location",
    "top_listeners": "top_listeners",
    "top_songs": "top_songs",
    "track_skip_rates": "skip_rates",
    "unmatched_tracks": "unmatched_tracks",
    "upgrade_funnel": "upgrade_funnel",
    "upsert_songs": "merged_songs",
    "upsert_users": "merged_users",
    "user_level_history": "level_history",
    "users_by_level": "users_by_level",
    "warehouse_sql": "plays_by_gender_level_and_day_kind",
    "weekly_cohort_retention": "cohort_retention",
    "weekly_song_chart": "weekly_chart",
}
# Columns with implementation-defined values, which the reference SQL cannot reproduce.
GENERATED_IDS = {
    "append_new_songplays": "songplay_id",
    "build_songplays": "songplay_id",
    "export_flat_plays": "songplay_id",
    "load_event_logs": "id",
    "load_events_by_jsonpaths": "id",
    "load_song_catalog": "id",
}
IMPLEMENTATION_DEFINED_COLUMNS = {
    "compact_song_files": ["n_packed_files"],
    "find_load_errors": ["value", "err_reason"],
}


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_in_parallel(
        lambda name: QUERIES[name](spark, folder).toArrow().to_pydict(),
        REFERENCE_SQL_BY_QUERY,
    )


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(name, folder, results):
    columns, expected = run_duckdb(
        folder, load_definition(REFERENCE_SQL_BY_QUERY[name])
    )
    actual = dict(results[name].result())
    if name in GENERATED_IDS:
        ids = actual.pop(GENERATED_IDS[name])
        assert len(set(ids)) == len(ids) and min(ids) >= 0
    for column in IMPLEMENTATION_DEFINED_COLUMNS.get(name, []):
        assert None not in actual.pop(column)

    assert expected
    assert list(actual) == columns
    assert to_multiset(list(zip(*actual.values()))) == to_multiset(expected)
