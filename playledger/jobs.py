"""Registries of named warehouse jobs. Each report shares its name with the query that runs it on input files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playledger.models import (
    artists,
    forecast,
    propensity,
    recommender,
    segments,
    songs,
)
from playledger.plans import history, incremental, loads
from playledger.quality import accounts, keys, load_errors, matching, staging
from playledger.reports import audience, estimates, headlines, music, sessions, usage
from playledger.schemas import (
    ARTISTS,
    EVENT_STAGING,
    SONG_STAGING,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    USERS,
    TableSpec,
)
from playledger.sources.warehouse import Warehouse
from playledger.streaming import activity, ingest, users

Job = Callable[[Warehouse], DataFrame]


def _make_table_job(transform: Callable[..., DataFrame], *specs: TableSpec) -> Job:
    return lambda warehouse: transform(
        *(warehouse.table(spec).read() for spec in specs)
    )


def _make_error_report_job(report: Callable[[DataFrame, DataFrame], DataFrame]) -> Job:
    return lambda warehouse: report(*loads.read_load_errors(warehouse))


def _with_output_table(spec: TableSpec, job: Job) -> Job:
    return lambda warehouse: warehouse.store(spec, job(warehouse))


def _summarize_tables(warehouse: Warehouse) -> DataFrame:
    return warehouse.summary().orderBy("table_name")


def _check_star_keys(warehouse: Warehouse) -> DataFrame:
    return keys.key_problems(
        {spec.name: warehouse.table(spec).read() for spec in STAR_TABLES}
    )


def _build_recommendations(warehouse: Warehouse) -> DataFrame:
    listening_history = recommender.listening_history(warehouse.table(SONGPLAYS).read())
    recommender.train(warehouse, listening_history)
    return recommender.recommend(warehouse, listening_history)


def _build_segments(warehouse: Warehouse) -> DataFrame:
    return segments.fit_segments(warehouse, warehouse.table(EVENT_STAGING).read())


def _predict_propensity(
    target: propensity.PropensityTarget, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    activity_by_period = propensity.aggregate_activity(
        warehouse.table(EVENT_STAGING).read(), cutoff
    )
    propensity.train(warehouse, target, activity_by_period)
    return propensity.score(warehouse, target, activity_by_period).drop("period")


def _forecast_hourly_plays(warehouse: Warehouse, start: datetime) -> DataFrame:
    return forecast.hourly_plays(warehouse.table(EVENT_STAGING).read(), start)


def _stream_songplays(
    warehouse: Warehouse, events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    return ingest.extend_songplays(
        warehouse, events, warehouse.table(SONG_STAGING).read(), every=every
    )


REPORTS: dict[str, Job] = {
    "tables": _summarize_tables,
    "set_aside": Warehouse.set_aside,
    "load_error_report": _make_error_report_job(load_errors.error_report),
    "load_error_report_by_record": _make_error_report_job(
        partial(load_errors.error_report, per_record=True)
    ),
    "load_error_causes": _make_error_report_job(load_errors.error_causes),
    "audit_star_keys": _check_star_keys,
    "find_insert_violations": _make_table_job(
        staging.insert_violations, EVENT_STAGING, SONG_STAGING
    ),
    "profile_staging": _make_table_job(staging.profile, EVENT_STAGING, SONG_STAGING),
    "session_item_gaps": _make_table_job(staging.item_gaps, EVENT_STAGING),
    "find_shared_accounts": _make_table_job(accounts.shared_accounts, EVENT_STAGING),
    "daily_play_reconciliation": _make_table_job(
        matching.daily_reconciliation, EVENT_STAGING, SONG_STAGING
    ),
    "unmatched_tracks": _make_table_job(
        matching.unmatched_tracks, EVENT_STAGING, SONG_STAGING
    ),
    "catalog_fanout": _make_table_job(matching.fanout, EVENT_STAGING, SONG_STAGING),
    "match_plays_one_to_one": _make_table_job(
        matching.best_song_per_play, EVENT_STAGING, SONG_STAGING
    ),
    "fuzzy_match_tracks": _make_table_job(
        matching.title_suggestions, EVENT_STAGING, SONG_STAGING
    ),
    "sample_songplays": _make_table_job(headlines.sample_plays, SONGPLAYS),
    "top_songs": _make_table_job(headlines.top_songs, SONGPLAYS, SONGS, ARTISTS),
    "top_artists": _make_table_job(headlines.top_artists, SONGPLAYS, ARTISTS),
    "top_listeners": _make_table_job(headlines.top_listeners, SONGPLAYS, USERS),
    "users_by_level": _make_table_job(headlines.users_by_level, USERS),
    "avg_plays_by_level": _make_table_job(usage.average_plays_by_level, SONGPLAYS),
    "plays_by_hour_and_weekday": _make_table_job(
        usage.plays_by_hour_and_weekday, SONGPLAYS
    ),
    "plays_by_browser": _make_table_job(usage.plays_by_browser, SONGPLAYS),
    "plays_calendar_rollup": _make_table_job(usage.calendar_rollup, SONGPLAYS),
    "listener_profiles": _make_table_job(audience.listener_profiles, SONGPLAYS),
    "active_users_daily": _make_table_job(audience.active_users, EVENT_STAGING),
    "weekly_cohort_retention": _make_table_job(audience.cohort_retention, SONGPLAYS),
    "session_summary": _make_table_job(sessions.summarize, EVENT_STAGING),
    "upgrade_funnel": _make_table_job(sessions.upgrade_funnel, EVENT_STAGING),
    "track_skip_rates": _make_table_job(sessions.skip_rates, EVENT_STAGING),
    "songs_played_together": _make_table_job(sessions.played_together, SONGPLAYS),
    "weekly_song_chart": _make_table_job(music.weekly_chart, SONGPLAYS),
    "top_artists_by_location": _make_table_job(
        music.top_artists_by_location, SONGPLAYS, ARTISTS
    ),
    "plays_by_release_decade": _make_table_job(
        music.plays_by_release_decade, SONGPLAYS, SONGS
    ),
    "plays_by_artist_origin": _make_table_job(
        music.plays_by_artist_origin, SONGPLAYS, ARTISTS
    ),
    "approx_artist_listeners": _make_table_job(
        estimates.artist_listeners, estimates.WEEKLY_LISTENERS
    ),
    "approx_session_quantiles": _make_table_job(
        estimates.session_length_percentiles, EVENT_STAGING
    ),
    "approx_heavy_tracks": _make_table_job(estimates.heavy_tracks, EVENT_STAGING),
    "artist_identity_groups": _make_table_job(artists.identity_groups, SONG_STAGING),
    "artist_flow_rank": _make_table_job(artists.flow_rank, EVENT_STAGING),
    "artist_communities": _make_table_job(artists.scenes, SONGPLAYS, ARTISTS),
    "similar_songs": _make_table_job(songs.neighbours, SONGPLAYS),
    "estimate_release_year": _make_table_job(songs.release_years, SONG_STAGING),
}

# Full-refresh jobs, keyed by output table name.
BUILDS: dict[str, Job] = {
    staging.CLEAN_EVENTS.name: _with_output_table(
        staging.CLEAN_EVENTS, _make_table_job(staging.distinct_events, EVENT_STAGING)
    ),
    history.LEVEL_HISTORY.name: _with_output_table(
        history.LEVEL_HISTORY, _make_table_job(history.level_periods, EVENT_STAGING)
    ),
    estimates.WEEKLY_LISTENERS.name: _with_output_table(
        estimates.WEEKLY_LISTENERS,
        _make_table_job(estimates.weekly_listener_sketches, SONGPLAYS),
    ),
    recommender.RECOMMENDATIONS.name: _build_recommendations,
    segments.SEGMENT_CENTROIDS.name: _build_segments,
}

# Streaming jobs that update tables from events, keyed by output table name.
LIVE_TABLES = {
    SONGPLAYS.name: _stream_songplays,
    users.LIVE_USERS.name: users.track_profiles,
    users.LISTENING_SPELLS.name: users.track_spells,
    activity.HOURLY_ACTIVITY.name: activity.count_hourly,
    activity.TRENDING_TRACKS.name: activity.rank_trending,
}

# Prediction jobs that use the staged events before a cutoff time.
PREDICTIONS = {
    propensity.CHURN.name: partial(_predict_propensity, propensity.CHURN),
    propensity.UPGRADE.name: partial(_predict_propensity, propensity.UPGRADE),
    "hourly_plays": _forecast_hourly_plays,
}

DERIVED_TABLES = (
    incremental.CURRENT_USERS,
    incremental.CURRENT_SONGS,
    incremental.DAILY_TOTALS,
    staging.CLEAN_EVENTS,
    history.LEVEL_HISTORY,
    estimates.WEEKLY_LISTENERS,
    recommender.RECOMMENDATIONS,
    segments.SEGMENT_CENTROIDS,
    users.LIVE_USERS,
    users.LISTENING_SPELLS,
    activity.HOURLY_ACTIVITY,
    activity.TRENDING_TRACKS,
)
