"""Diagnose and improve the matching of play events to the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import (
    TRACK_KEY,
    is_play,
    catalogue_track_key,
    event_track_key,
)
from playledger.functions.text import has_text, normalized_key
from playledger.functions.times import truncate_to_day
from playledger.operators import star
from playledger.operators.constraints import satisfies_constraints
from playledger.operators.edit_distance import find_fuzzy_matches
from playledger.operators.joins import join_salted, join_skewed
from playledger.operators.ranking import first_per_group
from playledger.operators.sequences import join_asof_bidirectional
from playledger.schemas import SONGPLAYS
from playledger.session import materialize

_NORMALIZED_TRACK_KEY = ["loose_song", "loose_artist"]


def daily_reconciliation(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile daily play event counts with fact table row counts.

    Both sides are aggregated before the join to avoid generating every event-song pair.
    """
    plays = star.select_play_events(events)
    play_counts = plays.groupBy(
        truncate_to_day("start_time").alias("play_date"), *TRACK_KEY
    ).agg(
        F.count("*").alias("events"),
        F.count_if(satisfies_constraints(plays, SONGPLAYS)).alias("fitting_events"),
    )
    catalogue_tracks = _select_catalogue_tracks(catalogue, "song_id", "artist_id")
    match_counts = catalogue_tracks.groupBy(TRACK_KEY).agg(
        F.count("*").alias("matches"),
        F.count_if(satisfies_constraints(catalogue_tracks, SONGPLAYS)).alias(
            "fitting_matches"
        ),
    )
    return (
        join_skewed(play_counts, match_counts, TRACK_KEY, "left")
        .fillna(0, ["matches", "fitting_matches"])
        .groupBy("play_date")
        .agg(
            F.expr("sum(events) AS n_events"),
            F.expr("sum(IF(matches = 0, events, 0)) AS n_unmatched"),
            F.expr("sum(IF(matches = 1, events, 0)) AS n_matched_once"),
            F.expr("sum(IF(matches > 1, events, 0)) AS n_matched_many"),
            F.expr("sum(events * matches) AS n_pairs"),
            F.expr("sum(fitting_events * fitting_matches) AS n_songplays"),
        )
    )


def unmatched_tracks(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return played tracks with no catalogue match, with the likely reason and affected play and user counts."""
    played_tracks = (
        events.filter(is_play())
        .groupBy(event_track_key())
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct(F.nullif("userid", F.lit(""))).alias("n_users"),
        )
    )
    catalogue_tracks = _select_catalogue_tracks(catalogue).distinct()
    normalized_columns = {
        key: F.lower(F.ltrim(name))
        for key, name in zip(_NORMALIZED_TRACK_KEY, TRACK_KEY)
    }
    normalized_tracks = (
        catalogue_tracks.withColumns(normalized_columns)
        .selectExpr(*_NORMALIZED_TRACK_KEY, "true AS other_spelling")
        .distinct()
    )
    artists = catalogue.selectExpr(
        "rtrim(artist_name) AS artist", "true AS known_artist"
    ).distinct()

    unmatched = played_tracks.join(
        catalogue_tracks, TRACK_KEY, "left_anti"
    ).withColumns(normalized_columns)
    flagged = join_skewed(
        join_skewed(unmatched, normalized_tracks, _NORMALIZED_TRACK_KEY, "left"),
        artists,
        ["artist"],
        "left",
    )
    reason = (
        F.when(~F.coalesce(has_text(*TRACK_KEY), F.lit(False)), "incomplete")
        .when(F.col("other_spelling"), "case_or_space")
        .when(F.col("known_artist"), "unknown_title")
        .otherwise("unknown_artist")
    )
    return flagged.select(*TRACK_KEY, reason.alias("reason"), "n_events", "n_users")


def fanout(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return duplicate (title, artist name) join keys in the catalogue and the extra plays their fan-out adds."""
    duplicate_keys = (
        _select_catalogue_tracks(catalogue, "song_id")
        .groupBy(TRACK_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("song_id").alias("n_song_ids"),
        )
        .filter("n_rows > 1")
    )
    return (
        duplicate_keys.join(_count_plays_by_track(events), TRACK_KEY, "left")
        .fillna({"n_events": 0})
        .withColumn("extra_plays", F.expr("n_events * (n_rows - 1)"))
        .withColumnsRenamed({"song": "title", "artist": "artist_name"})
    )


def best_song_per_play(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each play event to at most one song, ignoring case, Unicode form and surrounding whitespace.

    Selects the recording whose duration is closest to the played length; ties and null lengths fall
    back to the first one loaded. Each distinct (song, artist, length) is resolved once, comparing only
    the nearest recording on either side of that length, so tracks with many recordings do not fan out.
    """
    plays = events.filter(is_play()).selectExpr("id AS event_id", *TRACK_KEY, "length")
    match_key = [*TRACK_KEY, "length"]
    records = catalogue.dropna(subset="song_id").selectExpr(
        "title AS song",
        "artist_name AS artist",
        "duration AS length",
        "struct(id, song_id, artist_id) AS record",
    )
    recordings = materialize(_with_normalized_track(records).drop(*TRACK_KEY))
    tracks = recordings.groupBy(_NORMALIZED_TRACK_KEY).agg(
        F.expr("min(record) AS first"),
        F.expr("min(record) FILTER (WHERE length IS NOT NULL) AS first_timed"),
        F.expr("min(length) < max(length) AS has_choice"),
        F.expr("count(DISTINCT record.song_id) AS n_candidates"),
    )
    track_matches = materialize(
        join_skewed(
            _with_normalized_track(plays.select(match_key).distinct()),
            tracks,
            _NORMALIZED_TRACK_KEY,
        ).selectExpr(
            *match_key,
            *_NORMALIZED_TRACK_KEY,
            "n_candidates",
            "CASE WHEN length IS NULL THEN first WHEN has_choice THEN NULL ELSE nvl(first_timed, first) END AS winner",
        )
    )

    by_length = (
        recordings.dropna(subset="length")
        .groupBy(*_NORMALIZED_TRACK_KEY, "length")
        .agg(F.min("record").alias("record"))
    )
    neighbours = join_asof_bidirectional(
        track_matches.filter("winner IS NULL"),
        by_length,
        _NORMALIZED_TRACK_KEY,
        "length",
    )
    nearest_matches = neighbours.withColumn(
        "winner",
        F.least(_match_candidate("below"), _match_candidate("above"))["record"],
    ).select(track_matches.columns)
    best_matches = track_matches.filter("winner IS NOT NULL").unionByName(
        nearest_matches
    )
    return join_salted(plays, best_matches, match_key, "event_id", "left").selectExpr(
        "event_id",
        "winner.song_id",
        "winner.artist_id",
        "coalesce(n_candidates, 0) AS n_candidates",
    )


def title_suggestions(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Suggest the same artist's closest catalogue title for each unmatched track, within an edit distance of two."""
    catalogue_tracks = (
        _select_catalogue_tracks(catalogue).filter(has_text(*TRACK_KEY)).distinct()
    )
    unmatched = materialize(
        _count_plays_by_track(events)
        .filter(has_text(*TRACK_KEY))
        .join(catalogue_tracks, TRACK_KEY, "left_anti")
    )
    candidates = find_fuzzy_matches(
        unmatched.selectExpr("artist", "song AS typed"),
        catalogue_tracks.selectExpr("artist", "song AS known"),
        "artist",
    ).withColumnsRenamed({"typed": "song", "known": "title"})
    best_matches = first_per_group(candidates, TRACK_KEY, ["distance", "title"])
    return best_matches.join(unmatched, TRACK_KEY).select(
        *TRACK_KEY, "title", "distance", "n_events"
    )


def _select_catalogue_tracks(catalogue: DataFrame, *columns: str) -> DataFrame:
    return catalogue.dropna(subset=["title", "artist_name"]).select(
        *catalogue_track_key(), *columns
    )


def _count_plays_by_track(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_play())
        .groupBy(event_track_key())
        .agg(F.count("*").alias("n_events"))
    )


def _with_normalized_track(df: DataFrame) -> DataFrame:
    normalized_columns = {
        key: normalized_key(F.col(name))
        for key, name in zip(_NORMALIZED_TRACK_KEY, TRACK_KEY)
    }
    return df.withColumns(normalized_columns).filter(has_text(*_NORMALIZED_TRACK_KEY))


def _match_candidate(side: str) -> Column:
    """Build a struct for an as-of join candidate that sorts by duration difference, then load order."""
    return F.expr(
        f"IF({side} IS NULL, NULL, struct(abs({side}.length - length) AS miss, {side}.record AS record))"
    )
