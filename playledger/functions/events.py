"""Predicates and join keys for staged events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.text import has_text

# Values of page and auth as logged by the players. Matching is exact.
PLAY_PAGE = "NextSong"
LOGGED_OUT = "Logged Out"

SESSION_KEY = ["userid", "sessionid"]
TRACK_KEY = ["song", "artist"]


def is_play() -> Column:
    """Return true if the event is the start of a track."""
    return F.col("page") == PLAY_PAGE


def is_signed_in() -> Column:
    """Return true if the event's auth state is neither null nor logged out."""
    return F.col("auth") != LOGGED_OUT


def has_user_and_time() -> Column:
    """Return true if the event has a timestamp and a non-empty user id."""
    return F.col("ts").isNotNull() & has_text("userid")


def has_session_and_time() -> Column:
    """Return true if the event has a timestamp and non-empty user and session ids."""
    return F.col("ts").isNotNull() & has_text(*SESSION_KEY)


def event_track_key() -> list[Column]:
    """Return an event's track join key: song and artist, with only trailing spaces trimmed."""
    return [F.rtrim("song").alias("song"), F.rtrim("artist").alias("artist")]


def catalogue_track_key() -> list[Column]:
    """Return a catalogue record's track join key: title and artist name, trimmed and aliased like the event key."""
    return [F.rtrim("title").alias("song"), F.rtrim("artist_name").alias("artist")]
