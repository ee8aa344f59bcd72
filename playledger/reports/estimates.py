"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import (
    SESSION_KEY,
    TRACK_KEY,
    has_session_and_time,
    is_play,
    event_track_key,
)
from playledger.functions.times import seconds_between, truncate_to_week
from playledger.operators.star import play_count
from playledger.schemas import TableSpec

WEEKLY_LISTENERS = TableSpec(
    "weekly_artist_listeners",
    {
        "artist_id": "string",
        "week_start": "date",
        "num_plays": "bigint",
        "listeners": "binary",
    },
    key=("artist_id", "week_start"),
    merged=True,
)

# 2**14 registers give a standard error of 0.8% in at most 16 KB; low-cardinality sketches take a few bytes.
LISTENER_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The error of a frequent-items sketch with m counters is at most this factor * total count / m.
_FREQUENT_ITEMS_ERROR = 3.5


def weekly_listener_sketches(plays: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of listeners per artist and week."""
    return plays.groupBy(
        "artist_id", truncate_to_week("start_time").alias("week_start")
    ).agg(
        play_count(plays).alias("num_plays"),
        F.hll_sketch_agg("user_id", LISTENER_SKETCH_BITS).alias("listeners"),
    )


def artist_listeners(
    sketches: DataFrame, first_week: date | None = None, last_week: date | None = None
) -> DataFrame:
    """Estimate each artist's distinct listeners over a range of weeks by merging the weekly sketches."""
    if first_week:
        sketches = sketches.filter(F.col("week_start") >= first_week)
    if last_week:
        sketches = sketches.filter(F.col("week_start") <= last_week)
    return sketches.groupBy("artist_id").agg(
        F.sum("num_plays").alias("num_plays"),
        F.count("*").alias("num_weeks"),
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("approx_listeners"),
    )


def session_length_percentiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session length in seconds, for sessions with and without a paid event."""
    sessions = (
        events.filter(has_session_and_time())
        .groupBy(SESSION_KEY)
        .agg(
            F.expr("any(level <=> 'paid') AS paid"),
            seconds_between(F.min("ts"), F.max("ts")).cast("double").alias("seconds"),
        )
    )
    estimates = F.percentile_approx(
        "seconds", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return sessions.groupBy("paid").agg(
        F.count("*").alias("n_sessions"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def heavy_tracks(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters in one pass: all tracks with at least ``share`` of plays, and none below ``share / 2``.

    Each task builds one frequent-items sketch sized for an error of ``share / 4``, and results are
    filtered at ``share * 3 / 4``. Only the sketches are shuffled.
    """
    max_error, threshold = share / 4, share * 3 / 4
    plays = events.filter(is_play()).dropna(subset=TRACK_KEY).select(event_track_key())
    # The sketch takes a single string, so length-prefix the title to decode the key unambiguously.
    encoded = plays.selectExpr("concat(length(song), ':', song, artist) AS track")
    top_k_sql = f"approx_top_k(track, {ceil(1 / (threshold - max_error))}, {ceil(_FREQUENT_ITEMS_ERROR / max_error)})"
    return (
        encoded.selectExpr(f"{top_k_sql} AS tracks", "count(*) AS total_plays")
        .selectExpr("inline(tracks) AS (track, approx_plays)", "total_plays")
        .filter(F.col("approx_plays") >= threshold * F.col("total_plays"))
        .selectExpr(
            "*",
            "CAST(substring_index(track, ':', 1) AS int) AS size",
            "instr(track, ':') + 1 AS start",
        )
        .selectExpr(
            "substring(track, start, size) AS song",
            "substring(track, start + size) AS artist",
            "approx_plays",
            "total_plays",
        )
    )
