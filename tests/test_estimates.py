"""Tests that compare sketch-based estimates and samples with exact results."""

from collections import Counter
from datetime import date, datetime

import pytest

from playledger.reports import estimates, queries
from tests.support import to_multiset, make_events_df, query_reference


@pytest.fixture(params=["odd_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sample_is_five_row_subset_of_songplays(spark, odd_dir):
    sample = to_multiset(queries.sample_songplays(spark, odd_dir))
    plays = query_reference(
        odd_dir, "songplays", "SELECT start_time, user_id, level, location FROM defined"
    )
    assert sample.total() == 5 and sample <= to_multiset(plays)


def test_listener_estimates_are_within_tolerance_and_counts_are_exact(spark, folder):
    sql = """SELECT artist_id, count(*), count(DISTINCT date_trunc('week', start_time)), count(DISTINCT user_id)
                FROM defined GROUP BY ALL"""
    exact = {
        artist: counts for artist, *counts in query_reference(folder, "songplays", sql)
    }
    actual = {
        artist: counts
        for artist, *counts in queries.approx_artist_listeners(spark, folder).collect()
    }
    assert actual == {
        artist: [n, weeks, pytest.approx(users, rel=0.05)]
        for artist, (n, weeks, users) in exact.items()
    }


def test_sketches_have_bounded_size_and_merge_over_any_week_range(spark):
    plays_df = spark.range(300_000).selectExpr(
        "'A' AS artist_id",
        "CAST(id % 150000 AS int) AS user_id",
        "TIMESTAMP_NTZ'2018-10-01 00:00:00' + make_dt_interval(CAST(id div 100000 AS int) * 7) AS start_time",
    )
    sketches_df = estimates.weekly_listener_sketches(plays_df)
    assert max(len(row.listeners) for row in sketches_df.collect()) < 17_000
    assert estimates.artist_listeners(
        sketches_df
    ).first().approx_listeners == pytest.approx(150_000, rel=0.03)
    middle_week = estimates.artist_listeners(
        sketches_df, date(2018, 10, 8), date(2018, 10, 8)
    ).first()
    assert (middle_week.num_weeks, middle_week.approx_listeners) == (
        1,
        pytest.approx(100_000, rel=0.03),
    )


def test_session_percentiles_are_observed_durations_within_rank_tolerance(
    spark, folder
):
    sql = """SELECT coalesce(bool_or(level = 'paid'), false), (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6
                FROM defined GROUP BY userid, sessionid"""
    sessions = query_reference(folder, "session_events", sql)
    actual = queries.approx_session_quantiles(spark, folder).collect()
    assert {row.paid: row.n_sessions for row in actual} == Counter(
        paid for paid, _ in sessions
    )
    for row in actual:
        durations = [duration for paid, duration in sessions if paid == row.paid]
        for name, quantile in estimates.PERCENTILES.items():
            assert row[name] in durations
            assert sum(duration <= row[name] for duration in durations) >= (
                quantile - 0.005
            ) * len(durations)
            assert sum(duration < row[name] for duration in durations) <= (
                quantile + 0.005
            ) * len(durations)


def test_heavy_hitters_include_all_frequent_tracks_and_exclude_rare_tracks(
    spark, folder
):
    sql = "SELECT song, artist, count(*) FROM defined WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL"
    exact = {
        (song, artist): n
        for song, artist, n in query_reference(folder, "played_tracks", sql)
    }
    total = sum(exact.values())
    actual = {
        (row.song, row.artist): row
        for row in queries.approx_heavy_tracks(spark, folder).collect()
    }
    assert {track for track, n in exact.items() if n >= 0.002 * total} <= set(actual)
    for track, row in actual.items():
        assert exact[track] >= 0.001 * total
        assert (row.approx_plays, row.total_plays) == (
            pytest.approx(exact[track], abs=0.001 * total),
            total,
        )


def test_concatenated_track_keys_do_not_collide(spark):
    tracks = [("a", "bc"), ("ab", "c"), ("", "1:a"), ("1:a", "")]
    events_df = make_events_df(
        spark,
        [
            {"song": song, "artist": artist, "ts": datetime.min}
            for song, artist in tracks
        ],
    )
    assert to_multiset(estimates.heavy_tracks(events_df)) == to_multiset(
        [(*track, 1, 4) for track in tracks]
    )
