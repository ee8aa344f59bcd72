"""Model tests: holdout accuracy, brute-force checks of exact computations, and data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean, median

import numpy as np
import pytest

from playledger.functions.times import timestamp_literal
from playledger.models import (
    forecast,
    propensity,
    queries,
    recommender,
    segments,
    songs,
)
from playledger.models.queries import (
    FORECAST_START,
    PROPENSITY_CUTOFF,
    RECOMMENDER_CUTOFF,
)
from playledger.operators import star
from playledger.sources.inputs import Inputs
from tests.brute_force import area_under_roc, stationary_distribution
from tests.support import (
    to_multiset,
    make_catalogue_df,
    make_events_df,
    make_df,
    query_reference,
    run_duckdb,
    settings,
)

BEFORE_CUTOFF_FILTER = f"ts >= TIMESTAMP '{PROPENSITY_CUTOFF - propensity.PERIOD}' AND ts < TIMESTAMP '{PROPENSITY_CUTOFF}'"
AFTER_CUTOFF_FILTER = f"ts >= TIMESTAMP '{PROPENSITY_CUTOFF}' AND ts < TIMESTAMP '{PROPENSITY_CUTOFF + propensity.PERIOD}'"


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def test_artist_flow_rank_matches_stationary_distribution(spark, odd_dir):
    sql = """SELECT artist, lead(artist) OVER (PARTITION BY userid, sessionid ORDER BY ts, id) FROM defined
                WHERE ts IS NOT NULL AND userid <> '' AND sessionid <> '' AND artist <> ''"""
    artist_pairs = query_reference(odd_dir, "played_tracks", sql)
    transitions = [
        (source, target)
        for source, target in artist_pairs
        if target not in (None, source)
    ]
    expected_scores = stationary_distribution(
        {source for source, _ in artist_pairs}, Counter(transitions)
    )
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*transitions))
    assert {
        artist: metrics
        for artist, *metrics in queries.artist_flow_rank(spark, odd_dir).collect()
    } == {
        artist: [pytest.approx(score, rel=0.001), in_degree[artist], out_degree[artist]]
        for artist, score in expected_scores.items()
    }


def test_communities_cover_played_artists_and_have_high_modularity(spark, data_dir):
    edges = query_reference(
        data_dir, "songplays", "SELECT DISTINCT user_id, artist_id FROM defined"
    )
    rows = queries.artist_communities(spark, data_dir).collect()
    community_by_artist = {row.artist_id: row.community_id for row in rows}
    assert to_multiset(
        [(row.artist_id, row.num_listeners) for row in rows]
    ) == to_multiset(list(Counter(a for _, a in edges).items()))
    assert {row.community_id: row.community_size for row in rows} == Counter(
        community_by_artist.values()
    )

    volume = Counter(community_by_artist[artist] for _, artist in edges)
    unnormalised_modularity = sum(
        max(
            n - len(artists) * volume[community] / len(edges)
            for community, n in Counter(map(community_by_artist.get, artists)).items()
        )
        for artists in group_pairs(edges).values()
    )
    assert unnormalised_modularity / len(edges) > 0.3


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_dir):
    sql = f"SELECT DISTINCT user_id, song_id FROM defined WHERE start_time {{}} TIMESTAMP '{RECOMMENDER_CUTOFF}'"
    train_songs, holdout_songs = (
        group_pairs(query_reference(large_dir, "songplays", sql.format(op)))
        for op in ("<", ">=")
    )
    listener_counts = Counter(
        song for played in train_songs.values() for song in played
    )
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    recommendations = group_pairs(
        (row.user_id, row.song_id)
        for row in queries.recommend_songs(spark, large_dir).collect()
    )

    assert set(recommendations) == set(train_songs)
    assert all(
        len(recommendations[user] - train_songs[user]) == 10
        and recommendations[user] <= listener_counts.keys()
        for user in train_songs
    )
    baseline = {
        user: [
            song for song in popular_songs[: len(played) + 10] if song not in played
        ][:10]
        for user, played in train_songs.items()
    }
    hits, baseline_hits = (
        sum(len(holdout_songs[user] & set(predictions[user])) for user in train_songs)
        for predictions in (recommendations, baseline)
    )
    assert hits >= 1.8 * baseline_hits


def test_recommendations_are_exact_top_k_including_cold_start_and_exhausted_candidates(
    spark, warehouse
):
    def make_history_df(songs_by_user):
        rows = [
            (user, f"S{song}", f"A{song // 5}")
            for user, played in songs_by_user.items()
            for song in played
        ]
        return make_df(
            spark, {"user_id": "int", "song_id": "string", "artist_id": "string"}, rows
        )

    rng = np.random.default_rng(5)
    songs_by_user = {
        user: set((user % 3 * 30 + rng.integers(30, size=12)).tolist())
        for user in range(45)
    }
    recommender.train(warehouse, make_history_df(songs_by_user))
    songs_by_user |= {100: {0}, 101: {999}, 102: set(range(88)), 103: set(range(90))}
    actual = (
        recommender.recommend(warehouse, make_history_df(songs_by_user), 4)
        .orderBy("pick_rank")
        .collect()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(
            recommender.recommend(warehouse, make_history_df(songs_by_user), 4)
        ) == to_multiset(actual)

    model_rows = (
        warehouse.table(recommender.SONG_LISTS)
        .read()
        .filter("scene IS NOT NULL")
        .collect()
    )
    community_totals = Counter(
        row.scene for row in model_rows for _ in range(row.listeners)
    )
    prior = recommender.PRIOR_SONG_COUNT
    for user, played in songs_by_user.items():
        affinity = Counter(
            row.scene for row in model_rows if int(row.song_id[1:]) in played
        )
        weights = {
            community: affinity[community] / total + prior / community_totals.total()
            for community, total in community_totals.items()
        }
        candidates = [row for row in model_rows if int(row.song_id[1:]) not in played]
        scores = {
            row.song_id: row.listeners * weights[row.scene] / (len(played) + prior)
            for row in candidates
        }
        user_rows = [row for row in actual if row.user_id == user]
        assert [row.pick_rank for row in user_rows] == list(
            range(1, min(4, len(scores)) + 1)
        )
        assert [row.score for row in user_rows] == pytest.approx(
            sorted(scores.values(), reverse=True)[:4]
        )
        assert [row.score for row in user_rows] == pytest.approx(
            [scores[row.song_id] for row in user_rows]
        )


def test_similar_songs_match_brute_force_cooccurrence_scores(spark, odd_dir):
    sql = """SELECT list(song_id ORDER BY start_time, song_id)
                FROM (SELECT DISTINCT user_id, session_id, start_time, song_id FROM defined)
                WHERE session_id IS NOT NULL GROUP BY user_id, session_id"""
    contexts = defaultdict(Counter)
    for (session,) in query_reference(odd_dir, "songplays", sql):
        for offset in range(1, songs.CONTEXT_PLAYS + 1):
            for song_a, song_b in zip(session, session[offset:]):
                if song_a != song_b:
                    contexts[song_a][song_b] += 1 / offset
                    contexts[song_b][song_a] += 1 / offset
    norm = {
        song: (context.total() + songs.CONTEXT_SMOOTHING) ** 0.5
        for song, context in contexts.items()
    }

    actual = queries.similar_songs(spark, odd_dir).orderBy("neighbour_rank").collect()
    assert {row.song_id for row in actual} == set(contexts)
    for song, context in contexts.items():
        expected = {
            neighbour: weight / norm[song] / norm[neighbour]
            for neighbour, weight in context.items()
        }
        song_rows = [row for row in actual if row.song_id == song]
        assert [row.similarity for row in song_rows] == pytest.approx(
            sorted(expected.values(), reverse=True)[:5]
        )
        assert [row.similarity for row in song_rows] == pytest.approx(
            [expected[row.other_song_id] for row in song_rows]
        )


def test_neighbours_cooccur_in_holdout_sessions_more_than_random_pairs(
    spark, large_dir
):
    inputs = Inputs(spark, large_dir)
    plays_df = star.counted_plays(inputs.events, inputs.catalogue)
    neighbours = (
        songs.neighbours(
            plays_df.filter(plays_df.start_time < timestamp_literal(PROPENSITY_CUTOFF))
        )
        .toArrow()
        .to_pydict()
    )
    sql = f"SELECT song_id, session_id FROM defined WHERE start_time >= TIMESTAMP '{PROPENSITY_CUTOFF}'"
    sessions_by_song = group_pairs(
        query_reference(large_dir, "songplays", f"{sql} AND session_id IS NOT NULL")
    )

    def count_cooccurring_pairs(neighbour_ids):
        return sum(
            bool(sessions_by_song[song] & sessions_by_song[neighbour])
            for song, neighbour in zip(neighbours["song_id"], neighbour_ids)
        )

    shuffled_ids = np.random.default_rng(1).permutation(neighbours["other_song_id"])
    assert count_cooccurring_pairs(
        neighbours["other_song_id"]
    ) > 2 * count_cooccurring_pairs(shuffled_ids)


def test_churn_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    sql = f"""SELECT userid, count(*) FILTER ({BEFORE_CUTOFF_FILTER}) AS n, count(*) FILTER ({AFTER_CUTOFF_FILTER}) = 0
                 FROM event_staging WHERE userid <> '' GROUP BY userid HAVING n > 0"""
    rows = queries.predict_churn(spark, large_dir).collect()
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        run_duckdb(large_dir, sql)[1]
    )
    labels = [row.churned for row in rows]
    probabilities = [row.risk for row in rows]
    assert area_under_roc(labels, probabilities) > 0.7
    assert mean(probabilities) == pytest.approx(mean(labels), abs=0.05)


def test_upgrade_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    sql = f"""SELECT userid, count(*) FILTER ({AFTER_CUTOFF_FILTER} AND level = 'paid') > 0 FROM event_staging WHERE userid <> ''
                 GROUP BY userid HAVING last(level ORDER BY ts, id) FILTER ({BEFORE_CUTOFF_FILTER}) = 'free'"""
    rows = queries.predict_upgrade(spark, large_dir).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        run_duckdb(large_dir, sql)[1]
    )
    labels = [row.upgraded for row in rows]
    probabilities = [row.chance for row in rows]
    assert area_under_roc(labels, probabilities) > 0.62
    assert mean(probabilities) == pytest.approx(mean(labels), abs=0.05)


def test_persisted_propensity_model_has_no_temporal_leakage(spark, warehouse, data_dir):
    def train_and_score(events_df):
        activity_df = propensity.aggregate_activity(events_df, PROPENSITY_CUTOFF)
        model = propensity.train(warehouse, propensity.CHURN, activity_df)
        assert propensity.load_model(warehouse, propensity.CHURN) == model
        scored_df = propensity.score(warehouse, propensity.CHURN, activity_df)
        return {row.userid: row.chance for row in scored_df.collect()}

    with pytest.raises(LookupError):
        propensity.load_model(warehouse, propensity.CHURN)
    events_df = Inputs(spark, data_dir).events
    assert train_and_score(events_df) == pytest.approx(
        train_and_score(
            events_df.filter(events_df.ts < timestamp_literal(PROPENSITY_CUTOFF))
        )
    )


def test_segments_have_low_inertia_and_are_reproducible_from_persisted_centroids(
    spark, warehouse, data_dir
):
    events_df = Inputs(spark, data_dir).events
    rows = segments.fit_segments(warehouse, events_df).collect()
    daypart_exprs = ", ".join(
        f"avg((hour(ts) // 6 = {daypart})::INTEGER)" for daypart in range(4)
    )
    sql = f"""SELECT userid, {daypart_exprs}, avg((isodow(ts) > 5)::INTEGER)
                 FROM defined WHERE ts IS NOT NULL AND userid <> '' GROUP BY userid"""
    assert to_multiset([row[:6] for row in rows]) == to_multiset(
        query_reference(data_dir, "played_tracks", sql)
    )

    features = np.array([row[1:6] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.97
    assert ((features - centroids[labels]) ** 2).sum() < 0.55 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert to_multiset(segments.assign_segments(warehouse, events_df)) == to_multiset(
        rows
    )


def test_users_with_identical_features_share_a_segment(spark, warehouse):
    events_df = make_events_df(
        spark, [{"userid": user, "ts": FORECAST_START} for user in "12"]
    )
    assert to_multiset(
        segments.fit_segments(warehouse, events_df).select("segment")
    ) == {(0,): 2}


def test_forecast_beats_mean_baseline(spark, large_dir):
    sql = "SELECT date_trunc('hour', ts), count(*) FROM defined GROUP BY ALL"
    counts = dict(query_reference(large_dir, "played_tracks", sql))
    hours = [FORECAST_START + timedelta(hours=offset) for offset in range(-672, 168)]
    rows = queries.forecast_hourly_plays(spark, large_dir).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [(hour, counts.get(hour, 0)) for hour in hours[672:]]
    )
    baseline = mean(counts.get(hour, 0) for hour in hours[:672])
    assert sum(abs(row.actual - row.forecast) for row in rows) < 0.6 * sum(
        abs(row.actual - baseline) for row in rows
    )


def test_forecast_ignores_outliers_and_events_in_forecast_horizon(spark):
    offsets = [*range(-3 * 168, 0), *[-30] * 500, *[5] * 50]
    events_df = make_events_df(
        spark, [{"ts": FORECAST_START + timedelta(hours=offset)} for offset in offsets]
    )
    assert to_multiset(
        forecast.hourly_plays(events_df, FORECAST_START).select("actual", "forecast")
    ) == {(0, 1): 167, (50, 1): 1}


def test_forecast_has_no_lookback_limit(spark):
    events_df = make_events_df(
        spark,
        [
            {"ts": FORECAST_START + timedelta(days=-700, hours=hour)}
            for hour in range(24)
        ],
    )
    assert to_multiset(
        forecast.hourly_plays(events_df, FORECAST_START).select("forecast")
    ) == {(1,): 168}


def test_propensity_training_has_no_lookback_limit(spark, warehouse):
    def make_event(user, days_before):
        return {
            "userid": str(user),
            "ts": PROPENSITY_CUTOFF - timedelta(days=days_before),
        }

    frequent_user_events = [
        make_event(user, days) for user in range(20) for days in range(57, 141, 2)
    ]
    events_df = make_events_df(
        spark, frequent_user_events + [make_event(user, 100) for user in range(20, 60)]
    )
    model = propensity.train(
        warehouse,
        propensity.CHURN,
        propensity.aggregate_activity(events_df, PROPENSITY_CUTOFF),
    )
    assert model.weights["log(active_days)"] < 0


def test_release_year_estimates_beat_median_baseline(spark, data_dir):
    sql = """SELECT song_id, min(year) FILTER (year BETWEEN 1900 AND 2100)
                FROM song_staging WHERE song_id IS NOT NULL GROUP BY song_id"""
    rows = queries.estimate_release_year(spark, data_dir).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        run_duckdb(data_dir, sql)[1]
    )
    labelled_rows = [row for row in rows if row.known_year]
    baseline = median(row.known_year for row in labelled_rows)
    error = sum(abs(row.known_year - row.estimate) for row in labelled_rows)
    assert error < 0.4 * sum(abs(row.known_year - baseline) for row in labelled_rows)


def test_release_year_estimate_has_no_target_leakage(spark):
    def estimate_years(target_year):
        rows = [
            ("S1", "A1", target_year),
            ("S1", "A2", 2100),
            ("S2", "A1", 1980),
            ("S3", None, 0),
            ("S4", "A9", 2100),
        ]
        catalogue_df = make_catalogue_df(
            spark, [dict(zip(("song_id", "artist_id", "year"), row)) for row in rows]
        )
        return {
            row.song_id: row.estimate
            for row in songs.release_years(catalogue_df).collect()
        }

    with_early_year = estimate_years(1900)
    with_unknown_year = estimate_years(0)
    assert (
        with_early_year["S1"] == with_unknown_year["S1"]
        and with_early_year["S2"] < with_unknown_year["S2"]
    )
    assert all(
        1900 <= year <= 2100
        for year in [*with_early_year.values(), *with_unknown_year.values()]
    )
