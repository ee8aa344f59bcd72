"""Song-level models: nearest neighbours from play sequences and release year estimates from the catalogue."""

from __future__ import annotations

from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_skewed
from playledger.operators.ranking import top_per_group
from playledger.operators.sequences import adaptive_time_buckets, with_following
from playledger.session import materialize, materialize_with_metrics

CONTEXT_PLAYS = 3
# Added to each song's context weight, so a chance co-occurrence of two rare songs is not a perfect match.
CONTEXT_SMOOTHING = 20

FIRST_YEAR, LAST_YEAR = 1900, 2100
# Pseudo-count, in songs, given to a broader group's mean when smoothing a narrower group's mean.
FALLBACK_WEIGHT = 0.1


def neighbours(plays: DataFrame, n: int = 5) -> DataFrame:
    """Return each song's n most similar songs, based on what is played shortly before or after it.

    As in a skip-gram model, the context window is the ``CONTEXT_PLAYS`` plays on either side within
    the session, weighted by inverse distance. ``similarity``, from 0 to 1, is a pair's co-occurrence
    weight divided by the geometric mean of the songs' total context weights, which corrects for
    popularity bias. Counts are used directly, so no vocabulary has to fit in memory and the
    neighbours are exact. Songs with no co-occurrences are omitted.
    """
    session_keys = ["user_id", "session_id"]
    session_plays = materialize(
        plays.dropna(subset="session_id")
        .select(*session_keys, "start_time", "song_id")
        .distinct()
    )
    time_buckets = adaptive_time_buckets(session_plays, session_keys, "start_time")
    contexts = with_following(
        session_plays,
        session_keys,
        ["start_time", "song_id"],
        time_buckets,
        "song_id",
        CONTEXT_PLAYS,
    )
    # Scale the weights to integers so that their sums do not depend on summation order.
    scale = lcm(*range(1, CONTEXT_PLAYS + 1))
    cooccurrences = materialize(
        contexts.selectExpr("song_id", "posexplode(following) AS (gap, other)")
        .filter("other != song_id")
        .groupBy(
            F.least("song_id", "other").alias("a"),
            F.greatest("song_id", "other").alias("b"),
        )
        .agg(
            F.expr(f"sum({scale} div (gap + 1)) AS weight"),
            F.count("*").alias("n_meetings"),
        )
    )
    pairs = cooccurrences.selectExpr(
        "stack(2, a, b, b, a) AS (song_id, other_song_id)", "weight", "n_meetings"
    )
    norms = pairs.groupBy("song_id").agg(
        F.sqrt(F.sum("weight") + CONTEXT_SMOOTHING * scale).alias("norm")
    )
    with_norms = join_skewed(pairs, norms, ["song_id"])
    with_norms = join_skewed(
        with_norms, norms.toDF("other_song_id", "other_norm"), ["other_song_id"]
    )
    scored = with_norms.withColumn("similarity", F.expr("weight / (norm * other_norm)"))
    return top_per_group(
        scored,
        ["song_id"],
        [F.desc("similarity"), "other_song_id"],
        n,
        "neighbour_rank",
    ).select("song_id", "neighbour_rank", "other_song_id", "similarity", "n_meetings")


def release_years(catalogue: DataFrame) -> DataFrame:
    """Return each song's known release year, if any, and a leave-one-out estimate.

    The estimate is the mean year of the other songs with the same artist id, falling back to the
    artist name and then to the whole catalogue. A song's own year is excluded from every sum, so
    songs with known years can be used to measure the error without target leakage.
    """
    songs, metrics = materialize_with_metrics(
        catalogue.dropna(subset="song_id")
        .groupBy("song_id")
        .agg(
            F.expr(
                f"min(year) FILTER (WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}) AS known_year"
            ),
            F.expr("min(nullif(artist_id, '')) AS artist_id"),
            F.expr("min(nullif(trim(artist_name), '')) AS name"),
        ),
        years=F.sum("known_year"),
        known=F.count("known_year"),
    )
    levels = [(F.lit(metrics["years"] or 0), F.lit(metrics["known"]))]
    enriched = songs
    for group_key in ("name", "artist_id"):
        year_sum = f"years_by_{group_key}"
        year_count = f"known_by_{group_key}"
        group_stats = (
            songs.dropna(subset=group_key)
            .groupBy(group_key)
            .agg(F.sum("known_year"), F.count("known_year"))
        )
        enriched = join_skewed(
            enriched,
            group_stats.toDF(group_key, year_sum, year_count),
            [group_key],
            "left",
        )
        levels.append((F.col(year_sum), F.col(year_count)))

    estimate = F.lit((FIRST_YEAR + LAST_YEAR) / 2)
    for year_sum, year_count in levels:
        other_sum = F.zeroifnull(year_sum - F.zeroifnull("known_year"))
        other_count = F.zeroifnull(year_count - F.isnotnull("known_year").cast("int"))
        estimate = (other_sum + FALLBACK_WEIGHT * estimate) / (
            other_count + FALLBACK_WEIGHT
        )
    return enriched.select(
        "song_id", "known_year", F.round(estimate, 6).alias("estimate")
    )
