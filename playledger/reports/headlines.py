"""Summary reports for a newly loaded warehouse.

Top-N reports group by name rather than id, so entities with the same name are combined, and duplicate
dimension rows multiply play counts. Both sides of each join are pre-aggregated to avoid skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.star import play_count


def sample_plays(
    songplays: DataFrame, n: int = 5, *, ordered: bool = False
) -> DataFrame:
    """Return n arbitrary fact table rows, or the n earliest if ``ordered`` is set."""
    selected = songplays.select("start_time", "user_id", "level", "location")
    return (
        selected.orderBy([F.asc_nulls_last(name) for name in selected.columns])
        if ordered
        else selected
    ).limit(n)


def top_songs(
    plays: DataFrame, songs: DataFrame, artists: DataFrame, n: int = 10
) -> DataFrame:
    """Return the n most played titles with their artist names."""
    with_titles = _join_dimension(
        _count_plays_by(plays, "song_id", "artist_id"), songs, "song_id", "title"
    )
    return _top_n_by_plays(
        _join_dimension(with_titles, artists, "artist_id", "name"), n, "title", "name"
    )


def top_artists(plays: DataFrame, artists: DataFrame, n: int = 5) -> DataFrame:
    """Return the n artist names with the most plays."""
    return _top_n_by_plays(
        _join_dimension(
            _count_plays_by(plays, "artist_id"), artists, "artist_id", "name"
        ),
        n,
        "name",
    )


def top_listeners(plays: DataFrame, users: DataFrame, n: int = 5) -> DataFrame:
    """Return the n user names with the most plays."""
    name_columns = ("first_name", "last_name")
    return _top_n_by_plays(
        _join_dimension(
            _count_plays_by(plays, "user_id"), users, "user_id", *name_columns
        ),
        n,
        *name_columns,
    )


def users_by_level(users: DataFrame) -> DataFrame:
    """Count user dimension rows per subscription tier."""
    return users.groupBy("level").agg(F.count("user_id").alias("num_users"))


def _count_plays_by(plays: DataFrame, *keys: str) -> DataFrame:
    return plays.groupBy(*keys).agg(play_count(plays).alias("num_plays"))


def _join_dimension(
    play_counts: DataFrame, dimension: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    dimension_counts = dimension.groupBy(join_key, *columns).agg(
        F.count("*").alias("repeats")
    )
    return (
        play_counts.join(dimension_counts, join_key)
        .withColumn("num_plays", F.expr("num_plays * repeats"))
        .drop("repeats")
    )


def _top_n_by_plays(play_counts: DataFrame, n: int, *group_columns: str) -> DataFrame:
    totals = play_counts.groupBy(*group_columns).agg(
        F.sum("num_plays").alias("num_plays")
    )
    return totals.orderBy(
        F.desc("num_plays"), *map(F.asc_nulls_last, group_columns)
    ).limit(n)
