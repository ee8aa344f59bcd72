"""Song and artist popularity reports by week, location and release decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.text import has_text
from playledger.functions.times import truncate_to_week
from playledger.operators.joins import join_skewed
from playledger.operators.ranking import top_per_group
from playledger.operators.star import play_count
from playledger.session import materialize

GRID_DEGREES = 10


def weekly_chart(plays: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's n most played songs, with their rank among all songs in the previous week.

    The previous rank is computed by counting higher-ranked songs, to avoid sorting a whole week in one task.
    """
    weekly_counts = materialize(
        plays.groupBy(
            truncate_to_week("start_time").alias("week_start"), "song_id"
        ).agg(play_count(plays).alias("num_plays"))
    )
    chart = materialize(
        top_per_group(
            weekly_counts,
            ["week_start"],
            [F.desc("num_plays"), "song_id"],
            n,
            "chart_rank",
        )
    )
    chart_key = ["week_start", "song_id"]
    previous_week = weekly_counts.withColumn("week_start", F.date_add("week_start", 7))
    previous_for_chart = previous_week.join(
        chart.select(chart_key), chart_key, "left_semi"
    )
    previous_ranks = (
        join_skewed(
            previous_week.toDF("week_start", "rival", "rival_plays"),
            previous_for_chart,
            ["week_start"],
        )
        .filter(
            "rival_plays > num_plays OR (rival_plays = num_plays AND rival <= song_id)"
        )
        .groupBy(chart_key)
        .agg(F.count("*").alias("previous_rank"))
    )
    weeks_on_chart = F.count("*").over(
        Window.partitionBy("song_id").orderBy("week_start")
    )
    return chart.join(previous_ranks, chart_key, "left").select(
        "week_start",
        "chart_rank",
        "song_id",
        "num_plays",
        "previous_rank",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def top_artists_by_location(
    plays: DataFrame, artists: DataFrame, n: int = 5
) -> DataFrame:
    """Return the n most played artists per listener location, with their share of its plays."""
    plays_with_location = plays.filter(has_text("location"))
    play_counts = plays_with_location.groupBy("location", "artist_id").agg(
        play_count(plays).alias("num_plays")
    )
    location_totals = play_counts.groupBy("location").agg(
        F.sum("num_plays").alias("all_plays")
    )
    top_artists = top_per_group(
        play_counts, ["location"], [F.desc("num_plays"), "artist_id"], n, "artist_rank"
    )
    artist_names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    return join_skewed(
        top_artists.join(location_totals, "location"),
        artist_names,
        ["artist_id"],
        "left",
    ).selectExpr(
        "location",
        "artist_rank",
        "artist_id",
        "name",
        "num_plays",
        "num_plays / all_plays AS share",
    )


def plays_by_release_decade(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count catalogue songs, played songs and plays per release decade, using each song's earliest known year."""
    decades = songs.groupBy("song_id").agg(
        F.expr("CAST(min(IF(year > 0, year, NULL)) div 10 * 10 AS int) AS decade")
    )
    play_counts = plays.groupBy("song_id").agg(play_count(plays).alias("plays"))
    return (
        decades.join(play_counts, "song_id", "left")
        .groupBy("decade")
        .agg(
            F.count("*").alias("num_songs"),
            F.count("plays").alias("num_played"),
            F.expr("coalesce(sum(plays), 0) AS num_plays"),
        )
    )


def plays_by_artist_origin(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Count plays, artists and users by artist grid cell. Artists without valid coordinates get a null cell."""
    cell = F.struct(
        *(
            F.expr(
                f"CAST(floor({axis} / {GRID_DEGREES}) * {GRID_DEGREES} AS int) AS cell_{axis}"
            )
            for axis in ("latitude", "longitude")
        )
    )
    valid_locations = artists.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    artist_cells = (
        valid_locations.groupBy("artist_id")
        .agg(F.min(cell).alias("cell"))
        .select("artist_id", "cell.*")
    )
    play_counts = plays.groupBy("artist_id", "user_id").agg(
        play_count(plays).alias("plays")
    )
    return (
        join_skewed(play_counts, artist_cells, ["artist_id"], "left")
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            F.sum("plays").alias("num_plays"),
            F.count_distinct("artist_id").alias("num_artists"),
            F.count_distinct("user_id").alias("num_users"),
        )
    )
